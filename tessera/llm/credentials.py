"""Finding credentials in texts, also where they are encoded, and redacting them."""

from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow import utf8, with_outputs

#: The kinds of secret in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#([0-9]{1,7});|&#[xX]([0-9A-Fa-f]{1,6});")
#: 16 or more characters, which may go on over single line breaks.
BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?=(?:[A-Za-z0-9+/_-](?:\r?\n)?){16})[A-Za-z0-9+/_-]+(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}"
)
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
#: First bytes of compressed streams, and what reads them.
FORMATS = {
    b"\x1f\x8b": lambda: zlib.decompressobj(47),
    b"\x78": zlib.decompressobj,
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ\x00": lzma.LZMADecompressor,
}
#: Bytes of a compressed layer held at a time; a larger layer is read in chunks that overlap.
CHUNK, OVERLAP = 64 << 20, 1 << 16
#: Compressed bytes read, and unpacked bytes written, in one step.
STEP, BLOCK = 1 << 16, 1 << 20

_HEX_RUN = bytes(b in b"0123456789abcdef" for b in range(256))
_BASE64_RUN = bytes(bytes([b]).isalnum() or b in b"+/_-" for b in range(256))


class Layer:
    """A text and where each of its stretches came from: (position here, start there, end there, whether one to one)."""

    def __init__(self, text: str, parts: list[tuple[int, int, int, bool]]):
        self.text, self.parts, self.starts = text, parts, [p[0] for p in parts]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The range of the original text that characters ``start`` to ``end`` came from."""
        at, first, last, exact = self.parts[bisect_right(self.starts, start) - 1]
        begin = first + start - at if exact else first
        at, first, last, exact = self.parts[bisect_right(self.starts, end - 1) - 1]
        return begin, first + end - at if exact else last

    def decoded(self) -> Iterator[Layer | Packed]:
        """The text with URL or Unicode escapes decoded, and the bytes of each base64 run."""
        if "%" in self.text:
            yield from _replaced(self, PERCENT, _percent)
        if "\\" in self.text or "&#" in self.text:
            yield from _replaced(self, ESCAPE, _escape)
        for m in BASE64.finditer(self.text):
            yield from _unpacked(self, m)


def matches(text: str) -> list[tuple[str, int, int]]:
    """Secrets written in the text as it stands."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> list[Layer]:
    """The layer with every match decoded in place, or nothing if none can be."""
    pieces, parts, length, done = [], [], 0, 0

    def copy(upto: int) -> None:
        """Carry the stretch before the next match over, split where the layer's own origin is."""
        nonlocal length, done
        while done < upto:
            k = bisect_right(layer.starts, done) - 1
            stop = min(upto, layer.starts[k + 1] if k + 1 < len(layer.starts) else upto)
            at, first, last, exact = layer.parts[k]
            parts.append((length, first + done - at, first + stop - at, True) if exact else (length, first, last, False))
            pieces.append(layer.text[done:stop])
            length, done = length + stop - done, stop

    changed = False
    for m in pattern.finditer(layer.text):
        decoded = decode(m)
        if decoded:
            copy(m.start())
            parts.append((length, *layer.origin(*m.span()), False))
            pieces.append(decoded)
            length, done, changed = length + len(decoded), m.end(), True
    if not changed:
        return []
    copy(len(layer.text))
    return [Layer("".join(pieces), parts)]


def _percent(m: re.Match) -> str:
    return bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace")


def _escape(m: re.Match) -> str:
    code = int(m[3]) if m[3] else int(m[1] or m[2] or m[4], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else ""


class Packed:
    """Bytes and where their stretches came from in the original text: (position here, start there, end there)."""

    def __init__(self, data: bytes, parts: list[tuple[int, int, int]]):
        self.data, self.parts, self.starts = data, parts, [p[0] for p in parts]

    def decoded(self) -> Iterator[Layer | Packed]:
        """The bytes as text, and what the compressed streams among them hold."""
        text = self.text()
        if text.text:
            yield text
        yield from self.contents()

    def text(self) -> Layer:
        """The bytes as text; those that are not UTF-8 are replaced, so that what lies between them can be read.

        Zero bytes are left out, which makes the ASCII letters of UTF-16 and UTF-32 texts readable too.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        pieces, parts, length = [], [], 0
        for (at, first, last), stop in zip(self.parts, [*self.starts[1:], len(self.data)], strict=True):
            piece = decoder.decode(self.data[at:stop].replace(b"\0", b""), stop == len(self.data))
            if piece:
                parts.append((length, first, last, False))
                pieces.append(piece)
                length += len(piece)
        return Layer("".join(pieces), parts)

    def contents(self) -> Iterator[Packed]:
        """What every compressed stream holds that starts with a stretch or where another ends; large contents in chunks."""
        todo = self.starts[::-1]
        while todo:
            start = todo.pop()
            if not self.data.startswith(tuple(FORMATS), start):
                continue

            def source(start=start) -> Inflated:
                return Inflated(self.data[at : at + STEP] for at in range(start, len(self.data), STEP))

            stream, blocks, size = source(), [], 0
            for block in stream:
                size += len(block)
                blocks = [*blocks, block] if size <= CHUNK else []
            if not size:
                continue
            end = start + max(stream.length, 1)
            origin = self.parts[bisect_right(self.starts, start) - 1][1], self.parts[bisect_left(self.starts, end) - 1][2]
            for content in [b"".join(blocks)] if size <= CHUNK else _chunks(lambda: iter(source())):
                yield Packed(content, [(0, *origin)])
            if stream.length and end not in self.starts[bisect_left(self.starts, end) :][:1]:
                todo.append(end)


class Inflated:
    """The content of the compressed stream that ``pieces`` begin with, block by block, as far as it is sound.

    ``length`` counts the compressed bytes read.
    """

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.length = pieces, 0

    def __iter__(self) -> Iterator[bytes]:
        first = next(self.pieces, b"")
        stream = next((opened() for head, opened in FORMATS.items() if first.startswith(head)), None)
        if stream is None:
            return
        for piece in chain([first], self.pieces):
            left, more = piece, True
            while more:
                try:
                    block = stream.decompress(left, BLOCK)
                except (zlib.error, lzma.LZMAError, OSError):
                    return
                if block:
                    yield block
                left = getattr(stream, "unconsumed_tail", b"")
                more = not stream.eof and (left or len(block) == BLOCK)
            self.length += len(piece) - len(stream.unused_data)
            if stream.eof:
                return


def _chunks(source: Callable[[], Iterator[bytes]], outer: tuple[bytes, ...] = ()) -> Iterator[bytes]:
    """Content that is too large to hold, in chunks that overlap, and unpacked further where it is compressed itself.

    ``source`` reads it from the start.  A chunk begins a multiple of four characters into a base64
    run, so that the run can be decoded from there.  ``outer`` holds how the layers around it begin;
    content that begins like one of them leads back to itself and is not unpacked again.
    """
    head = next(source(), b"")
    if head not in outer and next(iter(Inflated(source())), b""):
        yield from _chunks(lambda: iter(Inflated(source())), (*outer, head))
    held = bytearray()
    for block in source():
        held += block
        if len(held) >= CHUNK:
            yield bytes(held)
            at = len(held) - OVERLAP
            run = held.translate(_BASE64_RUN).rfind(b"\0", 0, at) + 1
            del held[: run + (at - run) // 4 * 4]
    yield bytes(held)


def _unpacked(layer: Layer, m: re.Match) -> Iterator[Packed]:
    """The bytes of a base64 run.

    A word on the line above is joined to a run too, and shifts it.  So the run is decoded from the
    first line of each alignment, and every later line of that alignment begins a stretch of its own.
    """
    lines, length, last, cuts = [], 0, 0, {}
    for line in BASE64_LINE.finditer(m[0]):
        cuts.setdefault(length % 4, []).append((length, m.start() + line.start(), last))
        lines.append(line[0])
        length, last = length + len(line[0]), m.start() + line.end()
    joined = "".join(lines).replace("-", "+").replace("_", "/")
    for own in cuts.values():
        first = own[0][0]
        body = joined[first : length - ((length - first) % 4 == 1)]
        data = base64.b64decode(body + "=" * (-len(body) % 4))
        ends = [*(before for _, _, before in own[1:]), m.end()]
        parts = [((at - first) // 4 * 3, *layer.origin(start, end)) for (at, start, _), end in zip(own, ends, strict=True)]
        parts = [p for p in parts if p[0] < len(data)]
        if parts:
            yield Packed(data, parts)


def hidden(text: str) -> list[tuple[str, int, int]]:
    """Secrets inside encoded layers, as ranges of ``text``.

    A worklist holds the layers still to be read.  Each yields further ones: itself with URL or
    Unicode escapes decoded, and the bytes of each base64 run, as text and decompressed as often as
    they can be.  It ends when no layer yields anything not seen before at its place, so encodings
    that lead back to themselves end too, and each copy of an encoded secret is found.  Layers are
    made one at a time, and what a large compressed one holds is read in chunks.  Inside such a
    chunk, a compressed stream that itself is encoded as text is read as far as the chunk goes.
    """
    found: list[tuple[str, int, int]] = []
    whole = Layer(text, [(0, 0, len(text), True)])
    work, seen = [whole.decoded()], {(Layer, _digest(text.encode("utf-8", "surrogatepass")), 0, len(text))}
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if isinstance(layer, Packed):
            data, place = layer.data, (layer.parts[0][1], layer.parts[-1][2])
        else:
            data, place = layer.text.encode("utf-8", "surrogatepass"), layer.origin(0, len(layer.text))
        key = type(layer), _digest(data), *place
        if key in seen:
            continue
        seen.add(key)
        if isinstance(layer, Packed):
            work.append(layer.decoded())
            continue
        if _may_hold_secrets(data):
            found += [(kind, *layer.origin(start, end)) for kind, start, end in matches(layer.text)]
        if _may_hold_layers(data):
            work.append(layer.decoded())
    return found


def _digest(data: bytes) -> bytes:
    """Tells contents apart without holding on to large ones."""
    return data if len(data) < 64 else hashlib.blake2b(data).digest()


def _may_hold_secrets(data: bytes) -> bool:
    """A quick test that no text with a secret fails."""
    lower = data.lower()
    return b"AKIA" in data or any(k in lower for k in KEYWORDS) or b"\1" * 24 in data.translate(_HEX_RUN)


def _may_hold_layers(data: bytes) -> bool:
    """A quick test that no text with an encoded layer fails."""
    return b"%" in data or b"\\" in data or b"&#" in data or b"\1" * 16 in data.translate(_BASE64_RUN, b"\r\n")


def _order(span: tuple[str, int, int]) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


def scan(data: bytes) -> tuple[list, list]:
    """Secrets of a UTF-8 text: those written plainly, and those that only decoding shows."""
    plain, encoded = _may_hold_secrets(data), _may_hold_layers(data)
    if not (plain or encoded):
        return [], []
    text = data.decode("utf-8", "replace")
    base = sorted(matches(text), key=_order) if plain else []
    return base, sorted(set(hidden(text)) - set(base), key=_order) if encoded else []


SPAN = "array<struct<kind:string,start:long,end:long,encoded:boolean>>"


def find_secrets(docs: DataFrame, text_col: str = "text", output: str = "secrets", keep: list[str] | None = None) -> DataFrame:
    """Add a column with the secrets of each text: kind, start, end (exclusive, in code points), whether encoded.

    ``assign`` is a value of six or more characters given to a password, secret, token or key,
    ``access`` a cloud access key id, ``hex`` 24 or more hexadecimal digits.  An encoded secret's
    range is that of the encoded text it came from.  Null and empty texts have none.  Other
    columns stay, but one named like the output is replaced.
    """

    def start():
        def one(data: bytes) -> tuple:
            base, more = scan(data)
            spans = [(s, False) for s in base] + [(s, True) for s in more]
            spans.sort(key=lambda s: _order(s[0]))
            return ([{"kind": k, "start": a, "end": b, "encoded": e} for (k, a, b), e in spans],)

        return one

    return with_outputs(docs, [utf8(text_col)], start, [T.StructField(output, T._parse_datatype_string(SPAN))], keep)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[removed]") -> DataFrame:
    """The documents with every secret of the text replaced by ``mark``; overlapping ones by one mark.

    Texts without secrets, null texts and all other columns stay as they are.
    """

    def start():
        def one(data: bytes | None) -> tuple:
            if data is None:
                return (None,)
            base, more = scan(data)
            text = data.decode("utf-8", "replace")
            pieces, done = [], 0
            for _, begin, end in sorted(base + more, key=lambda s: s[1:]):
                if begin >= done:
                    pieces += [text[done:begin], mark]
                done = max(done, end)
            return ("".join([*pieces, text[done:]]),)

        return one

    columns = docs.columns
    return with_outputs(docs, [F.col(text_col).cast("binary")], start, [docs.schema[text_col]]).select(*columns)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
