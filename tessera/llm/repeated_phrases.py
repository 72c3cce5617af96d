"""Removing passages that occur more than once in a corpus, word by word and exactly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import map_batches, utf8
from tessera.session import materialize

#: Words in an anchor, the part of a window that says which other windows it is compared with.
ANCHOR = 8
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Stretches:
    """Hashes of all stretches of a document's words, each from one subtraction."""

    def __init__(self, words: list[bytes]):
        from xxhash import xxh64_intdigest

        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        self.words = np.fromiter(map(xxh64_intdigest, words), "u8", len(words))
        powers = np.cumprod(np.full(len(words), _BASE, "u8"))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(self.words * powers)])
        self.undo = np.cumprod(np.full(len(words) + 1, inverse, "u8"))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.undo[starts]
        x ^= x >> np.uint64(31)
        x *= _MIX
        return x ^ (x >> np.uint64(29))

    def letters(self) -> str:
        """Two characters per word, taken from 7 and 13 bits of its hash; different words may share them.

        An automaton searches a node's successors one by one, so few first characters keep its root quick.
        """
        pairs = np.stack([(self.words >> np.uint64(57)) + np.uint64(0x100), (self.words >> np.uint64(44) & np.uint64(0x1FFF)) + np.uint64(0x1000)], axis=1)
        return pairs.astype("<u4").tobytes().decode("utf-32-le")


class Passages:
    """An Aho-Corasick automaton over the words of passages, each given by its letters and its hash."""

    def __init__(self, passages: Iterable[tuple[str, int]]):
        from ahocorasick import Automaton

        known = sorted(set(passages))
        self.sizes = np.array([len(letters) // 2 for letters, _ in known], "i8")
        self.values = np.array([value for _, value in known], "i8")
        alike: dict[str, list[int]] = {}
        for i, (letters, _) in enumerate(known):
            alike.setdefault(letters, []).append(i)
        self.automaton = Automaton()
        for letters, numbers in alike.items():
            self.automaton.add_word(letters, numbers)
        self.automaton.make_automaton()

    def covered(self, words: list[bytes]) -> np.ndarray:
        """Which words lie in an occurrence of a passage."""
        if not len(self.sizes) or not words:
            return np.zeros(len(words), bool)
        stretches = Stretches(words)
        found = np.fromiter((end << 32 | i for end, same in self.automaton.iter(stretches.letters()) for i in same), "i8")
        ends, number = (found >> 32) // 2 + 1, found & 0xFFFFFFFF
        starts = ends - self.sizes[number]
        right = stretches.hashes(starts, ends).view("i8") == self.values[number]
        change = np.zeros(len(words) + 1, "i8")
        np.add.at(change, starts[right], 1)
        np.add.at(change, ends[right], -1)
        return np.cumsum(change)[:-1] > 0


def runs(words: list[bytes], window: int):
    """Cut a document's windows into runs that share an anchor: anchor and run hashes, first window, number of windows.

    The anchor of a window is its ``ANCHOR`` consecutive words with the smallest hash, the first of
    equals.  It depends on the window's words alone, so equal windows have equal anchors.
    """
    stretches = Stretches(words)
    at = np.arange(len(words) - ANCHOR + 1)
    anchors = stretches.hashes(at, at + ANCHOR)
    options = np.lib.stride_tricks.sliding_window_view(anchors, window - ANCHOR + 1)
    chosen = options.argmin(axis=1) + np.arange(len(options))
    edges = np.flatnonzero(np.diff(chosen)) + 1
    first = np.concatenate([[0], edges])
    count = np.diff(np.concatenate([first, [len(chosen)]]))
    return stretches, anchors[chosen[first]].view("i8"), stretches.hashes(first, first + count + window - 1).view("i8"), first, count


def remove_repeated(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = 1 << 20
) -> DataFrame:
    """Drop every word that lies in a window of ``window`` words which occurs more than once, in any document.

    Words lie between ASCII white space.  Windows are judged on the whole input.

    1. **Confirm.**  Windows are cut into runs with a common anchor, and runs whose anchor occurs once
       are unique.  A run that occurs as a whole more than once is a recurring passage.  The windows of
       the other runs, which lie at the edges of passages, are counted one by one, and neighbours that
       recur are passages too.  Windows are compared by 128 bits of hash, in counts that tasks sum
       before any shuffle.
    2. **Compile.**  Documents lie in shards of about ``shard_bytes`` of text.  Each shard gets one
       automaton of the passages with a run in that shard, each of them once however often it occurs there.
       So an automaton's size is bound by its shard's, and no document passes more than one.
    3. **Locate.**  Every document streams through its shard's automaton, which finds all places to remove.

    Returns ``doc_id, n_words, n_removed, kept`` (the words left, joined by one space).  Null texts
    are empty, and rows with null or repeated ids are documents of their own.
    """
    texts = materialize(_sharded(docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text")), shard_bytes), "texts")
    cuts = materialize(_runs_of(texts, window), "all-runs")
    common = materialize(cuts.groupBy("anchor").agg(F.count("run").alias("n")).where("n > 1").select("anchor"), "common-anchors")
    hits = materialize(cuts.join(common, "anchor", "left_semi"), "anchored-runs")

    place = F.struct("row", "first", "count")
    kinds = materialize(hits.groupBy("anchor", "run").agg(F.count("row").alias("n"), F.min(place).alias("place")), "runs")
    whole = kinds.where("n > 1").select("run", "place.*")
    passages = whole.union(_recurring_windows(texts, kinds, window))
    compiled = materialize(_spelled(texts, passages, window), "passages")

    id_type = texts.schema["doc_id"].dataType
    wanted = hits.select("run", "shard").distinct().join(compiled, "run")
    patterns = wanted.select("shard", F.lit(0).alias("kind"), F.lit(None).cast(id_type).alias("doc_id"), F.col("letters").cast("binary").alias("text"), F.col("value").alias("size"))
    streamed = patterns.union(texts.select("shard", F.lit(1), "doc_id", "text", "size")).repartition("shard").sortWithinPartitions("shard", "kind")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, automaton = None, [], None
        for batch in batches:
            ids, totals, gone, kept = [], [], [], []
            for i, (at, kind, data, size) in enumerate(zip(*(batch.column(c) for c in (0, 1, 3, 4)), strict=True)):
                if at.as_py() != shard:
                    shard, waiting, automaton = at.as_py(), [], None
                if kind.as_py() == 0:
                    waiting.append((data.as_py().decode(), size.as_py()))
                    continue
                if automaton is None:
                    automaton, waiting = Passages(waiting), []
                words = _unpacked(data, size).split()
                stay = ~automaton.covered(words)
                ids.append(i)
                totals.append(len(words))
                gone.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(compress(words, stay.tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(pa.array(ids, pa.int64())), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    result = map_batches(streamed, strip, f"doc_id {id_type.simpleString()}, n_words long, n_removed long, kept binary")
    return result.withColumn("kept", F.col("kept").cast("string"))


def _sharded(source: DataFrame, shard_bytes: int) -> DataFrame:
    """Texts compressed for the shuffle, with a number for each row and each shard of neighbouring rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = shard = TaskContext.get().partitionId() << 40
        filled = 0
        for batch in batches:
            shards, small, sizes = [], [], []
            for i, text in enumerate(batch.column(1)):
                data = text.as_buffer()
                if filled + data.size > shard_bytes:
                    shard, filled = row + i, 0
                filled += data.size
                shards.append(shard)
                small.append(pa.compress(data, "zstd", asbytes=True))
                sizes.append(data.size)
            rows = pa.array(np.arange(row, row + len(small)))
            row += len(small)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shards, pa.int64()), rows, pa.array(small, pa.binary()), pa.array(sizes, pa.int64())],
                ["doc_id", "shard", "row", "text", "size"],
            )

    id_type = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, pack, f"doc_id {id_type}, shard long, row long, text binary, size long")


def _runs_of(texts: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[np.zeros(0, "i8")] for _ in range(5)]
            for i, (data, size) in enumerate(zip(*batch.columns[2:], strict=True)):
                words = _unpacked(data, size).split()
                if len(words) >= window:
                    _, *found = runs(words, window)
                    for part, values in zip(parts, [*found, np.full(len(found[0]), i)], strict=True):
                        part.append(values)
            *found, at = (pa.array(np.concatenate(p)) for p in parts)
            yield pa.RecordBatch.from_arrays(
                [*found, batch.column(0).take(at), batch.column(1).take(at)], ["anchor", "run", "first", "count", "shard", "row"]
            )

    return map_batches(texts.select("shard", "row", "text", "size"), cut, "anchor long, run long, first long, count long, shard long, row long")


def _recurring_windows(texts: DataFrame, kinds: DataFrame, window: int) -> DataFrame:
    """Windows that recur although their run does not: ``run, row, first, count``, the last always 1."""
    partly = materialize(kinds.where("n = 1").select("anchor").distinct(), "edge-anchors")
    compared = kinds.join(partly, "anchor", "left_semi").select("anchor", "run", "n", "place.*")

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[np.zeros(0, "i8")] for _ in range(5)]
            for data, size, wanted in zip(*batch.columns[1:], strict=True):
                stretches = Stretches(_unpacked(data, size).split())
                for run in wanted.as_py():
                    starts = np.arange(run["first"], run["first"] + run["count"])
                    values = stretches.hashes(starts, starts + window).view("i8")
                    same = [np.full(len(starts), run[x]) for x in ("anchor", "run", "n")]
                    for part, column in zip(parts, [*same, values, starts], strict=True):
                        part.append(column)
            lengths = [sum(r["count"] for r in wanted.as_py()) for wanted in batch.column(3)]
            at = pa.array(np.repeat(np.arange(len(lengths)), lengths))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.concatenate(p)) for p in parts), batch.column(0).take(at)], ["anchor", "run", "n", "window", "first", "row"]
            )

    opened = map_batches(_with_places(texts, compared), open_windows, "anchor long, run long, n long, window long, first long, row long")
    opened = materialize(opened, "windows")
    again = materialize(opened.groupBy("anchor", "window").agg(F.sum("n").alias("uses")).where("uses > 1").select("anchor", "window"), "recurring-windows")
    return opened.where("n = 1").join(again, ["anchor", "window"], "left_semi").select("run", "row", "first", F.lit(1).cast("long").alias("count"))


def _spelled(texts: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """The letters and the hash of each passage; neighbouring windows of one run make one passage."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, size, wanted in zip(*batch.columns[1:], strict=True):
                stretches = Stretches(_unpacked(data, size).split())
                letters = stretches.letters()
                joined: list[list[int]] = []
                for run, first, count in sorted((p["run"], p["first"], p["count"]) for p in wanted.as_py()):
                    if joined and joined[-1][0] == run and joined[-1][2] == first:
                        joined[-1][2] += count
                    else:
                        joined.append([run, first, first + count])
                run, start, end = np.array(joined, "i8").T
                end = end + window - 1
                values = stretches.hashes(start, end).view("i8")
                found += zip(run.tolist(), [letters[2 * a : 2 * b] for a, b in zip(start, end, strict=True)], values.tolist(), strict=True)
            run, letters, values = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(run, pa.int64()), pa.array(letters, pa.string()), pa.array(values, pa.int64())], ["run", "letters", "value"]
            )

    return map_batches(_with_places(texts, passages), spell, "run long, letters string, value long")


def _with_places(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Documents with the list of places to look at in each."""
    listed = places.groupBy("row").agg(F.collect_list(F.struct(*(c for c in places.columns if c != "row"))).alias("places"))
    return texts.select("row", "text", "size").join(listed, "row")


def _unpacked(data: pa.Scalar, size: pa.Scalar) -> bytes:
    return pa.decompress(data.as_buffer(), size.as_py(), "zstd", asbytes=True)
