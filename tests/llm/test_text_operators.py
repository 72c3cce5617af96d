"""Packing, lengths, secrets, likelihood, repeated phrases, near duplicates and toxicity, on small rows made up for the tests."""

import base64
import bz2
import gzip
import lzma
import math
import random
import zlib
from collections import Counter
from types import SimpleNamespace
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import credentials, packing, toxicity
from tessera.llm.credentials import find_secrets, redact_secrets, scan
from tessera.llm.encoder import Encoder, read_vocabulary
from tessera.llm.lattice import Lattice, read_pieces
from tessera.llm.likelihood import score_likelihood
from tessera.llm.near_duplicates import links, near_duplicates, simhash, without_near_duplicates
from tessera.llm.packing import Limits, dot_product_bins, pack_documents
from tessera.llm.repeated_phrases import Passages, Stretches, remove_repeated
from tessera.llm.token_lengths import context_limits, length_histogram
from tessera.llm.toxicity import Settings, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, row string"


def table(spark, texts, ids=None):
    """Documents with nulls in every other column, and with columns named like some outputs."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, None, None, "x", None) for i, t in zip(ids, texts)], SCHEMA).repartition(3)


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


ODD = [None, "", " \t\n", "one", "one", "ä b c \U0001f600", "long " * 5000]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_packed_pieces_restore_every_document(spark, vocabulary):
    texts = [*ODD, *(" ".join(words(i, 40 * i)) for i in range(30))]
    rows = pack_documents(table(spark, texts), vocabulary, Limits(tokens=256, segments=4, loss_tokens=256)).collect()
    encoder = Encoder(vocabulary)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4")
        assert ids.tolist() == [*encoder.ids(text or "").tolist(), 0]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert len(inside) <= 4 and sum(r.length for r in inside) <= 256
        assert [r.offset for r in inside] == np.cumsum([0, *(r.length for r in inside)])[:-1].tolist()
    assert pack_documents(table(spark, []), vocabulary).count() == 0


def test_long_texts_are_packed_in_small_batches(spark, vocabulary, monkeypatch):
    seen = {}
    monkeypatch.setattr(packing, "map_batches", lambda df, function, schema: seen.update(pack=function))
    monkeypatch.setattr("pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=lambda: 0))
    pack_documents(table(spark, []), vocabulary)
    text = " ".join(words(1, 2000)) + " "
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text * 400, text], "prompt": [0, 0]})
    batches = list(seen["pack"](iter([batch])))
    assert max(b.nbytes for b in batches) < 4_000_000 < sum(b.nbytes for b in batches)
    assert sum(sum(b["length"].to_pylist()) for b in batches) == sum(len(Encoder(vocabulary).ids(t)) + 1 for t in (text * 400, text))


def test_bins_respect_every_limit():
    rng = np.random.default_rng(1)
    sizes = np.column_stack([rng.integers(1, 100, 500), np.ones(500, int), rng.integers(0, 60, 500)])
    bins, _ = dot_product_bins(sizes, [100, 5, 60])
    for b in set(bins):
        assert (sizes[bins == b].sum(axis=0) <= [100, 5, 60]).all()


def test_context_limits_equal_direct_sums(spark, vocabulary):
    texts = [*ODD, *(" ".join(words(i, 37 * i)) for i in range(40))]
    lengths = [len(Encoder(vocabulary).ids(t or "")) for t in texts]
    rows = context_limits(length_histogram(table(spark, texts), vocabulary)).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert (r.total_tokens, r.n_longer) == (sum(lengths), sum(n > r.context_limit for n in lengths))


def test_secrets_in_every_layer(spark):
    # Made-up credentials.
    plain = 'token = "abcdef123"'
    layers = [
        quote(plain), quote(quote(plain)), base64.b64encode(plain.encode()).decode(),
        base64.b64encode(gzip.compress(quote(plain).encode())).decode(), "".join(f"\\u{ord(c):04x}" for c in plain),
    ]
    long = [f"{' '.join(words(5, 300))} {plain}", f"{'.' * 50}{plain}"]
    layers += [
        base64.b64encode(gzip.compress(zlib.compress(plain.encode()))).decode(),
        base64.encodebytes(gzip.compress(long[0].encode())).decode().strip(),
        base64.encodebytes(long[1].encode()).decode().strip(),
        base64.encodebytes(long[1].encode()).decode().strip().replace("\n", "\r\n"),
        base64.b64encode(gzip.compress(b"nothing") + gzip.compress(plain.encode())).decode(),
        base64.b64encode(b"\xff\x00" + plain.encode()).decode(),
        base64.b64encode(plain.encode("utf-16")).decode(),
        base64.b64encode(bz2.compress(lzma.compress(plain.encode()))).decode(),
        "%FF" + "".join(f"%{ord(c):02x}" for c in plain),
    ]
    for layer in layers:
        base, hidden = scan(f"é before {layer} after".encode())
        assert not base and [kind for kind, *_ in hidden] == ["assign"]
        _, start, end = hidden[0]
        assert f"é before {layer} after"[start:end] in layer
    docs = table(spark, [*ODD, plain, f"x {layers[2]} y"])
    assert {r.doc_id: len(r.secrets) for r in find_secrets(docs).collect()} == {**{i: 0 for i in range(len(ODD))}, 7: 1, 8: 1}
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert [clean[i] for i in range(len(ODD))] == ODD and clean[7] == '[removed]"' and clean[8] == "x [removed] y"


def test_every_copy_of_an_encoded_secret():
    # A made-up credential.
    layer = base64.b64encode(b'token = "abcdef123"').decode()
    for encoded in (layer, quote(quote("token=abcdef123%")), base64.b64encode(layer.encode()).decode()):
        text = f"one {encoded} two {encoded} three"
        _, hidden = scan(text.encode())
        assert len(hidden) == 2 and hidden[0][2] <= text.index(" two ") < hidden[1][1]


def test_large_compressed_layers_are_read_whole(monkeypatch):
    # A made-up credential in a text of many chunks, plain and in a base64 run that goes on over several chunks.
    monkeypatch.setattr(credentials, "CHUNK", 1 << 18)
    secret, filler = b'token = "abcdef123"', b"the quick brown fox jumps\n" * 40_000
    run = base64.b64encode(filler[:500_000] + secret + filler[:300_000])
    for at in (0, 5, (1 << 18) - 9, 777_777, len(filler)):
        for content in (filler[:at] + secret + filler[at:], filler[:at] + b"\n" + run + b"\n" + filler[at:]):
            for packed in (gzip.compress(content), bz2.compress(gzip.compress(content, 0))):
                layer = base64.b64encode(packed).decode()
                _, hidden = scan(f"x {layer} y".encode())
                assert hidden == [("assign", 2, 2 + len(layer))]
    assert scan(b"x " + base64.b64encode(gzip.compress(filler)) + b" y") == ([], [])


def test_lines_around_an_encoded_secret_stay():
    # A made-up credential between lines of words.
    for content in (b'token = "abcdef123"', gzip.compress(b'token = "abcdef123" ' + b"x" * 7)):
        layer = base64.b64encode(content).decode()
        for above in ("", "a\n", "of\n", "the\n", "word\n", "other\nwords\n"):
            text = f"{above}{layer}\nnext\nlines"
            _, hidden = scan(text.encode())
            assert [text[start:end] for _, start, end in hidden] == [layer]


def test_word_probabilities_sum_over_all_segmentations():
    lattice = Lattice.of(*read_pieces())
    pieces, _ = read_pieces()
    weight = dict(zip(pieces, lattice.weights))

    def total(rest):  # every way to cut the rest, one by one
        if not rest:
            return math.exp(lattice.weights[-1])
        known = sum(math.exp(weight[rest[:k]]) * total(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in weight)
        return known + (0 if rest[0] in weight else math.exp(lattice.weights[-2]) / 0x110000 * total(rest[1:]))

    found = lattice.score(["the", "thonre", "zqxé", "\U0001f600a"])
    assert np.allclose(found, [math.log(total("▁" + w)) for w in ("the", "thonre", "zqxé", "\U0001f600a")])


def test_likelihood_counts_and_held_out_gain(spark):
    texts = [*ODD, *(" ".join(words(i, 200)) for i in range(40)), " ".join("Zu" + w[::-1] for w in words(9, 200))]
    train = F.col("doc_id") % 4 != 3
    rows = {r.doc_id: r for r in score_likelihood(table(spark, texts), train, Lattice.of(*read_pieces())).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(texts)}
    seen = Counter(w for i, ws in tokens.items() if i % 4 != 3 for w in ws)
    total = sum(seen.values())
    for i, ws in tokens.items():
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws)
        assert math.isclose(rows[i].base_score, base) and rows[i].score < 0
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(w in seen for w in ws), total)
    assert rows[len(texts) - 1].score < 2 * rows[11].score  # unknown words against known ones


def test_likelihood_of_long_words_falls_with_their_length(spark):
    texts = [" ".join(words(1, 200)), "漢字" * 500, "漢字" * 1000, "漢字" * 2000]
    rows = {r.doc_id: r.score for r in score_likelihood(table(spark, texts), F.col("doc_id") == 0, Lattice.of(*read_pieces())).collect()}
    assert rows[1] < -1000 and math.isclose(rows[3] - rows[2], 2 * (rows[2] - rows[1]), rel_tol=1e-6)


def test_passages_whose_words_share_letters_are_told_apart():
    letter, twins = {}, None
    for word in (b"w%d" % i for i in range(20_000)):
        other = letter.setdefault(Stretches([word]).letters(), word)
        if other != word:
            twins = [other, word]
            break
    first, second = ([b"a", twin, b"b"] for twin in twins)

    def passage(words):
        stretches = Stretches(words)
        return stretches.letters(), int(stretches.hashes(np.array([0]), np.array([3])).view("i8")[0])

    assert passage(first)[0] == passage(second)[0]
    text = [b"x", *first, b"y", *second]
    assert Passages([passage(first)]).covered(text).tolist() == [False, True, True, True, False, False, False, False]
    assert Passages([passage(first), passage(second)]).covered(text).tolist() == [False, True, True, True, False, True, True, True]
    assert not Passages([]).covered(text).any()


@pytest.mark.parametrize("shard_bytes", [1, 700, 4 << 20])
def test_repeated_windows_equal_brute_force(spark, shard_bytes):
    shared, other = words(1, 60), words(2, 12)
    texts = [*ODD, *(" ".join(words(10 + i, 50) + shared[i : i + 40] + words(30 + i, 30)) for i in range(8))]
    texts += [" ".join(other + words(5, 9) + other), texts[-1], texts[-1], " ".join(shared)]
    split = [(t or "").encode().split() for t in texts]
    uses = Counter(tuple(w[i : i + 12]) for w in split for i in range(len(w) - 11))
    rows = {r.doc_id: r for r in remove_repeated(table(spark, texts), window=12, shard_bytes=shard_bytes).collect()}
    for i, w in enumerate(split):
        gone = {j for s in range(len(w) - 11) if uses[tuple(w[s : s + 12])] > 1 for j in range(s, s + 12)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(gone))
        assert rows[i].kept == b" ".join(x for j, x in enumerate(w) if j not in gone).decode()


def test_near_duplicates_equal_brute_force(spark):
    base = words(3, 300)
    texts = [*ODD, " ".join(words(4, 300))]
    texts += [" ".join(base[: 10 * i] + ["new"] + base[10 * i + 1 :]) for i in range(25)]
    prints = [simhash((t or "").encode(), 4) & (1 << 64) - 1 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    docs = table(spark, texts)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 4, 4).collect()} == dict(enumerate(group))
    kept = without_near_duplicates(docs.union(docs), 4, 4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


@pytest.mark.parametrize("max_bits", [0, 3, 4, 5, 7])
def test_links_of_split_shards_equal_brute_force(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    values = rng.integers(-(1 << 63), 1 << 63, 300)
    for _ in range(3):  # neighbours a few bits away, in any quarter
        flips = [np.bitwise_xor.reduce(1 << rng.choice(63, rng.integers(0, 8), replace=False), initial=0) for _ in range(300)]
        values = np.concatenate([values, values[:300] ^ np.array(flips)])
    values = np.unique(values)
    near = np.bitwise_count(values.view("u8")[:, None] ^ values.view("u8")) <= max_bits

    def groups(pairs):
        name = np.arange(len(values))
        for a, b in pairs:
            if name[a] != name[b]:
                name[name == name[b]] = name[a]
        return {tuple(np.flatnonzero(name == n)) for n in set(name)}

    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    place = {int(v): i for i, v in enumerate(values)}
    for largest in (1, 8, 1 << 14):
        found = [(place[r.a], place[r.b]) for r in links(prints, max_bits, largest).collect()]
        assert groups(found) == groups(np.argwhere(near))


def test_unlike_texts_of_one_id_both_stay(spark):
    texts = [" ".join(words(i, 300)) for i in (1, 2, 1, 3)]
    kept = without_near_duplicates(table(spark, texts, [7, 7, 8, 8]), 4, 4).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(7, texts[0]), (7, texts[1]), (8, texts[3])])


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults, half of them inflected.
    def text(i):
        bad = ["blorbish" if i % 4 else f"grimpf{i}"] if i % 2 else []
        return " ".join(words(i, 60) + bad + words(-i, 60))

    docs = table(spark, [text(i) for i in range(600)])
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(500)] + [(None, 1, None), (3, None, None)], "doc_id long, toxic int, text string")
    model = train_toxicity(docs, labels, Settings(updates=300))
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert np.mean([(rows[i].toxicity >= 0.5) == bool(i % 2) for i in range(500, 600)]) > 0.9
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(table(spark, ODD), model).collect())
    train_toxicity(docs.limit(0), labels)


def test_texts_without_a_label_are_left_where_they_are(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(toxicity, "learn_from", lambda training, examples: joined.append(examples))
    docs = table(spark, [" ".join(words(i, 5)) for i in range(3000)], [*range(2998), None, 10])
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 3000, 10)] + [(None, 1)], "doc_id long, toxic int")
    train_toxicity(docs, labels, Settings(documents=40, updates=10))
    found = [r["__id"] for r in joined[0].select("__id").collect()]
    assert set(found) <= set(range(0, 3000, 10)) and len(found) > 200
    source, known = docs.select(F.col("doc_id").alias("__id"), "text"), labels.select(F.col("doc_id").alias("__id"))
    left = toxicity.with_label(source, known)
    ids = [r["__id"] for r in left.collect()]
    assert set(range(0, 2998, 10)) <= set(ids) and ids.count(10) == 2 and len(ids) < 400
    narrow = known.select(F.col("__id").cast("int"))
    assert toxicity.with_label(source, narrow).join(narrow, "__id").count() == 301


def test_toxicity_learns_from_all_labelled_texts(spark):
    # Forty made-up insults, of which the documents that training starts with hold few.
    def text(i):
        return " ".join(words(i, 20) + ([f"{'bdfgklmnprst'[i // 2 % 40 // 4]}{'aeio'[i // 2 % 4]}rglik"] if i % 2 else []) + words(-i, 20))

    docs = table(spark, [text(i) for i in range(3000)]).repartition(2, "doc_id")
    labels = spark.createDataFrame([(i, i % 2) for i in range(2600)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels, Settings(documents=40, updates=200))
    rows = score_toxicity(docs.where("doc_id >= 2600"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.doc_id % 2) for r in rows]) > 0.8


def test_special_tokens_in_texts():
    from tokenizers import Tokenizer

    vocabulary = read_vocabulary()
    # Made-up texts that spell out a special token.
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", " \n x"):
        assert Encoder(vocabulary).ids(text).tolist() == Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
