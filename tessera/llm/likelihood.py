"""Scoring documents by the probability of their text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import map_batches, utf8
from tessera.llm.lattice import Lattice
from tessera.session import materialize

#: Words known to every task, at most; the others are looked up through a join.
COMMON_WORDS = 100_000
#: Distinct words a task counts before it hands them on.
HELD_WORDS = 1_000_000


def word_counts(docs: DataFrame, train: Column, text_col: str = "text") -> DataFrame:
    """``word, n``: uses of every word of all documents in those where ``train`` holds.

    Words are UTF-8 bytes between ASCII white space, with A-Z as a-z.  The empty word is the end
    of a text.  Words of other documents alone have count 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, other = Counter(), set()

        def done() -> pa.RecordBatch:
            for word in other:
                seen.setdefault(word, 0)
            columns = [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())]
            seen.clear()
            other.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text, training in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = text.as_py().lower().split()
                if training:
                    seen.update(words)
                    seen[b""] += 1
                else:
                    other.update(words)
                if len(seen) + len(other) > HELD_WORDS:
                    yield done()
        yield done()

    rows = docs.select(utf8(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    return map_batches(rows, count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fitted(lattice: Lattice, words: DataFrame, rounds: int = 2) -> Lattice:
    """Fit the weights of the pieces to the distinct words of the training documents by expectation maximization."""
    seen = words.where((F.col("n") > 0) & (F.length("word") > 0)).select("word")
    for _ in range(rounds):
        current = lattice

        def expect(batches: Iterator[pa.RecordBatch], current: Lattice = current) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(current.weights))
            for batch in batches:
                current.score([w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()], counts)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "uses"])

        uses = map_batches(seen, expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect()
        counts = np.zeros(len(lattice.weights))
        for row in uses:
            counts[row.piece] = row.uses
        lattice = lattice.reweighted(counts)
    return lattice


def score_likelihood(
    docs: DataFrame, train: Column, lattice: Lattice, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The log10 probability of every whole text, learned from the documents where ``train`` holds.

    The lattice of a word has an arc for every piece of the vocabulary in it, and one for the whole
    word, weighted by its count in training.  Its forward sum over all segmentations is the word's
    probability.  The arcs of pieces share the weight that words seen once have in training, which
    estimates how often a new word comes.  A text is its words and an end.

    Returns ``doc_id, n_tokens, n_known`` (seen in training), ``train_tokens``, ``base_score`` (each
    token by its count plus one) and ``score``.  Null texts are empty.  Every row is scored for
    itself, also with a null or repeated id.
    """
    words = materialize(word_counts(docs, train, text_col), "word-counts")
    totals = words.where("n > 0").agg(F.sum("n"), F.count("n"), F.sum((F.col("n") == 1).cast("long"))).first()
    tokens, distinct, once = (x or 0 for x in totals)
    fresh = (once + 1) / (tokens + 2)
    lattice = fitted(lattice, words)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_pylist()
            counts = batch.column(1).to_numpy(zero_copy_only=False)
            pieces = lattice.score([w.decode("utf-8", "replace") for w in found])
            pieces[[i for i, w in enumerate(found) if not w]] = -np.inf
            whole = np.full(len(found), -np.inf)
            np.log((1 - fresh) * counts / max(tokens, 1), out=whole, where=counts > 0)
            chance = np.logaddexp(whole, np.log(fresh) + pieces)  # of long words too small for a plain number
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance / np.log(10))], ["word", "n", "score"])

    scored = materialize(map_batches(words, weigh, "word binary, n long, score double"), "word-scores")
    size = F.floor(8 * F.log2(F.col("n"))).alias("size")
    least, listed = None, 0
    for row in scored.where("n > 0").groupBy(size).agg(F.count("n").alias("words"), F.min("n").alias("n")).orderBy(F.desc("size")).collect():
        listed += row.words
        if listed > COMMON_WORDS:
            break
        least = row.n
    common = scored.where(F.col("n") >= least).collect() if least else []
    shared = docs.sparkSession.sparkContext.broadcast([(bytes(r.word), r.n, r.score) for r in common])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = _Places((w, i) for i, (w, _, _) in enumerate(shared.value))
        base = np.log10(np.array([n for _, n, _ in shared.value]) + 1.0)
        score = np.array([s for _, _, s in shared.value])
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            keys, rows, uses, ids, lengths, known, bases, scores = out = [[] for _ in range(8)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = [*text.as_py().lower().split(), b""]
                at = np.fromiter(map(place.__getitem__, tokens), "int64", len(tokens))
                rare, at = Counter(compress(tokens, at < 0)), at[at >= 0]
                n = 1 + len(rare)
                keys += [b" %d" % row, *rare]  # no word holds a space, so the document's own row joins nothing
                rows += [row] * n
                uses += [0, *rare.values()]
                for column, own in zip(
                    (ids, lengths, known, bases, scores), (doc_id, len(tokens), len(at), base[at].sum(), score[at].sum()), strict=True
                ):
                    column += [own, *[None] * len(rare)]
                row += 1
            types = (pa.binary(), pa.int64(), pa.int64(), batch.schema.types[0], pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], names)

    names = ["word", "row", "uses", "doc_id", "n_tokens", "known", "base", "own_score"]
    source = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    schema = f"word binary, row long, uses long, doc_id {source.schema['doc_id'].dataType.simpleString()}, "
    read_rows = map_batches(source, read, schema + "n_tokens long, known long, base double, own_score double")
    uses = F.col("uses")
    return (
        read_rows.join(scored, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            (F.sum(F.when(F.col("n") > 0, uses).otherwise(0)) + F.max("known")).alias("n_known"),
            (F.coalesce(F.sum(uses * F.log10(F.col("n") + 1)), F.lit(0.0)) + F.max("base")).alias("base"),
            (F.coalesce(F.sum(uses * F.col("score")), F.lit(0.0)) + F.max("own_score")).alias("score"),
        )
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
            "score",
        )
    )


class _Places(dict):
    """Places of common words; -1 for any other."""

    def __missing__(self, word: bytes) -> int:
        return -1
