"""Spelling variants: words that one letter added, left out or replaced turns into each other.

One such edit changes the letter counts of a word by a squared distance of at most two.  Words are dealt
into cells by how many of their letters fall into each of six groups of letters, so a near word can only
lie in the same cell or in one where a group has a letter more, or has taken it from another.  Between two
such cells, one matrix product of letter counts gives the distances of all their words, and the few pairs
at most two apart are checked letter by letter.  Cells are cut into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import map_batches
from tessera.session import materialize

#: Letters that words are made of: ASCII ones in lower case, and U+00C0 to U+00FF.
LETTERS = "[a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Groups of letters that make the cells; more groups make smaller cells, with more neighbours each.
GROUPS = 6
#: Letters that the words of one block hold together, on average.
BLOCK_LETTERS = 8192
#: Letters share a column of the count matrix if their code points differ by a multiple of this; none of ``LETTERS`` do.
COLUMNS = 160


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3, text: str = "text") -> DataFrame:
    """Runs of letters of at least ``shortest`` letters that occur ``least`` times or more: ``word`` and ``n``.  A null text has none."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode_outer(runs).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """Every two distinct words one edit apart, once: ``word``, ``n``, ``near`` and ``near_n``."""
    cells = materialize(_blocks(words), "word-blocks")
    others = cells.select(F.col("cell").alias("to"), F.col("part").alias("other_part"), F.struct("words", "ns").alias("other"))
    reach = cells.select("cell", "part", F.struct("words", "ns").alias("one"), F.explode(_cells_in_reach("cell")).alias("to"))
    pairs = reach.join(others, "to").where((F.col("cell") != F.col("to")) | (F.col("part") <= F.col("other_part")))
    same = (F.col("cell") == F.col("to")) & (F.col("part") == F.col("other_part"))
    return map_batches(pairs.select("one", "other", same.alias("same")), _near_pairs, "word string, n long, near string, near_n long")


def spelling_forms(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) with the spelling that it is probably a variant of.

    ``form`` is the near word that occurs most often (ties: the first by code point) if it occurs at least
    ``ratio`` times as often, else null; ``form_n`` is its count.  ``root`` is reached by following forms to
    the last, which is the word itself if it has none.  ``n_near`` counts near words.  ``ratio`` is over 1, so that forms never lead back.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    words = materialize(words.select("word", "n"), "words")
    pairs = near_words(words).select(F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    nearest = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(nearest, "word", "left")
    usual = F.col("best.near_n") >= F.col("n") * F.lit(ratio)
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n"),
    )
    found = materialize(found, "word-forms")
    return found.join(_roots(found, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(found: DataFrame, ratio: float) -> DataFrame:
    """The last form of every word that has one.

    Each step at least multiplies the count by ``ratio``, which bounds the steps; every round doubles the steps taken.
    """
    steps = log2(max(found.agg(F.max("n")).first()[0] or 1, 2)) / log2(ratio)
    linked = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(steps, 1)))):
        further = linked.select(F.col("word").alias("root"), F.col("root").alias("next"))
        linked = materialize(linked.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return linked


def _blocks(words: DataFrame) -> DataFrame:
    """Words gathered into blocks: the ``cell`` (letters in each group), ``part``, and arrays of the words and their counts."""
    groups = F.transform(F.split("word", ""), lambda letter: F.ascii(letter) % GROUPS)
    cell = F.array(*(F.size(groups) - F.size(F.array_remove(groups, g)) for g in range(GROUPS)))
    placed = materialize(words.select("word", "n", cell.alias("cell")), "word-cells")
    letters = F.aggregate("cell", F.lit(0), lambda a, b: a + b)
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) * F.any_value(letters) / BLOCK_LETTERS).alias("parts"))
    dealt = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    members = dealt.groupBy("cell", "part").agg(F.collect_list(F.struct("word", "n")).alias("m"))
    return members.select("cell", "part", F.col("m.word").alias("words"), F.col("m.n").alias("ns"))


def _cells_in_reach(cell: str) -> Column:
    """The cell itself, those with a letter more, and those where an earlier group took a letter from a later one."""

    def moved(change: dict[int, int]) -> Column:
        return F.array(*(F.col(cell)[g] + change.get(g, 0) for g in range(GROUPS)))

    more = [moved({g: 1}) for g in range(GROUPS)]
    swapped = [moved({g: 1, h: -1}) for g in range(GROUPS) for h in range(g + 1, GROUPS)]
    return F.array(F.col(cell), *more, *swapped)


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["word", "n", "near", "near_n"]
    for batch in batches:
        one, other, same = (batch.column(i) for i in range(3))
        found: dict[str, list] = {name: [] for name in names}
        for i in range(batch.num_rows):
            a, b = one[i].as_py(), other[i].as_py()
            for x, y in zip(*near_indexes(a["words"], b["words"], same[i].as_py())):
                for name, value in zip(names, (a["words"][x], a["ns"][x], b["words"][y], b["ns"][y])):
                    found[name].append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[name], pa.string() if name in ("word", "near") else pa.int64()) for name in names], names
        )


def near_indexes(one: list[str], other: list[str], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of ``one`` and ``other`` that are one edit apart.

    All words of a list have the same length, and those of ``other`` at most one letter more.  ``same``: the lists are one, and each pair counts once.
    """
    a, b = _letters(one), _letters(other)
    counts_a, counts_b = _letter_counts(a), _letter_counts(b)
    distance = (counts_a**2).sum(1)[:, None] + (counts_b**2).sum(1)[None, :] - 2 * (counts_a @ counts_b.T)
    x, y = np.nonzero(distance <= 2)
    if same:
        x, y = x[x < y], y[x < y]
    if not len(x):
        return x, y
    width = a.shape[1]
    from_left = (a[x] == b[y][:, :width]).cumprod(axis=1).sum(axis=1)
    from_right = (a[x][:, ::-1] == b[y][:, ::-1][:, :width]).cumprod(axis=1).sum(axis=1)
    near = from_left + from_right >= b.shape[1] - 1
    return x[near], y[near]


def _letters(words: list[str]) -> np.ndarray:
    """Code points, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word.  Single precision is exact for the squares of words up to 2,000 letters."""
    n, length = letters.shape
    places = letters % COLUMNS + np.arange(n, dtype=np.int64)[:, None] * COLUMNS
    counts = np.bincount(places.ravel(), minlength=n * COLUMNS).reshape(n, COLUMNS)
    return counts.astype(np.float32 if length <= 2000 else np.float64)
