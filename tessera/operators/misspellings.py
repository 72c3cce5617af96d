"""Rare words that one slip of the pen turns into a frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import fold_case
from tessera.session import materialize

# Words made only of letters and marks.
LETTERS_ONLY = "^[\\p{L}\\p{M}]+$"


def misspelt_words(toks: DataFrame, frequent: int = 10, shortest: int = 5) -> DataFrame:
    """Rare words one slip away from a frequent one: a letter added, left out or replaced, or two neighbours swapped.

    Words are lower-cased.  Those that occur more than ``frequent`` times are frequent, and matter from ``shortest``
    letters on.  ``word`` is the frequent word and ``variant`` the rare one, each with its count.

    Two words one slip apart become equal when at most one letter is left out of each, so words meet
    on the hash of what is left, and only those pairs are compared.
    """
    words = toks.where(F.col("word").rlike(LETTERS_ONLY)).groupBy(fold_case(F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    words = materialize(words.where(F.length("word") >= shortest - 1), "letter-words")
    usual = _shortened(words.where((F.col("n") > frequent) & (F.length("word") >= shortest)))
    rare = _shortened(words.where(F.col("n") <= frequent))
    rare = rare.select("key", *(F.col(c).alias(f"other_{c}") for c in ("word", "n", "out")))
    pairs = usual.join(rare, "key").where(_one_slip() & (_left("word", "out") == _left("other_word", "other_out")))
    return pairs.select(
        "word", F.col("other_word").alias("variant"), F.col("n").alias("word_count"), F.col("other_n").alias("variant_count")
    ).distinct()


def _left(word: str, out: str) -> Column:
    """The word without its letter number ``out`` (from 1), or all of it for 0."""
    w, i = F.col(word), F.col(out)
    return F.when(i == 0, w).otherwise(F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))


def _shortened(words: DataFrame) -> DataFrame:
    """Every word whole and with each of its letters left out, as a hash (``key``)."""
    each = words.withColumn("out", F.explode(F.sequence(F.lit(0), F.length("word"))))
    return each.withColumn("key", F.xxhash64(_left("word", "out")))


def _one_slip() -> Column:
    """Whether the letters left out, if what remains is equal, make it one slip."""
    a, b = F.col("out"), F.col("other_out")
    added = (a == 0) != (b == 0)
    replaced = (a == b) & (a > 0)
    swapped = (a > 0) & (b > 0) & (F.abs(a - b) == 1) & (F.substring("word", a, F.lit(1)) == F.substring("other_word", b, F.lit(1)))
    return added | replaced | swapped
