"""The text job: tokenize a corpus once, then write the word reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (
    fold_case,
    all_caps,
    is_dotted_candidate,
    is_latin,
    is_short_candidate,
    starts_upper,
    starts_upper_legacy,
    suitable_dotted,
)
from tessera.operators.text import word_neighbours, words


def word_summary(toks: DataFrame) -> DataFrame:
    """One row: token count, total and mean length, longest word and length, top Latin word and count.

    Token rows and Latin word counts are stacked and reduced by a single global
    aggregate, so the row exists (with nulls) even for an empty corpus.
    """
    latin = (
        toks.where(is_latin(F.col("word")))
        .groupBy(fold_case("word").alias("word"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    stacked = toks.select(F.lit(0).alias("_kind"), "word", F.lit(None).cast("long").alias("_c")).unionByName(
        latin.select(F.lit(1).alias("_kind"), "word", "_c")
    )
    is_tok, is_lat = F.col("_kind") == 0, F.col("_kind") == 1
    length = F.length("word")
    agg = stacked.agg(
        F.count_if(is_tok).alias("token_count"),
        F.sum(F.when(is_tok, length)).alias("_chars"),
        F.avg(F.when(is_tok, length)).cast("double").alias("avg_word_length"),
        F.min(F.when(is_tok, F.struct((-length).alias("k"), F.col("word").alias("w")))).alias("_long"),
        F.min(F.when(is_lat, F.struct((-F.col("_c")).alias("k"), F.col("word").alias("w")))).alias("_lat"),
    )
    return agg.select(
        F.col("token_count").cast("long"),
        F.coalesce(F.col("_chars"), F.lit(0)).cast("long").alias("total_chars"),
        "avg_word_length",
        F.col("_long.w").alias("longest_word"),
        (-F.col("_long.k")).cast("int").alias("longest_length"),
        F.col("_lat.w").alias("top_latin_word"),
        (-F.col("_lat.k")).cast("long").alias("top_latin_count"),
    )


def word_table(neighbours: DataFrame) -> DataFrame:
    """Token counts per exact word and whether its previous token starts upper case.

    Every report of the text job depends only on these two, so the corpus is
    tokenized and counted once; the regex predicates then run per distinct word,
    not per token.  Columns: word, prev_upper, n.
    """
    prev_upper = F.coalesce(starts_upper(F.col("prev")), F.lit(False))
    return neighbours.groupBy("word", prev_upper.alias("prev_upper")).agg(F.count(F.lit(1)).alias("n"))


def _weighted_reports(table: DataFrame, min_count: int = 10, min_share: float = 0.5):
    w, n = F.col("word"), F.col("n")
    lower = fold_case(w).alias("word_lower")
    caps = table.groupBy(lower).agg(
        F.sum(n).alias("total_count"), F.sum(F.when(starts_upper(w), n).otherwise(0)).alias("capitalized_count")
    ).where((F.col("total_count") > min_count) & (F.col("capitalized_count") / F.col("total_count") > min_share))
    short = (
        table.where(is_short_candidate(w))
        .groupBy(lower)
        .agg(F.sum(n).alias("total_count"), F.sum(F.when(~all_caps(w) & ~F.col("prev_upper"), n).otherwise(0)).alias("suitable_count"))
        .where(F.col("suitable_count") / F.col("total_count") > min_share)
        .orderBy(F.col("total_count").desc(), F.col("word_lower").asc())
    )
    dotted = (
        table.where(is_dotted_candidate(w))
        .groupBy(lower)
        .agg(F.sum(n).alias("total_count"), F.sum(F.when(suitable_dotted(w), n).otherwise(0)).alias("suitable_count"))
        .where(F.col("suitable_count") / F.col("total_count") > min_share)
        .orderBy(F.col("total_count").desc(), F.col("word_lower").asc())
    )
    return caps, short, dotted


def table_summary(table: DataFrame) -> DataFrame:
    """The summary row of word_summary, computed from a word table (word, n)."""
    w, n = F.col("word"), F.col("n")
    latin = table.where(is_latin(w)).groupBy(fold_case(w).alias("word")).agg(F.sum(n).alias("_c"))
    stacked = table.select(F.lit(0).alias("_kind"), "word", "n").unionByName(
        latin.select(F.lit(1).alias("_kind"), "word", F.col("_c").alias("n"))
    )
    is_tok, is_lat = F.col("_kind") == 0, F.col("_kind") == 1
    length = F.length("word")
    agg = stacked.agg(
        F.sum(F.when(is_tok, n)).alias("_count"),
        F.sum(F.when(is_tok, n * length)).alias("_chars"),
        F.min(F.when(is_tok, F.struct((-length).alias("k"), w.alias("w")))).alias("_long"),
        F.min(F.when(is_lat, F.struct((-n).alias("k"), w.alias("w")))).alias("_lat"),
    )
    count = F.coalesce(F.col("_count"), F.lit(0)).cast("long")
    return agg.select(
        count.alias("token_count"),
        F.when(count > 0, F.col("_chars") / count).cast("double").alias("avg_word_length"),
        F.col("_long.w").alias("longest_word"),
        (-F.col("_long.k")).cast("int").alias("longest_length"),
        F.col("_lat.w").alias("top_latin_word"),
        (-F.col("_lat.k")).cast("long").alias("top_latin_count"),
    )


def corpus_word_report(docs: DataFrame, out_dir: str, id_cols=("shard", "line_no")) -> DataFrame:
    """The text job: count tokens once into a word table, write the capitalization and both
    abbreviation reports from it, return the summary row.

    The word table has one row per distinct (word, previous word starts upper case)
    and a short lineage, so it is kept with ``persist`` (a lost block is recomputed)
    and the summary is computed before it is released.
    """
    table = word_table(word_neighbours(docs, id_cols)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        caps, short, dotted = _weighted_reports(table)
        out = out_dir.rstrip("/")
        caps.write.mode("overwrite").parquet(f"{out}/mostly_capitalized")
        short.write.mode("overwrite").parquet(f"{out}/short_abbreviations")
        dotted.write.mode("overwrite").parquet(f"{out}/dotted_abbreviations")
        summary = table_summary(table)
        summary.write.mode("overwrite").parquet(f"{out}/summary")
    finally:
        table.unpersist()
    return table.sparkSession.read.parquet(f"{out}/summary")


def corpus_word_report_legacy(docs: DataFrame, out_dir: str) -> DataFrame:
    """The old text job: same summary, legacy capitalization rule and raw candidate counts.

    Documents need no identity here; tokens are counted once per exact word.
    """
    table = words(docs.select("text"), []).groupBy("word").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _legacy_reports(table, out_dir)
    finally:
        table.unpersist()


def _legacy_reports(table: DataFrame, out_dir: str) -> DataFrame:
    w, n = F.col("word"), F.col("n")
    caps = table.groupBy(fold_case(w).alias("word_lower")).agg(
        F.sum(n).alias("total_count"), F.sum(F.when(starts_upper_legacy(w), n).otherwise(0)).alias("capitalized_count")
    ).where((F.col("total_count") > 10) & (F.col("capitalized_count") / F.col("total_count") > 0.5))
    out = out_dir.rstrip("/")
    caps.write.mode("overwrite").parquet(f"{out}/mostly_capitalized_legacy")
    for kind, test in (("short", is_short_candidate), ("dotted", is_dotted_candidate)):
        raw = table.where(test(w)).select("word", n.alias("count")).orderBy(F.col("count").desc(), w.asc())
        raw.write.mode("overwrite").parquet(f"{out}/{kind}_abbreviation_counts")
    table_summary(table).write.mode("overwrite").parquet(f"{out}/summary")
    return table.sparkSession.read.parquet(f"{out}/summary")


def token_totals(toks: DataFrame) -> DataFrame:
    """One row: token count, total characters, longest length, top Latin word and its count."""
    return word_summary(toks).select("token_count", "total_chars", "longest_length", "top_latin_word", "top_latin_count")
