"""Word reports kept current while dump lines arrive as a stream.

Counts per lower-cased word live in the checkpointed state store; every
micro-batch writes the words whose counts changed.  The report is the latest
count of each word, filtered by the report's thresholds at read time, so a word
can enter and leave it as lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import fold_case, is_latin, starts_upper
from tessera.operators.text import tokens
from tessera.sources.corpus import scan_corpus
from tessera.streaming.common import file_stream, latest_by_key, read_batches, run_to_end, write_batch

LINE_SCHEMA = T.StructType(
    [T.StructField("shard", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)
LATIN_SCHEMA = T.StructType([T.StructField("word_lower", T.StringType()), T.StructField("count", T.LongType())])
CAPS_SCHEMA = T.StructType(
    [T.StructField("word_lower", T.StringType()), T.StructField("total_count", T.LongType()), T.StructField("capitalized_count", T.LongType())]
)


def line_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, LINE_SCHEMA, glob, max_files_per_trigger)


def _tokens(lines: DataFrame) -> DataFrame:
    return tokens(scan_corpus(lines).select("shard", "line_no", "text"))


def stream_latin_counts(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    toks = _tokens(lines).where(is_latin(F.col("word")))
    agg = toks.groupBy(fold_case("word").alias("word_lower")).agg(F.count(F.lit(1)).alias("count"))
    run_to_end(agg, checkpoint, lambda df, bid: write_batch(df, f"{out_dir}/changes", bid))


def read_stream_latin_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_by_key(read_batches(spark, f"{out_dir}/changes", LATIN_SCHEMA), ["word_lower"], ["count"])


def stream_capitalization(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    w = F.col("word")
    agg = _tokens(lines).groupBy(fold_case(w).alias("word_lower")).agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(starts_upper(w)).alias("capitalized_count")
    )
    run_to_end(agg, checkpoint, lambda df, bid: write_batch(df, f"{out_dir}/changes", bid))


def read_stream_capitalized(spark: SparkSession, out_dir: str, min_count: int = 10, min_share: float = 0.5) -> DataFrame:
    latest = latest_by_key(read_batches(spark, f"{out_dir}/changes", CAPS_SCHEMA), ["word_lower"], ["total_count", "capitalized_count"])
    t, c = F.col("total_count"), F.col("capitalized_count")
    return latest.where((t > F.lit(min_count)) & (c / t > F.lit(min_share)))
