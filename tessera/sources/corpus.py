"""The encyclopedia dump: one ``url<TAB>title<TAB>text`` line per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scan_corpus(lines: DataFrame, id_cols: tuple[str, ...] = ("shard", "line_no"), value_col: str = "value") -> DataFrame:
    """Split each raw line at every tab into url, title and text.

    A missing field is null and fields after the third are dropped; nothing is
    trimmed.  The identity columns are kept, so repeated lines stay separate rows.
    """
    parts = F.split(F.col(value_col), "\t", -1)
    return lines.select(
        *id_cols,
        F.get(parts, 0).alias("url"),
        F.get(parts, 1).alias("title"),
        F.get(parts, 2).alias("text"),
    )


def read_dump(spark, paths) -> DataFrame:
    """Lines of raw dump files with a stable identity: ``shard`` (the file's path), ``line_no`` (from 0) and ``value``.

    Lines end at LF, CR or CRLF.  Large files are read in splits by several tasks.  Only the
    numbers of lines in earlier splits of a file are needed to number those of a split.  They are sent
    to all tasks, one small row per split (of 128 MB by default), so the texts are not shuffled.  A byte-order mark at the start of a file is dropped.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(paths).select(
        F.col("_metadata.file_path").alias("shard"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    splits = lines.groupBy("shard", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("shard").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("shard", "_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(F.broadcast(shifts), ["shard", "_start"]).select("shard", (F.col("_id") + F.col("_shift")).alias("line_no"), "value")


def read_corpus(spark, paths) -> DataFrame:
    """Raw dump files as documents: (shard, line_no, url, title, text)."""
    return scan_corpus(read_dump(spark, paths))
