"""Integer-file reports over the ``int_blocks`` table, one function per report, each ``(spark, tables_dir)``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import integers as ops
from tessera.plans.tables import read_table
from tessera.session import fresh_dir, materialize
from tessera.sources import int_blocks as ib
from tessera.sources.files import below
from tessera.sources.sorted_uint32 import read_sorted, write_sorted
from tessera.sources.uint32_files import aligned_ranges, file_ranges, list_files, range_partials, read_uint32, write_uint32


log = logging.getLogger("tessera.integers")


def _blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "int_blocks")


def _checked(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Blocks of valid files, and the status of every file, which needs only block lengths."""
    blocks = _blocks(spark, tables_dir)
    status = ib.file_status(blocks)
    return ib.valid_blocks(blocks, status), status


def _values(spark: SparkSession, tables_dir: str) -> DataFrame:
    vblocks, _ = _checked(spark, tables_dir)
    return ib.block_values(vblocks)


def uint32_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of every valid file.  Refused files are all named in a table, see refused_files."""
    refused = refused_files(spark, tables_dir)
    count = refused.count()
    if count:
        log.error("refused %d files, named in %s", count, refused.inputFiles()[0].rpartition("/")[0])
    return _values(spark, tables_dir)


def refused_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A written table with an error for each file that cannot be read: its path, status and length."""
    status = ib.file_status(_blocks(spark, tables_dir))
    return materialize(status.where(F.col("status") != "ok").select("path", "status", "file_length"), "refused-files")


def uint32_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ib.file_status(_blocks(spark, tables_dir))


def uint32_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    partials = ib.block_partials(_checked(spark, tables_dir)[0])
    return ops.merge_partials(partials).select("total_sum", "min_value", "max_value")


def uint32_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    partials = ib.block_partials(_checked(spark, tables_dir)[0])
    return ops.merge_partials(partials, ("path",)).select("path", "n_values", "total_sum", "min_value", "max_value")


def uint32_write_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = fresh_dir(spark, "uint32-files")
    write_uint32(_values(spark, tables_dir), target)
    return read_uint32(spark, target, columns=("value",))


def uint32_global_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All values of the valid files in one ascending sequence, written as files of the same format and read back."""
    target = fresh_dir(spark, "uint32-sorted")
    write_sorted(_values(spark, tables_dir), target)
    return read_sorted(spark, target)


def uint32_approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_quantiles(ib.plain_values(_checked(spark, tables_dir)[0]))


def uint32_approx_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct(ib.plain_values(_checked(spark, tables_dir)[0]))


def uint32_exact_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    vblocks, status = _checked(spark, tables_dir)
    n = status.agg(F.sum("n_values")).first()[0] or 0
    return ops.lower_median_of_halves(spark, int(n), lambda high: ib.half_counts(vblocks, high))


def uint32_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_byte_histogram(ib.half_counts(_checked(spark, tables_dir)[0]), "half", bits=16, n="n")


def uint32_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Exact sum, min and max of real uint32 files under ``path`` (the file-based form of uint32_stats).

    Files are read in parallel byte ranges aligned to 4 bytes; each range is
    reduced in its task and the partials are merged exactly.
    """
    partials = range_partials(file_ranges(spark, path))
    return ops.merge_partials(partials).select("total_sum", "min_value", "max_value")


def uint32_stats_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Length, status and exact statistics of every real uint32 file below ``folder``, by its path there.

    Empty and misaligned files are refused: they have a status and no statistics, and none of
    their values is read.  The others are read in parallel byte ranges.
    """
    files = list_files(spark, folder)
    status = F.when(F.col("length") == 0, "empty").when(F.pmod("length", F.lit(4)) != 0, "misaligned").otherwise("ok")
    listed = files.withColumn("status", status)
    totals = ops.merge_partials(range_partials(aligned_ranges(listed.where("status = 'ok'"))), ("path",))
    return listed.join(totals, "path", "left").select(
        below(F.col("path"), folder).alias("path"), F.col("length").alias("size"), "status", "n_values", "total_sum", "min_value", "max_value"
    )
