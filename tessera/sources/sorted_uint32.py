"""Integers sorted over a whole set of files: joined in order of their names, the files hold one ascending sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import exists
from tessera.sources.uint32_files import list_value_files, read_uint32, write_uint32


def write_sorted(values: DataFrame, folder: str, column: str = "value", tie: str = "index") -> None:
    """Write ``column`` in ascending order as headerless big-endian files, one per range of values.

    ``tie`` tells equal values apart, so that a very common one may fill several files instead of one task.
    """
    write_uint32(values.select(column, tie).repartitionByRange(column, tie).sortWithinPartitions(column), folder, column)


def read_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every value with its place in the whole sequence (``position``, from 0).  No rows if nothing was written."""
    files = list_value_files(folder) if exists(spark, folder) else []
    if not files:
        return spark.createDataFrame([], "position long, value long")
    starts, before = [], 0
    for uri, _, size in files:  # in order of their names
        starts.append((uri, before))
        before += size // 4
    # One small row per file, from the folder's listing.
    begins = F.broadcast(spark.createDataFrame(starts, "path string, before long"))
    return read_uint32(spark, folder).join(begins, "path").select((F.col("before") + F.col("index")).alias("position"), "value")
