"""Trade tables: the typed schema and multi-file Parquet scans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.files import require_nonempty_files

# The seven columns of an exchange trade print, as the daily archives hold them.
TRADE_COLUMNS = ["trade_id", "price", "quantity", "quote_qty", "timestamp", "is_buyer_maker", "is_best_match"]

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("quote_qty", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("is_best_match", T.BooleanType()),
    ]
)

TICK_SCHEMA = T.StructType([T.StructField("pair", T.StringType())] + TRADE_SCHEMA.fields)


def read_trade_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Scan several trade Parquet files as one table.

    Every listed path is checked first: a missing path or one holding zero bytes
    fails the job with an error naming it, before any data is read.  Rows of all
    files are concatenated as stored, duplicates kept.
    """
    items = require_nonempty_files(spark, paths)
    return spark.read.parquet(*items)
