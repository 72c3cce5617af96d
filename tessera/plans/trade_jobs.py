"""Trade jobs: candles and side aggregates written as Parquet, daily summaries, clean tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.intervals import interval_name
from tessera.functions.times import micros_to_ntz
from tessera.operators.candles import candles
from tessera.operators.series import pair_daily_summary
from tessera.operators.sides import side_vwap
from tessera.operators.trades import dedup_trades, tag_quarantine
from tessera.session import materialize
from tessera.sources.layout import clustered_for_write
from tessera.sources.trades import TICK_SCHEMA, TRADE_COLUMNS, read_trade_files


def candle_job(
    spark: SparkSession,
    paths: str | Iterable[str],
    interval: str,
    out_dir: str,
    by: tuple[str, ...] = ("pair",),
    pair: str | None = None,
    seed: int = 42,
) -> str:
    """Validate the interval and inputs, build candles, write ``candles_{interval}.parquet``.

    With ``pair`` set, only that pair's trades are used and the output is one series
    without a pair column, ordered by time.
    """
    name = interval_name(interval)
    trades = read_trade_files(spark, paths)
    if pair is not None:
        trades = trades.where(F.col("pair") == F.lit(pair.strip().upper()))
        by = ()
    out = candles(trades, name, by, seed, ordered=not by)
    target = f"{out_dir.rstrip('/')}/candles_{name}.parquet"
    out.write.mode("overwrite").parquet(target)
    return target


def side_job(spark: SparkSession, paths: str | Iterable[str], interval: str, out_dir: str) -> str:
    """Validate the interval and inputs, build per-side aggregates, write ``trades_agg_{interval}.parquet``."""
    name = interval_name(interval)
    out = side_vwap(read_trade_files(spark, paths), name)
    target = f"{out_dir.rstrip('/')}/trades_agg_{name}.parquet"
    out.write.mode("overwrite").parquet(target)
    return target


def daily_summary_job(trades: DataFrame, target: str, seed: int = 42) -> DataFrame:
    """Write the per-pair daily summary partitioned by day and return it as read back."""
    summary = pair_daily_summary(trades, seed)
    summary.repartition("day").write.mode("overwrite").partitionBy("day").parquet(target)
    return read_daily_summary(trades.sparkSession, target)


DAILY_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("pair", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")]
    + [T.StructField("num_trades", T.LongType()), T.StructField("volume", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in ("buyer_vwap", "buyer_quantity", "seller_vwap", "seller_quantity")]
    + [T.StructField("day", T.DateType())]
)


def read_daily_summary(spark: SparkSession, target: str) -> DataFrame:
    df = spark.read.schema(DAILY_SUMMARY_SCHEMA).parquet(target)
    return df.select("pair", "day", *[c for c in DAILY_SUMMARY_SCHEMA.fieldNames() if c not in ("pair", "day")])


def dedup_job(trades: DataFrame, target: str) -> DataFrame:
    """Write the de-duplicated trade table and return it as read back."""
    dedup_trades(trades).write.mode("overwrite").parquet(target)
    return trades.sparkSession.read.schema(TICK_SCHEMA).parquet(target)


def quarantine_job(trades: DataFrame, clean_target: str, quarantine_target: str) -> DataFrame:
    """Split trades into a clean table and a quarantine table with reasons.

    The tagged rows are written once to the shared folder so the two writes do not
    re-read the input.
    """
    tagged = materialize(tag_quarantine(trades), "tagged-trades")
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_target)
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_target)
    return tagged


PARTITIONED_TICK_SCHEMA = T.StructType(
    [f for f in TICK_SCHEMA.fields if f.name != "pair"]
    + [T.StructField("event_time", T.TimestampNTZType()), T.StructField("pair", T.StringType()), T.StructField("day", T.DateType())]
)


def write_partitioned_trades(trades: DataFrame, target: str) -> None:
    """Write ticks partitioned by pair and UTC trade day, with a zone-less event time.

    Rows are range-clustered on (pair, day, trade_id) first: each task writes few
    folders and a hot pair-day is split across tasks.
    """
    rows = trades.select(
        "pair", *TRADE_COLUMNS, micros_to_ntz(F.col("timestamp")).alias("event_time")
    ).withColumn("day", F.col("event_time").cast("date"))
    clustered_for_write(rows, ["pair", "day"], ["trade_id"]).write.mode("overwrite").partitionBy("pair", "day").parquet(target)


def read_partitioned_trades(spark: SparkSession, target: str) -> DataFrame:
    """Read a folder written by write_partitioned_trades as one table, types as declared."""
    df = spark.read.schema(PARTITIONED_TICK_SCHEMA).parquet(target)
    return df.select("pair", *TRADE_COLUMNS, "event_time", "day")
