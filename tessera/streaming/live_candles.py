"""Hourly candles published while archives arrive, and corrected for trades that land late.

A trade is late if its file landed four days or more after its own UTC day began.  Trades on time go into live
candles, late ones into a correction table.  Candles of days that can still get trades on time are the
only state: each micro-batch takes it over from the one before, and moves days that are over to ``closed``.
Files may be read in any order.  Trades that are on time, but read after their day closed, add a candle to ``closed``,
and readers merge the candles of an hour.

Every table has a folder per micro-batch, which a repeated batch replaces:
``open`` (the state), ``closed``, ``corrections`` (late trades) and ``clock`` (the latest landing time seen).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.intervals import UNIT_MICROS
from tessera.functions.times import bucket_start, micros_to_ntz
from tessera.operators.partial_candles import PARTIAL_SCHEMA, finished, merged, merging, partial_candles
from tessera.sources.archives import decode_archives, trade_rows
from tessera.sources.files import exists, list_dirs, remove_own
from tessera.sources.trades import TICK_SCHEMA
from tessera.streaming.common import read_batches, run_to_end, write_batch

INTERVAL = "1h"
DAY = UNIT_MICROS["d"]
#: Time from the start of a day after which its trades are late.
DEADLINE = 4 * DAY

#: Columns of the correction table.
LATE_TRADES = T.StructType([f for f in TICK_SCHEMA if f.name in ("pair", "trade_id", "price", "quantity", "timestamp")])


def stream_live_candles(archives: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Take in every archive that has arrived, in micro-batches."""
    spark, out = archives.sparkSession, out_dir.rstrip("/")
    written: list[int] = []

    def handle(batch: DataFrame, number: int) -> None:
        decoded = decode_archives(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            landed = decoded.agg(F.max("mtime")).first()[0]
            clock = max(landed or 0, _clock(spark, out, number - 1))
            trades = trade_rows(decoded, with_source=True)
            late = F.col("mtime") >= bucket_start("timestamp", DAY) + DEADLINE
            live = partial_candles(trades.where(~late), INTERVAL)
            candles = merged(live.unionByName(_open(spark, out, number - 1))).persist(StorageLevel.MEMORY_AND_DISK)
            over = bucket_start("bucket", DAY) + DEADLINE <= clock
            write_batch(candles.where(~over), f"{out}/open", number)
            write_batch(candles.where(over), f"{out}/closed", number)
            write_batch(trades.where(late).select(*LATE_TRADES.fieldNames()), f"{out}/corrections", number)
            write_batch(spark.range(1).select(F.lit(clock).alias("clock")), f"{out}/clock", number)
            candles.unpersist()
        finally:
            decoded.unpersist()
        written.append(number)
        if number - 2 in written:  # no restart can need it any more
            remove_own(spark, f"{out}/open/batch_id={number - 2}")

    run_to_end(archives, checkpoint, handle, output_mode="append")


def read_live_candles(spark: SparkSession, out_dir: str) -> DataFrame:
    """The candles of trades on time, as published so far."""
    return finished(merged(_live(spark, out_dir.rstrip("/"))))


def read_corrected_candles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Candles of all trades, beside the live ones (``live_``) and the number of late trades."""
    out = out_dir.rstrip("/")
    late = partial_candles(read_batches(spark, f"{out}/corrections", LATE_TRADES), INTERVAL)
    both = _live(spark, out).withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
    groups = both.groupBy("pair", "bucket").agg(F.struct(*merging()).alias("all"), F.struct(*merging(~F.col("late"))).alias("live"))

    sources = {"high": "high", "low": "low", "open": "first.price", "close": "last.price", "num_trades": "num_trades", "volume": "volume"}
    return groups.select(
        "pair", micros_to_ntz("bucket").alias("timestamp"),
        *(F.col(f"live.{source}").alias(f"live_{name}") for name, source in sources.items()),
        *(F.col(f"all.{source}").alias(name) for name, source in sources.items()),
        (F.col("all.num_trades") - F.col("live.num_trades")).alias("late_trades"),
    )


def _clock(spark: SparkSession, out: str, number: int) -> int:
    """The latest landing time up to a micro-batch."""
    path = f"{out}/clock/batch_id={number}"
    return spark.read.parquet(path).first().clock if exists(spark, path) else 0


def _open(spark: SparkSession, out: str, number: int) -> DataFrame:
    """The candles that a micro-batch left open."""
    path = f"{out}/open/batch_id={number}"
    return spark.read.schema(PARTIAL_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], PARTIAL_SCHEMA)


def _live(spark: SparkSession, out: str) -> DataFrame:
    """Closed and open candles as of the last micro-batch that wrote its clock, which it does last."""
    last = max((int(name.split("=")[1]) for name in list_dirs(spark, f"{out}/clock")), default=-1)
    closed = read_batches(spark, f"{out}/closed", PARTIAL_SCHEMA).where(F.col("batch_id") <= last).drop("batch_id")
    return closed.unionByName(_open(spark, out, last))
