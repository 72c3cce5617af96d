"""Live candles and per-side aggregates over a stream of trade files.

The stream aggregates with no watermark: rows arrive out of time order, some
days late, and none may be dropped, so each (pair, bucket) state stays in the
checkpointed state store.  Every micro-batch emits the buckets it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.times import micros_to_ntz
from tessera.operators.candles import bucketed, candle_aggregates, candle_columns, notional
from tessera.operators.sides import trade_type
from tessera.sources.trades import TICK_SCHEMA
from tessera.streaming.common import file_stream, latest_by_key, read_batches, run_to_end, write_batch

CANDLE_SCHEMA = T.StructType(
    [T.StructField("pair", T.StringType()), T.StructField("timestamp", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in ("high", "low", "open", "close", "random")]
    + [T.StructField("num_trades", T.LongType()), T.StructField("volume", T.DoubleType())]
)

SIDE_SCHEMA = T.StructType(
    [T.StructField("pair", T.StringType()), T.StructField("trade_type", T.StringType()), T.StructField("timestamp", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in ("price", "quantity", "quote_qty")]
    + [T.StructField("num_trades", T.LongType())]
)


def tick_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, TICK_SCHEMA, glob, max_files_per_trigger)


def stream_candles(ticks: DataFrame, interval: str, out_dir: str, checkpoint: str, seed: int = 42) -> None:
    """Run the candle aggregation over everything available, writing changed candles per micro-batch."""
    rows, _ = bucketed(ticks, interval, ("pair",))
    agg = rows.groupBy("pair", "_bucket").agg(*candle_aggregates(seed)).select(*candle_columns(["pair"]))
    run_to_end(agg, checkpoint, lambda df, bid: write_batch(df, f"{out_dir}/changes", bid))


def read_stream_candles(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = read_batches(spark, f"{out_dir}/changes", CANDLE_SCHEMA)
    return latest_by_key(changes, ["pair", "timestamp"], [f.name for f in CANDLE_SCHEMA.fields[2:]])


def stream_side_vwap(ticks: DataFrame, interval: str, out_dir: str, checkpoint: str) -> None:
    """Run the per-side aggregation over everything available, writing changed rows per micro-batch."""
    rows, _ = bucketed(ticks, interval, ("pair",), extra=["is_buyer_maker"])
    rows = rows.withColumn("trade_type", trade_type(F.col("is_buyer_maker")))
    price, qty = F.col("price"), F.col("quantity")
    agg = rows.groupBy("pair", "trade_type", "_bucket").agg(
        F.sum(qty).alias("_q"), F.sum(notional(price, qty)).alias("_qq"), F.count(F.lit(1)).alias("num_trades")
    )
    q = F.coalesce(F.col("_q").cast("double"), F.lit(0.0))
    qq = F.coalesce(F.col("_qq").cast("double"), F.lit(0.0))
    out = agg.select(
        "pair", "trade_type", micros_to_ntz(F.col("_bucket")).alias("timestamp"),
        F.when(q != 0, qq / q).alias("price"), q.alias("quantity"), qq.alias("quote_qty"),
        F.col("num_trades").cast("long"),
    )
    run_to_end(out, checkpoint, lambda df, bid: write_batch(df, f"{out_dir}/changes", bid))


def read_stream_side_vwap(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = read_batches(spark, f"{out_dir}/changes", SIDE_SCHEMA)
    return latest_by_key(changes, ["pair", "trade_type", "timestamp"], ["price", "quantity", "quote_qty", "num_trades"])
