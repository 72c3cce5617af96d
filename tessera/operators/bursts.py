"""Bursts of trading: runs of a pair's trades that follow each other closely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.intervals import parse_interval
from tessera.functions.ordering import time_id_key
from tessera.functions.times import bucket_start, micros_to_ntz
from tessera.operators.candles import notional


def trading_bursts(trades: DataFrame, gap: str = "5m", piece: str = "1h") -> DataFrame:
    """Longest runs of two or more trades of a pair, each less than ``gap`` after the one before.

    Copies of a trade, which are alike, count once; trades without a time do not count.  ``open`` and ``close`` are
    the prices of the first and last trade, even if null.

    Sessions are found inside pieces of time first, so that a busy pair is spread over many tasks.
    Those that reach into the next piece are then joined, with one row per session left.
    """
    apart = parse_interval(gap)
    rows = trades.where(F.col("timestamp").isNotNull()).select(
        "pair", "trade_id", "timestamp", "price", notional(F.col("price"), F.col("quantity")).alias("value"),
        bucket_start("timestamp", parse_interval(piece)).alias("piece"),
    )
    distinct = rows.repartition("pair", "piece").dropDuplicates(["pair", "piece", "trade_id"])
    order = time_id_key(F.col("timestamp"), F.col("trade_id"))
    sessions = (
        distinct.groupBy("pair", "piece", F.session_window(micros_to_ntz("timestamp"), _lasting(F.lit(0), apart)).alias("session"))
        .agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"),
            F.min_by("price", order).alias("open"), F.max_by("price", order).alias("close"), F.sum("value").alias("value"),
        )
        .drop("session")
    )
    whole = F.session_window(micros_to_ntz("first"), _lasting(F.col("last") - F.col("first"), apart))
    bursts = sessions.groupBy("pair", whole.alias("session")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("num_trades"),
        F.min_by("open", "first").alias("open"), F.max_by("close", "last").alias("close"), F.sum("value").alias("value"),
    )
    return bursts.where(F.col("num_trades") > 1).select(
        "pair", micros_to_ntz("first").alias("start"), micros_to_ntz("last").alias("end"), "num_trades", "open", "close",
        F.coalesce("value", F.lit(0.0)).alias("volume"),
    )


def _lasting(length: Column, apart: int) -> Column:
    """How long a session stays open.  One that starts exactly at another's end joins it, hence a microsecond less."""
    return F.concat((length + apart - 1).cast("string"), F.lit(" microseconds"))
