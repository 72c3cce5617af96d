"""Candles that can be stored unfinished and merged later, with each other or into coarser ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.intervals import parse_interval
from tessera.functions.ordering import seeded_rank
from tessera.functions.times import bucket_start, micros_to_ntz
from tessera.operators.candles import notional

#: A stored candle: its bucket's start in epoch microseconds, and what later candles need to know to be merged with it.
_TRADE = T.StructType([T.StructField("t", T.LongType()), T.StructField("id", T.LongType()), T.StructField("price", T.DoubleType())])
PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("pair", T.StringType()), T.StructField("bucket", T.LongType()),
        T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
        T.StructField("first", _TRADE), T.StructField("last", _TRADE), T.StructField("pick", _TRADE),
        T.StructField("num_trades", T.LongType()), T.StructField("volume", T.DoubleType()),
    ]
)


def partial_candles(trades: DataFrame, interval: str, seed: int = 42) -> DataFrame:
    """Mergeable candles per pair of trades whose ``timestamp`` is in epoch microseconds; those without one are left out.

    The trade that gives ``random`` is picked by a rank that does not depend on the interval, so that
    the pick of a merged candle is one of all its trades.
    """
    price, at, trade = F.col("price"), F.col("timestamp"), F.col("trade_id")

    def keyed(key: Column) -> Column:
        return F.struct(key.alias("t"), trade.alias("id"), price.alias("price"))

    rows = trades.where(at.isNotNull())
    return rows.groupBy("pair", bucket_start(at, parse_interval(interval)).alias("bucket")).agg(
        F.max(price).alias("high"), F.min(price).alias("low"), F.min(keyed(at)).alias("first"), F.max(keyed(at)).alias("last"),
        F.min(keyed(seeded_rank(trade, at, seed))).alias("pick"), F.count(price).alias("num_trades"),
        F.coalesce(F.sum(notional(price, F.col("quantity"))), F.lit(0.0)).alias("volume"),
    )


def merged(partials: DataFrame, by: Sequence[str] = ("pair", "bucket")) -> DataFrame:
    """One candle of all partial ones that agree in ``by``."""
    return partials.groupBy(*by).agg(*merging())


def merging(where: Column | None = None) -> list[Column]:
    """The aggregates that merge partial candles, or only those that satisfy ``where``."""

    def of(name: str) -> Column:
        return F.col(name) if where is None else F.when(where, F.col(name))

    return [
        *(how(of(name)).alias(name) for name, how in (("high", F.max), ("low", F.min), ("first", F.min), ("last", F.max), ("pick", F.min))),
        *(F.coalesce(F.sum(of(name)), F.lit(0)).alias(name) for name in ("num_trades", "volume")),
    ]


def finished(partials: DataFrame, by: Sequence[str] = ("pair",)) -> DataFrame:
    """Partial candles with the columns of ordinary ones."""
    return partials.select(
        *by, micros_to_ntz("bucket").alias("timestamp"), "high", "low", F.col("first.price").alias("open"), F.col("last.price").alias("close"),
        F.col("pick.price").alias("random"), "num_trades", "volume",
    )
