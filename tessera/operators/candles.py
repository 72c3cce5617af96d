"""OHLC candles over tumbling, left-closed, epoch-aligned time buckets.

One aggregate on ``(by..., bucket)``: every measure (max, min, count, sum, and
first/last/seeded pick through struct order keys) has a partial form, so only
one small partial row per group and map task crosses the shuffle.  A hot pair is
split over its buckets and pre-aggregated before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.intervals import parse_interval
from tessera.functions.ordering import pick_key, time_id_key
from tessera.functions.times import bucket_start, micros_to_ntz, ntz_to_micros

CANDLE_MEASURES = ["high", "low", "open", "close", "random", "num_trades", "volume"]


def event_micros(df: DataFrame, time_col: str) -> Column:
    """The event time of each row in epoch microseconds, whatever its stored type."""
    dtype = df.schema[time_col].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return ntz_to_micros(F.col(time_col).cast("timestamp_ntz"))
    return F.col(time_col).cast("long")


def bucketed(
    trades: DataFrame,
    interval: str,
    by: Sequence[str] = ("pair",),
    time_col: str = "timestamp",
    extra: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Rows with a known time, tagged with bucket start (``_bucket``) and offset (``_offset``)."""
    micros = parse_interval(interval)
    ts = event_micros(trades, time_col)
    cols = list(dict.fromkeys([*by, "trade_id", "price", "quantity", *extra]))
    rows = trades.select(*cols, ts.alias("_ts")).where(F.col("_ts").isNotNull())
    rows = rows.select(
        *cols,
        bucket_start(F.col("_ts"), micros).alias("_bucket"),
        F.pmod(F.col("_ts"), F.lit(micros)).alias("_offset"),
    )
    return rows, micros


def notional(price: Column, quantity: Column) -> Column:
    """price * quantity where both are known, else null (so sums skip the row)."""
    return F.when(price.isNotNull() & quantity.isNotNull(), price * quantity)


def candle_aggregates(seed: int) -> list[Column]:
    price, qty = F.col("price"), F.col("quantity")
    order = time_id_key(F.col("_offset"), F.col("trade_id"))
    return [
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.min_by(price, order).alias("open"),
        F.max_by(price, order).alias("close"),
        F.min_by(price, pick_key(F.col("trade_id"), F.col("_offset"), seed)).alias("random"),
        F.count(price).alias("num_trades"),
        F.sum(notional(price, qty)).alias("_volume"),
    ]


def candle_columns(by: Sequence[str]) -> list[Column]:
    return [
        *[F.col(c) for c in by],
        micros_to_ntz(F.col("_bucket")).alias("timestamp"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("open").cast("double").alias("open"),
        F.col("close").cast("double").alias("close"),
        F.col("random").cast("double").alias("random"),
        F.col("num_trades").cast("long").alias("num_trades"),
        F.coalesce(F.col("_volume").cast("double"), F.lit(0.0)).alias("volume"),
    ]


def candles(
    trades: DataFrame,
    interval: str,
    by: Sequence[str] = ("pair",),
    seed: int = 42,
    time_col: str = "timestamp",
    ordered: bool = False,
) -> DataFrame:
    """Candles per ``by`` keys and non-empty bucket.

    ``high``/``low`` are max/min of known prices; ``open``/``close`` the price of the
    first/last row by (time, trade_id) even when that price is null; ``random`` the
    price of one row chosen by a seeded hash of its trade id; ``num_trades`` counts
    known prices; ``volume`` sums price * quantity where both are known (0 if none).
    Rows without a time are dropped; repeated rows count each time.  Decimal
    inputs are summed exactly and cast to double at the end.
    """
    by = list(by)
    rows, _ = bucketed(trades, interval, by, time_col)
    out = rows.groupBy(*by, "_bucket").agg(*candle_aggregates(seed)).select(*candle_columns(by))
    if ordered:
        out = out.orderBy(*by, "timestamp")
    return out
