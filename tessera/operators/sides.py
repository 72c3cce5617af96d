"""Maker-side labels and volume-weighted prices per side and bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.times import micros_to_ntz
from tessera.operators.candles import bucketed, notional


def trade_type(is_buyer_maker: Column) -> Column:
    """'buyer' when the buyer was the resting (maker) order, else 'seller' (null included)."""
    return F.when(is_buyer_maker, F.lit("buyer")).otherwise(F.lit("seller"))


def with_trade_type(trades: DataFrame) -> DataFrame:
    return trades.withColumn("trade_type", trade_type(F.col("is_buyer_maker")))


def side_vwap(
    trades: DataFrame,
    interval: str,
    by: Sequence[str] = ("pair",),
    time_col: str = "timestamp",
    ordered: bool = False,
) -> DataFrame:
    """VWAP, quantity, notional and trade count per ``by`` keys, maker side and bucket.

    ``quantity`` sums known quantities; ``quote_qty`` sums price * quantity where both
    are known (the stored quote quantity is ignored); ``price`` is their ratio, null
    when the quantity is 0; ``num_trades`` counts every row.  The notional is summed
    once and divided afterwards.
    """
    by = list(by)
    rows, _ = bucketed(trades, interval, by, time_col, extra=["is_buyer_maker"])
    rows = rows.withColumn("trade_type", trade_type(F.col("is_buyer_maker")))
    price, qty = F.col("price"), F.col("quantity")
    agg = rows.groupBy(*by, "trade_type", "_bucket").agg(
        F.sum(qty).alias("_q"),
        F.sum(notional(price, qty)).alias("_qq"),
        F.count(F.lit(1)).alias("num_trades"),
    )
    q = F.coalesce(F.col("_q").cast("double"), F.lit(0.0))
    qq = F.coalesce(F.col("_qq").cast("double"), F.lit(0.0))
    vwap = F.when(q != 0, qq / q)
    out = agg.select(
        *by,
        "trade_type",
        micros_to_ntz(F.col("_bucket")).alias("timestamp"),
        vwap.alias("price"),
        q.alias("quantity"),
        qq.alias("quote_qty"),
        F.col("num_trades").cast("long"),
    )
    if ordered:
        out = out.orderBy(*by, "timestamp", "trade_type")
    return out
