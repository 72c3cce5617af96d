"""Derived per-pair series: gap-filled candles, returns, order-flow imbalance, daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.intervals import parse_interval
from tessera.functions.times import micros_to_ntz, ntz_to_micros
from tessera.operators.candles import bucketed, candle_aggregates, candles, notional
from tessera.operators.sides import trade_type


def within_span(trades: DataFrame, start_micros: int, end_micros: int, time_col: str = "timestamp") -> DataFrame:
    """Rows whose epoch-microsecond time lies in [start, end)."""
    t = F.col(time_col)
    return trades.where((t >= F.lit(start_micros)) & (t < F.lit(end_micros)))


def gap_filled_candles(trades: DataFrame, interval: str = "1h", seed: int = 42) -> DataFrame:
    """Candles per pair with every empty bucket between its first and last filled.

    An empty bucket has num_trades 0, volume 0, random null, and open, high, low and
    close equal to the close of the pair's latest earlier non-empty bucket (null if
    that close is null); ``filled`` marks exactly the empty buckets.  The window
    runs over one row per pair and bucket, so its size follows the time span, not
    the number of trades.
    """
    micros = parse_interval(interval)
    c = candles(trades, interval, ("pair",), seed)
    start = ntz_to_micros(F.col("timestamp"))
    following = F.lead(start).over(Window.partitionBy("pair").orderBy("timestamp"))
    spans = c.withColumns({"_own": start, "_last": F.coalesce(following - F.lit(micros), start)})
    buckets = spans.withColumn("_b", F.explode(F.sequence("_own", "_last", F.lit(micros))))
    filled = F.col("_b") > F.col("_own")
    close = F.col("close")
    return buckets.select(
        "pair",
        micros_to_ntz(F.col("_b")).alias("timestamp"),
        *(F.when(filled, close).otherwise(F.col(name)).alias(name) for name in ("high", "low", "open", "close")),
        F.when(~filled, F.col("random")).alias("random"),
        F.when(filled, F.lit(0)).otherwise(F.col("num_trades")).cast("long").alias("num_trades"),
        F.when(filled, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        filled.alias("filled"),
    )


def candle_returns(trades: DataFrame, interval: str = "1h", seed: int = 42) -> DataFrame:
    """Close-to-close log returns between consecutive non-empty buckets of each pair.

    ``gap_hours`` counts whole hours between the two bucket starts; buckets are not
    filled, so a return may span empty ones.
    """
    c = candles(trades, interval, ("pair",), seed).select("pair", "timestamp", "close")
    w = Window.partitionBy("pair").orderBy("timestamp")
    prev_close = F.lag("close").over(w)
    prev_ts = F.lag("timestamp").over(w)
    r = c.select("pair", "timestamp", "close", prev_close.alias("prev_close"), prev_ts.alias("_prev_ts"))
    positive = (F.col("close") > 0) & (F.col("prev_close") > 0)
    return r.select(
        "pair",
        "timestamp",
        "close",
        "prev_close",
        F.when(positive, F.log(F.col("close") / F.col("prev_close"))).alias("log_return"),
        F.timestamp_diff("HOUR", F.col("_prev_ts"), F.col("timestamp")).cast("long").alias("gap_hours"),
    )


def side_imbalance(trades: DataFrame, interval: str = "1h") -> DataFrame:
    """Order-flow imbalance between maker-buyer and maker-seller quantity per pair and bucket.

    Computed in one aggregate over the trades (both sides at once), which equals
    pivoting the per-side VWAP table without its extra shuffle.
    """
    rows, _ = bucketed(trades, interval, ("pair",), extra=["is_buyer_maker"])
    side = trade_type(F.col("is_buyer_maker"))
    buyer = side == F.lit("buyer")
    agg = rows.groupBy("pair", "_bucket").agg(
        F.sum(F.when(buyer, F.col("quantity"))).alias("_bq"),
        F.sum(F.when(~buyer, F.col("quantity"))).alias("_sq"),
        F.count_if(buyer).alias("buyer_trades"),
        F.count_if(~buyer).alias("seller_trades"),
    )
    b = F.coalesce(F.col("_bq").cast("double"), F.lit(0.0))
    s = F.coalesce(F.col("_sq").cast("double"), F.lit(0.0))
    return agg.select(
        "pair",
        micros_to_ntz(F.col("_bucket")).alias("timestamp"),
        b.alias("buyer_quantity"),
        s.alias("seller_quantity"),
        F.when((b + s) != 0, (b - s) / (b + s)).alias("imbalance"),
        F.col("buyer_trades").cast("long"),
        F.col("seller_trades").cast("long"),
    )


def pair_daily_summary(trades: DataFrame, seed: int = 42) -> DataFrame:
    """Each pair's UTC day: daily candle prices, count and volume, plus both sides' VWAP and quantity.

    One aggregate computes the candle measures and the per-side sums together.
    """
    rows, _ = bucketed(trades, "1d", ("pair",), extra=["is_buyer_maker"])
    buyer = trade_type(F.col("is_buyer_maker")) == F.lit("buyer")
    price, qty = F.col("price"), F.col("quantity")
    agg = rows.groupBy("pair", "_bucket").agg(
        *candle_aggregates(seed),
        F.sum(F.when(buyer, qty)).alias("_bq"),
        F.sum(F.when(buyer, notional(price, qty))).alias("_bqq"),
        F.sum(F.when(~buyer, qty)).alias("_sq"),
        F.sum(F.when(~buyer, notional(price, qty))).alias("_sqq"),
    )

    def vwap(qq: str, q: str):
        qd, qqd = F.coalesce(F.col(q).cast("double"), F.lit(0.0)), F.coalesce(F.col(qq).cast("double"), F.lit(0.0))
        return F.when(qd != 0, qqd / qd)

    return agg.select(
        "pair",
        micros_to_ntz(F.col("_bucket")).cast("date").alias("day"),
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("close").cast("double").alias("close"),
        F.col("num_trades").cast("long").alias("num_trades"),
        F.coalesce(F.col("_volume").cast("double"), F.lit(0.0)).alias("volume"),
        vwap("_bqq", "_bq").alias("buyer_vwap"),
        F.coalesce(F.col("_bq").cast("double"), F.lit(0.0)).alias("buyer_quantity"),
        vwap("_sqq", "_sq").alias("seller_vwap"),
        F.coalesce(F.col("_sq").cast("double"), F.lit(0.0)).alias("seller_quantity"),
    )
