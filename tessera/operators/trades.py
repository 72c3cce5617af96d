"""Row-level trade operators: event time, side labels, de-duplication, quarantine, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.times import micros_to_ntz
from tessera.operators.sides import trade_type
from tessera.sources.trades import TRADE_COLUMNS

# Trading span of the tick tables, 2025-01-01 to 2025-04-01, in epoch microseconds.
SPAN_START_MICROS = 1735689600000000
SPAN_END_MICROS = 1743465600000000


def with_event_time(trades: DataFrame, col: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Add 1970-01-01 plus ``col`` microseconds as a zone-less timestamp (null stays null)."""
    return trades.withColumn(name, micros_to_ntz(F.col(col)))


def trade_event_times(trades: DataFrame) -> DataFrame:
    return trades.select("pair", "trade_id", "timestamp", micros_to_ntz(F.col("timestamp")).alias("event_time"))


def trade_sides(trades: DataFrame) -> DataFrame:
    return trades.select("pair", "trade_id", trade_type(F.col("is_buyer_maker")).alias("trade_type"))


def dedup_trades(trades: DataFrame) -> DataFrame:
    """One row per (pair, trade_id); copies are equal in every column, so any survivor will do.

    Planned as a hash aggregate on the key with a partial aggregate before the
    shuffle, so repeated prints collapse map-side and a hot pair spreads over its ids.
    """
    return trades.dropDuplicates(["pair", "trade_id"]).select("pair", *TRADE_COLUMNS)


def quarantine_reason(start_micros: int = SPAN_START_MICROS, end_micros: int = SPAN_END_MICROS):
    """First failing check: null_field, out_of_span (catches millisecond times), bad_value."""
    price, qty, ts = F.col("price"), F.col("quantity"), F.col("timestamp")
    return (
        F.when(price.isNull() | qty.isNull() | ts.isNull(), F.lit("null_field"))
        .when((ts < F.lit(start_micros)) | (ts >= F.lit(end_micros)), F.lit("out_of_span"))
        .when((price <= 0) | (qty < 0), F.lit("bad_value"))
    )


def tag_quarantine(trades: DataFrame, start_micros: int = SPAN_START_MICROS, end_micros: int = SPAN_END_MICROS) -> DataFrame:
    """Every row with a ``reason`` column: null for clean rows."""
    return trades.select("pair", *TRADE_COLUMNS, quarantine_reason(start_micros, end_micros).alias("reason"))


def price_quartiles_by_day(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per pair and UTC day, with the exact count of priced trades.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot pair-day is
    summarised map-side; rank error is at most 1/accuracy of the group size.
    """
    rows = trades.where(F.col("timestamp").isNotNull() & F.col("price").isNotNull()).select(
        "pair", micros_to_ntz(F.col("timestamp")).cast("date").alias("day"), "price"
    )
    agg = rows.groupBy("pair", "day").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "pair",
        "day",
        "n_prices",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def distinct_trades_approx(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct trade ids per pair."""
    return trades.groupBy("pair").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trade_id", rsd).alias("distinct_trades_approx"),
    )


def price_outliers(trades: DataFrame, factor: float) -> DataFrame:
    """Trades whose price is more than ``factor`` times off the exact lower median of their pair and UTC day.

    Each task first counts its equal prices, so the median of a busy pair needs no sort of all its trades.
    """
    priced = trades.where(F.col("timestamp").isNotNull() & F.col("price").isNotNull()).select(
        "pair", "trade_id", "timestamp", "price", micros_to_ntz("timestamp").cast("date").alias("day")
    )
    medians = priced.groupBy("pair", "day").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("median_price"))
    far = (F.col("price") > factor * F.col("median_price")) | (factor * F.col("price") < F.col("median_price"))
    return priced.join(medians, ["pair", "day"]).where(far).select("pair", "trade_id", "timestamp", "price", "day", "median_price")
