"""Stored and combined sketches of trades: price quantiles for any span of days, and trades that two tables share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.times import micros_to_ntz

#: Size of a price sketch.  Ranks are off by about 0.3 % of the prices; up to this many prices are kept whole.
PRICE_SKETCH = 1000
#: Size of an id sketch, as a power of two.  Estimates are off by about 0.4 %; up to this many ids are counted exactly.
ID_SKETCH = 16


def daily_price_sketches(trades: DataFrame) -> DataFrame:
    """One sketch of the known prices of each pair and UTC day, with their number.  Trades without a time do not count."""
    priced = trades.where(F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("pair", F.to_date(micros_to_ntz("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_prices"), F.kll_sketch_agg_double(F.col("price").cast("double"), PRICE_SKETCH).alias("prices")
    )


def price_quartiles(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Quartiles of each pair's prices in every span of days (``first_day`` to ``last_day``, inclusive), from daily sketches."""
    asked = spans.distinct().where(F.col("first_day") <= F.col("last_day"))
    days = asked.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = sketches.join(days, "day").groupBy("first_day", "last_day", "pair").agg(
        F.sum("n_prices").alias("n_prices"), F.kll_merge_agg_double("prices", PRICE_SKETCH).alias("prices")
    )
    shares = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return merged.select(
        "first_day", "last_day", "pair", "n_prices",
        *(F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name) for name, share in shares.items()),
    )


def shared_trades(ticks: DataFrame, landed: DataFrame, covered: DataFrame) -> DataFrame:
    """About how many distinct trades of each pair ``ticks`` holds, ``landed`` holds, and both do.

    Only trades on the pairs and UTC days in ``covered`` count.  Ids are never shuffled, only their sketches.
    """

    def side(trades: DataFrame, name: str) -> DataFrame:
        return trades.select("pair", F.to_date(micros_to_ntz("timestamp")).alias("day"), F.col("trade_id").alias(name))

    both = side(ticks, "tick").unionByName(side(landed, "archived"), allowMissingColumns=True)
    sketched = both.join(covered.select("pair", "day").distinct(), ["pair", "day"]).groupBy("pair").agg(
        F.theta_sketch_agg("tick", ID_SKETCH).alias("ticks"), F.theta_sketch_agg("archived", ID_SKETCH).alias("archived")
    )
    return sketched.select(
        "pair",
        F.theta_sketch_estimate("ticks").alias("tick_trades"),
        F.theta_sketch_estimate("archived").alias("archive_trades"),
        F.theta_sketch_estimate(F.theta_intersection("ticks", "archived")).alias("shared_trades"),
    )
