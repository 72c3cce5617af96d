"""How closely the daily price moves of two pairs follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def return_correlations(closes: DataFrame) -> DataFrame:
    """Pearson correlation of the daily log returns of every two pairs, over the days on which both have one.

    ``closes`` holds ``pair``, ``day`` and ``close``, one row per pair and day.  A return needs positive closes on two calendar days in a row.
    ``correlation`` is null for fewer than two common days, and where a pair's returns are all equal on them.
    """
    known = closes.where(F.col("close") > 0)
    earlier = known.select("pair", F.date_add("day", 1).alias("day"), F.col("close").alias("before"))
    returns = materialize(known.join(earlier, ["pair", "day"]).select("pair", "day", F.ln(F.col("close") / F.col("before")).alias("r")), "returns")
    others = returns.select(F.col("pair").alias("second_pair"), "day", F.col("r").alias("s"))
    both = returns.withColumnRenamed("pair", "first_pair").join(others, "day").where(F.col("first_pair") < F.col("second_pair"))
    found = both.groupBy("first_pair", "second_pair").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop("r", "s").alias("together"),
        (F.stddev_pop("r") * F.stddev_pop("s")).alias("apart"),
        ((F.min("r") < F.max("r")) & (F.min("s") < F.max("s"))).alias("moving"),
    )
    return found.select("first_pair", "second_pair", "days", F.when(F.col("moving"), F.try_divide("together", "apart")).alias("correlation"))
