"""The latest earlier row of another series (as-of join), and trades valued in one common asset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.intervals import parse_interval
from tessera.functions.times import bucket_start


def with_latest(rows: DataFrame, marks: DataFrame, piece: str = "1h") -> DataFrame:
    """Add to every row the ``mark`` of its ``key`` that was last set at or before its ``timestamp``.

    ``marks`` holds ``key``, ``timestamp``, ``trade_id`` and ``mark``; of marks set at one time the greatest trade id counts, and null
    marks do not.  A row without a key, a time or an earlier mark gets null.

    Rows and marks are sorted together within pieces of time, so that no key's whole history meets in one task.
    Each piece starts with the last mark of those before it, found from one small row per key and piece.
    """
    length = parse_interval(piece)
    known = F.col("key").isNotNull() & F.col("timestamp").isNotNull()
    at = bucket_start("timestamp", length).alias("piece")
    events = marks.where(known & F.col("mark").isNotNull()).select("key", at, "timestamp", F.lit(0).alias("turn"), "trade_id", "mark")
    asked = rows.where(known).select("key", at, "timestamp", F.lit(1).alias("turn"), F.struct(*rows.columns).alias("row"))

    ends = events.groupBy("key", "piece").agg(F.max_by("mark", F.struct("timestamp", "trade_id")).alias("end"))
    pieces = ends.unionByName(asked.select("key", "piece").distinct(), allowMissingColumns=True).groupBy("key", "piece").agg(F.max("end").alias("end"))
    before = Window.partitionBy("key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select(
        "key", "piece", F.col("piece").alias("timestamp"), F.lit(-1).alias("turn"), F.last("end", ignorenulls=True).over(before).alias("mark")
    )
    together = events.unionByName(carried, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("key", "piece").orderBy("timestamp", "turn", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    found = together.withColumn("mark", F.last("mark", ignorenulls=True).over(so_far)).where(F.col("turn") == 1)
    return found.select("row.*", "mark").unionByName(rows.where(~known), allowMissingColumns=True)


def trades_valued(trades: DataFrame, pairs: DataFrame, rates: DataFrame, common: str) -> DataFrame:
    """The value of every distinct trade in the ``common`` asset, at the latest rate known when it happened.

    ``rates`` holds what one unit of an asset was worth: ``asset``, ``timestamp``, ``trade_id`` and ``price``.  The common
    asset's own rate is 1.  A trade whose pair is not listed, or whose asset has no earlier rate, has no value.
    """
    quoted = trades.select("pair", "trade_id", "timestamp", "price", "quantity").dropDuplicates(["pair", "trade_id"])
    quoted = quoted.join(pairs.select("pair", "quote_asset"), "pair", "left")
    # Trades quoted in the common asset are sent no further.
    foreign = F.when(F.col("quote_asset") != common, F.col("quote_asset"))
    marks = rates.select(F.col("asset").alias("key"), "timestamp", "trade_id", F.col("price").alias("mark"))
    found = with_latest(quoted.withColumn("key", foreign), marks)
    rate = F.when(F.col("quote_asset") == common, F.when(F.col("timestamp").isNotNull(), 1.0)).otherwise(F.col("mark"))
    return found.withColumn("rate", rate).select(
        "pair", "trade_id", "quote_asset", "rate", (F.col("price") * F.col("quantity") * F.col("rate")).alias("value_usdz")
    )
