"""Statistics over unsigned 32-bit values: exact sums, extremes, histograms, medians, sketches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DECIMAL_SUM = "decimal(38,0)"


def integer_stats(values: DataFrame, col: str = "value", sum_type: str = DECIMAL_SUM, unsigned32: bool = True) -> DataFrame:
    """Exact sum, minimum and maximum of a column, in one pass.

    For unsigned 32-bit values the sum is kept as two long sums, of the high and
    of the low 16 bits of each value; neither can overflow before 2^47 values, so
    the aggregate stays in fast fixed-width arithmetic and the exact total is
    formed once, as DECIMAL(38,0).  Other integer columns are summed as
    DECIMAL(38,0) directly.  The result is cast to ``sum_type`` (a bigint result
    fails loudly if it does not fit).
    """
    v = F.col(col)
    if unsigned32:
        parts = values.agg(
            F.sum(F.shiftright(v, 16)).alias("_hi"),
            F.sum(v.bitwiseAND(F.lit(0xFFFF))).alias("_lo"),
            F.min(v).cast("long").alias("min_value"),
            F.max(v).cast("long").alias("max_value"),
        )
        total = F.col("_hi").cast(DECIMAL_SUM) * F.lit(65536).cast(DECIMAL_SUM) + F.col("_lo").cast(DECIMAL_SUM)
        return parts.select(total.cast(DECIMAL_SUM).cast(sum_type).alias("total_sum"), "min_value", "max_value")
    return values.agg(
        F.sum(v.cast(DECIMAL_SUM)).cast(sum_type).alias("total_sum"),
        F.min(v).cast("long").alias("min_value"),
        F.max(v).cast("long").alias("max_value"),
    )


def random_uint32(spark, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` rows (id, value) of uniform unsigned 32-bit values, fixed by ``seed`` and independent of partitioning.

    The value is the low 32 bits of a 64-bit hash of (seed, id).
    """
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return ids.select("id", F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit(0xFFFFFFFF)).alias("value"))


def merge_partials(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Combine partial (n, s, mn, mx) rows into exact totals, optionally per key."""
    aggs = [
        F.sum("n").cast("long").alias("n_values"),
        F.sum(F.col("s").cast(DECIMAL_SUM)).cast(DECIMAL_SUM).alias("total_sum"),
        F.min("mn").cast("long").alias("min_value"),
        F.max("mx").cast("long").alias("max_value"),
    ]
    return partials.groupBy(*by).agg(*aggs) if by else partials.agg(*aggs)


def top_byte_histogram(values: DataFrame, col: str = "value", bits: int = 32, n: str | None = None) -> DataFrame:
    """Count of values per top byte, all 256 buckets present (0 if empty).

    Values have ``bits`` bits.  ``n`` names a column with how often each row's value occurs.
    """
    spark = values.sparkSession
    counts = values.groupBy(F.shiftright(F.col(col), bits - 8).cast("int").alias("bucket")).agg(F.sum(F.col(n) if n else F.lit(1)).alias("_c"))
    buckets = spark.range(256).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("count")
    )


def _locate(counts: DataFrame, key: str, rank: int) -> tuple[int, int]:
    """In (key, _c) rows, the key holding the ``rank``-th value (1-based) and the rank inside it."""
    w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    hit = cum.where(F.col("_cum") >= F.lit(rank)).orderBy(key).select(key, "_cum", "_c").first()
    return int(hit[key]), rank - (int(hit["_cum"]) - int(hit["_c"]))


def exact_lower_median(values: DataFrame, col: str = "value", n_values: int | None = None) -> DataFrame:
    """The value at rank ceil(n / 2) in ascending order, found without a global sort.

    A first pass counts values per high 16 bits (at most 65,536 groups) to find
    the group holding the rank; a second pass counts that group's values per low
    16 bits.  Each pass is a partial-aggregated count; only the two small
    histograms are scanned for the cumulative rank.  ``n_values`` (the number of
    non-null values), when already known, saves a counting pass.
    """
    spark = values.sparkSession
    v = F.col(col).cast("long")
    n = values.where(v.isNotNull()).count() if n_values is None else n_values
    if n == 0:
        return spark.createDataFrame([(0, None)], "n_values bigint, median bigint")
    rank = (n + 1) // 2
    hi_counts = values.where(v.isNotNull()).groupBy(F.shiftright(v, 16).alias("_hi")).agg(F.count(F.lit(1)).alias("_c"))
    hi, rank_in = _locate(hi_counts, "_hi", rank)
    lo_counts = (
        values.where(F.shiftright(v, 16) == F.lit(hi))
        .groupBy(F.col(col).bitwiseAND(F.lit(0xFFFF)).alias("_lo"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    lo, _ = _locate(lo_counts, "_lo", rank_in)
    return spark.createDataFrame([(n, (hi << 16) | lo)], "n_values bigint, median bigint")


def lower_median_of_halves(spark, n_values: int, counts: Callable[[int | None], DataFrame]) -> DataFrame:
    """The same median from counts (half, n): ``counts(None)`` by high 16 bits, ``counts(high)`` by the low ones below."""
    if n_values == 0:
        return spark.createDataFrame([(0, None)], "n_values bigint, median bigint")
    high, rank = _locate(counts(None).withColumnRenamed("n", "_c"), "half", (n_values + 1) // 2)
    low, _ = _locate(counts(high).withColumnRenamed("n", "_c"), "half", rank)
    return spark.createDataFrame([(n_values, (high << 16) | low)], "n_values bigint, median bigint")


def approx_quantiles(values: DataFrame, probs=(0.01, 0.5, 0.99), accuracy: int = 100_000, col: str = "value") -> DataFrame:
    """Exact count and approximate quantiles (rank error at most 1/accuracy of the count)."""
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    agg = values.agg(F.count(F.col(col)).alias("n_values"), q.alias("_q"))
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    return agg.select("n_values", *[F.col("_q")[i].cast("long").alias(nm) for i, nm in enumerate(names)])


def approx_distinct(values: DataFrame, rsd: float = 0.01, col: str = "value") -> DataFrame:
    """Exact count and a HyperLogLog++ estimate of distinct values."""
    return values.agg(
        F.count(F.col(col)).alias("n_values"),
        F.approx_count_distinct(F.col(col), rsd).alias("distinct_approx"),
    )
