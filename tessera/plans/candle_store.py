"""A store of minute, hourly and daily candles that takes in landed archives once each.

The store keeps mergeable candles in one folder per day.  An update reads only archives it has not seen and the days
they touch, and writes those days anew:

- ``data/{batch}/day=D``: all candles of a day as of that update;
- ``log/version=N``: the files that update N took in, and the days it rewrote.

The log is renamed into place last.  Until then readers see the version before, and an update that
stopped is simply run again.  One update runs at a time; a second one fails at the rename.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.intervals import parse_interval
from tessera.functions.times import bucket_start, micros_to_ntz
from tessera.operators.partial_candles import PARTIAL_SCHEMA, finished, merged, partial_candles
from tessera.sources.archives import decode_archives, trade_rows
from tessera.sources.files import exists, rename

#: Intervals that the store keeps.  The first is the finest, and each divides a day.
INTERVALS = ("1m", "1h", "1d")
STORED_SCHEMA = T.StructType([T.StructField("interval", T.StringType()), *PARTIAL_SCHEMA])
LOG_SCHEMA = "path string, day date, batch string, version bigint"


def update_candle_store(archives: DataFrame, store: str) -> bool:
    """Take in every archive that the store has not seen.  False if there is none."""
    staged = stage_update(archives, store)
    if staged is None:
        return False
    commit_update(archives.sparkSession, store, staged)
    return True


def stage_update(archives: DataFrame, store: str) -> str | None:
    """Write the days that new archives touch.  Readers see them once the returned log folder is committed."""
    spark, root, batch = archives.sparkSession, store.rstrip("/"), uuid.uuid4().hex[:16]
    log, staging = _log(spark, root), f"{root}/_staging/{batch}"
    archives.select("path").join(log.select("path"), "path", "left_anti").write.parquet(f"{staging}/paths")
    paths = spark.read.parquet(f"{staging}/paths")
    if paths.isEmpty():
        return None
    trades = trade_rows(decode_archives(archives.join(paths, "path", "left_semi")))
    day = F.to_date(micros_to_ntz("bucket"))
    partial_candles(trades, INTERVALS[0]).withColumn("day", day).write.parquet(f"{staging}/minutes")
    minutes = spark.read.parquet(f"{staging}/minutes")
    days = minutes.select("day").distinct()
    touched = [row.day for row in days.collect()]
    known = _stored(spark, root, log.where(F.col("day").isin(touched))).where(F.col("interval") == INTERVALS[0]).drop("interval")
    buckets = [F.struct(F.lit(i).alias("interval"), bucket_start("bucket", parse_interval(i)).alias("start")) for i in INTERVALS]
    parts = known.unionByName(minutes.drop("day")).withColumn("of", F.explode(F.array(*buckets)))
    parts = parts.withColumn("interval", F.col("of.interval")).withColumn("bucket", F.col("of.start"))
    candles = merged(parts, ("interval", "pair", "bucket")).withColumn("day", day)
    candles.repartition("day", "pair").sortWithinPartitions("day", "interval", "pair").write.partitionBy("day").parquet(f"{root}/data/{batch}")
    entries = paths.unionByName(days, allowMissingColumns=True).withColumn("batch", F.lit(batch))
    version = (log.agg(F.max("version")).first()[0] or 0) + 1
    entries.write.parquet(f"{staging}/log/version={version}")
    return f"{staging}/log/version={version}"


def commit_update(spark: SparkSession, store: str, staged: str) -> None:
    """Publish a staged update: its files count as taken in, and its days replace earlier ones."""
    target = f"{store.rstrip('/')}/log/{staged.rsplit('/', 1)[-1]}"
    if exists(spark, target):
        raise RuntimeError(f"{target} was written by another update; run this one again")
    rename(spark, staged, target)


def read_candle_store(spark: SparkSession, store: str) -> DataFrame:
    """The current candles: ``interval``, ``pair``, ``timestamp`` and the measures of a candle."""
    root = store.rstrip("/")
    return finished(_stored(spark, root, _log(spark, root)), ("interval", "pair"))


def _log(spark: SparkSession, root: str) -> DataFrame:
    if not exists(spark, f"{root}/log"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")


def _stored(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """The latest candles of the days in ``log``.  Only one row per calendar day comes to the driver."""
    latest = log.where(F.col("day").isNotNull()).groupBy("day").agg(F.max_by("batch", "version").alias("batch")).collect()
    if not latest:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(*(f"{root}/data/{row.batch}/day={row.day}" for row in latest))
