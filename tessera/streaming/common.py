"""Stream sources, idempotent micro-batch sinks and changelog readers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.files import exists, is_folder

# New files that one micro-batch takes at most, so that a first run over a large table does not read it in one.
FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files appearing in ``folder`` (optionally only names matching ``glob``) as a stream."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def table_stream(open_stream: Callable[..., DataFrame], spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of ``tables_dir`` as a stream, whether it is one Parquet file or a folder of them."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return open_stream(spark, path, None, FILES_PER_BATCH)
    return open_stream(spark, tables_dir, f"{name}.parquet", FILES_PER_BATCH)


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=N``, replacing a previous attempt of the same batch."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def run_to_end(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], output_mode: str = "update") -> None:
    """Process everything available now in micro-batches, then stop; progress lives in ``checkpoint``."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All micro-batch folders under ``folder`` with their ``batch_id``; empty if none was written."""
    if not exists(spark, folder):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(folder)


def latest_by_key(changes: DataFrame, key: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """For each key, the values written by the highest batch id (the current state of an updated aggregate)."""
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
