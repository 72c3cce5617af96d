"""Ingest newly landing archives as a stream.

The file source records which archive-table files each micro-batch read, so a
restart neither skips nor repeats one.  Each batch is validated and decoded like
the batch ingest; its rows go to ``trades/batch_id=N`` (replaced if the batch is
replayed) and its per-file outcomes to ``files/batch_id=N``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.plans.archive_jobs import INGESTED_SCHEMA
from tessera.sources.archives import decode_archives, file_reports, trade_rows
from tessera.streaming.common import file_stream, read_batches, run_to_end, write_batch

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
    ]
)


def archive_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, ARCHIVE_SCHEMA, glob, max_files_per_trigger)


def stream_ingest(archives: DataFrame, out_dir: str, checkpoint: str) -> None:
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, bid: int) -> None:
        decoded = decode_archives(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(file_reports(decoded), f"{out}/files", bid)
            write_batch(trade_rows(decoded), f"{out}/trades", bid, ("pair", "day"))
        finally:
            decoded.unpersist()

    run_to_end(archives, checkpoint, handle, output_mode="append")


def read_stream_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, f"{out_dir.rstrip('/')}/trades", INGESTED_SCHEMA)
    return rows.select(*INGESTED_SCHEMA.fieldNames())
