"""Exact integer statistics while file blocks arrive as a stream.

Each micro-batch reduces its blocks to small partial results: block metadata
(for the completeness check), per-block partial sums of interior values, and the
edge pieces of straddling values.  These are written per batch id into the
output folder, which is the job's durable partial state.  A file counts only
once all its blocks have arrived and tile it exactly; until then its partials
wait in the state folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.integers import merge_partials
from tessera.sources.int_blocks import (
    block_meta,
    edge_pieces,
    file_status_from_meta,
    interior_partials,
    stitch_pieces,
    value_partials,
)
from tessera.streaming.common import file_stream, read_batches, run_to_end, write_batch

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()), T.StructField("block_no", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("file_length", T.LongType()),
        T.StructField("data", T.BinaryType()),
    ]
)
META_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c == "path" else T.LongType()) for c in ("path", "block_no", "offset", "file_length", "n")]
)
PART_SCHEMA = T.StructType([T.StructField("path", T.StringType())] + [T.StructField(c, T.LongType()) for c in ("n", "s", "mn", "mx")])
PIECE_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("index", T.LongType()), T.StructField("pos", T.LongType()), T.StructField("bytes", T.BinaryType())]
)


def block_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, BLOCK_SCHEMA, glob, max_files_per_trigger)


def stream_block_partials(blocks: DataFrame, out_dir: str, checkpoint: str) -> None:
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, bid: int) -> None:
        batch = batch.persist()
        try:
            write_batch(block_meta(batch), f"{out}/meta", bid)
            write_batch(interior_partials(batch), f"{out}/parts", bid)
            write_batch(edge_pieces(batch), f"{out}/pieces", bid)
        finally:
            batch.unpersist()

    run_to_end(blocks, checkpoint, handle, output_mode="append")


def read_stream_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    out = out_dir.rstrip("/")
    meta = read_batches(spark, f"{out}/meta", META_SCHEMA).drop("batch_id").dropDuplicates(["path", "block_no"])
    ok = file_status_from_meta(meta).where(F.col("status") == "ok").select("path")
    parts = read_batches(spark, f"{out}/parts", PART_SCHEMA).drop("batch_id")
    pieces = read_batches(spark, f"{out}/pieces", PIECE_SCHEMA).drop("batch_id").dropDuplicates(["path", "index", "pos"])
    edges = value_partials(stitch_pieces(pieces.join(ok, "path", "left_semi")))
    merged = merge_partials(parts.join(ok, "path", "left_semi").unionByName(edges))
    return merged.select("total_sum", "min_value", "max_value")
