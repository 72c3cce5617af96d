"""Binary files of big-endian unsigned 32-bit integers stored as byte blocks.

A file is every row of one ``path``; its bytes are the ``data`` of its blocks
placed at their ``offset``s.  Blocks need not be aligned to 4 bytes, so a value
may straddle blocks.  The aligned interior of each block is decoded inside the
task with numpy; the few bytes at block edges (at most two fragments per block)
are stitched together by a small grouped aggregate on (path, value index).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.executor import ship_by_value
from tessera.sources.uint32_files import ROW_BATCH_BYTES

STATUS_SCHEMA = "path string, file_length bigint, n_blocks bigint, status string, n_values bigint"


def block_meta(blocks: DataFrame) -> DataFrame:
    return blocks.select("path", "block_no", "offset", "file_length", F.octet_length("data").cast("long").alias("n"))


def file_status(blocks: DataFrame) -> DataFrame:
    """One row per path: 'empty', 'misaligned', 'incomplete' or 'ok'; see file_status_from_meta."""
    return file_status_from_meta(block_meta(blocks))


def file_status_from_meta(meta: DataFrame) -> DataFrame:
    """One row per path: 'empty', 'misaligned', 'incomplete' or 'ok' (first match wins).

    A file is complete when its non-empty blocks tile [0, file_length) exactly.
    That holds iff the blocks' lengths sum to the file length, one block starts at
    0, no two blocks start at the same byte, and every other block starts exactly
    where some block ends.  Each condition is a grouped count over block start and
    end points, so no file's blocks are ever sorted or gathered in one place.
    """
    per_file = meta.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.min("file_length").alias("_fl_min"),
        F.max("file_length").alias("_fl_max"),
        F.sum("n").alias("_bytes"),
        F.min("offset").alias("_min_offset"),
    )
    filled = meta.where(F.col("n") > 0)
    points = filled.select(
        "path",
        F.explode(
            F.array(
                F.struct(F.col("offset").alias("p"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct((F.col("offset") + F.col("n")).alias("p"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        ).alias("_pt"),
    )
    at_point = points.groupBy("path", F.col("_pt.p").alias("p")).agg(
        F.sum("_pt.s").alias("starts"), F.sum("_pt.e").alias("ends")
    )
    bad = (F.col("starts") > 1) | ((F.col("p") > 0) & (F.col("starts") > 0) & (F.col("ends") == 0)) | (F.col("p") < 0)
    tiling = at_point.groupBy("path").agg(
        F.count_if(bad).alias("_bad"),
        F.count_if((F.col("p") == 0) & (F.col("starts") == 1)).alias("_zero_start"),
    )
    joined = per_file.join(tiling, "path", "left")
    fl = F.col("_fl_max")
    complete = (
        (F.col("_fl_min") == F.col("_fl_max"))
        & (F.col("_bytes") == fl)
        & (F.coalesce(F.col("_bad"), F.lit(0)) == 0)
        & (F.coalesce(F.col("_zero_start"), F.lit(0)) == 1)
    )
    status = (
        F.when(fl == 0, F.lit("empty"))
        .when(F.pmod(fl, F.lit(4)) != 0, F.lit("misaligned"))
        .when(~complete, F.lit("incomplete"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "path",
        fl.alias("file_length"),
        F.col("n_blocks").cast("long"),
        status.alias("status"),
        F.when(status == F.lit("ok"), F.floor(fl / 4)).cast("long").alias("n_values"),
    )


def valid_blocks(blocks: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Blocks of files whose status is 'ok'."""
    status = file_status(blocks) if status is None else status
    ok = status.where(F.col("status") == F.lit("ok")).select("path")
    return blocks.join(ok, "path", "left_semi")


def _interior(offset: int, n: int) -> tuple[int, int]:
    """Byte range [a, e) of the block, relative to its start, holding whole values."""
    a = (-offset) % 4
    e = ((offset + n) // 4) * 4 - offset
    return a, max(a, e)


def half_counts(vblocks: DataFrame, high: int | None = None) -> DataFrame:
    """``half, n``: values by their high 16 bits, or by the low 16 bits of those whose high ones are ``high``.

    Each task counts its blocks in one array, so at most 65,536 rows leave it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for offset, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, e = _interior(offset, len(data))
                if e > a:
                    values = np.frombuffer(data, dtype=">u4", count=(e - a) // 4, offset=a).astype(np.uint32)
                    halves = values >> 16 if high is None else values[values >> 16 == high] & 0xFFFF
                    totals += np.bincount(halves, minlength=1 << 16)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["half", "n"])

    ship_by_value()
    inside = vblocks.select("offset", "data").mapInArrow(count, "half bigint, n bigint")
    value = F.col("value")
    edges = edge_values(vblocks)
    if high is not None:
        edges = edges.where(F.shiftright(value, 16) == high)
    half = F.shiftright(value, 16) if high is None else value.bitwiseAND(F.lit(0xFFFF))
    halves = inside.unionByName(edges.select(half.cast("long").alias("half"), F.lit(1).cast("long").alias("n")))
    return halves.groupBy("half").agg(F.sum("n").alias("n"))


def plain_values(vblocks: DataFrame) -> DataFrame:
    """Only the ``value`` of every value, without its file and place."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, e = _interior(offset, len(data))
                if e > a:
                    values = np.frombuffer(data, dtype=">u4", count=(e - a) // 4, offset=a).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(values)], names=["value"])

    ship_by_value()
    inside = vblocks.select("offset", "data").mapInArrow(decode, "value bigint")
    return inside.unionByName(edge_values(vblocks).select("value"))


def _decode_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, offset, data in zip(batch.column("path"), batch.column("offset").to_pylist(), batch.column("data")):
            data = data.as_buffer()  # the batch's own bytes, not a copy
            a, e = _interior(offset, data.size)
            for start in range(a, e, ROW_BATCH_BYTES):
                n = min(ROW_BATCH_BYTES, e - start) // 4
                values = np.frombuffer(data, dtype=">u4", count=n, offset=start).astype(np.int64)
                first = (offset + start) // 4
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(path, n), pa.array(np.arange(first, first + n, dtype=np.int64)), pa.array(values)],
                    names=["path", "index", "value"],
                )


def _block_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = {"path": [], "n": [], "s": [], "mn": [], "mx": []}
    for batch in batches:
        paths = batch.column("path").to_pylist()
        offsets = batch.column("offset").to_pylist()
        datas = batch.column("data").to_pylist()
        for path, offset, data in zip(paths, offsets, datas):
            a, e = _interior(offset, len(data))
            if e <= a:
                continue
            values = np.frombuffer(data, dtype=">u4", count=(e - a) // 4, offset=a)
            out["path"].append(path)
            out["n"].append(len(values))
            out["s"].append(int(values.sum(dtype=np.uint64)))
            out["mn"].append(int(values.min()))
            out["mx"].append(int(values.max()))
    yield pa.RecordBatch.from_arrays(
        [pa.array(out["path"], pa.string())] + [pa.array(out[k], pa.int64()) for k in ("n", "s", "mn", "mx")],
        names=["path", "n", "s", "mn", "mx"],
    )


def edge_values(blocks: DataFrame) -> DataFrame:
    """Values that straddle block edges, rebuilt from their pieces: (path, index, value)."""
    return stitch_pieces(edge_pieces(blocks))


def edge_pieces(blocks: DataFrame) -> DataFrame:
    """The bytes of each block outside its aligned interior: (path, index, pos, bytes).

    Each block contributes at most a head piece (bytes before its first 4-byte
    boundary) and a tail piece (bytes after its last one); ``pos`` is the piece's
    byte position inside value ``index``.
    """
    o, n = F.col("offset"), F.octet_length("data").cast("long")
    end = o + n
    head_len = F.least(n, F.lit(4) - F.pmod(o, F.lit(4)))
    head = F.when(
        (F.pmod(o, F.lit(4)) != 0) & (n > 0),
        F.struct(
            F.floor(o / 4).cast("long").alias("index"),
            F.pmod(o, F.lit(4)).cast("long").alias("pos"),
            F.substring("data", F.lit(1), head_len.cast("int")).alias("bytes"),
        ),
    )
    t_index = F.floor(end / 4).cast("long")
    t_start = t_index * 4
    tail = F.when(
        (F.pmod(end, F.lit(4)) != 0) & (t_start >= o) & (n > 0),
        F.struct(
            t_index.alias("index"),
            F.lit(0).cast("long").alias("pos"),
            F.substring("data", (t_start - o + 1).cast("int"), (end - t_start).cast("int")).alias("bytes"),
        ),
    )
    pieces = blocks.select("path", F.explode(F.array_compact(F.array(head, tail))).alias("_p"))
    return pieces.select("path", "_p.index", "_p.pos", "_p.bytes")


def stitch_pieces(pieces: DataFrame) -> DataFrame:
    """Join pieces of each (path, value index) in byte order and decode them; a group holds at most 4 pieces."""
    grouped = pieces.groupBy("path", "index").agg(
        F.array_sort(F.collect_list(F.struct("pos", "bytes"))).alias("_ps")
    )
    joined = grouped.select("path", "index", F.aggregate(
        "_ps", F.lit(b"").cast("binary"), lambda acc, p: F.concat(acc, p["bytes"])
    ).alias("_b"))
    return joined.select("path", "index", F.conv(F.hex("_b"), 16, 10).cast("long").alias("value"))


def block_values(vblocks: DataFrame) -> DataFrame:
    """Every value of the given (valid) blocks: (path, index, value)."""
    ship_by_value()
    interior = vblocks.select("path", "offset", "data").mapInArrow(_decode_values, "path string, index bigint, value bigint")
    return interior.unionByName(edge_values(vblocks))


def scan_values(blocks: DataFrame) -> DataFrame:
    """Values of all complete, aligned, non-empty files; other files contribute nothing."""
    return block_values(valid_blocks(blocks))


def interior_partials(blocks: DataFrame) -> DataFrame:
    """Per-block partial statistics (path, n, s, mn, mx) of the values wholly inside each block.

    Interior sums fit a long per block; callers add partials as DECIMAL(38,0).
    """
    ship_by_value()
    return blocks.select("path", "offset", "data").mapInArrow(
        _block_partials, "path string, n bigint, s bigint, mn bigint, mx bigint"
    )


def value_partials(values: DataFrame) -> DataFrame:
    return values.select(
        "path", F.lit(1).cast("long").alias("n"), F.col("value").alias("s"),
        F.col("value").alias("mn"), F.col("value").alias("mx"),
    )


def block_partials(vblocks: DataFrame) -> DataFrame:
    """Per-block partial statistics (path, n, s, mn, mx), straddling values included as one-value partials."""
    return interior_partials(vblocks).unionByName(value_partials(edge_values(vblocks)))
