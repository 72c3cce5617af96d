"""A Spark data source for headerless big-endian unsigned 32-bit integer files.

Reading (``spark.read.format("uint32").load(path)``) lists the files under the
path, refuses a missing path and any empty or misaligned file with an error
naming it, and splits every file into byte ranges aligned to 4 bytes; each range
is one Spark partition decoded with numpy into Arrow batches.  Writing
(``df.write.format("uint32").save(path)``) writes one part file per partition
into a staging folder and publishes them by rename when the job commits; a value
outside 0..4294967295 fails the write.  Files are reached through ``pyarrow.fs``,
so local, HDFS and object-store URIs work alike.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from tessera.functions.executor import ship_by_value

# Bytes per read partition, per read of statistics, and per batch of rows; all multiples of 4.
# A row takes many times the 4 bytes of its value, as it names its file.
RANGE_BYTES = 64 * 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024
ROW_BATCH_BYTES = 128 * 1024
MAX_UINT32 = 4294967295
TASK_RANGES = 16


def _fs(path: str):
    if path.startswith("file:/") and not path.startswith("file:///"):
        path = "file://" + path[len("file:"):]
    return pafs.FileSystem.from_uri(path)


def list_value_files(path: str) -> list[tuple[str, str, int]]:
    """(uri, fs path, size) of the data files under ``path``; hidden and ``_`` files are skipped."""
    filesystem, root = _fs(path)
    info = filesystem.get_file_info(root)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(f"input path {path} not found")
    if info.type == pafs.FileType.File:
        entries = [info]
    else:
        entries = [
            e for e in filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
            if e.type == pafs.FileType.File and not e.base_name.startswith(("_", "."))
        ]
    return [(path if info.type == pafs.FileType.File else path.rstrip("/") + "/" + e.path[len(root):].lstrip("/"), e.path, e.size) for e in sorted(entries, key=lambda e: e.path)]


def check_value_file(name: str, size: int) -> None:
    if size == 0:
        raise ValueError(f"file {name} is empty")
    if size % 4 != 0:
        raise ValueError(f"file {name} has {size} bytes, not a multiple of 4")


@dataclass
class ByteRange(InputPartition):
    uri: str
    start: int
    length: int


class Uint32Reader(DataSourceReader):
    def __init__(self, path: str, range_bytes: int, columns: list[str]):
        self.path = path
        self.range_bytes = max(4, range_bytes - range_bytes % 4)
        self.columns = columns

    def partitions(self):
        parts = []
        for uri, _, size in list_value_files(self.path):
            check_value_file(uri, size)
            for start in range(0, size, self.range_bytes):
                parts.append(ByteRange(uri, start, min(self.range_bytes, size - start)))
        return parts

    def read(self, partition: ByteRange):
        filesystem, p = _fs(partition.uri)
        with filesystem.open_input_file(p) as f:
            f.seek(partition.start)
            done = 0
            while done < partition.length:
                want = min(ROW_BATCH_BYTES, partition.length - done)
                buf = f.read(want)
                if len(buf) != want:
                    raise OSError(f"file {partition.uri} ended early")
                values = np.frombuffer(buf, dtype=">u4").astype(np.int64)
                first = (partition.start + done) // 4
                cols = {}
                if "path" in self.columns:
                    cols["path"] = pa.repeat(partition.uri, len(values))
                if "index" in self.columns:
                    cols["index"] = pa.array(np.arange(first, first + len(values), dtype=np.int64))
                if "value" in self.columns:
                    cols["value"] = pa.array(values)
                yield pa.RecordBatch.from_arrays([cols[c] for c in self.columns], names=self.columns)
                done += want


@dataclass
class StagedFile(WriterCommitMessage):
    staged: str | None
    final: str | None


class Uint32Writer(DataSourceArrowWriter):
    def __init__(self, path: str, column: str):
        self.path = path.rstrip("/")
        self.column = column
        self.run = uuid.uuid4().hex[:12]

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        name = f"part-{part:010d}-{self.run}.bin"  # names sort like the partitions
        staged = f"{self.path}/_staging-{self.run}/{attempt}-{name}"
        filesystem, p = _fs(staged)
        out = None
        try:
            for batch in iterator:
                col = batch.column(self.column)
                if col.null_count:
                    raise ValueError("null value cannot be written as uint32")
                values = col.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
                if not len(values):
                    continue
                if values.min() < 0 or values.max() > MAX_UINT32:
                    bad = values[(values < 0) | (values > MAX_UINT32)][0]
                    raise ValueError(f"value {bad} is outside the unsigned 32-bit range")
                if out is None:
                    filesystem.create_dir(p.rsplit("/", 1)[0], recursive=True)
                    out = filesystem.open_output_stream(p)
                out.write(values.astype(">u4").tobytes())
        finally:
            if out is not None:
                out.close()
        if out is None:
            return StagedFile(None, None)
        return StagedFile(staged, f"{self.path}/{name}")

    def commit(self, messages):
        for m in messages:
            if m is None or m.staged is None:
                continue
            filesystem, src = _fs(m.staged)
            filesystem.move(src, _fs(m.final)[1])
        filesystem, staging = _fs(f"{self.path}/_staging-{self.run}")
        if filesystem.get_file_info(staging).type != pafs.FileType.NotFound:
            filesystem.delete_dir(staging)

    def abort(self, messages):
        filesystem, staging = _fs(f"{self.path}/_staging-{self.run}")
        if filesystem.get_file_info(staging).type != pafs.FileType.NotFound:
            filesystem.delete_dir(staging)


class Uint32DataSource(DataSource):
    """Format ``uint32``: options ``path``; ``rangeBytes`` for reads; ``column`` (default value) for writes.

    A user-given schema selects a subset of the columns ``path``, ``index`` and
    ``value`` (``.schema("value bigint")``), which skips building the others.
    """

    @classmethod
    def name(cls):
        return "uint32"

    def schema(self):
        return "path string, index bigint, value bigint"

    def reader(self, schema):
        columns = [f.name for f in schema.fields] if schema is not None else ["path", "index", "value"]
        unknown = set(columns) - {"path", "index", "value"}
        if unknown:
            raise ValueError(f"uint32 files have columns path, index and value, not {sorted(unknown)}")
        return Uint32Reader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)), columns)

    def writer(self, schema, overwrite):
        return Uint32Writer(self.options["path"], self.options.get("column", "value"))


def register(spark: SparkSession) -> None:
    ship_by_value()
    spark.dataSource.register(Uint32DataSource)


def read_uint32(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, columns: tuple[str, ...] = ("path", "index", "value")) -> DataFrame:
    """Values of every file under ``path``: (path, index, value), index zero-based per file.

    ``columns`` picks which of the three to produce.
    """
    register(spark)
    schema = ", ".join(f"{c} {'string' if c == 'path' else 'bigint'}" for c in columns)
    return spark.read.format("uint32").schema(schema).option("rangeBytes", str(range_bytes)).load(path)


def write_uint32(df: DataFrame, path: str, column: str = "value") -> None:
    """Write ``column`` as headerless big-endian 4-byte records, one file per non-empty partition."""
    register(df.sparkSession)
    df.select(column).write.format("uint32").option("column", column).mode("append").save(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Path and length of every file below ``path``, without reading any; fails if there is no such path.

    Spark's own file sources leave empty files out of their listings, but those must be refused too.
    """
    return spark.createDataFrame([(uri, size) for uri, _, size in list_value_files(path)], "path string, length long")


def aligned_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Non-empty files cut into byte ranges aligned to 4 bytes: (path, start, length)."""
    step = max(4, range_bytes - range_bytes % 4)
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))
    ranges = files.select("path", "length", F.explode(starts).alias("start"))
    return ranges.select("path", "start", F.least(F.lit(step), F.col("length") - F.col("start")).alias("length"))


def file_ranges(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per aligned byte range of every file under ``path``: (path, start, length).

    Files are listed and checked before any range is read: a missing path, or an empty or
    misaligned file, fails with an error naming it.
    """
    listing = list_files(spark, path)
    bad = listing.where((F.col("length") == 0) | (F.pmod(F.col("length"), F.lit(4)) != 0)).orderBy("path").limit(1).collect()
    if bad:
        check_value_file(bad[0]["path"], int(bad[0]["length"]))
    return aligned_ranges(listing, range_bytes)


def _range_partials(batches):
    out = {"path": [], "n": [], "s": [], "mn": [], "mx": []}
    for batch in batches:
        d = batch.to_pydict()
        for uri, start, length in zip(d["path"], d["start"], d["length"]):
            filesystem, p = _fs(uri)
            n = s = 0
            mn, mx = None, None
            with filesystem.open_input_file(p) as f:
                f.seek(start)
                done = 0
                while done < length:
                    want = min(BATCH_BYTES, length - done)
                    buf = f.read(want)
                    if len(buf) != want:
                        raise OSError(f"file {uri} ended early")
                    v = np.frombuffer(buf, dtype=">u4")
                    n += len(v)
                    s += int(v.sum(dtype=np.uint64))
                    lo, hi = int(v.min()), int(v.max())
                    mn = lo if mn is None else min(mn, lo)
                    mx = hi if mx is None else max(mx, hi)
                    done += want
            for k, x in zip(out, (uri, n, s, mn, mx)):
                out[k].append(x)
    yield pa.RecordBatch.from_pydict(
        out, schema=pa.schema([("path", pa.string())] + [(k, pa.int64()) for k in ("n", "s", "mn", "mx")])
    )


def range_partials(ranges: DataFrame) -> DataFrame:
    """Partial statistics (path, n, s, mn, mx) of each byte range, computed in its task.

    A 64 MiB range holds 2^24 values, so its sum fits a long; callers add the
    partials exactly as DECIMAL(38,0).  A task reads at most about ``TASK_RANGES`` ranges,
    so a lost one repeats little.
    """
    ship_by_value()
    tasks = max(ranges.sparkSession.sparkContext.defaultParallelism, ranges.count() // TASK_RANGES)
    return ranges.repartition(tasks).mapInArrow(
        _range_partials, "path string, n bigint, s bigint, mn bigint, mx bigint"
    )
