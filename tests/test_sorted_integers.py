"""Integers sorted over several files."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.plans import integer_queries
from tessera.sources.int_blocks import block_values
from tessera.sources.sorted_uint32 import read_sorted, write_sorted
from tessera.sources.uint32_files import Uint32Reader, list_value_files


def test_files_in_order_hold_the_sorted_sequence(spark, tmp_path):
    values = spark.range(60_000).select(F.col("id").alias("index"), F.when(F.col("id") % 3 == 0, 4294967295).otherwise(F.xxhash64("id") % 1000 + 1000).alias("value"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sorted(values.repartition(5), f"{tmp_path}/sorted")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = list_value_files(f"{tmp_path}/sorted")
    # A third of the values are equal, but no file holds most of them.
    assert len(files) > 4 and max(size for _, _, size in files) < 60_000 * 4 / 4
    joined = b"".join(open(path, "rb").read() for _, path, _ in files)
    expected = sorted(r.value for r in values.collect())
    assert joined == b"".join(v.to_bytes(4, "big") for v in expected)
    assert [tuple(r) for r in read_sorted(spark, f"{tmp_path}/sorted").orderBy("position").collect()] == list(enumerate(expected))


def test_report_and_no_values(spark, data_dir, tmp_path):
    rows = integer_queries.uint32_global_sort(spark, f"{data_dir}/sf0.001").orderBy("position").collect()
    expected = integer_queries.uint32_file_scan(spark, f"{data_dir}/sf0.001").select("value").orderBy("value").collect()
    assert [r.value for r in rows] == [r.value for r in expected] and [r.position for r in rows] == list(range(len(rows)))
    write_sorted(spark.createDataFrame([], "value long, index long"), f"{tmp_path}/none")
    assert read_sorted(spark, f"{tmp_path}/none").count() == 0


def test_rows_come_in_small_batches(spark, tmp_path):
    values = np.arange(2_000_001, dtype=">u4")
    (tmp_path / "values.bin").write_bytes(values.tobytes())
    reader = Uint32Reader(str(tmp_path), 1 << 26, ["path", "index", "value"])
    batches = [b for part in reader.partitions() for b in reader.read(part)]
    assert max(b.nbytes for b in batches) < 10_000_000
    table = pa.Table.from_batches(batches)
    assert table["index"].to_pylist() == table["value"].to_pylist() == values.tolist()
    # A block that holds half a value at either end.
    data = values[:100_001].tobytes()
    blocks = [("f", 0, data[:2]), ("f", 2, data[2:-2]), ("f", len(data) - 2, data[-2:])]
    found = block_values(spark.createDataFrame([(p, i, o, len(data), d) for i, (p, o, d) in enumerate(blocks)], "path string, block_no long, offset long, file_length long, data binary"))
    assert found.where("path = 'f' and index = value").distinct().count() == found.count() == 100_001
