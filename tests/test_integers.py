"""uint32 blocks, files and statistics."""

import os
import struct

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import integers as ops
from tessera.plans import integer_sql
from tessera.sources import int_blocks as ib
from tessera.sources.uint32_files import read_uint32, write_uint32
from tests.compare import assert_same_rows, duck

BLOCK_SCHEMA = "path string, block_no long, offset long, file_length long, data binary"
EDGE_VALUES = [0x00000000, 0x00000001, 0x7FFFFFFF, 0x80000000, 0xFFFFFFFF]


def blocks_of(path, data: bytes, cuts):
    bounds = [0, *sorted(set(c for c in cuts if 0 < c < len(data))), len(data)]
    return [(path, i, a, len(data), data[a:b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def encode(values):
    return b"".join(struct.pack(">I", v) for v in values)


def test_edge_values_any_split(spark):
    data = encode(EDGE_VALUES)
    for cuts in ([], [1], [3, 5, 6, 7, 13], list(range(1, 20))):
        b = spark.createDataFrame(blocks_of("f", data, cuts), BLOCK_SCHEMA)
        r = ops.merge_partials(ib.block_partials(ib.valid_blocks(b))).first()
        assert (r.total_sum, r.min_value, r.max_value, r.n_values) == (8589934591, 0, 4294967295, 5)
        assert sorted(tuple(x) for x in ib.scan_values(b).collect()) == [("f", i, v) for i, v in enumerate(EDGE_VALUES)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=60), st.lists(st.integers(1, 239), max_size=12))
def test_scan_restores_values(spark, values, cuts):
    b = spark.createDataFrame(blocks_of("p", encode(values), cuts), BLOCK_SCHEMA).repartition(3)
    got = [r.value for r in ib.scan_values(b).orderBy("index").collect()]
    assert got == values
    stats = ops.merge_partials(ib.block_partials(ib.valid_blocks(b))).first()
    assert stats.total_sum == sum(values) and stats.min_value == min(values) and stats.max_value == max(values)


def test_file_status(spark):
    ok = encode([1, 2, 3])
    rows = (
        blocks_of("ok", ok, [5])
        + [("empty", 0, 0, 0, b"")]
        + [("odd", 0, 0, 5, b"12345")]
        + [("gap", 0, 0, 12, ok[:4]), ("gap", 1, 8, 12, ok[8:])]
        + [("overlap", 0, 0, 8, ok[:6]), ("overlap", 1, 4, 8, ok[4:8])]
        + [("short", 0, 0, 16, ok)]
    )
    got = {r.path: (r.status, r.n_values, r.n_blocks) for r in ib.file_status(spark.createDataFrame(rows, BLOCK_SCHEMA)).collect()}
    assert got == {
        "ok": ("ok", 3, 2), "empty": ("empty", None, 1), "odd": ("misaligned", None, 1),
        "gap": ("incomplete", None, 2), "overlap": ("incomplete", None, 2), "short": ("incomplete", None, 1),
    }
    assert ib.scan_values(spark.createDataFrame(rows, BLOCK_SCHEMA)).select("path").distinct().collect() == [("ok",)]


def test_overflowing_long_sum_is_exact(spark):
    df = spark.createDataFrame([(2**63 - 1,), (1,)], "value long")
    assert ops.integer_stats(df, unsigned32=False).first().total_sum == 9223372036854775808


def test_median_histogram_quantiles(spark):
    rng = np.random.default_rng(7)
    values = [int(v) for v in rng.integers(0, 2**32, 5001)] + [0, 2**32 - 1]
    df = spark.createDataFrame([(v,) for v in values], "value long").repartition(4)
    s = sorted(values)
    m = ops.exact_lower_median(df).first()
    assert m.n_values == len(values) and m.median == s[(len(s) + 1) // 2 - 1]
    h = {r.bucket: r["count"] for r in ops.top_byte_histogram(df).collect()}
    assert len(h) == 256 and sum(h.values()) == len(values) and h[255] == sum(1 for v in values if v >> 24 == 255)
    q = ops.approx_quantiles(df).first()
    for p, got in ((0.01, q.q01), (0.5, q.q50), (0.99, q.q99)):
        rank = s.index(got) + 1
        assert abs(rank - int(np.ceil(p * len(s)))) <= 0.001 * len(s) + 1
    d = ops.approx_distinct(df).first()
    assert abs(d.distinct_approx - len(set(values))) <= 0.05 * len(set(values))


def test_file_roundtrip_and_refusals(spark, scratch):
    values = EDGE_VALUES * 3
    df = spark.createDataFrame([(v,) for v in values], "value long").repartition(3)
    target = f"{scratch}/ints"
    write_uint32(df, target)
    parts = [f for f in os.listdir(target) if f.endswith(".bin")]
    assert len(parts) == 3 and not any(f.startswith("_") for f in os.listdir(target))
    back = read_uint32(spark, target, range_bytes=8)
    assert sorted(r.value for r in back.collect()) == sorted(values)
    assert ops.integer_stats(back).first().total_sum == 3 * 8589934591
    with open(f"{scratch}/bad.bin", "wb") as f:
        f.write(b"12345")
    with pytest.raises(Exception, match="bad.bin"):
        read_uint32(spark, f"{scratch}/bad.bin").collect()
    open(f"{scratch}/empty.bin", "wb").close()
    with pytest.raises(Exception, match="empty"):
        read_uint32(spark, f"{scratch}/empty.bin").collect()
    with pytest.raises(Exception, match="not found"):
        read_uint32(spark, f"{scratch}/missing.bin").collect()
    with pytest.raises(Exception, match="outside"):
        write_uint32(spark.createDataFrame([(2**32,)], "value long"), f"{scratch}/out2")


def test_generated_values_are_stable(spark):
    a = ops.random_uint32(spark, 1000, seed=3, partitions=1).collect()
    b = ops.random_uint32(spark, 1000, seed=3, partitions=5).collect()
    assert a == b and all(0 <= r.value < 2**32 for r in a)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_block_reports_match_reference_sql(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    blocks = spark.read.parquet(f"{d}/int_blocks.parquet")
    assert_same_rows(ib.file_status(blocks), duck(d, integer_sql.FILE_STATUS_SQL))
    partials = ib.block_partials(ib.valid_blocks(blocks))
    assert_same_rows(ops.merge_partials(partials, ("path",)).select("path", "n_values", "total_sum", "min_value", "max_value"),
                     duck(d, integer_sql.UINT32_STATS_PER_FILE_SQL))


def test_file_stats_by_ranges(spark, scratch):
    from tessera.operators.integers import random_uint32
    from tessera.plans.integer_queries import uint32_file_stats
    from tessera.sources.uint32_files import file_ranges, range_partials

    df = random_uint32(spark, 30001, seed=5, partitions=3)
    target = f"{scratch}/gen"
    write_uint32(df, target)
    expected = ops.integer_stats(df).first()
    got = uint32_file_stats(spark, target).first()
    assert tuple(got) == tuple(expected)
    small = ops.merge_partials(range_partials(file_ranges(spark, target, range_bytes=1000))).first()
    assert (small.total_sum, small.n_values) == (expected.total_sum, 30001)


def test_empty_partitions_write_no_file(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "value long").repartition(5)
    write_uint32(df, f"{scratch}/few")
    parts = [f for f in os.listdir(f"{scratch}/few") if f.endswith(".bin")]
    assert 1 <= len(parts) <= 2
    assert sorted(r.value for r in read_uint32(spark, f"{scratch}/few").collect()) == [1, 2]


def test_file_stats_refuse_bad_files(spark, scratch):
    from tessera.plans.integer_queries import uint32_file_stats

    os.makedirs(f"{scratch}/mixed")
    with open(f"{scratch}/mixed/a.bin", "wb") as f:
        f.write(encode([1, 2]))
    with open(f"{scratch}/mixed/b.bin", "wb") as f:
        f.write(b"123")
    with pytest.raises(ValueError, match="b.bin"):
        uint32_file_stats(spark, f"{scratch}/mixed")
    with pytest.raises(FileNotFoundError):
        uint32_file_stats(spark, f"{scratch}/nothing-here")


def test_reports_see_files_that_land_later(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tessera.plans import integer_queries as iq

    def land(part, files):
        # Made-up files of one block each.
        rows = [(p, 0, 0, len(d), d) for p, d in files]
        columns = dict(zip(("path", "block_no", "offset", "file_length", "data"), map(list, zip(*rows))))
        (tmp_path / "int_blocks.parquet").mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / "int_blocks.parquet" / part)

    tables = str(tmp_path)
    land("a.parquet", [("one.bin", (6).to_bytes(4, "big"))])
    assert iq.uint32_stats(spark, tables).first().total_sum == 6
    land("b.parquet", [("two.bin", (60).to_bytes(4, "big")), *((f"odd-{i}.bin", b"xyz") for i in range(150))])
    assert iq.uint32_stats(spark, tables).first().total_sum == 66
    assert iq.uint32_exact_median(spark, tables).first().median == 6
    assert iq.uint32_stats_per_file(spark, tables).count() == 2
    assert sorted(r.value for r in iq.uint32_file_scan(spark, tables).collect()) == [6, 60]
    assert iq.refused_files(spark, tables).count() == 150


def test_statistics_of_real_files(spark, tmp_path):
    from tessera.plans.integer_queries import uint32_file_stats, uint32_stats_by_file

    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "deep" / "a.bin").write_bytes(encode([5, 2**32 - 1]))
    assert tuple(uint32_file_stats(spark, str(tmp_path / "in")).first()) == (2**32 + 4, 5, 2**32 - 1)
    (tmp_path / "in" / "empty.bin").write_bytes(b"")
    (tmp_path / "in" / "odd.bin").write_bytes(b"12345")
    got = {r.path: (r.size, r.status, r.total_sum) for r in uint32_stats_by_file(spark, str(tmp_path / "in")).collect()}
    assert got == {"deep/a.bin": (8, "ok", 2**32 + 4), "empty.bin": (0, "empty", None), "odd.bin": (5, "misaligned", None)}
    with pytest.raises(ValueError, match="empty.bin is empty"):
        uint32_file_stats(spark, str(tmp_path / "in"))
    with pytest.raises(FileNotFoundError, match="nowhere"):
        uint32_stats_by_file(spark, str(tmp_path / "nowhere"))
