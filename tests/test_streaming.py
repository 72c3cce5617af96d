"""Streams stopped and restarted from their checkpoint end equal to the batch reports."""

from pyspark.sql import functions as F

from tessera.operators.candles import candles
from tessera.operators.integers import merge_partials
from tessera.operators.text import latin_word_counts, tokens
from tessera.sources import int_blocks as ib
from tessera.sources.corpus import scan_corpus
from tessera.streaming import integers as si
from tessera.streaming import text as st
from tessera.streaming import trades as s


def split_into_files(df, folder, n):
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(n))).cache()
    for i in range(n):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i}-of-{n}")
    parts.unpersist()


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_candles_stream_restart(spark, data_dir, tmp_path):
    ticks = spark.read.parquet(f"{data_dir}/odd/trade_ticks.parquet")
    src = str(tmp_path / "src")
    split_into_files(ticks, str(tmp_path / "all"), 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    import shutil

    shutil.copytree(tmp_path / "all" / "part=0-of-3", f"{src}/a")
    s.stream_candles(s.tick_stream(spark, src + "/*", max_files_per_trigger=1), "1h", out, ckpt)
    for i in (1, 2):
        shutil.copytree(tmp_path / "all" / f"part={i}-of-3", f"{src}/{'abc'[i]}")
    s.stream_candles(s.tick_stream(spark, src + "/*", max_files_per_trigger=1), "1h", out, ckpt)
    got = s.read_stream_candles(spark, out).drop("volume")
    assert same(got, candles(ticks, "1h").drop("volume"))


def test_latin_counts_stream_restart(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/odd/wiki_lines.parquet")
    import shutil

    split_into_files(lines, str(tmp_path / "all"), 2)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    shutil.copytree(tmp_path / "all" / "part=0-of-2", f"{src}/a")
    st.stream_latin_counts(st.line_stream(spark, src + "/*"), out, ckpt)
    shutil.copytree(tmp_path / "all" / "part=1-of-2", f"{src}/b")
    st.stream_latin_counts(st.line_stream(spark, src + "/*"), out, ckpt)
    batch = latin_word_counts(tokens(scan_corpus(lines).select("shard", "line_no", "text")))
    assert same(st.read_stream_latin_counts(spark, out), batch)


def test_block_stats_stream_holds_incomplete_files(spark, data_dir, tmp_path):
    blocks = spark.read.parquet(f"{data_dir}/sf0.01/int_blocks.parquet")
    import shutil

    split_into_files(blocks, str(tmp_path / "all"), 2)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    shutil.copytree(tmp_path / "all" / "part=0-of-2", f"{src}/a")
    si.stream_block_partials(si.block_stream(spark, src + "/*"), out, ckpt)
    shutil.copytree(tmp_path / "all" / "part=1-of-2", f"{src}/b")
    si.stream_block_partials(si.block_stream(spark, src + "/*"), out, ckpt)
    batch = merge_partials(ib.block_partials(ib.valid_blocks(blocks))).select("total_sum", "min_value", "max_value")
    assert same(si.read_stream_stats(spark, out), batch)


def test_side_vwap_stream_restart(spark, data_dir, tmp_path):
    import shutil

    from tessera.operators.sides import side_vwap

    ticks = spark.read.parquet(f"{data_dir}/odd/trade_ticks.parquet")
    split_into_files(ticks, str(tmp_path / "all"), 2)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    shutil.copytree(tmp_path / "all" / "part=0-of-2", f"{src}/a")
    s.stream_side_vwap(s.tick_stream(spark, src + "/*"), "1m", out, ckpt)
    shutil.copytree(tmp_path / "all" / "part=1-of-2", f"{src}/b")
    s.stream_side_vwap(s.tick_stream(spark, src + "/*"), "1m", out, ckpt)
    cols = ["pair", "trade_type", "timestamp", "num_trades"]
    assert same(s.read_stream_side_vwap(spark, out).select(*cols), side_vwap(ticks, "1m").select(*cols))


def test_streams_read_tables_that_are_folders(spark, data_dir, tmp_path):
    from tessera.plans import integer_queries, stream_queries, text_queries, trade_queries
    from tessera.plans.tables import read_table

    for name in ("trade_ticks", "wiki_lines", "int_blocks"):
        read_table(spark, f"{data_dir}/sf0.001", name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream, batch in (
        (stream_queries.candles_1m_stream, trade_queries.candles_1m),
        (stream_queries.latin_word_counts_stream, text_queries.latin_word_counts),
        (stream_queries.uint32_stats_stream, integer_queries.uint32_stats),
    ):
        got, expected = stream(spark, str(tmp_path)), batch(spark, str(tmp_path))
        assert expected.count() > 0 and got.count() == expected.count()
        keys = [c for c, t in expected.dtypes if t != "double"]
        assert got.select(keys).exceptAll(expected.select(keys)).count() == 0
