"""Streaming reports over a folder of tables, each ``(spark, tables_dir)``.

Each report reads its table's files as a stream, runs every available micro-batch
with a fresh checkpoint below the shared folder, and returns the final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_dir
from tessera.streaming import archives as sa
from tessera.streaming import integers as si
from tessera.streaming import live_candles as sl
from tessera.streaming import text as st
from tessera.streaming import trades as s
from tessera.streaming.common import table_stream


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def candles_1m_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "candles-1m-stream")
    s.stream_candles(table_stream(s.tick_stream, spark, tables_dir, "trade_ticks"), "1m", out, ckpt)
    return s.read_stream_candles(spark, out)


def side_vwap_1m_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "sides-1m-stream")
    s.stream_side_vwap(table_stream(s.tick_stream, spark, tables_dir, "trade_ticks"), "1m", out, ckpt)
    return s.read_stream_side_vwap(spark, out)


def latin_word_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "latin-stream")
    st.stream_latin_counts(table_stream(st.line_stream, spark, tables_dir, "wiki_lines"), out, ckpt)
    return st.read_stream_latin_counts(spark, out)


def capitalized_words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "caps-stream")
    st.stream_capitalization(table_stream(st.line_stream, spark, tables_dir, "wiki_lines"), out, ckpt)
    return st.read_stream_capitalized(spark, out)


def uint32_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "uint32-stream")
    si.stream_block_partials(table_stream(si.block_stream, spark, tables_dir, "int_blocks"), out, ckpt)
    return si.read_stream_stats(spark, out)


def trade_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "ingest-stream")
    sa.stream_ingest(table_stream(sa.archive_stream, spark, tables_dir, "trade_archives"), out, ckpt)
    return sa.read_stream_ingest(spark, out)


def live_candles_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles as published live, beside those corrected for trades that landed late."""
    out, ckpt = _dirs(spark, "live-candles")
    sl.stream_live_candles(table_stream(sa.archive_stream, spark, tables_dir, "trade_archives"), out, ckpt)
    return sl.read_corrected_candles(spark, out)
