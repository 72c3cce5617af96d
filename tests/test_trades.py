"""Candles, side aggregates and derived trade reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.intervals import parse_interval
from tessera.operators.candles import candles
from tessera.operators.series import candle_returns, gap_filled_candles, pair_daily_summary, side_imbalance
from tessera.operators.sides import side_vwap
from tessera.operators.trades import dedup_trades, tag_quarantine
from tessera.plans import trade_sql
from tessera.sources.trades import TICK_SCHEMA, read_trade_files
from tests.compare import assert_same_rows, duck

T0 = 1735689600000000  # 2025-01-01 00:00:00 in epoch microseconds

# Made-up trades: a timestamp tie, both edges of a bucket, an empty bucket and a zero quantity.
ROWS = [
    ("P", 1, 100.0, 1.0, 100.0, T0, True, True),
    ("P", 2, 102.0, 2.0, 204.0, T0, False, True),
    ("P", 3, 99.0, 1.0, 99.0, T0 + 500000, True, True),
    ("P", 4, 101.0, 3.0, 303.0, T0 + 999999, False, True),
    ("P", 5, 105.0, 2.0, 210.0, T0 + 1000000, True, True),
    ("P", 6, 104.0, 0.0, 0.0, T0 + 3000000, False, True),
]


@pytest.fixture
def trades(spark):
    return spark.createDataFrame(ROWS, TICK_SCHEMA)


def ts(seconds):
    return dt.datetime(2025, 1, 1) + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("text", ["1w", "1.5s", "1M", "-1s", "", "0s", "0ms", " ", "1 s", "s"])
def test_bad_intervals(text):
    with pytest.raises(ValueError):
        parse_interval(text)


def test_good_intervals():
    assert parse_interval(" 500ms ") == 500_000
    assert parse_interval("7m") == 420_000_000
    assert parse_interval("3d") == 3 * 86_400_000_000


def test_candles_1s(trades):
    got = {r["timestamp"]: r for r in candles(trades, "1s").collect()}
    assert sorted(got) == [ts(0), ts(1), ts(3)]
    a = got[ts(0)]
    assert (a.high, a.low, a.open, a.close, a.num_trades, a.volume) == (102.0, 99.0, 100.0, 101.0, 4, 706.0)
    assert a.random in (99.0, 100.0, 101.0, 102.0)
    b, c = got[ts(1)], got[ts(3)]
    assert (b.high, b.low, b.open, b.close, b.random, b.num_trades, b.volume) == (105.0, 105.0, 105.0, 105.0, 105.0, 1, 210.0)
    assert (c.open, c.num_trades, c.volume) == (104.0, 1, 0.0)


def test_candle_bucket_counts(trades):
    assert candles(trades, "500ms").count() == 4
    three = candles(trades, "3d").collect()
    assert len(three) == 1 and three[0]["timestamp"] == dt.datetime(2024, 12, 31)


def test_open_close_keep_null_prices(spark):
    rows = [("P", 1, None, 1.0, None, T0, True, True), ("P", 2, 5.0, 1.0, 5.0, T0 + 1, True, True),
            ("P", 3, None, 1.0, None, T0 + 2, True, True)]
    r = candles(spark.createDataFrame(rows, TICK_SCHEMA), "1s").first()
    assert r.open is None and r.close is None and r.high == 5.0 and r.num_trades == 1 and r.volume == 5.0


def test_null_timestamps_dropped_and_repeats_counted(spark):
    rows = ROWS + [ROWS[0], ("P", 9, 1.0, 1.0, 1.0, None, True, True)]
    out = candles(spark.createDataFrame(rows, TICK_SCHEMA), "1s").where(F.col("timestamp") == ts(0)).first()
    assert out.num_trades == 5 and out.volume == 806.0


def test_side_vwap_1s(trades):
    got = {(r.trade_type, r.timestamp): r for r in side_vwap(trades, "1s").collect()}
    assert set(got) == {("buyer", ts(0)), ("seller", ts(0)), ("buyer", ts(1)), ("seller", ts(3))}
    b = got[("buyer", ts(0))]
    assert (b.price, b.quantity, b.quote_qty, b.num_trades) == (99.5, 2.0, 199.0, 2)
    s = got[("seller", ts(0))]
    assert (round(s.price, 9), s.quantity, s.quote_qty, s.num_trades) == (101.4, 5.0, 507.0, 2)
    z = got[("seller", ts(3))]
    assert (z.price, z.quantity, z.quote_qty, z.num_trades) == (None, 0.0, 0.0, 1)


def test_null_maker_flag_is_seller(spark):
    rows = [("P", 1, 1.0, 1.0, 1.0, T0, None, True)]
    assert side_vwap(spark.createDataFrame(rows, TICK_SCHEMA), "1h").first().trade_type == "seller"


def test_candle_laws_and_side_volumes(spark, data_dir):
    ticks = spark.read.parquet(f"{data_dir}/odd/trade_ticks.parquet")
    c = candles(ticks, "1h")
    bad = c.where(
        (F.col("low") > F.col("open")) | (F.col("open") > F.col("high")) | (F.col("low") > F.col("close"))
        | (F.col("close") > F.col("high")) | (F.col("random") < F.col("low")) | (F.col("random") > F.col("high"))
    )
    assert bad.count() == 0
    s = side_vwap(ticks, "1h").groupBy("pair", "timestamp").agg(F.sum("quote_qty").alias("qq"))
    j = c.join(s, ["pair", "timestamp"])
    assert j.count() == c.count()
    assert j.where(F.abs(F.col("qq") - F.col("volume")) > 1e-6 * F.abs(F.col("volume")) + 1e-9).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    ticks = spark.read.parquet(f"{data_dir}/sf0.01/trade_ticks.parquet")
    a = candles(ticks.coalesce(1), "7m").drop("volume")
    b = candles(ticks.repartition(7), "7m").drop("volume")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_candles_match_reference_sql(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    ticks = spark.read.parquet(f"{d}/trade_ticks.parquet")
    for interval in ("1m", "1d"):
        assert_same_rows(candles(ticks, interval), duck(d, trade_sql.candles_sql(interval, 42)))
    assert_same_rows(side_vwap(ticks, "1m"), duck(d, trade_sql.side_vwap_sql("1m")))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_derived_series_match_reference_sql(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    ticks = spark.read.parquet(f"{d}/trade_ticks.parquet")
    assert_same_rows(candle_returns(ticks), duck(d, trade_sql.candle_returns_sql(42)))
    assert_same_rows(side_imbalance(ticks), duck(d, trade_sql.side_imbalance_sql()))
    assert_same_rows(pair_daily_summary(ticks), duck(d, trade_sql.pair_daily_summary_sql(42)))
    span = ticks.where((F.col("timestamp") >= T0) & (F.col("timestamp") < 1743465600000000))
    assert_same_rows(gap_filled_candles(span), duck(d, trade_sql.gap_filled_sql(42)))


def test_gap_fill_carries_close(trades):
    rows = {r.timestamp: r for r in gap_filled_candles(trades, "1s").collect()}
    assert sorted(rows) == [ts(0), ts(1), ts(2), ts(3)]
    g = rows[ts(2)]
    assert g.filled and g.open == g.high == g.low == g.close == 105.0 and g.num_trades == 0 and g.random is None


def test_dedup_and_quarantine(spark, data_dir):
    d = f"{data_dir}/odd"
    ticks = spark.read.parquet(f"{d}/trade_ticks.parquet")
    assert_same_rows(dedup_trades(ticks), duck(d, trade_sql.TRADE_DEDUP_SQL))
    assert_same_rows(tag_quarantine(ticks), duck(d, trade_sql.TRADE_QUARANTINE_SQL))


def test_trade_files_refuse_missing_and_empty(spark, scratch, data_dir):
    good = f"{data_dir}/sf0.001/trade_ticks.parquet"
    with pytest.raises(FileNotFoundError, match="nope"):
        read_trade_files(spark, f"{good} {scratch}/nope.parquet")
    empty = f"{scratch}/empty.parquet"
    open(empty, "wb").close()
    with pytest.raises(ValueError, match="empty"):
        read_trade_files(spark, [good, empty])
    assert read_trade_files(spark, f"{good}  {good}").count() == 2 * spark.read.parquet(good).count()


def test_seeded_pick_is_even_among_trades_at_one_time(spark):
    from tessera.functions.ordering import pick_key

    trades = spark.range(200_000).withColumn("bucket", F.floor(F.col("id") / 5))
    picked = trades.groupBy("bucket").agg(F.min_by(F.col("id") % 5, pick_key(F.col("id"), F.lit(7), 42)).alias("place"))
    counts = {r.place: r["count"] for r in picked.groupBy("place").count().collect()}
    assert all(abs(counts[i] - 8000) < 400 for i in range(5))  # five standard deviations


def test_price_outliers_match_reference_sql(spark, data_dir):
    from tessera.plans import trade_queries, trade_sql

    tables = f"{data_dir}/sf0.01"
    assert_same_rows(trade_queries.trade_price_outliers(spark, tables), duck(tables, trade_sql.TRADE_PRICE_OUTLIERS_SQL))
