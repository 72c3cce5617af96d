"""Bursts, valuations, correlations and stored sketches of trades."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators.bursts import trading_bursts
from tessera.operators.correlations import return_correlations
from tessera.operators.sketches import daily_price_sketches, price_quartiles, shared_trades
from tessera.operators.valuation import trades_valued, with_latest
from tessera.plans import trade_queries, trade_sql
from tests.compare import assert_same_rows, duck

MINUTE = 60_000_000
TRADES = "pair string, trade_id long, timestamp long, price double, quantity double"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, data_dir, sf):
    tables = f"{data_dir}/{sf}"
    assert_same_rows(trade_queries.trading_bursts(spark, tables), duck(tables, trade_sql.TRADING_BURSTS_SQL))
    expected = duck(tables, trade_sql.return_correlations_sql(trade_queries.SEED))
    assert_same_rows(trade_queries.pair_return_correlations(spark, tables), expected, rel=1e-6)


def test_bursts_cross_pieces_of_time(spark):
    at = [57, 59, 61, 66, 66, 70, 74.5, 200]
    rows = [("A", i, int(m * MINUTE), None if i == 2 else float(i), 2.0) for i, m in enumerate(at)]
    rows += [rows[0], ("A", 99, None, 1.0, 1.0), ("B", 0, 0, 1.0, 1.0)]
    got = trading_bursts(spark.createDataFrame(rows, TRADES), "5m").orderBy("start").collect()
    assert [(r.num_trades, r.open, r.close, r.volume) for r in got] == [(3, 0.0, None, 2.0), (4, 3.0, 6.0, 36.0)]
    assert got[1].end == dt.datetime(1970, 1, 1, 1, 14, 30)
    assert trading_bursts(spark.createDataFrame([], TRADES)).count() == 0


def test_a_busy_pair_is_dealt_by_time(spark, data_dir):
    plan = trading_bursts(spark.read.parquet(f"{data_dir}/sf0.001/trade_ticks.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(pair" in plan and plan.count("Exchange") == 2 and "piece" in plan.split("Exchange")[-1]


def test_latest_mark_before_each_row(spark):
    marks = [("x", 10, 1, 1.5), ("x", 10, 2, 2.5), ("x", 20, 3, None), ("x", 9_000 * MINUTE, 1, 9.0), ("y", 5, 1, 7.0)]
    rows = [("x", 9, "a"), ("x", 10, "b"), ("x", 30, "c"), ("x", 8_000 * MINUTE, "d"), ("x", 9_500 * MINUTE, "e"), ("z", 50, "f"), (None, 50, "g"), ("y", None, "h")]
    found = with_latest(
        spark.createDataFrame(rows, "key string, timestamp long, name string"),
        spark.createDataFrame(marks, "key string, timestamp long, trade_id long, mark double"),
    )
    assert {r.name: r.mark for r in found.collect()} == {"a": None, "b": 2.5, "c": 2.5, "d": 2.5, "e": 9.0, "f": None, "g": None, "h": None}


def test_trades_are_valued_once_each(spark):
    trades = spark.createDataFrame(
        [("AU", 1, 50, 2.0, 3.0), ("AU", 1, 50, 2.0, 3.0), ("AE", 1, 50, 2.0, 3.0), ("AE", 2, 5, 2.0, 3.0), ("NO", 1, 50, 1.0, 1.0), ("AU", 2, None, 1.0, 1.0)], TRADES
    )
    pairs = spark.createDataFrame([("AU", "U"), ("AE", "E")], "pair string, quote_asset string")
    rates = spark.createDataFrame([("E", 10, 1, 1.5)], "asset string, timestamp long, trade_id long, price double")
    got = {(r.pair, r.trade_id): (r.rate, r.value_usdz) for r in trades_valued(trades, pairs, rates, "U").collect()}
    assert got == {("AU", 1): (1.0, 6.0), ("AE", 1): (1.5, 9.0), ("AE", 2): (None, None), ("NO", 1): (None, None), ("AU", 2): (None, None)}


def test_quartiles_of_any_span_of_days(spark, data_dir):
    ticks = spark.read.parquet(f"{data_dir}/sf0.1/trade_ticks.parquet").where(F.col("pair") < "O")
    ticks = ticks.unionByName(ticks.limit(0))
    days = [(dt.date(2025, 1, 1), dt.date(2025, 3, 31)), (dt.date(2025, 2, 10), dt.date(2025, 2, 10)), (dt.date(2025, 3, 1), dt.date(2025, 2, 1))]
    spans = spark.createDataFrame(days + days[:1], "first_day date, last_day date")
    prices = defaultdict(list)
    for row in ticks.where("price is not null and timestamp is not null").collect():
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row.timestamp)).date()
        for first, last in days:
            if first <= day <= last:
                prices[first, last, row.pair].append(row.price)
    rows = price_quartiles(daily_price_sketches(ticks), spans).collect()
    assert len(rows) == len(prices) > 0
    for row in rows:
        known = sorted(prices[row.first_day, row.last_day, row.pair])
        assert row.n_prices == len(known)
        for share, price in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            rank, ranks = -(-len(known) * share // 1), [i for i, p in enumerate(known, 1) if p == price]
            assert ranks and min(abs(i - rank) for i in ranks) <= 0.01 * len(known)


def test_shared_trades_are_estimated_closely(spark):
    day = F.lit("1970-01-01").cast("date")
    ids = spark.range(300_000).select(F.lit("A").alias("pair"), F.col("id").alias("trade_id"), F.lit(5).cast("long").alias("timestamp"))
    landed = ids.where(F.col("trade_id") % 3 == 0).unionByName(ids.withColumn("trade_id", F.col("trade_id") + 300_000).limit(1000))
    other_day = ids.withColumn("timestamp", F.lit(10**12)).withColumn("trade_id", -F.col("trade_id"))
    row = shared_trades(ids.unionByName(ids).unionByName(other_day), landed, ids.select("pair", day.alias("day")).limit(1)).first()
    for got, exact in ((row.tick_trades, 300_000), (row.archive_trades, 101_000), (row.shared_trades, 100_000)):
        assert abs(got - exact) <= 0.03 * 301_000


def test_correlations_need_moving_prices(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 5)]
    closes = {"A": [1.0, 2.0, 8.0, 1.0], "B": [1.0, 3.0, 27.0, 1.0], "C": [1.0, 1.0, 1.0, 1.0], "D": [1.0, 0.0, 2.0, 4.0], "E": [None, 1.0, 4.0, 2.0]}
    rows = [(pair, day, close) for pair, values in closes.items() for day, close in zip(days, values)]
    got = {(r.first_pair, r.second_pair): (r.days, r.correlation) for r in return_correlations(spark.createDataFrame(rows, "pair string, day date, close double")).collect()}
    assert got == {("A", "B"): (2, pytest.approx(1)), ("A", "C"): (2, None), ("B", "C"): (2, None), ("A", "E"): (1, None), ("B", "E"): (1, None), ("C", "E"): (1, None)}


def test_reports_read_folders_with_a_space_in_their_name(spark, data_dir, tmp_path):
    folder = f"{tmp_path}/two words"
    spark.read.parquet(f"{data_dir}/sf0.001/trade_ticks.parquet").write.parquet(f"{folder}/trade_ticks.parquet")
    for report in (trade_queries.candles_1h, trade_queries.side_vwap_1d, trade_queries.trade_files_scan):
        assert report(spark, folder).count() > 0
