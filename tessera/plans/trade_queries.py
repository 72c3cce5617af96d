"""Trade reports over a folder of tables, one function per report, each ``(spark, tables_dir)``.

The tick table ``trade_ticks`` holds one row per trade print with an epoch
microsecond ``timestamp``.  Reports that also have a job form (candles, side
aggregates, daily summary, clean tables) write their output below the session's
shared folder and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.bursts import trading_bursts as bursts
from tessera.operators.candles import candles
from tessera.operators.correlations import return_correlations
from tessera.operators.series import candle_returns, gap_filled_candles, side_imbalance, within_span
from tessera.operators.sketches import daily_price_sketches, price_quartiles
from tessera.operators.trades import (
    price_outliers,
    SPAN_END_MICROS,
    SPAN_START_MICROS,
    distinct_trades_approx,
    price_quartiles_by_day,
    trade_event_times,
    trade_sides as label_sides,
)
from tessera.plans.tables import read_table, table_path
from tessera.plans.trade_jobs import (
    candle_job,
    daily_summary_job,
    dedup_job,
    quarantine_job,
    read_partitioned_trades,
    side_job,
    write_partitioned_trades,
)
from tessera.session import fresh_dir
from tessera.sources.trades import read_trade_files

# Seed of the per-candle random pick.
SEED = 42


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_ticks")


def _candle_report(spark: SparkSession, tables_dir: str, interval: str) -> DataFrame:
    out = fresh_dir(spark, f"candles-{interval}")
    target = candle_job(spark, [table_path(tables_dir, "trade_ticks")], interval, out, seed=SEED)
    return spark.read.parquet(target)


def _side_report(spark: SparkSession, tables_dir: str, interval: str) -> DataFrame:
    out = fresh_dir(spark, f"sides-{interval}")
    target = side_job(spark, [table_path(tables_dir, "trade_ticks")], interval, out)
    return spark.read.parquet(target)


def candles_500ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candle_report(spark, tables_dir, "500ms")


def candles_1s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candle_report(spark, tables_dir, "1s")


def candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candle_report(spark, tables_dir, "1m")


def candles_7m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candle_report(spark, tables_dir, "7m")


def candles_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candle_report(spark, tables_dir, "1h")


def candles_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candle_report(spark, tables_dir, "1d")


def candles_3d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candle_report(spark, tables_dir, "3d")


# The pair of the single-series candle report.
SINGLE_PAIR = "REJOXUSDZ"


def single_pair_candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "candles-pair-1m")
    target = candle_job(spark, [table_path(tables_dir, "trade_ticks")], "1m", out, pair=SINGLE_PAIR, seed=SEED)
    return spark.read.parquet(target).orderBy("timestamp")


def candles_1h_gap_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks = within_span(_ticks(spark, tables_dir), SPAN_START_MICROS, SPAN_END_MICROS)
    return gap_filled_candles(ticks, "1h", SEED)


def candle_returns_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candle_returns(_ticks(spark, tables_dir), "1h", SEED)


def side_vwap_1s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _side_report(spark, tables_dir, "1s")


def side_vwap_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _side_report(spark, tables_dir, "1m")


def side_vwap_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _side_report(spark, tables_dir, "1h")


def side_vwap_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _side_report(spark, tables_dir, "1d")


def side_imbalance_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return side_imbalance(_ticks(spark, tables_dir), "1h")


def pair_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_summary_job(_ticks(spark, tables_dir), fresh_dir(spark, "daily-summary"), SEED)


def trade_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_event_times(_ticks(spark, tables_dir))


def trade_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_sides(_ticks(spark, tables_dir))


def trade_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = fresh_dir(spark, "ticks-by-pair-day")
    write_partitioned_trades(_ticks(spark, tables_dir), target)
    return read_partitioned_trades(spark, target)


def trade_price_quantiles_approx_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_quartiles_by_day(_ticks(spark, tables_dir))


def trade_distinct_ids_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_trades_approx(_ticks(spark, tables_dir))


def trade_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_job(_ticks(spark, tables_dir), fresh_dir(spark, "ticks-dedup"))


def trade_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "ticks-quarantine")
    return quarantine_job(_ticks(spark, tables_dir), f"{base}/clean", f"{base}/quarantined")


def trade_files_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trade_files(spark, [table_path(tables_dir, "trade_ticks")])


def trade_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades priced over ten times, or under a tenth of, the pair's median of the day: such a print spoils a candle."""
    return price_outliers(read_table(spark, tables_dir, "trade_ticks"), factor=10)


def trading_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of a pair's trades that are less than five minutes apart."""
    return bursts(_ticks(spark, tables_dir), "5m")


#: Spans of days for which the price report gives quartiles.
PRICE_SPANS = [("2025-01-01", "2025-01-31"), ("2025-02-10", "2025-02-16"), ("2025-01-01", "2025-03-31")]


def price_quantiles_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price quartiles per pair in each of some spans of days, read from stored daily sketches instead of the trades."""
    stored = fresh_dir(spark, "daily-prices")
    daily_price_sketches(_ticks(spark, tables_dir)).repartition("day").write.partitionBy("day").parquet(stored)
    spans = spark.createDataFrame(PRICE_SPANS, "first_day string, last_day string").select(*(F.to_date(c).alias(c) for c in ("first_day", "last_day")))
    return price_quartiles(spark.read.parquet(stored), spans)


def pair_return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the daily returns of every two pairs follow each other in the trading span."""
    daily = candles(within_span(_ticks(spark, tables_dir), SPAN_START_MICROS, SPAN_END_MICROS), "1d", seed=SEED)
    return return_correlations(daily.select("pair", F.to_date("timestamp").alias("day"), "close"))
