"""The candle store and live candles end equal to candles of all archives, however those arrive."""

import shutil

import pytest
from pyspark.sql import functions as F

from tessera.operators.candles import candles
from tessera.plans import candle_store
from tessera.streaming import live_candles as live
from tessera.streaming.archives import archive_stream
from tests.compare import Result, assert_same_rows

EXACT = ["high", "low", "open", "close", "num_trades", "volume"]


@pytest.fixture(scope="module")
def archives(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/{sf}/trade_archives.parquet") for sf in ("sf0.1", "odd")]
    return tables[0].unionByName(tables[1]).dropDuplicates(["path"]).cache()


def same_rows(got, expected):
    assert_same_rows(got, Result(expected.columns, [tuple(r) for r in expected.collect()]))


def test_an_update_rewrites_only_the_days_it_touches(spark, archives, tmp_path):
    from tessera.sources.files import list_dirs

    store = f"{tmp_path}/store"
    newest = archives.orderBy(F.desc("modification_time"), "path").where(F.col("length") > 0).limit(1)
    candle_store.update_candle_store(archives.join(newest, "path", "left_anti"), store)
    (first,) = list_dirs(spark, f"{store}/data")
    candle_store.update_candle_store(archives, store)
    (second,) = set(list_dirs(spark, f"{store}/data")) - {first}
    assert len(list_dirs(spark, f"{store}/data/{second}")) <= 2 < len(list_dirs(spark, f"{store}/data/{first}"))


def copy_once(source, target):
    import os

    return target if os.path.exists(target) else shutil.copy2(source, target)
