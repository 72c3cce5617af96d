"""Plan shape: partial aggregates before one shuffle, no Python in text and trade aggregates, no shuffle for neighbours."""

from tessera.operators.candles import candles
from tessera.operators.sides import side_vwap
from tessera.operators.text import mostly_capitalized, short_abbreviations, token_context, word_frequencies, word_neighbours, words
from tessera.sources.corpus import scan_corpus


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_candle_plan(spark, data_dir):
    ticks = spark.read.parquet(f"{data_dir}/sf0.01/trade_ticks.parquet")
    p = plan(candles(ticks, "1h"))
    assert "partial_min_by" in p and "partial_max_by" in p and "partial_sum" in p
    assert p.count("Exchange") == 1
    assert "PythonEval" not in p and "ArrowEval" not in p
    assert "ReadSchema: struct<pair:string,trade_id:bigint,price:double,quantity:double,timestamp:bigint>" in p
    assert "PushedFilters: [IsNotNull(timestamp)]" in p
    s = plan(side_vwap(ticks, "1h"))
    assert "HashAggregate" in s and s.count("Exchange") == 1


def test_text_plans(spark, data_dir):
    docs = scan_corpus(spark.read.parquet(f"{data_dir}/sf0.01/wiki_lines.parquet")).select("shard", "line_no", "text")
    ctx = plan(token_context(docs))
    assert "Exchange" not in ctx and "Python" not in ctx and "Window" not in ctx
    for df in (mostly_capitalized(words(docs)), short_abbreviations(word_neighbours(docs)), word_frequencies(docs)):
        p = plan(df)
        assert "Python" not in p and "HashAggregate" in p
