"""Vector searches against brute force, and mixing rates against their targets, on rows made up for the tests."""

import subprocess
import sys
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.exact_search import top_products
from tessera.llm.mixing import mixed, mixing_rates

SCHEMA = "vec_id long, vector array<double>, label string, score string"


def vectors(spark, n=900, size=8):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(n, size)).round(1)
    rows[100:400] = rows[100]  # one very common vector
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0]]
    data = [(i, r.tolist(), None, "x") for i, r in enumerate(rows)]
    data += [(n + i, v, None, None) for i, v in enumerate(odd)] + [(None, rows[0].tolist(), None, None)]
    return rows, spark.createDataFrame(data, SCHEMA).repartition(4)


def test_exact_products(spark):
    rows, df = vectors(spark)
    found = {}
    for r in top_products(df, df.where("vec_id % 30 = 0"), k=5, pivots=16).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, len(rows), 30):
        products = (rows @ rows[q]).round(6)
        products[q] = -np.inf
        own = (rows[found[q]] @ rows[q]).round(6)
        assert own.tolist() == np.sort(products)[::-1][:5].tolist()
    assert len(found) == 30
    assert top_products(df.limit(0), df.limit(0), k=5).count() == 0


#: 60 tasks with 2,000 vectors each, of which 2,000 are sampled (1 MB); a choice from every task would be 60 MB.
SAMPLE = """
from pyspark.sql import SparkSession, functions as F
from tessera.llm.vectors import sample_of

conf = {"spark.master": "local[4]", "spark.ui.enabled": "false", "spark.driver.maxResultSize": "8m", "spark.sql.shuffle.partitions": "4"}
spark = SparkSession.builder.config(map=conf).getOrCreate()
rows = spark.range(0, 120_000, 1, 60).select(F.col("id").alias("vec_id"), F.transform(F.sequence(F.lit(1), F.lit(64)), lambda i: F.col("id") + i / 64).alias("vector"))
sample = sample_of(rows, 2000)
first = [r.id for r in spark.range(120_000).orderBy(F.xxhash64("id")).limit(2000).collect()]
assert sample.shape == (2000, 64) and (sample[:, 63] - 1).tolist() == first
"""


def test_sample_of_many_tasks_fits_the_driver():
    ran = subprocess.run([sys.executable, "-c", SAMPLE], cwd=Path(__file__).parents[2], capture_output=True, text=True, timeout=300)
    assert ran.returncode == 0, ran.stderr[-2000:]


def test_mixing_meets_targets(spark):
    plain, junk = "some plain words in a row ", "BUY NOW $$$ "
    texts = [(i, (junk if i % 5 == 0 else plain) * (1 + i % 7), "x") for i in range(1000)] + [(1000, None, None), (1001, "", None), (None, plain, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, copies string")
    labelled = docs.where("doc_id < 500").select("doc_id", F.when(F.col("doc_id") % 5 == 0, "junk").otherwise("plain").alias("domain"))
    rates = mixing_rates(docs, labelled, {"plain": 0.95, "junk": 0.05})
    total = rates.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.get("posterior", F.lit(i))) for i in range(2)), F.sum("tokens")).first()
    assert np.allclose(total[:2], [0.95 * total[2], 0.05 * total[2]], rtol=1e-3)
    result = mixed(docs, rates)
    assert result.columns == docs.columns and result.where("doc_id is null").count() == 1
    assert result.where("text like 'BUY%'").count() < 120 and result.where("text like 'some%'").select("doc_id").distinct().count() == 801
    assert mixing_rates(docs.limit(0), labelled, {"plain": 0.95, "junk": 0.05}).count() == 0


def test_mixing_stage_keeps_every_document(spark, scratch):
    # Made-up texts; some are half junk, so that their domain is uncertain.
    plain, junk = "some plain words in a row ", "BUY NOW $$$ "
    texts = [(i, [junk, plain + junk, plain, plain, plain][i % 5] * (1 + i % 7), "x") for i in range(1000)] + [(1000, None, None), (1001, "", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, copies string")
    low = (F.col("doc_id") % 5 == 0) | (F.col("doc_id") % 50 == 1)
    labels = docs.where("doc_id < 500").select("doc_id", F.when(low, 0).otherwise(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    result = corpus_pipeline.mixing(spark, docs, scratch)
    assert {r.doc_id for r in result.select("doc_id").collect()} == set(range(1002))
    words = F.size(F.split(F.trim("text"), " +"))
    junk_words, all_words = result.agg(F.sum(F.when(F.col("doc_id") % 5 == 0, words)), F.sum(words)).first()
    assert 0.03 < junk_words / all_words < 0.06
    assert corpus_pipeline.mixing(spark, docs.limit(0), scratch).count() == 0
