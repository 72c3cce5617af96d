"""Collocations and keywords, against brute force and reference SQL."""

import math

import pytest

from tessera.operators.keywords import article_keywords, word_collocations
from tessera.plans import text_sql
from tessera.sources.corpus import scan_corpus
from tests.compare import assert_same_rows, duck

SCHEMA = "shard string, line_no long, text string"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, data_dir, sf):
    docs = scan_corpus(spark.read.parquet(f"{data_dir}/{sf}/wiki_lines.parquet")).select("shard", "line_no", "text")
    assert_same_rows(word_collocations(docs), duck(f"{data_dir}/{sf}", text_sql.WORD_COLLOCATIONS_SQL))
    assert_same_rows(article_keywords(docs), duck(f"{data_dir}/{sf}", text_sql.ARTICLE_KEYWORDS_SQL))


def test_small_texts(spark):
    texts = ["New York new york", "york", None, "", "---", "a b"]
    docs = spark.createDataFrame([("s", i, t) for i, t in enumerate(texts)], SCHEMA)
    # "---" is a token too, so there are eight in four documents.
    pairs = {(r["first"], r["second"]): (r["count"], r.first_count, r.second_count, r.lift) for r in word_collocations(docs, min_count=1).collect()}
    assert pairs == {("new", "york"): (2, 2, 3, pytest.approx(2 * 8 / 6))}
    rows = {(r.line_no, r.rank): (r.word, r["count"], r.docs, r.score) for r in article_keywords(docs, top=1).collect()}
    assert rows[(0, 1)] == ("new", 2, 1, pytest.approx(2 * math.log(4), abs=1e-9))
    assert rows[(5, 1)][0] == "a" and rows[(4, 1)][0] == "---" and len(rows) == 4


def test_empty_corpus(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert word_collocations(empty).count() == 0 and article_keywords(empty).count() == 0
