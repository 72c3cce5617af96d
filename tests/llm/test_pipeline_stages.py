"""Each stage of the corpus pipeline, and all of them together, on small tables made up for the tests."""

import base64
import pickle
import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.arrow import by_value
from tessera.llm.encoder import Encoder, read_vocabulary
from tessera.llm.mixing import mixed, mixing_rates, shares_reached
from tessera.llm.toxicity import Settings, TextCnn


def text(i):
    """A text of its own; every third one holds a made-up insult."""
    rng = random.Random(i)
    words = [f"w{rng.randrange(400)}" for _ in range(80)]
    return " ".join([*words[:40], "blorbish", *words[40:]] if i % 3 == 0 else words)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with columns named like a stage's outputs; the last ones are a copy, a null, and a made-up credential."""
    folder = str(tmp_path_factory.mktemp("tables"))
    hidden = base64.b64encode(b'token = "abcdef123"').decode()
    texts = [*map(text, range(400)), text(1), None, f"{text(1001)} {hidden} end"]
    rows = [(i, t, "en", "web", len(t or ""), "kept", f"row {i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity string, is_toxic string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 == 0), int(i % 3 == 1)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def test_toxicity_stage_drops_toxic_rows_and_keeps_columns(spark, docs, tables):
    kept = corpus_pipeline.toxicity(spark, docs, tables)
    assert kept.schema == docs.schema
    rows = kept.collect()
    assert all(r.toxicity == "kept" and r.is_toxic == f"row {r.doc_id}" for r in rows)
    ids = {r.doc_id for r in rows}
    assert len(ids & set(range(0, 400, 3))) < 10 and len(ids - set(range(0, 400, 3))) > 260


def test_near_duplicates_stage_keeps_the_first_copy(spark, docs, tables):
    kept = corpus_pipeline.near_duplicates(spark, docs, tables)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == set(range(403)) - {400}


def test_secrets_stage_redacts_and_counts_anew(spark, docs, tables):
    clean = corpus_pipeline.secrets(spark, docs, tables)
    assert clean.columns == docs.columns
    rows = {r.doc_id: r for r in clean.collect()}
    assert rows[402].text == f"{text(1001)} [removed] end" and rows[402].n_chars == len(rows[402].text)
    assert all(rows[i].text == text(i) for i in range(400)) and rows[401].text is None


def test_packing_stage_holds_every_token_once(spark, docs, tables):
    encoder = Encoder(read_vocabulary())
    pieces = {}
    for r in corpus_pipeline.packing(spark, docs, tables).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    for r in docs.collect():
        ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[r.doc_id])), "<u4").tolist()
        assert ids == [*encoder.ids(r.text or "").tolist(), 0]


def test_the_whole_pipeline(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len(ids & set(range(0, 400, 3))) < 10 and len(ids - set(range(0, 400, 3))) > 260 and 400 not in ids


def test_rare_domains_are_not_repeated_without_limit(spark, caplog):
    plain, junk = "some plain words in a row ", "BUY NOW $$$ "
    rows = [(i, (plain if i % 50 == 0 else junk) * (1 + i % 7)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = docs.select("doc_id", F.when(F.col("doc_id") % 50 == 0, "plain").otherwise("junk").alias("domain"))
    weights = {"plain": 0.95, "junk": 0.05}
    rates = mixing_rates(docs, labelled, weights, keep_all=True, highest=8)
    copies = {r.doc_id: r.copies for r in rates.collect()}
    assert min(copies.values()) == 1 and max(copies.values()) == 8
    assert all(copies[i] >= 7 for i in range(0, 2000, 50)) and mixed(docs, rates).count() < 2500
    assert "cannot be met" in caplog.text and 0.1 < shares_reached(rates, weights)["plain"] < 0.3


def test_workers_need_no_installed_package(tmp_path):
    model = TextCnn.untrained(Settings(buckets=1 << 8))
    data = by_value(model)
    assert pickle.loads(data).score(b"some words") == model.score(b"some words")
    (tmp_path / "model").write_bytes(data)
    code = "import pickle, sys; m = pickle.load(open('model', 'rb')); print(m.score(b'some words')); assert 'tessera' not in sys.modules"
    found = subprocess.run([sys.executable, "-I", "-c", code], cwd=tmp_path, capture_output=True, text=True)
    assert found.returncode == 0, found.stderr
    assert float(found.stdout) == model.score(b"some words")
