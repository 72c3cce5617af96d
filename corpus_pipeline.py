"""From raw documents to packed training sequences, stage by stage.

``STAGES`` names the stages in order.  Each takes the session, the documents that the stage before
it kept, and the folder of the other tables; ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.credentials import redact_secrets
from tessera.llm.encoder import read_vocabulary
from tessera.llm.mixing import mixed, mixing_rates
from tessera.llm.near_duplicates import without_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.queries import MAX_BITS, SHINGLE, labelled_domains
from tessera.llm.toxicity import score_toxicity, train_toxicity
from tessera.plans.tables import read_table
from tessera.session import materialize

#: How often the mixing stage may use one document.
MOST_COPIES = 8


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose score is above the toxicity threshold of their language."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs, model, outputs=("__toxicity", "__is_toxic"))
    return scored.where(~F.col("__is_toxic")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, SHINGLE, MAX_BITS)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count the characters anew."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat good documents, so that 95 % of tokens are of good ones, while every document stays.

    None is used more than ``MOST_COPIES`` times; where good ones are too rare, their share stays smaller.
    """
    weights = {"good": 0.95, "low": 0.05}
    rates = mixing_rates(docs, labelled_domains(spark, tables_dir), weights, keep_all=True, highest=MOST_COPIES)
    return mixed(docs, rates)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of at most 1024."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to the shared folder before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
