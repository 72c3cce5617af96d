"""An index of the words of a corpus, and searches for phrases that read only the rows of their own words."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import fold_case, token_array, token_words
from tessera.operators.text import DOC_ID


def write_phrase_index(docs: DataFrame, folder: str, id_cols: Sequence[str] = DOC_ID) -> None:
    """Write every token of ``docs``, lower-cased: ``word``, its document, ``at`` (its number there) and ``pos``.

    Rows are sorted by word over all files, so that a search skips nearly all of them by their statistics.
    A very common word fills several files.
    """
    found = docs.select(*id_cols, F.posexplode_outer(token_array(F.col("text"))).alias("at", "_t")).where(F.col("_t").isNotNull())
    rows = found.select(fold_case(F.col("_t.word")).alias("word"), *id_cols, "at", "_t.pos")
    order = ["word", *id_cols, "at"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)


def find_phrases(spark: SparkSession, folder: str, phrases: Iterable[str], id_cols: Sequence[str] = DOC_ID) -> DataFrame:
    """Every place where the tokens of a phrase follow each other: ``phrase``, the document and the first token's ``pos``.

    Case does not matter, and neither does what stands between the tokens.  Places may overlap.  A repeated phrase counts once; one without tokens has no place.
    """
    asked = spark.createDataFrame([(p,) for p in sorted(set(phrases))], "phrase string")
    terms = asked.select("phrase", token_words(F.col("phrase")).alias("_w")).select("phrase", F.size("_w").alias("size"), F.posexplode("_w").alias("nth", "word"))
    # The caller's own phrases, so the list is as short as what was asked for.
    terms = terms.withColumn("word", fold_case(F.col("word"))).collect()
    wanted = spark.createDataFrame(terms, "phrase string, size int, nth int, word string")
    rows = spark.read.parquet(folder).where(F.col("word").isin(sorted({t.word for t in terms})))
    places = rows.join(F.broadcast(wanted), "word").withColumn("start", F.col("at") - F.col("nth"))
    whole = places.groupBy("phrase", *id_cols, "start", "size").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("pos"))
    return whole.where(F.col("n") == F.col("size")).select("phrase", *id_cols, "pos")
