"""Unsupervised abbreviation scoring from the corpus alone.

Follows the type-based collocation test of Kiss and Strunk (2006, "Unsupervised
multilingual sentence boundary detection"): a word type that is almost always
followed by its period, is short, and has internal periods is an abbreviation;
a type often seen without the period is penalised.  All counts are Spark
aggregates over the token table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import fold_case

# Probability of a period after an abbreviation under the alternative hypothesis.
ABBREVIATION_PERIOD_PROB = 0.99
# Score at or above which a type is taken to be an abbreviation.
SCORE_THRESHOLD = 0.3


def abbreviation_model(toks: DataFrame) -> DataFrame:
    """Score every word type seen with a final period.

    Output per type (lower-cased, final period removed): ``with_period`` and
    ``without_period`` counts, ``length`` (characters other than periods),
    ``internal_periods``, the log-likelihood ratio ``log_likelihood``, the scaled
    ``score`` and ``is_abbreviation``.
    """
    w = F.col("word")
    has_dot = w.endswith(".")
    base = fold_case(F.regexp_replace(w, "\\.$", ""))
    typed = toks.select(base.alias("word_type"), has_dot.alias("_dot"))
    totals = typed.agg(F.count(F.lit(1)).alias("n"), F.count_if("_dot").alias("d")).first()
    n_total, n_dot = int(totals["n"] or 0), int(totals["d"] or 0)
    spark = toks.sparkSession
    schema = (
        "word_type string, with_period bigint, without_period bigint, length int, internal_periods int, "
        "log_likelihood double, score double, is_abbreviation boolean"
    )
    if n_total == 0 or n_dot == 0 or n_dot == n_total:
        return spark.createDataFrame([], schema)
    p = n_dot / n_total
    lp, lq = math.log(p), math.log(1 - p)
    la, lb = math.log(ABBREVIATION_PERIOD_PROB), math.log(1 - ABBREVIATION_PERIOD_PROB)
    counts = (
        typed.where(F.col("word_type").rlike("\\p{L}"))
        .groupBy("word_type")
        .agg(F.count_if("_dot").alias("with_period"), F.count_if(~F.col("_dot")).alias("without_period"))
        .where(F.col("with_period") > 0)
    )
    k, m = F.col("with_period").cast("double"), F.col("without_period").cast("double")
    h0 = k * F.lit(lp) + m * F.lit(lq)
    h1 = k * F.lit(la) + m * F.lit(lb)
    ll = F.lit(-2.0) * (h0 - h1)
    length = F.length(F.regexp_replace("word_type", "\\.", ""))
    internal = F.length("word_type") - length
    scored = counts.select(
        "word_type",
        F.col("with_period").cast("long"),
        F.col("without_period").cast("long"),
        length.cast("int").alias("length"),
        internal.cast("int").alias("internal_periods"),
        ll.alias("log_likelihood"),
    )
    score = (
        F.col("log_likelihood")
        * F.exp(-F.col("length").cast("double"))
        * (F.col("internal_periods") + 1).cast("double")
        * F.pow(F.greatest(F.col("length"), F.lit(1)).cast("double"), -F.col("without_period").cast("double"))
    )
    return scored.withColumn("score", score).withColumn("is_abbreviation", F.col("score") >= F.lit(SCORE_THRESHOLD))
