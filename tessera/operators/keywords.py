"""Words that belong together, and words that mark a document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import fold_case, token_words
from tessera.operators.text import DOC_ID
from tessera.session import materialize


def word_collocations(docs: DataFrame, min_count: int = 10) -> DataFrame:
    """Neighbouring words seen together more than ``min_count`` times, and how much more often than by chance.

    Each token is counted once, with the one after it (null at the end of a document).  The
    counts of single words are sums over that table of pairs, so texts are read only once.
    ``lift`` is the pair's count over the one expected if words followed each other at random.
    """
    folded = docs.select(F.transform(token_words(F.col("text")), fold_case).alias("first"))
    following = folded.select("first", F.slice("first", 2, F.greatest(F.size("first"), F.lit(0))).alias("second"))
    pairs = following.select(F.explode_outer(F.arrays_zip("first", "second")).alias("_p")).where(F.col("_p.first").isNotNull())
    counted = materialize(pairs.groupBy("_p.first", "_p.second").agg(F.count(F.lit(1)).alias("count")), "word-pairs")
    total = counted.agg(F.sum("count")).first()[0] or 0
    words = counted.groupBy("first").agg(F.sum("count").alias("first_count"))
    frequent = counted.where(F.col("second").isNotNull() & (F.col("count") > min_count))
    by_chance = F.col("first_count").cast("double") * F.col("second_count")
    return (
        frequent.join(words, "first")
        .join(words.select(F.col("first").alias("second"), F.col("first_count").alias("second_count")), "second")
        .select("first", "second", "count", "first_count", "second_count", (F.col("count") * F.lit(float(total)) / by_chance).alias("lift"))
    )


def article_keywords(docs: DataFrame, top: int = 10, id_cols: Sequence[str] = DOC_ID) -> DataFrame:
    """The ``top`` words of each document that are frequent in it and rare in the others.

    The score is the word's count times the logarithm of all documents over those that hold it.
    Documents without a token have no row and do not count.  A document's own counts come from its
    sorted words, in place, so only its distinct words are shuffled.
    """
    folded = docs.select(*id_cols, F.transform(token_words(F.col("text")), fold_case).alias("_w"))
    # The empty word, which no text holds, counts the documents.
    held = F.when(F.size("_w") > 0, F.array_append(F.array_distinct("_w"), F.lit("")))
    holding = folded.select(F.explode_outer(held).alias("word")).where(F.col("word").isNotNull())
    holding = materialize(holding.groupBy("word").agg(F.count(F.lit(1)).alias("docs")), "documents-by-word")
    everything = holding.where(F.col("word") == "").first()
    n = float(everything.docs) if everything else 0.0

    ordered = folded.select(*id_cols, F.sort_array("_w").alias("_w"))
    places = F.when(F.size("_w") > 0, F.sequence(F.lit(0), F.size("_w") - 1))
    starts = F.filter(places, lambda i: (i == 0) | (F.get("_w", i) != F.get("_w", i - 1)))
    runs = F.transform(
        "_s",
        lambda s, i: F.struct(F.get("_w", s).alias("word"), (F.coalesce(F.get("_s", i + 1), F.size("_w")) - s).cast("long").alias("count")),
    )
    counted = ordered.select(*id_cols, "_w", starts.alias("_s")).select(*id_cols, F.explode_outer(runs).alias("_r"))
    counted = counted.where(F.col("_r").isNotNull()).select(*id_cols, "_r.word", "_r.count")
    scored = counted.join(holding, "word").withColumn("score", F.round(F.col("count") * F.log(F.lit(n) / F.col("docs")), 9))
    best = Window.partitionBy(*id_cols).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(*id_cols, "rank", "word", "count", "docs", "score")
