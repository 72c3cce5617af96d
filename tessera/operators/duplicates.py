"""Repeated dump lines and duplicate-article clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.session import materialize


def duplicate_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Non-empty raw lines occurring two or more times: first location, copies, length.

    Lines are equal if their SHA-256 and length are, so no text crosses the shuffle and
    copies are already counted together in the task that reads them.
    """
    v = F.col(value_col)
    keyed = lines.where(v != F.lit("")).select("shard", "line_no", F.unhex(F.sha2(v, 256)).alias("_h"), F.length(v).alias("_n"))
    grouped = keyed.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("shard", "line_no")).alias("_first"))
    return grouped.where(F.col("copies") > 1).select(
        F.col("_first.shard").alias("first_shard"),
        F.col("_first.line_no").alias("first_line_no"),
        F.col("copies").cast("long"),
        F.col("_n").cast("long").alias("n_chars"),
    )


def duplicate_article_groups(docs: DataFrame) -> DataFrame:
    """Connected components of lines linked by an equal non-empty url or equal non-empty text.

    Every line is linked to the first line with its url and to the first with its text, so
    a key shared by many lines gives no more links than it has lines.  Texts enter as SHA-256
    digests, so long articles never cross a shuffle.
    """
    keyed = docs.select(
        "shard",
        "line_no",
        F.when(F.col("url") != F.lit(""), F.concat(F.lit("u:"), F.col("url"))).alias("_ku"),
        F.when(F.col("text") != F.lit(""), F.concat(F.lit("t:"), F.sha2(F.col("text"), 256))).alias("_kt"),
    ).withColumn("_id", F.monotonically_increasing_id())
    keyed = materialize(keyed, "article-keys")
    edges = keyed.select("_id", F.explode(F.array_compact(F.array("_ku", "_kt"))).alias("_key"))
    firsts = edges.groupBy("_key").agg(F.min("_id").alias("_first"), F.count("_id").alias("_lines")).where(F.col("_lines") > 1)
    components = connected_components(edges.join(firsts, "_key").select(F.col("_id").alias("a"), F.col("_first").alias("b")))
    members = keyed.select("shard", "line_no", "_id").join(components, F.col("_id") == F.col("node"))
    groups = members.groupBy("component").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct("shard", "line_no")).alias("_first")
    )
    return members.join(groups, "component").where(F.col("group_size") >= 2).select(
        "shard",
        "line_no",
        F.col("_first.shard").alias("group_shard"),
        F.col("_first.line_no").alias("group_line_no"),
        F.col("group_size").cast("long"),
    )
