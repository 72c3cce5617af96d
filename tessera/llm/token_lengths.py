"""How many tokens a corpus holds under every context limit, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrow import map_batches
from tessera.llm.encoder import Encoder

#: Lengths per range: sums run inside each range, and over the few ranges, never over the whole histogram at once.
RANGE = 1024


def length_histogram(docs: DataFrame, vocabulary: str, text_col: str = "text", special: bool = True) -> DataFrame:
    """Documents per exact encoded length: ``n_tokens, n_documents``.

    Null and empty texts have length 0.  Other columns are ignored; repeated rows count each time.
    Tasks count their own lengths first, so the shuffle carries one row per length and batch.
    ``special`` tells whether the strings of special tokens stand for those tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encoder = Encoder(vocabulary, special)
        for batch in batches:
            lengths = [len(encoder.ids(text.as_py() or "")) for text in batch.column(0)]
            values, counts = np.unique(np.array(lengths, "int64"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts.astype("int64"))], ["n_tokens", "n"])

    counted = map_batches(docs.select(F.col(text_col).alias("text")), count, "n_tokens long, n long")
    return counted.groupBy("n_tokens").agg(F.sum("n").alias("n_documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What every context limit keeps of the corpus, with one row per length that occurs.

    ``context_limit``: a limit of that many tokens; ``n_documents``: documents of exactly that
    length; ``n_longer``: documents a limit would cut; ``quantile``: share of documents no longer
    than the limit; ``total_tokens``: all tokens; ``truncated_tokens``: tokens left when every
    document is cut at the limit.  A limit L between two rows, above row R, keeps R's
    ``truncated_tokens + n_longer * (L - context_limit)``.  An empty histogram gives no rows.
    """
    ranged = histogram.withColumn("range", F.floor(F.col("n_tokens") / RANGE))
    tokens = F.col("n_tokens") * F.col("n_documents")
    sums = ranged.groupBy("range").agg(F.sum("n_documents").alias("docs"), F.sum(tokens).alias("tokens"))
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    ranges = sums.select(
        "range",
        F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    n_longer = F.col("docs_above") + F.coalesce(F.sum("n_documents").over(longer), F.lit(0))
    longer_tokens = F.col("tokens_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    return (
        ranged.join(ranges, "range")
        .withColumns({"n_longer": n_longer, "longer_tokens": longer_tokens})
        .select(
            F.col("n_tokens").alias("context_limit"),
            "n_documents",
            "n_longer",
            (1 - F.col("n_longer") / F.col("all_docs")).alias("quantile"),
            F.col("all_tokens").alias("total_tokens"),
            (F.col("all_tokens") - F.col("longer_tokens") + F.col("n_longer") * F.col("n_tokens")).alias("truncated_tokens"),
        )
    )
