"""How often to draw documents so that each domain has its share of the mixture's tokens."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow import with_outputs
from tessera.llm.encoder import Encoder
from tessera.session import materialize


def document_tokens(docs: DataFrame, vocabulary: str, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` and ``tokens``, the number of tokens of each text; null for a null text.  Strings of special tokens are ordinary text."""

    def start():
        encoder = Encoder(vocabulary, special=False)
        return lambda value: (None if value is None else len(encoder.ids(value)),)

    return with_outputs(docs, [F.col(text)], start, [T.StructField("tokens", T.LongType())], keep)


def exact_domain_rates(counted: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add to documents (``domain``, ``tokens``) the average number of copies (``rate``) that gives each domain its weight.

    The mixture has as many tokens as the weighted domains together.  A domain without tokens gets rate 0 and leaves its weight to the others,
    in proportion.  So do documents of other domains or of none.  Texts without tokens have the rate of their domain.
    """
    counted = materialize(counted, "document-tokens")
    sums = counted.where(F.col("domain").isin(list(weights))).groupBy("domain").agg(F.sum("tokens").alias("tokens"))
    totals = {row.domain: row.tokens for row in sums.collect() if row.tokens}
    everything, weight = sum(totals.values()), sum(weights[d] for d in totals)
    rates = {d: weights[d] / weight * everything / tokens for d, tokens in totals.items() if weight > 0}
    rate = F.lit(0.0)
    for domain, value in rates.items():
        rate = F.when(F.col("domain") == domain, value).otherwise(rate)
    return counted.withColumn("rate", rate)
