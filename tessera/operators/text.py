"""Word statistics over a tokenized corpus.

A document is one row with identity columns and a ``text`` column.  Tokens come
from built-in split/regexp functions; neighbour words are read from the
document's own token array, so no operator here shuffles raw tokens by document.
Aggregates group by the lower-cased word with partial aggregation before the
shuffle, so frequent words collapse map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import (
    fold_case,
    is_dotted_candidate,
    is_latin,
    is_short_candidate,
    pieces,
    starts_upper,
    starts_upper_legacy,
    suitable_dotted,
    suitable_short,
    token_array,
    token_words,
    word_of,
)

DOC_ID = ("shard", "line_no")


# Token rows are generated with the outer generators and their null rows dropped
# afterwards: for a plain generator the optimizer infers a ``size(array) > 0``
# filter below it, which would evaluate the tokenizing expression twice per text.


def tokens(docs: DataFrame, id_cols: Sequence[str] = DOC_ID) -> DataFrame:
    """One row per kept token: identity, ``pos`` (piece index before dropping) and ``word``."""
    exploded = docs.select(*id_cols, F.posexplode_outer(pieces(F.col("text"))).alias("pos", "_piece"))
    words = exploded.select(*id_cols, F.col("pos").cast("int").alias("pos"), word_of(F.col("_piece")).alias("word"))
    return words.where(F.col("word") != F.lit(""))


def words(docs: DataFrame, id_cols: Sequence[str] = DOC_ID) -> DataFrame:
    """One row per kept token, without its position: identity and ``word``.

    Same tokens as ``tokens``, read in one regex pass over each text; use it for
    every report that does not need positions.
    """
    out = docs.select(*id_cols, F.explode_outer(token_words(F.col("text"))).alias("word"))
    return out.where(F.col("word").isNotNull())


def word_neighbours(docs: DataFrame, id_cols: Sequence[str] = DOC_ID) -> DataFrame:
    """Every kept token with its previous kept token (``prev``, null first), without positions."""
    arr = docs.select(*id_cols, token_words(F.col("text")).alias("_w"))
    ex = arr.select(*id_cols, "_w", F.posexplode_outer("_w").alias("_k", "word")).where(F.col("word").isNotNull())
    return ex.select(*id_cols, F.get(F.col("_w"), F.col("_k") - 1).alias("prev"), "word")


def token_context(docs: DataFrame, id_cols: Sequence[str] = DOC_ID) -> DataFrame:
    """Every kept token with the previous and next kept token of its document (null at the ends)."""
    arr = docs.select(*id_cols, token_array(F.col("text")).alias("_toks"))
    ex = arr.select(*id_cols, "_toks", F.posexplode_outer("_toks").alias("_k", "_t")).where(F.col("_t").isNotNull())
    return ex.select(
        *id_cols,
        F.col("_t.pos").alias("pos"),
        F.get(F.col("_toks"), F.col("_k") - 1)["word"].alias("prev"),
        F.col("_t.word").alias("word"),
        F.get(F.col("_toks"), F.col("_k") + 1)["word"].alias("next"),
    )


def longest_word(toks: DataFrame) -> DataFrame:
    """The longest token (code points); ties go to the smallest word.  No row for no tokens."""
    return (
        toks.select("word", F.length("word").alias("word_length"))
        .orderBy(F.col("word_length").desc(), F.col("word").asc())
        .limit(1)
    )


def average_word_length(toks: DataFrame) -> DataFrame:
    return toks.agg(F.avg(F.length("word")).cast("double").alias("avg_word_length"))


def latin_word_counts(toks: DataFrame) -> DataFrame:
    """Occurrences of each ASCII-letter word, case folded."""
    return (
        toks.where(is_latin(F.col("word")))
        .groupBy(fold_case("word").alias("word_lower"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_latin_word(toks: DataFrame) -> DataFrame:
    return latin_word_counts(toks).orderBy(F.col("count").desc(), F.col("word_lower").asc()).limit(1)


def word_frequencies(docs: DataFrame, id_cols: Sequence[str] = DOC_ID) -> DataFrame:
    """Occurrences and document frequency of every lower-cased token.

    Each document gives all its words, and its distinct words once more, marked as such.
    One count per word over both then needs no shuffle of (word, document) pairs.
    """
    folded = docs.select(F.transform(token_words(F.col("text")), fold_case).alias("_w"))
    uses = F.transform("_w", lambda w: F.struct(w.alias("word_lower"), F.lit(1).alias("use"), F.lit(0).alias("doc")))
    holds = F.transform(F.array_distinct("_w"), lambda w: F.struct(w.alias("word_lower"), F.lit(0).alias("use"), F.lit(1).alias("doc")))
    marked = folded.select(F.explode_outer(F.concat(uses, holds)).alias("_t")).where(F.col("_t").isNotNull())
    return marked.groupBy("_t.word_lower").agg(F.sum("_t.use").alias("count"), F.sum("_t.doc").alias("docs"))


def document_word_stats(docs: DataFrame, id_cols: Sequence[str] = DOC_ID) -> DataFrame:
    """Per document with text: token count, total and longest token length, mean length.

    Computed from each document's token array: no shuffle.
    """
    d = docs.where(F.col("text").isNotNull()).select(*id_cols, token_words(F.col("text")).alias("_w"))
    n_tokens = F.size("_w").cast("long")
    n_chars = F.length(F.array_join("_w", "")).cast("long")
    return d.select(
        *id_cols,
        n_tokens.alias("n_tokens"),
        n_chars.alias("n_chars"),
        F.array_max(F.transform("_w", F.length)).alias("longest_length"),
        F.when(n_tokens > 0, n_chars / n_tokens).alias("avg_word_length"),
    )


def capitalization_counts(toks: DataFrame) -> DataFrame:
    """Per lower-cased word: occurrences and capitalized occurrences under both rules."""
    w = F.col("word")
    return toks.groupBy(fold_case(w).alias("word_lower")).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(starts_upper(w)).alias("capitalized_unicode"),
        F.count_if(starts_upper_legacy(w)).alias("capitalized_legacy"),
    )


def _mostly(total, capitalized, min_count: int, min_share: float):
    return (total > F.lit(min_count)) & (capitalized / total > F.lit(min_share))


def mostly_capitalized(toks: DataFrame, rule: str = "unicode", min_count: int = 10, min_share: float = 0.5) -> DataFrame:
    """Words seen more than ``min_count`` times and capitalized in more than ``min_share`` of them.

    ``rule`` 'unicode' judges the first character by the Unicode Uppercase
    property; 'legacy' counts only A-Z and А-Я.
    """
    test = {"unicode": starts_upper, "legacy": starts_upper_legacy}[rule]
    w = F.col("word")
    agg = toks.groupBy(fold_case(w).alias("word_lower")).agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(test(w)).alias("capitalized_count")
    )
    return agg.where(_mostly(F.col("total_count"), F.col("capitalized_count"), min_count, min_share))


def capitalization_rule_diff(toks: DataFrame, min_count: int = 10, min_share: float = 0.5) -> DataFrame:
    """Words reported by exactly one of the two capitalization rules, with both counts."""
    c = capitalization_counts(toks)
    in_u = _mostly(F.col("total_count"), F.col("capitalized_unicode"), min_count, min_share)
    in_l = _mostly(F.col("total_count"), F.col("capitalized_legacy"), min_count, min_share)
    return c.select(
        "word_lower", in_u.alias("in_unicode"), in_l.alias("in_legacy"), "total_count",
        "capitalized_unicode", "capitalized_legacy",
    ).where(F.col("in_unicode") != F.col("in_legacy"))


def _stable(candidates: DataFrame, suitable, min_share: float) -> DataFrame:
    agg = candidates.groupBy(fold_case("word").alias("word_lower")).agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(suitable).alias("suitable_count")
    )
    return agg.where(F.col("suitable_count") / F.col("total_count") > F.lit(min_share))


def short_abbreviations(context: DataFrame, min_share: float = 0.5, limit: int | None = None) -> DataFrame:
    """Stable short abbreviations (др., г.) from tokens with their previous word (``prev``, ``word``).

    A candidate is suitable unless it is all capitals (initials) or the previous
    word starts with a capital (names such as ``Song Li.``).
    """
    cands = context.where(is_short_candidate(F.col("word")))
    out = _stable(cands, suitable_short(F.col("prev"), F.col("word")), min_share).orderBy(F.col("total_count").desc(), F.col("word_lower").asc())
    return out.limit(limit) if limit is not None else out


def dotted_abbreviations(toks: DataFrame, min_share: float = 0.5, limit: int | None = None) -> DataFrame:
    """Stable dotted abbreviations (т.п., н.э.); all-capital forms such as U.S. are not suitable."""
    cands = toks.where(is_dotted_candidate(F.col("word")))
    out = _stable(cands, suitable_dotted(F.col("word")), min_share).orderBy(F.col("total_count").desc(), F.col("word_lower").asc())
    return out.limit(limit) if limit is not None else out


def abbreviation_counts(toks: DataFrame, kind: str) -> DataFrame:
    """Raw, case-sensitive counts of 'short' or 'dotted' candidates, most frequent first."""
    test = {"short": is_short_candidate, "dotted": is_dotted_candidate}[kind]
    return (
        toks.where(test(F.col("word")))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("word").asc())
    )


def approx_distinct_words(toks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct lower-cased tokens."""
    return toks.agg(
        F.count(F.lit(1)).alias("token_count"),
        F.approx_count_distinct(fold_case("word"), rsd).alias("distinct_words_approx"),
    )


def frequent_words(toks: DataFrame, share: float = 0.01) -> DataFrame:
    """Lower-cased words whose count exceeds ``share`` of all tokens, with their counts.

    Candidates come from Spark's frequent-items sketch (no false negatives at this
    support, at most about 1/share items, so the candidate list has a proven size
    bound).  One grouped count then tallies each candidate exactly and everything
    else under a null key, which also yields the total.
    """
    lowered = toks.select(fold_case("word").alias("word_lower"))
    found = lowered.stat.freqItems(["word_lower"], share).first()
    cand = sorted(w for w in (found[0] or []) if w is not None)
    spark = toks.sparkSession
    if not cand:
        return spark.createDataFrame([], "word_lower string, count_approx bigint")
    key = F.when(F.col("word_lower").isin(cand), F.col("word_lower"))
    tally = lowered.groupBy(key.alias("word_lower")).agg(F.count(F.lit(1)).alias("count_approx"))
    total = F.sum("count_approx").over(Window.partitionBy())
    return (
        tally.withColumn("_n", total)
        .where(F.col("word_lower").isNotNull() & (F.col("count_approx") > F.col("_n") * F.lit(share)))
        .select("word_lower", "count_approx")
    )
