"""Text reports over the ``wiki_lines`` dump table, one function per report, each ``(spark, tables_dir)``.

A document is one dump line, identified by (shard, line_no); its text is the
third tab-separated field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import duplicates as dup
from tessera.operators import text as tx
from tessera.operators.abbreviation_model import abbreviation_model
from tessera.operators.keywords import article_keywords as keywords
from tessera.operators.keywords import word_collocations as collocations
from tessera.operators.misspellings import misspelt_words as misspellings
from tessera.operators.phrase_index import find_phrases, write_phrase_index
from tessera.operators.sentences import article_sentences as sentences
from tessera.plans import text_jobs
from tessera.plans.tables import read_table
from tessera.session import fresh_dir
from tessera.sources.corpus import scan_corpus


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_lines")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_corpus(_lines(spark, tables_dir)).select("shard", "line_no", "text")


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without positions, for reports that do not need them."""
    return tx.words(_docs(spark, tables_dir))


def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_corpus(_lines(spark, tables_dir))


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.tokens(_docs(spark, tables_dir))


def token_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.token_context(_docs(spark, tables_dir))


def longest_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.longest_word(_tokens(spark, tables_dir))


def average_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.average_word_length(_tokens(spark, tables_dir))


def latin_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.latin_word_counts(_tokens(spark, tables_dir))


def top_latin_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.top_latin_word(_tokens(spark, tables_dir))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.word_frequencies(_docs(spark, tables_dir))


def document_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.document_word_stats(_docs(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dup.duplicate_lines(_lines(spark, tables_dir))


def duplicate_article_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dup.duplicate_article_groups(scan_corpus(_lines(spark, tables_dir)))


def mostly_capitalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.mostly_capitalized(_tokens(spark, tables_dir), "unicode")


def mostly_capitalized_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.mostly_capitalized(_tokens(spark, tables_dir), "legacy")


def capitalization_rule_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.capitalization_rule_diff(_tokens(spark, tables_dir))


def short_abbreviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.short_abbreviations(tx.word_neighbours(_docs(spark, tables_dir)))


def short_abbreviations_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.short_abbreviations(tx.word_neighbours(_docs(spark, tables_dir)), limit=20)


def dotted_abbreviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.dotted_abbreviations(_tokens(spark, tables_dir))


def dotted_abbreviations_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.dotted_abbreviations(_tokens(spark, tables_dir), limit=20)


def short_abbreviation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.abbreviation_counts(_tokens(spark, tables_dir), "short")


def dotted_abbreviation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.abbreviation_counts(_tokens(spark, tables_dir), "dotted")


def corpus_approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.approx_distinct_words(_tokens(spark, tables_dir))


def frequent_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.frequent_words(_tokens(spark, tables_dir))


def learned_abbreviation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abbreviation_model(_tokens(spark, tables_dir))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collocations(_docs(spark, tables_dir))


def article_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords(_docs(spark, tables_dir))


def corpus_word_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_jobs.corpus_word_report(_docs(spark, tables_dir), fresh_dir(spark, "word-report"))


def corpus_word_report_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_jobs.corpus_word_report_legacy(_docs(spark, tables_dir), fresh_dir(spark, "word-report-legacy"))


def article_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article cut into sentences, but not at abbreviations and initials."""
    return sentences(_docs(spark, tables_dir))


def misspelt_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare words that are one slip away from a frequent one."""
    return misspellings(_tokens(spark, tables_dir))


#: Phrases that the search report looks up.
PHRASES = ["of the", "Как и", "до н.э."]


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place in the dump where some phrases occur, found in an index that is written first."""
    index = fresh_dir(spark, "phrase-index")
    write_phrase_index(_docs(spark, tables_dir), index)
    return find_phrases(spark, index, PHRASES)
