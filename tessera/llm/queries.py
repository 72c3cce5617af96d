"""Each operator applied, with production parameters, to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tessera.llm.domain_rates import document_tokens, exact_domain_rates
from tessera.llm.encoder import read_vocabulary
from tessera.llm.exact_search import top_products
from tessera.llm.lattice import Lattice, read_pieces
from tessera.llm.licences import find_licences
from tessera.llm.likelihood import score_likelihood
from tessera.llm.mixing import mixing_rates
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.credentials import find_secrets, listed
from tessera.llm.repeated_phrases import remove_repeated
from tessera.llm.token_lengths import context_limits, length_histogram
from tessera.llm.toxicity import score_toxicity, train_toxicity
from tessera.plans.tables import read_table
from tessera.session import materialize


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and documents that every context limit keeps of ``documents``."""
    return context_limits(materialize(length_histogram(read_table(spark, tables_dir, "documents"), read_vocabulary()), "token-lengths"))


def tokens_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of ``documents`` kept under every context limit, if longer texts are dropped and if they are cut; null texts do not count."""
    texts = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    limits = context_limits(materialize(length_histogram(texts, read_vocabulary(), special=False), "token-lengths"))
    cut = F.col("truncated_tokens")
    return limits.select(
        F.col("context_limit").alias("length"), F.col("n_documents").alias("documents"),
        (cut - F.col("n_longer") * F.col("context_limit")).alias("tokens_if_dropped"), cut.alias("tokens_if_cut"),
    )


#: Shares of the languages in a mixture's tokens.
LANGUAGES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def language_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to draw each of ``documents`` so that every language has its share of the tokens."""
    docs = read_table(spark, tables_dir, "documents").withColumn("domain", F.col("lang"))
    counted = document_tokens(docs, read_vocabulary(), keep=["doc_id", "domain"]).fillna(0, ["tokens"])
    return exact_domain_rates(counted, LANGUAGES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` cut and packed into sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), read_vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``, counted by kind and listed; plainly written ones also as a digest."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    plain = F.filter("secrets", lambda s: ~s["encoded"])

    def number_of(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        number_of("assign").alias("n_assign"),
        number_of("access").alias("n_access"),
        number_of("hex").alias("n_hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from four fifths of the labelled ones; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.col("is_toxic").alias("above_language_threshold"),
    )


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows of ``embeddings`` with the largest integer inner product, for every fiftieth vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", _finite("embedding", whole).alias("vector"))
    found = top_products(rows, rows.where(F.col("vec_id") % 50 == 0), k=5)
    return found.withColumn("score", F.col("score").cast("long"))


#: Words in a shingle, and bits in which the fingerprints of near duplicates may differ.
SHINGLE, MAX_BITS = 4, 4


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every text of ``documents`` and the near-duplicate group it belongs to."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE, MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every text of ``documents``, learned from six sevenths of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_likelihood(docs, ~held_out, Lattice.of(*read_pieces()))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of ``labels`` as examples of a domain: toxic, low (quality) or good."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").when(F.col("quality") == 1, "good")
    return read_table(spark, tables_dir, "labels").select("doc_id", kind.alias("domain"))


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each of ``documents`` for a corpus of 90 % good, 8 % low-quality and 2 % toxic tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing_rates(docs, labelled_domains(spark, tables_dir), {"good": 0.90, "low": 0.08, "toxic": 0.02})


def repeated_phrases_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without passages of 35 or more words that occur twice, as a digest."""
    left = remove_repeated(read_table(spark, tables_dir, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that the texts of ``documents`` name or whose notices they hold.

    ``score`` is 1 where a licence is named, else the largest share of a notice that stands in the text.
    """
    found = find_licences(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    places, named = F.col("names.first_word"), F.col("names.label")
    shares = F.coalesce(F.array_max("notices.share"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        _joined(named).alias("base_labels"),
        _joined(F.concat(named, F.col("notices.label"))).alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(shares).alias("score"),
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _finite(vector: str, value: Column) -> Column:
    """``value``, or null where the vector has a component that is not finite."""
    odd = F.exists(vector, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(odd, F.lit(False)), value)
