"""Every corpus operator applied to the whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.common import corpus_table, scratch_path
from merchlens.llm.licenses import scan_licenses
from merchlens.llm.main_text import extract_main_text
from merchlens.llm.mixing import mixing_probabilities
from merchlens.llm.nearest import nearest_vectors
from merchlens.llm.pieces import default_model, encode_documents
from merchlens.llm.quality import apply_quality_rules
from merchlens.llm.repeated_lines import drop_shared_lines
from merchlens.llm.secrets import find_secrets
from merchlens.llm.simhash import near_duplicates
from merchlens.llm.warc import archived_pages
from merchlens.llm.whitening import whiten


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document; cutoffs are proven per language."""
    docs = corpus_table(spark, base_dir, "documents")
    verdicts = apply_quality_rules(docs, corpus_table(spark, base_dir, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "lang")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"), shingle=4, max_bits=4)


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, with the corpus-wide view of who holds their values."""
    return find_secrets(corpus_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_live", "n_example")


def mixing_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling probability of every document, for flatter source, language and topic shares."""
    return mixing_probabilities(corpus_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as vocabulary ids; the folder TOKENIZER_DIR holds the model file."""
    return encode_documents(corpus_table(spark, base_dir, "documents").select("doc_id", "text"), default_model())


def warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: size, digest and kind of its record."""
    return archived_pages(corpus_table(spark, base_dir, "pages"), scratch_path(spark, "warc"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(corpus_table(spark, base_dir, "pages"))


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    return nearest_vectors(corpus_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license notices in every document."""
    return scan_licenses(corpus_table(spark, base_dir, "documents").select("doc_id", "text"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's first eight whitened components."""
    white = whiten(corpus_table(spark, base_dir, "embeddings").select("vec_id", "embedding"), components=8)
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every document, those dropped because another document has them, and a digest of what stays."""
    docs = drop_shared_lines(corpus_table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
