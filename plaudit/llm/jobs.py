"""The corpus operators applied to the stored tables of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Tokenizer files
come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.jaccard_groups import similar_groups
from plaudit.llm.language import identify_languages
from plaudit.llm.licenses import scan_licenses
from plaudit.llm.main_text import extract_main_text
from plaudit.llm.packing import pack_documents
from plaudit.llm.piece_codec import round_trip_digests
from plaudit.llm.pseudonyms import pseudonymize
from plaudit.llm.quality import judge_quality
from plaudit.llm.token_counts import count_tokens
from plaudit.llm.top_inner_products import top_inner_products
from plaudit.llm.toxicity import score_toxicity
from plaudit.llm.vocabulary import tokenizer_bytes
from plaudit.sources.tables import table_path

PIECE_MODEL, BYTE_TOKENIZER = "piece_bpe_32k.model", "byte_bpe_50k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, from the session's ``plaudit.pseudonyms.key``.

    Runs with the same key give the same pseudonyms.  Without the setting, this
    session gets a random key of its own.
    """
    if not spark.conf.get("plaudit.pseudonyms.key", None):
        spark.conf.set("plaudit.pseudonyms.key", secrets.token_hex(16))
    return spark.conf.get("plaudit.pseudonyms.key")


def pseudonym_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonymize(documents(spark, data_dir), pseudonym_key(spark))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))


def token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds 4,096 tokens."""
    return count_tokens(documents(spark, data_dir), tokenizer_bytes(PIECE_MODEL))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_bytes(BYTE_TOKENIZER))


def piece_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    return round_trip_digests(documents(spark, data_dir), tokenizer_bytes(PIECE_MODEL))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the table of labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return score_toxicity(documents(spark, data_dir), labels)


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones."""
    return identify_languages(documents(spark, data_dir))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(documents(spark, data_dir), size=3, percent=90)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return judge_quality(documents(spark, data_dir))


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(documents(spark, data_dir))
