"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  Its result
is stored as Parquet and read again as the next stage's ``docs``, so a lost
executor repeats at most its part of one stage.  All stages but the last return
the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.jaccard_groups import similar_groups
from plaudit.llm.jobs import BYTE_TOKENIZER, documents, pseudonym_key
from plaudit.llm.language import UNDETERMINED, held_out, identified_language
from plaudit.llm.packing import pack_documents
from plaudit.llm.pseudonyms import pseudonymized
from plaudit.llm.quality import good_documents
from plaudit.llm.vocabulary import tokenizer_bytes
from plaudit.operators.joins import broadcast_if_small
from plaudit.sources.storage import new_run_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``."""
    return docs.join(broadcast_if_small(rejected.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing ``lang`` is filled in."""
    found = identified_language(docs.where(~held_out()))
    judged = docs.select("*", found["lang_pred"].alias("identified language"))
    language = F.coalesce("lang", "identified language")
    return judged.where(F.col("identified language") != UNDETERMINED).withColumn("lang", language).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that their host repeats."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return good_documents(docs).withColumn("n_chars", length)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return _without(docs, similar_groups(docs, size=5, percent=80).where("doc_id <> component_id"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with pseudonyms, which are as long as the values they replace."""
    return docs.withColumn("text", pseudonymized(F.col("text"), pseudonym_key(spark))["text"])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_bytes(BYTE_TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
