"""Turn raw documents into token ids for training: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm import benchmark, bpe, language, near_texts, secrets
from velolake.llm.queries import ranks_file
from velolake.plans.sizing import materialize

# Texts whose n-grams fit no learned language better than this are not prose of any.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents written in one of the languages that the labelled ones are in; null and empty texts are in none."""
    # Names longer than any of the table's own, which may have a score too.
    found, score = (name + "_" * max(map(len, documents.columns)) for name in ("found", "score"))
    judged = language.identify(documents, language.learn_profiles(documents), into=(found, score))
    return judged.where((F.col(found) != language.UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE_SCORE)).select(*documents.columns)


def _without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ids are not in ``ids``, which are stored first, so that Spark knows how few they are before it moves texts."""
    return documents.join(materialize(ids), "doc_id", "left_anti").select(*documents.columns)


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    copies = near_texts.near_text_groups(documents).where("doc_id <> component_id").select("doc_id").distinct()
    return _without(documents, copies)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = benchmark.benchmark_leaks(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(documents, leaks.select("doc_id").distinct())


def mask_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked; null texts stay null."""
    masked = secrets.mask_secrets(documents)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else masked


def encode(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids; a null text has none."""
    return bpe.encode(documents, ranks_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        documents = materialize(stage(spark, documents, data_dir))
    return documents
