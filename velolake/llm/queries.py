"""The operators of this package over whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from velolake.llm import benchmark, bpe, language, mixing, near_texts, near_vectors, passages, secrets, sentence_pieces, urls

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ranks_file() -> str:
    """The rank file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the known shapes' places and all spans."""
    return secrets.secret_counts(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share passages of about twenty-five words or more with others."""
    return passages.passage_report(_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), ranks_file())


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as counts and digests."""
    return sentence_pieces.piece_digests(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language.language_predictions(_table(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every page by rule or by its host's standing among linked hosts."""
    return urls.judge_pages(_table(spark, data_dir, "pages"), URL_RULES)


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_texts.near_text_groups(_table(spark, data_dir, "documents"), size=3, percent=90)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of 0.93 or more."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with other numbers or names too."""
    return benchmark.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under models learned from six sevenths of them."""
    documents, held_out = _table(spark, data_dir, "documents"), language.held_out(7)
    scored = mixing.score(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
