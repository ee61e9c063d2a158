"""Text jobs over a warehouse folder: each takes the session and the folder and returns the job's result."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quesito import storage
from quesito.llm import bpe, chats, language, leaks, likelihood, pages, passages, rules, simhash, token_shards, trees


VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
DOCUMENT_END = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary (default: the byte-level one); the folder defaults to the setting TOKENIZER_DIR."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from its text, declared language and source."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    told = language.identify_language(docs, F.col("text"), declared=F.col("lang"), host=F.col("source"))
    return told.select("doc_id", F.col("language.code").alias("language"), F.col("language.confidence").alias("confidence"),
                       F.col("language.accepted").alias("kept"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, from its text, the markup's declaration, the address suffix and the host."""
    host = F.lower(F.regexp_extract(F.col("url"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    web = _table(spark, root, "pages").select(
        "page_id", F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z-]+)", 1).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"), F.regexp_extract(host, r"\.([a-z]+)$", 1).alias("suffix"))
    told = language.identify_language(web, F.col("text"), declared=F.col("declared"),
                                      host=F.col("host"), suffix=F.col("suffix"))
    return told.select("page_id", F.col("language.code").alias("language"), F.col("language.confidence").alias("confidence"),
                       F.col("language.accepted").alias("kept"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text decoded from them."""
    docs = _table(spark, root, "documents")
    coded = docs.select("doc_id", bpe.round_trip_digest(spark, F.col("text"), vocabulary_path()).alias("d"))
    return coded.select("doc_id", "d.*")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with passages removed that an earlier document holds, and how many lines that took."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs, removed="n_removed")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"), F.col("doc_id"), F.col("text"), shingle=3, bits=2)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how many characters differ."""
    return leaks.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return rules.judge_documents(_table(spark, root, "documents").select("doc_id", "source", "text"))


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that is no beginning of a longer one, as one training text."""
    return chats.render_conversations(_table(spark, root, "conversations"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is of good quality, learned from the labelled ones."""
    return trees.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a language model of the corpus, and under word counts alone."""
    return likelihood.score_documents(_table(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, without menus, notices, comments and the like."""
    found = pages.extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as read back from token files: where its ids start, how many there are, and their CRC-32."""
    path = storage.fresh_dir(spark, "token-shards")
    token_shards.write_shards(_table(spark, root, "documents"), path, vocabulary_path(name=WORD_VOCABULARY), DOCUMENT_END)
    return token_shards.read_documents(spark, path, "ids_crc32 long", _checksum)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())
