"""From raw documents to token ids: the stages of a training corpus, each written as Parquet and read by the next.

1. ``language``: documents in no recognisable language go.
2. ``repeated_passages``: passages that an earlier document holds are cut out; documents left without words go.
3. ``near_duplicates``: one document of each near-duplicate group stays.
4. ``benchmark_leaks``: documents that hold a benchmark item go.
5. ``tokens``: every document is encoded, and must decode to its own text.

``run(spark, folder)`` applies them to ``<folder>/documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quesito import storage
from quesito.llm import bpe, language, leaks, passages, simhash
from quesito.llm.frames import free_name
from quesito.llm.queries import vocabulary_path


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is in a known language."""
    name = free_name(docs, "language")
    told = language.identify_language(docs, F.col("text"), declared=F.col("lang"), host=F.col("source"),
                                      result=name)
    return told.where(F.col(name)["accepted"]).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of earlier ones; those left without words go."""
    cut = passages.drop_repeated_passages(docs)
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle=3, bits=2)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaks(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    path = vocabulary_path()
    coded = docs.select("doc_id", "text", bpe.token_ids(spark, F.col("text"), path).alias("ids"))
    decoded = coded.withColumn("decoded", bpe.token_text(spark, F.col("ids"), path))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language", known_language),
    ("repeated_passages", without_repeated_passages),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_leaks", without_benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; returns the result of the last."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = storage.fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = storage.stage(stage(spark, docs, root), f"{folder}/{name}")
    return docs
