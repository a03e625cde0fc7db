"""A training corpus from the documents table, in five stages.

Each stage gets the rows that the one before kept.  All but the last return
rows with the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm import byte_bpe, decontamination, near_duplicates, quality, repeated_chunks
from fincairn.llm.tables import stored


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts; it learns from the folder's labels table."""
    model = quality.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(spark, F.col("text"), model) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: five-word shingles, similarity 0.8 or more."""
    gone = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those with nothing left go."""
    cut = repeated_chunks.without_repeats(docs).where("n_removed = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item."""
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(hits.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document with its byte-level BPE ids: doc_id, n_tokens, ids, and whether they decode to the text."""
    return byte_bpe.encoded(docs)


STAGES = [
    ("quality", good_texts),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
