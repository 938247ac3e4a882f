"""From raw documents to packed training windows, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before kept. All but the last return documents with their columns unchanged.
``run`` writes each stage's result and reads it back, so a lost executor costs
one stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm import exact, jobs, kneser_ney, mixing, packing, shingle_join
from driftline.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    judged = kneser_ney.classify(docs, jobs.table(spark, tables_dir, "labels"))
    return docs.join(judged.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.keep_one(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar texts."""
    found = shingle_join.shingle_components(docs.select(F.col("doc_id").alias("id"), "text"))
    dropped = found.where("id != component").select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training windows."""
    return jobs.digest(packing.pack(docs, jobs.tokenizer_path()))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_duplicates),
    ("near-duplicate join", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("pack windows", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
