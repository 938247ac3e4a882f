"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns the result for every row of
its table: ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels``
(``doc_id, quality, toxic``), ``pages`` (``page_id, url, html``) or
``embeddings`` (``vec_id, embedding``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.llm import (
    centroids,
    divergence,
    exact,
    fuzzy_lines,
    host_trust,
    kneser_ney,
    license_scan,
    mixing,
    packing,
    passages,
    shingle_join,
    token_counts,
)

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Whom the site lists of the crawl block or allow, by host and path.
URL_RULES = (
    host_trust.Rule("block", "net", "/"),
    host_trust.Rule("allow", "example.net", "/en/"),
    host_trust.Rule("block", "example.com", "/de/"),
    host_trust.Rule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    taken = mixing.copies(table(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages to remove because another document has them too."""
    return passages.repeated_passages(table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and which of them stays."""
    return exact.exact_groups(table(spark, tables_dir, "documents"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and verdict."""
    return kneser_ney.classify(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines to remove because another line is nearly the same."""
    return fuzzy_lines.repeated_lines(table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes and tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_path())


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text counts and the verdict of the quality rules."""
    return divergence.judge(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )


def pack_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in windows of 2,048 tokens."""
    return digest(packing.pack(table(spark, tables_dir, "documents"), tokenizer_path()))


def digest(pieces: DataFrame) -> DataFrame:
    """Packed pieces with their tokens' number and checksum instead of the tokens."""
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select(
        "doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host, path and whether to crawl it."""
    return host_trust.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's component of texts that share most word shingles."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    found = shingle_join.shingle_components(docs)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster, with the clusters' inertia and a digest of their centroids."""
    found, last = centroids.cluster_vectors(table(spark, tables_dir, "embeddings"))
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster, so one task can hold them all.
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    named = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(last.tolist())], "cluster int, components string")
    named = named.select("cluster", F.sha2("components", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(sums.join(named, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's licence phrases, the labels of all notices found, and how
    much of the best one was."""
    found = license_scan.find_licenses(table(spark, tables_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["first_word"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )
