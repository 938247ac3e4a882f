"""Exact duplicates by recipes of content-defined chunks.

Texts are equal when they are identical without ASCII white space. Each
normalised text is cut into chunks where its content says so: at the first
sentence mark after ``MIN_CHUNK`` characters. A chunk's identifier is a 64-bit
hash, and one aggregation over the distinct chunks verifies that no two chunks
share it; those that do get numbered variants. A text's recipe is the ordered
list of its chunks' identifiers, and equal recipes mean equal texts. So the
text itself moves at most once, each distinct chunk of a task once, and
documents are grouped by their short recipes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.operators.joins import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MIN_CHUNK, MAX_CHUNK = 512, 4096
_CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?;:。]|.{{1,{MAX_CHUNK}}}"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunks(text: Column) -> Column:
    """The content-defined chunks of a normalised text; they join to the text."""
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def _variants(docs: DataFrame, identifier: Callable[[Column], Column]) -> DataFrame | None:
    """Chunks whose identifier also belongs to another chunk, numbered per
    identifier (``chunk_id``, ``chunk``, ``variant``); None if there are none."""
    every = docs.select(F.explode(chunks(normalised(F.col("text")))).alias("chunk"))
    distinct = every.select(identifier(F.col("chunk")).alias("chunk_id"), "chunk").distinct()
    shared = materialize(distinct.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("chunk_id"))
    if shared.isEmpty():
        return None
    order = Window.partitionBy("chunk_id").orderBy("chunk")
    return distinct.join(shared, "chunk_id").withColumn("variant", F.row_number().over(order))


def recipes(docs: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points of the original text),
    ``text_sha256`` (of the normalised text) and ``recipe`` of every row."""
    text = normalised(F.col("text"))
    made = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), text.alias("text"))
    made = materialize(
        made.select(
            "doc_id",
            "n_chars",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks(F.col("text")), lambda c: identifier(c)).alias("recipe"),
        )
    )
    variants = _variants(docs, identifier)
    if variants is None:
        return made
    # The variants met in a text, in order, tell apart what its identifiers don't.
    placed = docs.select(F.sha2(text, 256).alias("text_sha256"), F.posexplode(chunks(text)).alias("at", "chunk"))
    placed = placed.withColumn("chunk_id", identifier(F.col("chunk"))).join(variants, ["chunk_id", "chunk"])
    marks = placed.groupBy("text_sha256").agg(F.array_sort(F.collect_set(F.struct("at", "variant"))).alias("marks"))
    flat = F.flatten(F.transform("marks", lambda m: F.array(m["at"].cast("long"), m["variant"].cast("long"))))
    return made.join(marks, "text_sha256", "left").select(
        "doc_id", "n_chars", "text_sha256", F.concat("recipe", F.coalesce(flat, F.array().cast("array<long>"))).alias("recipe")
    )


def exact_groups(docs: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``,
    one row per input row. The row with the longest original text stays, of
    those the one with the smallest ``doc_id``. A null text counts as empty, and
    all empty texts form one group. Rows that repeat a ``doc_id``
    with the same text get the same marks."""
    made = recipes(docs, identifier)
    groups = made.groupBy("recipe").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id")).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    return made.join(groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        "text_sha256",
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``exact_groups`` drops, with all its
    columns. ``doc_id`` is the key; rows without one stay."""
    dropped = exact_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
