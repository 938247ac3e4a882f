"""Texts that share most of their word shingles, as connected classes.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold, and a component holds all texts that links connect. The work goes in
three steps:

1. One pass over the texts makes a sketch per text: a 128-bit digest of its
   shingle set and the keys of MinHash bands. Texts with equal sets form one
   class, which goes on with one representative. Two sets at the threshold miss
   each other in all bands with a chance of about 2e-9.
2. Representatives that share a band key belong to one candidate group, found
   as a connected component. All links lie inside candidate groups.
3. Each group's texts meet in one task, which joins their sets through a
   signature tree (``signature_tree``) and checks exact similarity.

A group too large for one task is dealt over several, each with the same few
anchor texts, which connect what the tasks find. Texts that are then still
outside the group's main component are compared with all of the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.components import components
from driftline.llm.signature_tree import connect
from driftline.llm.words import mix, shingle_sets
from driftline.operators.joins import materialize
from driftline.session import ship_package

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_ROWS = 50, 5
# Shingles that one task joins at once, and the anchors' part of them.
TASK_SHINGLES = 2_000_000
ANCHORS = 20
# Candidates (8 bytes each) up to which tasks get all their ids.
BROADCAST_IDS = 1_000_000

_RANDOM = np.random.default_rng(7_919)
_MULTIPLIERS = _RANDOM.integers(0, 2**31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_WEIGHTS = _RANDOM.integers(0, 2**63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SALT = _RANDOM.integers(0, 2**64, BANDS, np.uint64)


def band_keys(items: np.ndarray, bands: int = BANDS, band_rows: int = BAND_ROWS) -> np.ndarray:
    """One key per band for a non-empty set of 64-bit hashes."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    multipliers = _MULTIPLIERS[: bands * band_rows]
    least = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (multipliers[:, None] * short[None, at : at + 1024]).min(axis=1), out=least)
    rows = least.reshape(bands, band_rows).astype(np.uint64)
    return mix((rows * _BAND_WEIGHTS[:bands, :band_rows]).sum(axis=1, dtype=np.uint64) + _BAND_SALT[:bands]).view(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch], bands: int, band_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys = [], [], []
        for items in shingle_sets(batch.column(1), SHINGLE_WORDS):
            sizes.append(len(items))
            digests.append((items.sum(dtype=np.uint64), mix(items).sum(dtype=np.uint64)))
            keys.append(band_keys(items, bands, band_rows) if len(items) else np.zeros(0, np.int64))
        d = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        listed = pa.ListArray.from_arrays(ends, np.concatenate([*keys, np.zeros(0, np.int64)]))
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(d[:, 0]), pa.array(d[:, 1]), listed]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "d1", "d2", "keys"])


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``id`` and ``group`` of the classes that share a band key with another."""
    keyed = classes.select("id", F.explode("keys").alias("key"))
    # A window shuffles the keys once; a join with each key's head would do so twice.
    pairs = keyed.withColumn("head", F.min("id").over(Window.partitionBy("key"))).where(F.col("id") != F.col("head"))
    return components(pairs.select("id", "head")).select(F.col("node").alias("id"), F.col("component").alias("group"))


def _connect_task(table: pa.Table) -> pa.Table:
    """Joins each group of a task's texts; gives every text a representative
    of the component that it has there."""
    out: dict[str, list] = {"id": [], "root": []}
    groups = table.column("group").to_numpy()
    order = np.argsort(groups, kind="stable")
    table = table.take(pa.array(order)).combine_chunks()
    ids, known = table.column("id").to_numpy(), table.column("label").to_numpy()
    sets = list(shingle_sets(table.column("text").cast(pa.large_string()).combine_chunks(), SHINGLE_WORDS))
    edges = np.flatnonzero(np.diff(groups[order], prepend=groups[order][0] - 1)).tolist()
    for a, b in zip(edges, [*edges[1:], len(ids)]):
        labels = connect(sets[a:b], PERCENT, known[a:b])
        roots = np.full(labels.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(roots, labels, ids[a:b])
        out["id"].append(ids[a:b])
        out["root"].append(roots[labels])
    return pa.table({k: np.concatenate(v) for k, v in out.items()})


def _connect(dealt: DataFrame) -> DataFrame:
    """``dealt`` has task, group, id, label and text."""
    return dealt.groupBy("task").applyInArrow(_connect_task, "id long, root long")


def _large_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``id`` and ``root`` for groups of more than one task (see the module)."""
    parts = F.ceil(F.col("weight") / TASK_SHINGLES).cast("int")
    dealt = members.withColumn("part", F.pmod(F.xxhash64("id"), parts))
    order = Window.partitionBy("group", "part").orderBy("id")
    anchors = dealt.where("part = 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ANCHORS)
    everywhere = anchors.withColumn("part", F.explode(F.sequence(F.lit(1), parts - 1))).drop("rank")
    first = dealt.unionByName(everywhere).join(texts, "id")
    found = _connect(first.select(F.xxhash64("group", "part").alias("task"), "group", "id", F.col("id").alias("label"), "text"))
    labels = materialize(components(found))
    labelled = materialize(
        dealt.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")
    )
    sizes = labelled.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    main = sizes.groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    rest = labelled.join(main, "group").where(F.col("label") != F.col("main"))
    if rest.isEmpty():
        return labels.select(F.col("node").alias("id"), F.col("component").alias("root"))
    total = rest.groupBy("group").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("slices"))
    rest = rest.join(total, "group").withColumn("slice", F.pmod(F.xxhash64("id", F.lit(1)), "slices"))
    columns = ["group", "part", "slice", "id", "label"]
    against = labelled.join(total, "group").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    spread = rest.withColumn("home", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    second = against.select(columns).unionByName(spread.where(F.col("part") != F.col("home")).select(columns)).join(texts, "id")
    more = _connect(second.select(F.xxhash64("group", "part", "slice").alias("task"), "group", "id", "label", "text"))
    edges = labels.select("node", "component").union(more.select("id", "root"))
    return components(edges).select(F.col("node").alias("id"), F.col("component").alias("root"))


def _texts_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each id in ``members``. Few ids go to the texts; with many,
    both sides are shuffled."""
    ids = members.select("id")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return texts.join(ids, "id", "left_semi").dropDuplicates(["id"])


def shingle_components(texts: DataFrame, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Component of every row of ``texts`` (columns ``id`` long and ``text``).

    Returns ``id``, ``n_shingles`` (size of the row's shingle set) and
    ``component``, the smallest id reachable by links, one row per input row.
    A row without words (null, empty or blank text) links with nothing and is
    its own component. Fewer ``bands`` cost less and miss more links. Rows of one id count as one text for links. An empty
    table gives an empty table."""
    ship_package(texts.sparkSession)
    texts = texts.select(F.col("id").cast("long").alias("id"), "text")
    sketches = materialize(
        texts.mapInArrow(lambda b: _sketch_batches(b, bands, band_rows), "id long, n_shingles long, d1 long, d2 long, keys array<long>")
    )
    narrow = sketches.select("id", "n_shingles", "d1", "d2")
    class_of = materialize(narrow.where("n_shingles > 0").groupBy("d1", "d2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    firsts = class_of.select(F.col("first").alias("id"), "d1", "d2")
    classes = sketches.join(firsts, ["id", "d1", "d2"])
    groups = _candidate_groups(classes)
    members = groups.join(classes.select("id", "n_shingles").groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id")
    weights = members.groupBy("group").agg(F.sum("n_shingles").alias("weight"))
    members = materialize(members.join(weights, "group"))
    total = members.agg(F.sum("n_shingles")).first()[0]
    if total is None:
        roots = members.select("id", F.col("id").alias("root"))
    else:
        texts = _texts_of(texts, members)
        small, large = members.where(F.col("weight") <= TASK_SHINGLES), members.where(F.col("weight") > TASK_SHINGLES)
        tasks = F.pmod(F.xxhash64("group"), F.lit(-(-total // TASK_SHINGLES)))
        dealt = small.join(texts, "id")
        roots = _connect(dealt.select(tasks.alias("task"), "group", "id", F.col("id").alias("label"), "text"))
        if not large.isEmpty():
            roots = roots.unionByName(_large_groups(large, texts))
        roots = materialize(roots.distinct())
    classed = class_of.join(roots.withColumnRenamed("id", "first"), "first", "left")
    classed = classed.select("d1", "d2", F.coalesce("root", "first").alias("component"))
    return narrow.join(classed, ["d1", "d2"], "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
