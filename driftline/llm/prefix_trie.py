"""A trie of conversations by their turns, built from sorted containers.

A conversation is a path of turn ids, and each distinct beginning of one is a
node. Conversations with equal paths travel together. All paths below one head
(a node of the trie) form a container, which one task can sort and sweep into
nodes. A container of too many paths bursts: its paths move to containers below
the next turns, the next few at once when it bursts again. A sweep finishes all
nodes from its containers' heads down; the nodes above heads get a part from
every task that passes them, and these parts are added up.

Texts are read once, for the turn ids. A conversation's path (24 bytes a turn)
stays in one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.mixing import n_words
from driftline.operators.joins import join_small, materialize
from driftline.session import ship_package

# Bytes of a turn in a path: 16 of its hash, 8 for its number of words.
CELL = 24
# Rows from which a container bursts.
MAX_CONTAINER = 256
# Ranges of conversation ids; equal paths make at most one row for each.
ID_RANGES = 64

_PART = (
    "above array<binary>, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, words long, ends_sha256 string, shared boolean"
)
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
_NAMES = [c.split(" ")[0] for c in _PART.split(", ")]
_TYPES = [pa.list_(pa.binary()), *[pa.int64()] * 8, pa.string(), pa.bool_()]
_NO_ENDS = hashlib.sha256().hexdigest()


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32)
    cell = F.concat(name, F.lpad(F.hex(n_words(F.col("text"))), 16, "0"))
    listed = turns.where("conv_id is not null").select("conv_id", F.struct("turn", cell.alias("cell")).alias("turn"))
    found = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    found = found.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["cell"]), "")).alias("path"))
    named = conversations.where("conv_id is not null").select("conv_id").distinct()
    return named.join(found, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _runs(found: DataFrame) -> DataFrame:
    """Equal paths in one row for each range of conversation ids, in order of
    ``at``: their number, first id, and all ids as text."""
    bounds = found.agg(F.percentile_approx("conv_id", [k / ID_RANGES for k in range(1, ID_RANGES)], 10_000)).first()[0]
    at = F.size(F.filter(F.lit(bounds or []).cast("array<long>"), lambda b: b <= F.col("conv_id")))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    return found.groupBy("path", at.alias("at")).agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), ids.alias("ids"))


def _contained(runs: DataFrame) -> DataFrame:
    """``runs`` with ``head``, the number of turns in their container's head."""
    container = F.expr(f"substring(path, 1, head * {CELL})").alias("container")
    runs, step = materialize(runs.withColumn("head", F.lit(1))), 1
    while True:
        sizes = runs.groupBy(container).agg(F.count(F.lit(1)).alias("rows"), F.max(F.length("path") > F.col("head") * CELL).alias("deeper"))
        large = materialize(sizes.where((F.col("rows") > MAX_CONTAINER) & F.col("deeper")).select("container", F.lit(step).alias("more")))
        if large.isEmpty():
            return runs
        burst = join_small(runs.withColumn("container", container), large, ["container"], salt_source=F.xxhash64("path", "at"))
        runs = materialize(burst.withColumn("head", F.col("head") + F.coalesce("more", F.lit(0))).drop("container", "more"))
        step *= 2


@dataclass(slots=True)
class _Node:
    cell: bytes
    key: bytes
    shared: bool
    n_convs: int = 0
    first: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: Any = None
    # Finished children, which wait for the first conversation of this node.
    below: list[list] = field(default_factory=list)


class _Sweep:
    """Turns sorted paths into nodes, keeping one path's nodes open."""

    def __init__(self):
        self.open: list[_Node] = []
        self.done: list[list] = []

    def close(self) -> None:
        """Finishes the deepest open node."""
        node, depth = self.open.pop(), len(self.open)
        parent = self.open[-1] if self.open else None
        words, ends = int.from_bytes(node.cell[16:], "big"), node.ends.hexdigest() if node.ends else _NO_ENDS
        for row in node.below:
            row[3] = node.first
        self.done += node.below
        if parent:
            parent.n_convs += node.n_convs
            parent.first = node.first if parent.first is None else min(parent.first, node.first)
        if node.shared:
            above = [n.key for n in self.open] + [node.key]
            self.done.append([above, depth, node.first, None, node.n_convs, node.n_children, node.n_leaves, node.saved, words, ends, True])
            return
        leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * words
        row = [None, depth, node.first, None, node.n_convs, node.n_children, leaves, saved, words, ends, False]
        parent.n_children += 1
        parent.n_leaves += leaves
        parent.saved += saved
        if parent.shared:
            # Other tasks may know an earlier conversation of the parent.
            row[0] = [parent.key]
            self.done.append(row)
        else:
            parent.below.append(row)

    def add(self, path: bytes, head: int, n: int, first: int, ids: str) -> None:
        if not self.open:
            self.open.append(_Node(b"", b"", True))
        depth, turns = 1, len(path) // CELL
        while depth < len(self.open) and depth <= turns and self.open[depth].cell == path[(depth - 1) * CELL : depth * CELL]:
            depth += 1
        while len(self.open) > depth:
            self.close()
        for at in range(depth, turns + 1):
            cell, shared = path[(at - 1) * CELL : at * CELL], at < head
            key = hashlib.sha256(self.open[-1].key + cell).digest()[:16] if shared else b""
            self.open.append(_Node(cell, key, shared))
        last = self.open[-1]
        last.n_convs += n
        last.first = first if last.first is None else min(last.first, first)
        if last.ends is None:
            last.ends = hashlib.sha256()
        else:
            last.ends.update(b",")
        last.ends.update(ids.encode())


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sweep = _Sweep()

    def out() -> pa.RecordBatch:
        columns = list(zip(*sweep.done)) or [[]] * len(_NAMES)
        sweep.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            sweep.add(*row)
        yield out()
    while sweep.open:
        sweep.close()
    yield out()


def _shared_nodes(parts: DataFrame) -> DataFrame:
    """The nodes above heads, with ``key``, from the parts that tasks have of them."""
    key = F.element_at("above", -1).alias("key")
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.first(c).alias(c) for c in ("above", "depth", "words")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_ENDS, F.col("ends_sha256"))), F.lit(_NO_ENDS))
    nodes = materialize(parts.groupBy(key).agg(F.min("conv_id").alias("conv_id"), *added, *same, ends.alias("ends_sha256")))
    parent = F.when(F.size("above") > 1, F.element_at("above", -2))
    inner = nodes.groupBy(parent.alias("key")).agg(F.count(F.lit(1)).alias("inner"))
    nodes = nodes.withColumn("parent", parent).join(inner, "key", "left")
    nodes = nodes.withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
    own = (F.col("n_convs") - 1) * F.col("words") + F.col("saved_tokens")
    nodes = materialize(nodes.withColumns({"saved": own, "leaves": F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves"))}))
    sums = nodes.select(F.explode("above").alias("key"), "saved", "leaves").groupBy("key").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    firsts = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("saved_tokens", "n_leaves").join(sums, "key").join(firsts, "parent", "left")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) adds those without turns, which end at the
    root. Turns stand in order of ``turn``, null first, and equal ones in a fixed
    order; a null role or text is empty; repeated rows are repeated turns; rows
    without a ``conv_id`` are left out. Per node: ``conv_id`` (its first
    conversation), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that its
    subtree has to store less than its conversations) and ``ends_sha256`` (of the
    ids of conversations that end there). An empty table has no nodes."""
    ship_package(turns.sparkSession)
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    runs = _contained(_runs(materialize(paths(turns, named))))
    shard = F.expr(f"xxhash64(substring(path, 1, head * {CELL}))")
    dealt = runs.repartition(shard).sortWithinPartitions("path", "at").select("path", "head", "n", "first", "ids")
    found = materialize(dealt.mapInArrow(_sweep, _PART))
    shared, own = materialize(_shared_nodes(found.where("shared"))), found.where("not shared")
    heads = own.where("above is not null").drop("parent_conv_id").withColumn("key", F.col("above")[0])
    parents = shared.select("key", F.col("conv_id").alias("parent_conv_id"))
    heads = join_small(heads, parents, ["key"], salt_source=F.col("conv_id"))
    nodes = [part.select(*NODE_COLUMNS) for part in (own.where("above is null"), heads, shared)]
    return nodes[0].unionByName(nodes[1]).unionByName(nodes[2])
