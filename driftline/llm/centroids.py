"""Clustering vectors around centroids, exactly, with an incremental distance matrix.

Components are integers (``SCALE`` steps to one), and so are centroids, so every
distance is exact and reruns agree. Each vector keeps its dot products with all
centroids. A round changes few centroid components once the clusters settle:
only these changes are multiplied and added to the dot products, and the nearest
centroid follows from them. The vectors never move between tasks; a round sends
one sum per cluster and component from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.joins import materialize
from driftline.session import ship_package

COMPONENTS = 64
CENTROIDS = 8
ROUNDS = 10
SCALE = 1024

# Per vector: its components (32-bit) and dot products with the centroids (64-bit), packed.
_STATE = "vec_id long, components binary, dots binary, cluster int, distance long"


def usable_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and integer ``components`` of the rows of ``vectors``
    (``vec_id``, ``embedding``) with as many components, all of them finite.

    Distances fit their 64 bits while components stay below 100,000 or so; one
    from 2,000,000 on raises an overflow error."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("int"))
    return vectors.where((F.size("embedding") == components) & finite).select("vec_id", whole.alias("components"))


def _first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r[0] for r in vectors.orderBy(key, "components").limit(count).select("components").collect()], np.int64)


def _packed(vectors: DataFrame, centroids: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(1)
            rows = np.asarray(listed.flatten(), np.int32).reshape(len(batch), -1)
            yield _state(batch.column(0), rows, np.zeros((len(rows), centroids), np.int64))

    return vectors.mapInArrow(pack, _STATE)


def _state(ids: pa.Array, rows: np.ndarray, dots: np.ndarray, cluster=None, distance=None) -> pa.RecordBatch:
    none = np.zeros(len(rows), np.int64)
    columns = [
        ids,
        pa.array([r.tobytes() for r in rows], pa.binary()),
        pa.array([d.tobytes() for d in dots], pa.binary()),
        pa.array((none if cluster is None else cluster).astype(np.int32)),
        pa.array(none if distance is None else distance),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split(" ")[0] for c in _STATE.split(", ")])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _assign(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``state`` after the centroids changed: dot products, nearest centroid
    (the first of equally near ones) and squared distance to it."""
    changes, squares = after - before, (after * after).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows, dots = _matrix(batch.column(1), np.int32), _matrix(batch.column(2), np.int64).copy()
            wide = rows.astype(np.int64)
            for k, change in enumerate(changes):
                changed = np.flatnonzero(change)
                dots[:, k] += wide[:, changed] @ change[changed]
            distances = (wide * wide).sum(axis=1)[:, None] - 2 * dots + squares
            nearest = distances.argmin(axis=1)
            yield _state(batch.column(0), rows, dots, nearest, distances[np.arange(len(rows)), nearest])

    return materialize(state.mapInArrow(update, _STATE))


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster's centroid stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, clusters = _matrix(batch.column(1), np.int32) if len(batch) else None, np.asarray(batch.column(0))
            for k in np.unique(clusters):
                own = rows[clusters == k].astype(np.int64)
                totals = np.append(own.sum(axis=0), len(own))
                at = np.arange(len(totals), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), k, np.int32)), pa.array(at), pa.array(totals)], ["cluster", "at", "total"])

    sums = state.select("cluster", "components").mapInArrow(add_up, "cluster int, at int, total long")
    # One number per cluster and component; a decimal holds it for any number of vectors.
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for k, at, total in sums.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        totals[k, at] = int(total)
    return np.array([t[:-1] // t[-1] if t[-1] else c for t, c in zip(totals, centroids)], np.int64)


def cluster_vectors(
    vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every usable row of ``vectors`` (``vec_id``,
    ``embedding``), and the final centroids as rows of integers.

    The first table has ``vec_id``, ``cluster`` and ``distance`` (squared, in
    steps). Each round assigns all vectors and moves the centroids; then vectors
    are assigned once more. Rounds that would change nothing are left out. With
    fewer vectors than ``centroids``, each starts a cluster; an empty table
    gives an empty one. Repeated rows count each on their own, and null vectors,
    other lengths and null or non-finite components are left out."""
    ship_package(vectors.sparkSession)
    usable = usable_vectors(vectors, components)
    now = _first_centroids(usable, centroids, seed).reshape(-1, components)
    if not len(now):
        return usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), now
    state = _assign(_packed(usable, len(now)), np.zeros_like(now), now)
    for _ in range(rounds):
        moved = _moved(state, now)
        if (moved == now).all():
            break
        state, now = _assign(state, now, moved), moved
    return state.select("vec_id", "cluster", "distance"), now
