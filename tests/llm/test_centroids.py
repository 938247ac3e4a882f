"""Centroid clustering against a plain version that works out every distance anew."""

from __future__ import annotations

import hashlib
import math
import random

from driftline.llm import centroids

VECTORS = "vec_id long, embedding array<float>, cluster string"


def _plain(vectors: dict[int, list[int]], count: int, rounds: int, seed: int):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    now = [vectors[i] for i in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(now))

    for _ in range(rounds):
        groups = [[] for _ in now]
        for v in vectors.values():
            groups[nearest(v)[1]].append(v)
        now = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, now)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, now


def test_clusters_equal_plain_ones(spark):
    rng = random.Random(8)
    middles = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [m + rng.gauss(0, 0.4) for m in rng.choice(middles)], "clash") for i in range(300)]
    rows += [(1000 + i, [0.5] * 6, "copy") for i in range(150)]
    odd = [(2000, None, ""), (2001, [1.0] * 5, ""), (2002, [1.0] * 5 + [None], ""), (2003, [1.0] * 5 + [math.nan], ""), (2004, [math.inf] * 6, "")]
    table = spark.createDataFrame([*rows, *odd], VECTORS).repartition(4)
    whole = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in table.where("vec_id < 2000").collect()}
    for rounds in (0, 2, 10):
        found, last = centroids.cluster_vectors(table, 4, rounds, 6)
        want, middles = _plain(whole, 4, rounds, 3)
        assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
        assert last.tolist() == middles


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0] * 64, ""), (2, [0.0] * 64, ""), (3, [1.0] * 64, "")], VECTORS)
    found, last = centroids.cluster_vectors(table)
    assert len(last) == 3 and sum(r.distance for r in found.collect()) == 0
    assert centroids.cluster_vectors(table.limit(0))[0].count() == 0
