"""Connected components of a graph given as a DataFrame of edges.

Alternates two steps until nothing changes. First every node's larger
neighbours are connected to its smallest neighbour, then every node's smaller
neighbours are. Each step keeps components whole, and the edges end as stars
around each component's smallest node. A node with very many neighbours never
gathers them in one task: its smallest neighbour is a partial aggregate, and it
comes back to the edges by an equi-join whose hot keys adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.joins import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    """One pass of both steps over distinct edges with a > b."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = _to_smallest(both).withColumn("m", F.least("a", "m"))
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(smallest, "a")
    stars = larger.select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    parents = _to_smallest(stars)
    smaller = stars.join(parents, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.unionByName(parents.withColumnRenamed("m", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns ``node`` and
    ``component``, the smallest node reachable from it.

    ``edges`` has two columns of one orderable type. Loops, repeated edges,
    either direction and edges with a null end (which count for nothing) are
    allowed; no edges give an empty table."""
    a, b = (F.col(c) for c in edges.columns)
    current = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("_edge"))
    current = materialize(current.where("_edge").drop("_edge").distinct())
    state = None
    while True:
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            break
        state = tuple(found)
        current = materialize(_round(current))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
