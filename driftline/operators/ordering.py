"""Positions in a total order and top-k per skewed group, without one big task.

``positions`` numbers rows 0..n-1 the way ``zipWithIndex`` after a sort does:
range-partition on the sort key (Spark samples the key to balance partitions,
so even one hot stamp is split by the tie-breaking columns), sort inside each
partition, number rows locally, and add the row counts of all earlier
partitions. Only one row per partition reaches the offset step, and the
numbering stays in the JVM.

``top_k_per_group`` keeps the k smallest rows per group. Spark applies the limit
within each partition before it shuffles, so a hot group sends at most k rows
from each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.operators.joins import materialize


_LOCAL_BITS = 33


def positions(
    df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 0-based rank of each row under ``order`` (ascending,
    nulls first). The order columns must make rows unique for a gap-free,
    repeatable numbering.

    The range-partitioned, sorted rows are checkpointed, which fixes which
    rows each partition holds and in what order; ``monotonically_increasing_id``
    then encodes (partition, row within partition) the same way every time
    the checkpoint is read."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    mid = F.monotonically_increasing_id()
    numbered = ranged.withColumns(
        {"_part": F.shiftright(mid, _LOCAL_BITS), "_local": mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))}
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single ordered window over them is tiny.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    name: str = "_prev",
) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the row before, within each
    key, in ``order``; null for a key's first row.

    ``bucket`` must not decrease along ``order`` (a day of a timestamp, a range
    of cycle numbers). Rows are ordered inside (key, bucket) groups, so one
    hot key spreads over its buckets; the first row of a bucket takes the last
    row of the key's previous non-empty bucket, from a table with one row per
    (key, bucket)."""
    cols = [F.col(c).alias(c) for c in values]
    order_and_values = list(dict.fromkeys([*order, *values]))
    staged = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    staged = staged.withColumn(name, F.lag(F.struct(*cols)).over(inside))
    last = staged.groupBy(*keys, "_bucket").agg(
        F.max(F.struct(*[F.col(c) for c in order_and_values])).alias("_last")
    )
    carried = last.select(
        *keys,
        "_bucket",
        F.lag(F.struct(*[F.col(f"_last.{c}").alias(c) for c in values])).over(
            Window.partitionBy(*keys).orderBy("_bucket")
        ).alias("_carry"),
    )
    firsts = staged.where(F.col(name).isNull()).drop(name)
    firsts = firsts.join(carried, [*keys, "_bucket"], "left").withColumnRenamed("_carry", name)
    rest = staged.where(F.col(name).isNotNull())
    return rest.unionByName(firsts.select(*rest.columns)).drop("_bucket")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``."""
    ranked = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= k).drop("_rank")
