"""Joins against small per-key tables whose keys can be heavily skewed.

Index data lines meet their file's header on ``index_path``, and one global
index holds most lines, so a plain shuffle join would send that file to a single
task. The small side is computed once and at most ``max_rows + 1`` of its rows
are taken: within the bound those rows are the table, and Spark broadcasts
them from the driver as it would any broadcast side. Above the bound the join
is salted instead: the small side is copied once per salt value and each
big-side row picks one salt, which splits a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.session import checkpoint_dir, scratch_path

# Rows a small side may have to be broadcast. Per-index-file and per-cell
# tables stay far below this; the bound keeps a broadcast from growing with data.
DEFAULT_BROADCAST_ROWS = 50_000
DEFAULT_SALT_BUCKETS = 64
# Places that keys can take in the bitmaps of ``keep_listed``.
FILTER_BITS = 1 << 25
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside leave no shuffle files. Once a result is
    written nothing reads them, but Spark would keep them until the driver's
    next garbage collection."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back, cutting lineage."""
    checkpoint_dir(df.sparkSession)
    with _shuffles_removed(df.sparkSession):
        # A query takes the setting when it is made, so this makes a new one.
        return df.select("*").checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table next to the checkpoints and read it
    back. Takes less disk than a checkpoint, but keeps neither order nor partitions."""
    path = scratch_path(df.sparkSession, name)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    salt_source: Column | None = None,
) -> DataFrame:
    """Join ``big`` to a small table on the key columns ``on``.

    ``salt_source`` picks the salt of a big-side row when the salted path is
    taken; by default a hash of the whole row.
    """
    head = small.take(max_rows + 1)
    if len(head) <= max_rows:
        local = big.sparkSession.createDataFrame(head, small.schema)
        return big.join(F.broadcast(local), list(on), how)
    small = materialize(small)
    salt = F.pmod(F.xxhash64(salt_source if salt_source is not None else F.struct("*")), F.lit(salt_buckets))
    salted_big = big.withColumn("_salt", salt)
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep_listed(big: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of ``big`` whose key columns ``on`` are in ``keys``, and hardly any
    others, without a shuffle of ``big``.

    The keys' hashes are set in bitmaps of ``FILTER_BITS`` bits together, 4 MB for
    any number of keys. With a million of them, 3% of the other rows pass; a later
    join on the keys drops these."""
    place = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS)) + 1
    bits = keys.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
    bitmaps = materialize(bits.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    marked = big.withColumns({"_bucket": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)})
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(F.col("_bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = marked.join(F.broadcast(bitmaps), "_bucket").where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    return joined.select(*big.columns)
