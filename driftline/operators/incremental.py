"""The load cursor and backfill batches.

The cursor is the greatest update stamp a load has recorded; it lives in an
append-only table of ``(_id, date)`` rows and only ever advances. A backfill
takes entries strictly newer than the cursor in batches: the oldest ``size + 1``
pending entries plus every entry tied with the last one, so a batch never splits
a stamp and resuming with ``date_update > cursor`` is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.stamps import START_STAMP
from driftline.operators.joins import materialize
from driftline.operators.ordering import positions
from driftline.session import ship_package
from driftline.sources import index

CURSOR_ID = 0
DEFAULT_BATCH_SIZE = 1000
CURSOR_SCHEMA = T.StructType(
    [T.StructField("_id", T.IntegerType(), False), T.StructField("date", T.StringType(), False)]
)


def cursor_load(progress: DataFrame) -> DataFrame:
    """One row: the greatest saved stamp under key 0, or the start value."""
    return progress.where(F.col("_id") == CURSOR_ID).agg(
        F.coalesce(F.max("date"), F.lit(START_STAMP)).alias("date")
    )


def cursor_value(progress: DataFrame) -> str:
    """The cursor as a string on the driver; one value, used as a filter literal."""
    return cursor_load(progress).first()["date"]


def read_cursor_table(spark: SparkSession, path: str) -> DataFrame:
    """The cursor table at ``path``; a missing table counts as empty."""
    try:
        return spark.read.schema(CURSOR_SCHEMA).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], CURSOR_SCHEMA)
        raise


def cursor_save(spark: SparkSession, path: str, stamp: str | None, current: str | None = None) -> bool:
    """Append ``(0, stamp)`` when it is newer than the saved cursor.

    Returns whether a row was written. The cursor never moves back, and an
    empty or invalid stamp changes nothing. A caller that has just read or
    written the cursor may pass it as ``current`` to skip reading it again.
    """
    if not stamp:
        return False
    if current is None:
        current = cursor_value(read_cursor_table(spark, path))
    if stamp <= current:
        return False
    spark.createDataFrame([(CURSOR_ID, stamp)], CURSOR_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return True


def cursor_append(spark: SparkSession, path: str, stamps: list[str], current: str) -> int:
    """Append the increasing ``stamps`` newer than ``current`` in one write
    (the cursors of consecutive batches); returns how many were written."""
    newer = []
    for stamp in stamps:
        if stamp and stamp > current:
            newer.append((CURSOR_ID, stamp))
            current = stamp
    if newer:
        spark.createDataFrame(newer, CURSOR_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return len(newer)


def since(entries: DataFrame, cursor: str) -> DataFrame:
    """Entries strictly newer than the cursor (string order)."""
    return entries.where(F.col("date_update") > F.lit(cursor))


def global_entries(entries: DataFrame) -> DataFrame:
    """Entries of the global index files (paths without ``/weekly/``)."""
    return entries.where(~index.is_weekly(F.col("index_path")))


def update_order(entries: DataFrame) -> DataFrame:
    """Number entries from 0 by update stamp, then path, then line number.

    ``index_path`` closes remaining ties so repeated lines in two global files
    still get distinct, repeatable positions."""
    return positions(entries, ["date_update", "path", "line_no", "index_path"], "position")


@dataclass(frozen=True)
class Batch:
    batch: int
    lower: str
    upper: str
    entries: int


def next_batch(entries: DataFrame, cursor: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The next backfill batch after ``cursor``: every pending entry with a
    stamp up to that of the ``size + 1``-th oldest one; empty when none is pending."""
    pending = since(entries, cursor)
    hi = (
        pending.select("date_update")
        .orderBy("date_update")
        .limit(size + 1)
        .agg(F.max("date_update").alias("hi"))
        .first()["hi"]
    )
    if hi is None:
        return pending.limit(0)
    return pending.where(F.col("date_update") <= F.lit(hi))


BATCH_SCHEMA = "batch int, lower string, upper string, entries long"


def batches(entries: DataFrame, cursor: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Every batch from ``cursor`` to the end: ``batch`` (from 1), ``lower``,
    ``upper`` and ``entries``.

    The number of entries per stamp is sorted into range partitions. Where the
    batches end in one depends only on how many entries the open batch holds at
    its start, 0 to ``size``. So each partition first works out what it leaves to
    the next for every such number; the driver chains these short maps, and each
    partition then gives its batches."""
    spark = entries.sparkSession
    ship_package(spark)
    counts = since(entries, cursor).groupBy("date_update").agg(F.count(F.lit(1)).alias("n"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(counts.repartitionByRange(parts, "date_update").sortWithinPartitions("date_update"))

    def carry(stamps: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, closed = np.arange(size + 1), np.zeros(size + 1, np.int64)
        uppers, last = np.full(size + 1, None, object), None
        for part in stamps:
            for last, n in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                held += n
                full = held > size
                closed[full] += 1
                uppers[full] = last
                held[full] = 0
        if last is not None:
            row = [TaskContext.get().partitionId(), held.tolist(), closed.tolist(), uppers.tolist()]
            kinds = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["part", "held", "closed", "uppers"])

    maps = sorted(ranged.mapInArrow(carry, "part int, held array<long>, closed array<long>, uppers array<string>").collect())
    starts, held, number, lower = {}, 0, 1, cursor
    for part, out, closed, uppers in maps:
        starts[part] = (held, number, lower)
        number, lower, held = number + closed[held], uppers[held] or lower, out[held]
    ending = maps[-1]["part"] if maps else None

    def cut(stamps: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held, number, lower = starts.get(part, (0, 0, ""))
        rows, last = [], None
        for batch in stamps:
            for last, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held += n
                if held > size:
                    rows.append((number, lower, last, held))
                    held, number, lower = 0, number + 1, last
        if part == ending and held:
            rows.append((number, lower, last, held))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int32(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["batch", "lower", "upper", "entries"])

    return ranged.mapInArrow(cut, BATCH_SCHEMA)


def plan_batches(entries: DataFrame, cursor: str, size: int = DEFAULT_BATCH_SIZE) -> list[Batch]:
    """The rows of :func:`batches` in order, for a loop over them."""
    return [Batch(*row) for row in batches(entries, cursor, size).orderBy("batch").collect()]
