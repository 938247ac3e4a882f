"""Change detection for index files that are overwritten in place.

A watcher polls a fixed location and logs ``(source, polled_at, mtime,
logged_at)``. A poll signals when its modification stamp differs from the
previous one of the same source; the first poll of a source always signals,
and so does a stamp that goes back. Failed polls (null ``mtime``) are ignored
and exact repeats of a row count once.

The batch form orders each source's polls by ``polled_at``, in groups of one
source and day, so even a source that holds most of the log is split.
The streaming form takes rows in arrival order and keeps the last stamp per
source as streaming state, so a late row is compared with what the watcher
had seen when it arrived, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from driftline.operators.ordering import with_previous
from driftline.session import ship_package

POLL_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("mtime", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("mtime", T.StringType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("last_mtime", T.StringType())])


def changes(polls: DataFrame) -> DataFrame:
    """Polls at which a source's modification stamp changed, in poll order.

    The previous poll of each row comes from :func:`with_previous`, ordered
    within (source, day) groups, so a source that holds most of the log is
    still spread over many tasks."""
    ok = polls.where(F.col("mtime").isNotNull()).select("source", "polled_at", "mtime", "logged_at").distinct()
    ordered = with_previous(
        ok, ["source"], ["polled_at", "logged_at"], F.to_date("polled_at"), ["mtime"], "_prev"
    )
    return ordered.where(F.col("_prev").isNull() | (F.col("_prev.mtime") != F.col("mtime"))).select(
        "source", "polled_at", "mtime"
    )


def _signal_in_arrival_order(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.drop_duplicates().sort_values(["logged_at", "polled_at"], kind="mergesort")
    last = state.get[0] if state.exists else None
    out = []
    for polled_at, mtime in zip(rows["polled_at"], rows["mtime"]):
        if last is None or mtime != last:
            out.append((key[0], polled_at, mtime))
        last = mtime
    if last is not None:
        state.update((last,))
    if out:
        yield pd.DataFrame(out, columns=["source", "polled_at", "mtime"])


def changes_stream(polls: DataFrame) -> DataFrame:
    """The streaming form of :func:`changes` over a stream of poll rows."""
    ship_package(polls.sparkSession)
    ok = polls.where(F.col("mtime").isNotNull()).select("source", "polled_at", "mtime", "logged_at")
    return ok.groupBy("source").applyInPandasWithState(
        _signal_in_arrival_order,
        CHANGE_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def run_changes_stream(spark, polls_folder: str, output: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Run change detection over the poll files in ``polls_folder`` until all
    present files are processed, appending signals to a Parquet folder.

    The file sink and the checkpoint make the output exactly-once: stopping
    and restarting continues after the last committed batch."""
    polls = (
        spark.readStream.schema(POLL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(polls_folder)
    )
    query = (
        changes_stream(polls)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
