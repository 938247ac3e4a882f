"""Load index files that are overwritten in place, whenever they change.

A watcher looks at fixed locations and logs each check: ``source``,
``polled_at``, the modification stamp ``mtime`` and the ``text`` served. A check
triggers a load when its stamp differs from that of the source's previous
successful check, older stamps included; a source's first one always does. The
load takes the text of that very check.

All loads that a micro-batch triggers run as one job. Its rows, its cursor and
each source's last check are written in this order, under the batch's number, and
only then is the batch committed to the checkpoint. A batch that was stopped
anywhere runs again on the last checks of the batch before it and replaces what
it wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import incremental
from driftline.operators import profiles as P
from driftline.operators.joins import materialize
from driftline.operators.ordering import with_previous
from driftline.plans import loads
from driftline.sources import index

WATCH_SCHEMA = "source string, polled_at timestamp, mtime string, text string"
LAST_SCHEMA = "source string, polled_at timestamp, mtime string"
COLUMNS = ("source", "polled_at", *P.PROFILE_COLUMNS)


def triggering(checks: DataFrame, last: DataFrame) -> DataFrame:
    """The checks that trigger a load, given each source's ``last`` check before
    them. Failed checks, copies and checks up to the last one don't count."""
    done = last.select("source", F.col("polled_at").alias("_until"))
    narrow = checks.where("mtime is not null and text is not null").select("source", "polled_at", "mtime").distinct()
    narrow = narrow.join(done, "source", "left").where("_until is null or polled_at > _until").drop("_until").unionByName(last)
    paired = with_previous(narrow, ["source"], ["polled_at"], F.to_date("polled_at"), ["mtime"], "before")
    changed = paired.where("before is null or before.mtime != mtime").select("source", "polled_at")
    changed = changed.join(last, ["source", "polled_at"], "left_anti")
    return checks.where("text is not null").join(changed, ["source", "polled_at"], "left_semi").dropDuplicates(["source", "polled_at"])


def _lines(checks: DataFrame) -> DataFrame:
    """The texts as index lines. A load's index path is its check's time and source."""
    path = F.concat_ws(" ", F.unix_micros("polled_at").cast("string"), "source")
    return index.lines_from_text(checks.select(path.alias("index_path"), F.regexp_replace("text", r"\r?\n\z", "").alias("value")))


def load_on_change(
    spark: SparkSession,
    pattern: str,
    nc_files: DataFrame | None,
    store: loads.Store,
    checkpoint: str,
    fetch_options: dict | None = None,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> None:
    """Follow the Parquet files of checks that match ``pattern`` and load every
    index that changed into ``store``, whose rows then have ``source`` and
    ``polled_at`` of their check.

    The cursor moves to each load's greatest valid stamp where that is newer.
    Files come from the table ``nc_files`` or, without one, by URL. ``trigger`` is
    that of the stream; by default it handles what is there and stops."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    watched = f"{store.root}/watched/{stream}"

    def load_batch(checks: DataFrame, number: int) -> None:
        last = spark.createDataFrame([], LAST_SCHEMA)
        if number:
            last = spark.read.schema(LAST_SCHEMA).parquet(f"{watched}/after={number - 1}")
        checks = materialize(checks)
        changed = materialize(triggering(checks, last))
        if not changed.isEmpty():
            _load(changed, number)
        newest = checks.where("mtime is not null and text is not null").select("source", "polled_at", "mtime").unionByName(last)
        newest = newest.groupBy("source").agg(F.max_by("mtime", "polled_at").alias("mtime"), F.max("polled_at").alias("polled_at"))
        newest.write.mode("overwrite").parquet(f"{watched}/after={number}")

    def _load(changed: DataFrame, number: int) -> None:
        checked = materialize(index.entries_with_checks(_lines(changed)))
        attached = P.attach_decoded(checked, loads.files_for(checked, nc_files, fetch_options=fetch_options), loads.REQUIRED)
        at, source = (F.regexp_extract("index_path", r"(?s)\A(-?\d+) (.*)\z", i) for i in (1, 2))
        attached = attached.withColumns({"source": source, "polled_at": F.timestamp_micros(at.cast("long"))})
        loads.write_load(attached, store, f"c{stream}-{number}", ("source", "polled_at"))
        # One stamp per load of this batch.
        stamps = checked.where("reason is null").groupBy("index_path").agg(F.max("date_update").alias("latest")).orderBy("index_path")
        incremental.cursor_append(spark, store.cursor, [r["latest"] for r in stamps.collect()], loads.load_cursor(spark, store))

    query = (
        spark.readStream.schema(WATCH_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if trigger is None:
        query.awaitTermination()


def loaded_rows(spark: SparkSession, store: loads.Store) -> DataFrame:
    """The profile rows of all loads, with the check that triggered each."""
    rows = loads.read_profiles(spark, store)
    if "source" not in rows.columns:
        rows = rows.withColumns({"source": F.lit(None).cast("string"), "polled_at": F.lit(None).cast("timestamp")})
    return rows.select(*COLUMNS)
