"""Jobs that write to a profile store and read back what they wrote.

Each job builds a fresh store under the session's checkpoint directory,
seeds its cursor from the archive's cursor log, runs the load, and returns the
rows it wrote (read back from storage, so the result is what a reader sees).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import floats, incremental, index_reports
from driftline.operators.profiles import profile_schema
from driftline.plans import loads, profile_jobs
from driftline.session import scratch_path
from driftline.sources import archive, index

# Folders that the profiles of all index files are dealt over before merging them.
INDEX_FOLDERS = 1024


def _store(spark: SparkSession, tables_dir: str, name: str) -> loads.Store:
    store = loads.Store(scratch_path(spark, name))
    loads.seed_cursor(spark, store, archive.latest_progress(spark, tables_dir))
    return store


def cursor_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the global index's greatest valid stamp as the cursor, if newer."""
    store = _store(spark, tables_dir, "cursor")
    lines = archive.index_lines(spark, tables_dir)
    latest = (
        index_reports.latest_update(lines.where(~index.is_weekly(F.col("index_path"))))
        .agg(F.max("latest").alias("s"))
        .first()["s"]
    )
    incremental.cursor_save(spark, store.cursor, latest)
    return incremental.read_cursor_table(spark, store.cursor)


def profile_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profile table, append the same rows again, read the table back."""
    path = scratch_path(spark, "append") + "/profiles"
    rows = profile_jobs.profiles(spark, tables_dir)
    rows.write.parquet(path)
    spark.read.parquet(path).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile table written as JSON records and read back."""
    return loads.export_json(profile_jobs.profiles(spark, tables_dir), scratch_path(spark, "json"))


def export_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text line per profile (key and position) written and read back."""
    return loads.export_text(profile_jobs.profiles(spark, tables_dir), scratch_path(spark, "text"))


def _merge_each_index(spark: SparkSession, tables_dir: str, table: loads.Merged) -> DataFrame:
    """The table after the profiles of every index file were merged into it, one
    file after another. Files are decoded once, and their rows are stored by index
    file, so that each merge reads only its own."""
    rows = profile_jobs.profiles_with(spark, tables_dir, keep=("path", "index_path"))
    folder = F.pmod(F.xxhash64("index_path"), F.lit(INDEX_FOLDERS)).cast("int").alias("folder")
    path = scratch_path(spark, "by-index")
    rows.select("*", folder).hint("rebalance", F.col("folder")).write.partitionBy("folder").parquet(path)
    schema, rows = rows.schema, spark.read.schema(rows.schema).parquet(path).drop("folder")
    # One short row per index file.
    for name, number in rows.select("index_path", folder).distinct().orderBy("index_path").collect():
        one = spark.read.schema(schema).parquet(f"{path}/folder={number}")
        table.merge(one.where(F.col("index_path") == name).drop("index_path"))
    found = table.read()
    return rows.drop("index_path").limit(0) if found is None else found


def profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table: one row per path, from the newest listed version."""
    store = loads.Store(scratch_path(spark, "upsert"))
    return _merge_each_index(spark, tables_dir, loads.Merged(spark, store.merged("current")))


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed version of each profile with the stamp at which the next one
    replaced it."""
    store = loads.Store(scratch_path(spark, "history"))
    found = _merge_each_index(spark, tables_dir, loads.Merged(spark, store.merged("history"), floats.versions))
    return found if "valid_to" in found.columns else floats.versions(found)


def backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the global index from the saved cursor; the rows written."""
    store = _store(spark, tables_dir, "backfill")
    loads.backfill(spark, archive.index_lines(spark, tables_dir), archive.nc_files(spark, tables_dir), store)
    return _written(spark, store)


def backfill_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the global index, then count the rejected entries the run
    recorded per load (batch, or the index checks) and reason."""
    store = _store(spark, tables_dir, "backfill-rejects")
    loads.backfill(spark, archive.index_lines(spark, tables_dir), archive.nc_files(spark, tables_dir), store)
    try:
        rejected = spark.read.parquet(store.rejects)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "load string, reason string, n bigint")
    return rejected.groupBy("load", "reason").agg(F.count(F.lit(1)).alias("n"))


def _written(spark: SparkSession, store: loads.Store) -> DataFrame:
    """The store's profile rows; none when nothing was written."""
    return loads.read_profiles(spark, store)


def weekly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the newest weekly snapshot with loadable entries, whatever the cursor says."""
    store = _store(spark, tables_dir, "weekly")
    lines = archive.index_lines(spark, tables_dir)
    snapshot = loads.newest_snapshot(lines)
    if snapshot is None:
        return spark.createDataFrame([], profile_schema())
    return loads.weekly_load(spark, lines, archive.nc_files(spark, tables_dir), store, snapshot)


def weekly_load_skip_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill, then every weekly snapshot in path order, appending only
    (path, stamp) pairs not yet in the table. The rows the weekly loads add."""
    store = _store(spark, tables_dir, "weekly-skip")
    lines = archive.index_lines(spark, tables_dir)
    nc = archive.nc_files(spark, tables_dir)
    loads.backfill(spark, lines, nc, store, keep=("path",))
    loads.weekly_load(spark, lines, nc, store, loads.weekly_snapshots(lines), skip_loaded=True)
    rows = loads.read_profiles(spark, store, with_load=True)
    return rows.where(F.col("load").startswith("w")).drop("load")
