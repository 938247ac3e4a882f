"""Jobs over the archive's index files and load cursor.

Each function takes a session and the folder holding the archive tables and
returns the result as a DataFrame; nothing runs until the caller acts on it,
except where a job must read the cursor or plan batches first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.stamps import stamp_comparisons, stamp_parts
from driftline.operators import incremental, index_reports
from driftline.sources import archive, index


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.index_lines(spark, tables_dir)


def _cursor(spark: SparkSession, tables_dir: str) -> str:
    return incremental.cursor_value(archive.latest_progress(spark, tables_dir))


def index_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every index file as named string columns."""
    return index.scan(_lines(spark, tables_dir))


def index_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header length, archive root and update stamp of each index file."""
    return index.header(_lines(spark, tables_dir))


def index_whole_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each index file as one text value with its line count."""
    return index.whole_text(_lines(spark, tables_dir))


def index_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line as (full path under the root, update stamp)."""
    return index.entries(_lines(spark, tables_dir))


def index_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that cannot become loadable entries, with the reason."""
    return index.rejects(_lines(spark, tables_dir))


def first_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest listed file name of every index file that lists any."""
    return index_reports.first_file(index_scan(spark, tables_dir))


def index_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three rows of each index file by file name, then line number."""
    return index_reports.preview(index_scan(spark, tables_dir), 3)


def count_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index rows per institution code in each index file."""
    return index_reports.count_by_institution(index_scan(spark, tables_dir))


def latest_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest valid update stamp listed in each index file."""
    return index_reports.latest_update(_lines(spark, tables_dir))


def cursor_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved load cursor, or the start value when none was saved."""
    return incremental.cursor_load(archive.latest_progress(spark, tables_dir))


def entries_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable entries strictly newer than the saved cursor."""
    cursor = _cursor(spark, tables_dir)
    return incremental.since(index.loadable_entries(_lines(spark, tables_dir)), cursor)


def pending_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries still to load after the cursor, per index file (0 when none)."""
    cursor = _cursor(spark, tables_dir)
    lines = _lines(spark, tables_dir)
    files = lines.select("index_path").distinct()
    pending = (
        incremental.since(index.loadable_entries(lines), cursor)
        .groupBy("index_path")
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    return files.join(pending, "index_path", "left").select(
        "index_path", F.coalesce("pending", F.lit(0)).cast("long").alias("pending")
    )


def stamp_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year to second of every entry's update stamp."""
    entries = index.entries(_lines(spark, tables_dir))
    return entries.select("index_path", "line_no", "date_update", *stamp_parts(F.col("date_update")))


def stamp_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five comparisons of each valid entry stamp with the saved cursor."""
    cursor = _cursor(spark, tables_dir)
    entries = index.entries_with_checks(_lines(spark, tables_dir)).where(
        F.col("reason").isNull() | (F.col("reason") == "no_root")
    )
    return entries.select(
        "index_path",
        "line_no",
        "date_update",
        F.lit(cursor).alias("cursor"),
        *stamp_comparisons(F.col("date_update"), F.lit(cursor)),
    )


def _global_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.global_entries(index.loadable_entries(_lines(spark, tables_dir)))


def update_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global entries numbered from 0 by stamp, then path, then line number."""
    return incremental.update_order(_global_entries(spark, tables_dir))


def next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next backfill batch of the global index after the saved cursor."""
    cursor = _cursor(spark, tables_dir)
    return incremental.next_batch(_global_entries(spark, tables_dir), cursor, incremental.DEFAULT_BATCH_SIZE)


def backfill_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every backfill batch from the saved cursor to the end of the global index."""
    cursor = _cursor(spark, tables_dir)
    return incremental.batches(_global_entries(spark, tables_dir), cursor)


def late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly entries stamped at or before the cursor or before their week."""
    cursor = _cursor(spark, tables_dir)
    return index_reports.late_entries(index.loadable_entries(_lines(spark, tables_dir)), cursor)


def reissued_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths listed under at least two distinct stamps, with the stamps."""
    return index_reports.reissued_files(index.loadable_entries(_lines(spark, tables_dir)))


def duplicate_index_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines repeated within the same index file."""
    return index_reports.duplicate_lines(_lines(spark, tables_dir))


def update_stamp_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global entries per update stamp."""
    return index_reports.stamp_ties(_global_entries(spark, tables_dir))


def profiles_by_ocean_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index rows per ocean code and observation month."""
    return index_reports.profiles_by_ocean_month(index_scan(spark, tables_dir))


def index_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths of each weekly snapshot as new, reissued or the same as globally listed."""
    return index_reports.snapshot_diff(index.loadable_entries(_lines(spark, tables_dir)))


def approx_distinct_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct floats per institution, from a sketch."""
    return index_reports.approx_distinct_platforms(index_scan(spark, tables_dir))


def approx_heavy_floats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floats holding at least 1% of all index rows, with their share."""
    return index_reports.heavy_floats(index_scan(spark, tables_dir))
