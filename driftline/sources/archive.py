"""The archive's tables as a loader receives them, read from one folder.

``index_lines``: the text of index files, one row per line.
``nc_files``: the bytes of each published profile file version.
``index_polls``: a log of checks of index files that are overwritten in place.
``latest_progress``: the append-only load cursor.
Each is a Parquet table named ``<name>.parquet`` inside the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INDEX_LINES = "index_lines"
NC_FILES = "nc_files"
INDEX_POLLS = "index_polls"
LATEST_PROGRESS = "latest_progress"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table inside the folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named archive table from the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def index_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index files as lines: ``index_path, line_no, line``."""
    return read_table(spark, tables_dir, INDEX_LINES)


def nc_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored file versions: ``url, version, content``."""
    return read_table(spark, tables_dir, NC_FILES)


def index_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The poll log: ``source, polled_at, mtime, logged_at``."""
    return read_table(spark, tables_dir, INDEX_POLLS)


def latest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cursor log: ``_id, date``."""
    return read_table(spark, tables_dir, LATEST_PROGRESS)
