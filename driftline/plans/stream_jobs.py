"""Batch jobs over the poll log of watched index files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.sources import archive
from driftline.streaming import changes


def index_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls at which a watched index file's modification stamp changed."""
    return changes.changes(archive.index_polls(spark, tables_dir))
