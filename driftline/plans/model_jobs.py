"""Jobs that fit models to the profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.operators import levels, models
from driftline.plans import analysis_jobs, profile_jobs


def float_position_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile positions in 20 k-means regions (a converged fixed point)."""
    return models.kmeans_positions(analysis_jobs.current_positions(spark, tables_dir), k=20)


def salinity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salinity predicted for odd-cycle levels by a forest trained on even cycles."""
    rows = levels.fill_masked_levels(profile_jobs.profiles(spark, tables_dir))
    return models.salinity_forest(rows)


def profile_outlier_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each current profile's temperature shape is for its region."""
    return models.profile_outliers(analysis_jobs.current_temperatures(spark, tables_dir))
