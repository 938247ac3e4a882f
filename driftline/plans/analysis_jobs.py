"""Jobs that analyse the profile table: levels, summaries, grids and floats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.text import empty_to_null
from driftline.operators import floats, levels, regions, tiles, versions
from driftline.operators import profiles as P
from driftline.operators.joins import materialize
from driftline.plans import profile_jobs
from driftline.sources import archive, index

QC_VARIABLES = tuple(P.Var(name, "char", 0) for name in ("PRES_QC", "TEMP_QC", "PSAL_QC"))
DATA_MODE = P.Var("DATA_MODE", "char", 0)
# Field lists narrower than the full profile row: analyses of positions need
# no level arrays, and the decoder then reads none.
POSITION_FIELDS = profile_jobs.profile_fields(
    "juld", "cycleNumber", "longitude", "latitude", "platformNumber", "dateUpdate"
)
TEMPERATURE_FIELDS = profile_jobs.profile_fields(
    "juld", "cycleNumber", "PRES", "TEMP", "longitude", "latitude", "platformNumber", "dateUpdate"
)
SALINITY_FIELDS = profile_jobs.profile_fields(
    "juld", "PRES", "PSAL", "longitude", "latitude", "platformNumber", "dateUpdate"
)
CYCLE_FIELDS = profile_jobs.profile_fields("cycleNumber", "platformNumber", "dateUpdate")


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_jobs.profiles(spark, tables_dir)


def current_profiles(spark: SparkSession, tables_dir: str, extra=(), keep=(), fields=P.PROFILE_FIELDS) -> DataFrame:
    """The current profile of every path (newest listed stamp), as ``fields``."""
    rows = profile_jobs.converted(spark, tables_dir, fields, keep=("path", *keep), extra=extra)
    return floats.current(rows)


def current_positions(spark: SparkSession, tables_dir: str, extra=(), keep=()) -> DataFrame:
    """Current profiles with position and time only (no level arrays decoded)."""
    return current_profiles(spark, tables_dir, extra, keep, POSITION_FIELDS)


def current_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profiles with position, time, PRES and TEMP."""
    return current_profiles(spark, tables_dir, fields=TEMPERATURE_FIELDS)


def profile_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per measured level of every profile."""
    return levels.levels(_profiles(spark, tables_dir))


def fill_masked_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level rows with fill values as nulls."""
    return levels.fill_masked_levels(_profiles(spark, tables_dir))


def juld_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation time of every profile as a UTC timestamp."""
    return levels.juld_timestamps(_profiles(spark, tables_dir))


def qc_good_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels whose three quality flags are good or probably good."""
    rows = profile_jobs.profiles_with(
        spark, tables_dir, keep=("PRES_QC", "TEMP_QC", "PSAL_QC"), extra=QC_VARIABLES
    )
    return levels.qc_good_levels(rows)


def profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid level count, deepest pressure and surface values per profile."""
    return levels.summary(_profiles(spark, tables_dir))


def temperature_at_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature interpolated to 10, 100, 500 and 1000 dbar per profile."""
    return levels.temperature_at_pressures(_profiles(spark, tables_dir))


def monthly_grid_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 100 dbar temperature per 5-degree cell and month."""
    return floats.grid_means(current_temperatures(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles far from their cell-month mean at 100 dbar."""
    return floats.anomalies(current_temperatures(spark, tables_dir))


def float_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each float's positions in cycle order."""
    return floats.trajectories(current_positions(spark, tables_dir))


def float_drift_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and speed between consecutive positions of each float."""
    return floats.drift_speed(current_positions(spark, tables_dir))


def profiles_per_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profiles per float with first and last observation."""
    return floats.per_float(current_positions(spark, tables_dir))


def colocated_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of profiles of different floats within 50 km and one day."""
    return floats.colocated(current_positions(spark, tables_dir))


def data_mode_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per institution in the current archive, and how many are delayed mode."""
    rows = current_positions(spark, tables_dir, extra=(DATA_MODE,), keep=("DATA_MODE", "text"))
    institution = empty_to_null(F.get(index.split_fields(F.col("text")), 6))
    return rows.groupBy(institution.alias("institution")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("DATA_MODE") == "D", 1)).alias("delayed")
    )


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature quartiles per 100 dbar band, with rank error at most 1/10000."""
    rows = levels.fill_masked_levels(_profiles(spark, tables_dir)).where(
        F.col("pres").isNotNull() & F.col("temp").isNotNull()
    )
    quartiles = F.percentile_approx("temp", [0.25, 0.5, 0.75], 10000)
    return (
        rows.groupBy((F.floor(F.col("pres") / 100) * 100).cast("int").alias("band"))
        .agg(quartiles.alias("_q"))
        .select("band", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )


def float_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid position and observation time of every float."""
    return floats.last_positions(current_positions(spark, tables_dir))


def qc_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels per quality flag value and variable, over converted profiles."""
    rows = profile_jobs.profiles_with(
        spark, tables_dir, keep=("PRES_QC", "TEMP_QC", "PSAL_QC"), extra=QC_VARIABLES
    )
    return levels.qc_flag_counts(rows)


def grid_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature climatology at standard pressures per 5-degree cell and calendar month."""
    return floats.climatology(current_temperatures(spark, tables_dir))


def float_cycle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floats that lack cycles between their first and last one, with the missing ranges."""
    return floats.cycle_gaps(current_profiles(spark, tables_dir, fields=CYCLE_FIELDS))


def upper_ocean_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming of the upper 700 dbar per 10-degree cell, without the season."""
    return regions.layer_trends(current_temperatures(spark, tables_dir))


def salinity_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each float's salinity at 1000 dbar is from other floats', and its drift."""
    return regions.salinity_drift(materialize(current_profiles(spark, tables_dir, fields=SALINITY_FIELDS)))


def mixed_layer_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median depth of the mixed surface layer per 10-degree cell and calendar month."""
    return regions.mixed_layer_seasons(current_temperatures(spark, tables_dir))


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profiles per web-map tile at zoom levels 0 to 8."""
    return tiles.map_tiles(current_profiles(spark, tables_dir))


def reissue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each re-issued file changed against the version before it."""
    return versions.reissue_changes(archive.nc_files(spark, tables_dir))
