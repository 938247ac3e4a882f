"""The table that analyses start from: good measurements of current profiles.

Everything else an index lists goes to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.geo import juld_to_timestamp, on_earth
from driftline.functions.text import empty_to_null
from driftline.operators import floats
from driftline.operators import profiles as P
from driftline.operators.joins import materialize
from driftline.operators.levels import GOOD_FLAGS, finite
from driftline.plans import profile_jobs
from driftline.plans.loads import REJECT_COLUMNS
from driftline.session import scratch_path
from driftline.sources import index

LEVEL_FLAGS = ("PRES_QC", "TEMP_QC", "PSAL_QC")
PROFILE_FLAGS = ("JULD_QC", "POSITION_QC")
FLAGS = tuple(P.Var(name, "char", 0) for name in (*LEVEL_FLAGS, *PROFILE_FLAGS))
# Files of a year's levels.
YEAR_FILES = 8


def _good(flag: Column) -> Column:
    """Whether a flag says good or probably good; an absent one doesn't."""
    return F.coalesce(flag.isin(*GOOD_FLAGS), F.lit(False))


def left_out() -> Column:
    """Why a current profile takes no part in analyses; null if it does."""
    return (
        F.when(~on_earth(F.col("latitude"), F.col("longitude")), "no_position")
        .when(F.col("observed").isNull(), "no_time")
        .when(~_good(F.col("POSITION_QC")), "doubtful_position")
        .when(~_good(F.col("JULD_QC")), "doubtful_time")
    )


def good_levels(profiles: DataFrame) -> DataFrame:
    """One row per level of ``profiles`` whose three flags are good and whose
    values were measured."""
    kept = ["path", "platformNumber", "cycleNumber", "observed", "latitude", "longitude", "ocean", "institution"]
    rows = profiles.select(*kept, "TEMP", "PSAL", *LEVEL_FLAGS, F.posexplode("PRES").alias("level", "pres"))
    flags = [F.substring(F.col(f), F.col("level") + 1, F.lit(1)) for f in LEVEL_FLAGS]
    rows = rows.where(_good(flags[0]) & _good(flags[1]) & _good(flags[2]))
    rows = rows.withColumns({"temp": F.get("TEMP", F.col("level")), "psal": F.get("PSAL", F.col("level"))})
    rows = rows.where(finite(F.col("pres")) & finite(F.col("temp")) & finite(F.col("psal")))
    return rows.select("path", "level", *kept[1:], "pres", "temp", "psal")


def write_levels(attached: DataFrame, folder: str) -> DataFrame:
    """Write ``levels`` and ``quarantine`` into ``folder`` and return the levels.

    ``attached`` are all entries with their decoded files, flags included (see
    :func:`driftline.operators.profiles.attach`). Levels are partitioned by the
    year of observation. An entry's ocean and institution come from the first
    index line that lists its path with its stamp."""
    attached = materialize(attached)
    rows = P.convert(attached, P.PROFILE_FIELDS, ("path", *(v.name for v in FLAGS)))
    current = floats.current(rows).withColumn("observed", juld_to_timestamp(F.col("juld")))
    fields = index.split_fields(F.col("text"))
    named = [empty_to_null(F.get(fields, index.INDEX_COLUMNS.index(c))).alias(c) for c in ("ocean", "institution")]
    places = attached.where("reason is null").select("path", "date_update", F.struct("index_path", "line_no", *named).alias("line"))
    places = places.groupBy("path", F.col("date_update").alias("dateUpdate")).agg(F.min("line").alias("line"))
    current = materialize(current.join(places, ["path", "dateUpdate"]).select("*", "line.*").withColumn("reason", left_out()))
    out = current.where("reason is not null").withColumnRenamed("dateUpdate", "date_update")
    rejected = attached.where("reason is not null").select(*REJECT_COLUMNS)
    rejected.unionByName(out.select(*REJECT_COLUMNS)).write.mode("overwrite").parquet(f"{folder}/quarantine")
    levels = good_levels(current.where("reason is null"))
    dated = levels.withColumn("year", F.year("observed")).repartition("year", F.pmod(F.xxhash64("path"), F.lit(YEAR_FILES)))
    dated.write.mode("overwrite").partitionBy("year").parquet(f"{folder}/levels")
    return levels.sparkSession.read.schema(dated.schema).parquet(f"{folder}/levels").drop("year")


def analysis_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The levels that analyses start from, as written to a new folder."""
    return write_levels(profile_jobs.attached(spark, tables_dir, extra=FLAGS), scratch_path(spark, "analysis"))
