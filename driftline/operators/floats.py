"""The current profile per file, and analyses of floats and their positions.

Hot groups are the rule here: one float can hold a tenth of all profiles and
one ocean cell many of them. Aggregations use map-side partial aggregation;
consecutive-pair work orders each float within buckets of cycles; the
space-time pair search joins on small grid cells, never all pairs of a group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.geo import (
    EARTH_RADIUS_KM,
    FILL_VALUE,
    JULD_FILL,
    haversine_km,
    juld_month,
    juld_to_timestamp,
    unit_vector,
    valid_juld,
    valid_position,
)
from driftline.operators.joins import join_small, materialize
from driftline.operators.levels import with_temperatures
from driftline.operators.ordering import with_previous

CYCLES_PER_BUCKET = 256


def current(profiles_with_path: DataFrame) -> DataFrame:
    """One row per path: the profile listed under the greatest stamp.

    ``max_by`` is a partial aggregate, so each task first keeps its own latest
    row per path and only those cross the shuffle. Equal (path, stamp) rows
    are identical, so ties do not matter."""
    cols = [c for c in profiles_with_path.columns if c != "path"]
    latest = F.max_by(F.struct(*cols), F.col("dateUpdate"))
    return profiles_with_path.groupBy("path").agg(latest.alias("_row")).select(*[F.col(f"_row.{c}") for c in cols], "path")


def versions(profiles_with_path: DataFrame) -> DataFrame:
    """Every version of each path once, with ``valid_to``: the stamp of the next
    one, null for the newest. A version was current from its own stamp to that."""
    rows = profiles_with_path.drop("valid_to").dropDuplicates(["path", "dateUpdate"])
    return rows.withColumn("valid_to", F.lead("dateUpdate").over(Window.partitionBy("path").orderBy("dateUpdate")))


def cell_month(df: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Add the grid cell of the position and the UTC observation month."""
    return df.withColumns(
        {
            "cell_lat": (F.floor(F.col("latitude") / cell_degrees) * cell_degrees).cast("int"),
            "cell_lon": (F.floor(F.col("longitude") / cell_degrees) * cell_degrees).cast("int"),
            "month": juld_month(F.col("juld")),
        }
    )


def temperature_100(current_rows: DataFrame) -> DataFrame:
    """Current profiles with a valid position and a temperature at 100 dbar."""
    located = current_rows.where(valid_position(F.col("latitude"), F.col("longitude")))
    with_temp = (
        with_temperatures(located, [100], "t")
        .drop("PRES", "TEMP", "PSAL")
        .withColumnRenamed("t100", "temp")
    )
    return cell_month(with_temp.where(F.col("temp").isNotNull()))


def grid_means(current_rows: DataFrame) -> DataFrame:
    """Mean temperature at 100 dbar per 5-degree cell and month."""
    return (
        temperature_100(current_rows)
        .groupBy("cell_lat", "cell_lon", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("temp").alias("mean_temp"))
    )


def anomalies(current_rows: DataFrame, min_group: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Profiles whose 100 dbar temperature is more than ``sigmas`` population
    standard deviations from their cell-month mean, in groups of ``min_group``
    or more. Group statistics are one row per occupied cell-month, joined back
    by a size-checked broadcast (salted above the bound, as a cell can be hot).
    The points are written once, so that both passes share one decoding."""
    points = materialize(temperature_100(current_rows).select("path", "cell_lat", "cell_lon", "month", "temp"))
    stats = (
        points.groupBy("cell_lat", "cell_lon", "month")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("temp").alias("_mean"), F.stddev_pop("temp").alias("_sd"))
        .where(F.col("_n") >= min_group)
    )
    joined = join_small(points, stats, ["cell_lat", "cell_lon", "month"], "inner", salt_source=F.col("path"))
    dev = F.col("temp") - F.col("_mean")
    return joined.where(F.abs(dev) > sigmas * F.col("_sd")).select(
        "path", "cell_lat", "cell_lon", "month", "temp", (dev / F.col("_sd")).alias("z")
    )


def per_float(current_rows: DataFrame) -> DataFrame:
    """Profile count and first and last valid Julian day per float."""
    juld = F.when(F.col("juld") != JULD_FILL, F.col("juld"))
    return current_rows.groupBy("platformNumber").agg(
        F.count(F.lit(1)).alias("n"), F.min(juld).alias("first_juld"), F.max(juld).alias("last_juld")
    )


def last_positions(current_rows: DataFrame) -> DataFrame:
    """The newest valid position of every float: the profile with the greatest
    Julian day (then cycle), as a partial ``max_by`` per float."""
    located = current_rows.where(valid_position(F.col("latitude"), F.col("longitude")) & valid_juld(F.col("juld")))
    newest = F.max_by(
        F.struct("cycleNumber", "juld", "latitude", "longitude"), F.struct("juld", "cycleNumber")
    )
    return (
        located.groupBy("platformNumber")
        .agg(newest.alias("_last"), F.count(F.lit(1)).alias("n_positions"))
        .select(
            "platformNumber",
            F.col("_last.cycleNumber").alias("cycleNumber"),
            F.col("_last.juld").alias("juld"),
            juld_to_timestamp(F.col("_last.juld")).alias("observed"),
            F.col("_last.latitude").alias("latitude"),
            F.col("_last.longitude").alias("longitude"),
            "n_positions",
        )
    )


def climatology(current_rows: DataFrame, pressures=(10, 100, 500, 1000), cell_degrees: int = 5) -> DataFrame:
    """Temperature at standard pressures per grid cell and calendar month,
    over all years: profile count, mean and population standard deviation."""
    located = current_rows.where(valid_position(F.col("latitude"), F.col("longitude")) & valid_juld(F.col("juld")))
    with_temps = with_temperatures(located, pressures, "t").drop("PRES", "TEMP", "PSAL")
    per_pressure = F.array(*[F.struct(F.lit(p).alias("pres"), F.col(f"t{p}").alias("temp")) for p in pressures])
    rows = with_temps.select(
        (F.floor(F.col("latitude") / cell_degrees) * cell_degrees).cast("int").alias("cell_lat"),
        (F.floor(F.col("longitude") / cell_degrees) * cell_degrees).cast("int").alias("cell_lon"),
        F.substring(juld_month(F.col("juld")), 6, 2).cast("int").alias("month"),
        F.inline(per_pressure),
    ).where(F.col("temp").isNotNull())
    return rows.groupBy("cell_lat", "cell_lon", "month", "pres").agg(
        F.count(F.lit(1)).alias("n"), F.avg("temp").alias("mean_temp"), F.stddev_pop("temp").alias("sd_temp")
    )


def _points(current_rows: DataFrame) -> DataFrame:
    return current_rows.where(valid_position(F.col("latitude"), F.col("longitude"))).select(
        "platformNumber", F.col("cycleNumber").alias("cycle"), "juld", "latitude", "longitude"
    )


def trajectories(current_rows: DataFrame) -> DataFrame:
    """Each float's positions sorted by cycle, then Julian day.

    The trajectory is one output row, so a float's points meet in one task;
    partial aggregation builds the list per input task first."""
    point = F.struct("cycle", "juld", "latitude", "longitude")
    return (
        _points(current_rows)
        .groupBy("platformNumber")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select("platformNumber", F.size("points").cast("long").alias("n"), "points")
    )


def drift_speed(current_rows: DataFrame, cycles_per_bucket: int = CYCLES_PER_BUCKET) -> DataFrame:
    """Distance and speed between consecutive points of each float.

    The previous point comes from :func:`with_previous` with buckets of
    ``cycles_per_bucket`` cycles, so a float with a tenth of all profiles is
    spread over many tasks instead of one window partition."""
    order = ["cycle", "juld", "latitude", "longitude"]
    pts = _points(current_rows)
    bucket = F.floor(F.col("cycle") / cycles_per_bucket)
    paired = with_previous(pts, ["platformNumber"], order, bucket, order, "a").where(
        F.col("a").isNotNull() & (F.col("juld") > F.col("a.juld"))
    )
    km = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("latitude"), F.col("longitude"))
    return paired.select(
        "platformNumber",
        F.col("a.cycle").alias("cycle_from"),
        F.col("cycle").alias("cycle_to"),
        km.alias("km"),
        (km / (F.lit(24.0) * (F.col("juld") - F.col("a.juld")))).alias("speed_kmh"),
    )


def colocated(current_rows: DataFrame, max_km: float = 50.0, max_days: float = 1.0) -> DataFrame:
    """Pairs of profiles of different floats within ``max_km`` and ``max_days``.

    Positions become points on the unit sphere, bucketed in cubes twice the
    chord of ``max_km`` wide and in time slots of ``2 * max_days``. A point is
    listed in its own cell, and as a candidate in every cell its search ball
    and time window touch (at most 2 per axis). The join on cell keys compares
    only nearby points; the exact distance and time then decide, and
    ``path_a < path_b`` keeps each unordered pair once."""
    chord = 2.0 * math.sin(max_km / (2.0 * EARTH_RADIUS_KM))
    size = 2.0 * chord
    slot = 2.0 * max_days
    base = current_rows.where(
        valid_position(F.col("latitude"), F.col("longitude")) & valid_juld(F.col("juld"))
    ).select("path", "platformNumber", "juld", "latitude", "longitude")
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    pts = base.withColumns({"_x": x, "_y": y, "_z": z})

    def cell(c, offset=0.0):
        return F.floor((c + F.lit(offset)) / F.lit(size)).cast("long")

    own = pts.select(
        "*", cell(F.col("_x")).alias("cx"), cell(F.col("_y")).alias("cy"), cell(F.col("_z")).alias("cz"),
        F.floor(F.col("juld") / F.lit(slot)).cast("long").alias("ct"),
    )

    def reach(c, r):
        return F.sequence(cell(c, -r), cell(c, r))

    candidates = pts.select(
        *[F.col(c).alias(f"b_{c}") for c in ("path", "platformNumber", "juld", "latitude", "longitude")],
        F.explode(reach(F.col("_x"), chord)).alias("cx"),
        F.col("_y"),
        F.col("_z"),
    )
    candidates = candidates.select("*", F.explode(reach(F.col("_y"), chord)).alias("cy")).drop("_y")
    candidates = candidates.select("*", F.explode(reach(F.col("_z"), chord)).alias("cz")).drop("_z")
    candidates = candidates.select(
        "*",
        F.explode(
            F.sequence(
                F.floor((F.col("b_juld") - max_days) / F.lit(slot)).cast("long"),
                F.floor((F.col("b_juld") + max_days) / F.lit(slot)).cast("long"),
            )
        ).alias("ct"),
    )
    joined = own.join(candidates, ["cx", "cy", "cz", "ct"]).where(
        (F.col("path") < F.col("b_path")) & (F.col("platformNumber") != F.col("b_platformNumber"))
    )
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("b_latitude"), F.col("b_longitude"))
    days = F.abs(F.col("juld") - F.col("b_juld"))
    return (
        joined.select(
            F.col("path").alias("path_a"), F.col("b_path").alias("path_b"), km.alias("km"), days.alias("days")
        )
        .where((F.col("km") <= max_km) & (F.col("days") <= max_days))
    )


def cycle_gaps(current_rows: DataFrame, cycles_per_bucket: int = CYCLES_PER_BUCKET) -> DataFrame:
    """Floats that lack cycle numbers between their first and last one.

    Returns ``platformNumber``, ``first_cycle``, ``last_cycle``, ``n_missing``
    and ``gaps`` (``first_missing``, ``last_missing``). A gap is the space between
    two cycles that follow each other, so its length costs nothing."""
    cycles = current_rows.where(F.col("cycleNumber") != F.lit(int(FILL_VALUE))).select("platformNumber", "cycleNumber").distinct()
    cycles = materialize(cycles)
    bucket = F.floor(F.col("cycleNumber") / cycles_per_bucket)
    paired = with_previous(cycles, ["platformNumber"], ["cycleNumber"], bucket, ["cycleNumber"], "before")
    before, cycle = F.col("before.cycleNumber").cast("long"), F.col("cycleNumber").cast("long")
    gap = F.struct((before + 1).cast("int").alias("first_missing"), (cycle - 1).cast("int").alias("last_missing"))
    return (
        paired.groupBy("platformNumber")
        .agg(
            F.min("cycleNumber").alias("first_cycle"),
            F.max("cycleNumber").alias("last_cycle"),
            F.sum(cycle - before - 1).alias("n_missing"),
            F.sort_array(F.collect_list(F.when(cycle > before + 1, gap))).alias("gaps"),
        )
        .where("n_missing > 0")
    )
