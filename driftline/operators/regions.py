"""What the profiles of a region say together: warming, salinity drift, mixing.

Regions are grid cells of ``CELL_DEGREES``. There are only a few hundred of them,
so one may hold a large part of all profiles; every step here first aggregates
inside the tasks and then shuffles a row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.geo import juld_month, juld_to_timestamp, on_earth
from driftline.operators.joins import join_small, materialize
from driftline.operators.levels import finite, with_curve, with_temperatures
from driftline.operators.ordering import positions

CELL_DEGREES = 10
DAYS_PER_YEAR = 365.25
# A difference to the surface from which water counts as below the mixed layer.
MIXED_DEGREES = 0.2
SURFACE_DBAR = 10.0


def _cell(degrees: Column) -> Column:
    return (F.floor(degrees / CELL_DEGREES) * CELL_DEGREES).cast("int")


def located(current_rows: DataFrame) -> DataFrame:
    """Profiles with a real position and time, and their cell."""
    usable = on_earth(F.col("latitude"), F.col("longitude")) & juld_to_timestamp(F.col("juld")).isNotNull()
    return current_rows.where(usable).withColumns({"cell_lat": _cell(F.col("latitude")), "cell_lon": _cell(F.col("longitude"))})


def _month() -> Column:
    return F.substring(juld_month(F.col("juld")), 6, 2).cast("int")


def layer_mean(curve: Column, depth: float) -> Column:
    """The mean from the surface to ``depth`` of the line through the points of
    ``curve`` (see :func:`with_curve`), constant above the first one; null when
    the curve ends above ``depth``."""

    def area(point: Column, i: Column) -> Column:
        above = F.get(curve, i - 1)
        top, bottom = F.greatest(above["p"], F.lit(0.0)), F.least(point["p"], F.lit(float(depth)))
        slope = (point["t"] - above["t"]) / (point["p"] - above["p"])
        middle = above["t"] + slope * ((top + bottom) / 2 - above["p"])
        first = point["t"] * F.greatest(F.least(point["p"], F.lit(float(depth))), F.lit(0.0))
        return F.when(i == 0, first).when(bottom > top, middle * (bottom - top)).otherwise(0.0)

    total = F.aggregate(F.transform(curve, area), F.lit(0.0), lambda a, b: a + b)
    return F.when(F.get(curve, F.size(curve) - 1)["p"] >= depth, total / depth)


def layer_trends(current_rows: DataFrame, depth: float = 700.0) -> DataFrame:
    """Warming of the water above ``depth`` dbar per cell, in degrees per year.

    A profile's anomaly is its layer mean less the mean of its cell's profiles of
    the same calendar month. Returns ``cell_lat``, ``cell_lon``, ``n``,
    ``mean_temp`` and ``trend``, the anomalies' least-squares slope over time."""
    curves = with_curve(located(current_rows))
    layers = curves.select("cell_lat", "cell_lon", _month().alias("month"), "juld", layer_mean(F.col("curve"), depth).alias("layer"))
    # Filtered once written: pushed below, the filter would work out the curve anew for every level.
    layers = materialize(layers).where("layer is not null")
    # At most twelve rows for each cell of the globe.
    months = layers.groupBy("cell_lat", "cell_lon", "month").agg(F.avg("layer").alias("usual"))
    joined = join_small(layers, months, ["cell_lat", "cell_lon", "month"], "inner", salt_source=F.col("juld"))
    slope = F.regr_slope(F.col("layer") - F.col("usual"), F.col("juld") / DAYS_PER_YEAR)
    return joined.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n"), F.avg("layer").alias("mean_temp"), F.when(F.min("juld") < F.max("juld"), slope).alias("trend")
    )


def salinity_drift(current_rows: DataFrame, pressure: int = 1000) -> DataFrame:
    """How far each float's deep salinity is from that of others, and its drift.

    A profile's offset is its salinity at ``pressure`` less the mean of all other
    floats' profiles in the cell. That mean is the same for all profiles that a
    float has in a cell, so sums per cell and float are enough. Returns, for every
    ``platformNumber``, ``n``, ``mean_offset`` and ``drift`` in psu per year."""
    deep = with_temperatures(located(current_rows), [pressure], "deep", "PSAL").withColumnRenamed(f"deep{pressure}", "deep")
    # Years from 2020 on, to keep digits.
    deep = deep.where(finite(F.col("deep"))).withColumn("year", F.col("juld") / DAYS_PER_YEAR - 70)
    own = materialize(
        deep.groupBy("cell_lat", "cell_lon", "platformNumber").agg(
            F.count(F.lit(1)).alias("n"), F.avg("deep").alias("deep"), F.avg("year").alias("year"),
            F.var_pop("year").alias("spread"), F.covar_pop("year", "deep").alias("shared"),
            F.min("juld").alias("first"), F.max("juld").alias("last"),
        )
    )
    cells = own.groupBy("cell_lat", "cell_lon").agg(F.sum("n").alias("all_n"), F.sum(F.col("n") * F.col("deep")).alias("all_deep"))
    both = join_small(own, cells, ["cell_lat", "cell_lon"], "inner", salt_source=F.col("platformNumber")).where("all_n > n")
    others = (F.col("all_deep") - F.col("n") * F.col("deep")) / (F.col("all_n") - F.col("n"))
    both = both.withColumn("offset", F.col("deep") - others)

    def total(value: Column) -> Column:
        return F.sum(F.col("n") * value)

    year, offset, n = F.col("year"), F.col("offset"), F.sum("n")
    shared = total(F.col("shared") + year * offset) - total(year) * total(offset) / n
    spread = total(F.col("spread") + year * year) - total(year) * total(year) / n
    found = both.groupBy("platformNumber").agg(
        n.alias("n"), (total(offset) / n).alias("mean_offset"), F.when(F.min("first") < F.max("last"), shared / spread).alias("drift")
    )
    every = current_rows.select("platformNumber").distinct().withColumnRenamed("platformNumber", "float")
    return every.join(found, every["float"].eqNullSafe(found["platformNumber"]), "left").select(
        F.col("float").alias("platformNumber"), F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_offset", "drift"
    )


def with_mixed_depth(df: DataFrame, name: str = "depth") -> DataFrame:
    """Add ``name``: the least pressure below the surface's at which the water is
    ``MIXED_DEGREES`` warmer or colder than there; null when there is none. The
    surface is at ``SURFACE_DBAR``, or at the first measured level if deeper."""
    columns = df.columns
    curve, at = F.col("_curve"), F.lit(SURFACE_DBAR)
    above = F.filter(curve, lambda x: x["p"] <= at)
    df = with_curve(df, "_curve").withColumns({"_a": F.get(above, F.size(above) - 1), "_b": F.get(F.filter(curve, lambda x: x["p"] > at), 0)})
    a, b = F.col("_a"), F.col("_b")
    value = F.when(a["p"] == at, a["t"]).otherwise(a["t"] + (b["t"] - a["t"]) * (at - a["p"]) / (b["p"] - a["p"]))
    surface = F.when(a.isNull(), F.struct(b["p"].alias("p"), b["t"].alias("t"))).otherwise(F.struct(at.alias("p"), value.alias("t")))
    df = df.withColumn("_s", surface)
    p, t = F.col("_s.p"), F.col("_s.t")
    # The first point that is far enough from the surface's temperature, and the one before it.
    below = F.filter(curve, lambda x: x["p"] > p)
    far = F.filter(below, lambda x: F.abs(x["t"] - t) >= MIXED_DEGREES)
    df = df.withColumn("_far", F.get(far, 0))
    far = F.col("_far")
    near = F.filter(curve, lambda x: (x["p"] > p) & (x["p"] < far["p"]))
    last = F.get(near, F.size(near) - 1)
    df = df.withColumn("_near", F.when(last.isNull(), F.col("_s")).otherwise(F.struct(last["p"].alias("p"), last["t"].alias("t"))))
    near, wanted = F.col("_near"), t + F.signum(far["t"] - t) * MIXED_DEGREES
    crossing = near["p"] + (far["p"] - near["p"]) * (wanted - near["t"]) / (far["t"] - near["t"])
    return df.withColumn(name, F.when(far.isNotNull(), crossing)).select(*columns, name)


def mixed_layer_seasons(current_rows: DataFrame) -> DataFrame:
    """The median depth of the mixed layer per cell and calendar month.

    Returns ``cell_lat``, ``cell_lon``, ``month``, ``profiles``, ``n`` (those with
    a depth) and ``median_depth``. The middle depths are found by their place in
    the order of all, so no group is held in memory."""
    group = ["cell_lat", "cell_lon", "month"]
    depths = with_mixed_depth(located(current_rows)).select("cell_lat", "cell_lon", _month().alias("month"), "depth", "path")
    # Null depths come first in a group.
    placed = materialize(positions(depths, [*group, "depth", "path"], "at"))
    counts = placed.groupBy(group).agg(F.count(F.lit(1)).alias("profiles"), F.count("depth").alias("n"), F.max("at").alias("last"))
    lower, upper = F.col("last") - F.floor(F.col("n") / 2), F.col("last") - F.floor((F.col("n") - 1) / 2)
    counts = materialize(counts.withColumns({"lower": lower, "upper": upper}))
    middle = join_small(placed, counts.select(*group, "lower", "upper"), group, "inner", salt_source=F.col("at"))
    middle = middle.where(F.col("at").between(F.col("lower"), F.col("upper"))).groupBy(group).agg(F.avg("depth").alias("median_depth"))
    return counts.join(middle, group, "left").select(*group, "profiles", "n", "median_depth")
