"""Per-level views and per-profile summaries of the profile table.

Everything here works inside one profile row with array functions
(``transform``, ``filter``, ``array_min``), so a profile never leaves its task
and no shuffle is needed; only the flattening to level rows multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.geo import FILL_VALUE, juld_to_timestamp

KEY = ("platformNumber", "cycleNumber", "dateUpdate")
STANDARD_PRESSURES = (10, 100, 500, 1000)
GOOD_FLAGS = ("1", "2")


def _not_fill(col: Column) -> Column:
    """True unless the value is the fill value; a missing value is not fill."""
    return ~col.eqNullSafe(F.lit(FILL_VALUE))


def _mask(col: Column) -> Column:
    return F.when(col != F.lit(FILL_VALUE), col)


def levels(profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per level of PRES: pres, temp, psal at that index (fill values
    kept; psal null where PSAL is shorter)."""
    exploded = profiles.select(*KEY, *keep, "TEMP", "PSAL", F.posexplode("PRES").alias("level", "pres"))
    return exploded.select(
        *KEY,
        F.col("level").cast("int"),
        "pres",
        F.get(F.col("TEMP"), F.col("level")).alias("temp"),
        F.get(F.col("PSAL"), F.col("level")).alias("psal"),
        *keep,
    )


def fill_masked_levels(profiles: DataFrame) -> DataFrame:
    """Level rows with every fill value (99999) turned into null, position included."""
    rows = levels(profiles, keep=("latitude", "longitude"))
    return rows.select(
        *KEY,
        "level",
        *[_mask(F.col(c)).alias(c) for c in ("pres", "temp", "psal", "latitude", "longitude")],
    )


def juld_timestamps(profiles: DataFrame) -> DataFrame:
    return profiles.select(*KEY, juld_to_timestamp(F.col("juld")).alias("observed"))


def qc_good_levels(profiles_with_qc: DataFrame) -> DataFrame:
    """Levels of profile 0 whose PRES, TEMP and PSAL flags are all good or
    probably good and whose values are not the fill value.

    Expects the profile columns plus ``PRES_QC, TEMP_QC, PSAL_QC``: one flag
    character per level."""
    rows = levels(profiles_with_qc, keep=("PRES_QC", "TEMP_QC", "PSAL_QC"))
    flag_ok = F.lit(True)
    for qc in ("PRES_QC", "TEMP_QC", "PSAL_QC"):
        flag = F.substring(F.col(qc), F.col("level") + 1, 1)
        flag_ok = flag_ok & F.coalesce(flag.isin(*GOOD_FLAGS) & (F.length(F.col(qc)) > F.col("level")), F.lit(False))
    values_ok = (
        F.col("pres").isNotNull()
        & F.col("temp").isNotNull()
        & F.col("psal").isNotNull()
        & (F.col("pres") != FILL_VALUE)
        & (F.col("temp") != FILL_VALUE)
        & (F.col("psal") != FILL_VALUE)
    )
    return rows.where(flag_ok & values_ok).select(*KEY, "level", "pres", "temp", "psal")


def qc_flag_counts(profiles_with_qc: DataFrame) -> DataFrame:
    """Levels per quality-flag value of each of PRES_QC, TEMP_QC and PSAL_QC
    (one flag character per level of profile 0)."""
    per_variable = F.array(
        *[F.struct(F.lit(v).alias("variable"), F.col(v).alias("flags")) for v in ("PRES_QC", "TEMP_QC", "PSAL_QC")]
    )
    flags = profiles_with_qc.select(F.inline(per_variable)).where(F.col("flags").isNotNull())
    return (
        flags.select("variable", F.explode(F.split(F.col("flags"), "")).alias("flag"))
        .where(F.col("flag") != "")
        .groupBy("variable", "flag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _indexed_levels() -> Column:
    zipped = F.arrays_zip(F.col("PRES").alias("p"), F.col("TEMP").alias("t"), F.col("PSAL").alias("s"))
    return F.transform(
        zipped, lambda x, i: F.struct(x["p"].alias("p"), i.alias("i"), x["t"].alias("t"), x["s"].alias("s"))
    )


def summary(profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid level count, deepest valid pressure, and temperature and salinity
    at the shallowest valid level (first one on ties)."""
    valid = F.filter(
        _indexed_levels(),
        lambda x: _not_fill(x["p"]) & _not_fill(x["t"]) & _not_fill(x["s"]),
    )
    with_valid = profiles.select(*KEY, *keep, valid.alias("_valid"))
    surface = F.array_min(F.col("_valid"))
    return with_valid.select(
        *KEY,
        F.size("_valid").cast("int").alias("n_valid"),
        F.array_max(F.transform("_valid", lambda x: x["p"])).alias("max_pres"),
        surface["t"].alias("surface_temp"),
        surface["s"].alias("surface_psal"),
        *keep,
    )


def _bracket(points: Column, pressure: float) -> tuple[Column, Column]:
    """The valid points at or just below and at or just above ``pressure``
    (structs ``p, i, t``); of equal pressures the first level counts."""
    p = F.lit(float(pressure))
    below = F.array_max(
        F.transform(
            F.filter(points, lambda x: x["p"] <= p),
            lambda x: F.struct(x["p"].alias("p"), (-x["i"]).alias("i"), x["t"].alias("t")),
        )
    )
    above = F.array_min(F.filter(points, lambda x: x["p"] >= p))
    return below, above


def _interpolate(below: Column, above: Column, pressure: float) -> Column:
    p = F.lit(float(pressure))
    interpolated = below["t"] + (above["t"] - below["t"]) * (p - below["p"]) / (above["p"] - below["p"])
    return (
        F.when(below.isNull() | above.isNull(), F.lit(None).cast("double"))
        .when(below["p"] == above["p"], below["t"])
        .otherwise(interpolated)
    )


def valid_points(variable: str = "TEMP") -> Column:
    zipped = F.arrays_zip(F.col("PRES").alias("p"), F.col(variable).alias("t"))
    indexed = F.transform(zipped, lambda x, i: F.struct(x["p"].alias("p"), i.alias("i"), x["t"].alias("t")))
    return F.filter(
        indexed,
        lambda x: x["p"].isNotNull() & x["t"].isNotNull() & (x["p"] != FILL_VALUE) & (x["t"] != FILL_VALUE),
    )


def finite(value: Column) -> Column:
    """Whether a level's value was measured: not null, the fill value, NaN or infinite."""
    return F.coalesce((value != FILL_VALUE) & ~F.isnan(value) & (F.abs(value) < float("inf")), F.lit(False))


def with_curve(df: DataFrame, name: str = "curve", variable: str = "TEMP") -> DataFrame:
    """Add ``name``: the profile's measured levels as structs ``p`` (pressure),
    ``i`` (level) and ``t`` (value) by rising pressure; of levels at one pressure
    only the first."""
    points = F.array_sort(F.filter(valid_points(variable), lambda x: finite(x["p"]) & finite(x["t"])))
    ordered = df.withColumn(name, points)
    first = F.filter(name, lambda x, i: (i == 0) | (F.get(F.col(name), i - 1)["p"] != x["p"]))
    return ordered.withColumn(name, first)


def with_temperatures(df: DataFrame, pressures: Sequence[int], prefix: str = "t", variable: str = "TEMP") -> DataFrame:
    """Add ``<prefix><p>``: TEMP (or another ``variable``) interpolated linearly in PRES at each pressure
    from valid points (neither value is the fill value); exact at a measured
    pressure, null outside the measured range.

    Points and bracketing levels are separate projections, so each is computed
    once per profile rather than once per use."""
    keep = df.columns
    staged = df.withColumn("_pts", valid_points(variable))
    brackets = {}
    for p in pressures:
        below, above = _bracket(F.col("_pts"), p)
        brackets[f"_lo{p}"] = below
        brackets[f"_hi{p}"] = above
    staged = staged.withColumns(brackets)
    temps = {f"{prefix}{p}": _interpolate(F.col(f"_lo{p}"), F.col(f"_hi{p}"), p) for p in pressures}
    return staged.withColumns(temps).select(*keep, *temps)


def temperature_at_pressures(
    profiles: DataFrame, pressures: Sequence[int] = STANDARD_PRESSURES, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per (profile, standard pressure) with the interpolated temperature."""
    base = with_temperatures(profiles.select(*KEY, *keep, "PRES", "TEMP"), pressures, "_t")
    per_pressure = F.array(*[F.struct(F.lit(p).alias("pres"), F.col(f"_t{p}").alias("temp")) for p in pressures])
    return base.select(*KEY, F.inline(per_pressure), *keep)
