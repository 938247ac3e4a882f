"""Comparing the versions of re-issued profile files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.text import trim_chars
from driftline.operators.joins import materialize
from driftline.operators.levels import finite
from driftline.operators.ordering import with_previous
from driftline.sources import netcdf
from driftline.sources.netcdf import VariableRequest

COMPARED = ("TEMP", "PSAL")


def _differences(before: Column, after: Column) -> Column:
    """How far apart the levels of two profiles are, in order: null where both
    values are missing, infinite where one is."""

    def apart(pair: Column) -> Column:
        a, b = finite(pair["a"]), finite(pair["b"])
        return F.when(a & b, F.abs(pair["a"] - pair["b"])).when(a | b, float("inf"))

    shorter = F.least(F.size(before), F.size(after))
    pairs = F.arrays_zip(F.slice(before, 1, shorter).alias("a"), F.slice(after, 1, shorter).alias("b"))
    return F.transform(pairs, apart)


def reissue_changes(nc_files: DataFrame) -> DataFrame:
    """What changed in profile 0 from each version of a file to its next.

    ``nc_files`` has ``url``, ``version`` and ``content``; stored copies count
    once, and unreadable versions and those without profiles are passed over.
    Levels are compared by their number; a missing value equals only another
    one. Versions are ordered within months, so that a file re-issued very often
    isn't sorted in one task."""
    requests = [VariableRequest("DATA_MODE", T.StringType()), *(VariableRequest(v, netcdf.DOUBLES) for v in COMPARED)]
    found = netcdf.readable(netcdf.decode_versions(nc_files, requests, first_profile=True)).where("n_prof > 0")
    mode = trim_chars(F.col("DATA_MODE"))
    found = found.select("url", "version", F.when(mode != "", mode).alias("mode"), F.col("n_levels").alias("levels"), *COMPARED)
    # Written once, so that both passes over the versions share one decoding.
    found = materialize(found)
    paired = with_previous(found, ["url"], ["version"], F.substring("version", 1, 6), ["version", "mode", "levels", *COMPARED], "before")
    paired = paired.where("before is not null")
    paired = paired.withColumns({f"_{v}": _differences(F.col(f"before.{v}"), F.col(v)) for v in COMPARED})

    def changes(variable: str) -> list[Column]:
        apart, name = F.col(f"_{variable}"), variable.lower()
        known = F.filter(apart, lambda d: d < float("inf"))
        return [
            F.when(apart.isNotNull(), F.size(F.filter(apart, lambda d: d > 0))).alias(f"{name}_changed"),
            F.array_max(known).alias(f"max_{name}_change"),
        ]

    return paired.select(
        "url",
        F.col("before.version").alias("version_from"),
        F.col("version").alias("version_to"),
        F.col("before.mode").alias("mode_from"),
        F.col("mode").alias("mode_to"),
        F.col("before.levels").alias("levels_from"),
        F.col("levels").alias("levels_to"),
        *changes("TEMP"),
        *changes("PSAL"),
    )
