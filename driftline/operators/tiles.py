"""Map tiles: current profiles summed up per Web Mercator tile at every zoom level.

A tile of one zoom level holds four of the next. So profiles are summed up once,
per tile of the finest level and float, and the other levels are made from these
sums. Floats stay part of the key until the last step, which keeps their number
exact where several tiles of one float become one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.geo import juld_to_timestamp, on_earth
from driftline.operators.levels import finite, summary

MAX_ZOOM = 8


def _row_or_column(part: Column, zoom: int) -> Column:
    """The tile at a part (0 to 1) of the map's width or height. Positions on or
    beyond the edge, such as the poles, belong to the outermost tile."""
    return F.least(F.greatest(F.floor(part * 2**zoom), F.lit(0)), F.lit(2**zoom - 1)).cast("int")


def map_tiles(current_rows: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """``zoom``, ``x``, ``y``, ``n``, ``floats``, ``last_observed`` and
    ``surface_temp`` of every tile with a profile, for zoom levels 0 to ``max_zoom``."""
    profiles = summary(current_rows.where(on_earth(F.col("latitude"), F.col("longitude"))), ("latitude", "longitude", "juld"))
    angle = F.radians("latitude")
    east = (F.col("longitude") + 180) / 360
    south = (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    # At the south pole the logarithm has no finite value.
    south = F.when(F.col("latitude") <= -89.9, 1.0).when(F.col("latitude") >= 89.9, 0.0).otherwise(south)
    warm = F.when(finite(F.col("surface_temp")), F.col("surface_temp"))
    finest = profiles.groupBy(_row_or_column(east, max_zoom).alias("x"), _row_or_column(south, max_zoom).alias("y"), "platformNumber").agg(
        F.count(F.lit(1)).alias("n"), F.max(juld_to_timestamp(F.col("juld"))).alias("last"), F.sum(warm).alias("warmth"), F.count(warm).alias("warm")
    )
    every = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    shift = F.lit(2).cast("double") ** (F.lit(max_zoom) - F.col("zoom"))
    every = every.withColumns({c: F.floor(F.col(c) / shift).cast("int") for c in "xy"})
    sums = [F.sum("n").alias("n"), F.max("last").alias("last"), F.sum("warmth").alias("warmth"), F.sum("warm").alias("warm")]
    per_float = every.groupBy("zoom", "x", "y", "platformNumber").agg(*sums)
    tiles = per_float.groupBy("zoom", "x", "y").agg(*sums, F.count(F.lit(1)).alias("floats"))
    return tiles.select(
        "zoom", "x", "y", "n", "floats", F.col("last").alias("last_observed"), F.try_divide("warmth", "warm").alias("surface_temp")
    )
