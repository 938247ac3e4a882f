"""Positions, distances and Julian days of profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Fill values of the profile variables, as documented for the file format.
FILL_VALUE = 99999.0
JULD_FILL = 999999.0
# Microseconds from 1970-01-01 back to 1950-01-01, the Julian-day origin.
_JULD_ORIGIN_MICROS = -631152000 * 1_000_000


def valid_position(lat: Column, lon: Column) -> Column:
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & (lat != FILL_VALUE)
        & (lon != FILL_VALUE)
        & ~F.isnan(lat)
        & ~F.isnan(lon)
    )


def on_earth(lat: Column, lon: Column) -> Column:
    """Whether a position lies in the ranges of latitude and longitude."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def valid_juld(juld: Column) -> Column:
    return (
        juld.isNotNull()
        & (juld != JULD_FILL)
        & ~F.isnan(juld)
        & (F.abs(juld) != F.lit(float("inf")))
    )


def juld_to_timestamp(juld: Column) -> Column:
    """1950-01-01 00:00:00 UTC plus ``juld`` days, to the nearest microsecond;
    null for the fill value or a value that is not finite."""
    micros = F.round(juld * F.lit(86_400_000_000.0)).cast("long") + F.lit(_JULD_ORIGIN_MICROS)
    return F.when(valid_juld(juld), F.timestamp_micros(micros))


def juld_month(juld: Column) -> Column:
    """``yyyy-MM`` of the UTC observation day, computed on dates so the
    session time zone plays no part; null where the timestamp is null."""
    micros = F.round(juld * F.lit(86_400_000_000.0))
    days = F.floor(micros / F.lit(86_400_000_000.0)).cast("int")
    day = F.date_add(F.lit("1950-01-01").cast("date"), days)
    return F.when(valid_juld(juld), F.date_format(day, "yyyy-MM"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a position on the unit sphere."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
