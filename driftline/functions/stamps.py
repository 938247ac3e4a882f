"""Update stamps: 14-digit ``yyyyMMddHHmmss`` strings in UTC.

Stamps stay strings. For valid stamps string order is time order, so ``>``,
``<`` and ``max`` work on the text directly; there is no calendar check (month
13 is accepted), and the start value ``00000000000000`` sorts before every
real stamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START_STAMP = "00000000000000"
_STAMP_PATTERN = r"^[0-9]{14}\z"

# (name, 1-based position, length) of each unit inside a stamp.
STAMP_UNITS = (
    ("year", 1, 4),
    ("month", 5, 2),
    ("day", 7, 2),
    ("hour", 9, 2),
    ("minute", 11, 2),
    ("second", 13, 2),
)


def is_stamp(col: Column) -> Column:
    """True when the value is exactly 14 ASCII digits; false for null."""
    return F.coalesce(col.rlike(_STAMP_PATTERN), F.lit(False))


def valid_stamp(col: Column) -> Column:
    """The stamp when valid, else null."""
    return F.when(is_stamp(col), col)


def stamp_parts(col: Column) -> list[Column]:
    """Year, month, day, hour, minute, second and the array of the six, as
    integers from their digit positions; all null for an invalid stamp."""
    ok = is_stamp(col)
    units = [
        F.when(ok, F.substring(col, pos, length).cast("int")).alias(name)
        for name, pos, length in STAMP_UNITS
    ]
    array = F.when(
        ok, F.array(*[F.substring(col, pos, length).cast("int") for _, pos, length in STAMP_UNITS])
    ).alias("units")
    return units + [array]


def stamp_comparisons(stamp: Column, other: Column) -> list[Column]:
    """The five comparisons of two stamps, in string order."""
    return [
        (stamp == other).alias("eq"),
        (stamp > other).alias("gt"),
        (stamp < other).alias("lt"),
        (stamp >= other).alias("ge"),
        (stamp <= other).alias("le"),
    ]
