"""Stamp checks, parts and the five comparisons."""

from __future__ import annotations

from pyspark.sql import functions as F

from driftline.functions.stamps import START_STAMP, is_stamp, stamp_comparisons, stamp_parts

S, M, B = "20181011200014", "20181011200015", "20181011200016"

# (left, right, operator, expected): the fourteen comparisons of three stamps
# one second apart.
CASES = [
    (S, S, "eq", True), (S, M, "eq", False),
    (B, M, "gt", True), (S, B, "gt", False), (B, B, "gt", False),
    (M, B, "lt", True), (B, S, "lt", False), (B, B, "lt", False),
    (B, B, "le", True), (M, B, "le", True), (B, S, "le", False),
    (S, S, "ge", True), (B, S, "ge", True), (S, M, "ge", False),
]


def test_fourteen_comparisons(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in CASES], "a string, b string")
    rows = df.select(*stamp_comparisons(F.col("a"), F.col("b"))).collect()
    for (a, b, op, expected), row in zip(CASES, rows):
        assert row[op] is expected, (a, b, op)


def test_parts_and_validity(spark):
    df = spark.createDataFrame(
        [(START_STAMP,), ("20241301235959",), ("2024-01-01T00",), ("202401010000",), ("",), (None,)], "s string"
    )
    rows = df.select("s", is_stamp(F.col("s")).alias("ok"), *stamp_parts(F.col("s"))).collect()
    assert rows[0].units == [0, 0, 0, 0, 0, 0] and rows[0].ok
    assert rows[1].month == 13 and rows[1].second == 59
    for row in rows[2:]:
        assert row.ok is False and row.year is None and row.units is None
    assert START_STAMP < S
