"""Skew-safe joins, global positions and previous rows against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from driftline.operators.joins import join_small
from driftline.operators.ordering import positions, top_k_per_group, with_previous


def _skewed_rows(n=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of all rows share one key and one stamp.
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 20)}"
        stamp = "20200101000000" if key == "hot" else f"2020{rng.randint(1, 12):02d}01000000"
        rows.append((key, stamp, f"p{rng.randint(0, 50):03d}", i))
    return rows


def test_salted_join_equals_broadcast_join(spark):
    big = spark.createDataFrame(_skewed_rows(), "key string, stamp string, path string, line_no int")
    small = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3)], "key string, v int")
    broadcast = join_small(big, small, ["key"], "left", max_rows=100)
    salted = join_small(big, small, ["key"], "left", max_rows=1, salt_buckets=7, salt_source=F.col("line_no"))
    assert sorted(broadcast.collect()) == sorted(salted.collect())
    assert salted.count() == big.count()


def test_positions_with_heavy_ties(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "key string, stamp string, path string, line_no int")
    got = {r.line_no: r.position for r in positions(df, ["stamp", "path", "line_no"], partitions=5).collect()}
    expected = sorted(rows, key=lambda r: (r[1], r[2], r[3]))
    assert [got[r[3]] for r in expected] == list(range(len(rows)))


def test_top_k_with_a_hot_group(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "key string, stamp string, path string, line_no int")
    got = top_k_per_group(df, ["key"], [F.col("path"), F.col("line_no")], 3)
    # The limit applies before the shuffle, so the hot group doesn't meet in one task.
    assert "WindowGroupLimit" in got._jdf.queryExecution().executedPlan().toString()
    expected = []
    for key in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[3]))
        expected += group[:3]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_previous_row_across_buckets(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(200):
        source = "hot" if i % 2 else f"s{i % 5}"
        rows.append((source, base + dt.timedelta(hours=7 * i), str(i // 9)))
    df = spark.createDataFrame(rows, "source string, polled_at timestamp, mtime string")
    got = {
        (r.source, r.polled_at): (r._prev.mtime if r._prev else None)
        for r in with_previous(df, ["source"], ["polled_at"], F.to_date("polled_at"), ["mtime"]).collect()
    }
    expected = {}
    for source in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == source), key=lambda r: r[1])
        prev = None
        for r in ordered:
            expected[(source, r[1])] = prev
            prev = r[2]
    assert got == expected
