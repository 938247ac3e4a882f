"""Streaming change detection and snapshot following, with restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from driftline.plans import loads
from driftline.sources import archive
from driftline.streaming import changes, snapshots

SRC = "ftp://ftp.example.invalid/pub/index_weekly.csv"


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def _write_polls(spark, rows, folder):
    spark.createDataFrame(rows, changes.POLL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def test_batch_changes_signal_rule(spark):
    # Stamps a, a, b, b, a signal at the first, third and fifth poll.
    rows = [(SRC, _t(d), m, _t(d, 1)) for d, m in [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, "a")]]
    rows += [(SRC, _t(2), "a", _t(2, 1)), (SRC, _t(6), None, _t(6, 1))]
    got = changes.changes(spark.createDataFrame(rows, changes.POLL_SCHEMA)).orderBy("polled_at").collect()
    assert [(r.polled_at.day, r.mtime) for r in got] == [(1, "a"), (3, "b"), (5, "a")]


def test_stream_uses_arrival_order_and_survives_restart(spark, scratch):
    # The poll of day 3 is logged late, after the poll of day 4 was seen.
    first = [(SRC, _t(1), "a", _t(1, 1)), (SRC, _t(2), "a", _t(2, 1))]
    second = [(SRC, _t(4), "b", _t(4, 1)), (SRC, _t(3), "a", _t(5, 1)), (SRC, _t(3), "a", _t(5, 1))]
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    _write_polls(spark, first, f"{inbox}/1")
    changes.run_changes_stream(spark, f"{inbox}/*", out, ckpt)
    _write_polls(spark, second, f"{inbox}/2")
    changes.run_changes_stream(spark, f"{inbox}/*", out, ckpt)
    got = sorted((r.polled_at.day, r.mtime) for r in spark.read.parquet(out).collect())
    # In arrival order: a (signal), a, b (signal), then the late a (signal).
    assert got == [(1, "a"), (3, "a"), (4, "b")]


def _stage(lines, folder, names):
    for path in names:
        (
            lines.where(F.col("index_path") == path)
            .orderBy("line_no")
            .select("line")
            .coalesce(1)
            .write.mode("overwrite")
            .text(f"{folder}/weekly/{loads.snapshot_name(path)}")
        )


def test_follow_loads_each_snapshot_once(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines = archive.index_lines(spark, tables_dir)
    nc = archive.nc_files(spark, tables_dir)
    names = loads.weekly_snapshots(lines)
    inbox = os.path.join(scratch, "in")
    pattern = f"{inbox}/weekly/*/part-*"
    store = loads.Store(os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    _stage(lines, inbox, names[:2])
    snapshots.follow(spark, pattern, nc, store, ckpt)
    after_first = loads.read_profiles(spark, store).count()
    _stage(lines, inbox, names[2:])
    snapshots.follow(spark, pattern, nc, store, ckpt)
    snapshots.follow(spark, pattern, nc, store, ckpt)
    streamed = loads.read_profiles(spark, store).count()

    expected = 0
    for name in names:
        one = loads.Store(os.path.join(scratch, "one-" + loads.snapshot_name(name)))
        expected += loads.weekly_load(spark, lines, nc, one, name).count()
    assert 0 < after_first <= streamed == expected
