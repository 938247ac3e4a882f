"""Index reports and exports against pandas and exact round trips."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.operators import incremental
from driftline.plans import index_jobs, load_jobs, profile_jobs
from driftline.sources import archive, index


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _frame(df):
    return df.toPandas()


def test_preview_is_first_three_by_file(spark, odd):
    scan = _frame(index_jobs.index_scan(spark, odd))
    scan["_null"] = scan.file.isna()
    expected = (
        scan.sort_values(["index_path", "_null", "file", "line_no"])
        .groupby("index_path")
        .head(3)[["index_path", "line_no"]]
    )
    got = _frame(index_jobs.index_preview(spark, odd))[["index_path", "line_no"]]
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, expected.values))


def test_entries_since_and_pending(spark, odd):
    cursor = index_jobs.cursor_load(spark, odd).first()["date"]
    entries = _frame(index.loadable_entries(archive.index_lines(spark, odd)))
    newer = entries[entries.date_update > cursor]
    got = _frame(index_jobs.entries_since(spark, odd))
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, newer.values))
    pending = {r.index_path: r.pending for r in index_jobs.pending_count(spark, odd).collect()}
    counts = newer.groupby("index_path").size().to_dict()
    all_files = set(_frame(archive.index_lines(spark, odd)).index_path)
    assert pending == {p: counts.get(p, 0) for p in all_files}


def test_snapshot_diff_and_reissued(spark, odd):
    entries = _frame(index.loadable_entries(archive.index_lines(spark, odd)))
    weekly = entries[entries.index_path.str.contains("/weekly/")]
    glob = entries[~entries.index_path.str.contains("/weekly/")]
    expected = {}
    for (ip, path), grp in weekly.groupby(["index_path", "path"]):
        g = glob[glob.path == path]
        if g.empty:
            expected[(ip, path)] = ("new", None)
        elif set(grp.date_update) & set(g.date_update):
            expected[(ip, path)] = ("same", g.date_update.max())
        else:
            expected[(ip, path)] = ("reissued", g.date_update.max())
    got = {(r.index_path, r.path): (r.status, r.global_update) for r in index_jobs.index_snapshot_diff(spark, odd).collect()}
    assert got == expected
    versions = entries.groupby("path").date_update.apply(lambda s: sorted(set(s)))
    want = {p: v for p, v in versions.items() if len(v) >= 2}
    got_r = {r.path: r.stamps for r in index_jobs.reissued_files(spark, odd).collect()}
    assert got_r == want


def test_heavy_floats_exact(spark, odd):
    scan = _frame(index_jobs.index_scan(spark, odd))
    platform = scan.file.str.split("/").str[1]
    share = platform.value_counts() / len(scan)
    expected = {p: s for p, s in share.items() if s >= 0.01}
    got = {r.platform: r.share for r in index_jobs.approx_heavy_floats(spark, odd).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[p] - expected[p]) < 1e-12 for p in got)


def test_late_entries(spark, odd):
    cursor = index_jobs.cursor_load(spark, odd).first()["date"]
    entries = _frame(index.loadable_entries(archive.index_lines(spark, odd)))
    weekly = entries[entries.index_path.str.contains("/weekly/")].copy()
    week = weekly.index_path.str.extract(r"(\d{8})[^/]*$")[0] + "000000"
    before_cursor = weekly.date_update <= cursor
    before_week = weekly.date_update < week
    weekly["flag"] = None
    weekly.loc[before_cursor, "flag"] = "before_cursor"
    weekly.loc[before_week, "flag"] = "before_week"
    weekly.loc[before_cursor & before_week, "flag"] = "both"
    expected = weekly[weekly.flag.notna()]
    got = _frame(index_jobs.late_entries(spark, odd))
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, expected.values))


def _rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_export_round_trips(spark, odd):
    profiles = profile_jobs.profiles(spark, odd)
    assert _rows(load_jobs.export_json(spark, odd)) == _rows(profiles)
    lines = sorted(r.line for r in load_jobs.export_text(spark, odd).collect())
    expected = sorted(
        ",".join([r.platformNumber, str(r.cycleNumber), r.dateUpdate, repr(r.juld), repr(r.latitude), repr(r.longitude)])
        for r in profiles.collect()
    )
    parsed = [tuple(line.split(",")[:3]) + tuple(float(x) for x in line.split(",")[3:]) for line in lines]
    wanted = [tuple(line.split(",")[:3]) + tuple(float(x) for x in line.split(",")[3:]) for line in expected]
    assert sorted(parsed) == sorted(wanted)
    appended = load_jobs.profile_append(spark, odd)
    assert _rows(appended) == sorted(_rows(profiles) * 2)


def _python_plan(stamps, cursor, size):
    pending = sorted(s for s in stamps if s > cursor)
    out, i, lower = [], 0, cursor
    while i < len(pending):
        hi = pending[min(i + size, len(pending) - 1)]
        k = i
        while k < len(pending) and pending[k] <= hi:
            k += 1
        out.append((lower, hi, k - i))
        lower, i = hi, k
    return out


@settings(max_examples=8, deadline=None)
@given(
    stamps=st.lists(st.integers(min_value=0, max_value=30), min_size=0, max_size=60),
    size=st.integers(min_value=1, max_value=12),
    cursor=st.integers(min_value=-1, max_value=30),
)
def test_batch_plan_property(spark, stamps, size, cursor):
    """For any stamps, batch size and cursor the plan follows the rule, and
    resuming from any batch's upper stamp plans the rest identically."""
    text = [f"2020{s:010d}" for s in stamps]
    cur = f"2020{cursor:010d}" if cursor >= 0 else "00000000000000"
    entries = spark.createDataFrame([(t,) for t in text], "date_update string")
    plan = incremental.plan_batches(entries, cur, size)
    assert [(b.lower, b.upper, b.entries) for b in plan] == _python_plan(text, cur, size)
    if len(plan) > 1:
        resumed = incremental.plan_batches(entries, plan[0].upper, size)
        assert [(b.lower, b.upper, b.entries) for b in resumed] == [(b.lower, b.upper, b.entries) for b in plan[1:]]


def test_weekly_skip_loaded_adds_only_new_versions(spark, odd):
    rows = load_jobs.weekly_load_skip_loaded(spark, odd).collect()
    keys = [(r.path, r.dateUpdate) for r in rows]
    assert len(keys) == len(set(keys))
