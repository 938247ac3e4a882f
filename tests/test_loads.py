"""Batches, the cursor, backfill resume, weekly loads and upserts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from driftline.functions.stamps import START_STAMP
from driftline.operators import floats, incremental
from driftline.operators.profiles import profile_schema
from driftline.plans import index_jobs, load_jobs, loads, profile_jobs
from driftline.sources import archive, index


def _python_batches(stamps: list[str], cursor: str, size: int):
    """The batch rule stated directly: take the ``size + 1`` oldest pending
    entries, extend over the tie of the last one, repeat."""
    pending = sorted(s for s in stamps if s > cursor)
    out, i = [], 0
    lower = cursor
    while i < len(pending):
        j = min(i + size, len(pending) - 1)
        hi = pending[j]
        k = j
        while k + 1 < len(pending) and pending[k + 1] == hi:
            k += 1
        out.append((lower, hi, k + 1 - i))
        lower, i = hi, k + 1
    return out


@pytest.mark.parametrize("size", [1, 7, 100])
def test_plan_matches_rule(spark, data_root, size):
    lines = archive.index_lines(spark, os.path.join(data_root, "sf0.01"))
    entries = incremental.global_entries(index.loadable_entries(lines))
    stamps = [r.date_update for r in entries.select("date_update").collect()]
    cursor = "20230101000000"
    plan = incremental.plan_batches(entries, cursor, size)
    assert [(b.lower, b.upper, b.entries) for b in plan] == _python_batches(stamps, cursor, size)
    assert all(b.entries >= size + 1 for b in plan[:-1])
    assert sum(b.entries for b in plan) == sum(1 for s in stamps if s > cursor)


def test_next_batch_and_order(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    lines = archive.index_lines(spark, tables_dir)
    entries = incremental.global_entries(index.loadable_entries(lines))
    batch = incremental.next_batch(entries, START_STAMP, 5).collect()
    plan = incremental.plan_batches(entries, START_STAMP, 5)
    assert len(batch) == plan[0].entries and max(r.date_update for r in batch) == plan[0].upper
    ordered = index_jobs.update_order(spark, tables_dir).collect()
    expected = sorted(ordered, key=lambda r: (r.date_update, r.path, r.line_no, r.index_path))
    assert [r.position for r in expected] == list(range(len(ordered)))


def test_cursor_only_advances(spark, scratch):
    path = os.path.join(scratch, "cursor")
    assert incremental.cursor_value(incremental.read_cursor_table(spark, path)) == START_STAMP
    assert incremental.cursor_save(spark, path, "20240101000000")
    assert not incremental.cursor_save(spark, path, "20230101000000")
    assert not incremental.cursor_save(spark, path, None)
    assert incremental.cursor_value(incremental.read_cursor_table(spark, path)) == "20240101000000"


def _profile_rows(df):
    cols = [c for c in df.columns if c != "load"]
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())


def test_backfill_resume_equals_one_run(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines = archive.index_lines(spark, tables_dir)
    nc = archive.nc_files(spark, tables_dir)
    whole = loads.Store(os.path.join(scratch, "whole"))
    loads.backfill(spark, lines, nc, whole, size=50)
    stopped = loads.Store(os.path.join(scratch, "stopped"))
    done = loads.backfill(spark, lines, nc, stopped, size=50, max_batches=2)
    assert len(done) == 2
    # Stopped twice more and started again: the end state equals one run.
    loads.backfill(spark, lines, nc, stopped, size=50, max_batches=1)
    loads.backfill(spark, lines, nc, stopped, size=50)
    assert _profile_rows(loads.read_profiles(spark, whole)) == _profile_rows(loads.read_profiles(spark, stopped))
    assert loads.load_cursor(spark, whole) == loads.load_cursor(spark, stopped)
    global_entries = incremental.global_entries(index.loadable_entries(lines))
    assert loads.load_cursor(spark, whole) == global_entries.agg(F.max("date_update")).first()[0]
    expected = profile_jobs.profiles(spark, tables_dir)
    converted_global = expected.count()
    assert loads.read_profiles(spark, whole).count() <= converted_global


def test_replayed_batch_replaces_partition(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines = archive.index_lines(spark, tables_dir)
    nc = archive.nc_files(spark, tables_dir)
    store = loads.Store(os.path.join(scratch, "replay"))
    loads.backfill(spark, lines, nc, store, size=50, max_batches=1)
    first = loads.read_profiles(spark, store).count()
    # The same batch written again, as after a stop between writing it and
    # saving the cursor: the store is shared, the saved cursor is not.
    replay = loads.Store(store.root, cursor_dir=os.path.join(scratch, "fresh-cursor"))
    loads.backfill(spark, lines, nc, replay, size=50, max_batches=1)
    assert loads.read_profiles(spark, store).count() == first


def test_weekly_load_moves_cursor_forward_only(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines = archive.index_lines(spark, tables_dir)
    nc = archive.nc_files(spark, tables_dir)
    store = loads.Store(os.path.join(scratch, "weekly"))
    incremental.cursor_save(spark, store.cursor, "29990101000000")
    snapshot = loads.weekly_snapshots(lines)[0]
    appended = loads.weekly_load(spark, lines, nc, store, snapshot)
    converting = profile_jobs.profiles_with(spark, tables_dir, keep=("index_path",)).where(
        F.col("index_path") == snapshot
    )
    assert appended.count() == converting.count() > 0
    assert loads.load_cursor(spark, store) == "29990101000000"


def test_upsert_is_order_independent(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    rows = profile_jobs.profiles_with(spark, tables_dir, keep=("path", "index_path"))
    paths = sorted(r.index_path for r in rows.select("index_path").distinct().collect())
    rows = rows.cache()
    for combine in (floats.current, floats.versions):
        forward, backward = (loads.Merged(spark, os.path.join(scratch, combine.__name__, n), combine) for n in "ab")
        assert forward.read() is None
        for p in paths:
            forward.merge(rows.where(F.col("index_path") == p).drop("index_path"))
        for p in [*reversed(paths), paths[0]]:
            backward.merge(rows.where(F.col("index_path") == p).drop("index_path"))
        got = _profile_rows(forward.read())
        assert got == _profile_rows(backward.read()) == _profile_rows(combine(rows.drop("index_path")))


def test_a_stopped_merge_leaves_no_trace(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "dateUpdate string, path string")

    table = loads.Merged(spark, os.path.join(scratch, "table"), floats.versions)
    table.merge(rows(*((f"2020{i % 3}", f"p{i}") for i in range(200))))
    before = _profile_rows(table.read())
    # Stopped after its rows were written, before they were listed.
    stopped = loads.Merged(spark, table.folder, floats.versions)
    stopped.spark = None
    with pytest.raises(AttributeError):
        stopped.merge(rows(("2021", "p1")))
    assert _profile_rows(table.read()) == before
    table.merge(rows(("2019", "p3"), ("2021", "p3"), ("2021", "p3")))
    history = {(r.dateUpdate, r.valid_to) for r in table.read().where("path = 'p3'").collect()}
    assert history == {("2019", "20200"), ("20200", "2021"), ("2021", None)}
    assert table.read().count() == 202


def test_many_merges_leave_few_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(loads.Merged, "PARTS", 3)
    table = loads.Merged(spark, os.path.join(scratch, "table"))
    for i in range(10):
        table.merge(spark.createDataFrame([(f"{2000 + i}", "p"), ("1999", f"p{i}")], "dateUpdate string, path string"))
    assert len(table._parts()) == 2
    assert _profile_rows(table.read()) == sorted([("2009", "p"), *(("1999", f"p{i}") for i in range(10))])


def test_merged_jobs_return_only_profile_columns(spark, small_dir):
    found = load_jobs.profile_history(spark, small_dir)
    assert set(found.columns) == {*profile_schema().names, "path", "valid_to"}
    assert found.where("valid_to is null").count() == found.select("path").distinct().count() > 0


def test_skip_loaded_replay_is_idempotent(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines = archive.index_lines(spark, tables_dir)
    nc = archive.nc_files(spark, tables_dir)
    store = loads.Store(os.path.join(scratch, "skip"))
    snapshot = loads.weekly_snapshots(lines)[0]
    first = loads.weekly_load(spark, lines, nc, store, snapshot, skip_loaded=True, load_id="one").count()
    again = loads.weekly_load(spark, lines, nc, store, snapshot, skip_loaded=True, load_id="one").count()
    assert first == again > 0
    assert loads.weekly_load(spark, lines, nc, store, snapshot, skip_loaded=True).count() == 0
    assert loads.read_profiles(spark, store).count() == first


def test_a_repeated_load_appends_and_a_replayed_one_does_not(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines, nc = archive.index_lines(spark, tables_dir), archive.nc_files(spark, tables_dir)
    store = loads.Store(os.path.join(scratch, "repeat"))
    snapshot = loads.newest_snapshot(lines)
    n = loads.weekly_load(spark, lines, nc, store, snapshot).count()
    assert loads.weekly_load(spark, lines, nc, store, snapshot, load_id="again").count() == n > 0
    assert loads.read_profiles(spark, store).count() == 2 * n
    loads.weekly_load(spark, lines, nc, store, snapshot, load_id="again")
    assert loads.read_profiles(spark, store).count() == 2 * n


def test_a_stop_before_the_cursor_is_saved_doubles_no_row(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    nc = archive.nc_files(spark, tables_dir)
    lines = archive.index_lines(spark, tables_dir)
    whole = loads.Store(os.path.join(scratch, "whole"))
    loads.backfill(spark, lines, nc, whole, size=60)
    stopped = loads.Store(os.path.join(scratch, "stopped"), cursor_dir=os.path.join(scratch, "lost-cursor"))
    loads.backfill(spark, lines, nc, stopped, size=50, max_batches=1)
    resumed = loads.Store(stopped.root)
    loads.backfill(spark, lines, nc, resumed, size=20)
    a, b = (loads.read_profiles(spark, s) for s in (whole, resumed))
    assert a.count() > 0
    assert _profile_rows(a) == _profile_rows(b)


def test_many_batches_take_few_writes_and_survive_a_stop(spark, data_root, scratch, monkeypatch):
    tables_dir = os.path.join(data_root, "odd")
    lines, nc = archive.index_lines(spark, tables_dir), archive.nc_files(spark, tables_dir)
    whole, stopped = (loads.Store(os.path.join(scratch, n)) for n in ("whole", "stopped"))
    assert len(loads.backfill(spark, lines, nc, whole, size=5)) > 2 * loads.MOST_JOBS
    assert sum(n.endswith(".parquet") for n in os.listdir(whole.cursor)) <= loads.MOST_JOBS
    with monkeypatch.context() as m:
        # Stopped after the rows of several batches were written, before their cursors.
        m.setattr(incremental, "cursor_append", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.backfill(spark, lines, nc, stopped, size=30)
    loads.backfill(spark, lines, nc, stopped, size=200)
    assert _profile_rows(loads.read_profiles(spark, whole)) == _profile_rows(loads.read_profiles(spark, stopped))


def test_snapshots_loaded_at_once_equal_those_loaded_in_turn(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines, nc = archive.index_lines(spark, tables_dir), archive.nc_files(spark, tables_dir)
    weekly = loads.weekly_snapshots(lines)[:3]
    # The second of these lists the first one's files again.
    again = lines.where(F.col("index_path") == weekly[0]).withColumn("index_path", F.concat("index_path", F.lit("x")))
    lines, weekly = lines.unionByName(again), sorted([*weekly, f"{weekly[0]}x"])
    for skip in (False, True):
        one, all_ = (loads.Store(os.path.join(scratch, f"{n}{skip}")) for n in ("one", "all"))
        for snapshot in weekly:
            loads.weekly_load(spark, lines, nc, one, snapshot, skip_loaded=skip)
        assert loads.weekly_load(spark, lines, nc, all_, weekly, skip_loaded=skip).count() > 0
        assert _profile_rows(loads.read_profiles(spark, one)) == _profile_rows(loads.read_profiles(spark, all_))
        assert loads.load_cursor(spark, one) == loads.load_cursor(spark, all_)


def test_snapshots_of_one_name_in_two_folders_are_two_loads(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    nc = archive.nc_files(spark, tables_dir)
    lines = archive.index_lines(spark, tables_dir)
    weekly = loads.weekly_snapshots(lines)
    store = loads.Store(os.path.join(scratch, "same-name"))
    one = lines.where(F.col("index_path").isin(weekly))
    both = one.unionByName(one.withColumn("index_path", F.concat(F.lit("other/"), "index_path")))
    n = sum(loads.weekly_load(spark, both, nc, store, p).count() for w in weekly[:3] for p in (w, f"other/{w}"))
    assert n > 0
    assert loads.read_profiles(spark, store).count() == n


def test_loading_by_url_equals_loading_from_a_file_table(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines = archive.index_lines(spark, tables_dir)
    stored = archive.nc_files(spark, tables_dir).where("url like 'ftp://%' and content is not null").orderBy("version")
    contents = {r.url: bytes(r.content) for r in stored.collect()}
    mirror = os.path.join(scratch, "mirror/")
    for url, content in contents.items():
        path = mirror + url.removeprefix("ftp://")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)
    # A URL gives the same file whatever the stamp it is listed under.
    named = index.loadable_entries(lines).select(F.col("path").alias("url"), F.col("date_update").alias("version")).distinct()
    table = named.join(spark.createDataFrame(list(contents.items()), "url string, content binary"), "url")
    options = {"root": "ftp://", "mirror": mirror, "retries": 0}
    by_table, by_url = (loads.Store(os.path.join(scratch, n)) for n in ("by-table", "by-url"))
    snapshot = loads.weekly_snapshots(lines)[0]
    for store, files in ((by_table, table), (by_url, None)):
        loads.backfill(spark, lines, files, store, size=200, fetch_options=options)
        assert loads.weekly_load(spark, lines, files, store, snapshot, fetch_options=options).count() > 0
    rows = _profile_rows(loads.read_profiles(spark, by_url))
    assert rows and rows == _profile_rows(loads.read_profiles(spark, by_table))


def test_an_index_overwritten_in_place_is_loaded_once_per_change(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines = archive.index_lines(spark, tables_dir)
    nc = archive.nc_files(spark, tables_dir)
    snapshot = lines.where(F.col("index_path") == loads.weekly_snapshots(lines)[0]).orderBy("line_no")
    watched = os.path.join(scratch, "this_week.txt")
    store = loads.Store(os.path.join(scratch, "store"))
    counts = []
    for day in (2, 3, 2):
        with open(watched, "w", newline="") as f:
            f.write("\n".join(r.line for r in snapshot.collect()))
        os.utime(watched, (day * 86_400, day * 86_400))
        assert len(loads.load_changed(spark, watched, nc, store)) == 1
        assert loads.load_changed(spark, watched, nc, store) == []
        counts.append(loads.read_profiles(spark, store).count())
    assert counts[0] > 0 and counts == [counts[0], 2 * counts[0], 3 * counts[0]]
