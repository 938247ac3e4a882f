"""Loads of overwritten indexes when they change, with a crash and a restart.

Checks, indexes and files are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from driftline.operators import incremental
from driftline.plans import loads
from driftline.streaming import watch
from tests import cdf_writer

ROOT = "ftp://ftp.example.invalid/dac"
COLUMNS = "file,date,latitude,longitude,ocean,profiler_type,institution,date_update"


def _index(*entries: tuple[str, str], end: str = "\n", root: bool = True) -> str:
    lines = [f"# FTP root number 1 : {ROOT}"] * root + [COLUMNS] + [f"{f},,,,A,1,AA,{stamp}" for f, stamp in entries]
    return "".join(line + end for line in lines)


def test_a_load_for_each_change_also_after_a_crash(spark, scratch, monkeypatch):
    files = [(f"{ROOT}/{n}.nc", s, cdf_writer.profile_file()) for n, s in (("a", "20240101000000"), ("b", "20240102000000"), ("c", "20240103000000"))]
    nc = spark.createDataFrame([*files, (f"{ROOT}/x.nc", "20240109000000", b"broken")], "url string, version string, content binary")
    a, b, c, broken = [(n, s) for n, s in (("a.nc", files[0][1]), ("b.nc", files[1][1]), ("c.nc", files[2][1]), ("x.nc", "20240109000000"))]

    def day(n):
        return dt.datetime(2024, 2, n)

    first = [
        ("s", day(1), "2", _index(a, a)),
        ("s", day(2), "2", _index(b)),  # the same stamp loads nothing
        ("s", day(3), None, None),
        ("s", day(4), "3", _index(c, end="\r\n")),
        ("t", day(1), "2", _index(a, root=False)),
    ]
    second = [
        first[3],  # logged again, in a later file
        ("s", day(5), "3", _index(b)),
        ("s", day(6), "2", _index(b, broken)),  # an older stamp is a change
        ("t", day(6), "5", _index(a)),
    ]
    inbox, store = os.path.join(scratch, "in"), loads.Store(os.path.join(scratch, "store"))

    def run():
        watch.load_on_change(spark, f"{inbox}/*", nc, store, os.path.join(scratch, "checkpoint"))

    spark.createDataFrame(first, watch.WATCH_SCHEMA).coalesce(1).write.parquet(f"{inbox}/1")
    run()
    assert loads.load_cursor(spark, store) == "20240103000000"
    spark.createDataFrame(second, watch.WATCH_SCHEMA).coalesce(1).write.parquet(f"{inbox}/2")
    with monkeypatch.context() as patch:

        def crash(*_):
            raise RuntimeError("stopped after the rows were written")

        patch.setattr(incremental, "cursor_append", crash)
        with pytest.raises(PySparkException):
            run()
    run()
    run()
    found = sorted((r.source, r.polled_at.day, r.dateUpdate[:8]) for r in watch.loaded_rows(spark, store).collect())
    assert found == [
        ("s", 1, "20240101"), ("s", 1, "20240101"), ("s", 4, "20240103"), ("s", 6, "20240102"), ("t", 6, "20240101"),
    ]
    assert loads.load_cursor(spark, store) == "20240109000000"
    rejects = {(r.path, r.reason) for r in spark.read.parquet(store.rejects).select("path", "reason").collect()}
    assert rejects == {(f"{ROOT}/x.nc", "unreadable"), (None, "no_root")}
