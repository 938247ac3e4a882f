"""Index readers on hand-built lines, and against their SQL statements."""

from __future__ import annotations

import os

import duckdb
import pytest

from driftline.plans import index_jobs, index_sql, stream_jobs
from driftline.sources import index

ROOT = "ftp://ftp.example.invalid/pub/dac"
HEADER = [
    "# Title : Profile directory file",
    "# Date of update : 20240301000000 ",
    f"# FTP root number 1 : {ROOT}\r",
    "# FTP root number 2 : ftp://mirror.example.invalid/dac",
    "file,date,latitude,longitude,ocean,profiler_type,institution,date_update",
]
ROWS = [
    "aa/1/profiles/R1_001.nc,20190101000000,1.0,2.0,A,845,AA,20190102000000",
    "aa/1/profiles/R1_002.nc,20190111000000,,,A,845,AA,20190112000000  \r",
    "aa/1/profiles/R1_002.nc,20190111000000,,,A,845,AA,20190112000000",
    "bb/2/profiles/D2_001.nc,,3.0,4.0,P,846,BB,",
    "bb/2/profiles/D2_002.nc,20190111000000,3.0,4.0,P,846,BB,2019011200",
    "bb/2/profiles/D2_003.nc,20190111000000,3.0",
    "bb/2/profiles/D2_004.nc,20190111000000,3.0,4.0,P,846,BB,20191312000000,extra",
]


def _lines(spark, files):
    rows = []
    for path, lines in files.items():
        rows += [(path, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "index_path string, line_no int, line string")


@pytest.fixture()
def lines(spark):
    return _lines(
        spark,
        {
            "idx/global.csv": HEADER + ROWS,
            "idx/weekly/profile_index_20240301.csv": [h for h in HEADER if "root number 1" not in h] + ROWS[:1],
            "idx/weekly/profile_index_20240308.csv": HEADER,
        },
    )


def test_scan_keeps_first_row_and_names_fields(lines):
    rows = {(r.index_path, r.line_no): r for r in index.scan(lines).collect()}
    first = rows[("idx/global.csv", 6)]
    assert first.file == "aa/1/profiles/R1_001.nc" and first.date_update == "20190102000000"
    crlf = rows[("idx/global.csv", 7)]
    assert crlf.latitude is None and crlf.date_update == "20190112000000"
    short = rows[("idx/global.csv", 11)]
    assert short.latitude == "3.0" and short.longitude is None and short.date_update is None
    assert len([k for k in rows if k[0] == "idx/global.csv"]) == len(ROWS)


def test_header(lines):
    got = {r.index_path: r for r in index.header(lines).collect()}
    assert got["idx/global.csv"].header_lines == 5
    assert got["idx/global.csv"].root == ROOT
    assert got["idx/global.csv"].updated == "20240301000000"
    assert got["idx/weekly/profile_index_20240301.csv"].root is None
    assert got["idx/weekly/profile_index_20240308.csv"].header_lines == 5


def test_entries_and_rejects(lines):
    entries = {(r.index_path, r.line_no): r for r in index.entries(lines).collect()}
    assert entries[("idx/global.csv", 6)].path == f"{ROOT}/aa/1/profiles/R1_001.nc"
    assert entries[("idx/global.csv", 9)].date_update == ""
    assert entries[("idx/global.csv", 11)].date_update is None
    assert entries[("idx/weekly/profile_index_20240301.csv", 5)].path is None
    reasons = {(r.index_path, r.line_no): r.reason for r in index.rejects(lines).collect()}
    assert reasons == {
        ("idx/global.csv", 9): "bad_stamp",
        ("idx/global.csv", 10): "bad_stamp",
        ("idx/global.csv", 11): "short_row",
        ("idx/weekly/profile_index_20240301.csv", 5): "no_root",
    }


def test_whole_text_splits_back(lines):
    got = {r.index_path: r for r in index.whole_text(lines).collect()}
    text = got["idx/global.csv"].text
    assert text.split("\n") == HEADER + ROWS
    assert got["idx/global.csv"].n_lines == len(HEADER) + len(ROWS)


def test_lines_from_text_round_trip(spark, lines):
    texts = index.whole_text(lines).withColumnRenamed("text", "value")
    back = index.lines_from_text(texts)
    assert sorted(back.collect()) == sorted(lines.collect())


def _duck(tables_dir):
    con = duckdb.connect()
    for name in ("index_lines", "latest_progress", "index_polls"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(tuple(x) if isinstance(x, list) else x for x in r))
    return sorted(out, key=repr)


SQL_CASES = [
    ("index_scan", index_jobs.index_scan, index_sql.INDEX_SCAN_SQL),
    ("count_by_institution", index_jobs.count_by_institution, index_sql.COUNT_BY_INSTITUTION_SQL),
    ("first_file", index_jobs.first_file, index_sql.FIRST_FILE_SQL),
    ("latest_update", index_jobs.latest_update, index_sql.LATEST_UPDATE_SQL),
    ("cursor_load", index_jobs.cursor_load, index_sql.CURSOR_LOAD_SQL),
    ("profiles_by_ocean_month", index_jobs.profiles_by_ocean_month, index_sql.PROFILES_BY_OCEAN_MONTH_SQL),
    ("duplicate_index_lines", index_jobs.duplicate_index_lines, index_sql.DUPLICATE_INDEX_LINES_SQL),
    ("stamp_parts", index_jobs.stamp_parts_job, index_sql.STAMP_PARTS_SQL),
    ("index_header", index_jobs.index_header, index_sql.INDEX_HEADER_SQL),
    ("index_whole_text", index_jobs.index_whole_text, index_sql.INDEX_WHOLE_TEXT_SQL),
    ("index_entries", index_jobs.index_entries, index_sql.INDEX_ENTRIES_SQL),
    ("index_rejects", index_jobs.index_rejects, index_sql.INDEX_REJECTS_SQL),
    ("entries_since", index_jobs.entries_since, index_sql.ENTRIES_SINCE_SQL),
    ("pending_count", index_jobs.pending_count, index_sql.PENDING_COUNT_SQL),
    ("update_stamp_ties", index_jobs.update_stamp_ties, index_sql.UPDATE_STAMP_TIES_SQL),
    ("update_order", index_jobs.update_order, index_sql.UPDATE_ORDER_SQL),
    ("next_batch", index_jobs.next_batch, index_sql.NEXT_BATCH_SQL),
    ("reissued_files", index_jobs.reissued_files, index_sql.REISSUED_FILES_SQL),
    ("stamp_compare", index_jobs.stamp_compare, index_sql.STAMP_COMPARE_SQL),
    ("late_entries", index_jobs.late_entries, index_sql.LATE_ENTRIES_SQL),
    ("index_snapshot_diff", index_jobs.index_snapshot_diff, index_sql.INDEX_SNAPSHOT_DIFF_SQL),
    ("index_preview", index_jobs.index_preview, index_sql.INDEX_PREVIEW_SQL),
    ("approx_distinct_platforms", index_jobs.approx_distinct_platforms, index_sql.APPROX_DISTINCT_PLATFORMS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    tables_dir = os.path.join(data_root, folder)
    got = job(spark, tables_dir)
    expected = _duck(tables_dir).execute(sql).fetchall()
    assert _norm(got.collect()) == _norm(expected)


def test_heavy_floats_match_sql(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    got = {r.platform: r.share for r in index_jobs.approx_heavy_floats(spark, tables_dir).collect()}
    expected = dict(_duck(tables_dir).execute(index_sql.APPROX_HEAVY_FLOATS_SQL).fetchall())
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_index_changes_matches_sql(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    got = [(r.source, r.polled_at.replace(tzinfo=None), r.mtime) for r in stream_jobs.index_changes(spark, tables_dir).collect()]
    con = _duck(tables_dir)
    con.execute("SET TimeZone = 'UTC'")
    expected = [(s, p.replace(tzinfo=None), m) for s, p, m in con.execute(index_sql.INDEX_CHANGES_SQL).fetchall()]
    assert sorted(got) == sorted(expected)
