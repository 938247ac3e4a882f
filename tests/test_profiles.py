"""Decoding and profile conversion, checked against the reader file by file."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftline.operators import profiles as P
from driftline.plans import profile_jobs
from driftline.sources import cdf, index, netcdf
from tests import cdf_writer

ROOT = "ftp://ftp.example.invalid/dac"
HEADER = [f"# FTP root number 1 : {ROOT}", "file,date,latitude,longitude,ocean,profiler_type,institution,date_update"]

# (file name, stamp, content): one case per reason, plus good files.
FILES = [
    ("aa/1/profiles/R1_001.nc", "20200101000000", cdf_writer.profile_file(pad=b" ")),
    ("aa/1/profiles/R1_002.nc", "20200102000000", cdf_writer.profile_file(pad=b"\x00", n_prof=2, version=2)),
    ("aa/1/profiles/D1_003.nc", "20200103000000", cdf_writer.profile_file(drop=("PSAL",))),
    ("aa/1/profiles/R1_004.nc", "20200104000000", cdf_writer.profile_file(temp_type="double")),
    ("aa/1/profiles/R1_005.nc", "20200105000000", cdf_writer.profile_file(n_prof=0)),
    ("aa/1/profiles/R1_006.nc", "20200106000000", cdf_writer.profile_file()[:40]),
    ("aa/1/profiles/R1_007.nc", "20200107000000", b""),
]
ABSENT = ("aa/1/profiles/R1_008.nc", "20200108000000")
EXPECTED_REASON = {
    "R1_001.nc": None,
    "R1_002.nc": None,
    "D1_003.nc": "missing_variable",
    "R1_004.nc": "wrong_type",
    "R1_005.nc": "no_profiles",
    "R1_006.nc": "unreadable",
    "R1_007.nc": "unreadable",
    "R1_008.nc": "absent",
}


@pytest.fixture()
def archive(spark):
    rows = [f"{name},20200101000000,1,2,A,845,AA,{stamp}" for name, stamp, _ in FILES]
    rows.append(f"{ABSENT[0]},20200101000000,1,2,A,845,AA,{ABSENT[1]}")
    rows.append(rows[0])  # a repeated line gives a repeated row
    lines = spark.createDataFrame(
        [("idx/global.csv", i + 1, line) for i, line in enumerate(HEADER + rows)],
        "index_path string, line_no int, line string",
    )
    files = [(f"{ROOT}/{name}", stamp, content) for name, stamp, content in FILES]
    files.append(files[0])  # a stored copy counts once
    nc = spark.createDataFrame(files, "url string, version string, content binary")
    return lines, nc


def test_reasons_and_law(archive):
    lines, nc = archive
    attached = P.attach(index.entries_with_checks(lines), nc)
    got = {r.path.rsplit("/", 1)[-1]: r.reason for r in attached.select("path", "reason").collect()}
    assert got == EXPECTED_REASON
    n_entries = index.entries(lines).count()
    assert P.convert(attached).count() + P.rejects(attached).count() == n_entries
    assert P.convert(attached).count() == 3


def test_profile_row_values(archive):
    lines, nc = archive
    rows = P.convert(P.attach(index.entries_with_checks(lines), nc)).collect()
    assert [f.name for f in P.profile_schema().fields] == list(rows[0].asDict())
    by_stamp = {r.dateUpdate: r for r in rows}
    blank = by_stamp["20200101000000"]
    nul = by_stamp["20200102000000"]
    assert blank.projectName == nul.projectName == "Test Project"
    assert blank.platformNumber == "2000001" and blank.cycleNumber == 1
    assert blank.PRES == [float(np.float32(v)) for v in (5.0, 10.0, 15.0)]
    assert blank.latitude == -18.032 and blank.juld == 25000.5


def test_all_profiles_and_first_only(archive):
    lines, nc = archive
    attached = P.attach(index.entries_with_checks(lines), nc, all_profiles=True)
    rows = P.all_profiles(attached).where(F.col("dateUpdate") == "20200102000000").orderBy("profile").collect()
    assert [r.profile for r in rows] == [0, 1]
    assert rows[1].cycleNumber == 2 and rows[1].TEMP[0] == 19.0


def test_decode_matches_reader(spark, data_root):
    """Every decoded value equals what the reader gives for the same bytes."""
    nc = spark.read.parquet(os.path.join(data_root, "odd", "nc_files.parquet"))
    requests = [
        netcdf.VariableRequest("LATITUDE", netcdf.DOUBLES),
        netcdf.VariableRequest("TEMP", netcdf.DOUBLE_GRID),
        netcdf.VariableRequest("PLATFORM_NUMBER", netcdf.TEXTS),
    ]
    decoded = netcdf.decode(netcdf.file_versions(nc), requests).collect()
    raw = {(r.url, r.version): r.content for r in nc.collect()}
    checked = 0
    for row in decoded:
        content = raw[(row.url, row.version)]
        try:
            header = cdf.parse_header(content)
        except cdf.NotClassicNetCDF:
            assert row.error == "unreadable" and row.TEMP is None
            continue
        assert row.error is None
        for name in ("LATITUDE", "TEMP", "PLATFORM_NUMBER"):
            if name not in header.variables:
                assert getattr(row, name) is None
                continue
            values = cdf.read_variable(content, header, name)
            expected = values.tolist() if name == "PLATFORM_NUMBER" else values.astype(np.float64).tolist()
            assert getattr(row, name) == expected
        checked += 1
    assert checked > 0


def test_trim_and_widen_jobs(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    values = profile_jobs.trim_chars_job(spark, tables_dir).collect()
    assert values and all(v.value == v.value.strip(" \x00\t") for v in values)
    widened = profile_jobs.widen_levels(spark, tables_dir).limit(50).collect()
    assert all(float(np.float32(w.value)) == w.value for w in widened)


def test_narrow_fields_reject_like_the_full_row(archive):
    lines, nc = archive
    required = [P.Var(n, s, 1 if n in ("PRES", "TEMP", "PSAL") else 0) for n, s in P.REQUIRED_VARIABLES]
    narrow = tuple(f for f in P.PROFILE_FIELDS if f.name in ("platformNumber", "latitude", "dateUpdate"))
    attached = P.attach(index.entries_with_checks(lines), nc, narrow, required_variables=required)
    got = {r.path.rsplit("/", 1)[-1]: r.reason for r in attached.select("path", "reason").collect()}
    assert got == EXPECTED_REASON
    assert "TEMP" not in attached.columns
    rows = P.convert(attached, narrow).collect()
    assert sorted(r.dateUpdate for r in rows) == ["20200101000000", "20200101000000", "20200102000000"]


def test_fill_values_stay_values(spark):
    from driftline.operators import levels

    content = cdf_writer.profile_file(n_levels=3, temp_fill_at=1)
    lines = spark.createDataFrame(
        [("idx/g.csv", 1, HEADER[0]), ("idx/g.csv", 2, "aa/1/profiles/R1_001.nc,20200101000000,1,2,A,845,AA,20200101000000")],
        "index_path string, line_no int, line string",
    )
    nc = spark.createDataFrame([(f"{ROOT}/aa/1/profiles/R1_001.nc", "20200101000000", content)], "url string, version string, content binary")
    row = P.convert(P.attach(index.entries_with_checks(lines), nc)).first()
    assert row.TEMP[1] == 99999.0
    masked = levels.fill_masked_levels(P.convert(P.attach(index.entries_with_checks(lines), nc))).orderBy("level").collect()
    assert [r.temp is None for r in masked] == [False, True, False]
