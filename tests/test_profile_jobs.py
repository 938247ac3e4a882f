"""Jobs over a folder of tables, checked against the files that the test builds."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest

from driftline.plans import profile_jobs
from tests import cdf_writer

ROOT = "ftp://ftp.example.invalid/dac"
STAMP = "20200101000000"
# File name and content; the last one is listed but not stored.
FILES = {
    "R1_001.nc": cdf_writer.profile_file(n_levels=3, temp_fill_at=1),
    "D1_002.nc": cdf_writer.profile_file(n_prof=2, n_levels=2, platform="2000002"),
    "D1_003.nc": cdf_writer.profile_file(drop=("PSAL",), platform="2000003"),
    "R1_004.nc": cdf_writer.profile_file(drop=("TEMP", "LONGITUDE")),
    "R1_005.nc": cdf_writer.profile_file()[:40],
    "R1_006.nc": None,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    header = [f"# FTP root number 1 : {ROOT}", "file,date,latitude,longitude,ocean,profiler_type,institution,date_update"]
    rows = [f"{name},20200101000000,1,2,A,845,AA,{STAMP}" for name in FILES]
    lines = [("idx/global.csv", n, line) for n, line in enumerate(header + rows, 1)]
    stored = [(f"{ROOT}/{name}", STAMP, content) for name, content in FILES.items() if content is not None]
    stored.append(stored[0])  # a stored copy counts once
    stored.append((f"{ROOT}/R1_001.nc", "20190101000000", b"not listed"))
    tables = {
        "index_lines": spark.createDataFrame(lines, "index_path string, line_no int, line string"),
        "nc_files": spark.createDataFrame(stored, "url string, version string, content binary"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _by_file(rows, column="url"):
    """Rows by file name; fails if a listed version of a file has several."""
    rows = [r for r in rows if STAMP in tuple(r)]
    found = {r[column].rsplit("/", 1)[-1]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_fetched_bytes(spark, tables):
    found = _by_file(profile_jobs.fetch_files(spark, tables).collect(), "path")
    assert {name: r.content and bytes(r.content) for name, r in found.items()} == FILES
    assert {name for name, r in found.items() if r.error == "absent"} == {"R1_006.nc"}


def test_entries_with_usable_files(spark, tables):
    readable = _by_file(profile_jobs.drop_unreadable(spark, tables).collect(), "path")
    assert set(readable) == {"R1_001.nc", "D1_002.nc", "D1_003.nc", "R1_004.nc"}
    complete = _by_file(profile_jobs.drop_incomplete(spark, tables).collect(), "path")
    assert set(complete) == {"R1_001.nc", "D1_002.nc"}


def test_catalog(spark, tables):
    rows = [r for r in profile_jobs.netcdf_catalog(spark, tables).collect() if r.url.endswith("D1_002.nc")]
    found = {r.variable: (r.type, list(r.dims), list(r.shape)) for r in rows}
    assert len(rows) == len(found) == 14
    assert found["TEMP"] == ("float", ["N_PROF", "N_LEVELS"], [2, 2])
    assert found["JULD"] == ("double", ["N_PROF"], [2])
    assert found["DATE_UPDATE"] == ("char", ["DATE_TIME"], [14])


def test_first_profile(spark, tables):
    found = _by_file(profile_jobs.first_profile(spark, tables).collect())
    assert {name: (r.n_prof, r.latitude, r.temp) for name, r in found.items()} == {
        "R1_001.nc": (1, -18.032, [20.0, 99999.0, 19.0]),
        "D1_002.nc": (2, -18.032, [20.0, 19.5]),
        "D1_003.nc": (1, -18.032, [20.0, 19.5, 19.0]),
        "R1_004.nc": (1, -18.032, None),
    }


def test_variable_as_json(spark, tables):
    found = _by_file(profile_jobs.variable_json(spark, tables).collect())
    assert {name: json.loads(r.json) for name, r in found.items()} == {
        "R1_001.nc": [150.25],
        "D1_002.nc": [150.25, 150.25],
        "D1_003.nc": [150.25],
    }


def test_kelvin_conversion(spark, tables):
    found = {r.platformNumber: r for r in profile_jobs.custom_conversion(spark, tables).collect()}
    # Files need all variables of a profile, unless the fields say otherwise.
    assert set(found) == {"2000001", "2000002"}
    assert found["2000001"].TEMP_K == [pytest.approx(293.15), None, pytest.approx(292.15)]
    assert found["2000002"].TEMP_K == pytest.approx([293.15, 292.65])


def test_field_without_value_drops_the_row(spark, tables):
    rows = profile_jobs.custom_extractor(spark, tables).collect()
    assert [(r.platformNumber, r.mode) for r in rows] == [("2000002", "D")]


def test_only_variables_of_the_fields_must_exist(spark, tables):
    rows = profile_jobs.convert_fields(spark, tables).collect()
    # The file without salinity stays, as no field reads it.
    assert {"2000001", "2000002", "2000003"} <= {v for r in rows for v in r}
    assert len(rows) == 4 and np.allclose([r.surface_pres for r in rows], 5.0)
