"""Reading index files and fetching profile files from storage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from driftline.operators import profiles as P
from driftline.sources import fetch, index
from tests import cdf_writer

ROOT = "ftp://ftp.example.invalid/pub/dac"


def _write_index(folder, name, rows, crlf=False):
    end = "\r\n" if crlf else "\n"
    lines = [
        "# Title : Profile directory file",
        f"# FTP root number 1 : {ROOT}",
        "file,date,latitude,longitude,ocean,profiler_type,institution,date_update",
        *rows,
    ]
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as handle:
        handle.write(end.join(lines) + end)


ROWS = [
    "aa/1/profiles/R1_001.nc,20200101000000,1.0,2.0,A,845,AA,20200101000000",
    "aa/1/profiles/R1_002.nc,20200102000000,1.0,2.0,A,845,AA,20200102000000",
    "aa/1/profiles/R1_003.nc,20200103000000,,,A,845,AA,20200103000000",
]


def test_read_index_files_keeps_lines(spark, scratch):
    folder = os.path.join(scratch, "weekly")
    _write_index(folder, "profile_index_20200101.csv", ROWS)
    _write_index(folder, "profile_index_20200108.csv", ROWS[:1], crlf=True)
    lines = index.read_index_files(spark, folder)
    scanned = index.scan(lines).collect()
    assert len(scanned) == 4
    assert all(r.date_update and r.date_update.endswith("000000") for r in scanned)
    header = {os.path.basename(r.index_path): r for r in index.header(lines).collect()}
    assert header["profile_index_20200108.csv"].root == ROOT
    assert header["profile_index_20200101.csv"].header_lines == 3


def test_read_index_csv_matches_line_reader(spark, scratch):
    folder = os.path.join(scratch, "global")
    _write_index(folder, "profile_index_global.csv", ROWS)
    by_csv = index.read_index_csv(spark, folder).drop("index_path").collect()
    by_lines = index.scan(index.read_index_files(spark, folder)).drop("index_path", "line_no").collect()
    assert sorted(map(tuple, by_csv), key=repr) == sorted(map(tuple, by_lines), key=repr)


def test_fetch_local_mirror(spark, scratch):
    mirror = os.path.join(scratch, "mirror")
    os.makedirs(os.path.join(mirror, "aa/1/profiles"))
    good = cdf_writer.profile_file()
    with open(os.path.join(mirror, "aa/1/profiles/R1_001.nc"), "wb") as handle:
        handle.write(good)
    with open(os.path.join(mirror, "aa/1/profiles/R1_002.nc"), "wb") as handle:
        handle.write(b"")
    manifest = spark.createDataFrame(
        [
            (f"{ROOT}/aa/1/profiles/R1_001.nc", "20200101000000"),
            (f"{ROOT}/aa/1/profiles/R1_002.nc", "20200102000000"),
            (f"{ROOT}/aa/1/profiles/R1_009.nc", "20200109000000"),
            (None, "20200110000000"),
        ],
        "path string, date_update string",
    )
    got = {
        r.path: (r.content, r.error)
        for r in fetch.fetch(manifest, root=ROOT, mirror="file://" + mirror, retries=0).collect()
    }
    assert got[f"{ROOT}/aa/1/profiles/R1_001.nc"] == (bytearray(good), None)
    assert got[f"{ROOT}/aa/1/profiles/R1_002.nc"] == (bytearray(b""), None)
    assert got[f"{ROOT}/aa/1/profiles/R1_009.nc"] == (None, "absent")
    assert got[None] == (None, "absent")

    # Fetched bytes feed the same decoder and converter as the file table.
    files = (
        fetch.fetch(manifest.where(F.col("path").isNotNull()), root=ROOT, mirror="file://" + mirror)
        .where(F.col("error").isNull())
        .select(F.col("path").alias("url"), F.col("date_update").alias("version"), "content")
    )
    lines = spark.createDataFrame(
        [("idx/g.csv", 1, f"# FTP root number 1 : {ROOT}")]
        + [("idx/g.csv", i + 2, row) for i, row in enumerate(ROWS[:2])],
        "index_path string, line_no int, line string",
    )
    rows = P.convert(P.attach(index.entries_with_checks(lines), files)).collect()
    assert len(rows) == 1 and rows[0].platformNumber == "2000001"


def test_datasets_from_list(spark, scratch):
    good = os.path.join(scratch, "good.nc")
    with open(good, "wb") as handle:
        handle.write(cdf_writer.profile_file(n_prof=2))
    listing = os.path.join(scratch, "files.txt")
    with open(listing, "w") as handle:
        handle.write(f"{good}\n{os.path.join(scratch, 'missing.nc')}\n\n")
    from driftline.sources import netcdf

    rows = {
        os.path.basename(r.path): r
        for r in netcdf.datasets_from_list(
            spark, listing, [netcdf.VariableRequest("LONGITUDE", netcdf.DOUBLES)], retries=0
        ).collect()
    }
    assert rows["good.nc"].error is None and rows["good.nc"].LONGITUDE == [150.25, 150.25]
    assert rows["good.nc"].dimensions["N_PROF"] == 2 and rows["good.nc"].attributes["Conventions"] == "CF-1.6"
    assert rows["missing.nc"].error == "absent"
