"""Float analyses against brute-force versions on small built rows."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pandas as pd

from driftline.operators import floats, levels, models
from driftline.plans import analysis_jobs

COLS = "path string, platformNumber string, cycleNumber int, juld double, latitude double, longitude double"


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _points(n=400, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        # Clusters near a few spots, including the dateline and a pole, so
        # that cell edges are crossed.
        base = [(0.0, 179.9), (89.7, 10.0), (-40.0, -60.0), (10.0, 10.0)][i % 4]
        lat = float(np.clip(base[0] + rng.normal(0, 0.3), -90, 90))
        lon = float((base[1] + rng.normal(0, 0.4) + 180) % 360 - 180)
        rows.append((f"p{i:04d}", f"F{i % 7}", i // 7, float(25000 + rng.uniform(0, 3)), lat, lon))
    rows.append(("p9999", "F0", 999, 99999.0, 99999.0, 99999.0))  # fill values: never paired
    return rows


def test_colocated_matches_all_pairs(spark):
    rows = _points()
    got = floats.colocated(spark.createDataFrame(rows, COLS)).collect()
    got_pairs = {(r.path_a, r.path_b) for r in got}
    expected = set()
    for a, b in itertools.combinations([r for r in rows if r[3] != 99999.0], 2):
        if a[1] == b[1]:
            continue
        if _haversine((a[4], a[5]), (b[4], b[5])) <= 50.0 and abs(a[3] - b[3]) <= 1.0:
            expected.add(tuple(sorted((a[0], b[0]))))
    assert got_pairs == expected and len(got) == len(got_pairs)


def test_drift_speed_matches_pandas(spark):
    rows = [(f"q{i}", "F1", c, 25000.0 + 10 * c, 10.0 + 0.1 * c, 20.0) for i, c in enumerate([1, 2, 3, 255, 256, 600, 601])]
    rows.append(("q-same-day", "F1", 602, 25000.0 + 10 * 601, 10.0, 20.0))  # not later: no pair
    df = spark.createDataFrame(rows, COLS)
    got = {(r.cycle_from, r.cycle_to): r.km for r in floats.drift_speed(df, cycles_per_bucket=256).collect()}
    pdf = pd.DataFrame(rows, columns=["path", "p", "cycle", "juld", "lat", "lon"]).sort_values(["cycle", "juld"])
    expected = {}
    for a, b in zip(pdf.itertuples(), pdf.iloc[1:].itertuples()):
        if b.juld > a.juld:
            expected[(a.cycle, b.cycle)] = _haversine((a.lat, a.lon), (b.lat, b.lon))
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_kmeans_is_a_fixed_point(spark):
    rows = _points(200, seed=5)[:-1]
    df = spark.createDataFrame(rows, COLS)
    out = models.kmeans_positions(df, k=4).toPandas()
    pts = pd.DataFrame(rows, columns=["path", "p", "c", "j", "lat", "lon"]).merge(out, on="path")
    centres = out.drop_duplicates("cluster").set_index("cluster")[["centre_lat", "centre_lon"]]
    for row in pts.itertuples():
        d = (centres.centre_lat - row.lat) ** 2 + (centres.centre_lon - row.lon) ** 2
        assert d.idxmin() == row.cluster or math.isclose(d.min(), d[row.cluster])
    means = pts.groupby("cluster")[["lat", "lon"]].mean()
    assert np.allclose(means.values, centres.loc[means.index].values, atol=1e-6)


def test_kmeans_ends_with_the_means_of_many_scattered_points(spark):
    at = np.random.default_rng(3).uniform((-70, -180), (70, 180), (20_000, 2))
    points = pd.DataFrame({"path": [f"p{i}" for i in range(len(at))], "latitude": at[:, 0], "longitude": at[:, 1]})
    out = models.kmeans_positions(spark.createDataFrame(points)).toPandas().merge(points, on="path")
    assert len(out) == len(points)
    found = out.groupby("cluster")[["centre_lat", "centre_lon", "latitude", "longitude"]].mean()
    centres = found[["centre_lat", "centre_lon"]].to_numpy()
    assert np.allclose(centres, found[["latitude", "longitude"]], atol=1e-6)
    squares = ((out[["latitude", "longitude"]].to_numpy()[:, None] - centres) ** 2).sum(axis=2)
    assert (found.index.to_numpy()[squares.argmin(axis=1)] == out["cluster"]).all()


def test_temperature_interpolation(spark):
    df = spark.createDataFrame(
        [("F", 1, "s", [5.0, 50.0, 50.0, 150.0, 99999.0], [20.0, 15.0, 14.0, 10.0, 99999.0], [35.0] * 5)],
        "platformNumber string, cycleNumber int, dateUpdate string, PRES array<double>, TEMP array<double>, PSAL array<double>",
    )
    got = {r.pres: r.temp for r in levels.temperature_at_pressures(df).collect()}
    assert got[10] == 20.0 + (15.0 - 20.0) * 5 / 45
    assert got[100] == 15.0 + (10.0 - 15.0) * 50 / 100
    assert got[500] is None and got[1000] is None
    summary = levels.summary(df).first()
    assert summary.n_valid == 4 and summary.max_pres == 150.0 and summary.surface_temp == 20.0


def test_salinity_model_beats_the_mean(spark, data_root):
    from driftline.plans import model_jobs, profile_jobs

    tables_dir = os.path.join(data_root, "sf0.01")
    predicted = model_jobs.salinity_model(spark, tables_dir)
    truth = levels.fill_masked_levels(profile_jobs.profiles(spark, tables_dir))
    joined = predicted.join(truth, ["platformNumber", "cycleNumber", "dateUpdate", "level"]).toPandas()
    train_mean = truth.where("cycleNumber % 2 = 0 and psal is not null and temp is not null and pres is not null").agg(
        {"psal": "avg"}
    ).first()[0]
    rmse = math.sqrt(((joined.psal_pred - joined.psal) ** 2).mean())
    base = math.sqrt(((train_mean - joined.psal) ** 2).mean())
    assert rmse <= base / 2


def test_salinity_cells_stop_growing_but_count_every_level(spark):
    from driftline.operators import models

    rows = spark.range(4_000).selectExpr("cast(id % 40 as double) pres", "cast(id % 50 as double) temp", "1D latitude", "2D longitude", "id % 7 + 30D psal", "2 cycleNumber")
    _, once = models.salinity_cells(rows)
    _, thrice = models.salinity_cells(rows.union(rows).union(rows))
    (n, cells, total), (n3, cells3, total3) = (c.selectExpr("sum(n)", "count(*)", "sum(n * psal)").first() for c in (once, thrice))
    assert (n, n3) == (4_000, 12_000)
    assert cells == cells3 <= models.INTERVALS**2
    expected = sum(i % 7 + 30 for i in range(4_000))
    assert math.isclose(total, expected) and math.isclose(total3, 3 * expected)


def test_current_keeps_newest(spark, data_root):
    current = analysis_jobs.current_profiles(spark, os.path.join(data_root, "odd"))
    assert current.count() == current.select("path").distinct().count()


def test_last_positions_match_pandas(spark):
    rows = _points(120, seed=9)
    got = {r.platformNumber: (r.cycleNumber, r.latitude, r.longitude, r.n_positions)
           for r in floats.last_positions(spark.createDataFrame(rows, COLS)).collect()}
    pdf = pd.DataFrame(rows, columns=["path", "p", "cycle", "juld", "lat", "lon"])
    pdf = pdf[pdf.lat != 99999.0]
    expected = {}
    for p, grp in pdf.groupby("p"):
        last = grp.sort_values(["juld", "cycle"]).iloc[-1]
        expected[p] = (int(last.cycle), last.lat, last.lon, len(grp))
    assert got == expected


def test_qc_flag_counts(spark):
    df = spark.createDataFrame(
        [("1124", "1111", None), ("19", "44", "12")], "PRES_QC string, TEMP_QC string, PSAL_QC string"
    )
    got = {(r.variable, r.flag): r.n for r in levels.qc_flag_counts(df).collect()}
    assert got == {
        ("PRES_QC", "1"): 3, ("PRES_QC", "2"): 1, ("PRES_QC", "4"): 1, ("PRES_QC", "9"): 1,
        ("TEMP_QC", "1"): 4, ("TEMP_QC", "4"): 2, ("PSAL_QC", "1"): 1, ("PSAL_QC", "2"): 1,
    }


def test_climatology_groups_by_calendar_month(spark):
    schema = (
        "path string, platformNumber string, juld double, latitude double, longitude double, "
        "PRES array<double>, TEMP array<double>, PSAL array<double>"
    )
    levels_ = [5.0, 200.0]
    rows = [
        # 2020-01-16, 2021-01-07 and 2021-02-01 (days since 1950-01-01).
        ("a", "F1", 25582.5, 1.0, 1.0, levels_, [20.0, 10.0], [35.0, 35.0]),
        ("b", "F2", 25940.0, 2.0, 2.0, levels_, [22.0, 12.0], [35.0, 35.0]),
        ("c", "F3", 25964.5, 2.0, 2.0, levels_, [30.0, 20.0], [35.0, 35.0]),
    ]
    got = {
        (r.month, r.pres): (r.n, r.mean_temp)
        for r in floats.climatology(spark.createDataFrame(rows, schema)).collect()
    }
    t100_a = 20.0 + (10.0 - 20.0) * 95 / 195
    t100_b = 22.0 + (12.0 - 22.0) * 95 / 195
    t100_c = 30.0 + (20.0 - 30.0) * 95 / 195
    assert got[(1, 100)] == (2, (t100_a + t100_b) / 2)
    assert got[(2, 100)] == (1, t100_c)
    assert got[(1, 10)][0] == 2 and (1, 500) not in got
