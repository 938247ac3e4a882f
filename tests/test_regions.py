"""Regional analyses, map tiles and cycle gaps against plain Python, on made-up profiles."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import fmean, median

import pytest

from driftline.operators import floats, regions, tiles
from driftline.operators.profiles import profile_schema

FILL = 99999.0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    made = []
    for i in range(400):
        pres = sorted(rng.sample(range(0, 2000, 5), rng.randint(1, 12)))
        pres = [float(p) for p in pres] + ([float(pres[-1]), FILL, 3000.0] if i % 7 == 0 else [])
        temp = [20 - p / 150 + rng.uniform(-1, 1) for p in pres]
        psal = [35 + rng.uniform(-0.1, 0.1) for _ in pres]
        if i % 5 == 0:
            temp[-1] = rng.choice([FILL, math.nan, math.inf])
        lat, lon = rng.choice([(-45.5, 12.0), (3.0, 179.9), (-90.0, 180.0), (90.0, -180.0), (FILL, 10.0), (-0.5, -0.5)])
        juld = rng.choice([999999.0, rng.uniform(20000, 27000), rng.uniform(20000, 27000), 25000.0])
        float_no = rng.choice(["1", "2", "3", "4", " 1"])
        made.append((juld, rng.choice([1, 2, 5, 900, 99999]), "s", pres, temp, psal, lon, lat, 1, "t", "p", float_no, "2024", f"file{i}"))
    return made


@pytest.fixture(scope="module")
def current(spark, rows):
    return spark.createDataFrame(rows, profile_schema().add("path", "string")).repartition(6).cache()


def _usable(rows):
    """Position, time and levels of the profiles that regional analyses take."""
    for juld, _, _, pres, temp, psal, lon, lat, *_, float_no, _, _ in rows:
        if abs(lat) <= 90 and abs(lon) <= 180 and juld != 999999.0:
            curve = {}
            for p, t in zip(pres, temp):
                if p != FILL and t != FILL and math.isfinite(t):
                    curve.setdefault(p, t)
            day = dt.datetime(1950, 1, 1) + dt.timedelta(days=juld)
            yield (math.floor(lat / 10) * 10, math.floor(lon / 10) * 10), day.month, juld, sorted(curve.items()), float_no, pres, psal


def _at(curve, p):
    """The value of a line through points at ``p``, constant above the first one."""
    if p <= curve[0][0]:
        return curve[0][1]
    for (p1, t1), (p2, t2) in zip(curve, curve[1:]):
        if p1 <= p <= p2:
            return t1 + (t2 - t1) * (p - p1) / (p2 - p1)
    return None


def _slope(points):
    if len({x for x, _ in points}) < 2:
        return None
    mx, my = fmean(x for x, _ in points), fmean(y for _, y in points)
    return sum((x - mx) * (y - my) for x, y in points) / sum((x - mx) ** 2 for x, _ in points)


def _close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-7))


def test_trends_of_the_upper_layer(current, rows):
    layers, months = defaultdict(list), defaultdict(list)
    for cell, month, juld, curve, *_ in _usable(rows):
        if curve and curve[-1][0] >= 700:
            edges = sorted({0.0, 700.0, *(p for p, _ in curve if 0 < p < 700)})
            mean = sum((_at(curve, a) + _at(curve, b)) / 2 * (b - a) for a, b in zip(edges, edges[1:])) / 700
            layers[cell].append((juld, month, mean))
            months[cell, month].append(mean)
    found = {(r.cell_lat, r.cell_lon): r for r in regions.layer_trends(current).collect()}
    assert found.keys() == layers.keys() and len(found) >= 5
    for cell, r in found.items():
        anomalies = [(juld / 365.25, mean - fmean(months[cell, month])) for juld, month, mean in layers[cell]]
        assert r.n == len(anomalies)
        assert _close(r.mean_temp, fmean(m for *_, m in layers[cell])) and _close(r.trend, _slope(anomalies))


def test_salinity_against_other_floats(current, rows):
    deep = defaultdict(list)
    for cell, _, juld, _, float_no, pres, psal in _usable(rows):
        curve = {}
        for p, s in zip(pres, psal):
            if p != FILL:
                curve.setdefault(p, s)
        curve = sorted(curve.items())
        if curve[0][0] <= 1000 <= curve[-1][0]:
            deep[cell].append((float_no, juld, _at(curve, 1000.0)))
    offsets = defaultdict(list)
    for profiles in deep.values():
        for float_no, juld, value in profiles:
            if others := [v for f, _, v in profiles if f != float_no]:
                offsets[float_no].append((juld / 365.25, value - fmean(others)))
    found = regions.salinity_drift(current).collect()
    assert {r.platformNumber for r in found} == {"1", "2", "3", "4", " 1"} and len(found) == 5
    for r in found:
        own = offsets[r.platformNumber]
        assert r.n == len(own) > 0
        assert _close(r.mean_offset, fmean(o for _, o in own)) and _close(r.drift, _slope(own))


def test_a_float_alone_in_its_cells_has_no_offset(spark, rows):
    alone = spark.createDataFrame([r for r in rows if r[11] == "1"], profile_schema().add("path", "string"))
    assert [tuple(r) for r in regions.salinity_drift(alone).collect()] == [("1", 0, None, None)]


def test_mixed_layer_by_small_steps(current, rows):
    depths = defaultdict(list)
    for cell, month, _, curve, *_ in _usable(rows):
        depth = None
        if curve and curve[-1][0] >= 10:
            top = max(10.0, curve[0][0])
            surface = _at(curve, top)
            points = [(top, surface)] + [x for x in curve if x[0] > top]
            for (p1, t1), (p2, t2) in zip(points, points[1:]):
                if abs(t2 - surface) >= 0.2:
                    wanted = surface + math.copysign(0.2, t2 - surface)
                    depth = p1 + (p2 - p1) * (wanted - t1) / (t2 - t1)
                    break
        depths[(*cell, month)].append(depth)
    found = {(r.cell_lat, r.cell_lon, r.month): r for r in regions.mixed_layer_seasons(current).collect()}
    assert found.keys() == depths.keys()
    for key, r in found.items():
        known = [d for d in depths[key] if d is not None]
        assert (r.profiles, r.n) == (len(depths[key]), len(known))
        assert _close(r.median_depth, median(known) if known else None)


def test_tiles_at_every_zoom(current, rows):
    want = defaultdict(list)
    for juld, _, _, pres, temp, psal, lon, lat, *_, float_no, _, _ in rows:
        if abs(lat) > 90:
            continue
        valid = [(p, i, t) for i, (p, t) in enumerate(zip(pres, temp)) if FILL not in (p, t)]
        surface = min(valid)[2] if valid else None
        for z in range(9):
            f = math.radians(lat)
            y = 0 if lat > 89 else 2**z - 1 if lat < -89 else math.floor(2**z * (1 - math.log(math.tan(f) + 1 / math.cos(f)) / math.pi) / 2)
            x = min(math.floor(2**z * (lon + 180) / 360), 2**z - 1)
            want[z, x, y].append((float_no, juld if juld != 999999.0 else None, surface))
    found = tiles.map_tiles(current).collect()
    assert {(r.zoom, r.x, r.y) for r in found} == want.keys() and len(found) == len(want)
    for r in found:
        own = want[r.zoom, r.x, r.y]
        warm = [s for *_, s in own if s is not None and math.isfinite(s)]
        assert (r.n, r.floats) == (len(own), len({f for f, *_ in own}))
        assert _close(r.surface_temp, fmean(warm) if warm else None)
        last = max((j for _, j, _ in own if j is not None), default=None)
        seconds = None if last is None else (last - 7305) * 86400
        assert (r.last_observed is None) == (last is None)
        assert last is None or abs(r.last_observed.timestamp() - seconds) < 1


def test_gaps_of_millions_of_cycles(spark):
    cycles = {"a": [1, 2, 3], "b": [5, 1, 1, 9, 99999], "c": [-3, 2_000_000_000], "d": [7], " b": [1, 5]}
    table = spark.createDataFrame([(f, c) for f, own in cycles.items() for c in own], "platformNumber string, cycleNumber int")
    found = {r.platformNumber: (r.first_cycle, r.last_cycle, r.n_missing, [tuple(g) for g in r.gaps]) for r in floats.cycle_gaps(table).collect()}
    assert found == {
        "b": (1, 9, 6, [(2, 4), (6, 8)]),
        " b": (1, 5, 3, [(2, 4)]),
        "c": (-3, 2_000_000_000, 2_000_000_002, [(-2, 1_999_999_999)]),
    }
