"""Learned models over profiles: position clusters, salinity, unusual profiles.

Training uses Spark ML (distributed k-means||, random forests) on DataFrames;
small model state (20 centres, per-cell statistics) is all that is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.geo import valid_position
from driftline.operators.joins import join_small, materialize, stored
from driftline.operators.levels import with_temperatures
from driftline.session import ship_package

# How much further than in the last round centres may move before all points are looked at again,
# which also happens once so much less would do. From so many degrees on, most points are near a border.
REACH, LESS, WIDE = 32, 8, 40


def _nearest(centres: Sequence[tuple[float, float]]):
    """Index of the nearest centre (squared Euclidean; ties to the lowest)."""
    candidates = [
        F.struct(
            (F.pow(F.col("latitude") - F.lit(lat), 2) + F.pow(F.col("longitude") - F.lit(lon), 2)).alias("d"),
            F.lit(i).alias("i"),
        )
        for i, (lat, lon) in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))["i"]


def _distances(lat: np.ndarray, lon: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point (row) to every centre."""
    return (lat[:, None] - centres[:, 0]) ** 2 + (lon[:, None] - centres[:, 1]) ** 2


def _sums(cluster: np.ndarray, columns: Sequence[np.ndarray], k: int) -> list[np.ndarray]:
    return [np.bincount(cluster, column, k) for column in columns]


# Points (cluster -1, n 1), and sums of n points that stay in a cluster.
_NEAR = "cluster int, n double, latitude double, longitude double"


def _near_borders(points: DataFrame, centres: np.ndarray, reach: float) -> DataFrame:
    """The points that may change their cluster while no centre moves further
    than ``reach``; the others only as sums, a row per cluster and batch."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lat, lon = (batch.column(c).to_numpy() for c in ("latitude", "longitude"))
            squares = _distances(lat, lon, centres)
            two = np.sqrt(np.sort(squares, axis=1)[:, :2])
            # 1e-9: more than rounding can make of equal distances.
            near = two[:, -1] - two[:, 0] <= 2 * reach + 1e-9
            cluster = squares.argmin(axis=1)[~near]
            n, *sums = _sums(cluster, (np.ones(len(cluster)), lat[~near], lon[~near]), len(centres))
            used = np.flatnonzero(n)
            columns = [
                np.concatenate([np.full(near.sum(), -1), used]).astype(np.int32),
                np.concatenate([np.ones(near.sum()), n[used]]),
                *(np.concatenate([c[near], total[used]]) for c, total in zip((lat, lon), sums)),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "n", "latitude", "longitude"])

    return materialize(points.select("latitude", "longitude").mapInArrow(split, _NEAR))


def _means(near: DataFrame, centres: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, bool]:
    """The mean of each centre's nearest points, and whether any point was
    nearest to another one ``before``. A centre without points stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, n, lat, lon = (c.to_numpy() for c in batch.columns)
            cluster, free = cluster.copy(), cluster < 0
            cluster[free] = _distances(lat[free], lon[free], centres).argmin(axis=1)
            changed = np.zeros(len(cluster))
            changed[free] = cluster[free] != _distances(lat[free], lon[free], before).argmin(axis=1)
            sums = _sums(cluster, (n, lat, lon, changed), len(centres))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centres), dtype=np.int32)), *map(pa.array, sums)], names)

    names = ["cluster", "n", "latitude", "longitude", "changed"]
    added = near.mapInArrow(add_up, f"{_NEAR}, changed double").groupBy("cluster").agg(*(F.sum(c) for c in names[1:]))
    means, moved = centres.copy(), False
    for cluster, n, lat, lon, changed in added.collect():
        moved |= changed > 0
        if n:
            means[cluster] = lat / n, lon / n
    return means, moved


def kmeans_positions(points: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Cluster ``path, latitude, longitude`` into ``k`` groups.

    Spark ML's k-means|| gives the starting centres; exact Lloyd rounds then
    run until no point changes its cluster, so every point's centre is its
    nearest and every centre is the mean of its points.

    The more points there are, the more rounds it takes, and in the last ones
    hardly any point changes. So a round looks only at the points near a border
    between clusters; of the others, which can't change, it knows the sums. When
    the centres have moved too far for that, all points are looked at again."""
    ship_package(points.sparkSession)
    pts = materialize(
        points.where(valid_position(F.col("latitude"), F.col("longitude"))).select("path", "latitude", "longitude")
    )
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, initMode="k-means||").fit(features)
    centres = np.array(model.clusterCenters(), np.float64)

    def furthest(others: np.ndarray) -> float:
        return float(np.sqrt(((centres - others) ** 2).sum(axis=1)).max())

    near = pts.select(F.lit(-1).alias("cluster"), F.lit(1.0).alias("n"), "latitude", "longitude")
    before, centres = centres, _means(near, centres, centres)[0]
    looked_at, reach = before, float("inf")
    while True:
        enough = REACH * furthest(before)
        if furthest(looked_at) > reach or LESS * enough < min(reach, WIDE):
            looked_at, reach = centres, enough
            near = _near_borders(pts, centres, reach)
        means, changed = _means(near, centres, before)
        if not changed:
            break
        before, centres = centres, means
    centres = [(float(lat), float(lon)) for lat, lon in centres]
    assigned = pts.withColumn("cluster", _nearest(centres))
    lat = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("cluster") + 1)
    lon = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("cluster") + 1)
    return assigned.select("path", F.col("cluster").cast("int"), lat.alias("centre_lat"), lon.alias("centre_lon"))


FEATURES = ("pres", "temp", "latitude", "longitude")
# Intervals of each feature, with about as many levels each. Trees split only between them.
INTERVALS = 32


def salinity_cells(levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``levels`` with the ``cell`` of each, and the cells: a row per combination
    of the features' intervals with its vector ``features``, its number ``n`` of
    levels with an even cycle number and the mean ``psal`` of these.

    Trees split between intervals and compare means weighted by levels, so the
    cells tell them as much as all levels do. There are at most ``INTERVALS`` to the
    power of the number of features, however many levels there are."""
    even = F.col("cycleNumber") % 2 == 0
    numbers = [f"_{c}" for c in FEATURES]
    edges = QuantileDiscretizer(numBuckets=INTERVALS, inputCols=list(FEATURES), outputCols=numbers, handleInvalid="keep")
    placed = edges.fit(levels.where(even)).transform(levels)
    cell = sum(F.col(c).cast("long") * (INTERVALS + 1) ** i for i, c in enumerate(numbers))
    placed = placed.withColumn("cell", cell)
    cells = placed.groupBy("cell", *numbers).agg(F.count_if(even).cast("double").alias("n"), F.avg(F.when(even, F.col("psal"))).alias("psal"))
    cells = VectorAssembler(inputCols=numbers, outputCol="features").transform(cells)
    return placed.drop(*numbers), materialize(cells.drop(*numbers))


def salinity_forest(levels: DataFrame, seed: int = 11) -> DataFrame:
    """Learn salinity from pressure, temperature and position on profiles with
    an even cycle number; predict the levels of odd ones.

    All levels count, but the forest learns from and predicts their cells (see
    :func:`salinity_cells`), whose number has a bound."""
    complete = stored(
        levels.where(F.greatest(*[F.col(c).isNull() for c in (*FEATURES, "psal")]) == F.lit(False)), "complete_levels"
    )
    placed, cells = salinity_cells(complete)
    forest = RandomForestRegressor(
        labelCol="psal", featuresCol="features", weightCol="n", numTrees=40, maxDepth=10, maxBins=INTERVALS + 1, seed=seed
    ).fit(cells.where("n > 0"))
    predicted = materialize(forest.transform(cells).select("cell", F.col("prediction").alias("psal_pred")))
    return placed.where(F.col("cycleNumber") % 2 != 0).join(F.broadcast(predicted), "cell").select(
        "platformNumber", "cycleNumber", "dateUpdate", "level", "psal_pred"
    )


SHAPE_PRESSURES = (10, 50, 100, 200, 500, 1000)


def profile_outliers(current_rows: DataFrame, cell_degrees: int = 10, min_neighbours: int = 5) -> DataFrame:
    """Score each profile's temperature shape against the profiles of its cell.

    The shape is the temperature interpolated at standard pressures. The model
    of a cell is the mean and standard deviation at each pressure over its
    profiles; a profile's score is the root mean square of its z-scores over
    the pressures it reaches. Cells with fewer than ``min_neighbours``
    profiles have no model; their profiles stay, without a score."""
    located = current_rows.where(valid_position(F.col("latitude"), F.col("longitude"))).select(
        "path",
        "platformNumber",
        "cycleNumber",
        (F.floor(F.col("latitude") / cell_degrees) * cell_degrees).cast("int").alias("cell_lat"),
        (F.floor(F.col("longitude") / cell_degrees) * cell_degrees).cast("int").alias("cell_lon"),
        "PRES",
        "TEMP",
    )
    base = materialize(with_temperatures(located, SHAPE_PRESSURES, "t").drop("PRES", "TEMP"))
    aggs = [F.count(F.lit(1)).alias("n_neighbours")]
    for p in SHAPE_PRESSURES:
        aggs += [F.avg(f"t{p}").alias(f"m{p}"), F.stddev_pop(f"t{p}").alias(f"s{p}")]
    model = base.groupBy("cell_lat", "cell_lon").agg(*aggs).where(F.col("n_neighbours") >= min_neighbours)
    scored = join_small(base, model, ["cell_lat", "cell_lon"], "left", salt_source=F.col("path"))
    zs = [
        F.when(F.col(f"s{p}") > 0, (F.col(f"t{p}") - F.col(f"m{p}")) / F.col(f"s{p}")) for p in SHAPE_PRESSURES
    ]
    squares = F.array(*[z * z for z in zs])
    present = F.filter(squares, lambda x: x.isNotNull())
    n = F.size(present)
    score = F.when(n > 0, F.sqrt(F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / n))
    return scored.select(
        "path", "platformNumber", "cycleNumber", "cell_lat", "cell_lon", "n_neighbours",
        n.cast("int").alias("n_pressures"), score.alias("score"),
    )
