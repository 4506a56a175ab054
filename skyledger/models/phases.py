"""Unsupervised clustering of flight phases such as climb, cruise and descent."""

import math
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
)

from skyledger.concurrency import run_concurrently
from skyledger.functions.numbers import is_finite
from skyledger.operators.cleaning import select_track_points
from skyledger.scratch import materialise

FEATURE_COLUMNS = ("baro_altitude", "velocity", "vertical_rate")
PHASE_FIELDS = (*FEATURE_COLUMNS, "on_ground")

CELLS_PER_STDDEV = 8
SEEDS = (1, 2, 3)


def cluster_flight_phases(
    observations: DataFrame,
    num_phases: int = 5,
    cells_per_stddev: int = CELLS_PER_STDDEV,
) -> DataFrame:
    """Assign each airborne point a ``phase`` using k-means on standardised altitude, speed and vertical rate.

    Phases are numbered from 0 by ascending mean altitude. Points are pre-aggregated into fine grid cells,
    and k-means runs on the weighted cells, whose count barely grows with data volume. A higher ``cells_per_stddev``
    better approximates k-means on the raw points. The lowest-cost model across several seeds is used.
    """
    has_altitude, has_speed, has_rate = map(is_finite, FEATURE_COLUMNS)
    valid_points = select_track_points(observations, *PHASE_FIELDS).filter(
        ~col("on_ground") & has_altitude & has_speed & has_rate
    )
    airborne = materialise(valid_points.drop("on_ground"))
    scaled = _standardise_features(airborne)
    grid = airborne.groupBy(*(floor(value * cells_per_stddev) for value in scaled))
    centroid = [avg(value).alias(name) for name, value in zip(FEATURE_COLUMNS, scaled)]
    cells = materialise(
        grid.agg(count("*").alias("weight"), *centroid).select(
            "weight", *FEATURE_COLUMNS
        )
    )

    cluster = _nearest_centroid(scaled, _fit_centroids(cells, num_phases))
    mean_altitudes = (
        airborne.groupBy(cluster.alias("cluster"))
        .agg(avg("baro_altitude").alias("height"))
        .collect()
    )
    cluster_order = [
        row.cluster
        for row in sorted(mean_altitudes, key=lambda row: (row.height, row.cluster))
    ]
    return airborne.withColumn(
        "phase", (array_position(lit(cluster_order or [0]), cluster) - 1).cast("int")
    )


def _standardise_features(df: DataFrame) -> list[Column]:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    return [
        (col(name) - mean) / stddev if stddev and math.isfinite(stddev) else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments)
    ]


def _fit_centroids(cells: DataFrame, k: int) -> list[np.ndarray]:
    """Fit weighted k-means to the grid cells and return the centroids.

    Spark's k-means fails unless it starts from ``k`` distinct centroids, so allow an initialisation step to find each.
    """
    sample = cells.select(*FEATURE_COLUMNS).take(k + 1)
    if len(sample) <= k:
        return [np.array(cell) for cell in sorted(sample)] or [
            np.zeros(len(FEATURE_COLUMNS))
        ]
    training_df = cells.select(
        "weight", array_to_vector(array(*FEATURE_COLUMNS)).alias("features")
    )
    k_means = partial(
        KMeans, k=k, weightCol="weight", initSteps=k - 1, maxIter=50, tol=1e-3
    )
    models = run_concurrently(
        cells.sparkSession,
        [partial(k_means(seed=seed).fit, training_df) for seed in SEEDS],
    )
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _nearest_centroid(features: list[Column], centroids: list[np.ndarray]) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        offsets = [
            feature - float(coordinate)
            for feature, coordinate in zip(features, centroid)
        ]
        return sum(offset * offset for offset in offsets)

    distances = array(*map(squared_distance, centroids))
    return array_position(distances, array_min(distances))
