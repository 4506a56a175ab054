"""Anomaly scoring of flights against the baseline for their route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    percentile_approx,
    size,
    sqrt,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    zip_with,
)

from skyledger.functions.geo import cross_track_km, distance_km
from skyledger.models.shapes import PATH_SEGMENTS
from skyledger.operators.places import decode_cell_id, with_route
from skyledger.operators.sequences import elapsed
from skyledger.scratch import materialise

# Minimum spread per feature, in km, m, m/s and s, so that small deviations are not
# flagged as anomalies in low-variance peer groups.
MIN_SPREAD = {"path": 5.0, "altitude": 300.0, "speed": 8.0, "duration": 120.0}
# With this many other flights on a route, the route and length-band baselines have equal weight.
PRIOR_WEIGHT_FLIGHTS = 5
ANOMALY_SCORE_THRESHOLD = 4.0

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
QUARTILE_ACCURACY = 1000


def score_flights(shapes: DataFrame) -> DataFrame:
    """Return one row per flight with anomaly scores for path, altitude, speed and duration, and their maximum.

    The baseline at each waypoint is the median and interquartile range of the flight's peer group,
    both of which are robust to outliers. Each score is the root mean square of the robust z-scores.
    Route baselines are shrunk towards the baseline for all flights of similar length. ``route_weight`` is 0 for
    a single-flight route and rises smoothly towards 1, so adding a flight never changes a baseline abruptly.
    """
    flights = materialise(_extract_features(shapes))
    with_baselines = flights
    for peer_group, join_keys in {
        "route": ["source", "target"],
        "band": ["length_band"],
    }.items():
        quartiles = (
            _quartiles(feature).alias(f"{peer_group}_{feature}")
            for feature in MIN_SPREAD
        )
        baselines = flights.groupBy(*join_keys).agg(
            count("*").alias(f"{peer_group}_flights"), *quartiles
        )
        with_baselines = with_baselines.join(materialise(baselines), join_keys)
    peer_count_sq = F.pow(col("route_flights") - 1, 2)
    with_baselines = with_baselines.withColumn(
        "route_weight", peer_count_sq / (peer_count_sq + PRIOR_WEIGHT_FLIGHTS**2)
    )

    scores = {f"{feature}_score": _anomaly_score(feature) for feature in MIN_SPREAD}
    top_anomaly = greatest(
        *(
            struct(col(f"{feature}_score").alias("score"), lit(feature).alias("aspect"))
            for feature in MIN_SPREAD
        )
    )
    return with_baselines.withColumns(scores).select(
        "icao24",
        "departure_time",
        "arrival_time",
        *decode_cell_id("source", "from_"),
        *decode_cell_id("target", "to_"),
        "route_flights",
        "route_weight",
        *scores,
        top_anomaly["score"].alias("score"),
        top_anomaly["aspect"].alias("worst_aspect"),
        (top_anomaly["score"] >= ANOMALY_SCORE_THRESHOLD).alias("unusual"),
    )


def _extract_features(shapes: DataFrame) -> DataFrame:
    """Return each flight with one array per feature. ``path`` is the cross-track distance from the direct route."""
    departure = col("departure")
    arrival = col("arrival")
    return with_route(shapes).select(
        "icao24",
        timestamp_seconds(departure["event_time"]).alias("departure_time"),
        timestamp_seconds(arrival["event_time"]).alias("arrival_time"),
        "source",
        "target",
        floor(4 * log2(1 + distance_km(departure, arrival))).alias("length_band"),
        transform(
            "waypoints", lambda waypoint: cross_track_km(departure, arrival, waypoint)
        ).alias("path"),
        "waypoints.altitude",
        "waypoints.speed",
        array(elapsed(departure, arrival).cast("double")).alias("duration"),
    )


def _quartiles(feature: str) -> Column:
    values = (
        col(feature)[i]
        for i in range(1 if feature == "duration" else PATH_SEGMENTS - 1)
    )
    quartiles = (
        percentile_approx(value, [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
        for value in values
    )
    return array(*quartiles)


def _anomaly_score(feature: str) -> Column:
    """Return the root mean square of a feature's robust z-scores, or null if the flight has no values for it."""

    def squared_z_score(value: Column, quartiles: Column) -> Column:
        spread = greatest(
            (quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(MIN_SPREAD[feature])
        )
        return F.pow((value - quartiles[1]) / spread, 2)

    def blend_quartiles(route: Column, band: Column) -> Column:
        return zip_with(
            route,
            band,
            lambda route_q, band_q: band_q + col("route_weight") * (route_q - band_q),
        )

    baseline = zip_with(f"route_{feature}", f"band_{feature}", blend_quartiles)
    squares = array_compact(zip_with(feature, baseline, squared_z_score))
    return sqrt(
        try_divide(aggregate(squares, lit(0.0), lambda acc, x: acc + x), size(squares))
    )
