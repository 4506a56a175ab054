"""Cluster flights into corridors: groups that follow a similar path in the same direction.

A ``path`` is an array of Earth-centred (ECEF) positions: the departure, the waypoints and the arrival.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    floor,
    format_string,
    lit,
    sqrt,
    struct,
    transform,
    var_pop,
    xxhash64,
    zip_with,
)

from skyledger.functions.geo import (
    AXES,
    distance_km,
    to_ecef_km,
    vector_norm,
    place_above,
)
from skyledger.models.shapes import PATH_SEGMENTS
from skyledger.operators.graphs import roots
from skyledger.operators.proximity import find_candidate_pairs
from skyledger.operators.sequences import elapsed
from skyledger.scratch import materialise


def route_corridors(shapes: DataFrame, width_km: float = 40.0) -> DataFrame:
    """Return one row per corridor with its traffic statistics and its mean flight path as WKT.

    Flights whose endpoints and quarter points fall in the same grid cells are aggregated into a bundle,
    which reduces a busy route to a few rows before the pairwise comparison. Each bundle is then linked to
    the busiest bundle within ``width_km`` along its whole path, and bundles with the same root form a
    corridor. A low-traffic bundle between two busy ones therefore joins one of them without merging the two.
    """
    path_parts = array("departure"), col("waypoints"), array("arrival")
    paths = shapes.select(
        "icao24",
        elapsed(col("departure"), col("arrival")).alias("seconds"),
        concat(*(transform(points, _to_ecef_struct) for points in path_parts)).alias(
            "path"
        ),
    )
    cell_indices = [
        floor(km / (width_km / 2))
        for km in _coordinates(range(0, PATH_SEGMENTS + 1, PATH_SEGMENTS // 4))
    ]
    flights = materialise(paths.withColumn("bundle", xxhash64(*cell_indices)))
    bundles = flights.groupBy("bundle").agg(count("*").alias("flights"), _mean_path())

    corridors = roots(_link_to_busiest(bundles, width_km)).withColumnRenamed(
        "node", "bundle"
    )
    corridor_flights = flights.join(corridors, "bundle", "left").withColumn(
        "corridor_id", coalesce("root", "bundle")
    )
    return _summarise_corridors(corridor_flights)


def _to_ecef_struct(place: Column) -> Column:
    return struct(*(km.alias(axis) for axis, km in to_ecef_km(place).items()))


def _coordinates(point_indices: range | list[int]) -> list[Column]:
    return [col("path")[index][axis] for index in point_indices for axis in AXES]


def _mean_path() -> Column:
    def mean_point(index: int) -> Column:
        return struct(
            *(avg(km).alias(axis) for axis, km in zip(AXES, _coordinates([index])))
        )

    return array(*map(mean_point, range(PATH_SEGMENTS + 1))).alias("path")


def _link_to_busiest(bundles: DataFrame, width_km: float) -> DataFrame:
    scaled_endpoints = [km / width_km for km in _coordinates([0, PATH_SEGMENTS])]
    distances = zip_with(
        "a.path", "b.path", lambda a, b: vector_norm(a[axis] - b[axis] for axis in AXES)
    )
    similar_pairs = find_candidate_pairs(
        bundles, struct(*bundles.columns), scaled_endpoints
    ).filter(array_max(distances) <= width_km)
    busiest = F.max(struct("b.flights", "b.bundle"))["bundle"]
    edges = similar_pairs.groupBy(col("a.bundle").alias("node")).agg(
        busiest.alias("parent")
    )
    return edges.filter(col("node") != col("parent"))


def _summarise_corridors(corridor_flights: DataFrame) -> DataFrame:
    summary = corridor_flights.groupBy("corridor_id").agg(
        count("*").alias("flights"),
        avg("seconds").alias("avg_seconds"),
        sqrt(sum(map(var_pop, _coordinates([PATH_SEGMENTS // 2])))).alias("spread_km"),
        _mean_path(),
    )
    aircraft_counts = corridor_flights.groupBy("corridor_id").agg(
        count_distinct("icao24").alias("aircraft")
    )
    corridors = summary.withColumn("places", transform("path", place_above)).join(
        aircraft_counts, "corridor_id"
    )
    points = col("places")
    segment_lengths = zip_with(
        F.slice(points, 1, PATH_SEGMENTS),
        F.slice(points, 2, PATH_SEGMENTS),
        distance_km,
    )
    vertices = transform(
        points,
        lambda place: format_string("%.4f %.4f", place["longitude"], place["latitude"]),
    )
    return corridors.select(
        "corridor_id",
        "flights",
        "aircraft",
        "avg_seconds",
        points[0]["latitude"].alias("from_latitude"),
        points[0]["longitude"].alias("from_longitude"),
        points[PATH_SEGMENTS]["latitude"].alias("to_latitude"),
        points[PATH_SEGMENTS]["longitude"].alias("to_longitude"),
        aggregate(
            segment_lengths, lit(0.0), lambda total, length: total + length
        ).alias("length_km"),
        "spread_km",
        format_string("LINESTRING (%s)", array_join(vertices, ", ")).alias(
            "typical_path"
        ),
    )
