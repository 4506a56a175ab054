"""Flight trajectories resampled to a fixed number of waypoints for comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from skyledger.functions.geo import distance_km, current_position, interpolate_position
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.flights import FLIGHT_FIELDS, points_with_ground_status, trips
from skyledger.operators.keyed import keep_first_per_key
from skyledger.operators.sequences import (
    MAX_GAP_SECONDS,
    elapsed,
    slice_window,
    with_overlapping_slices,
    with_span,
)
from skyledger.operators.tracks import MAX_SPEED
from skyledger.scratch import materialise

SHAPE_FIELDS = (*FLIGHT_FIELDS, "baro_altitude", "velocity")
PATH_SEGMENTS = 8


def flight_shapes(observations: DataFrame) -> DataFrame:
    """Return one row per trip with ``icao24``, ``departure``, ``arrival`` and ``waypoints`` at segment boundaries.

    Each waypoint holds the position, ``altitude`` and ``speed`` where the flight first completed another eighth
    of its progress. Progress is based on distance from both endpoints, so unlike elapsed time it is unaffected by
    holding or headwinds. Point pairs implying an impossible speed are used only if no other pair crosses the boundary.
    """
    previous = col("previous")
    point = col("point")
    prev_segment = floor(previous["progress"])
    segment = floor(point["progress"])
    pairs = _pair_consecutive_points(observations).filter(segment > prev_segment)
    crossings = pairs.withColumn(
        "stage", explode(sequence(prev_segment + 1, segment))
    ).filter(col("stage") < PATH_SEGMENTS)
    fraction = (col("stage") - previous["progress"]) / (
        point["progress"] - previous["progress"]
    )

    def interpolate(name: str) -> Column:
        return coalesce(
            previous[name] + (point[name] - previous[name]) * fraction,
            previous[name],
            point[name],
        )

    position = interpolate_position(previous, point, fraction)
    candidates = crossings.select(
        "span.start",
        "icao24",
        "span.departure",
        "span.arrival",
        "stage",
        "event_time",
        (
            distance_km(previous, point) * 1000 > MAX_SPEED * elapsed(previous, point)
        ).alias("is_glitch"),
        position.withField("altitude", interpolate("altitude"))
        .withField("speed", interpolate("speed"))
        .alias("waypoint"),
    )
    waypoints = keep_first_per_key(
        candidates, ["start", "icao24", "stage"], [col("is_glitch"), col("event_time")]
    )
    sorted_waypoints = sort_array(collect_list(struct("stage", "waypoint")))
    flights = waypoints.groupBy("start", "icao24", "departure", "arrival").agg(
        sorted_waypoints["waypoint"].alias("waypoints")
    )
    return flights.drop("start")


def _pair_consecutive_points(observations: DataFrame) -> DataFrame:
    """Return each trip ``point`` after departure with its ``previous`` point and the trip as ``span``.

    ``progress`` runs from 0 to ``PATH_SEGMENTS``, even for a flight that returns to its origin.
    """
    track = materialise(points_with_ground_status(observations, *SHAPE_FIELDS))
    spans = trips(track).withColumns(
        {"start": col("departure.event_time") + 1, "end": col("arrival.event_time")}
    )
    with_distances = with_span(
        with_overlapping_slices(track, MAX_GAP_SECONDS), spans
    ).withColumns(
        {
            "behind": distance_km(col("span.departure"), current_position()),
            "ahead": distance_km(current_position(), col("span.arrival")),
        }
    )
    fraction = coalesce(try_divide("behind", col("behind") + col("ahead")), lit(0.0))
    progress = (
        when(col("event_time") == col("span.end"), 1.0).otherwise(fraction)
        * PATH_SEGMENTS
    )
    readings = finite_or_null("baro_altitude").alias("altitude"), finite_or_null(
        "velocity"
    ).alias("speed")
    point = struct(
        "event_time", "latitude", "longitude", *readings, progress.alias("progress")
    )
    pairs = with_distances.withColumn("point", point).withColumn(
        "previous", lag("point").over(slice_window())
    )
    # The departure lies just outside its span and may also be the previous trip's arrival.
    prev_progress = when(
        col("previous.event_time") >= col("span.start"), col("previous.progress")
    )
    previous = col("previous").withField("progress", prev_progress.otherwise(0.0))
    return pairs.filter(~col("is_lent") & isnotnull("span")).withColumn(
        "previous", previous
    )
