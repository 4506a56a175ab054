"""Flight detection from observations, based on the ground flag and the time gaps between points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from skyledger.functions.epoch import utc_date
from skyledger.functions.geo import distance_km
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.cleaning import select_track_points
from skyledger.operators.sequences import (
    MAX_GAP_SECONDS,
    RunAggregate,
    elapsed,
    aggregate_runs,
    unbroken,
    with_previous,
)

FLIGHT_FIELDS = ("latitude", "longitude", "on_ground")
LEG_FIELDS = (*FLIGHT_FIELDS, "callsign", "baro_altitude")


def points_with_ground_status(observations: DataFrame, *fields: str) -> DataFrame:
    """Return the track points with a non-null ground flag. ``fields`` must include ``on_ground``."""
    return select_track_points(observations, *fields).filter(isnotnull("on_ground"))


def in_flight(earlier: Column, later: Column) -> Column:
    """Return whether two consecutive points are both airborne, with no long time gap between them."""
    return ~earlier["on_ground"] & ~later["on_ground"] & unbroken(earlier, later)


def flight_legs(observations: DataFrame) -> DataFrame:
    """Return one row per continuous airborne run, with its endpoints, first callsign, maximum altitude and distance."""

    def is_same_run(earlier: Column, later: Column) -> Column:
        return (earlier["on_ground"] == later["on_ground"]) & unbroken(earlier, later)

    timed_callsign = when(col("callsign") != "", struct("event_time", "callsign"))
    runs = aggregate_runs(
        points_with_ground_status(observations, *LEG_FIELDS),
        is_same_run,
        totals={
            "first_named": RunAggregate(F.min, timed_callsign),
            "max_baro_altitude": RunAggregate(F.max, finite_or_null("baro_altitude")),
        },
        step_sums={"distance_km": distance_km},
    )
    return runs.filter(~col("first.on_ground")).select(
        "icao24",
        timestamp_seconds("first.event_time").alias("start_time"),
        timestamp_seconds("last.event_time").alias("end_time"),
        col("first.latitude").alias("start_latitude"),
        col("first.longitude").alias("start_longitude"),
        col("last.latitude").alias("end_latitude"),
        col("last.longitude").alias("end_longitude"),
        "points",
        "first_named.callsign",
        "max_baro_altitude",
        "distance_km",
    )


def takeoffs_and_landings(observations: DataFrame) -> DataFrame:
    """Return each ground flag transition, with the later point's timestamp and the ground point's position."""
    point_pairs = with_previous(
        points_with_ground_status(observations, *FLIGHT_FIELDS), within=MAX_GAP_SECONDS
    )
    on_ground = col("point.on_ground")
    ground_point = when(on_ground, col("point")).otherwise(col("previous"))
    return point_pairs.filter(col("previous.on_ground") != on_ground).select(
        "icao24",
        timestamp_seconds("event_time").alias("event_timestamp"),
        when(on_ground, "landing").otherwise("takeoff").alias("movement"),
        ground_point["latitude"].alias("latitude"),
        ground_point["longitude"].alias("longitude"),
    )


def airborne_segments(observations: DataFrame) -> DataFrame:
    """Return one row per flight leg with the ground points before and after it, each null if not observed.

    The columns are ``icao24``, ``airborne_from`` (epoch seconds), ``departure`` and ``arrival``.
    """
    point_pairs = with_previous(
        points_with_ground_status(observations, *FLIGHT_FIELDS), within=MAX_GAP_SECONDS
    )
    # Only the first point of each leg and the landings are needed. A landing ends the most recent leg.
    transitions = point_pairs.filter(
        col("point.on_ground") != coalesce("previous.on_ground", lit(True))
    )
    runs = aggregate_runs(
        transitions, lambda _, transition: transition["point"]["on_ground"]
    )
    return runs.select(
        "icao24",
        col("first.event_time").alias("airborne_from"),
        col("first.previous").alias("departure"),
        when(col("last.point.on_ground"), col("last.point")).alias("arrival"),
    )


def trips(observations: DataFrame) -> DataFrame:
    """Return flights with both ground points observed, as ``icao24``, ``departure`` and ``arrival``."""
    return (
        airborne_segments(observations)
        .filter(isnotnull("departure") & isnotnull("arrival"))
        .drop("airborne_from")
    )


def daily_usage(observations: DataFrame) -> DataFrame:
    """Compute airborne time and distance flown per aircraft and UTC day.

    Each interval between consecutive points is attributed to the day of the later point.
    """
    point_pairs = with_previous(
        select_track_points(observations, *FLIGHT_FIELDS), within=MAX_GAP_SECONDS
    )
    previous = col("previous")
    point = col("point")
    is_airborne = in_flight(previous, point)
    return point_pairs.groupBy(
        "icao24", utc_date("event_time").alias("event_date")
    ).agg(
        count("*").alias("observations"),
        timestamp_seconds(F.min("event_time")).alias("first_seen"),
        timestamp_seconds(F.max("event_time")).alias("last_seen"),
        F.sum(when(is_airborne, elapsed(previous, point)).otherwise(0)).alias(
            "airborne_seconds"
        ),
        F.sum(when(is_airborne, distance_km(previous, point)).otherwise(0)).alias(
            "distance_km"
        ),
    )
