"""Detect safety events: close encounters, emergency squawks and holding patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, signum, struct, timestamp_seconds

from skyledger.functions.epoch import period_number
from skyledger.functions.geo import distance_km, to_ecef_km, wrap_degrees
from skyledger.functions.numbers import is_finite
from skyledger.operators import cleaning
from skyledger.operators.cleaning import select_track_points, timed
from skyledger.operators.proximity import find_candidate_pairs
from skyledger.operators.sequences import (
    MAX_GAP_SECONDS,
    RunAggregate,
    aggregate_runs,
    unbroken,
    with_previous,
)
from skyledger.scratch import materialise

ENCOUNTER_FIELDS = ("latitude", "longitude", "baro_altitude", "on_ground")
EMERGENCY_FIELDS = ("squawk", "latitude", "longitude", "callsign")
HOLDING_FIELDS = ("latitude", "longitude", "true_track", "on_ground")

# The transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")

TURN_STEP_SECONDS = 150
TURN_STEP_DEGREES = 20
FULL_CIRCLE = 360


def is_emergency() -> Column:
    """Return whether the row's squawk is an emergency code."""
    return col("squawk").isin(*EMERGENCY_SQUAWKS)


def close_encounters(
    observations: DataFrame, within_km: float = 5.0, within_metres: float = 300.0
) -> DataFrame:
    """Find pairs of airborne aircraft that are closer than both separation limits in the same poll.

    Candidates come from a grid over ECEF coordinates and altitude. Chord distance never exceeds
    great-circle distance, so no pair is missed, even at the poles or across the antimeridian.
    """
    airborne_points = select_track_points(observations, *ENCOUNTER_FIELDS).filter(
        ~col("on_ground") & is_finite("baro_altitude")
    )
    aircraft = struct("icao24", "latitude", "longitude", "baro_altitude")
    axes = [
        *(km / within_km for km in to_ecef_km(aircraft).values()),
        col("baro_altitude") / within_metres,
    ]
    a, b = col("a"), col("b")
    candidates = find_candidate_pairs(
        airborne_points, aircraft, axes, same=["event_time"]
    ).filter(a["icao24"] < b["icao24"])
    separations = candidates.select(
        timestamp_seconds("event_time").alias("event_timestamp"),
        a["icao24"].alias("icao24_a"),
        b["icao24"].alias("icao24_b"),
        distance_km(a, b).alias("distance_km"),
        F.abs(a["baro_altitude"] - b["baro_altitude"]).alias("altitude_gap"),
    )
    return separations.filter(
        (col("altitude_gap") < within_metres) & (col("distance_km") < within_km)
    )


def emergency_episodes(reports: DataFrame) -> DataFrame:
    """Find continuous periods in which an aircraft sent the same emergency squawk, ignoring null squawks.

    Accepts observations or valid reports. Any report that could interrupt an episode shares a 15-minute
    bucket with one of its points, so only buckets containing an emergency are deduplicated and sorted.
    """

    def is_same_episode(earlier: Column, later: Column) -> Column:
        return (earlier["squawk"] == later["squawk"]) & unbroken(earlier, later)

    bucketed_reports = timed(reports).withColumn(
        "quarter", period_number("event_time", MAX_GAP_SECONDS)
    )
    emergency_buckets = materialise(
        bucketed_reports.filter(is_emergency()).select("quarter", "icao24").distinct()
    )
    observations = cleaning.observations(
        bucketed_reports.join(
            emergency_buckets, emergency_buckets.columns, "left_semi"
        ),
        EMERGENCY_FIELDS,
    )
    squawk_points = select_track_points(observations, *EMERGENCY_FIELDS).filter(
        isnotnull("squawk")
    )
    episodes = aggregate_runs(squawk_points, is_same_episode).select(
        "icao24",
        timestamp_seconds("first.event_time").alias("start_time"),
        timestamp_seconds("last.event_time").alias("end_time"),
        "first.squawk",
        "points",
        "first.latitude",
        "first.longitude",
        "first.callsign",
    )
    return episodes.filter(is_emergency())


def holding_patterns(observations: DataFrame) -> DataFrame:
    """Find periods in which an airborne aircraft turned continuously in one direction for at least 360 degrees."""
    is_eligible = ~col("on_ground") & col("true_track").between(0, FULL_CIRCLE)
    airborne_points = (
        select_track_points(observations, *HOLDING_FIELDS)
        .filter(is_eligible)
        .drop("on_ground")
    )
    turn_angle = wrap_degrees(col("point.true_track") - col("previous.true_track"))
    lagged_df = (
        with_previous(airborne_points, within=TURN_STEP_SECONDS)
        .withColumn("turn", turn_angle)
        .drop("point")
    )

    def is_same_turn(earlier: Column, later: Column) -> Column:
        is_consecutive = later["previous"]["event_time"] == earlier["event_time"]
        return is_consecutive & (signum(earlier["turn"]) == signum(later["turn"]))

    turning_points = lagged_df.filter(F.abs("turn") >= TURN_STEP_DEGREES)
    turn_runs = aggregate_runs(
        turning_points,
        is_same_turn,
        totals={"turn_degrees": RunAggregate(F.sum, col("turn"))},
    )
    return turn_runs.filter(F.abs("turn_degrees") >= FULL_CIRCLE).select(
        "icao24",
        timestamp_seconds("first.previous.event_time").alias("start_time"),
        timestamp_seconds("last.event_time").alias("end_time"),
        "first.previous.latitude",
        "first.previous.longitude",
        "turn_degrees",
    )
