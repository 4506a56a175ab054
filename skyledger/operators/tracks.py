"""Detect track anomalies and resample tracks at fixed intervals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from skyledger.functions.epoch import MINUTE, period_start
from skyledger.functions.geo import distance_km, interpolate_position
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.cleaning import (
    get_latest_reports,
    normalise_reports,
    select_track_points,
    select_dedup_fields,
    timed,
)
from skyledger.operators.sequences import elapsed, with_next, with_previous

COORDINATE_FIELDS = ("latitude", "longitude")
PATH_FIELDS = (*COORDINATE_FIELDS, "baro_altitude")
STATE_FIELDS = (*PATH_FIELDS, "on_ground")

MAX_SPEED = 400.0
SIGNAL_GAP_SECONDS = 5 * MINUTE


def position_jumps(observations: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Find points whose implied speed from the previous point exceeds ``max_speed`` metres per second."""
    earlier, later = col("point"), col("next")
    point_pairs = with_next(
        select_track_points(observations, *COORDINATE_FIELDS)
    ).withColumn("distance_km", distance_km(earlier, later))
    speed = try_divide(col("distance_km") * 1000, elapsed(earlier, later))
    return point_pairs.filter(speed > max_speed).select(
        "icao24",
        timestamp_seconds(later["event_time"]).alias("event_timestamp"),
        timestamp_seconds(earlier["event_time"]).alias("previous_timestamp"),
        "distance_km",
        speed.alias("implied_speed"),
    )


def coverage_gaps(
    observations: DataFrame, silence: int = SIGNAL_GAP_SECONDS
) -> DataFrame:
    """Find airborne points followed by a signal gap of more than ``silence`` seconds."""
    earlier, later = col("point"), col("next")
    gap_seconds = elapsed(earlier, later)
    gaps = with_next(select_track_points(observations, *STATE_FIELDS)).filter(
        ~earlier["on_ground"] & (gap_seconds > silence)
    )
    return gaps.select(
        "icao24",
        timestamp_seconds(earlier["event_time"]).alias("lost_at"),
        timestamp_seconds(later["event_time"]).alias("regained_at"),
        gap_seconds.alias("gap_seconds"),
        *(earlier[name].alias(name) for name in PATH_FIELDS),
    )


def resample_tracks(
    observations: DataFrame, every: int = MINUTE, silence: int = SIGNAL_GAP_SECONDS
) -> DataFrame:
    """Resample positions at each multiple of ``every`` seconds using linear interpolation.

    Gaps longer than ``silence`` are not filled, and longitude takes the shorter path across the antimeridian.
    """
    track_points = select_track_points(observations, *PATH_FIELDS).withColumn(
        "baro_altitude", finite_or_null("baro_altitude")
    )
    previous = col("previous")
    point = col("point")
    # Each point generates the grid times after the previous point, up to and including its own event time.
    first_grid_time = (
        period_start(coalesce(previous["event_time"], col("event_time") - 1), every)
        + every
    )
    grid_times = when(
        first_grid_time <= col("event_time"),
        sequence(first_grid_time, "event_time", lit(every)),
    )
    exploded_df = with_previous(track_points, within=silence).withColumn(
        "tick", explode(grid_times)
    )

    is_interpolated = col("tick") < col("event_time")
    fraction = try_divide(
        col("tick") - previous["event_time"], elapsed(previous, point)
    )
    altitude = (
        previous["baro_altitude"]
        + (point["baro_altitude"] - previous["baro_altitude"]) * fraction
    )
    interpolated_point = interpolate_position(previous, point, fraction).withField(
        "baro_altitude", altitude
    )
    return exploded_df.select(
        "icao24",
        timestamp_seconds("tick").alias("grid_time"),
        *(
            when(is_interpolated, interpolated_point[name])
            .otherwise(point[name])
            .alias(name)
            for name in PATH_FIELDS
        ),
        is_interpolated.alias("interpolated"),
    )


def airspace_replay(
    reports: DataFrame, every: int = 15 * MINUTE, silence: int = SIGNAL_GAP_SECONDS
) -> DataFrame:
    """At each multiple of ``every`` seconds, snapshot each aircraft's latest point from the last ``silence`` seconds.

    Accepts observations or valid reports. A point can only appear in the next snapshot, so this needs
    a single aggregation rather than a join between snapshot times and tracks.
    """
    if silence > every:
        raise ValueError("silence must not be longer than the time between replays")
    seconds_to_snapshot = pmod(-col("event_time"), every)
    recent_reports = timed(
        select_dedup_fields(reports, ("callsign", *STATE_FIELDS))
    ).filter(seconds_to_snapshot < silence)
    snapshot_reports = recent_reports.withColumn(
        "replay_time", timestamp_seconds(col("event_time") + seconds_to_snapshot)
    )
    latest_reports = normalise_reports(
        get_latest_reports(snapshot_reports, ["replay_time", "icao24"])
    )
    return latest_reports.select(
        "replay_time", "icao24", "event_timestamp", "callsign", *STATE_FIELDS
    )
