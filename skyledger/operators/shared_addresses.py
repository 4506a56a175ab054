"""Detect ICAO24 addresses shared by multiple aircraft and split their reports into separate tracks.

These operators take valid reports, not observations. One poll can contain several aircraft under a
shared address, and deduplicating to observations keeps only one of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    nullif,
    struct,
    timestamp_seconds,
    when,
)

from skyledger.functions.epoch import HOUR, MINUTE, period_number
from skyledger.functions.geo import (
    AXES,
    to_ecef_heading,
    to_ecef_km,
    grid_cell,
    current_position,
    vector_norm,
)
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.cleaning import (
    deduplicate_reports,
    normalise_reports,
    select_dedup_fields,
    timed,
)
from skyledger.operators.graphs import roots
from skyledger.operators.keyed import keep_first_per_key
from skyledger.operators.proximity import join_points_in_boxes
from skyledger.operators.sequences import MAX_GAP_SECONDS, elapsed, cumulative_window
from skyledger.operators.tracks import MAX_SPEED, PATH_FIELDS
from skyledger.scratch import materialise

TRACKING_FIELDS = (
    "callsign",
    "time_position",
    *PATH_FIELDS,
    "velocity",
    "true_track",
    "vertical_rate",
)
FIX_KEY = ("icao24", "event_time", "latitude", "longitude")

# Glitches cause position conflicts in under 1% of an aircraft's periods. A clearly higher ratio means a shared address.
PERIOD_SECONDS = 5 * MINUTE
MIN_CONFLICT_PERIODS = 8
MIN_CONFLICT_RATIO = 0.02

POSITION_NOISE_KM = 2.0
# During a signal gap, an aircraft may have exceeded its speed before and after the gap by this factor.
SPEED_MARGIN = 1.3
NEXT_POLL_SECONDS = 90
TILES_PER_DEGREE = 0.2

COST_KM_PER_GAP_SECOND = 0.1
COST_KM_PER_METRE = 0.005
# Caps the error from a missing altitude or an altitude spike.
MAX_ALTITUDE_ERROR_METRES = 500.0


def shared_addresses(
    reports: DataFrame,
    min_conflict_periods: int = MIN_CONFLICT_PERIODS,
    min_conflict_ratio: float = MIN_CONFLICT_RATIO,
) -> DataFrame:
    """Find addresses that repeatedly report conflicting positions.

    ``moments`` counts the five-minute periods in which an address was seen, and ``torn_moments``
    those whose positions are further apart than one aircraft can fly. The two thresholds distinguish shared
    addresses from glitches; set both to 0 to return every address.
    """
    ecef_reports = timed(reports).withColumns(to_ecef_km(current_position()))
    periods = ecef_reports.groupBy(
        "icao24", period_number(_fix_time(), PERIOD_SECONDS)
    ).agg(
        (
            vector_norm(F.max(axis) - F.min(axis) for axis in AXES)
            > _max_distance_km(PERIOD_SECONDS)
        ).alias("is_torn")
    )
    period_counts = periods.groupBy("icao24").agg(
        count("*").alias("moments"), count_if("is_torn").alias("torn_moments")
    )
    conflict_count = col("torn_moments")
    return period_counts.filter(
        (conflict_count >= min_conflict_periods)
        & (conflict_count >= min_conflict_ratio * col("moments"))
    )


def split_shared_addresses(
    reports: DataFrame,
    min_conflict_periods: int = MIN_CONFLICT_PERIODS,
    min_conflict_ratio: float = MIN_CONFLICT_RATIO,
) -> DataFrame:
    """Assign a per-aircraft ``track_id`` to each distinct time and position reported under a shared address.

    Unambiguous consecutive reports are first grouped into tracklets. Tracklet endpoints are then matched
    by dead reckoning, first to the next poll and then across gaps of up to ``MAX_GAP_SECONDS``. A longer
    gap ends a track. Each track ID is built from the address, time and position of its first report.
    See ``shared_addresses`` for the detection thresholds.
    """
    addresses = materialise(
        shared_addresses(reports, min_conflict_periods, min_conflict_ratio)
    )
    shared_reports = timed(reports).join(addresses, "icao24", "left_semi")
    fixes = materialise(_with_tracklets(_build_fixes(shared_reports)))

    tracklet_ends = fixes.filter("closes").select(
        "icao24", col("tracklet").alias("parent"), col("fix").alias("earlier")
    )
    tracklet_starts = fixes.filter("opens").select(
        "icao24", col("tracklet").alias("node"), col("fix").alias("later")
    )
    next_poll_links = materialise(
        _match_tracklets(tracklet_ends, tracklet_starts, NEXT_POLL_SECONDS)
    )
    unmatched_endpoints = tracklet_ends.join(
        next_poll_links, "parent", "left_anti"
    ), tracklet_starts.join(next_poll_links, "node", "left_anti")
    tracks = roots(
        next_poll_links.union(_match_tracklets(*unmatched_endpoints, MAX_GAP_SECONDS))
    ).withColumnRenamed("node", "tracklet")

    return fixes.join(tracks, "tracklet", "left").select(
        "icao24",
        coalesce("root", "tracklet").alias("track_id"),
        timestamp_seconds("event_time").alias("event_timestamp"),
        "callsign",
        "latitude",
        "longitude",
    )


def _fix_time() -> Column:
    """Return the position's measurement time if plausible, else the poll time. Stale positions predate their poll."""
    is_plausible = col("time_position").between(
        col("event_time") - MAX_GAP_SECONDS, col("event_time")
    )
    return when(is_plausible, col("time_position")).otherwise(col("event_time"))


def _max_distance_km(
    seconds: Column | int, speed: Column | float = MAX_SPEED
) -> Column | float:
    return seconds * speed / 1000 + POSITION_NOISE_KM


def _build_fixes(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and add a ``fix`` struct: times, callsign, altitude, ECEF position and rates of change."""
    deduplicated_df = normalise_reports(
        deduplicate_reports(select_dedup_fields(reports, TRACKING_FIELDS), FIX_KEY)
    )
    speed = when(col("velocity").between(0, MAX_SPEED), col("velocity"))
    heading = to_ecef_heading(current_position(), finite_or_null("true_track"))
    fix = struct(
        "event_time",
        _fix_time().alias("fix_time"),
        nullif("callsign", lit("")).alias("name"),
        finite_or_null("baro_altitude").alias("altitude"),
        coalesce(finite_or_null("vertical_rate"), lit(0.0)).alias("climb"),
        least(speed * SPEED_MARGIN, lit(MAX_SPEED)).alias("top_speed"),
        *(km.alias(axis) for axis, km in to_ecef_km(current_position()).items()),
        *((heading[axis] * speed / 1000).alias(f"d{axis}") for axis in AXES),
    )
    return deduplicated_df.select(*FIX_KEY, "callsign", fix.alias("fix"))


def _prediction_error_km(earlier: Column, later: Column) -> Column:
    """Return the dead-reckoning error at the later fix, extrapolating from the earlier one at their mean velocity."""

    def axis_error(axis: str) -> Column:
        earlier_velocity = earlier[f"d{axis}"]
        later_velocity = later[f"d{axis}"]
        mean_velocity = coalesce(
            (earlier_velocity + later_velocity) / 2,
            earlier_velocity,
            later_velocity,
            lit(0.0),
        )
        return (
            later[axis]
            - earlier[axis]
            - mean_velocity * (later["fix_time"] - earlier["fix_time"])
        )

    return vector_norm(map(axis_error, AXES))


def _match_penalty_km(earlier: Column, later: Column) -> Column:
    """Return a penalty for altitude error and gap duration, to distinguish tracks that pass the same position."""
    expected_climb = (
        (earlier["climb"] + later["climb"])
        / 2
        * (later["fix_time"] - earlier["fix_time"])
    )
    altitude_error = least(
        F.abs(later["altitude"] - earlier["altitude"] - expected_climb),
        lit(MAX_ALTITUDE_ERROR_METRES),
    )
    return COST_KM_PER_METRE * altitude_error + COST_KM_PER_GAP_SECOND * elapsed(
        earlier, later
    )


def _with_tracklets(fixes: DataFrame) -> DataFrame:
    """Assign each fix a ``tracklet`` ID, and flag each tracklet's first (``opens``) and last (``closes``) fix.

    The window is partitioned by hour, map tile, address and callsign to limit skew from busy addresses.
    If one poll has several aircraft in a partition, their order is ambiguous, so the tracklet ends.
    """
    tile = [
        grid_cell(col(name), TILES_PER_DEGREE) for name in ("latitude", "longitude")
    ]
    window = Window.partitionBy(
        period_number("event_time", HOUR), *tile, "icao24", "callsign"
    ).orderBy(*FIX_KEY)
    previous, fix = col("previous"), col("fix")
    lagged_times = {
        offset: lag("event_time", offset).over(window) for offset in (2, 1, -1)
    }
    is_ambiguous = (lagged_times[2] == lagged_times[1]) | (
        lagged_times[-1] == col("event_time")
    )
    lagged_df = fixes.withColumns(
        {"previous": lag(fix).over(window), "is_crowded": is_ambiguous.eqNullSafe(True)}
    )
    is_continuation = elapsed(previous, fix).between(1, NEXT_POLL_SECONDS) & (
        _prediction_error_km(previous, fix) <= POSITION_NOISE_KM
    )
    flagged_df = lagged_df.select(
        *fixes.columns,
        (col("is_crowded") | ~is_continuation.eqNullSafe(True)).alias("opens"),
    )
    new_tracklet_id = when(col("opens"), concat_ws("/", *FIX_KEY))
    return flagged_df.withColumns(
        {
            "tracklet": last(new_tracklet_id, ignorenulls=True).over(
                cumulative_window(window)
            ),
            "closes": lead("opens", default=True).over(window),
        }
    )


def _match_tracklets(
    tracklet_ends: DataFrame, tracklet_starts: DataFrame, max_gap: int
) -> DataFrame:
    """Match each tracklet (``node``) to a predecessor (``parent``) that ended at most ``max_gap`` seconds earlier.

    Keeps the lowest-cost candidate per tracklet end, then the lowest-cost remaining one per tracklet start.
    A callsign change is accepted only if the prediction error is within the position noise.
    """
    earlier = col("earlier")
    later = col("later")
    radius_km = _max_distance_km(max_gap)
    time_bounds = (
        (earlier["event_time"] + 1) / max_gap,
        (earlier["event_time"] + max_gap) / max_gap,
    )
    search_box = [
        time_bounds,
        *(
            (earlier[axis] / radius_km - 1, earlier[axis] / radius_km + 1)
            for axis in AXES
        ),
    ]
    start_coords = [
        later["event_time"] / max_gap,
        *(later[axis] / radius_km for axis in AXES),
    ]
    pairs = join_points_in_boxes(
        tracklet_ends, search_box, tracklet_starts, start_coords, same=["icao24"]
    )
    seconds = F.abs(later["fix_time"] - earlier["fix_time"])
    top_speed = greatest(earlier["top_speed"], later["top_speed"])
    is_reachable = vector_norm(
        later[axis] - earlier[axis] for axis in AXES
    ) <= _max_distance_km(seconds, top_speed)
    reachable_pairs = pairs.filter(is_reachable).withColumn(
        "miss", _prediction_error_km(earlier, later)
    )
    callsign_changed = (earlier["name"] != later["name"]).eqNullSafe(True)
    candidates = reachable_pairs.filter(
        ~callsign_changed | (col("miss") <= POSITION_NOISE_KM)
    ).select(
        "node",
        "parent",
        (col("miss") + _match_penalty_km(earlier, later)).alias("cost"),
    )
    best_per_parent = keep_first_per_key(
        candidates, ["parent"], [col("cost"), col("node")]
    )
    return keep_first_per_key(
        best_per_parent, ["node"], [col("cost"), col("parent")]
    ).drop("cost")
