"""Simplify tracks to the points needed to reconstruct them in time and space.

This is Douglas-Peucker simplification with the time-synchronous error of Meratnia and de By,
"Spatiotemporal Compression Techniques for Moving Point Objects" (2004).
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    bool_and,
    col,
    cos,
    count,
    degrees,
    greatest,
    inline,
    lag,
    lit,
    radians,
    struct,
    timestamp_seconds,
    when,
)

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    interpolate_position,
    wrap_degrees,
)
from skyledger.operators.cleaning import select_track_points
from skyledger.operators.keyed import apply_to_group_batches, union_by_name
from skyledger.operators.sequences import (
    MAX_GAP_SECONDS,
    elapsed,
    slice_window,
    with_overlapping_slices,
    aggregate_runs,
    unbroken,
    with_span,
)
from skyledger.scratch import Workspace, materialise

POINT_COLUMNS = ["icao24", "event_time", "latitude", "longitude"]
POINT_SCHEMA = "icao24 string, event_time bigint, latitude double, longitude double"
SEGMENT_KEY = ["segment", "icao24"]
POINTS_PER_TASK = 20_000


def simplify_tracks(
    observations: DataFrame,
    tolerance_km: float = 0.5,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the endpoints of each continuous track and the points needed to keep its error within the tolerance.

    A segment runs from one retained point to the next. Spark splits segments at their maximum-error points, one
    recursion level per pass, and carries forward only the pending points. A segment leaves the loop when it
    has at most ``points_per_task`` points, and is then finished by the same algorithm inside a task. It also
    leaves when all its points deviate so far that they must be retained, as those of a shared address do.
    """
    with Workspace() as workspace:
        track_points = workspace.store(
            select_track_points(observations, "latitude", "longitude")
        )
        track_runs = workspace.store(aggregate_runs(track_points, unbroken))
        pending_df, ready_dfs = (
            workspace.store(_interior_points(track_points, track_runs, tolerance_km)),
            [],
        )
        while not (
            split_points := workspace.store(
                _find_split_points(pending_df, points_per_task)
            )
        ).isEmpty():
            ready_dfs.append(
                workspace.store(pending_df.join(split_points, SEGMENT_KEY, "left_anti"))
            )
            required_splits = split_points.where(col("error") > tolerance_km)
            ready_dfs.append(
                required_splits.select("icao24", "cut.*", lit(True).alias("must_stay"))
            )
            pending_df = workspace.advance(
                pending_df, _split_segments(pending_df, required_splits)
            )
        interior_points = _simplify_segments(
            union_by_name([pending_df, *ready_dfs]), tolerance_km
        )
        simplified_df = materialise(
            _segment_endpoints(track_runs)
            .drop("segment")
            .distinct()
            .unionByName(interior_points)
        )
    return simplified_df.select(
        "icao24",
        timestamp_seconds("event_time").alias("event_timestamp"),
        "latitude",
        "longitude",
    )


def _point_struct() -> Column:
    return struct(*POINT_COLUMNS[1:])


def _segment_endpoints(segments: DataFrame) -> DataFrame:
    return segments.select(
        "icao24",
        col("first.event_time").alias("segment"),
        inline(array("first", "last")),
    )


def _assign_segment(df: DataFrame, first: Column, last: Column) -> DataFrame:
    segment_cols = (
        first.alias("first"),
        last.alias("last"),
        first["event_time"].alias("segment"),
    )
    return df.select(*POINT_COLUMNS, "must_stay", *segment_cols)


def _interior_points(
    track_points: DataFrame, track_runs: DataFrame, tolerance_km: float
) -> DataFrame:
    """Return the points that have a neighbour on both sides, with the endpoints of their run."""
    lag_cols = {
        "before": lag(_point_struct(), 2).over(slice_window()),
        "middle": lag(_point_struct()).over(slice_window()),
    }
    lagged_df = (
        with_overlapping_slices(track_points, 2 * MAX_GAP_SECONDS)
        .withColumns(lag_cols)
        .where(~col("is_lent"))
    )
    before, middle = col("before"), col("middle")
    interior_df = lagged_df.where(
        unbroken(before, middle) & unbroken(middle, _point_struct())
    )
    flagged_df = interior_df.select(
        "icao24",
        "middle.*",
        _is_required_point(before, middle, _point_struct(), tolerance_km).alias(
            "must_stay"
        ),
    )
    spans = track_runs.withColumns(
        {"start": col("first.event_time"), "end": col("last.event_time")}
    )
    return _assign_segment(
        with_span(flagged_df, spans), col("span.first"), col("span.last")
    )


def _is_required_point(
    before: Column, point: Column, after: Column, tolerance_km: float
) -> Column:
    """Return whether the point must be retained regardless of how the surrounding segments are split.

    A dropped point and both its neighbours lie within the tolerance of one line, so it is within twice the tolerance
    of the line between them. For longitude, this holds only where the shorter direction is unambiguous.
    """
    tolerance_rad = min(1.001 * tolerance_km / EARTH_RADIUS_KM + 1e-12, math.pi / 2)
    max_abs_latitude = greatest(
        *(F.abs(position["latitude"]) for position in (before, point, after))
    )
    # Near a pole the asin argument exceeds 1. The tolerance is then NaN, which Spark orders above every number.
    longitude_tolerance = 2 * degrees(
        asin(math.sin(tolerance_rad) / cos(radians(max_abs_latitude)))
    )
    expected = interpolate_position(
        before, after, elapsed(before, point) / elapsed(before, after)
    )

    def longitude_diff(a: Column, b: Column) -> Column:
        return F.abs(wrap_degrees(a["longitude"] - b["longitude"]))

    longitude_deviates = (longitude_diff(point, expected) > longitude_tolerance) & (
        180 - longitude_diff(before, after) > longitude_tolerance
    )
    return (
        F.abs(point["latitude"] - expected["latitude"])
        > 2 * math.degrees(tolerance_rad)
    ) | longitude_deviates


def _find_split_points(pending_df: DataFrame, max_points: int) -> DataFrame:
    """Return the earliest maximum-error point (``cut``) and its ``error`` for each segment that needs another pass."""
    first = col("first")
    last = col("last")
    point = _point_struct()
    error = distance_km(
        interpolate_position(first, last, elapsed(first, point) / elapsed(first, last)),
        point,
    )
    segments = pending_df.groupBy(*SEGMENT_KEY).agg(
        F.max(
            struct(error.alias("error"), -col("event_time"), point.alias("cut"))
        ).alias("worst"),
        ((count("*") <= max_points) | bool_and("must_stay")).alias("is_settled"),
    )
    return segments.where(~col("is_settled")).select(
        *SEGMENT_KEY, "worst.error", "worst.cut"
    )


def _split_segments(pending_df: DataFrame, split_points: DataFrame) -> DataFrame:
    split_point = col("cut")
    is_before = col("event_time") < col("cut.event_time")
    remaining_points = pending_df.join(split_points, SEGMENT_KEY).where(
        col("event_time") != split_point["event_time"]
    )
    first = when(is_before, col("first")).otherwise(split_point)
    last = when(is_before, split_point).otherwise(col("last"))
    return _assign_segment(remaining_points, first, last)


def _simplify_segments(ready_df: DataFrame, tolerance_km: float) -> DataFrame:
    """Return the interior points to retain. Only segments that might lose a point are grouped for Douglas-Peucker."""
    candidate_segments = (
        ready_df.where(~col("must_stay"))
        .select(*SEGMENT_KEY, "first", "last")
        .distinct()
    )
    interior_points = ready_df.drop("first", "last")
    segment_points = union_by_name(
        [
            interior_points.join(candidate_segments, SEGMENT_KEY, "left_semi"),
            _segment_endpoints(candidate_segments),
        ]
    ).fillna(True, "must_stay")
    retained_points = apply_to_group_batches(
        segment_points,
        SEGMENT_KEY,
        "event_time",
        partial(_douglas_peucker, tolerance_km),
        POINT_SCHEMA,
    )
    return (
        interior_points.join(candidate_segments, SEGMENT_KEY, "left_anti")
        .select(*POINT_COLUMNS)
        .unionByName(retained_points)
    )


def _douglas_peucker(tolerance_km: float, segments: pd.DataFrame) -> pd.DataFrame:
    """Return the interior points to retain. Vectorised across all segments, one recursion level at a time."""
    track_arrays = [segments[name].to_numpy(float) for name in POINT_COLUMNS[1:]]
    left = np.flatnonzero(np.diff(segments["group"], prepend=-1))
    right = np.append(left[1:], len(segments)) - 1
    keep_mask = segments["must_stay"].to_numpy(bool, copy=True)
    removable_cumsum = np.cumsum(~keep_mask)
    keep_mask[left] = keep_mask[right] = False
    while (has_removable := removable_cumsum[right - 1] > removable_cumsum[left]).any():
        left = left[has_removable]
        right = right[has_removable]
        max_error_indices, error_km = _find_max_error_points(*track_arrays, left, right)
        exceeds_tolerance = error_km > tolerance_km
        split_indices = max_error_indices[exceeds_tolerance]
        keep_mask[split_indices] = True
        left = np.append(left[exceeds_tolerance], split_indices)
        right = np.append(split_indices, right[exceeds_tolerance])
    return segments.loc[keep_mask, POINT_COLUMNS]


def _find_max_error_points(
    time: np.ndarray,
    latitude: np.ndarray,
    longitude: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and error in km of the earliest maximum-error point between each ``left`` and ``right``."""
    sizes = right - left - 1
    offsets = np.cumsum(sizes) - sizes
    repeat_per_point = partial(np.repeat, repeats=sizes)
    interior_indices = np.arange(sizes.sum()) + repeat_per_point(left + 1 - offsets)

    delta_lat = latitude[right] - latitude[left]
    delta_lon = longitude[right] - longitude[left]
    delta_lon -= 360 * np.sign(delta_lon) * (np.abs(delta_lon) > 180)
    fraction = (
        time[interior_indices] - repeat_per_point(time[left])
    ) / repeat_per_point(time[right] - time[left])
    expected_latitude = (
        repeat_per_point(latitude[left]) + repeat_per_point(delta_lat) * fraction
    )
    expected_longitude = (
        repeat_per_point(longitude[left]) + repeat_per_point(delta_lon) * fraction
    )
    error = _haversine(
        expected_latitude,
        expected_longitude,
        latitude[interior_indices],
        longitude[interior_indices],
    )

    max_error = np.maximum.reduceat(error, offsets)
    max_positions = np.flatnonzero(error == repeat_per_point(max_error))
    first_max_indices = interior_indices[
        max_positions[np.searchsorted(max_positions, offsets)]
    ]
    return first_max_indices, 2 * EARTH_RADIUS_KM * np.arcsin(
        np.sqrt(np.clip(max_error, 0, 1))
    )


def _haversine(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    """Return the haversine of the central angle, a cheaper, monotonic proxy for great-circle distance."""
    sin_half_dlat = np.sin(np.radians(lat_b - lat_a) / 2)
    sin_half_dlon = np.sin(np.radians(lon_b - lon_a) / 2)
    return (
        sin_half_dlat**2
        + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * sin_half_dlon**2
    )
