from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from skyledger.operators.simplify import simplify_tracks
from skyledger.plans import tracks
from tests.support import (
    assert_same_rows,
    at,
    event,
    create_df,
    great_circle_km,
    select,
)


def error_km(start, end, point):
    fraction = (point[0] - start[0]) / (end[0] - start[0])
    delta_lon = end[2] - start[2]
    delta_lon += 360 if delta_lon < -180 else -360 if delta_lon > 180 else 0
    return great_circle_km(
        start[1] + (end[1] - start[1]) * fraction,
        start[2] + delta_lon * fraction,
        *point[1:],
    )


def select_required_points(segment):
    errors = [error_km(segment[0], segment[-1], point) for point in segment[1:-1]]
    if max(errors, default=0) <= 0.5:
        return {segment[0], segment[-1]}
    split_index = errors.index(max(errors)) + 1
    return select_required_points(segment[: split_index + 1]) | select_required_points(
        segment[split_index:]
    )


def reference_simplified_tracks(points):
    points_by_aircraft = defaultdict(list)
    for point in points:
        points_by_aircraft[point["icao24"]].append(
            (point["event_time"], point["latitude"], point["longitude"])
        )
    for icao24, track in points_by_aircraft.items():
        track.sort()
        gap_indices = [
            index
            for index in range(1, len(track))
            if track[index][0] - track[index - 1][0] > 900
        ]
        for start, end in pairwise([0, *gap_indices, len(track)]):
            yield from (
                (icao24, at(time), *position)
                for time, *position in select_required_points(track[start:end])
            )


def test_simplified_tracks_match_recursive_reference(spark, data_dir):
    points = select(
        data_dir, "SELECT icao24, event_time, latitude, longitude FROM track_points"
    )
    assert_same_rows(
        tracks.simplify_tracks(spark, data_dir), reference_simplified_tracks(points)
    )


def test_max_error_tie_keeps_earliest_point(spark):
    rows = [
        event(60 * step, latitude=latitude)
        for step, latitude in enumerate([0.0, 0.005, 0.005, 0.0])
    ]
    simplified_df = simplify_tracks(create_df(spark, rows)).select("event_timestamp")
    assert_same_rows(
        simplified_df, [(at(rows[step]["event_time"]),) for step in (0, 1, 3)]
    )


def test_track_exceeding_points_per_task_matches_reference(spark):
    def make_eastbound_event(icao24, step, latitude):
        return event(
            600 * step,
            icao24,
            latitude=latitude,
            longitude=(350 + step / 8) % 360 - 180,
        )

    rows = [
        make_eastbound_event("curving", step, (step / 100) ** 3) for step in range(200)
    ]
    rows += [
        make_eastbound_event("straight", step, step / 16) for step in range(200)
    ] + [event(0, "lone")]
    assert_same_rows(
        simplify_tracks(create_df(spark, rows), points_per_task=120),
        reference_simplified_tracks(rows),
    )


@pytest.mark.parametrize("points_per_task", [150, 1000])
def test_noisy_tracks_near_pole_and_antimeridian_match_reference(
    spark, points_per_task
):
    rng, rows = Random(1), []
    for icao24, latitude, lon_jitter in [
        ("equator", 0, 0.008),
        ("north", 75, 0.03),
        ("pole", 89.985, 40),
    ]:
        for step in range(180):
            lon_offset = rng.uniform(-lon_jitter, lon_jitter) + (
                rng.uniform(0, 360) if rng.random() < 0.02 else 0
            )
            position = {
                "latitude": latitude + rng.uniform(-0.006, 0.006),
                "longitude": lon_offset % 360 - 180,
            }
            rows.append(event(400 * step + rng.randrange(300), icao24, **position))
    assert_same_rows(
        simplify_tracks(create_df(spark, rows), points_per_task=points_per_task),
        reference_simplified_tracks(rows),
    )


def test_track_alternating_between_two_positions_avoids_recursion(spark):
    """Recursion would split off only one endpoint per level and take hours on this track."""
    position_columns = {
        "latitude": lit(50.0),
        "longitude": col("event_time") % 2 * 30.0,
    }
    track_df = (
        spark.range(300_000)
        .toDF("event_time")
        .withColumns({"icao24": lit("000001"), **position_columns})
    )
    assert simplify_tracks(track_df).count() == 300_000
