"""Tests that known tracks assigned the same ICAO address are separated into the original tracks."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from skyledger.operators.shared_addresses import split_shared_addresses
from skyledger.plans import tracks
from skyledger.plans.catalogue import get_reference_sql
from tests.support import (
    assert_same_rows,
    at,
    event,
    create_df,
    great_circle_km,
    collect_dicts,
    run_sql,
    select,
)

DEGREES_PER_MINUTE = 12 / great_circle_km(0, 0, 1, 0)


def make_flight(minutes, latitude, longitude, heading, **fields):
    """Build reports for a 200 m/s flight near the equator that passes the given position at minute 60."""
    lat_rate, lon_rate = (
        DEGREES_PER_MINUTE * trig_fn(math.radians(heading))
        for trig_fn in (math.cos, math.sin)
    )
    return [
        event(60 * minute, "000001", velocity=200.0, true_track=float(heading))
        | {"latitude": latitude + lat_rate * (minute - 60)}
        | {"longitude": (longitude + lon_rate * (minute - 60) + 180) % 360 - 180}
        | fields
        for minute in minutes
    ]


def make_track_lookup(result):
    """Return a function that maps a report to its assigned track ID."""
    track_ids = {
        (row["event_timestamp"], row["latitude"], row["longitude"]): row["track_id"]
        for row in collect_dicts(result)
    }
    return lambda report: track_ids[
        at(report["event_time"]), report["latitude"], report["longitude"]
    ]


def test_concurrent_aircraft_get_separate_tracks(spark):
    flights = [
        make_flight(range(120), 0, 0, 0),
        make_flight(range(120), 0.03, 0.03, 90),
        make_flight([*range(50), *range(62, 120)], 0, 180, 90, callsign="ab1"),
        make_flight(range(30), 0, 60, 90, callsign="cd2")
        + make_flight(range(30, 90), 0, 60, 90, callsign="ef3"),
        make_flight(
            range(40, 80),
            0,
            -90,
            45,
            callsign="ab1",
            velocity=math.nan,
            true_track=None,
        ),
        make_flight(range(20), 0, 120, 0, callsign="gh4"),
        make_flight(range(36, 60), 0, 120, 0, callsign="gh4"),
    ]
    reports = [report for flight in flights for report in flight]
    unshared_reports = make_flight(range(120), 0, 0, 0, icao24="a1")
    unshared_reports[50]["latitude"] = 40.0
    result = split_shared_addresses(
        create_df(spark, reports + reports[::7] + unshared_reports)
    ).toArrow()

    assert result.num_rows == len(reports)
    track_ids_per_flight = [
        set(map(make_track_lookup(result), flight)) for flight in flights
    ]
    assert [len(track_ids) for track_ids in track_ids_per_flight] == [1] * len(flights)
    assert len(set.union(*track_ids_per_flight)) == len(flights)


@pytest.mark.parametrize("hidden", [{}, {"callsign": None}], ids=["named", "unnamed"])
def test_recovers_tracks_when_entire_fleet_shares_one_address(
    spark, sample_dir, hidden
):
    points = select(
        sample_dir,
        "SELECT * FROM track_points WHERE regexp_full_match(icao24, '[1-9a-f][0-9a-f]{5}')",
    )
    points.sort(key=lambda point: (point["icao24"], point["event_time"]))
    get_track_id = make_track_lookup(
        split_shared_addresses(
            create_df(
                spark, [point | hidden | {"icao24": "000001"} for point in points]
            )
        )
    )

    counts_by_track = defaultdict(Counter)
    for point in points:
        counts_by_track[get_track_id(point)][point["icao24"]] += 1
    purity = sum(max(counts.values()) for counts in counts_by_track.values()) / len(
        points
    )
    pairs = [(a, b) for a, b in pairwise(points) if a["icao24"] == b["icao24"]]
    contiguous_pairs = [
        (a, b) for a, b in pairs if b["event_time"] - a["event_time"] <= 900
    ]
    continuity = sum(
        get_track_id(a) == get_track_id(b) for a, b in contiguous_pairs
    ) / len(contiguous_pairs)
    assert purity > 0.99 and continuity > 0.98


def test_detects_default_address_and_ignores_aircraft_with_glitches(
    spark, sample_dir, large_dir
):
    for data_dir in (sample_dir, large_dir):
        assert [
            row["icao24"]
            for row in collect_dicts(tracks.find_shared_addresses(spark, data_dir))
        ] == ["000001"]


def test_assigns_each_distinct_shared_address_report_to_one_track(spark, data_dir):
    shared_addresses = set(
        run_sql(data_dir, get_reference_sql(tracks.find_shared_addresses))[
            "icao24"
        ].to_pylist()
    )
    columns = ["icao24", "event_timestamp", "latitude", "longitude"]
    reports = select(
        data_dir, f"SELECT DISTINCT {', '.join(columns)} FROM timed_reports"
    )
    result = tracks.split_shared_address_tracks(spark, data_dir).toArrow()

    assert shared_addresses
    assert_same_rows(
        result.select(columns),
        [tuple(row.values()) for row in reports if row["icao24"] in shared_addresses],
    )
    assert (
        result.group_by(["track_id", "event_timestamp"]).aggregate([]).num_rows
        == result.num_rows
    )
