"""Tests for waypoints, anomaly scores and route corridors, using synthetic flights with injected anomalies."""

import math
import re
from itertools import pairwise
from random import Random

import pytest

from skyledger.functions.epoch import HOUR
from skyledger.models.corridors import route_corridors
from skyledger.models.shapes import PATH_SEGMENTS, flight_shapes
from skyledger.models.unusual_flights import score_flights
from skyledger.plans import network
from tests.support import event, create_df, great_circle_km, collect_dicts, select


def make_flight(
    icao24,
    start=0,
    west=176.0,
    east=184.0,
    bulge=0.0,
    cruise=10_000.0,
    speed=230.0,
    minutes=64,
):
    """Build an equatorial flight that deviates north by ``bulge`` degrees. By default it crosses the antimeridian."""
    arc = [math.sin(math.pi * minute / minutes) for minute in range(minutes + 1)]
    return [
        event(
            start + 60 * minute,
            icao24,
            on_ground=minute in (0, minutes),
            velocity=speed,
        )
        | {"longitude": (west + (east - west) * minute / minutes + 180) % 360 - 180}
        | {
            "latitude": 0.1 + bulge * arc_height,
            "baro_altitude": cruise * min(1, 3 * arc_height),
        }
        for minute, arc_height in enumerate(arc)
    ]


def make_normal_flights(count, prefix="usual", bulge=0.0, **flight_kwargs):
    rng = Random(count)
    return [
        point
        for index in range(count)
        for point in make_flight(
            f"{prefix}{index}",
            index * HOUR // 2,
            bulge=bulge + rng.gauss(0, 0.03),
            **flight_kwargs,
        )
    ]


def test_waypoints_are_evenly_spaced_despite_time_slices_outliers_and_consecutive_trips(
    spark,
):
    outbound = make_flight("a1", start=5 * HOUR + 1800, west=0.0, east=8.0)
    inbound = make_flight("a1", start=5 * HOUR + 1800 + 64 * 60, west=8.0, east=0.0)
    outbound[3]["latitude"] = 60.0
    shapes = collect_dicts(
        flight_shapes(create_df(spark, outbound + inbound[1:])).orderBy(
            "departure.event_time"
        )
    )
    longitudes = [
        waypoint["longitude"] for shape in shapes for waypoint in shape["waypoints"]
    ]
    assert longitudes == pytest.approx(
        [*range(1, PATH_SEGMENTS), *range(PATH_SEGMENTS - 1, 0, -1)], abs=0.01
    )


def test_flags_and_classifies_injected_anomalies(spark):
    anomalies = {
        "path": make_flight("path", bulge=1.5),
        "altitude": make_flight("altitude", cruise=5_000.0),
        "speed": make_flight("speed", speed=150.0),
        "duration": make_flight("duration", minutes=90),
    }
    missing_telemetry = [
        point | {"velocity": None, "baro_altitude": math.nan}
        for point in make_flight("silent")
    ]
    rows = (
        make_normal_flights(20)
        + missing_telemetry
        + make_flight("rare", west=10.0, east=18.0)
        + sum(anomalies.values(), [])
    )
    scores = {
        row["icao24"]: row
        for row in collect_dicts(score_flights(flight_shapes(create_df(spark, rows))))
    }

    assert {
        name: row["worst_aspect"] for name, row in scores.items() if row["unusual"]
    } == {n: n for n in anomalies}
    assert (
        scores["usual0"]["route_flights"] == 25
        and scores["usual0"]["route_weight"] > 0.95
    )
    assert (scores["rare"]["route_flights"], scores["rare"]["route_weight"]) == (1, 0)
    assert scores["silent"]["speed_score"] is None and scores["silent"]["score"] < 1


def test_route_baseline_gains_weight_gradually_with_flight_count(spark):
    rows = make_normal_flights(150)
    for count in range(5, 11):
        rows += make_normal_flights(
            count,
            f"low{count}-",
            west=10.0 * count,
            east=10.0 * count + 8,
            cruise=6_000.0,
        )
    scored = (
        score_flights(flight_shapes(create_df(spark, rows)))
        .filter("icao24 LIKE 'low%-0'")
        .orderBy("route_flights")
    )
    scores = [row["altitude_score"] for row in collect_dicts(scored)]
    assert len(scores) == 6 and all(
        0.7 * previous < current < previous for previous, current in pairwise(scores)
    )


def test_corridors_distinguish_paths_and_directions(spark):
    rows = make_normal_flights(12) + make_normal_flights(7, "north", bulge=2.0)
    rows += make_normal_flights(5, "back", west=184.0, east=176.0)
    reverse, north, direct = collect_dicts(
        route_corridors(flight_shapes(create_df(spark, rows))).orderBy("flights")
    )

    assert [(row["flights"], row["aircraft"]) for row in (direct, north, reverse)] == [
        (12, 12),
        (7, 7),
        (5, 5),
    ]
    assert (direct["from_longitude"], reverse["from_longitude"]) == pytest.approx(
        (176, -176)
    )
    assert direct["length_km"] == pytest.approx(great_circle_km(0, 0, 0, 8), rel=0.01)
    assert north["length_km"] > 1.1 * direct["length_km"]
    vertices = re.fullmatch(r"LINESTRING \((.*)\)", direct["typical_path"])[1].split(
        ", "
    )
    assert [float(vertex.split()[0]) % 360 for vertex in vertices] == pytest.approx(
        range(176, 185), abs=0.001
    )


def test_every_trip_is_scored_and_assigned_to_a_corridor(spark, data_dir):
    trip_count = len(select(data_dir, "SELECT * FROM completed_trips"))
    scores = [
        row["score"]
        for row in collect_dicts(network.score_unusual_flights(spark, data_dir))
    ]
    assert len(scores) == trip_count and all(0 <= score < math.inf for score in scores)
    corridors = collect_dicts(network.discover_route_corridors(spark, data_dir))
    assert sum(row["flights"] for row in corridors) == trip_count > len(corridors)
    assert all(math.isfinite(row["length_km"]) for row in corridors)
