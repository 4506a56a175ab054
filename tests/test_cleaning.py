import math

import pytest

from skyledger.operators import cleaning, marts
from skyledger.plans import dashboard, inputs
from skyledger.schemas import AIRCRAFT_SCHEMA, EVENT_SCHEMA, OBSERVATION_KEY
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    assert_same_rows,
    event,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)


def test_accepts_boundary_coordinates_and_reports_rejection_reasons(spark):
    valid = [event(latitude=90.0, longitude=-180.0), event(None, "")]
    rejected = {
        "null_icao24,null_latitude,invalid_longitude": event(
            0, None, latitude=None, longitude=math.nan
        ),
        "invalid_latitude,null_longitude": event(latitude=90.25, longitude=None),
    }
    events = create_df(spark, [*valid, *rejected.values()])
    assert_same_rows(cleaning.valid_reports(events), create_df(spark, valid))
    assert [
        row["reasons"] for row in collect_dicts(cleaning.rejected_events(events))
    ] == list(rejected)


def test_dedup_keeps_latest_valid_report_and_breaks_ties_by_greatest_raw_values(spark):
    duplicate_pairs = [
        ({"last_contact": 2, "callsign": "a"}, {"last_contact": 1, "callsign": "b"}),
        ({"last_contact": 1}, {"last_contact": None}),
        ({"last_contact": 1}, {"last_contact": 2, "latitude": 91.0}),
        ({"callsign": "a"}, {"callsign": " z"}),
        ({"callsign": "\U0001f6e9"}, {"callsign": "￮"}),
        ({"velocity": math.nan}, {"velocity": math.inf}),
        ({"on_ground": True, "velocity": 1.0}, {"velocity": 2.0}),
    ]
    rows = [
        event(offset, squawk=label, **fields)
        for offset, pair in enumerate(duplicate_pairs)
        for label, fields in zip(["first", "second"], pair)
    ]
    for ordered_rows in (rows, rows[::-1]):
        assert collect_sorted_tuples(
            cleaning.observations(create_df(spark, ordered_rows)).select("squawk")
        ) == [("first",)] * len(duplicate_pairs)


def test_trims_only_spaces_and_leaves_icao24_unchanged(spark):
    rows = [
        event(0, " A1", callsign=" ab1 ", origin_country=" x "),
        event(0, "a1", callsign="\tß", origin_country=" "),
    ]
    actual = cleaning.observations(create_df(spark, rows)).select(
        *AIRCRAFT_SCHEMA.names
    )
    assert_same_rows(actual, [(" A1", "AB1", "x"), ("a1", "\tSS", "")])


@pytest.mark.parametrize("fields", [[], ["origin_country"], ["latitude", "on_ground"]])
def test_column_pruning_preserves_values(spark, awkward_dir, fields):
    full = inputs.observations(spark, awkward_dir)
    pruned = inputs.observations(spark, awkward_dir, fields)
    assert_same_rows(
        pruned.select(*OBSERVATION_KEY, *fields), full.select(*OBSERVATION_KEY, *fields)
    )


def test_dedup_against_existing_keys_is_null_safe(spark):
    existing = create_df(spark, [event(None), event(0), event(0)])
    events = create_df(
        spark, [event(None), event(0), event(1), event(1), event(None, "b")]
    )
    actual = cleaning.get_new_observations(events, existing)
    assert_same_rows(
        actual.select(*OBSERVATION_KEY),
        [(MIDNIGHT_EPOCH_SECONDS + 1, "a1"), (None, "b")],
    )


def test_averages_round_half_away_from_zero(spark):
    rows = [
        event(0, velocity=0.25, baro_altitude=-0.25),
        event(1, velocity=0.0, baro_altitude=0.0),
    ]
    [actual] = collect_dicts(marts.daily_metrics(create_df(spark, rows)))
    assert (
        actual["avg_velocity"],
        actual["avg_baro_altitude"],
        actual["avg_geo_altitude"],
    ) == (0.13, -0.13, None)


def test_salted_dimension_join_matches_broadcast_join(spark, awkward_dir):
    observations = inputs.observations(spark, awkward_dir)
    positions = marts.positions(observations)
    dimension = marts.aircraft(observations).filter("icao24 != 'a1'")
    salted = marts.join_aircraft_dimension(positions, dimension, broadcast_limit=0)
    assert_same_rows(salted, marts.join_aircraft_dimension(positions, dimension))
    assert salted.count() == positions.count()


def test_preview_returns_ten_unmodified_raw_rows(spark, awkward_dir):
    raw_rows = set(
        map(
            repr,
            collect_sorted_tuples(
                inputs.raw_events(spark, awkward_dir).select(*EVENT_SCHEMA.names)
            ),
        )
    )
    preview_rows = collect_sorted_tuples(
        dashboard.preview_raw_events(spark, awkward_dir)
    )
    assert len(preview_rows) == 10 and set(map(repr, preview_rows)) <= raw_rows
