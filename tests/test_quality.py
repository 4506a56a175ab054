import math
from datetime import date

from skyledger.operators import quality
from skyledger.schemas import (
    AIRCRAFT_SCHEMA,
    DAILY_METRIC_SCHEMA,
    OBSERVATION_SCHEMA,
    POSITION_SCHEMA,
)
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    at,
    event,
    create_df,
    collect_sorted_tuples,
)


def make_fact_row(offset, icao24="a1", **fields):
    return (
        event(
            offset,
            icao24,
            event_timestamp=at(MIDNIGHT_EPOCH_SECONDS + offset),
            origin_country="X",
        )
        | fields
    )


def make_metric_row(**fields):
    return (
        dict(
            event_date=date(2024, 1, 1),
            origin_country="X",
            total_observations=1,
            active_aircraft=1,
        )
        | fields
    )


def create_table_dfs(spark, observations, positions, addresses, metrics):
    aircraft = [{"icao24": address} for address in addresses]
    table_specs = (
        (observations, OBSERVATION_SCHEMA),
        (positions, POSITION_SCHEMA),
        (aircraft, AIRCRAFT_SCHEMA),
        (metrics, DAILY_METRIC_SCHEMA),
    )
    return [create_df(spark, rows, schema) for rows, schema in table_specs]


def test_valid_tables_pass_all_checks(spark):
    valid_dfs = create_table_dfs(
        spark,
        [make_fact_row(0)],
        [make_fact_row(0)],
        ["a1", ""],
        [make_metric_row(avg_velocity=math.nan)],
    )
    assert collect_sorted_tuples(
        quality.quality_summary(quality.quality_report(*valid_dfs))
    ) == [("PASS", 0)]
    assert [
        failed_count
        for _, failed_count in collect_sorted_tuples(
            quality.layer_consistency(*valid_dfs)
        )
    ] == [0] * 5


def test_each_quality_check_detects_one_violation(spark):
    facts = [
        make_fact_row(0, None),
        make_fact_row(1, event_timestamp=None),
        make_fact_row(2, latitude=math.nan),
        make_fact_row(3, longitude=181.0),
    ]
    facts += [
        make_fact_row(4, latitude=None, longitude=None),
        make_fact_row(5),
        make_fact_row(5),
        make_fact_row(5),
    ]
    metrics = [
        make_metric_row(**{column: -1})
        for column in ("total_observations", "active_aircraft", "avg_velocity")
    ]
    report_df = quality.quality_report(
        *create_table_dfs(spark, facts, facts, [None, "a", "a"], [*metrics, {}])
    )
    assert [failed_count for _, failed_count in collect_sorted_tuples(report_df)] == [
        1
    ] * 16
    assert collect_sorted_tuples(quality.quality_summary(report_df)) == [("FAIL", 16)]


def test_each_cross_table_inconsistency_is_counted_once(spark):
    observations = [
        make_fact_row(0),
        make_fact_row(1),
        make_fact_row(1),
        make_fact_row(3, latitude=math.nan),
    ]
    positions = [
        make_fact_row(0, latitude=None),
        make_fact_row(2, "b2"),
        make_fact_row(2, "b2"),
        make_fact_row(3, latitude=math.nan),
    ]
    report_df = quality.layer_consistency(
        *create_table_dfs(
            spark, observations, positions, ["a1", "a1"], [make_metric_row()]
        )
    )
    assert [failed_count for _, failed_count in collect_sorted_tuples(report_df)] == [
        1
    ] * 5
