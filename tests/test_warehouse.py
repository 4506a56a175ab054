"""Tests for warehouse refresh restarts, replays, late data and failures. The malformed input line is synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from skyledger.jobs import recovery, reporting
from skyledger.jobs import warehouse as jobs
from skyledger.plans import audits, ingestion, refresh
from skyledger.plans.catalogue import get_reference_sql
from skyledger.streaming import stages
from tests.support import (
    assert_same_rows,
    data_files,
    event,
    uncommit_last_batch,
    create_df,
    write_landing_file,
    collect_dicts,
    run_sql,
    select,
    collect_sorted_tuples,
)


def report(offset, icao24, callsign, country, altitude, speed, **fields):
    fields |= {
        "callsign": callsign,
        "origin_country": country,
        "baro_altitude": altitude,
        "velocity": speed,
    }
    return event(offset, icao24, **fields)


REPLAYED = report(0, "a1", " ab1 ", " X ", 1000, 200)
TIMELESS = report(None, "a5", "e", None, 10, 10)
VALID_REPORTS = [
    REPLAYED,
    REPLAYED,
    report(60, "a1", "ab2", "X", 2000, 100.25, latitude=90, longitude=180),
    report(0, "a2", None, "X", None, 0, latitude=-90, longitude=-180),
]
INVALID_REPORTS = [
    report(0, "a3", "c", "Y", 1, 1, latitude=90.25),
    report(0, "a3", "c", "Y", None, -5),
    report(0, "a4", "d", "Y", 1, 1, latitude=None),
    report(0, None, "d", "Y", 1, 1),
    TIMELESS,
    "not an object",
]
LATE_REPORTS = [
    TIMELESS,
    REPLAYED | {"last_contact": 1, "velocity": 999},
    report(-3600, "a1", "ab0", "X", 500, 50),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return jobs.Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path):
    return write_landing_file(
        tmp_path / "landing", "first.json", VALID_REPORTS + INVALID_REPORTS
    )


def assert_contains_all_batches(warehouse):
    assert collect_sorted_tuples(reporting.table_counts(warehouse)) == [(13, 6, 6, 4)]
    expected_aircraft = [
        ("a1", "AB2", "X"),
        ("a2", None, "X"),
        ("a3", "C", "Y"),
        ("a5", "E", None),
    ]
    assert_same_rows(warehouse.aircraft.read(), expected_aircraft)
    expected_metrics = [
        (date(2024, 1, 1), "X", 3, 2, 1500.0, None, 100.08),
        (date(2024, 1, 1), "Y", 1, 1, None, None, -5.0),
        (date(2023, 12, 31), "X", 1, 1, 500.0, None, 50.0),
        (None, None, 1, 1, 10.0, None, 10.0),
    ]
    assert_same_rows(warehouse.metrics.read(), expected_metrics)


def list_append_only_files(warehouse):
    return [
        data_files(table.path)
        for table in (warehouse.raw, warehouse.observations, warehouse.positions)
    ]


def test_valid_events_pass_quality_checks(warehouse, tmp_path):
    quality_result = jobs.refresh(
        warehouse, write_landing_file(tmp_path / "landing", "sound.json", VALID_REPORTS)
    )
    assert (
        quality_result.status,
        quality_result.failed_checks,
        quality_result.report.count(),
    ) == ("PASS", 0, 16)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replays_are_idempotent_and_late_events_update_past_days(
    spark, tmp_path, landing, file_format
):
    warehouse = jobs.Warehouse(spark, str(tmp_path / "warehouse"), file_format)
    jobs.refresh(warehouse, landing)
    write_landing_file(Path(landing), "second.json", LATE_REPORTS)
    quality_result = jobs.refresh(warehouse, landing)
    assert (quality_result.status, quality_result.failed_checks) == ("FAIL", 4)

    files_before = list_append_only_files(warehouse)
    jobs.refresh(warehouse, landing)
    assert list_append_only_files(warehouse) == files_before
    assert_contains_all_batches(warehouse)


def test_incremental_update_does_not_rewrite_unaffected_partitions(warehouse, landing):
    def update_and_list_partition_files():
        jobs.ingest(warehouse, landing)
        jobs.refine_incrementally(warehouse)
        return data_files(f"{warehouse.metrics.path}/event_date=2024-01-01")

    files_before = update_and_list_partition_files()
    write_landing_file(Path(landing), "second.json", LATE_REPORTS)
    assert update_and_list_partition_files() == files_before != {}
    assert_contains_all_batches(warehouse)


def test_all_streams_recover_from_uncommitted_last_batch(warehouse, landing):
    jobs.refresh(warehouse, landing)
    for stream in ("raw_events", "observations", "positions"):
        uncommit_last_batch(f"{warehouse.checkpoints}/{stream}")
    write_landing_file(Path(landing), "second.json", LATE_REPORTS)
    jobs.refresh(warehouse, landing)
    assert_contains_all_batches(warehouse)


def test_refresh_completes_partially_written_batch(warehouse, landing):
    recovery.interrupt_refresh(warehouse, landing)
    assert (
        warehouse.observations.read().count() == 5 and not warehouse.positions.exists()
    )
    assert not Path(warehouse.checkpoints, "observations/commits/0").exists()
    [data_file] = Path(warehouse.observations.path, "utc_day=2024-01-01").glob(
        "*.parquet"
    )
    data_file.unlink()

    write_landing_file(Path(landing), "second.json", LATE_REPORTS)
    jobs.refresh(warehouse, landing, files_per_batch=1)
    assert_contains_all_batches(warehouse)


def test_failed_stage_blocks_downstream_stages(warehouse, landing, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(stages, "merge_events", fail)
    for job in (jobs.refresh, recovery.interrupt_refresh):
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job(warehouse, landing)
    assert warehouse.raw.read().count() == 10
    assert not any(
        table.exists()
        for table in (warehouse.positions, warehouse.metrics, warehouse.quality)
    )


def test_retried_write_tasks_do_not_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    stages.merge_events(
        create_df(spark, [event(offset) for offset in range(100)]),
        warehouse.observations,
    )
    flaky_stream = warehouse.observations.stream().mapInArrow(
        fail_first_attempt, warehouse.observations.schema
    )
    stages.append_positions(
        flaky_stream, warehouse.positions, f"{warehouse.checkpoints}/positions"
    )
    assert warehouse.positions.read().count() == 100


def test_refresh_quality_report_matches_reference_sql(spark, data_dir, folder_of):
    raw_dir = folder_of(
        raw_events=collect_dicts(
            run_sql(data_dir, get_reference_sql(ingestion.ingest_landing_files))
        )
    )
    observations = select(raw_dir, "FROM cleaned")
    refined_dir = folder_of(
        stored_observations=observations,
        stored_positions=observations,
        stored_aircraft=select(raw_dir, "FROM newest"),
        stored_metrics=select(raw_dir, "FROM metrics"),
    )
    assert_same_rows(
        refresh.refresh_all_tables(spark, data_dir),
        run_sql(refined_dir, get_reference_sql(audits.quality_report)),
    )


def test_snapshots_to_dashboard_matches_reference_sql(spark, data_dir, folder_of):
    raw_dir = folder_of(
        raw_events=collect_dicts(
            run_sql(data_dir, get_reference_sql(ingestion.publish_snapshot_events))
        )
    )
    dashboard_sql = """
        SELECT event_timestamp::DATE, count(*), count(DISTINCT icao24), count(DISTINCT origin_country),
            round(avg(velocity)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE,
            round(avg(baro_altitude)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        FROM cleaned GROUP BY ALL
    """
    expected = [tuple(row.values()) for row in select(raw_dir, dashboard_sql)]
    assert_same_rows(refresh.snapshots_to_dashboard(spark, data_dir), expected)
