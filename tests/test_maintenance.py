"""Maintenance jobs are idempotent and avoid unnecessary writes."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from skyledger.functions.epoch import DAY
from skyledger.jobs import maintenance
from skyledger.jobs import warehouse as jobs
from skyledger.operators import cleaning
from skyledger.operators.landing_audit import explode_file_lines
from skyledger.plans import ingestion, inputs
from skyledger.plans.catalogue import get_reference_sql
from skyledger.schemas import AIRCRAFT_SCHEMA, DAILY_METRIC_SCHEMA, LANDED_EVENT_SCHEMA
from skyledger.sources import landing
from skyledger.sources.datasets import read_dataset, stream_dataset
from skyledger.sources.tables import Table
from skyledger.streaming.stages import merge_events
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    assert_same_rows,
    at,
    data_files,
    event,
    create_df,
    write_landing_file,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def warehouse(spark):
    return inputs.create_warehouse(spark)


def read_lines_by_day(spark, data_dir):
    """Return each file's non-blank lines, grouped by landing date. Files with none are skipped."""
    lines_by_day = defaultdict(list)
    for file in collect_dicts(read_dataset(spark, data_dir, "landing_files")):
        if lines := [line for line in file["file_text"].split("\n") if line.strip(" ")]:
            lines_by_day[file["landed_at"].date()].append(lines)
    return lines_by_day


@pytest.mark.parametrize(
    "job",
    [
        maintenance.backfill_observations,
        lambda warehouse, events_df: merge_events(events_df, warehouse.observations),
    ],
    ids=["backfill", "merge"],
)
def test_backfill_and_merge_are_idempotent(spark, awkward_dir, warehouse, job):
    events_df = inputs.raw_events(spark, awkward_dir)
    job(warehouse, events_df)
    first_result = warehouse.observations.read().toArrow()
    job(warehouse, events_df.repartition(3))
    assert first_result.num_rows > 0
    assert_same_rows(warehouse.observations.read(), first_result)


@pytest.mark.parametrize("refine", [jobs.refine, jobs.refine_incrementally])
def test_backfill_between_refreshes_keeps_one_position_per_observation(
    spark, warehouse, refine
):
    for speed in (1.0, 2.0):
        warehouse.raw.append(
            create_df(spark, [event(0, last_contact=int(speed), velocity=speed)])
        )
        refine(warehouse)
    maintenance.backfill_observations(warehouse)
    assert collect_sorted_tuples(warehouse.positions.read().select("velocity")) == [
        (2.0,)
    ]

    reopened = jobs.Warehouse(spark, warehouse.root)
    reopened.raw.append(create_df(spark, [event(0), event(60, velocity=4.0)]))
    refine(reopened)
    assert collect_sorted_tuples(reopened.positions.read().select("velocity")) == [
        (2.0,),
        (4.0,),
    ]
    assert collect_sorted_tuples(
        reopened.metrics.read().select("total_observations", "avg_velocity")
    ) == [(2, 3.0)]


def test_late_backfill_failure_leaves_tables_unchanged(spark, warehouse, monkeypatch):
    warehouse.raw.append(create_df(spark, [event(0)]))
    jobs.refine(warehouse)
    monkeypatch.setattr(jobs, "rebuild_aircraft", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        maintenance.backfill_observations(
            warehouse, create_df(spark, [event(1), event(2)])
        )
    for instance in (warehouse, jobs.Warehouse(spark, warehouse.root)):
        assert (
            instance.observations.read().count()
            == instance.positions.read().count()
            == 1
        )


def test_rejects_from_same_day_batches_are_quarantined_exactly_once(spark, warehouse):
    source_table = Table(spark, f"{warehouse.root}/feed", LANDED_EVENT_SCHEMA)
    for offsets in ([0, 0], [0, 1], []):
        source_table.append(
            create_df(
                spark,
                [
                    event(offset, None, landed_at=at(MIDNIGHT_EPOCH_SECONDS))
                    for offset in offsets
                ],
                LANDED_EVENT_SCHEMA,
            )
        )
        maintenance.quarantine_rejects(warehouse, source_table.stream())
    assert collect_sorted_tuples(warehouse.quarantine.read().select("event_time")) == [
        (MIDNIGHT_EPOCH_SECONDS,)
    ] * 3 + [(MIDNIGHT_EPOCH_SECONDS + 1,)]


def test_aircraft_upsert_is_idempotent(spark, warehouse):
    existing_rows = [
        {"icao24": "a1", "callsign": "OLD"},
        {"icao24": "retired", "callsign": " kept "},
        {},
    ]
    warehouse.aircraft.replace(create_df(spark, existing_rows, AIRCRAFT_SCHEMA))
    events_df = create_df(
        spark,
        [
            event(0, callsign="older"),
            event(1, callsign=None),
            event(0, "b2", callsign="new"),
        ],
    )
    for expected_outcomes in (["updated", "inserted", "unchanged"], ["unchanged"] * 3):
        assert [
            row[-1]
            for row in collect_sorted_tuples(
                maintenance.upsert_aircraft(events_df, warehouse.aircraft)
            )
        ] == expected_outcomes
        callsigns_df = warehouse.aircraft.read().select("icao24", "callsign")
        assert collect_sorted_tuples(callsigns_df) == [
            ("a1", None),
            ("b2", "NEW"),
            ("retired", " kept "),
        ]


def test_only_partitions_with_new_observations_are_rewritten(spark, warehouse):
    days = [date(2024, 1, 1), date(2024, 1, 2), None]
    old_rows = [{"event_date": day, "origin_country": "old"} for day in days]
    warehouse.metrics.replace(create_df(spark, old_rows, DAILY_METRIC_SCHEMA))
    replayed_partition = Path(warehouse.metrics.path, "event_date=2024-01-01")
    files_before = data_files(replayed_partition)
    existing_df = cleaning.observations(
        create_df(spark, [event(0), event(DAY), event(None)])
    )
    for _ in range(2):
        events_df = create_df(spark, [event(0), event(DAY + 1), event(10**12)])
        maintenance.recompute_affected_metrics(
            events_df, existing_df, warehouse.metrics
        )
        actual_df = warehouse.metrics.read().select(
            "event_date", "origin_country", "total_observations"
        )
        assert_same_rows(
            actual_df, [(days[0], "old", None), (days[1], None, 2), (None, None, 2)]
        )
    assert data_files(replayed_partition) == files_before


def test_compaction_report_matches_input_statistics(spark, data_dir):
    lines_by_day = read_lines_by_day(spark, data_dir)
    report = collect_sorted_tuples(ingestion.compact_landing_files(spark, data_dir))
    assert {row[0] for row in report} == set(lines_by_day)
    for day, *stats, archive_file_count in report:
        lines = sum(lines_by_day[day], [])
        assert stats == [
            len(lines_by_day[day]),
            len(lines),
            len(set(lines)),
            len("".join(lines).encode()),
        ]
        assert 1 <= archive_file_count <= len(lines_by_day[day])


def test_compaction_is_idempotent_and_preserves_source_files(
    spark, awkward_dir, tmp_path
):
    landing_dir = inputs.create_landing_folder(spark, awkward_dir)
    archive_dir = str(tmp_path / "archive")
    files_before = data_files(landing_dir)
    for _ in range(2):
        maintenance.compact_lines(landing.stream_lines(spark, landing_dir), archive_dir)
    expected = [
        (day, line)
        for day, files in read_lines_by_day(spark, awkward_dir).items()
        for line in sum(files, [])
    ]
    assert_same_rows(
        maintenance.read_archive(spark, archive_dir).drop("archive_file"), expected
    )
    assert data_files(landing_dir) == files_before != {}


def test_compaction_appends_to_partition_after_earlier_source_files_are_deleted(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    archive_dir = str(tmp_path / "archive")
    for name in ("morning.json", "afternoon.json"):
        maintenance.compact_lines(
            landing.stream_lines(
                spark, write_landing_file(landing_dir, name, [event()])
            ),
            archive_dir,
        )
        (landing_dir / name).unlink()
    assert maintenance.read_archive(spark, archive_dir).count() == 2


def test_archive_preserves_leading_byte_order_mark(spark, folder_of):
    file = {
        "file_name": "a.json",
        "landed_at": at(MIDNIGHT_EPOCH_SECONDS),
        "file_text": '\ufeff{"a":1}\n{"a":1}',
    }
    report_df = ingestion.compact_landing_files(spark, folder_of(landing_files=[file]))
    assert collect_sorted_tuples(report_df) == [(date(2024, 1, 1), 1, 2, 2, 17, 1)]


def test_archive_ingestion_matches_landing_file_ingestion(
    spark, sample_dir, warehouse, tmp_path
):
    maintenance.compact_lines(
        explode_file_lines(stream_dataset(spark, sample_dir, "landing_files")),
        str(tmp_path),
    )
    jobs.ingest(warehouse, str(tmp_path))
    assert_same_rows(
        warehouse.raw.read(),
        run_sql(sample_dir, get_reference_sql(ingestion.ingest_landing_files)),
    )
