"""Test that live tables converge to the same result regardless of batching, ordering, duplicates or interruptions."""

import math
import shutil

import pytest

from skyledger.functions.epoch import DAY
from skyledger.jobs.live import LIVE_TABLES, create_live_table
from skyledger.plans import inputs, live, refresh
from skyledger.schemas import LANDED_EVENT_SCHEMA
from skyledger.sources.datasets import read_dataset
from skyledger.sources.tables import Table
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    assert_same_rows,
    at,
    data_files,
    event,
    create_df,
)

REFERENCE_QUERIES = {
    "latest_positions": live.stream_latest_positions,
    "daily_metrics": refresh.daily_metrics,
    "traffic_windows": live.stream_traffic_windows,
    "tracking_sessions": live.stream_tracking_sessions,
    "emergency_alerts": live.stream_emergency_alerts,
    "feed_quality": live.stream_quality_monitor,
}


def apply(spark, table, events):
    table.apply(table.prepare(create_df(spark, events)), batch_number=0)


def get_rewritten_partitions(table, files_before):
    return {
        path.split("/")[0]
        for path, _ in files_before.items() ^ data_files(table.table.path).items()
    }


def test_late_event_merges_sessions_and_rewrites_only_its_partition(spark):
    table = create_live_table(inputs.create_warehouse(spark), "tracking_sessions")
    offsets = range(0, 4 * DAY, 900)
    late_offset = DAY + 900
    isolated_offset = 9 * DAY
    other_sessions = [
        (f"b{index}", day * DAY, day * DAY, 1)
        for index in range(20)
        for day in range(5)
    ]
    events = [
        event(offset) for offset in [*offsets, isolated_offset] if offset != late_offset
    ]
    apply(
        spark,
        table,
        events + [event(offset, icao24) for icao24, offset, _, _ in other_sessions],
    )
    assert table.read().count() == 3 + len(other_sessions)
    files_before = data_files(table.table.path)

    apply(spark, table, [event(late_offset), event(0), event(3 * DAY, "b1")])
    sessions = [
        ("a1", 0, offsets[-1], len(offsets)),
        ("a1", isolated_offset, isolated_offset, 1),
        *other_sessions,
    ]
    assert_same_rows(
        table.read(),
        [
            (
                icao24,
                at(MIDNIGHT_EPOCH_SECONDS + start),
                at(MIDNIGHT_EPOCH_SECONDS + end),
                count,
            )
            for icao24, start, end, count in sessions
        ],
    )
    assert get_rewritten_partitions(table, files_before) == {"utc_day=2024-01-02"}


def test_rewrites_only_buckets_with_newer_positions(spark):
    table = create_live_table(
        inputs.create_warehouse(spark), "latest_positions", buckets=5
    )
    events = [
        event(offset, f"a{index}", velocity=math.nan)
        for index in range(50)
        for offset in (0, 60)
    ]
    apply(spark, table, events)
    files_before = data_files(table.table.path)
    apply(spark, table, events[:75])
    assert len(files_before) == 5 and not get_rewritten_partitions(table, files_before)
    apply(spark, table, [*events, event(120)])
    assert len(get_rewritten_partitions(table, files_before)) == 1


def test_upserts_newer_report_and_rewrites_only_its_partition(spark):
    table = create_live_table(inputs.create_warehouse(spark), "daily_metrics")
    apply(
        spark,
        table,
        [event(0, origin_country="X", last_contact=1), event(DAY, origin_country="X")],
    )
    next_day_partition = f"{table.table.path}/event_date=2024-01-02"
    files_before = data_files(next_day_partition)
    apply(spark, table, [event(0, origin_country="Y", last_contact=2)])
    assert_same_rows(
        table.read().select("origin_country", "total_observations"),
        [("Y", 1), ("X", 1)],
    )
    assert data_files(next_day_partition) == files_before != {}
