"""Retention tests: expired partitions are archived once, keep their aggregates and do not affect later refreshes."""

import shutil
import uuid
from datetime import date
from pathlib import Path

import pytest

from skyledger import cli
from skyledger.functions.epoch import DAY
from skyledger.jobs import maintenance, reporting
from skyledger.jobs import warehouse as jobs
from tests.support import (
    assert_same_rows,
    data_files,
    event,
    create_df,
    collect_sorted_tuples,
)

OLD_DAY = date(2024, 1, 1)
KEPT_DAY = date(2024, 1, 2)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with two observations on ``OLD_DAY``, one on ``KEPT_DAY`` and one with a null date."""
    seeded_warehouse = jobs.Warehouse(spark, str(tmp_path))
    seeded_warehouse.raw.append(
        create_df(spark, [event(0, "retired"), event(DAY - 1), event(DAY), event(None)])
    )
    jobs.refine(seeded_warehouse)
    return seeded_warehouse


def sizes(warehouse):
    return [
        table.read().count()
        for table in (warehouse.observations, warehouse.positions, warehouse.archive)
    ]


def assert_summaries(warehouse, kept_observations):
    totals = warehouse.metrics.read().select("event_date", "total_observations")
    assert_same_rows(totals, [(OLD_DAY, 2), (KEPT_DAY, kept_observations), (None, 1)])
    assert collect_sorted_tuples(warehouse.aircraft.read().select("icao24")) == [
        ("a1",),
        ("retired",),
    ]


@pytest.mark.parametrize(
    "refine",
    [jobs.refine, jobs.refine_incrementally, maintenance.backfill_observations],
)
def test_later_runs_skip_deleted_expired_partitions(spark, warehouse, refine):
    assert maintenance.expire_days(warehouse, KEPT_DAY) == [OLD_DAY]
    for table in (warehouse.observations, warehouse.positions):
        shutil.rmtree(Path(table.path, f"utc_day={OLD_DAY}"))
    reopened = jobs.Warehouse(spark, warehouse.root)
    reopened.raw.append(
        create_df(spark, [event(DAY - 1), event(5, "too late"), event(DAY + 1)])
    )
    refine(reopened)
    assert sizes(reopened) == [3, 3, 2]
    assert_summaries(reopened, kept_observations=2)

    database = f"expiry_{uuid.uuid4().hex}"
    reopened.register(database)
    assert (
        spark.table(f"{database}.observations").count()
        == spark.table(f"{database}.positions").count()
        == 3
    )


def test_interrupted_expiry_completes_on_retry_without_rewriting_active_files(
    spark, warehouse, monkeypatch
):
    all_observations = warehouse.observations.read().toArrow()
    active_paths = (
        warehouse.observations.path,
        warehouse.positions.path,
        f"{warehouse.metrics.path}/event_date={KEPT_DAY}",
    )
    files_before = list(map(data_files, active_paths))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs.Warehouse, "keep_from", lambda *_: 1 / 0)
        maintenance.expire_days(warehouse, KEPT_DAY)
    assert_same_rows(
        jobs.Warehouse(spark, warehouse.root).observations.read(), all_observations
    )

    assert [
        maintenance.expire_days(warehouse, day) for day in (KEPT_DAY, KEPT_DAY, OLD_DAY)
    ] == [[OLD_DAY], [], []]
    assert sizes(warehouse) == [2, 2, 2]
    assert_same_rows(
        warehouse.observations.read().union(warehouse.archive.read()), all_observations
    )
    assert list(map(data_files, active_paths)) == files_before


def test_cli_expires_all_dated_partitions_and_checks_exclude_them(
    spark, warehouse, capsys
):
    cli.main(
        ["expire", "--warehouse", warehouse.root, "--first-kept-day", "2030-01-01"]
    )
    assert capsys.readouterr().out.splitlines() == [
        f"expired {OLD_DAY}",
        f"expired {KEPT_DAY}",
    ]
    reopened = jobs.Warehouse(spark, warehouse.root)
    jobs.refine(reopened)
    assert sizes(reopened) == [1, 1, 3]
    assert_summaries(reopened, kept_observations=1)
    assert [table.count() for table in reporting.Period(reopened).checked_tables] == [
        1,
        1,
        2,
        1,
    ]
