"""Date-range reports are consistent with reports over the full history."""

from datetime import date
from functools import partial

import pytest

from skyledger.concurrency import run_concurrently
from skyledger.jobs import reporting
from skyledger.jobs import warehouse as jobs
from skyledger.jobs.reporting import Period
from skyledger.plans import inputs
from tests.support import assert_same_rows

FIRST = date(2024, 10, 27)
LAST = date(2024, 11, 1)


def build_refined_warehouse(spark, data_dir):
    warehouse = inputs.create_warehouse(spark)
    warehouse.raw.append(inputs.raw_events(spark, data_dir))
    jobs.log_run(warehouse, jobs.refine(warehouse))
    return warehouse


@pytest.fixture(scope="module")
def warehouse(spark, sample_dir):
    return build_refined_warehouse(spark, sample_dir)


def test_date_range_time_series_matches_filtered_full_history(spark, warehouse):
    def assert_matches_full_history(report):
        full_df = report.analysis(warehouse.observations.read())
        assert_same_rows(
            report(Period(warehouse, FIRST, LAST)),
            full_df.filter(report.day().between(FIRST, LAST)),
        )

    run_concurrently(
        spark,
        [
            partial(assert_matches_full_history, report)
            for report in reporting.TIME_SERIES_REPORTS.values()
        ],
    )


def test_rows_with_null_date_fail_quality_checks_for_any_date_range(warehouse):
    quality_report = reporting.CHECKS["quality"]
    range_report_df = quality_report(Period(warehouse, date(2000, 1, 1)))
    assert (
        range_report_df.filter(
            "check LIKE '%NULL event%' AND failed_records > 0"
        ).count()
        == 3
    )
    assert_same_rows(range_report_df, quality_report(Period(warehouse)))


def test_every_report_returns_rows_from_warehouse_tables(spark, awkward_dir):
    period = Period(
        build_refined_warehouse(spark, awkward_dir), first_day=date(2024, 1, 1)
    )
    steps = [
        lambda report=report: report(period).count()
        for report in reporting.REPORTS.values()
    ]
    counts = run_concurrently(spark, steps)
    assert [name for name, count in zip(reporting.REPORTS, counts) if not count] == []
