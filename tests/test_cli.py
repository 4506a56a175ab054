"""End-to-end CLI tests, from snapshot ingestion to reporting."""

import shlex
from datetime import date

import pytest

from skyledger.cli import main
from skyledger.functions.epoch import DAY
from skyledger.plans.catalogue import get_named_queries
from tests.support import save_snapshot, collect_sorted_tuples


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Load three snapshots into a warehouse and return a CLI runner that expands ``~`` to the temporary root."""
    root = tmp_path_factory.mktemp("cli")

    def run_command(command):
        main(shlex.split(command.replace("~", str(root))))

    for offset, addresses in [(0, "ab"), (60, "a"), (DAY, "bcd")]:
        save_snapshot(root / "snapshots", offset, addresses)
    run_command(
        "publish --snapshots ~/snapshots --topic ~/topic --checkpoint ~/published"
    )
    run_command("land --topic ~/topic --landing ~/landing --checkpoint ~/landed")
    run_command("refresh --landing ~/landing --warehouse ~/warehouse")
    return run_command


@pytest.fixture
def output_of(spark, run, tmp_path_factory):
    def run_and_collect(command, *columns):
        output_dir = tmp_path_factory.mktemp("output") / "rows"
        run(f"{command} --output {output_dir}")
        return collect_sorted_tuples(
            spark.read.parquet(str(output_dir)).select(*columns or "*")
        )

    return run_and_collect


def test_update_and_backfill_after_refresh_are_noops_and_checks_pass(
    run, output_of, capsys
):
    run("update --landing ~/landing --warehouse ~/warehouse")
    assert "observations: read 0 rows, wrote 0" in capsys.readouterr().out
    run_log = output_of(
        "report run_log --warehouse ~/warehouse", "run_number", "rows_written"
    )
    assert run_log == [(1, 6)] * 3 + [(2, 0)] * 3
    run("backfill --warehouse ~/warehouse")
    run("check --warehouse ~/warehouse")
    assert "PASS: 0 failed checks" in capsys.readouterr().out
    assert output_of("report table_counts --warehouse ~/warehouse") == [(6, 6, 6, 4)]


def test_check_fails_on_missing_warehouse(run):
    with pytest.raises(SystemExit, match="No warehouse"):
        run("check --warehouse ~/elsewhere")


def test_reports_filter_by_date_range(output_of):
    assert output_of("report kpis --warehouse ~/warehouse --last-day 2024-01-01") == [
        (3, 2, 1, 200.0, 1000.0)
    ]
    addresses = output_of(
        "report recent_positions --warehouse ~/warehouse --first-day 2024-01-02",
        "icao24",
    )
    assert addresses == [("b",), ("c",), ("d",)]


@pytest.mark.parametrize("name, checks", [("quality", 16), ("layer_consistency", 5)])
def test_checks_pass_when_filtered_to_latest_day(output_of, name, checks):
    failures = output_of(
        f"report {name} --warehouse ~/warehouse --first-day 2024-01-02",
        "failed_records",
    )
    assert failures == [(0,)] * checks


def test_tables_are_queryable_directly_and_via_catalog(spark, run, output_of):
    statement = "SELECT count(*) AS n FROM {0}positions JOIN {0}aircraft USING (icao24) WHERE callsign = 'A1'"
    assert output_of(f'sql "{statement.format("")}" --warehouse ~/warehouse') == [(2,)]
    run("register traffic --warehouse ~/warehouse")
    assert collect_sorted_tuples(
        spark.newSession().sql(statement.format("traffic."))
    ) == [(2,)]


def test_follow_updates_live_tables_from_topic(output_of):
    metrics = output_of(
        "follow daily_metrics --topic ~/topic --warehouse ~/warehouse",
        "event_date",
        "active_aircraft",
    )
    assert metrics == [(date(2024, 1, 1), 2), (date(2024, 1, 2), 3)]
    hourly_counts = output_of(
        "follow feed_quality --topic ~/topic --warehouse ~/warehouse", "accepted_rows"
    )
    assert sum(accepted for (accepted,) in hourly_counts) == 6


def test_audits_and_compacts_landing_directory(run, output_of):
    drift = output_of(
        "audit schema_drift --landing ~/landing", "declared", "line_count"
    )
    assert drift == [(True, 6)] * 15
    assert output_of("audit replayed_files --landing ~/landing") == []
    assert output_of("audit inventory --landing ~/landing") != []
    run("compact --landing ~/landing --archive ~/archive")
    assert output_of(
        "sql 'SELECT count(*) AS n FROM text.`~/archive`' --warehouse ~/warehouse"
    ) == [(6,)]


def test_lists_and_runs_named_queries(run, capsys, sample_dir):
    capsys.readouterr()
    run("queries")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_named_queries())
    run(f"query quality_verdict --data {sample_dir}")
    assert "FAIL" in capsys.readouterr().out
