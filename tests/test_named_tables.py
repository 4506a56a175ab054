from dataclasses import astuple

import pytest

from skyledger.cli import main
from skyledger.functions.epoch import DAY
from skyledger.jobs.named_tables import TableNames, refresh_named_tables
from skyledger.operators import cleaning, marts
from skyledger.plans import refresh
from tests.support import event, create_df, select, collect_sorted_tuples


def make_table_names(spark, database):
    spark.sql(f"CREATE DATABASE {database}")
    return TableNames(
        *(f"{database}.{name.replace('.', '_')}" for name in astuple(TableNames()))
    )


def test_refresh_is_incremental_and_preserves_existing_target_rows(
    spark, tmp_path, capsys
):
    names = make_table_names(spark, "incremental")
    cleaning.observations(create_df(spark, [event(0), event(None)])).write.saveAsTable(
        names.observations
    )

    def append_and_refresh(*offsets):
        create_df(spark, map(event, offsets)).write.saveAsTable(
            names.raw, mode="append"
        )
        return [
            run[1:]
            for run in refresh_named_tables(spark, names, str(tmp_path)).values()
        ]

    assert append_and_refresh(0, 60, 60) == [(3, 1), (3, 3)]
    assert append_and_refresh(60, None, DAY) == [(3, 1), (1, 1)]
    main(
        [
            "refine",
            "--checkpoint",
            str(tmp_path),
            *(f"--{role}={name}" for role, name in vars(names).items()),
        ]
    )
    assert "positions: read 0 rows, wrote 0" in capsys.readouterr().out
    assert [spark.newSession().table(name).count() for name in astuple(names)] == [
        6,
        4,
        4,
        3,
        1,
    ]
    assert {spark.catalog.getTable(name).tableType for name in astuple(names)} == {
        "MANAGED"
    }


def test_refresh_raises_if_streaming_sink_would_hide_existing_positions(
    spark, tmp_path
):
    names = make_table_names(spark, "occupied")
    events_df = create_df(spark, [event()])
    events_df.write.saveAsTable(names.raw)
    marts.positions(cleaning.observations(events_df)).write.saveAsTable(names.positions)
    with pytest.raises(ValueError, match="would hide them"):
        refresh_named_tables(spark, names, str(tmp_path))


def test_row_counts_after_two_refreshes_match_reference_sql(spark, data_dir):
    def query_counts(table_name, count_expr):
        first_batch_filter = "FILTER (epoch(landed_at) < epoch(TIMESTAMP '2024-10-29'))"
        [row] = select(
            data_dir,
            f"SELECT {count_expr} {first_batch_filter}, {count_expr} AS later, count(DISTINCT icao24) FROM {table_name}",
        )
        return tuple(row.values())

    counts_by_table = {
        name: tuple(counts)
        for name, *counts in collect_sorted_tuples(
            refresh.refresh_catalog_tables(spark, data_dir)
        )
    }
    key_counts = query_counts("valid_reports", "count(DISTINCT (icao24, event_time))")
    first_group_count, final_group_count, aircraft_count = counts_by_table.pop(
        "gold.flight_metrics"
    )
    assert 0 < first_group_count <= final_group_count and aircraft_count is None
    assert counts_by_table == {
        "bronze.flight_events": query_counts("raw_events", "count(*)"),
        "silver.flight_events": key_counts,
        "gold.flight_positions": key_counts,
        "gold.dim_aircraft": query_counts("valid_reports", "count(DISTINCT icao24)"),
    }
