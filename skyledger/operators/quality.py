"""Data quality checks on the stored Silver and Gold tables. Results are rows of ``check`` and ``failed_records``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_sum,
    when,
)

from skyledger.functions.epoch import timestamp_to_utc_date
from skyledger.functions.geo import in_range
from skyledger.operators.keyed import find_duplicate_keys, union_by_name
from skyledger.schemas import OBSERVATION_KEY

POSITION_KEY = ("event_timestamp", "icao24")


@dataclass(frozen=True)
class TableChecks:
    """Checks for one table, keyed by label: row-level failure conditions (``faults``) and ``unique`` keys."""

    faults: dict[str, Column]
    unique: dict[str, Sequence[str]]

    def report(self, df: DataFrame) -> DataFrame:
        """Count failures per check. Row-level checks share one scan, and uniqueness checks shuffle only the key."""
        failure_counts = {
            label: count_if(condition) for label, condition in self.faults.items()
        }
        uniqueness_results = [
            _aggregate_check_results(
                find_duplicate_keys(df, key), {label: F.count("*")}
            )
            for label, key in self.unique.items()
        ]
        return union_by_name(
            [_aggregate_check_results(df, failure_counts), *uniqueness_results]
        )


def table_checks() -> list[TableChecks]:
    """Return the checks for observations, positions, aircraft and metrics. Nulls pass the range and sign checks."""
    # The labels below are the report's public names; alerts and dashboards match on them.
    null_address_check = {"NULL ICAO24": isnull("icao24")}
    fact_checks = null_address_check | {
        "NULL event timestamp": isnull("event_timestamp"),
        "Invalid latitude": ~in_range("latitude"),
        "Invalid longitude": ~in_range("longitude"),
    }
    metric_checks = {
        "NULL event date": isnull("event_date"),
        "Negative observations": col("total_observations") < 0,
        "Negative aircraft count": col("active_aircraft") < 0,
        "Negative average velocity": col("avg_velocity") < 0,
    }
    checks_by_table = {
        "Silver": (fact_checks, {"Duplicate observations": OBSERVATION_KEY}),
        "Gold Positions": (fact_checks, {"Duplicate positions": POSITION_KEY}),
        "Dim Aircraft": (null_address_check, {"Duplicate ICAO24": ["icao24"]}),
        "Gold Metrics": (metric_checks, {}),
    }
    return [
        TableChecks(
            *(
                {f"{table} - {name}": check for name, check in group.items()}
                for group in check_groups
            )
        )
        for table, check_groups in checks_by_table.items()
    ]


def quality_report(
    observations: DataFrame,
    positions: DataFrame,
    aircraft: DataFrame,
    metrics: DataFrame,
) -> DataFrame:
    """Run the 16 completeness, validity and uniqueness checks as one query. Uniqueness checks count keys, not rows."""
    tables = observations, positions, aircraft, metrics
    return union_by_name(
        [checks.report(df) for checks, df in zip(table_checks(), tables)]
    )


def quality_summary(report: DataFrame) -> DataFrame:
    """Summarise a report in one row with its ``status`` (PASS or FAIL) and the number of ``failed_checks``."""
    failed_count = count_if(col("failed_records") > 0)
    return report.agg(
        when(failed_count == 0, "PASS").otherwise("FAIL").alias("status"),
        failed_count.alias("failed_checks"),
    )


def layer_consistency(
    observations: DataFrame,
    positions: DataFrame,
    aircraft: DataFrame,
    metrics: DataFrame,
) -> DataFrame:
    """Run five cross-table reconciliation checks.

    Tables are unioned and aggregated rather than joined, so duplicate keys cannot cause join fan-out.
    """
    return _compare_facts(observations, positions, aircraft).unionByName(
        _compare_totals(observations, metrics)
    )


def _compare_facts(
    observations: DataFrame, positions: DataFrame, aircraft: DataFrame
) -> DataFrame:
    def select_keyed_rows(facts: DataFrame, is_position: bool) -> DataFrame:
        valid_df = facts.filter(isnotnull("icao24") & isnotnull("event_timestamp"))
        return valid_df.select(
            *POSITION_KEY,
            "latitude",
            "longitude",
            lit(is_position).alias("is_position"),
        )

    combined_df = union_by_name(
        [select_keyed_rows(observations, False), select_keyed_rows(positions, True)]
    )
    per_key_df = combined_df.groupBy(*POSITION_KEY).agg(
        bool_or(~col("is_position")).alias("observed"),
        bool_or("is_position").alias("positioned"),
        (_has_multiple_values("latitude") | _has_multiple_values("longitude")).alias(
            "varies"
        ),
    )
    has_observation = col("observed")
    has_position = col("positioned")
    failure_conditions = {
        "observation_without_position": ~has_position,
        "position_without_observation": ~has_observation,
        "coordinates_differ": has_observation & has_position & col("varies"),
    }
    per_address_df = per_key_df.groupBy("icao24").agg(
        count_if(has_position).alias("positions"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    known_addresses = (
        aircraft.select("icao24").distinct().withColumn("listed", lit(True))
    )
    orphan_counts = {
        "position_without_aircraft": F.sum(when(isnull("listed"), col("positions")))
    }
    return _aggregate_check_results(
        per_address_df.join(known_addresses, "icao24", "left"),
        {name: F.sum(name) for name in failure_conditions} | orphan_counts,
    )


def _compare_totals(observations: DataFrame, metrics: DataFrame) -> DataFrame:
    observation_rows = observations.select(
        timestamp_to_utc_date("event_timestamp").alias("event_date"),
        "origin_country",
        lit(1).alias("counted"),
    )
    metric_totals = metrics.select(
        "event_date", "origin_country", col("total_observations").alias("stated")
    )
    daily_totals = (
        union_by_name([observation_rows, metric_totals])
        .groupBy("event_date", "origin_country")
        .agg(F.count("counted").alias("counted"), try_sum("stated").alias("stated"))
    )
    is_mismatch = (col("counted") > 0) & ~col("counted").eqNullSafe(col("stated"))
    return _aggregate_check_results(
        daily_totals, {"metric_total_differs": count_if(is_mismatch)}
    )


def _has_multiple_values(col_name: str) -> Column:
    """Return whether a column has more than one distinct value in a group, treating null as a value."""
    return ~F.min(col_name).eqNullSafe(F.max(col_name)) | F.count(col_name).between(
        1, F.count("*") - 1
    )


def _aggregate_check_results(
    df: DataFrame, failure_counts: dict[str, Column]
) -> DataFrame:
    totals = df.agg(
        *(
            coalesce(count, lit(0)).alias(label)
            for label, count in failure_counts.items()
        )
    )
    return totals.unpivot([], list(failure_counts), "check", "failed_records")
