"""Refresh Spark catalog tables from an existing raw table."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from skyledger import schemas
from skyledger.concurrency import run_concurrently
from skyledger.operators import marts
from skyledger.sources.catalog import CatalogTable
from skyledger.sources.tables import by_timestamp_day, by_epoch_seconds_day
from skyledger.streaming import stages
from skyledger.streaming.runner import StageRun


@dataclass(frozen=True)
class TableNames:
    """Names of the source table and the four target tables. Their databases must already exist."""

    raw: str = "bronze.flight_events"
    observations: str = "silver.flight_events"
    positions: str = "gold.flight_positions"
    metrics: str = "gold.flight_metrics"
    aircraft: str = "gold.dim_aircraft"


def refresh_named_tables(
    spark: SparkSession,
    table_names: TableNames,
    checkpoint_root: str,
    files_per_batch: int | None = None,
) -> dict[str, StageRun]:
    """Append new observations and positions, and rebuild the metrics and aircraft. Returns the append stage runs.

    Missing target tables are created, with observations and positions partitioned by an extra ``utc_day`` column.
    """
    events = CatalogTable(spark, table_names.raw, schemas.EVENT_SCHEMA).stream(
        files_per_batch
    )
    observations = CatalogTable(
        spark,
        table_names.observations,
        schemas.OBSERVATION_SCHEMA,
        by_epoch_seconds_day("event_time"),
    )
    positions = CatalogTable(
        spark,
        table_names.positions,
        schemas.POSITION_SCHEMA,
        by_timestamp_day("event_timestamp"),
    )
    metrics = CatalogTable(spark, table_names.metrics, schemas.DAILY_METRIC_SCHEMA)
    aircraft = CatalogTable(spark, table_names.aircraft, schemas.AIRCRAFT_SCHEMA)
    for table in (observations, positions, metrics, aircraft):
        table.create()

    observations_run = stages.append_observations(
        events, observations, f"{checkpoint_root}/observations"
    )
    gold_stages = [
        lambda: stages.append_positions(
            observations.stream(files_per_batch),
            positions,
            f"{checkpoint_root}/positions",
        ),
        lambda: metrics.replace(marts.daily_metrics(observations.read())),
        lambda: aircraft.replace(marts.aircraft(observations.read())),
    ]
    return {
        "observations": observations_run,
        "positions": run_concurrently(spark, gold_stages)[0],
    }
