"""Queries that build, refresh and repair the refined tables."""

import uuid
from dataclasses import astuple
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from skyledger.concurrency import run_concurrently
from skyledger.functions.epoch import utc_date, timestamp_to_utc_date
from skyledger.jobs import maintenance, recovery
from skyledger.jobs import warehouse as jobs
from skyledger.jobs.named_tables import TableNames, refresh_named_tables
from skyledger.jobs.repair import repair_table
from skyledger.operators import dashboard, history, marts, quality
from skyledger.operators.keyed import aggregate_tables_by_key, union_by_name
from skyledger.plans import inputs
from skyledger.schemas import EVENT_SCHEMA, POLL_RESPONSE_SCHEMA
from skyledger.scratch import truncate_lineage, materialise, scratch_folder
from skyledger.sources.datasets import (
    DATASETS,
    read_dataset,
    read_json_dataset,
    stream_dataset,
    stream_json_dataset,
)
from skyledger.sources.tables import Table
from skyledger.sources.topics import FolderTopic
from skyledger.streaming import stages

FIRST_REFRESH_AT = datetime(2024, 10, 29, tzinfo=UTC)
RETENTION_START_DATE = date(2024, 10, 27)


def stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, normalise and deduplicate the raw event stream; return the observation table."""
    warehouse = inputs.create_warehouse(spark)
    events = stream_dataset(spark, data_dir, "raw_events")
    stages.append_observations(
        events, warehouse.observations, f"{warehouse.checkpoints}/observations"
    )
    return warehouse.observations.read()


def backfill_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the observation table from the raw history in one batch, keeping the latest report per key."""
    return _create_backfilled_warehouse(spark, data_dir).observations.read()


def append_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the observations and stream them into the positions table; return that table."""
    warehouse = _create_backfilled_warehouse(spark, data_dir)
    jobs.append_positions(warehouse)
    return warehouse.positions.read()


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics table: observations, aircraft, mean altitudes and speed per day and country."""
    warehouse = _create_backfilled_warehouse(spark, data_dir)
    jobs.rebuild_metrics(warehouse)
    return warehouse.metrics.read()


def aircraft_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the aircraft dimension: one row per ICAO address with its latest callsign and country."""
    warehouse = _create_backfilled_warehouse(spark, data_dir)
    jobs.rebuild_aircraft(warehouse)
    return warehouse.aircraft.read()


def refresh_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five tables from the landing files; return the quality report."""
    return jobs.refresh(
        inputs.create_warehouse(spark), inputs.create_landing_folder(spark, data_dir)
    ).report


def snapshots_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from stored polls to the refined tables; return the daily dashboard KPIs."""
    warehouse = inputs.create_warehouse(spark)
    topic = FolderTopic(spark, f"{warehouse.root}/topic")
    polls = stream_json_dataset(spark, data_dir, "poll_responses")
    jobs.load_polls(warehouse, polls, topic, f"{warehouse.root}/landing")
    jobs.check_quality(warehouse)
    observations = warehouse.observations.read().withColumn(
        "event_date", utc_date("event_time")
    )
    return dashboard.compute_kpis(observations, per=["event_date"])


def refresh_after_late_data(
    spark: SparkSession, data_dir: str, first_at: datetime = FIRST_REFRESH_AT
) -> DataFrame:
    """Refresh with events landed before ``first_at``, then with late events; return before and after daily totals."""
    warehouse = inputs.create_warehouse(spark)
    early_events, late_events = _split_events_by_arrival(spark, data_dir, first_at)
    warehouse.raw.append(early_events)
    jobs.refine(warehouse)
    metrics_before = truncate_lineage(warehouse.metrics.read())
    warehouse.raw.append(late_events)
    jobs.refine(warehouse)
    positions = warehouse.positions.read().withColumn(
        "event_date", timestamp_to_utc_date("event_timestamp")
    )
    return aggregate_tables_by_key(
        ["event_date"],
        observations_before=(metrics_before, F.sum("total_observations")),
        observations_after=(warehouse.metrics.read(), F.sum("total_observations")),
        positions_after=(positions, F.count("*")),
    )


def update_after_late_data(
    spark: SparkSession, data_dir: str, first_at: datetime = FIRST_REFRESH_AT
) -> DataFrame:
    """Update the tables in two batches split at ``first_at``, recomputing only affected days; return the metrics."""
    warehouse = inputs.create_warehouse(spark)
    for batch in _split_events_by_arrival(spark, data_dir, first_at):
        warehouse.raw.append(batch)
        jobs.refine_incrementally(warehouse)
    return warehouse.metrics.read()


def recover_interrupted_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh between writing and committing a batch, restart it and count rows per aircraft."""
    warehouse = inputs.create_warehouse(spark)
    landing_dir = inputs.create_landing_folder(spark, data_dir)
    recovery.interrupt_refresh(warehouse, landing_dir)
    jobs.refresh(warehouse, landing_dir)
    return recovery.count_rows_per_aircraft(warehouse)


def merge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert raw events with new keys into a copy of the stored observations; return the merged table."""
    table = inputs.create_warehouse(spark).observations
    table.replace(read_dataset(spark, data_dir, "stored_observations"))
    stages.merge_events(inputs.raw_events(spark, data_dir), table)
    return table.read()


def upsert_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest attributes into a copy of the stored dimension; return each row with its outcome."""
    table = inputs.create_warehouse(spark).aircraft
    table.replace(read_dataset(spark, data_dir, "stored_aircraft"))
    return maintenance.upsert_aircraft(inputs.raw_events(spark, data_dir), table)


def replace_touched_metric_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored metrics and recompute only the days affected by new observations."""
    table = inputs.create_warehouse(spark).metrics
    table.replace(read_dataset(spark, data_dir, "stored_metrics"))
    stored_observations = read_dataset(spark, data_dir, "stored_observations")
    maintenance.recompute_affected_metrics(
        inputs.raw_events(spark, data_dir), stored_observations, table
    )
    return table.read()


def aircraft_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each aircraft's callsign and country."""
    table = inputs.create_warehouse(spark).aircraft_history
    table.replace(
        history.attribute_history(
            inputs.observations(spark, data_dir, marts.ATTRIBUTES)
        )
    )
    return table.read()


def quarantine_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw events that fail validation; return them with their rejection reasons."""
    warehouse = inputs.create_warehouse(spark)
    maintenance.quarantine_rejects(
        warehouse, stream_dataset(spark, data_dir, "raw_events")
    )
    return warehouse.quarantine.read()


def stage_run_log(
    spark: SparkSession, data_dir: str, first_at: datetime = FIRST_REFRESH_AT
) -> DataFrame:
    """Run the pipeline on two batches split at ``first_at``, then with no new data; return per-stage row counts."""
    warehouse = inputs.create_warehouse(spark)
    poll_table = Table(spark, f"{warehouse.root}/polls", POLL_RESPONSE_SCHEMA)
    topic = FolderTopic(spark, f"{warehouse.root}/topic")
    polls = read_json_dataset(spark, data_dir, "poll_responses")
    is_early = col("polled_at") < lit(first_at)
    for batch in (polls.filter(is_early), polls.filter(~is_early), None):
        if batch is not None:
            poll_table.append(batch)
        jobs.load_polls(
            warehouse, poll_table.stream(), topic, f"{warehouse.root}/landing"
        )
    return warehouse.run_log.read()


def refresh_catalog_tables(
    spark: SparkSession, data_dir: str, first_at: datetime = FIRST_REFRESH_AT
) -> DataFrame:
    """Refresh catalog tables in two batches split at ``first_at``; return their row counts after each refresh."""
    root = scratch_folder(spark)
    prefix = f"skyledger_{uuid.uuid4().hex[:12]}_"
    base_names = astuple(TableNames())
    table_names = TableNames(*(prefix + name for name in base_names))
    for database in {name.partition(".")[0] for name in astuple(table_names)}:
        spark.sql(
            f"CREATE DATABASE {database} LOCATION :folder",
            {"folder": f"{root}/{database}"},
        )

    def snapshot_table_counts() -> DataFrame:
        def get_table_counts(name: str) -> DataFrame:
            spark.catalog.refreshTable(prefix + name)
            df = spark.read.table(prefix + name)
            aircraft_count = (
                count_distinct("icao24")
                if "icao24" in df.columns
                else lit(None).cast("bigint")
            )
            return df.agg(
                lit(name).alias("table_name"),
                F.count("*").alias("rows"),
                aircraft_count.alias("aircraft"),
            )

        return materialise(
            union_by_name([get_table_counts(name) for name in base_names])
        )

    count_snapshots = []
    for batch in _split_events_by_arrival(spark, data_dir, first_at):
        batch.select(*EVENT_SCHEMA.names).write.saveAsTable(
            table_names.raw, "parquet", "append"
        )
        refresh_named_tables(spark, table_names, f"{root}/checkpoints")
        count_snapshots.append(snapshot_table_counts())
    first_counts = count_snapshots[0].select(
        "table_name", col("rows").alias("rows_first")
    )
    return first_counts.join(
        count_snapshots[1].withColumnRenamed("rows", "rows_second"), "table_name"
    )


def repair_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail quality checks in copies of the four stored tables; return counts per table."""
    root = scratch_folder(spark)

    def repair_table_copy(name: str, checks: quality.TableChecks) -> DataFrame:
        table = Table(spark, f"{root}/{name}", DATASETS[name])
        table.replace(read_dataset(spark, data_dir, name))
        counts = [
            lit(count).cast("bigint").alias(label)
            for label, count in repair_table(table, checks).items()
        ]
        return spark.range(1).select(lit(name).alias("table_name"), *counts)

    table_names = [
        "stored_observations",
        "stored_positions",
        "stored_aircraft",
        "stored_metrics",
    ]
    return union_by_name(
        run_concurrently(
            spark,
            [
                partial(repair_table_copy, *args)
                for args in zip(table_names, quality.table_checks())
            ],
        )
    )


def archive_expired_days(
    spark: SparkSession,
    data_dir: str,
    first_at: datetime = FIRST_REFRESH_AT,
    first_kept_day: date = RETENTION_START_DATE,
) -> DataFrame:
    """Refresh at ``first_at``, archive expired days and refresh again; return daily live and archived row counts."""
    early_events, late_events = _split_events_by_arrival(spark, data_dir, first_at)
    warehouse = inputs.create_warehouse(spark)
    warehouse.raw.append(early_events)
    jobs.refine(warehouse)
    maintenance.expire_days(warehouse, first_kept_day)

    reopened = jobs.Warehouse(spark, warehouse.root)
    reopened.raw.append(late_events)
    jobs.refine(reopened)

    def read_with_event_date(table: Table) -> DataFrame:
        return table.read().withColumn("event_date", table.partitioning.derive())

    return aggregate_tables_by_key(
        ["event_date"],
        total_observations=(reopened.metrics.read(), F.sum("total_observations")),
        live_observations=(read_with_event_date(reopened.observations), F.count("*")),
        live_positions=(read_with_event_date(reopened.positions), F.count("*")),
        archived_observations=(read_with_event_date(reopened.archive), F.count("*")),
    )


def _create_backfilled_warehouse(spark: SparkSession, data_dir: str) -> jobs.Warehouse:
    """Create a warehouse and backfill its observation table from the raw events."""
    warehouse = inputs.create_warehouse(spark)
    maintenance.backfill_observations(warehouse, inputs.raw_events(spark, data_dir))
    return warehouse


def _split_events_by_arrival(
    spark: SparkSession, data_dir: str, first_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the raw events into those that landed before ``first_at`` and those that landed at or after it."""
    events = inputs.raw_events(spark, data_dir)
    is_early = col("landed_at") < lit(first_at)
    return events.filter(is_early), events.filter(~is_early)
