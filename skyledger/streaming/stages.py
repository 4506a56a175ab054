"""The incremental stages of the warehouse. Each reads only the data added since its last run."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import cleaning, marts
from skyledger.operators.codec import decode_lines
from skyledger.schemas import EVENT_SCHEMA, OBSERVATION_KEY, POSITION_SCHEMA
from skyledger.scratch import cached
from skyledger.session import default_settings
from skyledger.sources.catalog import CatalogTable
from skyledger.sources.landing import stream_lines
from skyledger.sources.merges import find_candidate_duplicate_keys, merge
from skyledger.sources.tables import Table
from skyledger.streaming.runner import StageRun, run_batches, run_stage

# Spark packs at most 32 files into a task by default, so small landing files would produce small raw files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def ingest_landing(
    landing: str,
    raw: Table | CatalogTable,
    checkpoint: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StageRun:
    """Decode the lines of new landing files and append them to the raw table without cleaning."""
    lines = stream_lines(raw.spark, landing, files_per_batch)
    with default_settings(raw.spark, SMALL_FILE_SETTINGS):
        return run_stage(lines, decode_lines, raw.sink, checkpoint, interval)


def merge_events(events: DataFrame, observations: Table | CatalogTable) -> int:
    """Insert observations from ``events`` whose keys are not yet in the table, and return the inserted row count."""
    with cached(events) if observations.exists() else nullcontext():
        stored_keys = find_candidate_duplicate_keys(
            observations, events, OBSERVATION_KEY
        )
        return observations.append(cleaning.get_new_observations(events, stored_keys))


def upsert_latest_reports(reports: DataFrame, latest_table: Table) -> None:
    """Upsert the latest report per aircraft. An older report never replaces it, regardless of arrival order."""
    updates = cleaning.get_latest_reports(reports)
    merge(
        latest_table,
        updates,
        lambda stored, new: cleaning.get_latest_reports(stored.unionByName(new)),
    )


def append_observations(
    events: DataFrame,
    observations: Table | CatalogTable,
    checkpoint: str,
    interval: str | None = None,
    after_write: Callable[[], None] | None = None,
) -> StageRun:
    """Append one observation per key from an event stream, deduplicating across runs with no lateness limit.

    A state store would have to retain every key indefinitely. Instead, each batch is checked
    against the stored keys in its time ranges, so the cost scales with the batch rather than the
    table's history. ``after_write`` is called after a batch is written and before it is committed.
    """
    rows_written = 0

    def process_batch(batch: DataFrame, _: int) -> None:
        nonlocal rows_written
        rows_written += merge_events(batch, observations)
        if after_write:
            after_write()

    query = run_batches(
        events.select(*EVENT_SCHEMA.names), process_batch, checkpoint, interval
    )
    return StageRun(
        query,
        sum(progress.numInputRows for progress in query.recentProgress),
        rows_written,
    )


def append_positions(
    observations: DataFrame,
    positions: Table | CatalogTable,
    checkpoint: str,
    interval: str | None = None,
) -> StageRun:
    """Append to the positions table from a stream of observations, without a shuffle."""
    return run_stage(
        observations.select(*POSITION_SCHEMA.names),
        marts.positions,
        positions.sink,
        checkpoint,
        interval,
    )


def update_metrics(
    observations: Table,
    metrics: Table,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Recompute the metrics for days with new observations, overwriting only those partitions."""

    def process_batch(batch: DataFrame, _: int) -> None:
        affected_observations = observations.read_partitions(
            observations.partitions_of(batch)
        )
        metrics.replace_partitions(marts.daily_metrics(affected_observations))

    return run_batches(
        observations.stream(files_per_batch).select("event_time"),
        process_batch,
        checkpoint,
    )


def update_aircraft(
    observations: Table,
    latest_table: Table,
    aircraft: Table,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert each aircraft's latest observation into ``latest_table`` and rebuild the aircraft dimension from it."""

    def process_batch(batch: DataFrame, _: int) -> None:
        upsert_latest_reports(batch, latest_table)
        aircraft.replace(marts.aircraft(latest_table.read()))

    return run_batches(
        observations.stream(files_per_batch).select(*latest_table.schema.names),
        process_batch,
        checkpoint,
    )
