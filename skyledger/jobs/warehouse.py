"""Warehouse table definitions and the pipeline that refreshes them.

::

    landing files -> raw events -> observations -> positions | metrics | aircraft -> quality report
                     (bronze)      (silver)        (gold)
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.concurrency import run_concurrently
from skyledger.operators import marts, quality
from skyledger.sources import folders
from skyledger.sources.tables import (
    Partitioning,
    Table,
    by_date,
    by_timestamp_day,
    by_epoch_seconds_day,
    by_hash,
)
from skyledger.sources.topics import Topic
from skyledger.streaming import stages
from skyledger.streaming.relay import relay_polls
from skyledger.streaming.runner import StageRun

log = logging.getLogger(__name__)

SIGHTING_BUCKETS = 8


class Warehouse:
    """The tables and streaming checkpoints under one root directory. Retain or delete them together.

    The observations and their downstream tables and streams form a generation. A backfill builds a new
    generation alongside the current one and then switches to it. If ``first_kept_day`` is set, earlier
    observations and positions have expired; the expired observations are stored in ``archive``.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self.checkpoints = f"{root}/checkpoints"
        table = partial(self._table, root)
        self.raw = table("bronze/raw_events", schemas.EVENT_SCHEMA)
        self.quarantine = table(
            "bronze/quarantine",
            schemas.REJECTED_EVENT_SCHEMA,
            by_timestamp_day("landed_at"),
        )
        self.aircraft_history = table(
            "gold/aircraft_history", schemas.AIRCRAFT_VERSION_SCHEMA
        )
        self.aircraft_sketches = table(
            "gold/aircraft_sketches", schemas.AIRCRAFT_SKETCH_SCHEMA
        )
        self.quality = table("quality/report", schemas.CHECK_RESULT_SCHEMA)
        self.run_log = table("quality/run_log", schemas.STAGE_RUN_SCHEMA)
        self.archive = table(
            "archive/observations",
            schemas.OBSERVATION_SCHEMA,
            by_epoch_seconds_day("event_time"),
        )
        cutoffs = folders.list_child_names(spark, f"{root}/archive/_first_kept_day")
        self.first_kept_day = max(map(date.fromisoformat, cutoffs), default=None)
        latest_generation = max(
            folders.list_child_names(spark, f"{root}/generations/_published"),
            default=None,
        )
        self._open_generation(
            f"{root}/generations/{latest_generation}" if latest_generation else root
        )

    @contextmanager
    def next_generation(self) -> Iterator[Self]:
        """Yield a warehouse with an empty generation, then publish and switch to it if the block succeeds.

        Earlier generations remain available to their readers until their directories are deleted.
        """
        published_dir = f"{self.root}/generations/_published"
        name = f"{len(folders.list_child_names(self.spark, published_dir)) + 1:06d}-{uuid.uuid4().hex[:8]}"
        staging = copy(self)
        staging._open_generation(f"{self.root}/generations/{name}")
        yield staging
        folders.create_marker(self.spark, f"{published_dir}/{name}")
        self._open_generation(staging.generation)

    def keep_from(self, day: date) -> None:
        """Atomically and permanently expire the observations and positions before ``day``."""
        if not self.first_kept_day or day > self.first_kept_day:
            folders.create_marker(
                self.spark, f"{self.root}/archive/_first_kept_day/{day}"
            )
            self.first_kept_day = day
            self._open_generation(self.generation)

    def create_views(self) -> None:
        """Create a temporary view over the current snapshot of each refreshed table."""
        for name, table in self._refreshed_tables().items():
            table.read().createOrReplaceTempView(name)

    def register(self, database: str) -> None:
        """Register the existing refreshed tables in the catalog for dashboards and other SQL clients.

        They are registered as views over the table paths, so new dates appear without a partition repair.
        Register them again after a backfill or an expiry.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        for name, table in self._refreshed_tables().items():
            if table.exists():
                # The positions metadata log still lists expired files, which Spark would open to infer the schema.
                # The observations contain the same rows and have no metadata log.
                source = (
                    self.observations
                    if table is self.positions and self.first_kept_day
                    else table
                )
                relation = f"{source.format}.{_quote_identifier(folders.qualify_path(self.spark, source.path))}"
                columns = ", ".join(map(_quote_identifier, table.schema.names))
                query = f"SELECT {columns} FROM {relation} WHERE {source.membership()}"
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {query}"
                )

    def _open_generation(self, folder: str) -> None:
        table = partial(self._table, folder)
        self.generation = folder
        observations = table(
            "silver/observations",
            schemas.OBSERVATION_SCHEMA,
            by_epoch_seconds_day("event_time"),
        )
        positions = table(
            "gold/positions",
            schemas.POSITION_SCHEMA,
            by_timestamp_day("event_timestamp"),
        )
        self.observations = replace(observations, first_day=self.first_kept_day)
        self.positions = replace(positions, first_day=self.first_kept_day)
        self.sightings = table(
            "silver/newest_sightings",
            schemas.SIGHTING_SCHEMA,
            by_hash("icao24", SIGHTING_BUCKETS),
        )
        self.metrics = table(
            "gold/daily_metrics", schemas.DAILY_METRIC_SCHEMA, by_date("event_date")
        )
        self.aircraft = table("gold/aircraft", schemas.AIRCRAFT_SCHEMA)

    def _table(
        self,
        folder: str,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ) -> Table:
        return Table(
            self.spark, f"{folder}/{name}", schema, partitioning, self.file_format
        )

    def _refreshed_tables(self) -> dict[str, Table]:
        return {
            "raw_events": self.raw,
            "observations": self.observations,
            "positions": self.positions,
            "daily_metrics": self.metrics,
            "aircraft": self.aircraft,
            "quality_report": self.quality,
        }


@dataclass(frozen=True)
class Verdict:
    """The result of the quality checks: a PASS or FAIL status, the failure count and the detailed report."""

    status: str
    failed_checks: int
    report: DataFrame


def refresh(
    warehouse: Warehouse, landing: str, files_per_batch: int | None = None
) -> Verdict:
    """Refresh every table from the landing directory, log the row counts and run the quality checks.

    A failed stage raises, which stops its downstream stages. Failed checks do not raise.
    """
    runs = {"raw": ingest(warehouse, landing, files_per_batch)} | refine(
        warehouse, files_per_batch
    )
    return run_concurrently(
        warehouse.spark,
        [lambda: check_quality(warehouse), lambda: log_run(warehouse, runs)],
    )[0]


def update(
    warehouse: Warehouse, landing: str, files_per_batch: int | None = None
) -> dict[str, StageRun]:
    """Like ``refresh``, but incremental and without quality checks. Logs and returns per-stage row counts."""
    runs = {"raw": ingest(warehouse, landing, files_per_batch)} | refine_incrementally(
        warehouse, files_per_batch
    )
    log_run(warehouse, runs)
    return runs


def load_polls(
    warehouse: Warehouse,
    polls: DataFrame,
    topic: Topic,
    landing: str,
    files_per_batch: int | None = None,
) -> dict[str, StageRun]:
    """Run the pipeline end to end: publish a stream of poll responses, then land, ingest and refine the messages.

    Logs and returns per-stage row counts.
    """
    runs = relay_polls(polls, topic, landing, warehouse.checkpoints)
    runs |= {"raw": ingest(warehouse, landing, files_per_batch)} | refine(
        warehouse, files_per_batch
    )
    log_run(warehouse, runs)
    return runs


def log_run(warehouse: Warehouse, runs: Mapping[str, StageRun]) -> None:
    """Append each stage's input and output row counts to the run log under the next run number."""
    run_number = coalesce(F.max("run_number"), lit(0)) + 1
    entries = [
        struct(
            lit(stage),
            lit(run.rows_read).cast("bigint"),
            lit(run.rows_written).cast("bigint"),
        )
        for stage, run in runs.items()
    ]
    entries_df = (
        warehouse.run_log.read().agg(run_number).select("*", inline(array(*entries)))
    )
    warehouse.run_log.append(entries_df.toDF(*schemas.STAGE_RUN_SCHEMA.names))


def ingest(
    warehouse: Warehouse, landing: str, files_per_batch: int | None = None
) -> StageRun:
    """Append unprocessed landing files to the raw table."""
    return stages.ingest_landing(
        landing, warehouse.raw, f"{warehouse.checkpoints}/raw_events", files_per_batch
    )


def refine(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> dict[str, StageRun]:
    """Load new raw rows into the observations, then build the three gold tables concurrently."""
    silver_run = append_observations(warehouse, files_per_batch)
    return {
        "observations": silver_run,
        "positions": build_gold(warehouse, files_per_batch),
    }


def build_gold(warehouse: Warehouse, files_per_batch: int | None = None) -> StageRun:
    """Append new positions and rebuild the metrics and aircraft tables. Returns the positions ``StageRun``."""
    gold_stages = [
        lambda: append_positions(warehouse, files_per_batch),
        lambda: rebuild_metrics(warehouse),
        lambda: rebuild_aircraft(warehouse),
    ]
    return run_concurrently(warehouse.spark, gold_stages)[0]


def refine_incrementally(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> dict[str, StageRun]:
    """Produce the same tables as ``refine``, reading only the date partitions with new observations.

    The cost scales with the new data rather than the full history, which suits frequent runs.
    """
    silver_run = append_observations(warehouse, files_per_batch)
    observations = warehouse.observations
    checkpoints = f"{warehouse.generation}/checkpoints"
    aircraft_tables = warehouse.sightings, warehouse.aircraft
    gold_stages = [
        lambda: append_positions(warehouse, files_per_batch),
        lambda: stages.update_metrics(
            observations, warehouse.metrics, f"{checkpoints}/metrics", files_per_batch
        ),
        lambda: stages.update_aircraft(
            observations, *aircraft_tables, f"{checkpoints}/fleet", files_per_batch
        ),
    ]
    return {
        "observations": silver_run,
        "positions": run_concurrently(warehouse.spark, gold_stages)[0],
    }


def append_observations(
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    after_write: Callable[[], None] | None = None,
) -> StageRun:
    """Append deduplicated observations from the raw rows added since the last run."""
    checkpoint = f"{warehouse.checkpoints}/observations"
    events = warehouse.raw.stream(files_per_batch)
    return stages.append_observations(
        events, warehouse.observations, checkpoint, after_write=after_write
    )


def append_positions(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> StageRun:
    """Append positions from the observations added since the last run."""
    checkpoint = f"{warehouse.generation}/checkpoints/positions"
    return stages.append_positions(
        warehouse.observations.stream(files_per_batch), warehouse.positions, checkpoint
    )


def rebuild_metrics(warehouse: Warehouse) -> None:
    """Recompute the metrics from all observations, including late-arriving data. Expired days keep their metrics."""
    overwrite = (
        warehouse.metrics.replace_partitions
        if warehouse.first_kept_day
        else warehouse.metrics.replace
    )
    overwrite(marts.daily_metrics(warehouse.observations.read()))


def rebuild_aircraft(warehouse: Warehouse) -> None:
    """Rebuild the aircraft dimension from all observations, using the latest sightings to cover expired days."""
    sightings = warehouse.observations.read().select(*schemas.SIGHTING_SCHEMA.names)
    if warehouse.first_kept_day:
        sightings = sightings.unionByName(warehouse.sightings.read())
    warehouse.aircraft.replace(marts.aircraft(sightings))


def check_quality(warehouse: Warehouse) -> Verdict:
    """Run the quality checks on the refined tables, write the report and log the status."""
    refined_tables = (
        warehouse.observations,
        warehouse.positions,
        warehouse.aircraft,
        warehouse.metrics,
    )
    warehouse.quality.replace(
        quality.quality_report(*(table.read() for table in refined_tables))
    )
    report = warehouse.quality.read()
    status, failed_checks = quality.quality_summary(report).first()
    log.log(
        logging.WARNING if failed_checks else logging.INFO,
        "Quality %s, %d failed checks",
        status,
        failed_checks,
    )
    return Verdict(status, failed_checks, report)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
