"""Maintenance jobs outside the regular refresh: backfills, incremental updates, quarantine, retention and archiving."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    lit,
    octet_length,
    sha2,
    trim,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.epoch import timestamp_to_utc_date
from skyledger.jobs.warehouse import Warehouse, build_gold
from skyledger.operators import cleaning, marts
from skyledger.schemas import OBSERVATION_KEY, SIGHTING_SCHEMA
from skyledger.scratch import materialise
from skyledger.sources.streams import file_sink
from skyledger.sources.tables import Table
from skyledger.streaming.runner import StageRun, run_stage
from skyledger.streaming.stages import upsert_latest_reports

BYTE_ORDER_MARK = "\ufeff"


def backfill_observations(
    warehouse: Warehouse, events: DataFrame | None = None
) -> None:
    """Rebuild the observations from the latest report per key, reading the full raw table by default.

    The output is written as a new generation, along with the gold tables if any exist and new checkpoints
    for downstream streams. The warehouse only switches to that generation once every step has succeeded.
    Archived data for expired days is unchanged.
    """
    has_gold = any(
        table.exists()
        for table in (warehouse.positions, warehouse.metrics, warehouse.aircraft)
    )
    with warehouse.next_generation() as new_generation:
        new_generation.observations.append(
            cleaning.observations(warehouse.raw.read() if events is None else events)
        )
        if new_generation.first_kept_day:
            _write_final_summaries(
                new_generation,
                _list_partitions_before(
                    new_generation.archive, new_generation.first_kept_day
                ),
            )
        if has_gold:
            build_gold(new_generation)


def expire_days(warehouse: Warehouse, cutoff_date: date) -> list[date]:
    """Archive observations before ``cutoff_date``, expire them and their positions, and return the expired days.

    Metrics and aircraft are retained, the null partition never expires, and late events for an expired day
    only reach the raw table. Retained days and checkpoints are untouched. The cutoff is committed last and never
    moves backwards, so an interrupted run can be completed by rerunning it. Run it between refreshes.

    No files are deleted. The expired partition directories are never read again and can be removed at any time.
    """
    expired_days = _list_partitions_before(warehouse.observations, cutoff_date)
    if expired_days:
        warehouse.archive.replace_partitions(
            warehouse.observations.read_partitions(expired_days)
        )
        _write_final_summaries(warehouse, expired_days)
    warehouse.keep_from(cutoff_date)
    return expired_days


def quarantine_rejects(warehouse: Warehouse, landed_events: DataFrame) -> StageRun:
    """Append streamed events that fail validation to the quarantine table exactly once, with rejection reasons."""
    checkpoint = f"{warehouse.checkpoints}/quarantine"
    return run_stage(
        landed_events, cleaning.rejected_events, warehouse.quarantine.sink, checkpoint
    )


def upsert_aircraft(events: DataFrame, dimension: Table) -> DataFrame:
    """Upsert each aircraft's latest callsign and country, retaining aircraft absent from ``events``.

    Returns the updated dimension with each row's ``outcome``.
    """
    updates_df = marts.aircraft(cleaning.timed(cleaning.valid_reports(events)))
    upserted_df = materialise(marts.upsert_dimension(dimension.read(), updates_df))
    dimension.replace(upserted_df)
    return upserted_df


def recompute_affected_metrics(
    events: DataFrame, stored_observations: DataFrame, metrics: Table
) -> None:
    """Recompute metrics for days where ``events`` adds an observation, including the null partition.

    Other partitions are not rewritten. Stored observations are filtered by ``event_time`` ranges,
    so predicate pushdown can skip the files of other days.
    """
    columns = [*OBSERVATION_KEY, *marts.METRIC_FIELDS]
    existing_df = cleaning.filter_by_days(
        stored_observations, cleaning.collect_event_days(events)
    )
    new_df = cleaning.get_new_observations(events, existing_df, marts.METRIC_FIELDS)
    merged_df = new_df.select(*columns, lit(True).alias("is_new")).union(
        existing_df.select(*columns, lit(False))
    )
    recomputed_df = marts.daily_metrics(merged_df, bool_or("is_new").alias("has_new"))
    is_affected = bool_or("has_new").over(Window.partitionBy("event_date"))
    metrics.replace_partitions(
        recomputed_df.withColumn("is_touched", is_affected).filter("is_touched")
    )


def compact_lines(lines_df: DataFrame, archive_path: str) -> StageRun:
    """Compact streamed ``line`` values, unchanged, into large files partitioned by the UTC date of ``landed_at``.

    Lines that are empty or contain only spaces are dropped. The archive is checkpointed, so reruns are idempotent
    and late files are appended to their day's partition. Large partitions are written by multiple tasks.
    """

    def partition_by_day(landed_df: DataFrame) -> DataFrame:
        # Readers strip a byte-order mark at the start of a file, so prepend an empty line to preserve it.
        line = concat(
            when(col("line").startswith(BYTE_ORDER_MARK), "\n").otherwise(""), "line"
        ).alias("line")
        dated_df = landed_df.filter(trim("line") != "").select(
            timestamp_to_utc_date("landed_at").alias("landed_date"), line
        )
        return dated_df.hint("rebalance", "landed_date")

    def build_sink(dated_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        return (
            file_sink(dated_df, archive_path, checkpoint)
            .format("text")
            .option("lineSep", "\n")
            .partitionBy("landed_date")
        )

    return run_stage(
        lines_df, partition_by_day, build_sink, f"{archive_path}/_checkpoint"
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read every archived ``line`` with its ``landed_date`` and ``archive_file``."""
    lines_df = spark.read.text(archive_path, lineSep="\n")
    has_partition_column = "landed_date" in lines_df.columns
    return lines_df.filter(col("value") != "").select(
        (col("landed_date") if has_partition_column else lit(None))
        .cast("date")
        .alias("landed_date"),
        col("value").alias("line"),
        col("_metadata.file_name").alias("archive_file"),
    )


def compaction_report(files_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Report non-blank source file counts and archive statistics per landing day. Distinct lines are counted by hash."""
    has_lines = col("file_text").rlike("[^ \n]")
    sources_by_day = files_df.filter(has_lines).groupBy(
        timestamp_to_utc_date("landed_at").alias("landed_date")
    )
    archive_by_day = archived_df.groupBy("landed_date")
    sizes_df = archive_by_day.agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line")).alias("line_bytes"),
        count_distinct("archive_file").alias("archive_files"),
    )
    distinct_counts_df = archive_by_day.agg(
        count_distinct(unhex(sha2("line", 256))).alias("distinct_lines")
    )
    report_df = (
        sources_by_day.agg(count("*").alias("source_files"))
        .join(sizes_df, "landed_date")
        .join(distinct_counts_df, "landed_date")
    )
    return report_df.select(
        "landed_date",
        "source_files",
        "line_count",
        "distinct_lines",
        "line_bytes",
        "archive_files",
    )


def _list_partitions_before(table: Table, cutoff_date: date) -> list[date]:
    return sorted(day for day in table.partitions() if day and day < cutoff_date)


def _write_final_summaries(warehouse: Warehouse, archived_days: list[date]) -> None:
    """Write the final metrics and latest sightings for archived days, which refreshes no longer read."""
    archived_df = warehouse.archive.read_partitions(archived_days)
    warehouse.metrics.replace_partitions(marts.daily_metrics(archived_df))
    upsert_latest_reports(
        archived_df.select(*SIGHTING_SCHEMA.names), warehouse.sightings
    )
