"""Data quality checks for the stored tables and audits of the upstream feed."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import feed_audit, landing_audit, quality
from skyledger.plans import inputs
from skyledger.sources.datasets import read_dataset, read_json_dataset

STORED_TABLES = (
    "stored_observations",
    "stored_positions",
    "stored_aircraft",
    "stored_metrics",
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 16 completeness, validity and uniqueness checks on the stored tables."""
    return quality.quality_report(
        *(read_dataset(spark, data_dir, name) for name in STORED_TABLES)
    )


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall PASS or FAIL status of the stored tables and the number of failed checks."""
    return quality.quality_summary(quality_report(spark, data_dir))


def layer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between the stored observations, positions, aircraft and metrics tables."""
    return quality.layer_consistency(
        *(read_dataset(spark, data_dir, name) for name in STORED_TABLES)
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed, empty and successful polls and their state vectors per day."""
    return feed_audit.poll_health(read_json_dataset(spark, data_dir, "poll_responses"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and redelivered messages per topic partition."""
    return feed_audit.topic_offset_audit(
        read_dataset(spark, data_dir, "topic_messages")
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown fields, type changes and malformed lines that the fixed schema silently ignores."""
    return landing_audit.schema_drift(
        read_json_dataset(spark, data_dir, "landing_files")
    )


def replayed_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate lines from earlier files, e.g. after a crash between upload and commit."""
    return landing_audit.replayed_files(
        read_json_dataset(spark, data_dir, "landing_files")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys, distinguishing replays from conflicting reports."""
    return feed_audit.duplicate_keys(inputs.raw_events(spark, data_dir))


def raw_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each event field is null, blank or non-finite per landing date."""
    return feed_audit.field_completeness(inputs.raw_events(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the first-arrival delay of each day's observations to help choose a watermark delay."""
    return feed_audit.arrival_delay_profile(inputs.valid_reports(spark, data_dir))


def position_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale positions and stale contacts per hour."""
    return feed_audit.position_freshness(
        inputs.observations(spark, data_dir, ["time_position", "last_contact"])
    )


def callsign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callsigns used by multiple aircraft in the same minute, grouped by day."""
    return feed_audit.callsign_conflicts(inputs.valid_reports(spark, data_dir))
