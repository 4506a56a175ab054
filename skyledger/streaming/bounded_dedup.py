"""Deduplication in Spark's state store, for feeds where low latency matters more than very late rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, greatest, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.cleaning import normalise_reports, timed, valid_reports
from skyledger.operators.keyed import keep_first_per_key
from skyledger.schemas import EVENT_SCHEMA, OBSERVATION_KEY
from skyledger.session import default_settings
from skyledger.sources.tables import Table
from skyledger.streaming.runner import run_stream

WATERMARK_DELAY = "1 hour"

# RocksDB spills to disk. Spark's default state store would hold every key of a large batch on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def stage_delivery(events: DataFrame, staging_table: Table) -> None:
    """Append a batch of events to the stream's source table, keeping one valid report per key.

    Streaming deduplication has no partial aggregation before its shuffle, so a heavily duplicated
    event would skew a single task. Deduplicating map-side here avoids that.
    """
    staging_table.append(
        keep_first_per_key(
            timed(valid_reports(events)), OBSERVATION_KEY, [desc("last_contact")]
        )
    )


def deduplicate_within(
    events: DataFrame, watermark_delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Return a deduplicated observation stream, keeping state for ``watermark_delay`` behind the latest event time.

    Each key is emitted at most once. A key that first arrives behind the watermark may be dropped.
    """
    reports = timed(valid_reports(events)).select(*EVENT_SCHEMA.names)
    # Spark's watermark starts at the epoch, so clamp earlier event times to keep them from being late from the start.
    timestamped = reports.withColumn(
        "clock", timestamp_seconds(greatest("event_time", lit(1)))
    )
    deduplicated = timestamped.withWatermark("clock", watermark_delay).dropDuplicates(
        ["clock", *OBSERVATION_KEY]
    )
    return normalise_reports(deduplicated.drop("clock"))


def append_recent_observations(
    events: DataFrame,
    observations: Table,
    checkpoint: str,
    watermark_delay: str = WATERMARK_DELAY,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the output of ``deduplicate_within`` to a table. Deduplication state persists across restarts."""
    with default_settings(events.sparkSession, STATE_SETTINGS):
        return run_stream(
            deduplicate_within(events, watermark_delay),
            observations.sink,
            checkpoint,
            interval,
        )
