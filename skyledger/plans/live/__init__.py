"""Live table queries. Each streams all available data from its dataset and returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.codec import decode_messages
from skyledger.plans import inputs
from skyledger.scratch import scratch_folder
from skyledger.sources.datasets import dataset, stream_dataset, stream_json_dataset
from skyledger.streaming import live_tables
from skyledger.streaming.bounded_dedup import (
    WATERMARK_DELAY,
    append_recent_observations,
    stage_delivery,
)
from skyledger.streaming.replay import split_into_arrival_batches


def stream_bounded_dedup(
    spark: SparkSession,
    data_dir: str,
    lateness: str = WATERMARK_DELAY,
    batches: int = 3,
) -> DataFrame:
    """Deduplicate events in arrival order, evicting state for keys older than the ``lateness`` watermark delay.

    The input is split into ``batches`` batches, and the stream restarts from its checkpoint for each.
    """
    warehouse = inputs.create_warehouse(spark)
    checkpoint = f"{warehouse.checkpoints}/observations"
    for batch in split_into_arrival_batches(
        inputs.raw_events(spark, data_dir), batches
    ):
        stage_delivery(batch, warehouse.raw)
        append_recent_observations(
            warehouse.raw.stream(), warehouse.observations, checkpoint, lateness
        )
    return warehouse.observations.read()


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each aircraft's latest position from the event stream."""
    table = live_tables.LatestPositions(spark, scratch_folder(spark))
    return _catch_up_and_read(table, stream_dataset(spark, data_dir, "raw_events"))


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and aircraft in 15-minute windows that slide every 5 minutes."""
    table = live_tables.TrafficWindows(spark, scratch_folder(spark))
    return _catch_up_and_read(table, stream_dataset(spark, data_dir, "raw_events"))


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each aircraft's events into periods of continuous tracking."""
    table = live_tables.TrackingSessions(spark, scratch_folder(spark))
    return _catch_up_and_read(table, stream_dataset(spark, data_dir, "raw_events"))


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily country metrics directly from the topic."""
    table = live_tables.DailyMetrics(spark, scratch_folder(spark))
    return _catch_up_and_read(
        table, decode_messages(stream_json_dataset(spark, data_dir, "topic_messages"))
    )


def stream_emergency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit at most one alert per aircraft, emergency code and hour, enriched from the stored aircraft dimension."""
    table = live_tables.EmergencyAlerts(
        spark, scratch_folder(spark), dataset(spark, data_dir, "stored_aircraft")
    )
    return _catch_up_and_read(table, stream_dataset(spark, data_dir, "raw_events"))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with missing keys or invalid coordinates per arrival hour, before cleaning drops them."""
    table = live_tables.FeedQuality(spark, scratch_folder(spark))
    return _catch_up_and_read(table, stream_dataset(spark, data_dir, "raw_events"))


def _catch_up_and_read(table: live_tables.LiveTable, stream: DataFrame) -> DataFrame:
    table.follow(stream)
    return table.read()
