"""Ingestion of poll responses into the raw table via the topic and the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.jobs import maintenance
from skyledger.jobs.warehouse import ingest
from skyledger.operators.codec import decode_lines, decode_messages
from skyledger.operators.landing_audit import explode_file_lines
from skyledger.plans import inputs
from skyledger.scratch import scratch_folder
from skyledger.sources import landing
from skyledger.sources.datasets import read_dataset, stream_dataset, stream_json_dataset
from skyledger.sources.topics import FolderTopic, configured_topic
from skyledger.streaming import relay


def publish_snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per aircraft in each stored poll to a file-backed topic; return the decoded messages."""
    root = scratch_folder(spark)
    topic = FolderTopic(spark, f"{root}/topic")
    relay.publish_polls(
        stream_json_dataset(spark, data_dir, "poll_responses"),
        topic,
        f"{root}/checkpoint",
    )
    return decode_messages(topic.read())


def land_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every delivered topic message to the landing folder as a JSON line; return the decoded events."""
    root = scratch_folder(spark)
    relay.land_messages(
        stream_json_dataset(spark, data_dir, "topic_messages"),
        f"{root}/landing",
        f"{root}/checkpoint",
    )
    return decode_lines(landing.read_lines(spark, f"{root}/landing"))


def live_broker_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polls, consume from the earliest offset into the landing folder and return the landed events.

    Uses the Kafka topic from the session config, falling back to a file-backed topic if no broker is configured.
    """
    root = scratch_folder(spark)
    topic = configured_topic(spark, fallback_folder=f"{root}/topic")
    polls = stream_json_dataset(spark, data_dir, "poll_responses")
    relay.relay_polls(polls, topic, f"{root}/landing", f"{root}/checkpoints")
    return decode_lines(landing.read_lines(spark, f"{root}/landing"))


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing file once using the fixed event schema; return the raw table."""
    warehouse = inputs.create_warehouse(spark)
    ingest(warehouse, inputs.create_landing_folder(spark, data_dir))
    return warehouse.raw.read()


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing folder's files with their size and arrival time."""
    listing = landing.list_files(
        spark, inputs.create_landing_folder(spark, data_dir, in_subfolders=True)
    )
    return listing.withColumn("file_name", landing.original_name(col("file_name")))


def compact_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small landing files into a few large files per day; return a daily summary of the archive."""
    files = read_dataset(spark, data_dir, "landing_files")
    archive_dir = scratch_folder(spark)
    maintenance.compact_lines(
        explode_file_lines(stream_dataset(spark, data_dir, "landing_files")),
        archive_dir,
    )
    return maintenance.compaction_report(
        files, maintenance.read_archive(spark, archive_dir)
    )
