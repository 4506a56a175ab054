"""Event topic implementations. Messages are unkeyed and have the columns ``published_at`` and ``payload``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from skyledger.schemas import MESSAGE_SCHEMA
from skyledger.sources.tables import Table

SERVERS_SETTING = "spark.skyledger.kafka.servers"
TOPIC_SETTING = "spark.skyledger.kafka.topic"
OPTION_PREFIX = "spark.skyledger.kafka.option."

# maxRecordsPerPartition splits a high-volume Kafka partition across multiple Spark tasks.
READ_OPTIONS = {"startingOffsets": "earliest", "maxRecordsPerPartition": "500000"}


class Topic(Protocol):
    """Interface for publishing and consuming messages with Structured Streaming."""

    def sink(self, messages_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a streaming writer that publishes messages and tracks its progress in ``checkpoint``."""

    def subscribe(self, batch_size: int | None = None) -> DataFrame:
        """Stream messages from the consuming query's checkpoint, or from the earliest offset on first start."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. ``batch_size`` limits the messages per micro-batch.

    Delivery is at-least-once. Duplicates are removed when events are converted to observations.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def sink(self, messages_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        writer = messages_df.select(col("payload").alias("value")).writeStream.format(
            self.connector
        )
        return writer.options(
            **self._connection(), topic=self.name, checkpointLocation=checkpoint
        )

    def subscribe(self, batch_size: int | None = None) -> DataFrame:
        options = {"subscribe": self.name, **READ_OPTIONS, **self._connection()}
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        records_df = (
            self.spark.readStream.format(self.connector).options(**options).load()
        )
        return records_df.select(
            col("timestamp").alias("published_at"), col("value").alias("payload")
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """An append-only directory used in place of a broker. ``batch_size`` limits the files per micro-batch."""

    spark: SparkSession
    path: str

    def sink(self, messages_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        return self._table().sink(messages_df, checkpoint)

    def subscribe(self, batch_size: int | None = None) -> DataFrame:
        return self._table().stream(batch_size)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._table().read()

    def _table(self) -> Table:
        return Table(self.spark, self.path, MESSAGE_SCHEMA)


def configured_topic(spark: SparkSession, fallback_folder: str) -> Topic:
    """Return the Kafka topic configured on the session, or a ``FolderTopic`` if no broker is configured.

    Settings such as ``spark.skyledger.kafka.option.kafka.group.id`` are passed to the connector as options.
    """
    servers = spark.conf.get(SERVERS_SETTING, None)
    if not servers:
        return FolderTopic(spark, fallback_folder)
    settings = spark.conf.getAll.items()
    options = {
        key.removeprefix(OPTION_PREFIX): value
        for key, value in settings
        if key.startswith(OPTION_PREFIX)
    }
    return KafkaTopic(spark, servers, spark.conf.get(TOPIC_SETTING), options)
