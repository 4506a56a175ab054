"""Run streaming queries with either an available-now or a processing-time trigger."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.session import WRITE_SETTINGS, default_settings
from skyledger.sources import folders

# Builds a stream writer from a streaming DataFrame and its checkpoint location.
Sink = Callable[[DataFrame, str], DataStreamWriter]

# Spark lists a batch's files with one task per file, which for small files costs more than reading them.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# By default Spark retains progress for only the last 100 batches of a query, and a backlog may have more.
PROGRESS_RETENTION_SETTINGS = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}

# On a mounted file system the default manager spawns several processes per rename. A plain rename is equally atomic.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StageRun(NamedTuple):
    """A stage's query and its row counts at the time it returned. A batch replayed after a crash is counted again."""

    query: StreamingQuery
    rows_read: int
    rows_written: int


def run_stage(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: Sink,
    checkpoint: str,
    interval: str | None = None,
) -> StageRun:
    """Run the transformed stream with ``run_stream``, observing row counts before and after ``transform``."""
    row_count = count("*").alias("rows")
    query = run_stream(
        transform(source.observe("read", row_count)).observe("written", row_count),
        sink,
        checkpoint,
        interval,
    )
    batch_metrics = [progress.observedMetrics for progress in query.recentProgress]
    return StageRun(
        query,
        *(
            sum(metrics[name].rows for metrics in batch_metrics if name in metrics)
            for name in ("read", "written")
        )
    )


def run_stream(
    stream: DataFrame, sink: Sink, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream from its checkpoint. Spark commits a batch only after it is written.

    Without ``interval``, process all available data and return once the query has stopped,
    raising if it failed. With a trigger interval such as ``"30 seconds"``, return the running query,
    which waits at most that long between batches.
    """
    spark = stream.sparkSession
    writer = sink(stream, checkpoint)
    with default_settings(
        spark,
        _stream_settings(spark, checkpoint)
        | ({} if interval else PROGRESS_RETENTION_SETTINGS),
    ):
        if interval:
            return writer.trigger(processingTime=interval).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its batch number.

    The last batch is replayed after a crash, so ``process_batch`` must be idempotent.
    """

    def sink(df: DataFrame, checkpoint_location: str) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", checkpoint_location
        ).foreachBatch(process_batch)

    return run_stream(stream, sink, checkpoint, interval)


def _stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = {
        LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism),
        **WRITE_SETTINGS,
    }
    return (
        settings | MOUNTED_CHECKPOINT_SETTINGS
        if folders.is_mounted(spark, checkpoint)
        else settings
    )
