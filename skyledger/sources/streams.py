"""Structured Streaming file source and file sink, configured to prevent silent data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from skyledger.sources import folders

# By default Spark ignores new files that are more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# The file sink's log of committed batches. Readers of the directory see only the files listed in it.
SINK_METADATA_DIR = "_spark_metadata"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a streaming reader that processes every file exactly once, regardless of age."""
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def file_sink(stream_df: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Return a streaming writer that appends each micro-batch to a directory exactly once.

    The sink skips batch IDs already in its metadata log. A new checkpoint restarts at batch 0 and
    would lose its first batches, so it is rejected if the directory already has committed batches.
    """
    spark = stream_df.sparkSession
    if not folders.exists(spark, f"{checkpoint}/offsets") and folders.list_child_names(
        spark, f"{folder}/{SINK_METADATA_DIR}"
    ):
        raise ValueError(
            f"{folder} was written from another checkpoint than {checkpoint}; keep the two together"
        )
    return stream_df.writeStream.options(path=folder, checkpointLocation=checkpoint)


def is_file_sink(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory is the output of a ``file_sink``."""
    return folders.exists(spark, f"{folder}/{SINK_METADATA_DIR}")
