"""Readers that load saved data provider snapshots, one JSON document per file, as poll responses."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.sources.streams import file_stream_reader

DOCUMENT_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read each snapshot as a successful poll response with ``polled_at``, ``http_status`` and ``body``."""
    return _documents_to_polls(
        spark.read.options(**DOCUMENT_OPTIONS).format("text").load(folder)
    )


def stream_snapshots(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream snapshots not yet in the consuming query's checkpoint, with the schema of ``read_snapshots``."""
    return _documents_to_polls(
        file_stream_reader(spark, files_per_batch)
        .options(**DOCUMENT_OPTIONS)
        .format("text")
        .load(folder)
    )


def _documents_to_polls(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        col("_metadata.file_modification_time").alias("polled_at"),
        lit(HTTPStatus.OK.value).alias("http_status"),
        col("value").alias("body"),
    )
