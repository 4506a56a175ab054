"""Readers for exported datasets, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources import folders
from skyledger.sources.tables import Table

DATASETS = {
    "poll_responses": schemas.POLL_RESPONSE_SCHEMA,
    "topic_messages": schemas.DELIVERY_SCHEMA,
    "landing_files": schemas.LANDING_FILE_SCHEMA,
    "raw_events": schemas.LANDED_EVENT_SCHEMA,
    "stored_observations": schemas.OBSERVATION_SCHEMA,
    "stored_positions": schemas.POSITION_SCHEMA,
    "stored_aircraft": schemas.AIRCRAFT_SCHEMA,
    "stored_metrics": schemas.DAILY_METRIC_SCHEMA,
}

# One core parses about this much compressed JSON per second.
JSON_BYTES_PER_TASK = 1024 * 1024


def dataset(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return a dataset with its declared schema. Raise if it is missing, so a mistyped path does not read as empty."""
    table = Table(spark, f"{data_dir}/{name}.parquet", DATASETS[name])
    if not table.exists():
        raise FileNotFoundError(table.path)
    return table


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a batch DataFrame."""
    return dataset(spark, data_dir, name).read()


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a dataset in place, starting from its first file."""
    return dataset(spark, data_dir, name).stream()


def read_json_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, repartitioning if needed to parallelise downstream JSON parsing."""
    table = dataset(spark, data_dir, name)
    return repartition_if_single_file(table.read(), table.path)


def stream_json_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a dataset, repartitioning if needed to parallelise downstream JSON parsing."""
    table = dataset(spark, data_dir, name)
    return repartition_if_single_file(table.stream(), table.path)


def repartition_if_single_file(rows: DataFrame, location: str) -> DataFrame:
    """Repartition a large single file, which may be one row group read by one task. Directories are not shuffled."""
    size_bytes = folders.file_size(rows.sparkSession, location) or 0
    num_partitions = min(
        size_bytes // JSON_BYTES_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions) if num_partitions > 1 else rows
