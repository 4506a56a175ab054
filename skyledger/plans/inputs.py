"""Shared input loaders and setup helpers for the named queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.warehouse import Warehouse
from skyledger.operators import cleaning
from skyledger.scratch import scratch_folder
from skyledger.sources.datasets import read_dataset
from skyledger.sources.landing import restore_files


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw events with their arrival timestamps."""
    return read_dataset(spark, data_dir, "raw_events")


def valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events, including duplicates, for queries that do not need deduplicated input."""
    return cleaning.valid_reports(raw_events(spark, data_dir))


def observations(
    spark: SparkSession,
    data_dir: str,
    fields: Collection[str] = cleaning.TIEBREAK_FIELDS,
) -> DataFrame:
    """Derive the full observation table from the raw events, with at least the key columns and ``fields``."""
    return cleaning.observations(raw_events(spark, data_dir), fields)


def create_landing_folder(
    spark: SparkSession, data_dir: str, in_subfolders: bool = False
) -> str:
    """Restore the exported landing files to a new folder, optionally in hashed subfolders, and return its path."""
    folder = scratch_folder(spark)
    restore_files(read_dataset(spark, data_dir, "landing_files"), folder, in_subfolders)
    return folder


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch folder."""
    return Warehouse(spark, scratch_folder(spark))
