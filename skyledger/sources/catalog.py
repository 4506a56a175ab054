"""Spark catalog tables, for stages that read from or write to other teams' tables."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from skyledger.scratch import staged
from skyledger.session import WRITE_SETTINGS, default_settings
from skyledger.sources.streams import file_sink, is_file_sink, file_stream_reader
from skyledger.sources.tables import Partitioning, write_and_count, is_in_partitions
from skyledger.sources.time_spans import TimeSpans


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table that stages can use in place of a ``Table``. An existing table keeps its own layout."""

    spark: SparkSession
    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        empty_df = self.spark.createDataFrame([], self.schema).limit(0)
        partition_columns = []
        if self.partitioning:
            empty_df = self._with_partition(empty_df)
            partition_columns = [self.partitioning.column]
        empty_df.write.saveAsTable(self.name, self.format, "ignore", partition_columns)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._load().select(*self.schema.names)

    def read_around(self, time_spans: TimeSpans) -> DataFrame:
        """Read rows whose ``event_time`` is within ``time_spans``, pruning day partitions if the table has them."""
        df = self._load()
        if self._is_partitioned():
            df = df.filter(
                is_in_partitions(df[self.partitioning.column], time_spans.days)
            )
        return df.filter(time_spans.condition()).select(*self.schema.names)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows appended since the consuming query's checkpoint."""
        return (
            file_stream_reader(self.spark, files_per_batch)
            .table(self.name)
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as new files and return the number of rows written."""
        return write_and_count(self._insert, self._arranged(df))

    def replace(self, df: DataFrame) -> None:
        """Stage ``df`` in full, then overwrite the table with it."""
        with staged(df) as staged_df:
            self._insert(self._arranged(staged_df), overwrite=True)

    def sink(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return an exactly-once streaming append writer. Once started, it must be the table's only writer."""
        metadata = json.loads(
            self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [self.name]
            ).first()[0]
        )
        if (
            not is_file_sink(self.spark, metadata["location"])
            and not self.read().isEmpty()
        ):
            raise ValueError(
                f"{self.name} has rows that no stream wrote; a stream's log would hide them"
            )
        writer = file_sink(
            self._stored_rows(stream_df), metadata["location"], checkpoint
        )
        return writer.format(metadata["provider"]).partitionBy(
            metadata.get("partition_columns", [])
        )

    def _load(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.read.table(self.name)

    def _arranged(self, df: DataFrame) -> DataFrame:
        output_df = self._stored_rows(df)
        return (
            self.partitioning.arranged(output_df)
            if self._is_partitioned()
            else output_df
        )

    def _insert(self, df: DataFrame, overwrite: bool = False) -> None:
        with default_settings(df.sparkSession, WRITE_SETTINGS):
            df.write.option("partitionOverwriteMode", "static").insertInto(
                self.name, overwrite
            )

    def _is_partitioned(self) -> bool:
        return (
            bool(self.partitioning)
            and self.partitioning.column in self.spark.read.table(self.name).columns
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partitioning.column, self.partitioning.derive())

    def _stored_rows(self, df: DataFrame) -> DataFrame:
        output_df = self._with_partition(df) if self.partitioning else df
        return output_df.select(*self.spark.read.table(self.name).columns)
