"""Path-based tables with a declared schema, read and written through Spark's file data sources."""

import secrets
from collections.abc import Callable, Collection
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType, DateType, IntegerType, StringType, StructType

from skyledger.functions.epoch import utc_date, timestamp_to_utc_date
from skyledger.schemas import build_schema
from skyledger.scratch import staged
from skyledger.session import WRITE_SETTINGS, default_settings
from skyledger.sources import folders
from skyledger.sources.streams import file_sink, is_file_sink, file_stream_reader
from skyledger.sources.time_spans import TimeSpans

Partition = date | int | None

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Determines a write's staging directory. By default all writes share one and commit every file they find in it.
ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec. The partition column need not be part of the table's schema.

    Each file is sorted by ``order``, so range scans on those columns can skip most of the file.
    """

    column: str
    kind: DataType
    derive: Callable[[], Column]
    parse: Callable[[str], Partition]
    order: tuple[str, ...] = ()

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` for writing. Rebalancing evens out file sizes and splits skewed partitions."""
        return df.hint("rebalance", self.column).sortWithinPartitions(
            self.column, *self.order
        )


def by_date(column: str) -> Partitioning:
    """Partition by a date column."""
    return Partitioning(column, DateType(), lambda: col(column), date.fromisoformat)


def by_number(column: str) -> Partitioning:
    """Partition by an integer column."""
    return Partitioning(column, IntegerType(), lambda: col(column), int)


def by_epoch_seconds_day(column: str) -> Partitioning:
    """Partition by the UTC day of an epoch-seconds column."""
    return Partitioning(
        "utc_day", DateType(), lambda: utc_date(column), date.fromisoformat, (column,)
    )


def by_timestamp_day(column: str) -> Partitioning:
    """Partition by the UTC day of a timestamp column."""
    return Partitioning(
        "utc_day", DateType(), lambda: timestamp_to_utc_date(column), date.fromisoformat
    )


def by_hash(column: str, num_buckets: int) -> Partitioning:
    """Partition into a fixed number of hash buckets. A large bucket is still written by multiple tasks."""
    return Partitioning(
        "bucket",
        IntegerType(),
        lambda: pmod(xxhash64(column), num_buckets).cast("int"),
        int,
    )


def is_in_partitions(partition: Column, values: Collection[Partition]) -> Column:
    """Return a null-safe predicate that checks whether ``partition`` is in ``values``."""
    return coalesce(partition.cast("string"), lit(NULL_PARTITION)).isin(
        list(map(_format_partition_value, values))
    )


def write_and_count(write_fn: Callable[[DataFrame], None], df: DataFrame) -> int:
    """Write ``df`` and return its row count, observed in the final stage so task retries are not double-counted."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


def _format_partition_value(partition: Partition) -> str:
    return NULL_PARTITION if partition is None else str(partition)


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. It supports one writer at a time and reads as empty until first written.

    A table partitioned by day may set ``first_day`` as a retention cutoff. Earlier partitions are not read, even
    if they still exist in storage, and their rows are dropped on write. The null partition is always retained.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None
    format: str = "parquet"
    first_day: date | None = None

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return folders.exists(self.spark, self.path)

    def read_around(self, time_spans: TimeSpans) -> DataFrame:
        """Read rows whose ``event_time`` is within ``time_spans``. The table must be partitioned by event day."""
        return self.read_partitions(time_spans.days).filter(time_spans.condition())

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._load([self.path] if self.exists() else []).select(
            *self.schema.names
        )

    def read_partitions(self, values: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        column = self.partitioning.column
        if is_file_sink(self.spark, self.path):
            # Only the sink's metadata log at the table root distinguishes committed files from orphaned ones.
            return (
                self._load([self.path])
                .filter(is_in_partitions(col(column), values))
                .select(*self.schema.names)
            )
        paths = [
            f"{self.path}/{column}={_format_partition_value(value)}"
            for value in self.partitions() & set(values)
        ]
        return self._load(paths).select(*self.schema.names)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows appended since the consuming query's checkpoint."""
        reader = (
            file_stream_reader(self.spark, files_per_batch)
            .format(self.format)
            .schema(self._stored_schema())
        )
        path = folders.ensure_folder(self.spark, self.path)
        if folders.file_size(self.spark, path) is not None:
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        return self._unexpired(reader.load(path)).select(*self.schema.names)

    def partitions(self) -> set[Partition]:
        """Return the existing partition values, excluding any before ``first_day``."""
        prefix = f"{self.partitioning.column}="
        names = folders.list_child_names(self.spark, self.path)
        raw_values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        values = {
            None if value == NULL_PARTITION else self.partitioning.parse(value)
            for value in raw_values
        }
        return (
            {day for day in values if day is None or day >= self.first_day}
            if self.first_day
            else values
        )

    def membership(self) -> str:
        """Return the SQL predicate that selects rows within the retention window."""
        if not self.first_day:
            return "true"
        return f"{self.partitioning.column} IS NULL OR {self.partitioning.column} >= DATE '{self.first_day}'"

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values of ``df``."""
        return set(self.partition_sizes(df))

    def partition_sizes(self, df: DataFrame) -> dict[Partition, int]:
        """Return the row count of ``df`` per table partition, collecting one value per day or bucket."""
        return dict(df.groupBy(self.partitioning.derive()).count().collect())

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the row count. Uncommitted files from a killed append never become visible."""
        attempt_options = {ATTEMPT_OPTION: str(1 + secrets.randbelow(2**30))}
        return write_and_count(
            partial(self._save, mode="append", **attempt_options), self._arranged(df)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Delete all rows, then compute and write ``df``, which must not read from this table."""
        self._save(self._arranged(df), "overwrite", partitionOverwriteMode="static")

    def replace(self, df: DataFrame) -> None:
        """Like ``overwrite``, but stage ``df`` in full before deleting any existing rows.

        The table stays readable during a long rebuild and is left unchanged if computing ``df`` fails.
        """
        with staged(df) if self.exists() else nullcontext(df) as output_df:
            self.overwrite(output_df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        New files are committed only after every task has finished, so ``df`` may read from
        this table, and executor loss cannot corrupt it.
        """
        self._save(self._arranged(df), "overwrite", partitionOverwriteMode="dynamic")

    def sink(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return an exactly-once streaming append writer. Once started, it must be the table's only writer."""
        writer = file_sink(self._stored_rows(stream_df), self.path, checkpoint)
        return (
            writer.format(self.format)
            .options(**self._encoding())
            .partitionBy(self._partition_columns())
        )

    def _load(self, paths: list[str]) -> DataFrame:
        schema = self._stored_schema()
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_columns).filter(lit(False))
        reader = self.spark.read.format(self.format).schema(schema)
        return self._unexpired(
            (
                reader.option("basePath", self.path) if self.partitioning else reader
            ).load(paths)
        )

    def _unexpired(self, df: DataFrame) -> DataFrame:
        return df.filter(self.membership()) if self.first_day else df

    def _arranged(self, df: DataFrame) -> DataFrame:
        output_df = self._stored_rows(df)
        return self.partitioning.arranged(output_df) if self.partitioning else output_df

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        if is_file_sink(self.spark, self.path):
            raise ValueError(
                f"A stream writes {self.path}; readers would not see rows that are written past its log"
            )
        writer = df.write.options(**self._encoding(), **options)
        with default_settings(df.sparkSession, WRITE_SETTINGS):
            writer.save(self.path, self.format, mode, self._partition_columns())

    def _encoding(self) -> dict[str, str]:
        """Return Parquet options that enable dictionary encoding for string columns only.

        Timestamps and measurements have high cardinality, and trying to dictionary-encode them doubles the cost.
        """
        string_columns = [
            field.name for field in self.schema if field.dataType == StringType()
        ]
        return {"parquet.enable.dictionary": "false"} | {
            f"parquet.enable.dictionary#{name}": "true" for name in string_columns
        }

    def _partition_columns(self) -> list[str]:
        return [self.partitioning.column] if self.partitioning else []

    def _stored_rows(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        if not self.partitioning:
            return df
        return self._unexpired(
            df.withColumn(self.partitioning.column, self.partitioning.derive())
        )

    def _stored_schema(self) -> StructType:
        if not self.partitioning or self.partitioning.column in self.schema.names:
            return self.schema
        return build_schema(
            *self.schema, **{self.partitioning.column: self.partitioning.kind}
        )
