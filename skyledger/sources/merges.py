"""Idempotent inserts, merges and upserts for partitioned tables. Each reads and writes only affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyledger.operators.keyed import deduplicate_new_rows, prefilter_by_keys
from skyledger.scratch import cached
from skyledger.sources.catalog import CatalogTable
from skyledger.sources.redo import RedoLog
from skyledger.sources.tables import Table, is_in_partitions
from skyledger.sources.time_spans import TimeSpans


def insert_new(table: Table, df: DataFrame, key_columns: Sequence[str]) -> None:
    """Append one row per key that is not already in the table. The key must determine the partition.

    The table itself is the deduplication state. No file is rewritten, so downstream streaming
    queries see each row once, and an interrupted insert can be completed by retrying it.
    """
    table.append(
        deduplicate_new_rows(
            df, find_candidate_duplicate_keys(table, df, key_columns), key_columns
        )
    )


def find_candidate_duplicate_keys(
    table: Table | CatalogTable, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return existing keys that may also occur in ``df``: a superset of the actual duplicates.

    Reads only the key columns of the affected partitions. If ``event_time`` is part of the key, the scan is also
    limited to the time ranges in ``df``, so a minute of new events reads about a minute of existing ones.
    """
    if not table.exists():
        return table.read().select(*key_columns)
    if "event_time" in key_columns:
        time_spans = TimeSpans.of(df)
        return prefilter_by_keys(
            table.read_around(time_spans).select(*key_columns),
            df,
            key_columns,
            time_spans.row_count,
        )
    row_counts = table.partition_sizes(df)
    return prefilter_by_keys(
        table.read_partitions(row_counts).select(*key_columns),
        df,
        key_columns,
        sum(row_counts.values()),
    )


def merge(
    table: Table, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``.

    Partitions with no new or updated rows are skipped. The rest go to a redo log next to the table first, so the
    next merge can complete an overwrite interrupted by a crash. If the table does not exist, ``df`` is written as is.
    """
    if not table.exists():
        table.replace_partitions(df)
        return
    redo_log = RedoLog(table.spark, f"{table.path}.redo", table.replace_partitions)
    redo_log.finish()
    with cached(df):
        existing_df = table.read_partitions(table.partitions_of(df))
        with cached(merge_fn(existing_df, df).select(*table.schema.names)) as merged_df:
            if changed_partitions := table.partitions_of(
                merged_df.subtract(existing_df)
            ):
                redo_log.run(
                    merged_df.filter(
                        is_in_partitions(
                            table.partitioning.derive(), changed_partitions
                        )
                    )
                )


def upsert(table: Table, df: DataFrame, key_columns: Sequence[str]) -> None:
    """Insert ``df``, replacing existing rows with the same key. The key must determine the partition."""
    merge(
        table,
        df,
        lambda existing_df, new_df: deduplicate_new_rows(
            existing_df, new_df, key_columns
        ).unionByName(new_df),
    )
