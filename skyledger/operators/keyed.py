"""Skew-resistant helpers for deduplicating, filtering and aggregating by key."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    row_number,
    xxhash64,
)

from skyledger.functions import ColumnOrName

# Maximum number of keys to broadcast, each as an 8-byte hash.
BROADCAST_LIMIT_KEYS = 1_000_000


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Key comparison is null-safe.

    Spark applies the rank filter in every task both before and after the shuffle, so each task
    shuffles at most one row per key, regardless of the number of duplicates.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("rank_in_key", rank)
        .where(col("rank_in_key") == 1)
        .drop("rank_in_key")
    )


def deduplicate_new_rows(
    df: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Return the first row of each key that is not in ``existing``. Key comparison is null-safe.

    The existing keys are unioned with the input and always rank first. This lets the deduplication and
    anti-join share one shuffle, before which each task drops its local duplicates on both sides.
    """
    combined = union_by_name([df, existing.select(*key, lit(True).alias("is_seen"))])
    return (
        keep_first_per_key(combined, key, [desc("is_seen"), *order_by])
        .where(isnull("is_seen"))
        .drop("is_seen")
    )


def prefilter_by_keys(
    df: DataFrame, lookup_keys: DataFrame, key: Sequence[ColumnOrName], key_count: int
) -> DataFrame:
    """Return a superset of the rows whose key is in ``lookup_keys``.

    If ``key_count`` is within the broadcast limit, a broadcast semi-join filters rows during the scan, reducing
    the next shuffle. A larger key set would need its own shuffle, so the input is returned unfiltered.
    """
    if key_count > BROADCAST_LIMIT_KEYS:
        return df
    hashes = lookup_keys.select(xxhash64(*key).alias("key_hash"))
    return df.join(broadcast(hashes), xxhash64(*key) == col("key_hash"), "left_semi")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their row count as ``copies``. Key comparison is null-safe."""
    return df.groupBy(*key).agg(count("*").alias("copies")).where(col("copies") > 1)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_tables_by_key(
    key: Sequence[str], **aggregations: tuple[DataFrame, Column]
) -> DataFrame:
    """Return one row per key, including null keys, with each table's aggregate; 0 where a table lacks the key."""
    aggregated = [
        df.groupBy(*key).agg(agg_expr.alias(name))
        for name, (df, agg_expr) in aggregations.items()
    ]
    return (
        union_by_name(aggregated)
        .groupBy(*key)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in aggregations))
    )


def apply_to_group_batches(
    df: DataFrame,
    key: list[str],
    order_by: str,
    transform: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Like ``applyInPandas``, but batches many groups per call, which is much faster when most groups are small.

    ``transform`` receives complete groups, each sorted by ``order_by`` and numbered in the ``group`` column.
    Keys must not be null, and the caller must bound the size of a group.
    """

    def transform_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunks in _rebatch_at_group_boundaries(batches, key):
            if any(map(len, chunks)):
                batch = pd.concat(chunks, ignore_index=True)
                yield transform(
                    batch.assign(group=batch.groupby(key, sort=False).ngroup())
                )

    return (
        df.repartition(*key)
        .sortWithinPartitions(*key, order_by)
        .mapInPandas(transform_partition, schema)
    )


def _rebatch_at_group_boundaries(
    batches: Iterator[pd.DataFrame], key: list[str]
) -> Iterator[list[pd.DataFrame]]:
    """Align sorted batches to group boundaries. A batch's last group is buffered, as it may continue in the next."""
    buffer, buffered_key = [], None
    for batch in batches:
        last_key = batch[key].iloc[-1]
        if last_key.equals(buffered_key):
            buffer.append(batch)
        else:
            in_last_group = batch[key].eq(last_key).all(axis=1)
            yield [*buffer, batch[~in_last_group]]
            buffer = [batch[in_last_group]]
            buffered_key = last_key
    yield buffer
