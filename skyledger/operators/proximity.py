"""Spatial proximity joins, implemented as equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    floor,
    lit,
    sequence,
    when,
    xxhash64,
)

# Slightly over one unit, so that no pair is missed because of floating-point error.
SEARCH_RADIUS = 1.001


def find_candidate_pairs(
    df: DataFrame,
    item: Column,
    axes: Sequence[Column],
    same: Sequence[str] = (),
    cell_size: int = 6,
) -> DataFrame:
    """Return candidate pairs of ``item`` values as ``a`` and ``b``, for the caller to filter by exact distance.

    The result includes every pair of rows that match on the ``same`` columns and differ by at most 1 on
    every axis, once in each order, as well as self-pairs. Cost scales with the number of nearby pairs
    rather than quadratically with the number of rows that match on ``same``.

    A row near the lower boundaries of its cell is replicated to the adjacent cells across them. Pairs are
    deduplicated by keeping the one shared cell where the two rows have no crossed boundary in common.
    A larger ``cell_size``, which must be at least 2, means fewer replicas but more candidates.
    """
    axis_names = [f"axis_{bit}" for bit in range(len(axes))]
    projected = df.select(
        *same,
        item.alias("item"),
        *(axis.alias(name) for axis, name in zip(axes, axis_names)),
    )
    base_indices = [floor(col(name) / cell_size) for name in axis_names]
    lower_indices = [
        floor((col(name) - SEARCH_RADIUS) / cell_size) for name in axis_names
    ]

    # Sets of cell boundaries are encoded as bitmasks, with one bit per axis.
    boundary_mask = sum(
        (lower < base).cast("int") * (1 << bit)
        for bit, (lower, base) in enumerate(zip(lower_indices, base_indices))
    )
    submasks = F.filter(
        sequence(lit(0), "near"), lambda mask: mask.bitwiseAND(col("near")) == mask
    )
    replicas = projected.withColumn("near", boundary_mask).withColumn(
        "crossed", explode(submasks)
    )
    cell_indices = [
        when(bit_get("crossed", lit(bit)) == 1, lower).otherwise(base)
        for bit, (lower, base) in enumerate(zip(lower_indices, base_indices))
    ]
    binned = replicas.select(
        xxhash64(*same, *cell_indices).alias("cell"), *same, "item", "crossed"
    )

    join_key = ["cell", *same]
    pairs = binned.toDF(*join_key, "a", "a_crossed").join(
        binned.toDF(*join_key, "b", "b_crossed"), join_key
    )
    return pairs.filter(col("a_crossed").bitwiseAND(col("b_crossed")) == 0).select(
        *same, "a", "b"
    )


def join_points_in_boxes(
    boxes: DataFrame,
    bounds: Sequence[tuple[Column, Column]],
    points: DataFrame,
    axes: Sequence[Column],
    same: Sequence[str] = (),
) -> DataFrame:
    """Range join each row of ``boxes`` to the ``points`` that match on ``same`` and lie within its ``bounds``.

    Each point is assigned to one unit cell and each box is replicated to every cell it overlaps, so scale the
    axes to make boxes one or two cells wide. The two tables must not share column names other than ``same``.
    """
    index_cols = [f"step_{i}" for i in range(len(bounds))]
    for index_col, (low, high) in zip(index_cols, bounds):
        boxes = boxes.withColumn(index_col, explode(sequence(floor(low), floor(high))))
    binned_points = points.withColumn("cell", xxhash64(*map(floor, axes)))
    pairs = (
        boxes.withColumn("cell", xxhash64(*index_cols))
        .drop(*index_cols)
        .join(binned_points, ["cell", *same])
        .drop("cell")
    )
    for axis, (low, high) in zip(axes, bounds):
        pairs = pairs.filter(axis.between(low, high))
    return pairs
