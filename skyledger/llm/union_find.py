"""Connected components using union-find within each partition, with Spark merging the resulting trees."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from skyledger.scratch import Workspace

MAX_EDGES_PER_BATCH = 500_000


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its component, given edges between ``left`` and ``right``."""
    parent = np.arange(n_nodes)
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def find_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``edges`` must have two columns of the same type. Each iteration reduces edges to trees within each partition,
    applies pointer jumping and repartitions by node, so the number of iterations is logarithmic in the path length.
    Each task emits one edge per node, and the edges to a high-degree root are never shuffled to a single partition.

    Materialise ``edges`` first if it comes from a Python UDF. Two such steps in one task need two Python workers, and
    an executor keeps all its workers, and their memory, for the rest of the application.
    """
    edges = edges.toDF("node", "root")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in edges.dtypes)

    def merge_by_node(trees: DataFrame) -> DataFrame:
        return (
            trees.distinct().repartition("node").mapInArrow(_union_edge_batches, schema)
        )

    forest = workspace.store(
        merge_by_node(edges.mapInArrow(_union_edge_batches, schema))
    )
    while not _has_converged(forest):
        parents = workspace.store(
            forest.groupBy("node").agg(F.min("root")).toDF("root", "higher")
        )
        compressed = forest.join(parents, "root", "left").select(
            "node", coalesce("higher", "root").alias("root")
        )
        forest = workspace.advance(forest, merge_by_node(compressed))
        workspace.release(parents)
    return forest


def _has_converged(forest: DataFrame) -> bool:
    """Check that no node has multiple roots and that no root has a root of its own."""
    endpoints = forest.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.max("has_root").alias("has_root")
    )
    return node_stats.filter((col("has_root") == 1) & (col("links") > 1)).isEmpty()


def _union_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_PER_BATCH:
            yield _build_forest(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_forest(pa.concat_batches(buffer))


def _build_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    roots = label_components(
        len(nodes),
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
    )
