"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Identical texts map to a single node. Texts whose signatures match in a band share a bucket. Buckets are verified
in tiles of bounded size, each of which emits a spanning forest instead of all matching pairs.

A bucket too large for one tile is hash-partitioned into several. Each band partitions differently, so this already
connects large near-duplicate clusters at linear cost. Nodes that remain disconnected are then compared across
tiles, so no edge in a bucket is missed. Texts that provably have no match there, such as those that only share a
passage, are pruned first.

Per-key aggregates are materialised before being joined back, because only then can Spark split a skewed join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.llm import superminhash
from skyledger.llm.blocks import rebatch_by_bytes, rebatch_by_key, is_run_start
from skyledger.llm.corpus import (
    MAX_DOC_RANK,
    nest_rows,
    digest,
    doc_id,
    disable_broadcast,
    text_bytes,
)
from skyledger.llm.shingles import Shingles
from skyledger.llm.union_find import find_roots, label_components
from skyledger.operators.keyed import keep_first_per_key
from skyledger.scratch import Workspace, materialise

SHINGLING_BYTES = 1 << 18

# A text uses one unit of tile capacity per this many shingles, rounded up.
SHINGLES_PER_UNIT = 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    Every match is verified exactly. Banding misses a pair at the threshold with probability at most ``miss_chance``.
    ``tile_units`` limits the work per tile and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    band_slots: int = 5
    miss_chance: float = 1e-7
    tile_units: int = 256

    @property
    def bands(self) -> int:
        return superminhash.bands_needed(
            self.percent / 100, self.band_slots, self.miss_chance
        )


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept`` per row.

    ``kept`` is true if the row's id equals its component id, so duplicate rows get the same value. Null or wordless
    texts match nothing. Rows with null ids still connect others, but a component id is null only if all its ids are.
    """
    components = _assign_components(documents, similarity)
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the lowest id and then the lowest text digest.

    Rows with the same id and text form one group even if they have no words, and an arbitrary one is kept.
    """
    rank = coalesce(doc_id(), lit(MAX_DOC_RANK)).alias("doc_rank")
    components = _assign_components(documents, similarity).select(
        "root", "component_id", "node", rank
    )
    representatives = keep_first_per_key(
        components, ["root", "component_id"], ["doc_rank", "node"]
    )
    unique_rows = keep_first_per_key(
        nest_rows(documents, rank, _node_id()), ["doc_rank", "node"], ["doc_rank"]
    )
    return unique_rows.join(representatives, ["doc_rank", "node"], "left_semi").select(
        "row.*"
    )


def _node_id() -> Column:
    return digest(text_bytes()).alias("node")


def _assign_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rows = documents.select(doc_id(), _node_id(), text_bytes())
    texts = keep_first_per_key(rows.drop("doc_id"), ["node"], ["node"])
    with Workspace() as workspace:
        schema = "doc_id long, node binary, n_shingles long, buckets array<long>"
        signatures = workspace.store(
            rows.mapInArrow(partial(_compute_signatures, similarity), schema)
        )
        members = workspace.store(_bucket_members(signatures, similarity))
        texts = workspace.store(
            texts.join(
                disable_broadcast(members.select("node").distinct()),
                "node",
                "left_semi",
            )
        )

        tile = xxhash64("bucket", pmod(xxhash64("bucket", "node"), col("tiles"))).alias(
            "tile"
        )
        roots = find_roots(
            workspace.store(
                _find_verified_edges(members.select("node", tile), texts, similarity)
            ),
            workspace,
        )
        if not (large_bucket_members := members.filter(col("tiles") > 1)).isEmpty():
            tiles = _build_large_bucket_tiles(
                _with_roots(large_bucket_members, roots), texts, similarity, workspace
            )
            edges = workspace.store(
                _contract_edges(_find_verified_edges(tiles, texts, similarity), roots)
            )
            if not edges.isEmpty():
                merged_roots = find_roots(edges, workspace)
                root_mapping = roots.join(
                    merged_roots.toDF("root", "higher"), "root", "left"
                )
                roots = root_mapping.select(
                    "node", coalesce("higher", "root").alias("root")
                ).unionByName(merged_roots)

        components = workspace.store(_with_roots(signatures.drop("buckets"), roots))
        min_ids = workspace.store(
            components.filter(col("n_shingles") > 0)
            .groupBy("root")
            .agg(F.min("doc_id").alias("least"))
        )
        return materialise(
            components.join(min_ids, "root", "left").withColumn(
                "component_id", coalesce("least", "doc_id")
            )
        )


def _bucket_members(signatures: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of buckets with multiple nodes, deduplicating buckets that have identical node sets."""
    nodes = keep_first_per_key(
        signatures.filter(col("n_shingles") > 0).drop("doc_id"), ["node"], ["node"]
    )
    units = ceil(col("n_shingles") / SHINGLES_PER_UNIT).alias("units")
    entries = nodes.select(
        "node", "n_shingles", units, explode("buckets").alias("bucket")
    )
    fingerprints = {
        f"fingerprint_{seed}": bit_xor(xxhash64(lit(seed), "node")) for seed in range(2)
    }
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("nodes"),
        ceil(F.sum("units") / similarity.tile_units).alias("tiles"),
        *(fingerprint.alias(name) for name, fingerprint in fingerprints.items()),
    )
    unique_buckets = (
        buckets.filter(col("nodes") > 1)
        .groupBy("tiles", *fingerprints)
        .agg(F.min("bucket").alias("bucket"))
    )
    return entries.join(unique_buckets.select("bucket", "tiles"), "bucket")


def _build_large_bucket_tiles(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Build tiles covering every candidate pair that shares a large bucket and is not yet connected.

    Buckets with the same dominant component are merged into one candidate group (``crowd``), keyed by its root.
    That component's nodes are already connected, so they are hashed into separate blocks that are only paired with
    blocks of nodes from other components.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    dominant_roots = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("crowd")
    )
    candidates = workspace.store(
        members.join(workspace.store(dominant_roots), "bucket")
        .drop("bucket", "tiles")
        .distinct()
    )
    candidates = workspace.store(
        _prune_candidates(candidates, texts, similarity, workspace)
    )

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("units")).otherwise(0))
            * 2
            / similarity.tile_units
        )

    is_outside = col("root") != col("crowd")
    outer = col("outer")
    inner = col("inner")
    block_counts = candidates.groupBy("crowd").agg(
        count_blocks(is_outside).alias("outer"),
        count_blocks(~is_outside).alias("inner"),
    )
    node_hash = xxhash64("node")
    block = when(is_outside, pmod(node_hash, outer)).otherwise(
        outer + pmod(node_hash, inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outside, outer + inner).otherwise(outer) - 1
    )
    block_assignments = candidates.join(
        workspace.store(block_counts.filter(outer > 0)), "crowd"
    ).withColumn("block", block)
    tile = xxhash64("crowd", least("block", "partner"), greatest("block", "partner"))
    return block_assignments.withColumn("partner", explode(paired_blocks)).select(
        "node", tile.alias("tile")
    )


def _prune_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Keep the candidates whose Jaccard upper bound within their group meets the threshold.

    The bound uses the number of shingles shared with the rest of the group and the group's smallest set size.
    A hash collision can only make a shingle appear shared, so pruning causes no false negatives.
    """
    candidate_texts = candidates.select("crowd", "node").join(texts, "node")
    shingles = candidate_texts.mapInArrow(
        partial(_list_shingles, similarity), "crowd binary, node binary, shingle long"
    )
    member_key = xxhash64("crowd", "node")
    shingle_key = xxhash64("crowd", "shingle")
    shingle_counts = shingles.groupBy(shingle_key).agg(
        count("*").alias("n"), F.min(member_key).alias("member")
    )
    unshared_counts = (
        shingle_counts.filter(col("n") == 1)
        .groupBy("member")
        .agg(count("*").alias("unshared"))
    )
    min_sizes = workspace.store(
        candidates.groupBy("crowd").agg(F.min("n_shingles").alias("smallest"))
    )
    candidate_stats = (
        candidates.withColumn("member", member_key)
        .join(unshared_counts, "member", "left")
        .join(min_sizes, "crowd")
    )
    max_overlap = col("n_shingles") - coalesce("unshared", lit(0))
    min_union = col("n_shingles") + greatest(col("smallest") - max_overlap, lit(0))
    return candidate_stats.filter(
        100 * max_overlap >= similarity.percent * min_union
    ).select(*candidates.columns)


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tiles_by_node = tiles.groupBy("node").agg(collect_list("tile").alias("tiles"))
    tile_texts = tiles_by_node.join(texts, "node").select(
        explode("tiles").alias("tile"), "node", "text"
    )
    sorted_texts = tile_texts.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_texts.mapInArrow(
        partial(_verify_tiles, similarity), "node binary, other binary"
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for _ in edges.columns:
        edges = _with_roots(edges, roots).select("other", "root").toDF("node", "other")
    return edges.filter(col("node") != col("other"))


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bands = similarity.bands
    for batch in rebatch_by_bytes(batches, SHINGLING_BYTES):
        shingles = Shingles(batch["text"], similarity.shingle_words)
        signatures = superminhash.compute_signatures(
            shingles.hashes(),
            shingles.text_of,
            len(batch),
            bands * similarity.band_slots,
        )
        buckets = pa.FixedSizeListArray.from_arrays(
            superminhash.band_keys(signatures, bands).ravel(), bands
        )
        batch_with_counts = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(shingles.sizes)
        )
        yield batch_with_counts.append_column(
            "buckets", buckets.cast(pa.list_(pa.int64()))
        )


def _list_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, SHINGLING_BYTES):
        shingles = Shingles(batch["text"], similarity.shingle_words)
        member_keys = batch.select(["crowd", "node"]).take(shingles.text_of)
        yield member_keys.append_column(
            "shingle", pa.array(shingles.hashes().view(np.int64))
        )


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each tile's components by exact Jaccard similarity and link every node to its component's minimum node."""
    for batch in rebatch_by_key(batches, "tile", SHINGLING_BYTES):
        shingles = Shingles(batch["text"], similarity.shingle_words)
        roots = np.arange(len(batch))
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(batch["tile"].to_numpy())), len(batch)]
        ):
            sizes = shingles.sizes[start:stop]
            overlaps = shingles.overlaps(slice(start, stop))
            is_similar = 100 * overlaps >= similarity.percent * (
                sizes[:, None] + sizes - overlaps
            )
            roots[start:stop] = start + label_components(
                stop - start, *np.nonzero(is_similar)
            )
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {
                "node": batch["node"].take(non_roots),
                "other": batch["node"].take(roots[non_roots]),
            }
        )
