from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from skyledger.llm import queries, superminhash
from skyledger.llm.blocks import splitmix64
from skyledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from skyledger.llm.union_find import find_roots
from skyledger.scratch import Workspace
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    make_document_rows,
    odd_rows,
    prose,
    read_parquet_rows,
    get_text_bytes,
)
from tests.support import assert_same_rows


def reference_duplicate_groups(rows, shingle_words=5, threshold_percent=80):
    """Group near-duplicates by the exact Jaccard similarity of every pair of shingle sets."""
    tokenized_texts = [get_text_bytes(row).lower().split() for row in rows]
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_words])
            for pos in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = defaultdict(list)
    for row, label in zip(rows, labels):
        ids_by_label[label] += [] if row["doc_id"] is None else [row["doc_id"]]
    component_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (row["doc_id"], len(shingles), component_id, row["doc_id"] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def reference_signature(elements, num_slots):
    """Compute the SuperMinHash signature without early stopping."""
    signature = [2**64 - 1] * num_slots
    for element in elements.tolist():
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            hash_value = int(
                splitmix64(
                    np.array(
                        [(element + (rank + 1) * superminhash.GOLDEN_GAMMA) % 2**64],
                        np.uint64,
                    )
                )[0]
            )
            swap_index = rank + ((hash_value >> 48) * (num_slots - rank) >> 16)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 48 | hash_value % 2**48
            )
    return signature


def test_early_stopping_preserves_signatures():
    sets = [
        np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
        for size in (1, 0, 2, 9, 150)
    ]
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    actual = superminhash.compute_signatures(
        np.concatenate(sets), set_ids, len(sets), 24
    )
    assert actual.tolist() == [reference_signature(elements, 24) for elements in sets]


def test_similarity_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, num_slots = 2000, 64
    elements = np.random.default_rng(1).integers(0, 2**64, (num_pairs, 40), np.uint64)
    left, right = (
        superminhash.compute_signatures(
            subset.ravel(), np.repeat(np.arange(num_pairs), 30), num_pairs, num_slots
        )
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / num_slots


def test_union_find_merges_components_across_partitions(spark, many_tasks):
    edges = [
        *pairwise(Random(1).sample(range(100), 100)),
        *((199, node) for node in range(100, 199)),
        (7, 7),
    ]
    with Workspace() as workspace:
        roots_df = find_roots(
            spark.createDataFrame(edges, "a long, b long").repartition(5), workspace
        )
        assert_same_rows(
            roots_df, [(node, node // 100 * 100) for node in range(200) if node % 100]
        )


def test_duplicate_groups_match_reference_on_edge_cases(spark, rows):
    assert_same_rows(
        group_near_duplicates(create_documents_df(spark, rows)),
        reference_duplicate_groups(rows),
    )


def test_duplicate_groups_match_reference_on_sample(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_parquet_rows(sample_dir, "documents"), 3, 85
    )
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = make_document_rows(
        " ".join(f"w{word}" for word in range(size)) for size in (20, 17, 15, 12)
    )
    grouped_df = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(shingle_words=1, percent=85)
    )
    assert_same_rows(
        grouped_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 0), (3, 3)]
    )


@pytest.mark.parametrize("band_slots, miss_chance", [(5, 1e-7), (1, 1e-4)])
def test_tiling_large_buckets_preserves_duplicate_groups(
    spark, many_tasks, band_slots, miss_chance
):
    article, passage = prose(1, 150), prose(2, 100)
    texts = [
        replace_random_words(article, seed, 1 + seed % 6) for seed in range(90)
    ] + [article] * 30
    texts += [
        f"{passage} {replace_random_words(prose(100 + seed // 2, 16), seed, 1)}"
        for seed in range(60)
    ]
    texts += [f"{passage} {prose(seed, 60)}" for seed in range(200, 230)]
    rows = make_document_rows(Random(3).sample(texts, len(texts)))
    config = SimilarityConfig(
        band_slots=band_slots, miss_chance=miss_chance, tile_units=6
    )
    assert_same_rows(
        group_near_duplicates(create_documents_df(spark, rows), config),
        reference_duplicate_groups(rows),
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    documents_df = create_documents_df(spark, odd_rows())
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected_ids = [*range(9), 11, 50, 51, 60, 60, None, None, -(2**63)]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
