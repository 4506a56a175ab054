import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.difference_cover import suffix_array
from skyledger.llm.repeated_substrings import remove_repeats
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    prose,
    read_parquet_rows,
    get_text_bytes,
)
from tests.support import assert_same_rows


def reference_substring_removal(rows, window=100):
    """Remove repeated substrings by scanning in doc_id order and tracking every byte window in a set."""
    seen_windows, results = set(), {}
    for row in sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"])):
        text = get_text_bytes(row)
        if (row["doc_id"], text) not in results:
            duplicate_mask = bytearray(len(text))
            for start in range(len(text) - window + 1):
                if text[start : start + window] in seen_windows:
                    duplicate_mask[start : start + window] = b"\1" * window
                seen_windows.add(text[start : start + window])
            spans = [
                {"start": run.start(), "stop": run.end()}
                for run in re.finditer(b"\1+", duplicate_mask)
            ]
            results[row["doc_id"], text] = (
                len(text),
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
    return [
        (row["doc_id"], *results[row["doc_id"], get_text_bytes(row)]) for row in rows
    ]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 2**21 - 1]), max_size=40), st.integers(1, 4))
def test_suffixes_are_sorted(symbols, copies):
    symbols *= copies
    assert suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_substring_removal_matches_reference_on_edge_cases(spark, rows):
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows)),
        reference_substring_removal(rows),
    )


def test_repeat_requires_full_window_within_one_document(spark):
    text = prose(1, 60)
    rows = make_document_rows(
        [text[:150], text[150:], f"<{text[:99]}>", f"<{text[20:120]}>", text[100:200]]
    )
    modified_df = (
        remove_repeats(create_documents_df(spark, rows))
        .filter("size(removed) > 0")
        .select("doc_id", "kept")
    )
    assert_same_rows(modified_df, [(3, b"<>")])


@pytest.mark.parametrize("window", [1, 9, 30])
def test_substring_removal_matches_reference_on_periodic_texts(spark, window):
    rng = Random(window)
    patterns = ["".join(rng.choices("aé", k=rng.randrange(1, 25))) for _ in range(12)]
    rows = make_document_rows(
        "".join(rng.choice(patterns) * rng.randrange(4) for _ in range(4))
        for _ in range(60)
    )
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows), window),
        reference_substring_removal(rows, window),
    )


def test_splitting_oversized_shards_preserves_results(spark, many_tasks):
    passage, notice = prose(1, 60), prose(2, 9)
    texts = [
        f"{prose(seed, 20)} {passage if seed % 2 else notice} {prose(-seed, 20, 9)}"
        for seed in range(10, 130)
    ]
    rows = make_document_rows(texts + [passage] * 50)
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows), shard_bytes=400),
        reference_substring_removal(rows),
    )


def test_long_single_byte_runs_of_varying_length_do_not_overflow_shard(spark):
    rows = make_document_rows("=" * size for size in range(6500, 6000, -1))
    non_empty_df = (
        remove_repeats(create_documents_df(spark, rows))
        .filter("length(kept) > 0")
        .select("doc_id", "kept")
    )
    assert_same_rows(non_empty_df, [(0, b"=")])


def test_repeated_passages_report_matches_reference_on_sample(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_substring_removal(
            read_parquet_rows(sample_dir, "documents")
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
