import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.language_id import fit_identifier
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    prose,
    read_parquet_rows,
)
from tests.support import collect_dicts, collect_sorted_tuples

# Synthetic languages.
TRAINING_TEXTS = {"aa": ["abracadabra", "", "cadé"], "bb": [prose(1, 200), "b"]}
TRAINING_ROWS = [
    {"lang": lang, "text": text}
    for lang, texts in TRAINING_TEXTS.items()
    for text in texts
]


def get_context_byte_pairs(text, order):
    padded = b"\xff" * order + text.encode()
    return [
        (padded[pos : pos + order], padded[pos + order])
        for pos in range(len(padded) - order)
    ]


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits, one byte at a time, using PPM escape method C with exclusion."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for sample in training_texts
        for pair in get_context_byte_pairs(sample, order)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][byte] += 1

    def compute_probability(context, byte):
        escape_probability, excluded = 1.0, set()
        for byte_counts in filter(
            None, (context_counts[context[backoff:]] for backoff in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return escape_probability * byte_counts[byte] / total
            escape_probability, excluded = escape_probability * len(
                byte_counts
            ) / total, excluded | set(byte_counts)
        return escape_probability / (256 - len(excluded))

    return -sum(
        math.log2(compute_probability(*pair))
        for pair in get_context_byte_pairs(text, order)
    )


@pytest.mark.parametrize(
    "order, part_leaves",
    [(0, 10**6), (3, 10**6), (6, 10**6), (0, 5), (3, 200), (6, 500)],
)
def test_code_lengths_match_reference(spark, order, part_leaves):
    texts = ["", "abra", "a", "", "cadabré 日本", prose(2, 30), ""]
    identifier = fit_identifier(
        create_documents_df(spark, TRAINING_ROWS), order, part_leaves
    )
    actual = collect_dicts(
        identifier.code_lengths(
            create_documents_df(spark, make_document_rows(texts))
        ).orderBy("doc_id")
    )
    expected = [
        [
            reference_code_length(training_texts, text, order)
            for training_texts in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    assert (len(identifier.branch_ranges) > 1) == (part_leaves < 10**6)
    assert np.array([row["bits"] for row in actual]) == pytest.approx(
        np.array(expected)
    )


def test_model_partitions_cover_all_leaves_and_probabilities_sum_to_one(spark):
    parts = list(
        fit_identifier(
            create_documents_df(spark, TRAINING_ROWS), part_leaves=60
        ).parts()
    )
    leaf_counts = [
        sum(
            len(level.grams)
            for tree in part.trees.values()
            for level in tree.levels[3:]
        )
        for part in parts
    ]
    leaves = {
        (row["lang"], *pair)
        for row in TRAINING_ROWS
        for pair in get_context_byte_pairs(row["text"], 3)
    }
    max_branch_size = max(
        Counter((lang, context[-1]) for lang, context, _ in leaves).values()
    )
    assert sum(leaf_counts) == len(leaves) and max(leaf_counts) < 60 + max_branch_size
    for language in range(len(TRAINING_TEXTS)):
        for context in (b"abr", b"zzz", b" ba", b"\xff\xff\xff", b"\0\0\0"):
            ngrams = int.from_bytes(context) << 8 | np.arange(256)
            bits = sum(
                part.bits(language, ngrams) for part in parts if language in part.trees
            )
            assert np.exp2(-bits).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "training",
    [[], [*TRAINING_ROWS, {"lang": "cc", "text": None}, {"text": "no language"}]],
)
def test_predicts_trained_language_or_undetermined_for_every_row(spark, rows, training):
    predictions = collect_dicts(
        fit_identifier(create_documents_df(spark, training)).identify(
            create_documents_df(spark, rows)
        )
    )
    undetermined_rows = [
        row
        for row in rows
        if not (training and any(map(str.isalpha, row["text"] or "")))
    ]
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert {row["lang_pred"] for row in predictions} <= {"aa", "bb", "und"}
    assert Counter(
        row["doc_id"] for row in predictions if row["lang_pred"] == "und"
    ) == Counter(row["doc_id"] for row in undetermined_rows)


def test_language_ties_are_broken_alphabetically(spark):
    tied_df = create_documents_df(
        spark, [{"doc_id": 1, "lang": lang, "text": "same"} for lang in ("zz", "yy")]
    )
    assert (
        collect_sorted_tuples(
            fit_identifier(tied_df).identify(tied_df).select("lang_pred", "score")
        )
        == [("yy", 0.5)] * 2
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    language_by_id = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, "documents")
    }
    predictions = collect_dicts(queries.language_predictions(spark, sample_dir))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == language_by_id[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.97
    )
