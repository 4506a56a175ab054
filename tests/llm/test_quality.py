"""Tests for text statistics, the quality classifier and the quality rules."""

import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from skyledger.llm import quality_classifier, quality_rules, queries
from skyledger.llm.corpus import in_fold, read_table
from skyledger.llm.text_statistics import count_texts
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    prose,
    read_parquet_rows,
    get_text_bytes,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_echo_words",
]
EDGE_CASE_LABELS = [
    (8, 1),
    (8, 1),
    (6, 0),
    (7, None),
    (None, 1),
    (3, 0),
    (3, 1),
    (4, 7),
]


def reference_counts(text: bytes) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        len(re.findall(rb"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(words)),
        sum(a == b for a, b in pairwise(words)),
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("ab é#\n\r\x1c ", max_size=60), min_size=1, max_size=5))
def test_text_counts_match_reference(texts):
    counts = count_texts(pa.array(texts).cast(pa.binary()))
    assert list(zip(*(getattr(counts, name) for name in COUNT_COLUMNS))) == [
        reference_counts(text.encode()) for text in texts
    ]


def test_quality_rules_evaluate_every_row(spark, rows):
    results_df = quality_rules.apply_quality_rules(create_documents_df(spark, rows))
    assert_same_rows(
        results_df.select("doc_id", *COUNT_COLUMNS),
        [(row["doc_id"], *reference_counts(get_text_bytes(row))) for row in rows],
    )
    for row in collect_dicts(results_df):
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)


def test_label_model_recovers_rule_accuracies_from_votes():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = quality_rules.ABSTAIN
    model = quality_rules.maximise_likelihood(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.classes[quality_rules.GOOD] == pytest.approx(0.7, abs=0.015)


def test_single_bad_vote_does_not_reject_document(spark):
    texts = [prose(seed, 100) for seed in range(40)]
    spam_texts = [text.upper().replace(" ", "!! ### ") for text in texts[:10]]
    results = collect_dicts(
        quality_rules.apply_quality_rules(
            create_documents_df(
                spark, make_document_rows([texts[0].upper(), *spam_texts, *texts])
            )
        )
    )
    assert {row["doc_id"] for row in results if not row["kept"]} == set(range(1, 11))
    assert [
        row["votes"].count(quality_rules.BAD) for row in results if row["doc_id"] == 0
    ] == [1]


def test_quality_rules_agree_with_unseen_labels(spark, sample_dir):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(sample_dir, "labels")
    }
    results = collect_dicts(
        queries.quality_rule_results(spark, sample_dir).filter(~col("base_failed"))
    )
    assert (
        np.mean(
            [
                row["kept"] == quality_by_id[row["doc_id"]]
                for row in results
                if row["doc_id"] in quality_by_id
            ]
        )
        > 0.98
    )


def test_posterior_matches_two_class_gaussian_reference():
    rng = np.random.default_rng(2)
    class_samples = [
        rng.normal(0, stddev, (4000, quality_classifier.NUM_FEATURES))
        for stddev in (1.5, 1.0)
    ]
    design_matrices = [
        np.column_stack([np.ones(len(samples)), samples]) for samples in class_samples
    ]
    model = quality_classifier.classifier_from_moments(
        np.array([matrix.T @ matrix for matrix in design_matrices]),
        pooling=0,
        shrinkage=0,
    )

    def compute_density(samples, point):
        covariance = np.cov(samples.T)
        offset = point - samples.mean(axis=0)
        return np.exp(-offset @ np.linalg.solve(covariance, offset) / 2) / np.sqrt(
            np.linalg.det(covariance)
        )

    test_points = class_samples[1][:20]
    expected = [
        1
        / (
            1
            + compute_density(class_samples[0], point)
            / compute_density(class_samples[1], point)
        )
        for point in test_points
    ]
    assert model.probability(test_points) == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize("labels", [[], [(8, 1)], EDGE_CASE_LABELS])
def test_classifier_scores_every_row_with_edge_case_labels(spark, rows, labels):
    documents_df = create_documents_df(spark, rows)
    features_df = quality_classifier.extract_features(documents_df)
    model = quality_classifier.fit_classifier(
        features_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    predictions = collect_sorted_tuples(model.classify(features_df))
    assert len(predictions) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in predictions
    )
    assert labels or all(score == 0.5 for _, score, _ in predictions)
    accepted_df = model.accepted(documents_df)
    assert accepted_df.columns == documents_df.columns
    assert_same_rows(
        accepted_df.select("doc_id"),
        [(doc_id,) for doc_id, _, predicted in predictions if predicted],
    )


def test_classifier_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_dir, tmp_path
):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(sample_dir, "labels")
    }
    predictions_df = queries.quality_scores(spark, sample_dir)
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in collect_dicts(predictions_df)
    )
    held_out = [
        row
        for row in collect_dicts(predictions_df.filter("held_out"))
        if row["doc_id"] in quality_by_id
    ]
    assert (
        np.mean([row["predicted"] == quality_by_id[row["doc_id"]] for row in held_out])
        > 0.97
    )

    flipped_label = when(in_fold(3, 1), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), predictions_df)
