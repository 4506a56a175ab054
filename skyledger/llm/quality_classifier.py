"""A quality classifier using regularised quadratic discriminant analysis over text statistics.

High-quality text clusters tightly in this feature space while low-quality text varies in all directions. One
Gaussian per class captures this, whereas a linear boundary cannot. The shrinkage follows Friedman, "Regularized
Discriminant Analysis" (1989).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from skyledger.llm.corpus import binary_labels, doc_id, apply_text_udf
from skyledger.llm.text_statistics import TextCounts, count_texts
from skyledger.scratch import materialise

# Each entry is (numerator, denominator, smoothing). Smoothing damps the ratio for very short texts.
RATIO_FEATURES = (
    ("n_capitals", "n_letters", 50),
    ("n_digits", "word_chars", 200),
    ("n_symbols", "word_chars", 50),
    ("n_exclamations", "word_chars", 50),
    ("n_pauses", "word_chars", 50),
    ("n_dup_lines", "n_lines", 2),
    ("n_letterless_words", "n_words", 10),
    ("n_echo_words", "n_words", 10),
    ("n_repeat_words", "n_words", 10),
)
NUM_FEATURES = len(RATIO_FEATURES) + 4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitener`` is the covariance's inverse Cholesky factor, computed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted, fixed-size model that scores documents without a shuffle."""

    bad: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each row is good."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )

    def classify(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) for each ``extract_features`` row."""

        @arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(self.probability(_to_feature_matrix(features)))

        scored = features_df.select("doc_id", score("features").alias("score"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def accepted(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents that score at least ``min_score``, keeping all columns."""
        score = apply_text_udf(
            lambda texts: pa.array(
                self.probability(features_from_counts(count_texts(texts)))
            ),
            "double",
        )
        return documents.filter(score >= min_score)


def extract_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` per row, materialised so fitting and scoring share one pass over the texts.

    Features depend only on the text. Null text is treated as empty.
    """

    def compute_features(texts: pa.Array) -> pa.Array:
        features = features_from_counts(count_texts(texts))
        return pa.FixedSizeListArray.from_arrays(features.ravel(), NUM_FEATURES).cast(
            pa.list_(pa.float64())
        )

    return materialise(
        documents.select(
            doc_id(),
            apply_text_udf(compute_features, "array<double>").alias("features"),
        )
    )


def fit_classifier(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.05,
) -> QualityClassifier:
    """Fit on all feature rows whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each covariance is shrunk towards the pooled covariance by ``pooling`` and towards a diagonal by ``shrinkage``,
    so it is invertible at any sample size. Null and conflicting labels are ignored, and documents are not
    deduplicated. An empty class gets a distribution similar to the other class's, with a low prior. With no labels,
    every row scores 0.5.
    """
    labelled = features_df.join(binary_labels(labels, "quality"), "doc_id").select(
        "label", "features"
    )
    partial_sums = labelled.mapInArrow(
        _compute_moments, "label int, cell int, total double"
    )
    moments = np.zeros((2, (NUM_FEATURES + 1) ** 2))
    for label, cell, total in (
        partial_sums.groupBy("label", "cell").sum("total").collect()
    ):
        moments[label, cell] = total
    return classifier_from_moments(
        moments.reshape(2, NUM_FEATURES + 1, NUM_FEATURES + 1), pooling, shrinkage
    )


def classifier_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityClassifier:
    """Build a classifier from the per-class sums of outer products of ``(1, *features)``."""
    class_counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    num_rows = max(class_counts.sum(), 1)
    global_mean = sums.sum(axis=0) / num_rows
    means = [
        total / count if count else global_mean
        for total, count in zip(sums, class_counts)
    ]
    scatters = [
        product - count * np.outer(mean, mean)
        for product, count, mean in zip(products, class_counts, means)
    ]
    pooled_cov = sum(scatters) / num_rows
    diagonal_cov = np.diag(
        np.diag(products.sum(axis=0)) / num_rows - global_mean**2 + 1e-4
    )

    def fit_gaussian(label: int) -> Gaussian:
        class_cov = (scatters[label] + pooled_cov) / (class_counts[label] + 1)
        covariance = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        prior = (class_counts[label] + 1) / (class_counts.sum() + 2)
        return Gaussian(
            means[label],
            np.linalg.inv(np.linalg.cholesky(covariance)),
            float(np.log(prior)),
        )

    return QualityClassifier(bad=fit_gaussian(0), good=fit_gaussian(1))


def features_from_counts(counts: TextCounts) -> np.ndarray:
    """Return one feature row per text. Ratios are arcsine-sqrt and sizes log transformed to be closer to normal."""
    ratios = [
        getattr(counts, num) / (getattr(counts, denom) + smoothing)
        for num, denom, smoothing in RATIO_FEATURES
    ]
    mean_word_length = (counts.word_chars + 50) / (counts.n_words + 10)
    sizes = [
        counts.n_words + 10,
        counts.n_distinct_words + 10,
        counts.n_lines + 1,
        mean_word_length,
    ]
    return np.column_stack([*np.arcsin(np.sqrt(ratios)), *np.log(sizes)])


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, NUM_FEATURES)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells = np.arange((NUM_FEATURES + 1) ** 2, dtype=np.int32)
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), _to_feature_matrix(batch["features"])]
        )
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            totals = (class_rows.T @ class_rows).ravel()
            yield pa.record_batch(
                {"label": np.full_like(cells, label), "cell": cells, "total": totals}
            )
