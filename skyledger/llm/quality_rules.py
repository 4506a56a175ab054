"""Rule-based quality filtering with weak supervision: no labels are needed, and no rule acts as a hard filter.

Each rule votes good or bad on a text, or abstains. Its vote probabilities for good and bad texts are estimated
from the agreement between rules across the corpus, using the expectation-maximisation algorithm of Dawid and Skene
(1979). Each text is then scored by its posterior probability of being good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from skyledger.llm.corpus import doc_id
from skyledger.llm.text_statistics import text_counts
from skyledger.scratch import materialise

BAD, GOOD, ABSTAIN = range(3)

# Prior probabilities that a rule votes bad, votes good or abstains, given a bad text and given a good one.
# The prior prevents label switching and has the weight of PRIOR_PSEUDOCOUNT texts.
VOTE_PRIORS = ((0.4, 0.4, 0.2), (0.02, 0.78, 0.2))
CLASS_PRIORS = (0.2, 0.8)
PRIOR_PSEUDOCOUNT = 10
MAX_EM_ITERATIONS = 1000


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on the fields of ``text_statistics.TextCounts``. If neither holds, the rule abstains."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.85 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "real_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.3 * n_letters", "n_capitals < 0.1 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations > 0.2 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines > 2 AND n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.15 * n_words",
    ),
    Rule("echoes", "n_echo_words > 0.15 * n_words", "n_echo_words < 0.05 * n_words"),
    Rule(
        "vocabulary",
        "n_distinct_words < power(n_words, 0.75)",
        "n_distinct_words > power(n_words, 0.88)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``classes``) and class-conditional vote probabilities (``votes[rule, class, vote]``)."""

    classes: np.ndarray
    votes: np.ndarray

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        joint = self.votes[:, :, :ABSTAIN] * self.classes[:, None]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        log_likelihood_ratios = np.log(self.votes[:, GOOD] / self.votes[:, BAD])
        log_odds = lit(float(np.log(self.classes[GOOD] / self.classes[BAD])))
        for rule_idx, weights in enumerate(log_likelihood_ratios.tolist()):
            log_odds += lit(weights)[votes[rule_idx]]
        return 1 / (1 + exp(-log_odds))


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, text counts, ``votes``, ``probability``, ``base_failed`` and ``kept`` for each row.

    ``base_failed`` flags texts with fewer than ``min_words`` words (including null and empty texts) or with more
    than ``max_repeat_percent`` of their words in repeated phrases. Other texts are kept if their probability is at
    least ``min_probability``. The label model is fitted on all rows, including duplicates.
    """
    counts_df = documents.select(doc_id(), text_counts().alias("counts")).select(
        "doc_id", "counts.*"
    )
    votes_df = materialise(counts_df).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    probability = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    scored = votes_df.withColumns(
        {"probability": probability, "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("probability") >= min_probability)
    )


def fit_label_model(votes_df: DataFrame, num_rules: int) -> LabelModel:
    """Fit on the ``votes`` column, which Spark aggregates into counts of at most ``3 ** num_rules`` patterns."""
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts], int).reshape(
        -1, num_rules
    )
    return maximise_likelihood(
        patterns, np.array([count for _, count in pattern_counts], float)
    )


def maximise_likelihood(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation over distinct vote ``patterns``, weighted by their ``counts``."""
    one_hot = np.eye(3)[patterns]
    class_probs = np.array(CLASS_PRIORS)
    vote_probs = np.tile(VOTE_PRIORS, (patterns.shape[1], 1, 1))
    for _ in range(MAX_EM_ITERATIONS):
        log_joint = np.log(class_probs) + np.einsum(
            "prv,rcv->pc", one_hot, np.log(vote_probs)
        )
        soft_counts = counts[:, None] * np.exp(
            log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
        )
        class_probs = _normalise_counts(
            soft_counts.sum(axis=0) + PRIOR_PSEUDOCOUNT * np.array(CLASS_PRIORS)
        )
        prev_vote_probs = vote_probs
        vote_probs = _normalise_counts(
            np.einsum("prv,pc->rcv", one_hot, soft_counts)
            + PRIOR_PSEUDOCOUNT * np.array(VOTE_PRIORS)
        )
        if np.abs(vote_probs - prev_vote_probs).max() < 1e-9:
            break
    return LabelModel(class_probs, vote_probs)


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
