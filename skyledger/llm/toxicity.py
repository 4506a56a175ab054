"""Toxicity scoring with the weighted grammar in ``abuse_grammar``.

A lexicon maps words to classes, the grammar assigns a weight to each clause, and the sum of those weights is the
text's toxicity evidence. Labels are used to add insults to the lexicon, in any language, and to calibrate the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    log,
    log2,
    posexplode,
    xxhash64,
)

from skyledger.llm import abuse_grammar
from skyledger.llm.abuse_grammar import END, HARM, INSULT, OTHER, SLIGHT
from skyledger.llm.blocks import (
    TextBlock,
    from_byte_buffers,
    make_byte_table,
    rebatch_by_bytes,
    numbered,
)
from skyledger.llm.corpus import (
    binary_labels,
    doc_id,
    disable_broadcast,
    apply_text_udf,
    text_bytes,
)
from skyledger.llm.transducers import Transducer

WORD_BYTE = make_byte_table(rb"[0-9a-z'\x80-\xFF]")
PUNCTUATION_BYTE = make_byte_table(rb'[.!?;,"\n]')

# UTF-8 encoding of the right single quotation mark, which is treated as an apostrophe.
APOSTROPHE = "’".encode()

# Intercept and slope of the log odds as a function of log2(1 + evidence), for an untrained model.
DEFAULT_CALIBRATION = (-3.0, 4.0)

# A word is learned if its association with toxic texts has a p-value below exp(-SIGNIFICANCE_THRESHOLD).
SIGNIFICANCE_THRESHOLD = 10.0
MILD_INSULT_PRECISION = 0.6
INSULT_PRECISION = 0.95


class Tokens:
    """The lowercased words and punctuation marks of a block. Every text ends with a line feed."""

    def __init__(self, texts: pa.Array) -> None:
        self.block = block = TextBlock(texts, lower_case=True)
        in_word = block.flags(WORD_BYTE).copy()
        is_boundary = block.flags(PUNCTUATION_BYTE).copy()
        in_punctuation = is_boundary.copy()
        for starts, n_bytes in _find_multibyte_punctuation(block.data):
            is_boundary[starts] = True
            for offset in range(n_bytes):
                in_word[starts + offset], in_punctuation[starts + offset] = False, True
        is_boundary |= np.diff(in_word, prepend=False) | np.diff(
            in_punctuation, prepend=False
        )
        boundaries = np.append(np.flatnonzero(is_boundary), len(is_boundary))
        token_indices = np.flatnonzero((in_word | in_punctuation)[boundaries[:-1]])
        self.starts = boundaries[token_indices]
        self.stops = boundaries[token_indices + 1]
        self.text_of = np.repeat(
            np.arange(len(block)), np.diff(np.searchsorted(self.starts, block.offsets))
        )
        raw_ids, raw_tokens = numbered(
            from_byte_buffers(boundaries, block.raw).take(token_indices)
        )
        normalised_ids, self.vocabulary = numbered(
            pc.utf8_lower(
                _decode_words(pc.replace_substring(raw_tokens, APOSTROPHE, "'"))
            )
        )
        self.ids = normalised_ids[raw_ids]


def seed_lexicon() -> dict[str, int]:
    """Return the built-in mapping from word to word class, used before any training."""
    return {
        word: symbol
        for symbol, words in abuse_grammar.SEED_WORDS.items()
        for word in words.split()
    } | {"\n": END}


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated lexicon-based classifier. The defaults need no training for English, German, Spanish and French."""

    lexicon: dict[str, int] = field(default_factory=seed_lexicon)
    calibration: tuple[float, float] = DEFAULT_CALIBRATION
    grammar: Transducer = field(
        default_factory=abuse_grammar.clause_grammar, repr=False
    )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= 0.5), ``evidence`` and ``clauses`` for each row.

        Each matched clause has ``start`` and ``stop`` UTF-8 byte offsets and a ``weight``. Texts with no matches,
        including null and empty texts, get the minimum score. This does not trigger a shuffle.
        """
        matched = documents.select(
            doc_id(), self.clauses().alias("clauses")
        ).withColumn("evidence", _total_clause_weight())
        intercept, slope = self.calibration
        score = 1 / (1 + exp(-intercept - slope * log2(1 + col("evidence"))))
        predicted = (score >= 0.5).cast("int")
        return matched.select(
            "doc_id",
            score.alias("score"),
            predicted.alias("predicted"),
            "evidence",
            "clauses",
        )

    def clauses(self) -> Column:
        """Return an array column of the clauses in each text that match the grammar."""
        words = pa.array(list(self.lexicon))
        symbols = pa.array(list(self.lexicon.values()))
        match = partial(_match_clauses, self.grammar, words, symbols)
        return apply_text_udf(
            match, "array<struct<start: long, stop: long, weight: double>>"
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled by a hash of the id. The limit allows a broadcast join, which avoids
    shuffling the texts. Every confirmed word is added to the lexicon. Null and conflicting labels are ignored. With
    no labels, the default model is returned.
    """
    sample = (
        binary_labels(labels, "toxic")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    broadcast_labels = broadcast(documents.sparkSession.createDataFrame(sample))
    examples = (
        documents.select(doc_id(), text_bytes())
        .join(broadcast_labels, "doc_id")
        .select("text", "label")
    )
    base_rate = (sample["label"].to_numpy().sum() + 1) / (len(sample) + 2)
    seeds = seed_lexicon()
    learned = _learn_insults(examples, float(base_rate))
    model = ToxicityModel(
        seeds
        | {
            word: symbol
            for word, symbol in learned.items()
            if seeds.get(word, SLIGHT) == SLIGHT
        }
    )

    log_evidence = F.round(log2(1 + _total_clause_weight()), 2).alias("level")
    label_counts = (
        examples.withColumn("clauses", model.clauses())
        .groupBy(log_evidence, "label")
        .count()
        .collect()
    )
    return replace(
        model,
        calibration=_calibrate(*np.array(sorted(label_counts), float).reshape(-1, 3).T),
    )


def _total_clause_weight() -> Column:
    return aggregate(
        "clauses", lit(0.0), lambda total, clause: total + clause["weight"]
    )


def _learn_insults(examples: DataFrame, base_rate: float) -> dict[str, int]:
    """Select candidate insults by document frequency and confirm them by their distinct neighbours in toxic texts.

    Duplicates of a toxic text inflate the counts of all its rare words, but add no distinct neighbours.
    """
    partial_counts = examples.mapInArrow(
        _count_words, "word string, texts long, toxic long"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    counts = counts.withColumn("precision", col("toxic") / col("texts"))
    candidates = counts.filter(_is_significant(col("toxic"), base_rate)).select(
        "word", "precision"
    )

    bigrams = (
        examples.filter(col("label") == 1)
        .mapInArrow(_list_bigrams, "first string, second string")
        .distinct()
    )
    occurrences = bigrams.select(
        posexplode(array("first", "second")).alias("side", "word")
    )
    context_counts = (
        occurrences.groupBy("word", "side")
        .count()
        .groupBy("word")
        .agg(F.min("count").alias("contexts"))
    )
    candidate_stats = context_counts.join(disable_broadcast(candidates), "word")
    confirmed = (
        candidate_stats.filter(_is_significant(col("contexts"), base_rate))
        .select("word", "precision")
        .collect()
    )
    return {
        word: INSULT if precision >= INSULT_PRECISION else SLIGHT
        for word, precision in sorted(confirmed)
    }


def _is_significant(toxic_count: Column, base_rate: float) -> Column:
    """Check that a word's precision meets the minimum and significantly exceeds ``base_rate`` (Chernoff bound)."""
    precision = col("precision")
    non_toxic_term = coalesce(
        (1 - precision) * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    kl_divergence = precision * log(precision / base_rate) + non_toxic_term
    return (precision >= max(MILD_INSULT_PRECISION, base_rate)) & (
        toxic_count * kl_divergence >= SIGNIFICANCE_THRESHOLD * precision
    )


def _calibrate(
    log_evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression using damped Newton steps, with weak L2 regularisation towards the default."""
    features = np.column_stack([np.ones_like(log_evidence), log_evidence])
    l2_penalty = 0.1
    weights = np.array(DEFAULT_CALIBRATION)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (counts * (labels - probs)) - l2_penalty * (
            weights - DEFAULT_CALIBRATION
        )
        step = np.linalg.solve(
            features.T * (counts * probs * (1 - probs)) @ features
            + l2_penalty * np.eye(2),
            gradient,
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def _find_multibyte_punctuation(data: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the start offsets and byte length of multibyte punctuation and spaces.

    Covers U+0080 to U+00BF and U+2000 to U+203F, excluding the apostrophe.
    """
    starts = np.flatnonzero(data[:-1] == 0xC2)
    yield starts[data[starts + 1] >= 0x80], 2
    starts = np.flatnonzero(data[:-2] == APOSTROPHE[0])
    second, third = data[starts + 1], data[starts + 2]
    yield starts[
        (second == APOSTROPHE[1]) & (third != APOSTROPHE[2]) & (third >= 0x80)
    ], 3


def _decode_words(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([word.decode(errors="replace") for word in words.to_pylist()])


def _match_clauses(
    grammar: Transducer, words: pa.Array, classes: pa.Array, texts: pa.Array
) -> pa.Array:
    """Run the grammar on clauses containing an insult or harm word, since no other clause can match."""
    tokens = Tokens(texts)
    symbols = (
        classes.take(pc.index_in(tokens.vocabulary, words))
        .fill_null(OTHER)
        .to_numpy()[tokens.ids]
    )
    clause_ends = np.flatnonzero(symbols == END)
    candidates = np.unique(
        np.searchsorted(
            clause_ends, np.flatnonzero(np.isin(symbols, (INSULT, SLIGHT, HARM)))
        )
    )
    starts, ends = np.append(0, clause_ends + 1)[candidates], clause_ends[candidates]
    weights = np.array(
        [
            grammar.weigh(symbols[start : end + 1].tolist())
            for start, end in zip(starts, ends)
        ]
    )
    starts, ends, weights = starts[weights > 0], ends[weights > 0], weights[weights > 0]
    text_ids = tokens.text_of[starts]
    text_offsets = tokens.block.offsets[text_ids]
    fields = [
        tokens.starts[starts] - text_offsets,
        tokens.stops[ends - 1] - text_offsets,
        weights,
    ]
    matches = pa.StructArray.from_arrays(fields, ["start", "stop", "weight"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)), matches
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, 4 << 20):
        tokens = Tokens(batch["text"])
        word_ids, text_ids = np.divmod(
            pc.unique(tokens.ids * len(batch) + tokens.text_of).to_numpy(), len(batch)
        )
        toxic_counts = np.bincount(
            word_ids, batch["label"].to_numpy()[text_ids]
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "word": tokens.vocabulary,
                "texts": np.bincount(word_ids),
                "toxic": toxic_counts,
            }
        )


def _list_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct token bigrams of each block. The final line feed wraps around to precede the first text."""
    for batch in rebatch_by_bytes(batches):
        tokens = Tokens(batch["text"])
        ids = tokens.ids.astype(np.int64)
        vocab_size = len(tokens.vocabulary)
        first, second = np.divmod(
            pc.unique(ids * vocab_size + np.roll(ids, -1)).to_numpy(), vocab_size
        )
        yield pa.record_batch(
            {
                "first": tokens.vocabulary.take(first),
                "second": tokens.vocabulary.take(second),
            }
        )
