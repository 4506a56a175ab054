"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it was observed,
after an escape from every longer one (method C, with exclusion). The model is static during scoring, so a text's
code length is a sum over its bytes. The predicted language is the one with the shortest code length.

Every non-empty context of a byte ends in the preceding byte, so a tree splits into 256 branches that share only the
root, and each byte is encoded within one branch. A model too large for one task is partitioned by branch and
applied one partition at a time. The partial code lengths sum to the exact total, so no pruning is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_repeat,
    col,
    element_at,
    length,
    lit,
    shiftright,
    when,
    zip_with,
)

from skyledger.llm.blocks import (
    to_byte_buffers,
    rebatch_by_bytes,
    numbered,
    slice_by_size,
)
from skyledger.llm.corpus import BATCH_BYTES, doc_id, apply_text_udf, text_bytes
from skyledger.scratch import Workspace, materialise

UNDETERMINED = "und"
MAX_ORDER = 6
BRANCHES = 256

# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class Level:
    """Statistics for contexts of one length. An n-gram packs a context and its next byte into a big-endian integer.

    ``escape_bits`` includes the bits saved in the next shorter context by excluding the bytes observed in this one.
    """

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    gram_bits: np.ndarray


class ContextTree:
    """Static PPM statistics for complete branches of one language, stored as sorted arrays per tree depth."""

    def __init__(
        self, root: np.ndarray, leaves: np.ndarray, leaf_counts: np.ndarray, order: int
    ) -> None:
        """Build the tree from the language's byte counts (``root``), summing leaf counts for all other nodes."""
        self.levels: list[Level] = []
        lower_order_grams = np.arange(256)
        lower_order_probs = np.full(256, 1 / 256)
        non_root_levels = [(leaves, leaf_counts)] * order if len(leaves) else []
        for depth, (grams, counts) in enumerate(
            [(np.flatnonzero(root), root[root > 0]), *non_root_levels]
        ):
            level_grams, gram_ids = np.unique(
                _last_bytes(grams, depth + 1), return_inverse=True
            )
            gram_counts = np.bincount(gram_ids, counts)
            contexts, context_ids, distinct_counts = np.unique(
                level_grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, gram_counts) + distinct_counts
            excluded_probs = lower_order_probs[
                np.searchsorted(
                    lower_order_grams, _last_bytes(level_grams, max(depth, 1))
                )
            ]
            remaining_mass = np.maximum(
                1 - np.bincount(context_ids, excluded_probs), np.finfo(float).eps
            )
            probs = gram_counts / totals[context_ids]
            self.levels.append(
                Level(
                    contexts,
                    -np.log2(distinct_counts / totals / remaining_mass),
                    level_grams,
                    -np.log2(probs),
                )
            )
            lower_order_grams = level_grams
            lower_order_probs = probs

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each highest-order n-gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.levels))):
            queries = _last_bytes(grams[pending], depth + 1)
            positions, is_match = _search_sorted(level.grams, queries)
            bits[pending[is_match]] += level.gram_bits[positions[is_match]]
            pending = pending[~is_match]
            positions, is_escape = _search_sorted(
                level.contexts, queries[~is_match] >> 8
            )
            bits[pending[is_escape]] += level.escape_bits[positions[is_escape]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class ModelPartition:
    """The part of the model a task loads: a range of global ``branches``, as trees keyed by language index."""

    order: int
    languages: int
    branches: slice
    trees: dict[int, ContextTree]

    def bits(self, language: int, grams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each n-gram, or zero for n-grams in other partitions."""
        branch = BRANCHES * language + _last_bytes(grams >> 8, 1)
        bits = np.zeros(len(grams))
        in_partition = (self.branches.start <= branch) & (branch < self.branches.stop)
        bits[in_partition] = self.trees[language].bits(grams[in_partition])
        return bits

    def code_lengths(self, texts: pa.Array) -> pa.Array:
        """Return this partition's partial code length per text and language, looking up each distinct n-gram once."""
        offsets, data = to_byte_buffers(texts)
        gram_ids, grams = numbered(_extract_ngrams(offsets, data, self.order))
        is_nonempty = np.diff(offsets) > 0
        lengths = np.zeros((len(texts), self.languages))
        for language in self.trees:
            bits_per_byte = self.bits(language, grams.to_numpy())[gram_ids]
            lengths[is_nonempty, language] = np.add.reduceat(
                bits_per_byte, offsets[:-1][is_nonempty]
            )
        return pa.FixedSizeListArray.from_arrays(lengths.ravel(), self.languages).cast(
            pa.list_(pa.float64())
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: sorted ``languages``, their byte counts (``roots``) and stored n-gram counts (``leaves``)."""

    order: int
    languages: list[str]
    roots: np.ndarray
    leaves: DataFrame
    branch_ranges: list[slice]

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its posterior ``score`` (uniform prior) and ``bits_per_byte`` per row.

        Ties are broken alphabetically. Texts that are null or contain no letters get ``und``, a score of 0
        and a null code length, as do all texts if the model has no languages.
        """
        scored = self.code_lengths(documents).withColumn("shortest", array_min("bits"))
        min_bits = col("shortest")
        prediction = element_at(
            _language_array(self.languages),
            array_position("bits", min_bits).cast("int"),
        )
        normaliser = aggregate(
            "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
        )
        is_known = col("has_letter") & min_bits.isNotNull()
        return scored.select(
            "doc_id",
            when(is_known, prediction).otherwise(UNDETERMINED).alias("lang_pred"),
            when(is_known, 1 / normaliser).otherwise(0.0).alias("score"),
            when(is_known, min_bits / col("n_bytes")).alias("bits_per_byte"),
        )

    def code_lengths(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``has_letter`` and the per-language ``bits`` for each row.

        Null texts are treated as empty. Each model partition takes one pass over the texts and adds to a running
        total on each row, so no shuffle is needed.
        """
        scored = documents.select(
            doc_id(),
            text_bytes(),
            array_repeat(lit(0.0), len(self.languages)).alias("bits"),
        )
        has_letter = col("text").cast("string").rlike(r"\p{L}").alias("has_letter")
        with Workspace() as workspace:
            checkpoint = None
            for index, partition in enumerate(self.parts()):
                if index:
                    scored = checkpoint = (
                        workspace.store(scored)
                        if checkpoint is None
                        else workspace.advance(checkpoint, scored)
                    )
                partial_bits = apply_text_udf(partition.code_lengths, "array<double>")
                scored = scored.withColumn(
                    "bits", zip_with("bits", partial_bits, lambda acc, bits: acc + bits)
                )
            return materialise(
                scored.select(
                    "doc_id", length("text").alias("n_bytes"), has_letter, "bits"
                )
            )

    def parts(self) -> Iterator[ModelPartition]:
        """Load and yield one model partition per branch range."""
        leaves = _with_branch_index(self.leaves, self.languages)
        for branches in self.branch_ranges:
            table = (
                leaves.filter(col("branch").between(branches.start, branches.stop - 1))
                .drop("branch")
                .toArrow()
            )
            language_ids, grams, counts = (
                table[name].to_numpy() for name in ("language", "gram", "seen")
            )
            trees = {}
            for language in range(
                branches.start // BRANCHES, (branches.stop - 1) // BRANCHES + 1
            ):
                mask = language_ids == language
                trees[language] = ContextTree(
                    self.roots[language], grams[mask], counts[mask], self.order
                )
            yield ModelPartition(self.order, len(self.languages), branches, trees)


def fit_identifier(
    documents: DataFrame, order: int = 3, part_leaves: int = 1_000_000
) -> LanguageIdentifier:
    """Fit a model with contexts of up to ``order`` bytes on the full text of every row with a non-null ``lang``.

    Duplicate rows are counted each time, and languages with only null or empty texts are omitted. A task loads
    ``part_leaves`` leaves at a time, plus at most one extra branch of up to ``256 ** order`` leaves.
    The partition size determines the number of passes over the texts but does not affect code lengths.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")
    labelled = documents.select(col("lang").cast("string"), text_bytes()).filter(
        col("lang").isNotNull()
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_grams, order), "lang string, gram long, seen long"
    )
    leaves = materialise(
        partial_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
    )

    byte_counts = leaves.groupBy("lang", col("gram") % 256).sum("seen").collect()
    languages = sorted({language for language, _, _ in byte_counts})
    roots = np.zeros((len(languages), 256), np.int64)
    branch_sizes = np.zeros(len(languages) * BRANCHES, np.int64)
    for language, byte, count in byte_counts:
        roots[languages.index(language), byte] = count
    for branch, size in (
        _with_branch_index(leaves, languages).groupBy("branch").count().collect()
    ):
        branch_sizes[branch] = size
    return LanguageIdentifier(
        order, languages, roots, leaves, list(slice_by_size(branch_sizes, part_leaves))
    )


def _language_array(languages: list[str]) -> Column:
    return lit(languages).cast("array<string>")


def _with_branch_index(leaves: DataFrame, languages: list[str]) -> DataFrame:
    """Return the leaves with their ``language`` index and a ``branch`` index that is unique across languages."""
    language = array_position(_language_array(languages), col("lang")) - 1
    branch = BRANCHES * language + shiftright("gram", 8) % BRANCHES
    return leaves.select(
        language.alias("language"), branch.alias("branch"), "gram", "seen"
    )


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        for language in batch["lang"].unique():
            blocks = rebatch_by_bytes([batch.filter(pc.equal(batch["lang"], language))])
            partial_counts = pa.concat_arrays(
                [
                    pc.value_counts(
                        _extract_ngrams(*to_byte_buffers(block["text"]), order)
                    )
                    for block in blocks
                ]
            )
            gram_ids, grams = numbered(partial_counts.field("values"))
            counts = np.bincount(gram_ids, partial_counts.field("counts")).astype(
                np.int64
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(grams)), "gram": grams, "seen": counts}
            )


def _extract_ngrams(offsets: np.ndarray, data: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte and the ``order`` preceding bytes of its text into one integer n-gram."""
    grams, context_bytes = data.astype(np.int64), data
    starts = offsets[offsets < len(data)]
    for depth in range(1, order + 1):
        context_bytes = np.roll(context_bytes, 1)
        context_bytes[starts] = PADDING_BYTE
        grams |= context_bytes.astype(np.int64) << 8 * depth
    return grams


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & (1 << 8 * count) - 1


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return positions, keys[positions] == queries
