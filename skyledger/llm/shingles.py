"""Word shingle sets per text, as hashes for signatures and as collision-free ids for exact comparisons.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle width
yields a single shingle containing all its words. A text without words yields none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from skyledger.llm.blocks import (
    TextBlock,
    Words,
    numbered,
    is_run_start,
    concat_ranges,
    splitmix64,
)

MATRIX_CELLS = 1 << 22


class Shingles:
    """The distinct shingles of each text in a block. Two ``ids`` are equal if and only if their words are equal."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = Words(TextBlock(texts, lower_case=True))
        word_ids, self._vocabulary = words.numbered()
        self._width = width

        # Pad each text with zeros so that short texts still fill one shingle.
        self._padded = np.zeros(len(words) + len(texts) * width, np.int64)
        self._padded[np.arange(len(words)) + words.text_of * width] = word_ids + 1
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        self._starts = concat_ranges(
            words.offsets[:-1] + np.arange(len(texts)) * width, shingle_counts
        )

        ids = np.zeros(len(self._starts), np.int64)
        id_limit = 1
        radix = len(self._vocabulary) + 1
        for column in self._word_columns():
            if id_limit * radix * len(texts) >= 2**63:
                ids, id_limit = numbered(ids)[0], len(ids)
            ids = ids * radix + column
            id_limit = id_limit * radix
        key_ids, unique_keys = numbered(
            ids * len(texts) + np.repeat(np.arange(len(texts)), shingle_counts)
        )
        self._starts = self._starts[is_run_start(np.maximum.accumulate(key_ids))]
        self.ids, self.text_of = np.divmod(unique_keys.to_numpy(), len(texts))
        self.sizes = np.bincount(self.text_of, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across blocks."""
        words = self._vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter([0, *map(xxh3_64_intdigest, words)], np.uint64)
        hashes = np.zeros(len(self.ids), np.uint64)
        for column in self._word_columns():
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[column]
        return splitmix64(hashes)

    def overlaps(self, texts: slice) -> np.ndarray:
        """Count the shingles shared by each pair of different texts in a slice, using an incidence matrix product."""
        span = slice(*np.searchsorted(self.text_of, [texts.start, texts.stop]))
        rows = self.text_of[span] - texts.start
        columns = numbered(self.ids[span])[0]
        is_shared = np.bincount(columns) > 1
        rows = rows[is_shared[columns]]
        columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
        n_texts = texts.stop - texts.start
        n_shared = int(is_shared.sum())
        overlaps = np.zeros((n_texts, n_texts), np.int64)
        chunk_size = max(1, MATRIX_CELLS // n_texts)
        for chunk_start in range(0, n_shared, chunk_size):
            in_chunk = (chunk_start <= columns) & (columns < chunk_start + chunk_size)
            incidence = np.zeros(
                (n_texts, min(chunk_size, n_shared - chunk_start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps

    def _word_columns(self) -> Iterator[np.ndarray]:
        return (self._padded[self._starts + offset] for offset in range(self._width))
