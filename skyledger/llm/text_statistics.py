"""Exact text statistics shared by the quality classifier and the quality rules.

Words are split on ASCII whitespace and lines on line feeds. Both are compared byte for byte.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from skyledger.llm.blocks import (
    TextBlock,
    Words,
    from_byte_buffers,
    make_byte_table,
    numbered,
)
from skyledger.llm.corpus import apply_text_udf

# Each code point is counted at its first byte. All non-ASCII code points are treated as letters.
WORD_CHARACTER = make_byte_table(rb"[^\x20\x09-\x0D\x80-\xBF]")
LETTER = make_byte_table(rb"[A-Za-z\xC0-\xFF]")
CAPITAL = make_byte_table(rb"[A-Z]")
DIGIT = make_byte_table(rb"[0-9]")
SYMBOL = make_byte_table(rb"[#*$%&|<>]")
EXCLAMATION = make_byte_table(rb"[!?]")
PUNCTUATION = make_byte_table(rb"[.,;:]")


class TextCounts(NamedTuple):
    """Statistics for a block of texts. Each field holds one count per text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_letters: np.ndarray
    n_capitals: np.ndarray
    n_digits: np.ndarray
    n_symbols: np.ndarray
    n_exclamations: np.ndarray
    n_pauses: np.ndarray
    n_lines: np.ndarray  # non-blank lines
    n_dup_lines: np.ndarray  # non-blank lines that duplicate an earlier line
    n_distinct_words: np.ndarray
    n_letterless_words: np.ndarray
    n_echo_words: np.ndarray  # words identical to the previous word
    n_repeat_words: (
        np.ndarray
    )  # words in any trigram that occurs more than once in the text


def text_counts() -> Column:
    """Return a struct column with the ``TextCounts`` fields for each row's text."""

    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(count_texts(texts), TextCounts._fields)

    return apply_text_udf(
        compute_counts, ", ".join(f"{name} long" for name in TextCounts._fields)
    )


def count_texts(texts: pa.Array) -> TextCounts:
    """Compute the statistics for a block of texts."""
    block = TextBlock(texts)
    words = Words(block)

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(block))

    word_ids, distinct_word_text_ids = _renumber_per_text(
        words.numbered()[0], words.text_of, len(block)
    )
    has_letter = np.logical_or.reduceat(block.flags(LETTER), words.starts)
    line_ids, line_text_ids = _lines_with_words(block, words)
    _, distinct_line_text_ids = _renumber_per_text(line_ids, line_text_ids, len(block))
    return TextCounts(
        n_words=np.diff(words.offsets),
        word_chars=block.count(WORD_CHARACTER),
        n_letters=block.count(LETTER),
        n_capitals=block.count(CAPITAL),
        n_digits=block.count(DIGIT),
        n_symbols=block.count(SYMBOL),
        n_exclamations=block.count(EXCLAMATION),
        n_pauses=block.count(PUNCTUATION),
        n_lines=count_per_text(line_text_ids),
        n_dup_lines=count_per_text(line_text_ids)
        - count_per_text(distinct_line_text_ids),
        n_distinct_words=count_per_text(distinct_word_text_ids),
        n_letterless_words=count_per_text(words.text_of[~has_letter]),
        n_echo_words=count_per_text(words.text_of[1:][word_ids[1:] == word_ids[:-1]]),
        n_repeat_words=count_per_text(
            words.text_of[_in_repeated_trigram(word_ids, words.text_of)]
        ),
    )


def _renumber_per_text(
    ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return new ids that are unique per (id, text) pair, and the text index of each distinct new id."""
    new_ids, unique_keys = numbered(ids * n_texts + text_ids)
    return new_ids, unique_keys.to_numpy() % n_texts


def _lines_with_words(block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the content-based id and the text index of each non-blank line."""
    offsets = np.append(0, np.flatnonzero(block.data == ord("\n")) + 1)
    first_word = np.searchsorted(words.starts, offsets)
    has_word = np.diff(first_word) > 0
    return (
        numbered(from_byte_buffers(offsets, block.raw))[0][has_word],
        words.text_of[first_word[:-1][has_word]],
    )


def _in_repeated_trigram(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams, pruning word by word since a trigram can only repeat if its prefix does."""
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = word_ids[starts]
    for offset in (1, 2):
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids, _ = numbered(
            ngram_ids[is_repeated] * len(word_ids) + word_ids[starts + offset]
        )
    mask = np.zeros(len(word_ids), bool)
    mask[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = True
    return mask
