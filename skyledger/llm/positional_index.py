"""A positional inverted index over a corpus, with phrase and proximity search.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. The index is partitioned
by document into segments of a few megabytes of text. This avoids a shuffle at build time, keeps posting lists short
even for the most frequent term, and lets each segment be searched independently.

Each row holds one ``term`` of a ``segment`` and its ascending word ``positions`` within that segment. Each segment
also has a metadata row with a null term, which lists the ``documents`` and stores their boundaries as its positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, pmod, posexplode, xxhash64

from skyledger.llm import blocks
from skyledger.llm.corpus import DOCUMENT_KEY, doc_id, document_key, text_bytes
from skyledger.operators.keyed import union_by_name
from skyledger.scratch import materialise

WORD_BYTE = blocks.make_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 4 << 20
CANDIDATES_AT_ONCE = 1 << 20

INDEX_SCHEMA = (
    "segment long, term binary, positions array<int>, "
    "documents array<struct<doc_rank: long, text_hash: long, doc_id: long, n_words: long>>"
)
MATCH_SCHEMA = "segment long, document int, query_id string, start long, stop long"


@dataclass(frozen=True)
class Phrases:
    """The phrases of a query block. Phrase ``i`` is the ``lengths[i]`` entries of ``term_ids`` from ``starts[i]``."""

    vocabulary: pa.Array
    term_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    query_of: np.ndarray
    query_ids: pa.Array


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build a positional index of all documents. Persist it, for example as Parquet, before searching it."""
    texts = documents.select(*document_key(), doc_id(), text_bytes())
    return texts.mapInArrow(partial(_build_postings, segment_bytes), INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each indexed row's ``segment``, ``document`` number within that segment, keys and ``n_words``."""
    entries = index.filter(isnull("term")).select(
        "segment", posexplode("documents").alias("document", "entry")
    )
    return entries.select("segment", "document", "entry.*")


def search(
    index: DataFrame,
    queries: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the matching word spans (``start``, ``stop``) per ``segment``, ``document`` and ``query_id``.

    A query's ``text`` is split into sliding phrases of ``window`` words; a shorter text with at least one word is a
    single phrase. A phrase matches where its words appear in order with at most ``slop`` intervening words in total.
    Overlapping or adjacent matches of the same query are merged.

    Queries are processed in blocks of about ``block_bytes`` to bound the broadcast size. For each block, only the
    postings of its terms are shuffled by segment.
    """
    queries = queries.select(col("query_id").cast("string"), text_bytes()).distinct()
    num_blocks = (
        queries.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    ) // block_bytes + 1
    block_id = pmod(xxhash64("query_id", "text"), num_blocks)
    phrase_blocks = (
        _build_phrases(queries.filter(block_id == i).toArrow(), window)
        for i in range(num_blocks)
    )
    return union_by_name(
        [materialise(_search_block(index, phrases, slop)) for phrases in phrase_blocks]
    )


def _split_words(texts: pa.Array) -> blocks.Words:
    return blocks.Words(blocks.TextBlock(texts, lower_case=True), WORD_BYTE)


def _build_postings(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment_idx, batch in enumerate(
        blocks.rebatch_by_bytes(batches, segment_bytes)
    ):
        words = _split_words(batch["text"])
        term_ids, terms = words.numbered()
        postings = np.sort(term_ids << 32 | np.arange(len(words))).astype(np.int32)
        lengths = np.append(np.bincount(term_ids), len(words.offsets))
        positions = np.concatenate([postings, words.offsets.astype(np.int32)])
        entries = batch.select([*DOCUMENT_KEY, "doc_id"]).append_column(
            "n_words", pa.array(np.diff(words.offsets))
        )
        entry_offsets = np.append(np.zeros(len(terms) + 1, np.int32), len(batch))
        yield pa.record_batch(
            {
                "segment": np.full(
                    len(terms) + 1, TaskContext.get().partitionId() << 32 | segment_idx
                ),
                "term": pa.concat_arrays([terms, pa.nulls(1, terms.type)]),
                "positions": pa.ListArray.from_arrays(
                    blocks.sizes_to_offsets(lengths), positions
                ),
                "documents": pa.ListArray.from_arrays(
                    entry_offsets, entries.to_struct_array()
                ),
            }
        )


def _build_phrases(queries: pa.Table, window: int) -> Phrases:
    words = _split_words(queries["text"].combine_chunks())
    term_ids, vocabulary = words.numbered()
    word_counts = np.diff(words.offsets)
    phrase_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    query_idx = blocks.parent_indices(phrase_counts)
    starts = blocks.concat_ranges(words.offsets[:-1], phrase_counts)
    lengths = np.minimum(word_counts, window)[query_idx]
    return Phrases(
        vocabulary,
        term_ids,
        starts,
        lengths,
        query_idx,
        queries["query_id"].combine_chunks(),
    )


def _search_block(index: DataFrame, phrases: Phrases, slop: int) -> DataFrame:
    query_terms = pa.table(
        {"wanted": pa.concat_arrays([phrases.vocabulary, pa.nulls(1, pa.binary())])}
    )
    terms = broadcast(index.sparkSession.createDataFrame(query_terms))
    postings = index.drop("documents").join(
        terms, col("term").eqNullSafe(col("wanted")), "left_semi"
    )

    def search_segment(rows: pa.Table) -> pa.Table:
        return _Segment(rows, phrases.vocabulary).search(phrases, slop)

    return postings.groupBy("segment").applyInArrow(search_segment, MATCH_SCHEMA)


class _Segment:
    """One segment's postings for a vocabulary, stored as a sorted array of packed (term, position) pairs."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array) -> None:
        self.number = rows["segment"][0].as_py()
        self.bounds = pc.list_flatten(
            rows["positions"].filter(rows["term"].is_null())
        ).to_numpy()
        posting_lists = rows["positions"].take(
            pc.index_in(vocabulary, rows["term"].combine_chunks())
        )
        self.frequencies = (
            pc.list_value_length(posting_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.offsets = blocks.sizes_to_offsets(self.frequencies)
        postings = (
            blocks.parent_indices(self.frequencies) << 32
            | pc.list_flatten(posting_lists).to_numpy()
        )
        self.postings = np.append(postings, 1 << 62)

    def search(self, phrases: Phrases, slop: int) -> pa.Table:
        # Pack the query index into the high bits and leave a gap after each document, so spans merge across neither.
        starts, stops = np.empty((2, 0), np.int64)
        for query_idx, start, stop in self._matches(phrases, slop):
            doc_idx = np.searchsorted(self.bounds, start, "right") - 1
            shift = (query_idx << 32) + doc_idx
            in_bounds = stop <= self.bounds[doc_idx + 1]
            starts = np.append(starts, (start + shift)[in_bounds])
            stops = np.append(stops, (stop + shift)[in_bounds])
            starts, stops = blocks.merge_spans(starts, stops)
        padded_bounds = self.bounds + np.arange(len(self.bounds))
        doc_idx = np.searchsorted(padded_bounds, starts & 0xFFFFFFFF, "right") - 1
        start = (starts & 0xFFFFFFFF) - padded_bounds[doc_idx]
        return pa.table(
            {
                "segment": np.full(len(start), self.number),
                "document": doc_idx.astype(np.int32),
                "query_id": phrases.query_ids.take(starts >> 32),
                "start": start,
                "stop": start + stops - starts,
            }
        )

    def _matches(
        self, phrases: Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query index, start and stop of all matches, checking candidates in bounded batches."""
        cum_missing = blocks.sizes_to_offsets(self.frequencies[phrases.term_ids] == 0)
        has_all_terms = (
            cum_missing[phrases.starts] == cum_missing[phrases.starts + phrases.lengths]
        )
        for length in np.unique(phrases.lengths[has_all_terms]):
            selected = np.flatnonzero(has_all_terms & (phrases.lengths == length))
            terms = phrases.term_ids[phrases.starts[selected, None] + np.arange(length)]
            for chunk in blocks.slice_by_size(
                self.frequencies[terms].min(axis=1) * (slop + 1), CANDIDATES_AT_ONCE
            ):
                phrase_idx, start, stop = self._intersect(terms[chunk], slop)
                yield phrases.query_of[selected[chunk][phrase_idx]], start, stop

    def _intersect(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate candidate starts from each phrase's rarest term, then filter by the other terms, rarest first."""
        by_frequency = np.argsort(self.frequencies[terms], axis=1)
        rarest = np.take_along_axis(terms, by_frequency[:, :1], axis=1).ravel()
        phrase_idx = np.repeat(
            blocks.parent_indices(self.frequencies[rarest]), slop + 1
        )
        positions = (
            self.postings[
                blocks.concat_ranges(self.offsets[rarest], self.frequencies[rarest])
            ]
            & 0xFFFFFFFF
        )
        start = (positions[:, None] - np.arange(slop + 1)).ravel() - by_frequency[
            phrase_idx, 0
        ]
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for offsets in by_frequency.T[1:]:
            expected = start + offsets[phrase_idx]
            within_slop = (
                self._next_position(terms[phrase_idx, offsets[phrase_idx]], expected)
                <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]

        # With slop, proximity to the expected positions does not guarantee word order, so verify it.
        stop = start
        for offset in range(terms.shape[1]):
            position = self._next_position(terms[phrase_idx, offset], stop)
            is_match = position <= start + offset + (slop if offset else 0)
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
            stop = position[is_match] + 1
        return phrase_idx, start, stop

    def _next_position(self, terms: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_position``, or a value past all positions if none."""
        return self.postings[
            np.searchsorted(self.postings, terms << 32 | min_position)
        ] - (terms << 32)
