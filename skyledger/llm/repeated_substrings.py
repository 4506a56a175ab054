"""Remove substrings that occurred earlier in the corpus, using suffix arrays.

This is the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes Language Models
Better" (2022). A window is ``min_bytes`` consecutive bytes of one text. Only suffixes that begin with the same
window need to be co-located, so the suffix array is partitioned by content:

1. A window's anchor (minimiser) is the minimum hash of its fixed-length substrings, so equal windows have equal
   anchors. Anchors are counted across the corpus, and a window whose anchor occurs once cannot be a duplicate.
2. The remaining candidate windows are shuffled, as text segments, to their anchor's shard. The shard key is one of
   the chunks containing the anchor, so a copied passage reaches the shard of its original as a single segment.
   Identical segments within a shard are deduplicated.
3. Oversized shards are repartitioned by longer anchors, and finally by whole windows.
4. The difference-cover algorithm sorts the suffixes of each shard. Comparing adjacent suffixes byte for byte groups
   equal windows and identifies the first occurrence of each. All other candidate windows are duplicates.

Hashes only route windows, so a collision costs time but never changes the result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    floor,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm import blocks
from skyledger.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    document_key,
    disable_broadcast,
    text_bytes,
)
from skyledger.llm.difference_cover import suffix_array
from skyledger.operators.keyed import keep_first_per_key, union_by_name
from skyledger.scratch import Workspace, materialise

MIN_BYTES = 100
SHARD_BYTES = 1 << 18
SORT_BYTES = 1 << 15
HASH_BYTES = 1 << 16

# Texts are split into chunks of this size, and all windows of a segment start in the same chunk.
PLACE_BYTES = 1 << 13

# Anchors more frequent than this get a dedicated shard, where their many identical segments are deduplicated.
COMMON_ANCHOR_THRESHOLD = 32

CORPUS_ORDER = [*DOCUMENT_KEY, "start"]
WINDOWS_SCHEMA = "doc_rank long, text_hash long, start long, stop long"
SEGMENT_SCHEMA = "shard long, doc_rank long, text_hash long, start long, text binary"


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with start offsets in ``[start, stop)`` of ``text``."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray  # Whether the anchor occurs again within the run.


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, maximal ``removed`` spans (``start``, ``stop``) and ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs earlier in the input: under a
    smaller id, or at a lower offset in the same text. Windows never cross documents, and a span may split a
    multi-byte character. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id
    and text count as one document and get the same result. Null text is treated as empty.
    """
    if not 1 <= min_bytes <= shard_bytes <= 1 << 20:
        raise ValueError(
            "The sizes must satisfy 1 <= min_bytes <= shard_bytes <= 2**20"
        )
    texts = documents.select(*document_key(), doc_id(), text_bytes())
    with Workspace() as workspace:
        candidates = workspace.store(
            _find_candidate_windows(texts, min_bytes, workspace)
        )
        candidate_texts = texts.join(disable_broadcast(candidates), DOCUMENT_KEY)
        segments = candidate_texts.mapInArrow(
            partial(_extract_candidate_segments, min_bytes), SEGMENT_SCHEMA
        )
        shards = _split_oversized_shards(segments, min_bytes, shard_bytes, workspace)
        sorted_shards = shards.repartition("shard").sortWithinPartitions(
            "shard", *CORPUS_ORDER
        )
        first_runs = sorted_shards.mapInArrow(
            partial(_find_first_occurrences, min_bytes), WINDOWS_SCHEMA
        )
        originals = first_runs.groupBy(*DOCUMENT_KEY).agg(
            collect_list(struct("start", "stop")).alias("originals")
        )
        doc_windows = candidates.join(originals, DOCUMENT_KEY, "left")
        spans_ddl = "removed array<struct<start: long, stop: long>>"
        removals = materialise(
            doc_windows.mapInArrow(
                partial(_find_repeated_spans, min_bytes),
                f"doc_rank long, text_hash long, {spans_ddl}",
            )
        )
    texts_with_spans = texts.join(disable_broadcast(removals), DOCUMENT_KEY, "left")
    return texts_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, {spans_ddl}, kept binary"
    )


def find_anchor_runs(texts: pa.Array, window: int, anchor_bytes: int) -> AnchorRuns:
    """Group the windows of each text into consecutive runs that share an anchor."""
    offsets, data = blocks.to_byte_buffers(texts)
    hashes = _substring_hashes(
        np.concatenate([data, np.zeros(window, np.uint8)]), anchor_bytes
    )
    anchors, covered = hashes, 1
    while step := min(covered, window - anchor_bytes + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    num_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    num_chunks = -(-num_windows // PLACE_BYTES)
    is_boundary = blocks.is_run_start(anchors)
    is_boundary[
        offsets[blocks.parent_indices(num_chunks)]
        + PLACE_BYTES * blocks.concat_ranges(np.zeros_like(num_chunks), num_chunks)
    ] = True
    is_boundary[offsets[:-1] + num_windows] = True
    bounds = np.flatnonzero(is_boundary)

    # A run can only extend past its anchor substring if it contains another with the same hash.
    recurrences = np.flatnonzero(
        (hashes[: len(data)] == anchors[:-1]) & ~is_boundary[1:]
    )
    recurs = np.diff(np.searchsorted(recurrences, bounds)) > 0
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    runs = AnchorRuns(
        row,
        bounds[:-1] - offsets[row],
        bounds[1:] - offsets[row],
        anchors[bounds[:-1]].view(np.int64),
        recurs,
    )
    return AnchorRuns(*(column[runs.start < num_windows[row]] for column in runs))


def _find_candidate_windows(
    texts: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Return, per document, the runs of windows whose anchor occurs more than once, each with its shard.

    Repeated anchors are materialised first, because only then can Spark split a join skewed by a frequent anchor.
    """
    schema = f"{WINDOWS_SCHEMA}, anchor long, occurrences int"
    runs = texts.drop("doc_id").mapInArrow(partial(_list_runs, window), schema)
    chunk_id = xxhash64(*DOCUMENT_KEY, floor(col("start") / PLACE_BYTES))
    anchors = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), F.min(chunk_id).alias("place")
    )
    shard = when(col("total") > COMMON_ANCHOR_THRESHOLD, col("anchor")).otherwise(
        col("place")
    )
    repeated_anchors = workspace.store(
        anchors.filter(col("total") > 1).select("anchor", shard.alias("shard"))
    )
    candidates = runs.join(repeated_anchors, "anchor")
    sorted_runs = sort_array(collect_set(struct("start", "stop", "shard")))
    return candidates.groupBy(*DOCUMENT_KEY).agg(sorted_runs.alias("suspects"))


def _split_oversized_shards(
    segments: DataFrame, window: int, shard_bytes: int, workspace: Workspace
) -> DataFrame:
    """Repartition windows into shards of at most ``shard_bytes``, dropping segments that duplicate an earlier one."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_first_per_key(df, ["shard", "text"], CORPUS_ORDER)

    bounded_shards = []
    for anchor_bytes in (window - window // 8, window):
        segments = workspace.store(
            deduplicate(segments).withColumn("size", F.length("text"))
        )
        shard_sizes = segments.groupBy("shard").agg(F.sum("size").alias("size"))
        oversized_shards = workspace.store(
            shard_sizes.filter(col("size") > shard_bytes).select("shard")
        )
        if oversized_shards.isEmpty():
            return union_by_name([*bounded_shards, segments])
        bounded_shards.append(segments.join(oversized_shards, "shard", "left_anti"))
        split_segments = partial(_split_by_anchor, window, anchor_bytes)
        segments = segments.join(oversized_shards, "shard", "left_semi").mapInArrow(
            split_segments, SEGMENT_SCHEMA
        )
    return union_by_name([*bounded_shards, deduplicate(segments)])


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position, using prefix doubling."""
    covered = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - covered + 1, f"<u{covered}", data, strides=1).astype(
        np.uint64
    )
    hashes = words * np.uint64(0x9E3779B97F4A7C15)
    while step := min(covered, length - covered):
        mixed = hashes[:-step] ^ hashes[:-step] >> 29
        hashes = mixed * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
        covered = covered + step
    return hashes


def _list_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks.rebatch_by_bytes(batches):
        parts = []
        for block in blocks.rebatch_by_bytes([batch], HASH_BYTES):
            runs = find_anchor_runs(block["text"], window, max(1, window * 8 // 25))
            windows = _take_document_keys(block, runs.text) | {
                "start": runs.start,
                "stop": runs.stop,
            }
            parts.append(
                pa.record_batch(
                    windows
                    | {"anchor": runs.anchor, "occurrences": runs.recurs + np.int32(1)}
                )
            )
        yield pa.concat_batches(parts)


def _extract_candidate_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text of candidate runs, merging adjacent runs with the same shard into one segment."""
    for batch in blocks.rebatch_by_bytes(batches):
        row, start, stop, shard = _flatten_struct_lists(batch["suspects"])
        is_segment_start = blocks.is_run_start(row, shard)
        is_segment_start[1:] |= start[1:] != stop[:-1]
        stop = stop[np.roll(is_segment_start, -1)]
        row = row[is_segment_start]
        start = start[is_segment_start]
        shard = shard[is_segment_start]
        text = _extract_substrings(batch["text"], row, start, stop + window - 1)
        yield pa.record_batch(
            {
                "shard": shard,
                **_take_document_keys(batch, row),
                "start": start,
                "text": text,
            }
        )


def _split_by_anchor(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split segments by anchor, first deduplicating each block's windows so periodic text shrinks to one period."""
    for batch in blocks.rebatch_by_bytes(batches, SORT_BYTES):
        ordered = batch.sort_by([(name, "ascending") for name in CORPUS_ORDER])
        row, start, stop = _find_first_windows(ordered["text"], window)
        deduplicated = _extract_substrings(
            ordered["text"], row, start, stop + window - 1
        )
        runs = find_anchor_runs(deduplicated, window, anchor_bytes)
        start = (ordered["start"].to_numpy()[row] + start)[runs.text] + runs.start
        text = _extract_substrings(
            deduplicated, runs.text, runs.start, runs.stop + window - 1
        )
        yield pa.record_batch(
            {
                "shard": runs.anchor,
                **_take_document_keys(ordered, row[runs.text]),
                "start": start,
                "text": text,
            }
        )


def _find_first_occurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are first occurrences in the corpus. Small shards are sorted together."""
    for batch in blocks.rebatch_by_key(batches, "shard", SORT_BYTES):
        row, start, stop = _find_first_windows(batch["text"], window)
        offset = batch["start"].to_numpy()[row]
        yield pa.record_batch(
            {
                **_take_document_keys(batch, row),
                "start": start + offset,
                "stop": stop + offset,
            }
        )


def _find_first_windows(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of each run of windows that are first occurrences within ``texts``."""
    offsets, data = blocks.to_byte_buffers(texts)
    suffixes = suffix_array(data.astype(np.int64) + 1)
    has_full_window = np.ones(len(data), bool)
    has_full_window[offsets[1:, None] - np.arange(1, window)] = False
    suffixes = suffixes.compress(has_full_window[suffixes])
    group_starts = np.flatnonzero(_differs_from_previous(data, suffixes, window))
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffixes, group_starts)] = True

    is_boundary = blocks.is_run_start(is_first)
    is_boundary[offsets[:-1]] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[is_first[bounds]]
    stops = np.append(bounds[1:], len(data))[is_first[bounds]]
    row = np.searchsorted(offsets, starts, "right") - 1
    return row, starts - offsets[row], stops - offsets[row]


def _differs_from_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return whether each suffix differs from its predecessor within the first ``length`` bytes."""
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    return blocks.is_run_start(prefixes[suffixes])


def _find_repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte spans covered by candidate windows that are not first occurrences.

    The row index is packed into the high 32 bits of each offset to keep spans from different rows separate.
    """
    for batch in batches:
        row, *candidates, _ = _flatten_struct_lists(batch["suspects"])
        candidate_starts, candidate_stops = (row << 32) + candidates
        row, *originals = _flatten_struct_lists(batch["originals"])
        original_starts, original_stops = (row << 32) + originals
        # Originals are contained in the candidates, so pairing the sorted endpoints gives the interval difference.
        starts = np.sort(np.concatenate([candidate_starts, original_stops]))
        stops = np.sort(np.concatenate([candidate_stops, original_starts]))
        starts, stops = blocks.merge_spans(
            starts[starts < stops], stops[starts < stops] + window - 1
        )
        rows, span_offsets = np.unique(starts >> 32, return_index=True)
        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, stops & 0xFFFFFFFF], ["start", "stop"]
        )
        removed = pa.ListArray.from_arrays(np.append(span_offsets, len(starts)), spans)
        yield pa.record_batch({**_take_document_keys(batch, rows), "removed": removed})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks.rebatch_by_bytes(batches):
        offsets, data = blocks.to_byte_buffers(batch["text"])
        row, start, stop = _flatten_struct_lists(batch["removed"])
        removed_sizes = np.bincount(row, stop - start, len(batch)).astype(np.int64)
        remaining = np.delete(
            data, blocks.concat_ranges(offsets[row] + start, stop - start)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": batch["removed"].fill_null([]),
                "kept": blocks.from_byte_buffers(
                    offsets - blocks.sizes_to_offsets(removed_sizes), remaining
                ),
            }
        )


def _take_document_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in DOCUMENT_KEY}


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    rows = blocks.parent_indices(pc.list_value_length(lists).fill_null(0).to_numpy())
    return [rows, *(field.to_numpy() for field in lists.flatten().flatten())]


def _extract_substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    offsets, data = blocks.to_byte_buffers(texts)
    sizes = stops - starts
    return blocks.from_byte_buffers(
        blocks.sizes_to_offsets(sizes),
        data[blocks.concat_ranges(offsets[rows] + starts, sizes)],
    )
