"""Vectorised text processing within a task, using blocks of bounded size."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def make_byte_table(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = make_byte_table(rb"[^\x20\x09-\x0D]")


class TextBlock:
    """Newline-terminated UTF-8 texts in one contiguous buffer. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array, lower_case: bool = False) -> None:
        """``texts`` must be a binary array without nulls. ``lower_case`` affects ASCII letters only."""
        empty, newline = (pa.scalar(value, texts.type) for value in (b"", b"\n"))
        self.offsets, data = to_byte_buffers(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        self.raw = data.tobytes().lower() if lower_case else data.tobytes()
        self.data = np.frombuffer(self.raw, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def flags(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a table from ``make_byte_table``."""
        return np.frombuffer(self.raw.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match ``byte_table``, which must not match the newline."""
        return np.add.reduceat(
            self.flags(byte_table), self.offsets[:-1], dtype=np.int32
        ).astype(np.int64)


class Words:
    """Words as maximal runs of matching bytes. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, block: TextBlock, byte_table: bytes = NOT_SPACE) -> None:
        self._raw = block.raw
        self._edges = np.flatnonzero(np.diff(block.flags(byte_table), prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, block.offsets)
        self.text_of = parent_indices(np.diff(self.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the block's vocabulary."""
        words_and_gaps = from_byte_buffers(
            np.append(self._edges, len(self._raw)), self._raw
        )
        return numbered(words_and_gaps.take(np.arange(0, len(self._edges), 2)))


def numbered(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning zero-based indices and the distinct values in order of appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and a zero-copy view of the data buffer of a binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_byte_buffers(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build a binary array from offsets and a data buffer. The inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent index of each element after flattening lists of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser, a bijection with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices. A slice may exceed ``target_size`` by less than its last item's size."""
    starts = np.flatnonzero(is_run_start(sizes_to_offsets(sizes)[:-1] // target_size))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group texts into slices of about ``block_bytes`` without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, block_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``block_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], block_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like ``rebatch_by_bytes``, but keeps each key in one batch. Rows must be sorted by the integer ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_bytes(batches, block_bytes):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
