"""Elias-Fano encoding: stores ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of each value are bit-packed. The value at index ``i`` also sets bit ``i + its high bits`` of a bit
vector, so decoding it means selecting the ``i``-th set bit. An index of every 256th set bit keeps that scan short.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

SAMPLE_INTERVAL = 256
SAMPLE_DTYPE = np.dtype("<u4")

# Header fields: value count, low bits per value, and bit vector size in bytes.
HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of fewer than 2**30 unsigned 64-bit integers, stored in little-endian bit order."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        values = np.asarray(values, "<u8")
        if np.any(values[1:] < values[:-1]):
            raise ValueError("The numbers must not descend")
        count = len(values)
        low_width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = np.unpackbits(
            values.view(np.uint8).reshape(count, 8),
            axis=1,
            count=low_width,
            bitorder="little",
        )
        set_bits = (values >> low_width).astype(np.int64) + np.arange(count)
        return cls(
            count,
            low_width,
            _pack_bits(low),
            _pack_bits(np.bincount(set_bits)),
            set_bits[::SAMPLE_INTERVAL].astype(SAMPLE_DTYPE),
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple[Self, int]:
        """Deserialise the sequence at ``offset`` without copying, and return it with its end offset."""
        count, low_width, high_bytes = struct.unpack_from(HEADER_FORMAT, data, offset)
        offset += struct.calcsize(HEADER_FORMAT)
        layout = (
            (np.uint8, -(-count * low_width // 8)),
            (np.uint8, high_bytes),
            (SAMPLE_DTYPE, -(-count // SAMPLE_INTERVAL)),
        )
        arrays = []
        for dtype, length in layout:
            arrays.append(np.frombuffer(data, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(count, low_width, *arrays), offset

    def to_bytes(self) -> bytes:
        header = struct.pack(HEADER_FORMAT, self.count, self.low_width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, scanning only the bits between the enclosing samples."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"No numbers {start} to {stop} among {self.count}")
        if start == stop:
            return np.empty(0, np.uint64)
        start_sample = start // SAMPLE_INTERVAL
        stop_sample = -(-stop // SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.high)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, stop_bit))[
                start % SAMPLE_INTERVAL :
            ][: stop - start]
        )
        low = np.zeros((stop - start, 64), np.uint8)
        low_bits = _unpack_bits(self.low, start * self.low_width, stop * self.low_width)
        low[:, : self.low_width] = low_bits.reshape(stop - start, self.low_width)
        return (set_bits - np.arange(start, stop)).astype(
            np.uint64
        ) << self.low_width | _pack_bits(low).view("<u8")


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
