"""Suffix array construction with the difference cover {1, 2} modulo 3 (DC3).

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006).
"""

import numpy as np

from skyledger.llm.blocks import is_run_start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. Requires fewer than 2**21 symbols, each in [1, 2**21)."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    symbol_bits = int(text.max()).bit_length()
    if max(symbol_bits, size.bit_length()) > 21:
        raise ValueError("The symbols and their number must be below 2**21")
    pairs = text[:-1] << symbol_bits | text[1:]

    # Sample the suffixes at positions 1 and 2 mod 3. The last mod-1 triple must extend into the padding.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    order, triples = _radix_sort(pairs[sample] << symbol_bits | text[sample + 2])
    is_new = is_run_start(triples)
    if not is_new.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new)
        order = suffix_array(triple_ranks)
    sample = sample[order]
    sample = sample[sample < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Any two suffixes are both in the sample after a shift of at most two symbols, so these keys order every pair.
    shift1_keys = text[:size] << size.bit_length() | rank[1:-2]
    shift2_keys = pairs[:size] << size.bit_length() | rank[2:-1]
    order, mod0_keys = _radix_sort(shift1_keys[::3])
    mod0_suffixes = 3 * order
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(mod0_suffixes))
    positions += np.searchsorted(shift1_keys[sample.compress(is_mod1)], mod0_keys)
    positions += np.searchsorted(
        shift2_keys[sample.compress(~is_mod1)], shift2_keys[mod0_suffixes]
    )
    merged = np.empty(size, np.int64)
    from_sample = np.ones(size, bool)
    merged[positions], from_sample[positions] = mod0_suffixes, False
    merged[np.flatnonzero(from_sample)] = sample
    return merged


def _radix_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative keys and return the sort indices and the sorted keys.

    Each pass packs a digit and its index into one word, because sorting words is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    digit_bits = 63 - index_bits
    indices = np.arange(len(keys))
    order = indices
    for shift in range(0, int(keys.max()).bit_length(), digit_bits):
        packed = (keys >> shift & (1 << digit_bits) - 1) << index_bits | indices
        packed.sort()
        permutation = packed & (1 << index_bits) - 1
        order = order[permutation] if shift else permutation
        keys = keys[permutation]
    return order, keys
