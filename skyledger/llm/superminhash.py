"""Set signatures based on Ertl, "SuperMinHash: A New Minwise Hashing Algorithm" (2017).

Each element assigns the ranks 0, 1, 2, ... to the signature slots in its own random order, adding a random fraction
to each, and every slot keeps the minimum value. As with MinHash, two sets match in a slot with probability equal to
their Jaccard similarity. However, one element is unlikely to be the minimum of several slots, which reduces the
variance by up to half. A set terminates early once all its slots are filled, which takes one pass for large sets.
"""

import math

import numpy as np

from skyledger.llm.blocks import splitmix64

EMPTY = np.uint64(2**64 - 1)
FRACTION_BITS = 48
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def compute_signatures(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, n_slots: int
) -> np.ndarray:
    """Return one signature of ``n_slots`` values per set, given the 64-bit hash and set id of each element."""
    signatures = np.full((n_sets, n_slots), EMPTY)
    permutations = None
    for rank in range(n_slots):
        draws = splitmix64(elements + np.uint64((rank + 1) * GOLDEN_GAMMA % 2**64))
        swap_indices = rank + (
            (draws >> FRACTION_BITS) * np.uint64(n_slots - rank) >> 64 - FRACTION_BITS
        ).astype(np.int64)
        slots = (
            permutations[np.arange(len(swap_indices)), swap_indices]
            if rank
            else swap_indices
        )
        candidates = draws & np.uint64(2**FRACTION_BITS - 1) | np.uint64(
            rank << FRACTION_BITS
        )
        np.minimum.at(signatures.ravel(), set_ids * n_slots + slots, candidates)

        # Higher ranks cannot lower a filled slot, so keep the Fisher-Yates state only for sets with empty slots.
        active = np.flatnonzero((signatures == EMPTY).any(axis=1)[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        swap_indices = swap_indices[active]
        identity = np.arange(n_slots, dtype=np.min_scalar_type(n_slots))
        permutations = (
            permutations[active] if rank else np.tile(identity, (len(active), 1))
        )
        permutations[np.arange(len(swap_indices)), swap_indices] = permutations[:, rank]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each equal-length LSH band of each signature. Keys are seeded by band index to keep bands separate."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for slot_values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys + slot_values)
    return keys.view(np.int64)


def bands_needed(similarity: float, slots_per_band: int, max_miss_rate: float) -> int:
    """Return the number of bands that limits the false negative rate at ``similarity`` to ``max_miss_rate``."""
    return max(
        1,
        math.ceil(
            math.log(max_miss_rate)
            / math.log(max(1 - similarity**slots_per_band, max_miss_rate))
        ),
    )
