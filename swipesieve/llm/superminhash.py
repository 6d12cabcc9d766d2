"""Word shingling, SuperMinHash signatures (Ertl, 2017), and LSH banding.

MinHash ranks an element independently in every slot. SuperMinHash instead assigns it the ranks 0 to m - 1
over a random permutation of the slots, plus a random fraction. An element that is the minimum in one slot is
then unlikely to be the minimum in another, which lowers the variance of the estimate. It also allows early
termination once the next rank exceeds every value in a set's signature.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

SIGNATURE_LENGTH = 256

_ELEMENTS_AT_ONCE = 1 << 16
_GOLDEN = 0x9E3779B97F4A7C15
_FRACTION_BITS = 32


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a UTF-8 text's ``width``-word shingles, with A to Z lowercased.

    A text with fewer than ``width`` words yields a single shingle; a text with no words yields none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    n_shingles = max(1, len(words) - width + 1)
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(min(width, len(words))):
        shingles = shingles * _GOLDEN + hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def compute_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return ``SIGNATURE_LENGTH`` values per set. A slot's collision probability equals the Jaccard similarity."""
    signatures = np.full(
        (len(sets), SIGNATURE_LENGTH), SIGNATURE_LENGTH << _FRACTION_BITS, np.uint64
    )
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        batch = slice(start, start + _ELEMENTS_AT_ONCE)
        first, last = set_indices[batch][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], elements[batch], set_indices[batch] - first
        )
    return signatures


def rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest band size whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    band_sizes = range(1, SIGNATURE_LENGTH + 1)
    return max(
        (
            n
            for n in band_sizes
            if (1 - similarity**n) ** (SIGNATURE_LENGTH // n) <= miss_rate
        ),
        default=1,
    )


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Return one 64-bit key per band of each signature, salted by position to avoid collisions across bands."""
    n_bands = SIGNATURE_LENGTH // band_rows
    slot_hashes = _splitmix64(
        signatures + np.arange(SIGNATURE_LENGTH, dtype=np.uint64) * _GOLDEN
    )
    return (
        slot_hashes[:, : n_bands * band_rows]
        .reshape(len(signatures), n_bands, band_rows)
        .sum(axis=2)
        .view(np.int64)
    )


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_indices: np.ndarray
) -> None:
    """Update the slot minima in place, advancing every element's Fisher-Yates shuffle one rank at a time."""
    permutations = np.tile(np.arange(SIGNATURE_LENGTH, dtype=np.uint8), len(elements))
    starts = np.arange(len(elements)) * SIGNATURE_LENGTH
    active_sets = np.ones(len(signatures), bool)
    for rank in range(SIGNATURE_LENGTH):
        can_improve = signatures[active_sets].max(axis=1) >> _FRACTION_BITS >= rank
        if not can_improve.all():
            active_sets[active_sets] = can_improve
            is_active = active_sets[set_indices]
            elements = elements[is_active]
            set_indices = set_indices[is_active]
            starts = starts[is_active]
            if not len(elements):
                return
        random_bits = _splitmix64(elements + (rank + 1) * _GOLDEN % (1 << 64))
        swap_offsets = (random_bits >> _FRACTION_BITS) * (
            SIGNATURE_LENGTH - rank
        ) >> _FRACTION_BITS
        swap_indices = starts + rank + swap_offsets.view(np.int64)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[starts + rank]
        candidate_values = (
            random_bits & (1 << _FRACTION_BITS) - 1 | rank << _FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * SIGNATURE_LENGTH + slots,
            candidate_values,
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
