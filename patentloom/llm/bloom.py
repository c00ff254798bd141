"""A blocked Bloom filter: all bits of a key lie in one 64-bit word, so a probe reads one word."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from patentloom.llm.words import mix

# Lookup tables that map 6 hash bits to a one-bit mask, and 12 hash bits to the OR of two masks.
_ONE_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BITS = np.bitwise_or.outer(_ONE_BIT, _ONE_BIT).ravel()


def compute_bit_positions(
    keys: np.ndarray, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and mask of up to five bits in a filter of `num_words` words."""
    hashes = mix(keys)
    word_idx = (hashes >> np.uint64(32)) * np.uint64(num_words) >> np.uint64(32)
    signed_hashes = hashes.view(np.int64)
    masks = _TWO_BITS.take(signed_hashes & 0xFFF)
    masks |= _TWO_BITS.take(signed_hashes >> 12 & 0xFFF)
    masks |= _ONE_BIT.take(signed_hashes >> 24 & 0x3F)
    return word_idx.view(np.int64), masks


def insert(bits: np.ndarray, keys: np.ndarray) -> None:
    """Add keys to a filter."""
    np.bitwise_or.at(bits, *compute_bit_positions(keys, len(bits)))


def contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible, but false negatives are not."""
    word_idx, masks = compute_bit_positions(keys, len(bits))
    return bits.take(word_idx) & masks == masks


def batch_contains(
    filters: Sequence[np.ndarray], offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Probe multiple filters at once, testing `keys[offsets[i]:offsets[i + 1]]` in filter `i`."""
    filter_sizes = np.array([len(bits) for bits in filters], np.uint64)
    word_idx, masks = compute_bit_positions(
        keys, np.repeat(filter_sizes, np.diff(offsets))
    )
    filter_ranges = zip(filters, pairwise(offsets.tolist()))
    probed_words = np.concatenate(
        [bits.take(word_idx[start:stop]) for bits, (start, stop) in filter_ranges]
    )
    return probed_words & masks == masks
