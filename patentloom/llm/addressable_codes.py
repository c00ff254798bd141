"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned integers.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of those that have one, and so on. Every level except the last
also has a continuation bitmap and a rank directory sampled every 512 bits. The rank of a set bit is
the value's index in the next level, which allows random access in a few steps.

The serialised format is a sequence of little-endian 64-bit words:

    level count, (width, count) per level, then per level: chunks, bitmap, directory

Chunks are packed 64 // width to a word, starting at the least significant bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_DIRECTORY_WORDS = 8
_ONE = np.uint64(1)


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def all_chunks(self) -> np.ndarray:
        shifted = (self.chunks[:, None] >> _bit_shifts(self.width)).astype(np.uint32)
        return shifted.ravel()[: self.count] & np.uint32(2**self.width - 1)

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word_idx, slots = np.divmod(indices, 64 // self.width)
        shifted = (self.chunks[word_idx] >> _bit_shifts(self.width)[slots]).astype(
            np.uint32
        )
        return shifted & np.uint32(2**self.width - 1)

    def continue_at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices // 64] >> (indices % 64).astype(np.uint64) & _ONE
        ) == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        word_idx = indices // 64
        block_idx, word_offsets = np.divmod(word_idx, _DIRECTORY_WORDS)
        low_masks = (_ONE << (indices % 64).astype(np.uint64)) - _ONE
        ranks = self.directory[block_idx] + np.bitwise_count(
            self.bitmap[word_idx] & low_masks
        )
        for lookback in range(1, _DIRECTORY_WORDS):
            in_block = word_offsets >= lookback
            ranks[in_block] += np.bitwise_count(
                self.bitmap[word_idx[in_block] - lookback]
            )
        return ranks.astype(np.int64)


class AddressableCodes:
    """A zero-copy view of an encoded buffer. Construction reads only the header."""

    def __init__(self, buffer: bytes | memoryview):
        words = np.frombuffer(buffer, _WORD_DTYPE)
        num_levels = int(words[0])
        level_headers = words[1 : 1 + 2 * num_levels].reshape(-1, 2).tolist()
        remaining = words[1 + 2 * num_levels :]
        self._levels = []
        for level_number, (width, count) in enumerate(level_headers, 1):
            bitmap_words = -(-count // 64) if level_number < num_levels else 0
            sizes = (
                -(-count // (64 // width)),
                bitmap_words,
                -(-bitmap_words // _DIRECTORY_WORDS),
            )
            *sections, remaining = np.split(remaining, np.cumsum(sizes))
            self._levels.append(_Level(width, count, *sections))

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the values at the given positions."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"Positions must lie in 0..{len(self) - 1}.")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << np.uint32(shift)
            if level is not self._levels[-1]:
                has_next = level.continue_at(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift += level.width
        return values

    def values(self) -> np.ndarray:
        """Decode all values in order. A full scan needs no rank queries."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            has_next = np.unpackbits(
                level.bitmap.view(np.uint8), bitorder="little"
            ).view(bool)
            high_bits, values = values, level.all_chunks()
            values[np.flatnonzero(has_next)] |= high_bits << np.uint32(level.width)
        return values


def encode(values: np.ndarray) -> bytes:
    """Encode values below 2**32 using the chunk widths that minimise the output size."""
    values = np.asarray(values, np.uint32)
    widths = find_optimal_widths(values)
    header, body = [len(widths)], []
    for level_number, width in enumerate(widths, 1):
        header += [width, len(values)]
        chunks = _pad_to_rows(values & np.uint32(2**width - 1), 64 // width)
        body.append(chunks.astype(np.uint64) @ (_ONE << _bit_shifts(width)))
        if level_number < len(widths):
            has_next = values >= 2**width
            bitmap = np.packbits(_pad_to_rows(has_next, 64), bitorder="little").view(
                _WORD_DTYPE
            )
            popcounts = np.bitwise_count(bitmap).astype(np.uint64)
            body += [bitmap, (np.cumsum(popcounts) - popcounts)[::_DIRECTORY_WORDS]]
            values = values.compress(has_next) >> np.uint32(width)
    return (
        np.concatenate([np.array(header, np.uint64), *body])
        .astype(_WORD_DTYPE)
        .tobytes()
    )


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that need the fewest bits by dynamic programming over split points."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_start_bit = [
        len(values),
        *(np.count_nonzero(values >= 2**low) for low in range(1, max_bits)),
    ]
    best_splits: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        candidates = []
        for high, (cost, widths) in best_splits.items():
            bits_per_value = 64 / (64 // (high - low)) + (high < max_bits) * (
                1 + 1 / _DIRECTORY_WORDS
            )
            candidates.append(
                (
                    cost + max(counts_by_start_bit[low], 1) * bits_per_value,
                    [high - low, *widths],
                )
            )
        best_splits[low] = min(candidates)
    return best_splits[0][1]


def _bit_shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=np.uint64) * np.uint64(width)


def _pad_to_rows(values: np.ndarray, row_length: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % row_length)).reshape(-1, row_length)
