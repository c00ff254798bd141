"""Vectorized tokenization of text batches into arrays of 64-bit hashes, not Python strings."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from patentloom.llm.batches import sizes_to_offsets

# Character classes used by the tokenizer. Each ideograph is a separate word.
GAP, LETTER, DIGIT, IDEOGRAPH = range(4)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up `keys` and return the indices of the matches in `keys` and in `sorted_values`."""
    candidates = np.arange(len(keys))
    if len(sorted_values) < len(keys):
        # Most keys are ruled out by their low bits, which is far cheaper than a binary search.
        prefilter = np.zeros(2**16, bool)
        prefilter[sorted_values.astype(np.uint16)] = True
        candidates = np.flatnonzero(prefilter[keys.astype(np.uint16)])
    positions = np.searchsorted(sorted_values, keys[candidates]).clip(
        max=len(sorted_values) - 1
    )
    is_match = sorted_values[positions] == keys[candidates]
    return candidates[is_match], positions[is_match]


@dataclass(frozen=True)
class HashSequences:
    """One sequence of hashes per text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each hash within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.offsets[:-1], self.sizes)

    @property
    def remaining(self) -> np.ndarray:
        """The number of hashes from each position to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.sizes) - np.arange(len(self.hashes))

    def where(self, mask: np.ndarray) -> HashSequences:
        """Filter the sequences to the hashes where `mask` is true."""
        return HashSequences(self.hashes[mask], sizes_to_offsets(mask)[self.offsets])

    def windows(self, width: int) -> HashSequences:
        """Hash the sliding window of `width` items at each position, truncated at end of text."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        combined = self.hashes.copy()
        remaining = self.remaining
        for step in range(1, width):
            combined *= GOLDEN_RATIO_64
            combined += padded[step : step + len(combined)] * (remaining > step)
        return HashSequences(mix(combined), self.offsets)

    def as_sets(self) -> HashSequences:
        """Return each text's distinct hashes in ascending order."""
        sorted_hashes = self.hashes.copy()
        for segment in np.split(sorted_hashes, self.offsets[1:-1]):
            segment.sort()
        is_first = mark_run_starts(sorted_hashes)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return HashSequences(sorted_hashes, self.offsets).where(is_first)


@dataclass(frozen=True)
class Characters:
    """Concatenated code points of a text batch, with a newline before each text and at the end."""

    codes: np.ndarray
    offsets: np.ndarray
    alphabet: list[str]

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str]) -> Characters:
        """Encode a batch of texts as code points. The texts must not be null."""
        texts = texts.to_pylist() if isinstance(texts, pa.Array) else texts
        encoded = "\n".join(["", *texts, ""]).encode("utf-32-le")
        codes = np.frombuffer(encoded, np.int32).astype(np.intp)
        is_present = np.zeros(codes.max() + 1, bool)
        is_present[codes] = True
        alphabet = list(map(chr, np.flatnonzero(is_present)))
        return cls(codes, sizes_to_offsets([len(text) + 1 for text in texts]), alphabet)

    def map(self, func: Callable[[str], int], dtype: type = np.uint32) -> np.ndarray:
        """Map every character to an integer, calling `func` once per distinct character."""
        lookup = np.zeros(ord(self.alphabet[-1]) + 1, dtype)
        lookup[list(map(ord, self.alphabet))] = list(map(func, self.alphabet))
        return lookup.take(self.codes)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    Attributes:
        letters: Concatenated case-folded character codes of all words; never 0.
        starts: Start position of each word in the source `Characters`.
        bounds: Word offsets into `letters`.
        offsets: Text offsets into the sequence of words.
    """

    letters: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, characters: Characters) -> Words:
        """Tokenize on ASCII whitespace, lowercasing only A to Z."""
        char_classes = characters.map(
            lambda character: character not in " \t\n\v\f\r", np.uint8
        )
        return cls._cut(characters, char_classes, characters.map(_fold_ascii_case))

    @classmethod
    def alphanumeric(cls, characters: Characters) -> Words:
        """Tokenize into case-folded runs of letters or of digits, in any script."""
        return cls._cut(
            characters, characters.map(kind_of, np.uint8), characters.map(folded)
        )

    @classmethod
    def _cut(
        cls, characters: Characters, char_classes: np.ndarray, letters: np.ndarray
    ) -> Words:
        boundaries = np.flatnonzero(
            mark_run_starts(char_classes) | (char_classes == IDEOGRAPH)
        )
        word_runs = np.flatnonzero(char_classes[boundaries])
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        offsets = np.searchsorted(starts, characters.offsets)
        return cls(
            letters[char_classes != GAP],
            starts,
            sizes_to_offsets(ends - starts),
            offsets,
        )

    def hashed(self, prefix_length: int | None = None) -> HashSequences:
        """Compute a multilinear hash of each word, or of its first `prefix_length` characters."""
        word_starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        factors = mix(np.arange(lengths.max(initial=0), dtype=np.uint64))
        if prefix_length:
            factors[prefix_length:] = 0
        terms = factors.take(
            np.arange(len(self.letters)) - np.repeat(word_starts, lengths)
        )
        terms *= self.letters
        running_totals = np.cumsum(terms, out=terms)[self.bounds[1:] - 1]
        word_sums = np.diff(running_totals, prepend=np.uint64(0))
        return HashSequences(
            mix(word_sums + np.uint64(prefix_length or 0)), self.offsets
        )


def hash_word_set(words: str) -> np.ndarray:
    """Return the sorted distinct hashes of `words`, for use with `find` on `Words.alphanumeric`."""
    return Words.alphanumeric(Characters.of([words])).hashed().as_sets().hashes


def kind_of(character: str) -> int:
    """Classify a character as `LETTER` (including marks), `DIGIT`, `IDEOGRAPH` or `GAP`."""
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(category[0], GAP)


def folded(character: str) -> int:
    """Return a positive, case-insensitive integer code for a character."""
    return ord(character.casefold()[0]) + 1


def _fold_ascii_case(character: str) -> int:
    return ord(character.lower() if character.isascii() else character) + 1
