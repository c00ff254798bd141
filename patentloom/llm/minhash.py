"""MinHash sketches of word shingles: LSH band keys to find similar texts, and short signatures."""

import hashlib
import math
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from patentloom.llm.batches import to_list_array, matrix_to_list_array
from patentloom.llm.words import Characters, HashSequences, Words, mix

SKETCH_COLUMNS = (
    "n_shingles bigint, digest binary, buckets array<bigint>, signature array<bigint>"
)

# Bytes of text per chunk, sized so that its shingles stay in CPU cache across all hash functions.
SKETCH_CHUNK_SIZE = 2**18

# Number of bits of each MinHash value kept in a signature (Li and König, 2010).
_SIGNATURE_BITS = 4

# The signature check rejects a pair only if it is this many standard deviations below threshold.
_SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the combined false negative rate of bands and signatures is about 6 in a
    million exactly at the threshold, and below one in a hundred million at a similarity of 0.85.

    Attributes:
        shingle_words: The number of words per shingle. A shorter text forms a single shingle.
        min_percent: The minimum Jaccard similarity of matching texts, as a percentage.
        bands: The number of LSH bands, each of which can put two texts in the same bucket.
        band_rows: The number of MinHash values that must match within a band.
        seed: The seed for the hash functions.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    seed: int = 0

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return a text's shingle set, splitting on ASCII whitespace and lowercasing only A-Z."""
        words = text.encode().lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(width))))

    def are_similar(self, left: set, right: set) -> bool:
        """Check exact Jaccard similarity against the threshold. An empty set never matches."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )

    def sketch(self, texts: pa.Array) -> tuple:
        """Compute the `SKETCH_COLUMNS`. Equal shingle sets share a digest; empty sets get null."""
        shingle_sets = self._hashed_sets(texts)
        digests = [
            hashlib.blake2b(hashes, digest_size=16).digest() if len(hashes) else None
            for hashes in np.split(shingle_sets.hashes, shingle_sets.offsets[1:-1])
        ]
        min_hashes = mix(self._minima(shingle_sets))
        buckets = min_hashes.reshape(len(texts), self.bands, self.band_rows).sum(axis=2)
        return (
            shingle_sets.sizes,
            digests,
            matrix_to_list_array(buckets),
            matrix_to_list_array(self._bit_planes(min_hashes)),
        )

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures are close enough to keep their texts as a candidate pair."""
        words_per_plane = self._plane_words
        hash_count = self.bands * self.band_rows

        def count_mismatches(word_index: int) -> Column:
            indices = range(
                word_index, words_per_plane * _SIGNATURE_BITS, words_per_plane
            )
            plane_diffs = [left[index].bitwiseXOR(right[index]) for index in indices]
            return F.bit_count(reduce(lambda acc, x: acc.bitwiseOR(x), plane_diffs))

        mismatch_prob = (1 - self.min_percent / 100) * (1 - 2**-_SIGNATURE_BITS)
        stddev = math.sqrt(hash_count * mismatch_prob * (1 - mismatch_prob))
        max_mismatches = int(hash_count * mismatch_prob + _SIGNATURE_MARGIN * stddev)
        return (
            reduce(operator.add, map(count_mismatches, range(words_per_plane)))
            <= max_mismatches
        )

    def shingle_hashes(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's full shingle set as a list of 64-bit hashes."""
        shingle_sets = self._hashed_sets(texts)
        return [to_list_array(shingle_sets.hashes.view(np.int64), shingle_sets.offsets)]

    def hashes_agree(self, left: Column, right: Column) -> Column:
        """Apply the Jaccard threshold of `are_similar` to two `shingle_hashes` columns."""
        overlap = F.size(F.array_intersect(left, right))
        total_size = F.size(left) + F.size(right)
        return (100.0 + self.min_percent) * overlap >= float(
            self.min_percent
        ) * total_size

    @property
    def _plane_words(self) -> int:
        return math.ceil(self.bands * self.band_rows / 64)

    def _hashed_sets(self, texts: pa.Array) -> HashSequences:
        words = Words.between_spaces(Characters.of(texts)).hashed()
        is_shingle = (words.remaining >= self.shingle_words) | (words.places == 0)
        return words.windows(self.shingle_words).where(is_shingle).as_sets()

    def _minima(self, shingle_sets: HashSequences) -> np.ndarray:
        """Return each text's minimum under each universal hash function a * x + b mod 2**64."""
        hash_count = self.bands * self.band_rows
        coefficients = mix(
            np.arange(2 * hash_count, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        nonempty_indices = np.flatnonzero(shingle_sets.sizes)
        starts = shingle_sets.offsets[nonempty_indices]
        values = np.empty_like(shingle_sets.hashes)
        min_hashes = np.zeros((len(shingle_sets.sizes), hash_count), np.uint64)
        for hash_index, (multiplier, increment) in enumerate(
            coefficients.reshape(-1, 2)
        ):
            np.multiply(shingle_sets.hashes, multiplier | np.uint64(1), out=values)
            values += increment
            min_hashes[nonempty_indices, hash_index] = np.minimum.reduceat(
                values, starts
            )
        return min_hashes

    def _bit_planes(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words, ordered by bit plane."""
        planes = np.zeros(
            (len(min_hashes), _SIGNATURE_BITS, 64 * self._plane_words), np.uint8
        )
        for bit in range(_SIGNATURE_BITS):
            planes[:, bit, : min_hashes.shape[1]] = (
                min_hashes.astype(np.uint8) >> bit & 1
            )
        return np.packbits(planes.reshape(len(min_hashes), -1), axis=1).view(np.uint64)
