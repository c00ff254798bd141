"""Encode text to token ids with the `tokenizers` library, caching the result for each word."""

import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from patentloom.llm.batches import to_list_array, sizes_to_offsets

# Maximum number of pieces cached per task. The cache is cleared once it exceeds this limit.
_MAX_CACHED_PIECES = 750_000
_PIECES_PER_CALL = 200
_CALLS_PER_BATCH = 32


def _byte_class(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_LETTERS = _byte_class(string.ascii_letters.encode())
_PUNCTUATION = _byte_class(string.punctuation.encode())
# UTF-8 leading bytes that never start a whitespace character.
_VISIBLE = _byte_class(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


class TextEncoder:
    """Produces the same ids as `tokenizers` does for whole texts, without special tokens.

    A byte-level tokenizer never merges across the start of a word or from a letter into
    punctuation. Texts are split at these boundaries and each distinct piece is encoded once, which
    is several times faster. Other tokenizer types fall back to encoding whole texts.
    Special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_pieces = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_pieces:
            encoded = list(self._library_ids(texts.to_pylist()))
            return np.fromiter(chain(*encoded), np.int32), sizes_to_offsets(
                list(map(len, encoded))
            )
        pieces, text_offsets = _pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._piece_ids(dict_encoded.dictionary.to_pylist()).take(
            dict_encoded.indices
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _library_ids(self, texts: list[str]) -> Iterator[list[int]]:
        """Encode texts in small batches to limit memory, as encodings hold much more than ids."""
        for start in range(0, len(texts), _CALLS_PER_BATCH):
            batch = texts[start : start + _CALLS_PER_BATCH]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def _piece_ids(self, pieces: list[bytes]) -> pa.ListArray:
        if len(self._known) > _MAX_CACHED_PIECES:
            self._known.clear()
        self._learn([piece for piece in pieces if piece not in self._known])
        packed = list(map(self._known.__getitem__, pieces))
        offsets = sizes_to_offsets(np.fromiter(map(len, packed), np.int64)) // 4
        return to_list_array(np.frombuffer(b"".join(packed), np.int32), offsets)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode and cache new pieces. Word-initial pieces are safe to concatenate in one input."""
        words, other_pieces = [], []
        for piece in pieces:
            starts_word = len(piece) > 1 and piece[0] == 0x20 and _VISIBLE[piece[1]]
            (words if starts_word else other_pieces).append(piece)
        word_chunks = [
            b"".join(words[start : start + _PIECES_PER_CALL])
            for start in range(0, len(words), _PIECES_PER_CALL)
        ]
        encoded = self._library_ids(
            [chunk.decode() for chunk in word_chunks + other_pieces]
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        piece_offsets = sizes_to_offsets(list(map(len, words + other_pieces)))
        byte_offsets = 4 * np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), piece_offsets
        )
        packed = ids.tobytes()
        piece_ids = (
            packed[start:end] for start, end in pairwise(byte_offsets.tolist())
        )
        self._known.update(zip(words + other_pieces, piece_ids))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning a flat array of pieces and each text's offset into it."""
    encoded = texts.cast(pa.binary()).to_pylist()
    joined = b"".join(encoded)
    text_offsets = sizes_to_offsets(list(map(len, encoded)))
    is_letter, is_punctuation, is_visible = (
        np.frombuffer(joined.translate(lookup_table), bool)
        for lookup_table in (_LETTERS, _PUNCTUATION, _VISIBLE)
    )
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_punctuation[1:]
    is_boundary[:-2] |= (np.frombuffer(joined, np.uint8)[:-1] == 0x20) & is_visible[1:]
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(joined)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_offsets) - 1, buffers)
    return pieces, np.searchsorted(piece_offsets, text_offsets)
