"""Convert texts to templates by replacing numbers, units and names with typed slots."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from patentloom.llm.words import (
    Characters,
    HashSequences,
    Words,
    find,
    mark_run_starts,
    hash_word_set,
)

# Token types. A slot's value stores its type in the two lowest bits.
LITERAL, NUMBER, UNIT, NAME = range(4)
TYPE_BITS = 3

_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen half"""

_UNITS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    centimeter centimeters inch inches foot feet ft yard yards mile miles mph kph acre acres
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonnes
    ml l liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupees usd eur percent degree degrees watts volts"""

# Words that are often capitalised at the start of a sentence but are not names.
_SENTENCE_STARTERS = """a after all an and are as at because before but by calculate can compute did do does
    each every find for from given he her his how i if in is it its let no of on she since so some
    suppose that the their then there these they this to was we what when where which while who why
    with you"""


@dataclass(frozen=True)
class Tokens:
    """A tokenisation of a batch of texts.

    Attributes:
        keys: The key of each token: the word hash for a literal, or the type for a slot.
        values: The hashed content of each slot, or 0 for a literal.
        bounds: The token offsets into the concatenated words of all texts.
    """

    keys: HashSequences
    values: np.ndarray
    bounds: np.ndarray


def iter_tokenizations(texts: pa.Array) -> Iterator[Tokens]:
    """Yield the template tokenisation, then a verbatim one that is robust to case changes.

    Case, punctuation and whitespace are dropped. Any capitalised word that is not a common sentence
    starter counts as a name, so detection does not depend on the surrounding text. Adjacent numbers
    or names, as in "1,250" or "Mary Jane", are merged into one slot.
    """
    characters = Characters.of(texts)
    word_spans = Words.alphanumeric(characters)
    words = word_spans.hashed()
    initials = Characters(
        characters.codes[word_spans.starts], word_spans.offsets, characters.alphabet
    )
    types = initials.map(_type_by_initial, np.uint8)
    lexicons = {
        NUMBER: hash_word_set(_NUMBER_WORDS),
        UNIT: hash_word_set(_UNITS),
        LITERAL: hash_word_set(_SENTENCE_STARTERS),
    }
    match_indices, _ = find(
        np.sort(np.concatenate(list(lexicons.values()))), words.hashes
    )
    for word_type, lexicon in lexicons.items():
        types[match_indices[np.isin(words.hashes[match_indices], lexicon)]] = word_type

    is_token_start = mark_run_starts(types) | (types == LITERAL)
    is_token_start[1:] |= (
        np.diff(word_spans.starts) - np.diff(word_spans.bounds[:-1]) > 1
    )
    is_token_start[words.offsets[:-1][words.sizes > 0]] = True
    starts = np.flatnonzero(is_token_start)
    merged = words.where(is_token_start)
    types = types[starts].astype(np.uint64)
    values = (np.add.reduceat(words.hashes, starts) & ~np.uint64(TYPE_BITS) | types) * (
        types > 0
    )
    keys = HashSequences(
        np.where(types == LITERAL, merged.hashes, types), merged.offsets
    )
    yield Tokens(keys, values, np.append(starts, len(words.hashes)))

    verbatim_keys = HashSequences(~words.hashes, words.offsets)
    yield Tokens(
        verbatim_keys, np.zeros_like(words.hashes), np.arange(len(words.hashes) + 1)
    )


def _type_by_initial(initial: str) -> int:
    return NUMBER if initial.isdigit() else NAME if initial.isupper() else LITERAL
