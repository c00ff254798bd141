"""Vectorised scoring of candidate spans, used to prune the lattice before Viterbi decoding.

A span is pruned if labelling its tokens as non-entity scores higher for any neighbouring labels.
The bound is derived from the model weights alone, so pruning never changes the best path.
"""

import sys
from collections.abc import Iterable, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patentloom.llm.batches import sizes_to_offsets
from patentloom.llm.crf import FORBIDDEN_SCORE, ConditionalRandomField
from patentloom.llm.private_segments import (
    CUE_WINDOW,
    BOUNDARY_FORM,
    FORMAT_HINT_PATTERN,
    LONG_WORD_LENGTH,
    KEYWORDS,
    MAX_DIGITS,
    MAX_ENTITY_TOKENS,
    span_end_features,
    cue_of,
    is_plain_word,
    can_start_span,
    span_start_features,
    bigram_feature,
    shape_of,
    full_span_features,
)

# Character classes. The last two are word characters.
_SPACE, _SIGN, _ALPHANUMERIC, _LOWER_CASE = range(4)
# Number of tokens per scoring block, and maximum number of entries per LRU cache.
_BLOCK, _CACHED = 2**16, 2**16
# Well above any floating-point rounding error in a score.
_ROUNDING_TOLERANCE = 1e-4


class _Token(NamedTuple):
    """The token attributes that affect a span's score."""

    form: str = BOUNDARY_FORM
    digits: int = 0
    has_format_sign: bool = False
    opens: bool = False
    closes: bool = False


_PLAIN_WORDS = [_Token(form, opens=True, closes=True) for form in ("word", " word")]


class _SpanAttributes(NamedTuple):
    """Inputs to `full_span_features`. Shape and outline are None if no feature has that prefix."""

    shape: str | None = ""
    outline: str | None = ""
    tokens: int = 0
    first: str = ""
    last: str = ""
    cue: str = ""
    digits: int = 0
    has_format_sign: bool = False


class SpanScorer:
    """Computes an upper bound on each span's score gain over the non-entity label for a model."""

    def __init__(self, model: ConditionalRandomField):
        self._weights = {
            name: np.array(weights[1:]) for name, weights in model.weights.items()
        }
        transitions = np.array(model.arrivals)
        self._zero = np.zeros(len(transitions) - 1)
        self._stay = transitions[0, 0]
        entry_gain = (transitions[1:] - transitions[0]).max(axis=1)
        exit_gain = (transitions[:, 1:] - transitions[:, :1]).max(axis=0, initial=0)
        self._shapes, self._outlines, format_weights = set(), set(), [self._zero]
        for name, weights in self._weights.items():
            family, _, value = name.partition("=")
            if family == "formats":
                format_weights.append(weights)
            elif family in ("shape", "outline", "cue"):
                value = value.partition(",")[2] if family == "cue" else value
                prefixes = self._shapes if family == "shape" else self._outlines
                prefixes.update(value[:length] for length in range(len(value) + 1))
        self._plain = entry_gain + exit_gain + self._total(["formats="])
        self._formatted = entry_gain + exit_gain + np.max(format_weights, axis=0)
        self._extended = lru_cache(_CACHED)(self._extend)
        self._borders = lru_cache(_CACHED)(self._score_borders)

    def contenders(self, lines: Sequence[str]) -> dict[int, list[tuple[int, int]]]:
        """Return the (start, end) spans that may outscore the non-entity label, by line index."""
        tokens, codes, offsets = _encode_tokens(lines)
        line_starts = offsets + CUE_WINDOW * np.arange(1, len(offsets) + 1)
        spans_by_line = {}
        codes = np.insert(codes, offsets.repeat(CUE_WINDOW), 0)
        codes = np.pad(codes, (0, MAX_ENTITY_TOKENS + 1))
        for block_start in range(CUE_WINDOW, line_starts[-1], _BLOCK):
            block = codes[
                block_start - CUE_WINDOW : block_start + _BLOCK + MAX_ENTITY_TOKENS + 1
            ]
            for length, starts in enumerate(self._gaining_starts(tokens, block), 1):
                line_indices = (
                    np.searchsorted(line_starts, starts + block_start, side="right") - 1
                )
                for line_idx, start in zip(
                    line_indices.tolist(), (starts + block_start).tolist()
                ):
                    start -= line_starts[line_idx]
                    spans_by_line.setdefault(line_idx, []).append(
                        (start, start + length)
                    )
        return spans_by_line

    def _gaining_starts(
        self, tokens: list[_Token], codes: np.ndarray
    ) -> Iterable[np.ndarray]:
        """For each span length, yield the starts of unpruned spans, excluding the block margins."""
        n_starts = len(codes) - CUE_WINDOW - MAX_ENTITY_TOKENS - 1
        base = len(tokens)
        trigrams, indices = _factorize(
            (codes[:-2] * base + codes[1:-1]) * base + codes[2:]
        )
        trigram_scores = [
            self._borders(
                tokens[n // base**2], tokens[n // base % base], tokens[n % base]
            )
            for n in trigrams
        ]
        components = np.stack(trigram_scores, axis=1)
        start_scores, end_scores = _boundary_scores(*components, indices)
        max_start_scores, max_end_scores = _boundary_scores(
            *components.max(axis=2), indices
        )

        cues, cue_codes = _factorize_objects(
            ["", *(cue_of(token.form.lstrip()) for token in tokens)]
        )
        token_cues = cue_codes[codes + 1]
        states = np.zeros(n_starts, np.int64)
        for step in range(CUE_WINDOW):
            closer_cues = token_cues[step : step + n_starts]
            states = np.where(closer_cues, closer_cues, states)
        spans = [_SpanAttributes(cue=cue) for cue in cues]
        for step in range(MAX_ENTITY_TOKENS):
            transitions, indices = _factorize(
                states * base + codes[CUE_WINDOW + step :][:n_starts]
            )
            extended = [
                self._extended(spans[n // base], tokens[n % base]) for n in transitions
            ]
            spans, states = _factorize_objects(span for span, _ in extended)
            states = states.take(indices)
            span_scores = np.array([scores for _, scores in extended])
            # Maximising each component over the labels separately bounds the gain for every label.
            upper_bounds = span_scores.max(axis=1).take(indices)
            upper_bounds += max_start_scores[:n_starts]
            upper_bounds += max_end_scores[step : step + n_starts]
            starts = np.flatnonzero(upper_bounds > -2 * _ROUNDING_TOLERANCE)
            gains = span_scores.take(indices[starts], axis=0)
            gains += start_scores.take(starts, axis=0)
            gains += end_scores.take(starts + step, axis=0)
            yield starts[(gains > -_ROUNDING_TOLERANCE).any(axis=1)]

    def _score_borders(
        self, first: _Token, second: _Token, third: _Token
    ) -> np.ndarray:
        """Score a span start at `third`, a span end at `first`, and the trailing bigram."""
        forms = first.form, second.form, third.form
        start_scores = self._total(span_start_features(*forms)) + FORBIDDEN_SCORE * (
            not third.opens
        )
        end_scores = self._total(span_end_features(*forms)) + FORBIDDEN_SCORE * (
            not first.closes
        )
        return np.array(
            [start_scores, end_scores, self._total([bigram_feature(*forms[1:])])]
        )

    def _extend(
        self, span: _SpanAttributes | None, token: _Token
    ) -> tuple[_SpanAttributes | None, np.ndarray]:
        """Return the span extended by one token (None past a line boundary) and its scores."""
        if span is None or token.form == BOUNDARY_FORM:
            return None, self._zero + FORBIDDEN_SCORE
        shape = span.shape
        outline = span.outline
        last_shape = token.form.lstrip()
        if shape is not None:
            shape = (shape + token.form).lstrip()
        if outline is not None and not outline.endswith(last_shape[0]):
            outline += last_shape[0]
        extended = _SpanAttributes(
            shape if shape in self._shapes else None,
            outline if outline in self._outlines else None,
            span.tokens + 1,
            span.first or last_shape,
            last_shape,
            span.cue,
            min(span.digits + token.digits, MAX_DIGITS),
            span.has_format_sign or token.has_format_sign,
        )
        scores = (
            self._total(full_span_features(*extended[:-1])) - span.tokens * self._stay
        )
        scores += self._formatted if extended.has_format_sign else self._plain
        return extended._replace(last=""), scores

    def _total(self, features: list[str]) -> np.ndarray:
        return sum(
            (self._weights[name] for name in features if name in self._weights),
            self._zero,
        )


def _boundary_scores(
    start_scores: np.ndarray,
    end_scores: np.ndarray,
    bigram_scores: np.ndarray,
    trigram_codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score that each token in a block contributes as a span start and as a span end."""
    # A span's total bigram score is the difference between two prefix sums.
    prefix_sums = bigram_scores.take(trigram_codes[CUE_WINDOW - 2 : -2], axis=0).cumsum(
        axis=0
    )
    net_start_scores = (
        start_scores.take(trigram_codes[CUE_WINDOW - 2 : -2], axis=0) - prefix_sums
    )
    return (
        net_start_scores,
        end_scores.take(trigram_codes[CUE_WINDOW:], axis=0) + prefix_sums,
    )


def _encode_tokens(lines: Sequence[str]) -> tuple[list[_Token], np.ndarray, np.ndarray]:
    """Tokenise and dictionary-encode lines as (distinct tokens, token codes, line offsets).

    Code 0 is the line boundary. Plain words make up most prose, so they are detected from their
    characters without being sliced out of the text.
    """
    text = f" {' '.join(lines)} "
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = _character_kinds().take(code_points)
    within_word = np.minimum(kinds[:-1], kinds[1:]) >= _ALPHANUMERIC
    starts = np.flatnonzero((kinds[1:] != _SPACE) & ~within_word) + 1
    ends = np.flatnonzero((kinds[:-1] != _SPACE) & ~within_word) + 1
    follows_space = kinds[starts - 1] == _SPACE
    lengths = np.minimum(ends - starts, LONG_WORD_LENGTH)

    needs_parsing = _keyword_prefilter()[
        lengths, code_points[starts] % 256, code_points[ends - 1] % 256
    ]
    needs_parsing[
        np.searchsorted(ends, np.flatnonzero(kinds == _ALPHANUMERIC), side="right")
    ] = True
    word_spans = zip(
        (starts - follows_space)[needs_parsing].tolist(), ends[needs_parsing].tolist()
    )
    words, word_codes = _factorize_objects(
        [text[start:end] for start, end in word_spans]
    )
    reserved_tokens = [_Token(), *_PLAIN_WORDS]
    tokens, token_codes = _factorize_objects(
        [*reserved_tokens, *map(_parse_token, words)]
    )
    codes = follows_space + 1
    codes[needs_parsing] = token_codes[word_codes + len(reserved_tokens)]
    return (
        tokens,
        codes,
        np.searchsorted(starts, sizes_to_offsets([len(line) + 1 for line in lines])),
    )


@cache
def _character_kinds() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    kinds = np.full(len(chars), _SIGN, np.uint8)
    kinds[np.strings.isspace(chars)] = _SPACE
    kinds[np.strings.isalnum(chars)] = _ALPHANUMERIC
    kinds[np.strings.isalpha(chars) & np.strings.islower(chars)] = _LOWER_CASE
    return kinds


@cache
def _keyword_prefilter() -> np.ndarray:
    """Flag possibly non-plain lowercase words, by length and first/last character low bytes."""
    mask = np.zeros((LONG_WORD_LENGTH + 1, 256, 256), bool)
    mask[[1, LONG_WORD_LENGTH]] = True
    for word in KEYWORDS:
        mask[
            min(len(word), LONG_WORD_LENGTH), ord(word[0]) % 256, ord(word[-1]) % 256
        ] = True
    return mask


def _parse_token(spaced: str) -> _Token:
    word = spaced.lstrip()
    if is_plain_word(word):
        return _PLAIN_WORDS[word != spaced]
    if not word:
        return _Token()
    form = " " * (word != spaced) + shape_of(word)
    n_digits = 0 if word.isalpha() else min(sum(map(str.isdigit, word)), MAX_DIGITS)
    return _Token(
        form,
        n_digits,
        bool(FORMAT_HINT_PATTERN.search(word)),
        can_start_span(word),
        word.isalnum(),
    )


def _factorize(values: np.ndarray) -> tuple[list, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and each element's code."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(
        False
    ).tolist(), encoded.indices.to_numpy().astype(np.int64)


def _factorize_objects(values: Iterable) -> tuple[list, np.ndarray]:
    """Dictionary-encode hashable Python objects, like `_factorize`."""
    code_by_value: dict = {}
    codes = [code_by_value.setdefault(value, len(code_by_value)) for value in values]
    return list(code_by_value), np.array(codes, np.int64)
