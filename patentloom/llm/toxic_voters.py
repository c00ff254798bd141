"""Lexicon and regex labelling functions ("voters") that produce noisy toxicity labels."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patentloom.llm.words import Characters, HashSequences, Words, find, hash_word_set

# Common abusive English words, by category.
_LEXICONS = {
    "insults": """buffoon coward cretin dimwit dumb dumbass fool fools freak idiot idiotic idiots
        imbecile jerk liar loser losers moron moronic morons stupid""",
    "contempt": """despicable disgusting filth filthy garbage parasite parasites pathetic scum
        subhuman trash ugly useless vermin vile worthless""",
    "profanity": """arse ass asshole bastard bitch bullshit crap cunt dick fuck fucked fucker
        fucking piss prick shit slut twat wanker whore""",
    "violence": "exterminate kill lynch murder rape slaughter stab strangle torture",
}

# Regex patterns that often indicate abuse.
_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |just |nothing but )?an? ",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|kill yourself|nobody likes you|hate you)\b",
    "threat": r"(?i)\bi(?:'ll| will|'m going to) (?:find|hurt|kill|beat|destroy) you\b",
    "masked_word": r"[A-Za-z][*$#]+[A-Za-z]",
    "shouting": r"[A-Z]{4}!!",
}

# Learned terms are whole words or stems (fixed-length prefixes shared by inflected forms).
TERM_LENGTHS = {"word": None, "stem": 5}
_LEARNED_VOTERS = [
    f"{tier}_{form}s" for form in TERM_LENGTHS for tier in ("sure", "likely")
]

LEXICON_VOTERS = (
    *_LEXICONS,
    *_LEARNED_VOTERS,
    *(f"many_{name}" for name in _LEARNED_VOTERS),
)
VOTERS = (*LEXICON_VOTERS, *_PATTERNS)

# The `many_*` voters require at least two hits, making up at least this fraction of all words.
_HIGH_HIT_RATE = 0.005


class LexiconMatches(NamedTuple):
    """Word hashes and a (texts x lexicons) matrix of hit counts for a batch of texts."""

    words: HashSequences
    hits: np.ndarray


@dataclass(frozen=True)
class Voters:
    """Built-in labelling functions, plus those with lexicons learned from labelled documents.

    Attributes:
        terms: Hashes of the learned terms, sorted ascending.
        strengths: Log likelihood ratio of each term being abusive rather than neutral.
        gain: Amount that one toxic document adds to the strength of its terms.
        loss: Amount that one clean document subtracts from the strength of its terms.
        sure: Strength threshold of the "sure" tier, which no neutral term should reach by chance.
            The "likely" tier uses half this value.
    """

    terms: np.ndarray
    strengths: np.ndarray
    gain: float
    loss: float
    sure: float

    def read(self, texts: pa.Array, labels: np.ndarray | None = None) -> LexiconMatches:
        """Count each text's hits in every lexicon.

        Pass `labels` for texts that the lexicons were trained on to get leave-one-out counts.
        Otherwise label leakage would greatly inflate the voters' accuracy on those texts.
        """
        words = Words.alphanumeric(Characters.of(texts))
        hashed_forms = [words.hashed(length) for length in TERM_LENGTHS.values()]
        text_idx = hashed_forms[0].owners
        self_contribution = np.zeros(len(texts))
        if labels is not None:
            self_contribution = self.gain * (labels == 1) - self.loss * (labels == 0)

        lexicons = [hash_word_set(entries) for entries in _LEXICONS.values()]
        match_idx, _ = find(np.sort(np.concatenate(lexicons)), hashed_forms[0].hashes)
        hit_rows = [
            text_idx[match_idx[np.isin(hashed_forms[0].hashes[match_idx], lexicon)]]
            for lexicon in lexicons
        ]
        for form in hashed_forms:
            match_idx, term_idx = find(self.terms, form.hashes)
            strengths = (
                self.strengths[term_idx] - self_contribution[text_idx[match_idx]]
            )
            hit_rows += [
                text_idx[match_idx[strengths >= threshold]]
                for threshold in (self.sure, self.sure / 2)
            ]
        hits = [np.bincount(rows, minlength=len(texts)) for rows in hit_rows]
        return LexiconMatches(hashed_forms[0], np.column_stack(hits))

    def ballots(self, texts: pa.Array, labels: pa.Array) -> list[np.ndarray]:
        """Return one bitmask per text encoding the votes of all `VOTERS`."""
        words, hits = self.read(texts, labels.to_numpy())
        has_many_hits = (
            hits[:, len(_LEXICONS) :]
            >= np.maximum(2, _HIGH_HIT_RATE * words.sizes)[:, None]
        )
        matches = [
            pc.match_substring_regex(texts, pattern) for pattern in _PATTERNS.values()
        ]
        return [
            np.column_stack([hits > 0, has_many_hits, *matches])
            @ (1 << np.arange(len(VOTERS)))
        ]
