"""Candidate span generation and span-level feature extraction for personal data (PII) detection."""

import ipaddress
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

from patentloom.llm.crf import FORBIDDEN_SCORE, Segment
from patentloom.llm.private_patterns import PATTERN_KINDS, match_pattern_kinds

# Label 0 is non-entity text, and label n is the nth entity kind.
ENTITY_KINDS = (
    *PATTERN_KINDS,
    "name",
    "address",
    "birth_date",
    "national_id",
    "account",
    "secret",
)
NON_ENTITY_MASK = (0.0, *[FORBIDDEN_SCORE] * len(ENTITY_KINDS))
_ENTITY_MASK = (FORBIDDEN_SCORE, *[0.0] * len(ENTITY_KINDS))

MAX_ENTITY_TOKENS = 16
# Digit counts are capped at this value, so larger counts share one feature.
MAX_DIGITS = 20

# Common given names in English, French, German and Spanish texts.
GIVEN_NAMES = """ahmed alice amy ana andrea andrew anna anne antonio barbara bob brian carlos carmen
    carol charles chen claire daniel david elena elizabeth emily emma eric fatima francisco frank
    george hannah hans helen henry isabel jack james jane javier jean jennifer jessica john jorge
    jose joseph juan julia karen kevin klaus laura linda lisa louis lucas lucia luis manuel maria
    marie mark martin mary matthew michael michelle miguel mohammed nancy nicolas oliver olivia omar
    pablo patricia paul pedro peter pierre priya rachel richard robert sandra sara sarah sofia
    sophie stefan steven susan thomas tom wei william wolfgang""".split()

# Gazetteer of words that occur inside entities and of cue words that precede them.
_WORD_CLASSES = {
    "given": " ".join(GIVEN_NAMES),
    "title": "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora",
    "street": "ave avenida avenue blvd boulevard calle court drive lane rd road rue st street way",
    "month": """january february march april may june july august september october november
        december""",
    "at": "at",
    "dot": "dot",
    "is": "es est is ist",
    "tld": "com edu gov io net org",
    "cue:name": "attn author cc contact dear name named patient regards signed sincerely",
    "cue:phone": "call cell fax mobile phone tel telefon telephone téléphone",
    "cue:birth": "birth birthday born dob geboren",
    "cue:id": "licence passport security ssn taxpayer",
    "cue:secret": "apikey bearer passwd password pwd secret token",
    "cue:key": "key",
    "cue:public": "build checksum commit invoice isbn order ref revision section sha version",
}
_CLASS_BY_WORD = {
    word: name for name, words in _WORD_CLASSES.items() for word in words.split()
}
CUE_WINDOW = 4
# Words at least this long are more likely to be passwords or keys than natural language.
LONG_WORD_LENGTH = 16

# Sentinel form for positions before the start or after the end of a line.
BOUNDARY_FORM = " edge"

TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_HEX_PATTERN = re.compile("[0-9a-fA-F]+")
_IBAN_PATTERN = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
# API key prefixes used by well-known services.
_API_KEY_PATTERN = re.compile(
    r"(?:AKIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-|eyJ)[\w.-]{16,}"
)
_API_KEY_PREFIXES = "gho ghp ghr ghs ghu sk xoxa xoxb xoxp".split()
# Every span in a recognised format contains at least one token matching this pattern.
FORMAT_HINT_PATTERN = re.compile(
    f"[0-9@:]|^(?:AKIA|AIza|eyJ|(?:{'|'.join(_API_KEY_PREFIXES)})$)"
)
# Lowercase words that some feature distinguishes from other words of the same length.
KEYWORDS = frozenset([*_CLASS_BY_WORD, *_API_KEY_PREFIXES])


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


class Line:
    """A line tokenised into words and single punctuation or symbol characters.

    A token's form is its shape, prefixed with a space unless it directly follows another token.
    """

    def __init__(self, text: str):
        self._text = text
        self.spans = [match.span() for match in TOKEN_PATTERN.finditer(text)]
        self._words = [text[start:end] for start, end in self.spans]
        self._shapes = list(map(shape_of, self._words))
        ends = [0, *(end for _, end in self.spans)]
        gaps = [
            " " * (start > end or not start)
            for (start, _), end in zip(self.spans, ends)
        ]
        # Negative indices wrap around to the trailing sentinels, so they pad both ends.
        self._forms = [
            *map(str.__add__, gaps, self._shapes),
            BOUNDARY_FORM,
            BOUNDARY_FORM,
        ]

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield all (start, end) spans of up to `MAX_ENTITY_TOKENS` with no outer punctuation."""
        for end, last_word in enumerate(self._words, 1):
            if last_word.isalnum():
                starts = range(max(end - MAX_ENTITY_TOKENS, 0), end)
                yield from (
                    (start, end)
                    for start in starts
                    if can_start_span(self._words[start])
                )

    def segments(
        self, candidates: Iterable[tuple[int, int]] | None = None
    ) -> Iterator[Segment]:
        """Yield the lattice of non-entity segments and the given candidates (all by default).

        Tokens outside the given candidates score the same on every path, so each run is merged.
        """
        starts_by_end: dict[int, list[int]] = {}
        for start, end in self.candidates() if candidates is None else candidates:
            starts_by_end.setdefault(end, []).append(start)
        boundaries = range(len(self.spans) + 1)
        if candidates is not None:
            covered = (
                range(min(starts), end + 1) for end, starts in starts_by_end.items()
            )
            boundaries = sorted({0, len(self.spans)}.union(*covered))
        for prev_end, end in pairwise(boundaries):
            yield Segment(prev_end, end, (), NON_ENTITY_MASK)
            for start in starts_by_end.get(end, ()):
                yield Segment(start, end, self._features(start, end), _ENTITY_MASK)

    def _features(self, start: int, end: int) -> list[str]:
        text = self._text[self.spans[start][0] : self.spans[end - 1][1]]
        forms = self._forms
        shapes = self._shapes[start:end]
        shape = "".join(forms[start:end]).lstrip()
        outline = "".join(
            char for char, _ in groupby(token_shape[0] for token_shape in shapes)
        )
        left_context = reversed(self._shapes[max(start - CUE_WINDOW, 0) : start])
        cue = next(filter(None, map(cue_of, left_context)), "")
        n_digits = min(sum(map(str.isdigit, text)), MAX_DIGITS)
        return [
            *span_start_features(forms[start - 2], forms[start - 1], forms[start]),
            *span_end_features(*forms[end - 1 : end + 2]),
            *full_span_features(
                shape, outline, end - start, shapes[0], shapes[-1], cue, n_digits
            ),
            *(bigram_feature(*bigram) for bigram in pairwise(forms[start:end])),
            f"formats={','.join(_valid_formats(text))}",
        ]


def span_start_features(prev2_form: str, prev_form: str, first_form: str) -> list[str]:
    """Return start features from the forms of a span's first token and the two before it."""
    gap = " " * first_form.startswith(" ")
    left_context = prev_form.lstrip() + gap
    return [
        f"first={left_context},{first_form.lstrip()}",
        f"before={left_context}",
        f"before2={prev2_form[:2]},{prev_form}{gap}",
        f"lead={cue_of(prev2_form.lstrip())},{prev_form.lower()}",
    ]


def span_end_features(last_form: str, next_form: str, next2_form: str) -> list[str]:
    """Return end features from the forms of a span's last token and the two after it."""
    return [
        f"last={last_form.lstrip()},{next_form}",
        f"after={next_form}",
        f"after2={next_form},{next2_form[:2]}",
    ]


def full_span_features(
    shape: str,
    outline: str,
    n_tokens: int,
    first_shape: str,
    last_shape: str,
    cue: str,
    n_digits: int,
) -> list[str]:
    """Return the features that depend on both boundaries of a span."""
    return [
        f"shape={shape}",
        f"outline={outline}",
        f"tokens={n_tokens}",
        f"ends={first_shape},{last_shape}",
        f"cue={cue},{outline}",
        f"digits={cue},{n_digits}",
    ]


def bigram_feature(left_form: str, right_form: str) -> str:
    """Return the feature for two consecutive token forms within a span."""
    return f"pair={left_form.lstrip()}{right_form}"


def can_start_span(word: str) -> bool:
    """Return whether a token is alphanumeric or a symbol that can start a phone number."""
    return word.isalnum() or word in ("+", "(")


def is_plain_word(word: str) -> bool:
    """Return whether a token is a generic lowercase word with no distinguishing features."""
    is_word = word.islower() and word.isalpha() and 1 < len(word) < LONG_WORD_LENGTH
    return is_word and word not in KEYWORDS


def cue_of(shape: str) -> str:
    """Return the cue class of a token shape, or an empty string if it is not a cue or title."""
    return shape.lower() if shape[:4].lower() in ("cue:", "titl") else ""


def shape_of(word: str) -> str:
    """Return a token's word class in matching case, or a shape based on its characters."""
    if word.isdigit():
        return f"9x{min(len(word), 12)}"
    if word.isalpha():
        default = (
            "letter"
            if len(word) == 1
            else "word" if len(word) < LONG_WORD_LENGTH else "word-long"
        )
        name = _CLASS_BY_WORD.get(word.lower(), default)
        return (
            name
            if word.islower()
            else name.upper() if word.isupper() else name.capitalize()
        )
    if word.isalnum():
        length_bucket = (
            "short" if len(word) < 6 else "medium" if len(word) < 16 else "long"
        )
        return f"{'hex' if _HEX_PATTERN.fullmatch(word) else 'mixed'}-{length_bucket}"
    return word


def _valid_formats(text: str) -> Iterator[str]:
    """Yield the name of each format that the entire span matches."""
    yield from match_pattern_kinds(text)
    compact = text.replace(" ", "")
    if _IBAN_PATTERN.fullmatch(compact) and iban_remainder(compact) == 1:
        yield "account"
    if _API_KEY_PATTERN.fullmatch(text):
        yield "key"
    if text.count(":") > 1 and _is_ipv6(text):
        yield "ipv6"


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True
