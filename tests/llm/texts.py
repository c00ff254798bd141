"""Synthetic text data for the tests, including deliberately malformed inputs."""

import random

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "_on_key",
        "doc",
        "row",
        "found",
        "known",
        "redacted",
        "label",
        "_0",
        "a.b",
    ),
    *("score", "Spans", "language", "token_ids", "item_id", "kept", "n_tokens"),
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate random text from a vocabulary large enough that two texts rarely share a word."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("aeinorstdhl", k=6)) for _ in range(num_words))


LONG_TEXT = generate_text(120_000, seed=-1)

# (doc_id, text) rows: nulls, blanks, a duplicate row, a duplicate id with different texts,
# mixed Unicode scripts and a long text.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "The same row, twice over in the table."),
    (5, "The same row, twice over in the table."),
    (6, "One id with this text"),
    (6, "and the same id with another"),
    (None, "A text that has no id at all"),
    (
        -7,
        "Éa ÉA İ ß x 　 日本語のテキスト 😀👍🏽 \x00 nul\x1f <|endoftext|> it's  12,5  \n\n end ",
    ),
    (2**62, LONG_TEXT),
]


def generate_tokenizer_edge_cases(count: int) -> list[str]:
    """Generate short random strings from characters and fragments that affect token boundaries."""
    rng = random.Random(count)
    fragments = [
        *"ab sZ  '\n\r\t.,-19é\xa0\x85 　\x1c😀",
        "'ll",
        "<|endoftext|>",
        " the",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 24))) for _ in range(count)]
