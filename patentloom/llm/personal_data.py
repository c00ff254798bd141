"""Detect and redact personal data (PII) using validated regex matches and a semi-Markov CRF.

The CRF scores whole candidate spans of up to 16 tokens, and dynamic programming jointly decodes
their boundaries and entity kinds. It covers what regexes cannot: names, street addresses, dates of
birth, identity and account numbers, secrets, local phone numbers and obfuscated e-mail addresses.
The spans of every line are scored, and an entity never crosses a line break.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.fields import named
from patentloom.llm.batches import (
    BatchFunction,
    derive_columns,
    lazy_per_task,
    columns_except,
    sanitize_text,
)
from patentloom.llm.crf import Example, ConditionalRandomField
from patentloom.llm.fitting import bounded_sample
from patentloom.llm.private_examples import generate_labelled_lines
from patentloom.llm.private_patterns import Span, find_pattern_spans
from patentloom.llm.private_scores import SpanScorer
from patentloom.llm.private_segments import ENTITY_KINDS, NON_ENTITY_MASK, Line
from patentloom.operators.frames import make_temp_column_name

_SPANS_COLUMN = (
    "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)
_L2_PENALTY = 0.1


def find_personal_data(
    documents: DataFrame,
    model: ConditionalRandomField | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with `spans` of (kind, start, end, by_pattern), ordered by start.

    All regex spans are kept, even if they overlap, and the model's spans are added. Null or empty
    texts have no spans, and texts are never truncated. Rows map one to one without a shuffle, so
    duplicates are preserved. Other columns pass through; an existing `spans` column is overwritten.
    """
    crf = model or standard_recogniser()
    passthrough_columns = columns_except(documents, text_column)
    return derive_columns(
        documents,
        [sanitize_text(text_column)],
        _SPANS_COLUMN,
        _make_span_finder(crf),
        passthrough_columns,
    )


def redact_personal_data(
    documents: DataFrame,
    model: ConditionalRandomField | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`, preserving rows and columns.

    Overlapping spans share one placeholder. Texts without spans, including nulls, are unchanged.
    """
    find_spans = _make_span_finder(model or standard_recogniser())
    redacted_column = make_temp_column_name(documents, "redacted")

    def redact_batch(texts: pa.Array) -> list[list]:
        return [list(map(_redact_spans, texts.to_pylist(), *find_spans(texts)))]

    text = F.make_valid_utf8(named(text_column))
    passthrough_columns = columns_except(documents, text_column)
    redacted = derive_columns(
        documents,
        [text],
        f"{redacted_column} string",
        redact_batch,
        passthrough_columns,
    )
    return redacted.withColumnRenamed(redacted_column, text_column).select(
        *map(named, documents.columns)
    )


def find_pii_spans(
    texts: pa.Array, model: ConditionalRandomField, scorer: SpanScorer | None = None
) -> list[list[Span]]:
    """Return each text's regex spans, plus the model's spans that they do not fully cover."""
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    lines = list(_lines(texts.to_pylist()))
    candidates = (scorer or SpanScorer(model)).contenders(
        [line for _, _, line in lines]
    )
    for line_index, (text_index, offset, line) in enumerate(lines):
        spans, is_covered = find_pattern_spans(line), np.zeros(len(line), bool)
        for span in spans:
            is_covered[span.start : span.end] = True
        model_spans = (
            predict_spans(line, model, candidates[line_index])
            if line_index in candidates
            else ()
        )
        spans += [
            span for span in model_spans if not is_covered[span.start : span.end].all()
        ]
        spans.sort(
            key=lambda span: (span.start, ENTITY_KINDS.index(span.kind), span.end)
        )
        spans_by_text[text_index] += [
            s._replace(start=offset + s.start, end=offset + s.end) for s in spans
        ]
    return spans_by_text


def predict_spans(
    text: str,
    model: ConditionalRandomField,
    candidates: Iterable[tuple[int, int]] | None = None,
) -> Iterator[Span]:
    """Yield the entities on a line's highest-scoring path, restricted to `candidates` if given."""
    line = Line(text)
    for start, end, label in model.best_path(line.segments(candidates)):
        if label:
            yield Span(
                ENTITY_KINDS[label - 1], line.spans[start][0], line.spans[end - 1][1]
            )


def fit_recogniser(
    labelled: DataFrame,
    text_column: str = "text",
    spans_column: str = "spans",
    max_rows: int = 5000,
) -> ConditionalRandomField:
    """Train a CRF on up to `max_rows` texts, with spans in the format of `find_personal_data`.

    Spans that match no candidate segment, or overlap an earlier span, are treated as non-entities.
    """
    training_data = labelled.select(
        sanitize_text(text_column), named(spans_column)
    ).toDF("text", "spans")
    return _fit(bounded_sample(training_data, max_rows).collect())


@cache
def standard_recogniser() -> ConditionalRandomField:
    """Return the default model for common formats, trained on `private_examples` once per process."""
    return _fit(list(generate_labelled_lines()))


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if spans else text


def _make_span_finder(model: ConditionalRandomField) -> BatchFunction:
    """Wrap `find_pii_spans`, sharing one scorer across a task's batches to reuse its score cache."""

    def make_batch_function() -> BatchFunction:
        scorer = SpanScorer(model)
        return lambda texts: [find_pii_spans(texts, model, scorer)]

    return lazy_per_task(make_batch_function)


def _lines(texts: Iterable[str | None]) -> Iterator[tuple[int, int, str]]:
    """Yield (text index, offset, line) for each non-empty line."""
    for text_index, text in enumerate(texts):
        offset = 0
        for line in (text or "").split("\n"):
            if line:
                yield text_index, offset, line
            offset += len(line) + 1


def _fit(
    labelled: Sequence[tuple[str, Sequence[Span] | None]],
) -> ConditionalRandomField:
    examples = []
    for text_index, offset, line in _lines(text for text, _ in labelled):
        kind_by_span = {
            (s.start - offset, s.end - offset): s.kind
            for s in labelled[text_index][1] or ()
        }
        examples.append(_build_example(Line(line), kind_by_span))
    return ConditionalRandomField.fit(examples, len(ENTITY_KINDS) + 1, _L2_PENALTY)


def _build_example(line: Line, kind_by_span: dict[tuple[int, int], str]) -> Example:
    segments = [
        s._replace(features=tuple(map(sys.intern, s.features))) for s in line.segments()
    ]
    labels, covered_tokens = {}, set()
    for index, (start, end, _, mask) in enumerate(segments):
        kind = kind_by_span.get((line.spans[start][0], line.spans[end - 1][1]))
        if (
            kind
            and mask != NON_ENTITY_MASK
            and covered_tokens.isdisjoint(range(start, end))
        ):
            labels[index] = ENTITY_KINDS.index(kind) + 1
            covered_tokens.update(range(start, end))
    for index, segment in enumerate(segments):
        if segment.mask == NON_ENTITY_MASK and segment.start not in covered_tokens:
            labels[index] = 0
    return [(segment, labels.get(index)) for index, segment in enumerate(segments)]
