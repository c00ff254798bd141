"""Main text extraction from web pages, using a linear-chain CRF over their leaf blocks."""

from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from patentloom.llm.batches import derive_columns, columns_except, sanitize_text
from patentloom.llm.block_features import extract_block_features
from patentloom.llm.crf import Example, ConditionalRandomField, Segment
from patentloom.llm.dom import Page
from patentloom.llm.fitting import bounded_sample
from patentloom.llm.page_examples import generate_labelled_pages

_CLUTTER, _MAIN = range(2)
_L2_PENALTY = 3.0


def extract_main_text(
    pages: DataFrame,
    model: ConditionalRandomField | None = None,
    html_column: str = "html",
) -> DataFrame:
    """Replace the HTML column with `text`, which holds the page's article blocks, one per line.

    The text is empty if the page is null, empty or has no article. Malformed HTML is parsed on a
    best-effort basis, with no limit on length or nesting depth. Rows map one to one without a
    shuffle, so duplicates are kept. Other columns pass through; an existing `text` is overwritten.
    """
    crf = model or standard_extractor()

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, crf) for html in html_batch.to_pylist()]]

    keep = columns_except(pages, html_column)
    return derive_columns(
        pages, [sanitize_text(html_column)], "text string", extract_batch, keep
    )


def extract_page_text(html: str, model: ConditionalRandomField) -> str:
    """Return the blocks of a page that Viterbi decoding labels as main text, one per line."""
    page = Page(html)
    path = model.best_path(_build_segments(page))
    return "\n".join(
        page.blocks[index].text for index, _, label in path if label == _MAIN
    )


def fit_extractor(
    labelled_df: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    max_pages: int = 2000,
) -> ConditionalRandomField:
    """Train on up to `max_pages` pages labelled with their main text, one block per line."""
    training_df = labelled_df.select(
        sanitize_text(html_column), sanitize_text(text_column)
    ).toDF("html", "text")
    return _fit(bounded_sample(training_df, max_pages).collect())


@cache
def standard_extractor() -> ConditionalRandomField:
    """Return the default model for common layouts, trained on `page_examples` once per process."""
    return _fit(generate_labelled_pages())


def _fit(pages: Iterable[tuple[str, str]]) -> ConditionalRandomField:
    return ConditionalRandomField.fit(
        (_build_example(*page) for page in pages), 2, _L2_PENALTY
    )


def _build_segments(page: Page) -> list[Segment]:
    indexed_features = enumerate(extract_block_features(page))
    return [
        Segment(index, index + 1, features, (0.0, 0.0))
        for index, features in indexed_features
    ]


def _build_example(html: str, main_text: str) -> Example:
    page = Page(html)
    main_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    labels = [_MAIN if block.text in main_lines else _CLUTTER for block in page.blocks]
    return list(zip(_build_segments(page), labels))
