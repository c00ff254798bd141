"""Document language identification by Bayesian fusion of four signals.

    P(L | evidence) ∝ P(L | host) · P(text | L) · P(declared tag | L) · P(address suffix | L)

The text model is trained on labelled documents. The other terms are estimated from the input by
aggregating its text-only predictions: the reliability of declared tags and country-code TLDs, and
the language distribution of each host, each domain and the whole corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.fields import named
from patentloom.llm.batches import (
    Batches,
    chunks,
    derive_columns,
    map_batches,
    sizes_to_offsets,
    sanitize_text,
)
from patentloom.llm.words import IDEOGRAPH, LETTER, Characters, folded, kind_of
from patentloom.operators.frames import make_temp_column_name
from patentloom.operators.joins import adaptive_broadcast_join, skew_join
from patentloom.sources.scratch import materialize

UNKNOWN = "und"

# The text model takes one megabyte per language, so this limits its broadcast size.
MAX_LANGUAGES = 250

# Country-code TLDs associated with each language.
_COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 3
_TEXT_CHUNK_SIZE = 2**18
# Number of documents at which a level of the host hierarchy has the same weight as its parent.
_PRIOR_STRENGTH = 5.0
# Pseudocounts for hint reliability: the prior assumes a hint was correct in 8 of 10 cases.
_HINTS_RIGHT, _HINTS_SEEN = 8, 10
_HINTS = ("declared", "suffix")


@dataclass(frozen=True)
class LanguageProfiles:
    """Naive Bayes model over hashed character n-grams of length one to three.

    The last language is `UNKNOWN`, which has a uniform n-gram distribution. It scores highest on
    scripts that are absent from the training data.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageProfiles:
        """Fit on all rows with a language tag. If there are none, the model has only `UNKNOWN`."""
        labelled_df = documents.select(
            sanitize_text(text_column), _primary_tag(named(language_column))
        )
        labelled_df = labelled_df.toDF("text", "language").where(
            F.col("language") != UNKNOWN
        )
        tags = (
            labelled_df.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(tags) > MAX_LANGUAGES:
            raise ValueError(
                f"{language_column} names more than {MAX_LANGUAGES} languages."
            )
        languages = sorted(tag.language for tag in tags)
        count_ngrams = partial(_count_ngrams, languages=languages)
        partial_counts_df = map_batches(
            labelled_df, count_ngrams, "row int, bucket int, count bigint"
        )
        totals = partial_counts_df.groupBy("row", "bucket").sum("count").toArrow()
        language_indices, buckets, sums = (
            column.to_numpy() for column in totals.columns
        )
        counts = np.zeros((len(languages), 2**_BUCKET_BITS), np.float32)
        counts[language_indices, buckets] = sums

        uniform = np.full(2**_BUCKET_BITS, 2.0**-_BUCKET_BITS, np.float32)
        freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (
            0.98 * freqs
            + 0.01 * freqs.sum(axis=0) / max(len(languages), 1)
            + 0.01 * uniform
        )
        return cls((*languages, UNKNOWN), np.log(np.vstack([smoothed, uniform])))


def identify_languages(
    df: DataFrame,
    profiles: LanguageProfiles,
    keep: Sequence[str],
    text_column: str = "text",
    address_column: str | None = None,
    declared_column: str | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Return the `keep` columns of each row, plus `language`, `confidence` and `accepted`.

    A row is accepted if its text has letters and a known language reaches `min_confidence`. Null or
    letterless text is classified from the remaining signals, but is not accepted. A null address or
    declared tag is ignored. Ties are broken alphabetically. Texts are not truncated, duplicate rows
    are each counted, and empty input gives empty output. A `keep` column with the same name as an
    output column is overwritten.

    Args:
        address_column: Column holding a URL, a host name or any other source identifier.
        declared_column: Column holding a language tag, e.g. from `extract_declared_language`.
    """
    languages = profiles.languages
    null_string = F.lit(None).cast("string")
    keep = [
        name
        for name in keep
        if name.lower() not in ("language", "confidence", "accepted")
    ]
    host = _extract_host(named(address_column) if address_column else null_string)
    features_df = df.select(
        F.struct(
            F.lit(0).alias(make_temp_column_name(df, "filler")), *map(named, keep)
        ).alias("row"),
        host.alias("host"),
        _primary_tag(named(declared_column) if declared_column else null_string).alias(
            "declared"
        ),
        _suffix_language(host).alias("suffix"),
        sanitize_text(text_column).alias("text"),
    )
    evidence_df = materialize(_with_text_likelihoods(features_df, profiles))

    sums = [F.sum(F.col("belief")[index]) for index in range(len(languages))]
    soft_counts = F.array(*[F.coalesce(total, F.lit(0.0)) for total in sums])
    with_letters_df = evidence_df.where("has_letters")
    reliability_aggs = [_hint_reliability(hint, languages) for hint in _HINTS]
    corpus_counts, *reliabilities = with_letters_df.agg(
        soft_counts, *reliability_aggs
    ).first()
    hosts_df = (
        with_letters_df.where(F.isnotnull("host"))
        .groupBy("host")
        .agg(soft_counts.alias("belief"))
    )
    hosts_df = hosts_df.withColumn("domain", F.substring_index("host", ".", -2))
    domains_df = hosts_df.groupBy("domain").agg(soft_counts.alias("in_domain"))
    site_counts_df = skew_join(
        hosts_df.withColumnRenamed("belief", "in_host"), domains_df, "domain"
    )

    hint_likelihoods = [
        _hint_likelihood(*pair, languages) for pair in zip(_HINTS, reliabilities)
    ]
    odds = _host_prior(corpus_counts)
    for likelihood in (F.col("belief"), *hint_likelihoods):
        odds = F.zip_with(odds, likelihood, lambda left, right: left * right)
    scored_df = skew_join(evidence_df, site_counts_df, "host", "left").withColumn(
        "odds", odds
    )

    max_odds = F.array_max("odds")
    language = F.element_at(
        F.lit(list(languages)), F.array_position("odds", max_odds).cast("int")
    )
    confidence = max_odds / _total(F.col("odds"))
    is_accepted = (
        F.col("has_letters") & (language != UNKNOWN) & (confidence >= min_confidence)
    )
    return scored_df.select(
        *[F.col("row")[name].alias(name) for name in keep],
        language.alias("language"),
        confidence.alias("confidence"),
        is_accepted.alias("accepted"),
    )


def filter_known_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    address_column: str = "source",
    language_column: str = "lang",
) -> DataFrame:
    """Keep rows accepted by `identify_languages` and write the prediction to `language_column`."""
    join_key = make_temp_column_name(documents, "key")
    detected_column = make_temp_column_name(documents, "found")
    keyed_df = documents.withColumn(
        join_key, F.xxhash64(sanitize_text(text_column), named(address_column))
    )
    keep = [join_key, language_column]
    predictions_df = identify_languages(
        keyed_df, profiles, keep, text_column, address_column
    )
    detected_language = F.when(F.col("accepted"), F.col("language")).otherwise(UNKNOWN)
    # Most rows are unchanged, so only rejected or relabelled rows are joined back to the texts.
    original_language = (
        named(language_column) if language_column.lower() != "language" else F.lit(None)
    )
    updates_df = predictions_df.where(
        ~F.col("accepted") | ~detected_language.eqNullSafe(original_language)
    )
    joined_df = adaptive_broadcast_join(
        keyed_df,
        updates_df.groupBy(join_key).agg(
            F.min(detected_language).alias(detected_column)
        ),
        join_key,
        "left",
    )
    return (
        joined_df.where(~F.col(detected_column).eqNullSafe(UNKNOWN))
        .withColumn(
            language_column, F.coalesce(detected_column, named(language_column))
        )
        .drop(join_key, detected_column)
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the language tag from `<html lang>` or a content-language `<meta>`, else null."""
    patterns = (
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z-]+)""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z-]+)""",
    )
    return F.coalesce(
        *[
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in patterns
        ]
    )


def _primary_tag(tag: Column) -> Column:
    """Extract the primary subtag, e.g. "en" from "en-GB". Return null for an invalid tag."""
    return F.nullif(
        F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit("")
    )


def _extract_host(address: Column) -> Column:
    host = F.regexp_extract(
        F.lower(address), r"^(?:[a-z]+://)?(?:[^/@]*@)?([^/:?#]*)", 1
    )
    return F.nullif(host, F.lit(""))


def _suffix_language(host: Column) -> Column:
    map_entries = [
        F.lit(entry)
        for language, suffixes in _COUNTRY_SUFFIXES.items()
        for suffix in suffixes.split()
        for entry in (suffix, language)
    ]
    return F.try_element_at(
        F.create_map(*map_entries), F.regexp_extract(host, r"\.([a-z]+)$", 1)
    )


def _hash_ngrams(texts: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one array of hash buckets per n-gram length, and the offsets of the texts.

    An n-gram starts at each letter or separator. Every text starts with a separator, and
    consecutive separators are collapsed into one.
    """
    characters = Characters.of(texts)
    letters = characters.map(
        lambda char: folded(char) * (kind_of(char) in (LETTER, IDEOGRAPH))
    )
    keep_mask = np.append((letters[:-1] != 0) | (letters[1:] != 0), False)
    keep_mask[characters.offsets[:-1]] = True
    offsets, letters = (
        sizes_to_offsets(keep_mask)[characters.offsets],
        letters[keep_mask],
    )

    def iter_buckets() -> Iterator[np.ndarray]:
        hashes = np.zeros_like(letters)
        next_letters = letters
        for _ in range(_MAX_NGRAM_LENGTH):
            hashes = ((hashes ^ hashes >> 15) + next_letters + 1) * np.uint32(
                0x9E3779B1
            )
            yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
            next_letters = np.roll(next_letters, -1)
            next_letters[offsets[1:] - 1] = 0

    return iter_buckets(), offsets


def _count_ngrams(batches: Batches, languages: list[str]) -> Batches:
    """Count a task's n-grams by language and bucket. The output size is bounded for any input."""
    counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for texts, tags in (
        chunk.columns for chunk in chunks(batches, 4 * _TEXT_CHUNK_SIZE)
    ):
        for tag in tags.unique().to_pylist():
            for buckets in _hash_ngrams(texts.filter(pc.equal(tags, tag)))[0]:
                counts[tag] += np.bincount(buckets, minlength=2**_BUCKET_BITS)
    for tag, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        language_indices = np.full_like(nonzero_buckets, languages.index(tag))
        yield pa.record_batch(
            {
                "row": language_indices,
                "bucket": nonzero_buckets,
                "count": bucket_counts[nonzero_buckets],
            }
        )


def _with_text_likelihoods(df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Replace `text` with `has_letters` and `belief`, the likelihoods normalized to sum to 1."""
    log_probs_broadcast = df.sparkSession.sparkContext.broadcast(
        profiles.log_probabilities
    )

    def compute_likelihoods(texts: pa.Array) -> list:
        ngram_buckets, offsets = _hash_ngrams(texts)
        scores = np.zeros((len(log_probs_broadcast.value), len(texts)))
        for buckets in ngram_buckets:
            for language_scores, log_probs in zip(scores, log_probs_broadcast.value):
                language_scores += np.add.reduceat(
                    log_probs.take(buckets), offsets[:-1]
                )
        has_letters = np.diff(offsets) > 1
        # Rescale the scores because each letter is counted once per n-gram length.
        likelihoods = np.exp(
            (scores - scores.max(axis=0)) * has_letters / _MAX_NGRAM_LENGTH
        )
        return [has_letters, list((likelihoods / likelihoods.sum(axis=0)).T)]

    output_schema = "has_letters boolean, belief array<double>"
    return derive_columns(
        df,
        ["text"],
        output_schema,
        compute_likelihoods,
        df.columns[:-1],
        _TEXT_CHUNK_SIZE,
    )


def _hint_language_index(hint_column: str, languages: Sequence[str]) -> Column:
    """Return the 0-based index of the hinted language, or of `UNKNOWN` if it has no profile."""
    index = F.array_position(F.lit(list(languages)), F.col(hint_column)).cast("int") - 1
    return F.pmod(index, len(languages))


def _hint_reliability(hint_column: str, languages: Sequence[str]) -> Column:
    """Return the smoothed agreement rate between a hint and the text model."""
    agreement = F.sum(F.get("belief", _hint_language_index(hint_column, languages)))
    return (F.coalesce(agreement, F.lit(0)) + _HINTS_RIGHT) / (
        F.count(hint_column) + _HINTS_SEEN
    )


def _hint_likelihood(
    hint_column: str, reliability: float, languages: Sequence[str]
) -> Column:
    """Return P(hint | language) for each language. A null hint gives the same value for all."""
    error_prob = (1 - reliability) / max(len(languages) - 1, 1)
    hint_index = _hint_language_index(hint_column, languages)
    indices = range(len(languages))
    return F.array(
        *[F.when(hint_index == i, reliability).otherwise(error_prob) for i in indices]
    )


def _host_prior(corpus_counts: list[float]) -> Column:
    """Update the corpus prior with the domain's other hosts, then with the host's other rows."""
    zeros = F.lit([0.0] * len(corpus_counts))
    row_counts = F.when(
        F.col("has_letters") & F.isnotnull("host"), F.col("belief")
    ).otherwise(zeros)
    host_counts = F.coalesce("in_host", zeros)
    domain_counts = F.coalesce("in_domain", zeros)
    prior = F.lit(
        [
            (count + 1) / (sum(corpus_counts) + len(corpus_counts))
            for count in corpus_counts
        ]
    )
    for parent_counts, child_counts in (
        (domain_counts, host_counts),
        (host_counts, row_counts),
    ):
        sibling_counts = F.zip_with(
            parent_counts,
            child_counts,
            lambda parent, child: F.greatest(parent - child, F.lit(0.0)),
        )
        smoothed_counts = F.zip_with(
            sibling_counts, prior, lambda count, prob: count + _PRIOR_STRENGTH * prob
        )
        normalizer = F.array_repeat(
            _total(sibling_counts) + _PRIOR_STRENGTH, len(corpus_counts)
        )
        prior = F.zip_with(
            smoothed_counts, normalizer, lambda count, total: count / total
        )
    return prior


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
