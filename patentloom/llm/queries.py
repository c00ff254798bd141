"""Queries that run each operator on a full table with its production parameters.

The data directory contains Parquet tables: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings`
(vec_id, embedding). When an operator's output is as large as the corpus, the query returns
checksums instead, which can be compared across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.llm.byte_pairs import BytePairCodec
from patentloom.llm.decontamination import find_contamination
from patentloom.llm.language_id import (
    LanguageProfiles,
    extract_declared_language,
    identify_languages,
)
from patentloom.llm.language_model import BloomLanguageModel
from patentloom.llm.main_text import extract_main_text
from patentloom.llm.minhash import MinHash
from patentloom.llm.near_duplicates import find_near_duplicate_groups
from patentloom.llm.personal_data import find_personal_data
from patentloom.llm.private_patterns import PATTERN_KINDS
from patentloom.llm.token_store import TokenStore
from patentloom.llm.toxicity import ToxicityModel
from patentloom.llm.vector_search import find_nearest_neighbours
from patentloom.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder of {filename}."
        )
    return os.path.join(directory, filename)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 80% similarity of two-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, MinHash(shingle_words=2)).drop(
        "n_rows"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and return each document's offset, length and checksum."""
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark, "tokens"),
        get_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
        end_id=2,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a bigram model trained on 80% of the corpus."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(1), "text"
    )
    model = BloomLanguageModel.fit(documents.where(~F.col("held_out")))
    train_tokens = F.lit(model.smoothing.tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of labels for evaluation."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(0), "text"
    )
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out(0))
    scores = ToxicityModel.fit(documents, train_labels).score(documents)
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page. Each row has a `doc_id` or a `page_id`.

    Language profiles are trained on the documents' language tags. Documents are classified by text
    and source, and pages by main text, URL and the language declared in their HTML.
    """
    documents = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        "url",
        "html",
        extract_declared_language(F.col("html")).alias("declared"),
    )
    texts = documents.select(
        "doc_id", F.col("source").alias("url"), "text"
    ).unionByName(extract_main_text(pages), allowMissingColumns=True)
    return identify_languages(
        texts,
        LanguageProfiles.fit(documents),
        keep=["doc_id", "page_id"],
        address_column="url",
        declared_column="declared",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning digests of the ids and the decoded bytes."""
    codec = BytePairCodec(spark, get_tokenizer_path(RANK_FILE, tokenizer_dir))
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return codec.decode(codec.encode(texts)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top `k` neighbours by inner product for every `query_step`th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.where(F.col("vec_id") % query_step == 0), vectors, k
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with pattern match counts and digest."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        matches = F.filter(pattern_spans, lambda span: span["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(texts).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with numbers and names changed."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(texts, read_table(spark, data_dir, "benchmark"))


def _is_held_out(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold out of five. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold).alias("held_out")
    )
