"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, including extra ones. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.llm.byte_pairs import BytePairCodec
from patentloom.llm.decontamination import remove_contaminated
from patentloom.llm.language_id import LanguageProfiles, filter_known_languages
from patentloom.llm.near_duplicates import remove_near_duplicates
from patentloom.llm.personal_data import redact_personal_data
from patentloom.llm.queries import RANK_FILE, read_table, get_tokenizer_path
from patentloom.sources.scratch import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in a recognised language and set `lang` to the detected language.

    Candidate languages come from the documents' existing labels. Texts that are null, have no
    letters, use another script or are too short to classify are dropped. Null labels and sources
    are allowed.
    """
    return filter_known_languages(docs, LanguageProfiles.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest `doc_id`.

    Rows with the same ID are reduced to one, and rows with a null ID are dropped. Texts with no
    words are never treated as near-duplicates.
    """
    return remove_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders like `[EMAIL]` and recompute `n_chars`. No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids`, a token count and a round-trip check flag.

    Null and empty texts both produce no tokens.
    """
    encoded = BytePairCodec(spark, get_tokenizer_path(RANK_FILE)).encode(
        docs, verify=True
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Intermediate results are materialized as Parquet in the shared scratch directory, so losing an
    executor never causes an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return last_stage(spark, docs, sf_dir)
