"""Test byte-level BPE against tiktoken on unsliced texts, and check lossless round trips."""

import base64
import hashlib
from pathlib import Path

import pytest
import tiktoken

from patentloom.llm import queries
from patentloom.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from patentloom.llm.queries import RANK_FILE, get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_tokenizer_edge_cases


@pytest.fixture(scope="module")
def library_ids():
    entries = map(
        bytes.split, Path(get_tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, get_tokenizer_path(RANK_FILE))


def test_generated_documents_round_trip(spark, data_dir, generated, library_ids):
    def compute_count_and_digests(text: str) -> tuple:
        ids = library_ids(text)
        hashes = (
            hashlib.sha256(part.encode()) for part in (" ".join(map(str, ids)), text)
        )
        return len(ids), *(digest.hexdigest() for digest in hashes)

    expected = [
        (row["doc_id"], *compute_count_and_digests(row["text"]))
        for row in generated("documents")
    ]
    assert_same_rows(queries.byte_pair_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize("slice_chars", [1, 6])
def test_slicing_preserves_token_ids(spark, table, library_ids, slice_chars):
    texts = list(enumerate(generate_tokenizer_edge_cases(3000)))
    slicing_codec = BytePairCodec(spark, get_tokenizer_path(RANK_FILE), slice_chars)
    encoded = slicing_codec.encode(table("id int, text string", texts))
    assert_same_rows(encoded, [(text_id, library_ids(text)) for text_id, text in texts])


def test_edge_case_documents_round_trip(codec, odd_documents, library_ids):
    result = codec.decode(codec.encode(odd_documents))
    expected = [
        (doc_id, "a.b", library_ids(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(result.select("doc_id", "`a.b`", "token_ids", "decoded"), expected)


def test_long_single_character_runs_round_trip(codec, table):
    texts = [" " * 1_200_000 + "x", "a" * 1_200_000]
    decoded = codec.decode(codec.encode(table("text string", zip(texts)))).select(
        "decoded"
    )
    assert {row.decoded.decode() for row in decoded.collect()} == set(texts)


def test_decode_returns_raw_bytes_or_null(codec, table, library_ids):
    id_lists = [library_ids("😀")[:1], [], None, [1, None], [99_999], [-1]]
    decoded = codec.decode(table("token_ids array<int>", zip(id_lists)))
    assert_same_rows(
        decoded, zip(id_lists, ["😀".encode()[:3], b"", None, None, None, None])
    )


def test_empty_input_returns_no_rows(codec, no_documents):
    assert codec.decode(codec.encode(no_documents)).collect() == []
