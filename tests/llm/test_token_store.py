"""Exact round-trip tests for addressable codes, the tokenizer and the token store."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patentloom.llm import queries
from patentloom.llm.addressable_codes import (
    AddressableCodes,
    find_optimal_widths,
    encode,
)
from patentloom.llm.queries import VOCABULARY_FILE, get_tokenizer_path
from patentloom.llm.token_store import TokenStore
from patentloom.llm.tokenizer import TextEncoder
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_tokenizer_edge_cases

EOS_TOKEN_ID = 2


def encode_with_reference_tokenizer(
    texts, name: str = VOCABULARY_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_addressable_codes_round_trip(values):
    codes = AddressableCodes(encode(np.array(values)))
    assert (
        codes.values().tolist() == codes.take(np.arange(len(values))).tolist() == values
    )


def test_skewed_values_use_multiple_levels_and_support_random_access():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 70_000), 50_000)
    encoded = encode(values)
    positions = np.random.default_rng(1).permutation(len(values))
    assert len(find_optimal_widths(values)) > 2 and len(encoded) < 1.2 * len(values)
    assert (AddressableCodes(encoded).take(positions) == values[positions]).all()
    with pytest.raises(IndexError):
        AddressableCodes(encoded).take([len(values)])


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_reference_tokenizer(name):
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    texts = generate_tokenizer_edge_cases(4000)
    for batch in (texts[:2000], texts[1000:], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == encode_with_reference_tokenizer(batch, name)


def test_stores_generated_documents_in_id_order(spark, data_dir, generated):
    rows = sorted(generated("documents"), key=lambda row: row["doc_id"])
    expected, offset = [], 0
    for row, ids in zip(
        rows, encode_with_reference_tokenizer(row["text"] for row in rows)
    ):
        checksum = zlib.crc32(np.array([*ids, EOS_TOKEN_ID], "<u4").tobytes())
        expected.append((row["doc_id"], offset, len(ids) + 1, checksum))
        offset += len(ids) + 1
    assert_same_rows(queries.token_files(spark, data_dir), expected)


def test_stores_all_edge_case_rows_and_reads_tokens_by_position(
    odd_documents, table, tmp_path
):
    store_dir = str(tmp_path / "store")
    tokenizer_path = get_tokenizer_path(VOCABULARY_FILE)
    store = TokenStore.write(
        odd_documents, store_dir, tokenizer_path, EOS_TOKEN_ID, segment_tokens=80
    )
    rows = store.documents().orderBy("start").collect()
    expected = zip(
        EDGE_CASE_TEXTS,
        encode_with_reference_tokenizer(text for _, text in EDGE_CASE_TEXTS),
    )
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows],
        [(doc_id, [*ids, EOS_TOKEN_ID]) for (doc_id, _), ids in expected],
    )
    assert [row.doc_id for row in rows] == [None, -7, 1, 2, 3, 4, 5, 5, 6, 6, 2**62]

    token_ids = np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()
    valid_positions = [*range(120), 2**18 - 1, 2**18, len(token_ids) - 1]
    positions_df = table(
        "position bigint",
        [(n,) for n in [*valid_positions, 0, -1, len(token_ids), None]],
    )
    assert_same_rows(
        store.tokens_at(positions_df),
        [(position, token_ids[position]) for position in valid_positions],
    )


def test_empty_input_writes_empty_store(no_documents, tmp_path):
    store = TokenStore.write(
        no_documents, str(tmp_path), get_tokenizer_path(VOCABULARY_FILE), EOS_TOKEN_ID
    )
    assert store.documents().collect() == []
