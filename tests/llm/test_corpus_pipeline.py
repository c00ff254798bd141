"""Test the corpus pipeline end to end, with one case per stage. The email address is synthetic."""

import corpus_pipeline
from patentloom.llm.byte_pairs import BytePairCodec
from patentloom.llm.queries import RANK_FILE, get_tokenizer_path
from tests.llm.texts import DOCUMENT_SCHEMA, LONG_TEXT, generate_text


def test_pipeline_applies_every_stage(spark, table, odd_documents, tmp_path):
    original = generate_text(200, seed=2)
    benchmark_text = generate_text(20, seed=3)
    input_texts = {
        11: original,
        12: f"{original} and more",
        13: f"{generate_text(50, seed=4)} {benchmark_text}",
        14: f"{generate_text(9, seed=5)} ann@example.com",
        15: "12345 !!!",
    }
    rows = [
        (doc_id, text, "en", "feed", len(text)) for doc_id, text in input_texts.items()
    ]
    documents = odd_documents.unionByName(
        table(DOCUMENT_SCHEMA, rows), allowMissingColumns=True
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    table("item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    result = corpus_pipeline.run(spark, str(tmp_path))
    decoded = (
        BytePairCodec(spark, get_tokenizer_path(RANK_FILE)).decode(result).collect()
    )
    texts = {row.doc_id: row.decoded.decode() for row in decoded}
    assert sorted(row.doc_id for row in decoded) == [-7, 4, 5, 6, 11, 14, 2**62]
    assert (texts[11], texts[14], texts[2**62]) == (
        original,
        f"{generate_text(9, 5)} [EMAIL]",
        LONG_TEXT,
    )
    assert all(
        row.n_chars == len(texts[row.doc_id]) and row.lang == "en" for row in decoded
    )
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in decoded)
    assert (tmp_path / "documents.parquet").exists()


def test_every_stage_handles_empty_input(spark, no_documents, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, no_documents, data_dir)
        assert result.collect() == []
        assert (
            result.dtypes == no_documents.dtypes
            or name == corpus_pipeline.STAGES[-1][0]
        )
