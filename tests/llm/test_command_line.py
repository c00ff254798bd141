"""Test the command-line interface of the text operators."""

import pytest

from patentloom.llm.__main__ import main


def test_runs_query_with_options_and_writes_output(
    spark, data_dir, generated, tmp_path
):
    main(
        [
            "nearest_embeddings",
            data_dir,
            f"{tmp_path}/out",
            "--k",
            "3",
            "--query-step",
            "100",
        ]
    )
    query_vectors = [row for row in generated("embeddings") if row["vec_id"] % 100 == 0]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3 * len(query_vectors)


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out
