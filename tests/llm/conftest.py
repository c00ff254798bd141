"""Shared fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA, EDGE_CASE_TEXTS


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Use three shuffle partitions, enough to spread these tiny tables across multiple tasks."""
    with settings({"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a two-partition DataFrame from a schema and rows."""

    def build_df(schema: str, rows):
        return spark.createDataFrame(list(rows), schema).coalesce(2)

    return build_df


@pytest.fixture(scope="session")
def odd_documents(table):
    """Return `EDGE_CASE_TEXTS` as documents, with some null metadata and conflicting column names."""
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)]
    )
    rows = [
        (doc_id, text, "en" if index % 3 else None, "feed" if index % 4 else None, None)
        for index, (doc_id, text) in enumerate(EDGE_CASE_TEXTS)
    ]
    return table(schema, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows])


@pytest.fixture(scope="session")
def no_documents(spark, table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents")
    table(DOCUMENT_SCHEMA, []).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def generated(data_dir):
    """Return a function that reads a generated table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
