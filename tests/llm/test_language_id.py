"""Tests for language identification: held-out accuracy and each signal in isolation."""

import pytest
from pyspark.sql import functions as F

from patentloom.llm import queries
from patentloom.llm.language_id import (
    LanguageProfiles,
    extract_declared_language,
    identify_languages,
    filter_known_languages,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES

# Two synthetic languages that differ in only one word, so "ok" is equally likely in both.
ENGLISH = "thy thy thy ok"
GERMAN = "zug zug zug ok"
EITHER = "ok"


@pytest.fixture(scope="module")
def profiles(table):
    rows = [
        (ENGLISH, "en-GB"),
        (GERMAN, "DE"),
        ("other", None),
        ("other", "?"),
        (None, "en"),
    ]
    return LanguageProfiles.fit(
        table("text string, lang string", [*rows, (None, "de")])
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    documents_df = queries.read_table(spark, data_dir, "documents")
    profiles = LanguageProfiles.fit(documents_df.where("doc_id % 2 = 0"))
    held_out_df = documents_df.where("doc_id % 2 = 1")
    rows = identify_languages(
        held_out_df, profiles, ["lang"], address_column="source"
    ).collect()
    assert sum(row.accepted and row.language == row.lang for row in rows) > 0.99 * len(
        rows
    )


def test_language_query_identifies_documents_and_pages(spark, data_dir, generated):
    expected = {(row["doc_id"], None): row["lang"] for row in generated("documents")}
    expected |= {
        (None, row["page_id"]): row["url"].split("/")[3] for row in generated("pages")
    }
    rows = queries.text_languages(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert sum(row.language == expected[row[:2]] for row in rows) > 0.99 * len(rows)


def test_each_signal_resolves_ambiguous_text(table, profiles):
    cases = {
        "nothing": (EITHER, None, None, "de", False),
        "declared": (EITHER, None, "en-US", "en", True),
        "suffix": (EITHER, "https://shop.example.uk/", None, "en", True),
        "host": (EITHER, "http://en.mixed.org/a", None, "en", True),
        "other host": (EITHER, "http://user@DE.mixed.org:80/", None, "de", True),
        "domain": (EITHER, "http://new.english.com/", None, "en", True),
        "text against all": (GERMAN * 9, "http://english.com.au/", "en", "de", True),
        "other script": (
            "Совсем другой язык",
            "http://en.mixed.org/",
            None,
            "und",
            False,
        ),
    }
    host_texts = {"en.mixed.org": ENGLISH, "de.mixed.org": GERMAN}
    host_texts |= {"old.english.com": ENGLISH, "old.german.com": GERMAN}
    background_rows = [
        ("crowd", text, f"http://{host}/", None) for host, text in host_texts.items()
    ] * 30
    rows = [(name, *case[:3]) for name, case in cases.items()]
    texts_df = table(
        "name string, text string, url string, declared string", rows + background_rows
    )
    result_df = identify_languages(
        texts_df, profiles, ["name"], "text", "url", "declared"
    )
    expected = [(name, *case[3:]) for name, case in cases.items()]
    assert_same_rows(result_df.where("name != 'crowd'").drop("confidence"), expected)


def test_extracts_declared_language_from_html(table):
    pages = [
        ("<!doctype html><HTML class=a LANG='pt-BR'>", "pt-BR"),
        ('<html><meta content="fr" http-equiv="Content-Language">', "fr"),
        ('<html data-lang="x"><p lang="de">', None),
        (None, None),
    ]
    pages_df = table("html string, expected string", pages)
    assert_same_rows(
        pages_df.select("html", extract_declared_language(F.col("html"))), pages
    )


def test_filter_keeps_edge_case_rows_containing_letters(odd_documents):
    filtered_df = filter_known_languages(
        odd_documents, LanguageProfiles.fit(odd_documents)
    )
    rows = filtered_df.collect()
    assert filtered_df.dtypes == odd_documents.dtypes
    assert_same_rows([row[:1] for row in rows], zip([None, -7, 4, 5, 5, 6, 6, 2**62]))
    assert {(row.lang, row[5:]) for row in rows} == {("en", CONFLICTING_COLUMN_NAMES)}


def test_filter_rejects_all_rows_without_training_data(no_documents, odd_documents):
    profiles = LanguageProfiles.fit(no_documents)
    assert filter_known_languages(no_documents, profiles).collect() == []
    assert filter_known_languages(odd_documents, profiles).collect() == []
