"""Tests for benchmark decontamination, using synthetic questions injected into documents."""

import re

from patentloom.llm import decontamination, queries
from patentloom.llm.decontamination import find_contamination, remove_contaminated
from tests.comparison import assert_same_rows
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, generate_text

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school with {1}, and then {0} runs {3} {4} to the shop where {1} waits. "
    "How far has {0} gone?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", 3, 12, "miles")


def test_contamination_query_matches_substring_search(spark, data_dir, generated):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalise(row["text"]) for row in generated("benchmark")]
    texts = {row["doc_id"]: normalise(row["text"]) for row in generated("documents")}
    expected = [
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts.items()
    ]
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert any(count for _, count in expected)
    assert_same_rows(result_df.select("doc_id", "n_items"), expected)


def test_detects_copies_with_consistent_slot_values(table, monkeypatch):
    cases = {
        "verbatim": (ITEM, 1, 0),
        "shouted": (re.sub("[,.?]", " |", ITEM).upper(), 1, 0),
        "other values": (
            QUESTION_TEMPLATE.format("Zoë", "Mary Jane", "1,250.5", "twenty-one", "km"),
            1,
            5,
        ),
        "names swapped": (QUESTION_TEMPLATE.format("Ann", "Tom", 3, 12, "miles"), 1, 2),
        "one word added": (ITEM.replace("and then", "and only then"), 1, 0),
        "two people as one": (
            QUESTION_TEMPLATE.format("Eve", "Eve", 4, 9, "km"),
            None,
            None,
        ),
        "short quotation": (" ".join(ITEM.split()[:10]), None, None),
        "short item": ("so name the largest moon of Saturn, please", 2, 1),
        "only slots": ("9 km 8 km 7 km 6 km 5 km", None, None),
    }
    items = [
        (1, ITEM),
        (2, "name the largest moon of Mars"),
        (3, "1 m 2 m 3 m 4 m 5 m"),
    ]
    texts = [
        (name, f"{generate_text(30, 1)} {case[0]} {generate_text(9, 2)}")
        for name, case in cases.items()
    ]
    documents_df = table("name string, text string", texts)
    expected = [(name, *case[1:]) for name, case in cases.items()]
    for filter_words in (2**23, 1):
        monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
        result_df = find_contamination(documents_df, table(ITEM_SCHEMA, items))
        assert_same_rows(result_df.select("name", "item_id", "changed_slots"), expected)


def test_detects_slot_heavy_question_with_substituted_values(table):
    template = (
        "{0} runs {2} {1} on Monday, {3} {1} on Tuesday, {4} {1} on Wednesday and {5} {1} on "
        "Thursday. How far does {0} run?"
    )
    series = "Add up all these lengths: " + ", ".join(f"{n} m" for n in range(1, 9))
    lengths = ", ".join(f"{n} km" for n in range(11, 19))
    cases = {
        "other values": (template.format("Eve", "miles", 7, 2, 9, 8), 1, 24),
        "other series": (f"Add up all these lengths: {lengths}", 2, 21),
        "four literals": (f"up all these lengths: {lengths}", 2, 20),
        "three literals": (f"all these lengths: {lengths}", None, None),
        "only slots": (lengths, None, None),
    }
    items = [(1, template.format("Tom", "km", 3, 5, 4, 6)), (2, series)]
    texts = [
        (name, f"{generate_text(30, 1)} {case[0]} {generate_text(9, 2)}")
        for name, case in cases.items()
    ]
    result_df = find_contamination(
        table("name string, text string", texts), table(ITEM_SCHEMA, items)
    )
    expected = [(name, *case[1:]) for name, case in cases.items()]
    assert_same_rows(result_df.select("name", "item_id", "matched_words"), expected)


def test_handles_edge_case_documents_and_items(odd_documents, table):
    duplicate_text = EDGE_CASE_TEXTS[4][1]
    items = [
        (9, duplicate_text),
        (8, duplicate_text),
        (8, duplicate_text),
        (None, LONG_TEXT[-139:]),
    ]
    benchmark_df = table(ITEM_SCHEMA, [*items, (1, None), (2, ""), (3, "one")])
    result_df = find_contamination(odd_documents, benchmark_df)
    expected_matches = {5: (True, 2, 8), 2**62: (True, 1, None)}
    assert_same_rows(
        result_df.select("doc_id", "key", "contaminated", "n_items", "item_id"),
        [
            (doc_id, "key", *expected_matches.get(doc_id, (False, 0, None)))
            for doc_id, _ in EDGE_CASE_TEXTS
        ],
    )
    clean_rows = [
        row for row in odd_documents.collect() if row.doc_id not in expected_matches
    ]
    assert_same_rows(remove_contaminated(odd_documents, benchmark_df), clean_rows)


def test_handles_empty_inputs(odd_documents, no_documents, table):
    assert remove_contaminated(odd_documents, table(ITEM_SCHEMA, [])).count() == len(
        EDGE_CASE_TEXTS
    )
    assert (
        find_contamination(no_documents, table(ITEM_SCHEMA, [(1, ITEM)])).collect()
        == []
    )
