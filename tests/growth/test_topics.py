"""Test that topic fitting distributes the model instead of shuffling titles. Data is synthetic."""

import random

from patentloom.learning import topics
from tests.samples import write_tables


def test_iterations_do_not_shuffle_titles(spark, tmp_path, monkeypatch, measured):
    rng = random.Random(1)
    stems = ["solar", "steel", "water"]
    vocabularies = [[stem + letter for letter in "abcdefghijkl"] for stem in stems]
    titles = [
        " ".join(rng.sample(vocabulary, 3))
        for vocabulary in vocabularies
        for _ in range(1000)
    ]
    patents = [(str(i), title, "2010-06-01") for i, title in enumerate(titles)]
    folder = write_tables(tmp_path, raw_patents=patents)
    monkeypatch.setattr(topics, "BLOCK_WORDS", 4000, raising=False)
    with measured() as metrics:
        topic_rows = topics.title_topics(spark, folder, topics=3).collect()
    sizes = [
        (*{term[:5] for term in row.top_terms.split()}, row.patent_count)
        for row in topic_rows
    ]
    assert sorted(sizes) == [(stem, 1000) for stem in stems]
    assert metrics.shuffled_rows < 10 * len(titles)
