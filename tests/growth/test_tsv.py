"""Test that TSV lines are numbered within their input partitions, without a shuffle by file."""

from patentloom.sources.tsv import read_tsv


def test_line_numbering_does_not_shuffle_lines(spark, tmp_path, settings, measured):
    ids = [f"P{i}" for i in range(40_000)]
    for part, part_ids in enumerate([ids[:30_000], ids[30_000:]]):
        (tmp_path / f"part-{part}.tsv").write_text("\n".join(["patent_id", *part_ids]))
    with settings({"spark.sql.files.maxPartitionBytes": "32k"}), measured() as metrics:
        records = read_tsv(spark, str(tmp_path)).collect()
    assert [row.patent_id for row in sorted(records)] == ids
    assert metrics.shuffled_rows < 100
