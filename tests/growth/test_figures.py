"""Test that leaderboard aggregation uses more tasks as the stored model's tables grow."""

from patentloom.jobs.batch import load_model
from patentloom.model import base
from patentloom.model.figures import Figures
from tests.samples import write_tables


def test_leaderboard_task_memory_is_bounded_for_stored_model(
    spark, tmp_path, monkeypatch, measured
):
    # All names are synthetic.
    inventors = [
        (f"P{n // 200}", f"i{n % 200}", "Bo", f"Kim{n % 200}") for n in range(200_000)
    ]
    assignees = [(f"P{n}", "c1", "Acme") for n in range(1000)]
    folder = write_tables(tmp_path, raw_inventors=inventors, raw_assignees=assignees)
    model = load_model(spark, folder, str(tmp_path / "out"))
    monkeypatch.setattr(base, "INPUT_BYTES_PER_TASK", 20_000, raising=False)
    with measured() as metrics:
        leaders = Figures.of(model).leaders.collect()
    assert [row.patent_count for row in leaders] == [1000] * 11
    assert metrics.task_megabytes < 16
