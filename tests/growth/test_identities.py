"""Test that same-name inventors with no shared attribute are not compared. Names are synthetic."""

from patentloom.learning.identities import resolve_inventor_identities
from tests.samples import write_tables


def test_shuffle_is_bounded_for_unrelated_same_name_inventors(
    spark, tmp_path, measured
):
    inventors = [
        (f"P{n}", f"i{n % 40}", "Bo", "Kim", f"place{n % 40}") for n in range(2000)
    ]
    assignees = [(f"P{n}", f"c{n % 40}") for n in range(2000)]
    folder = write_tables(tmp_path, raw_inventors=inventors, raw_assignees=assignees)
    with measured() as metrics:
        resolved = resolve_inventor_identities(spark, folder).collect()
    assert [row.resolution for row in resolved] == ["kept"] * len(inventors)
    assert metrics.shuffled_rows < 11 * len(inventors)
