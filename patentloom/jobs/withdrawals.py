"""Cascade patent withdrawals to the stored relationships and the published leaderboards."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.concurrency import run_concurrently
from patentloom.jobs.outputs import Outputs
from patentloom.jobs.reports import LEADERBOARDS, build_leaderboard_reports
from patentloom.model.base import TABLE_SCHEMAS, count_entities
from patentloom.model.corpus import Corpus
from patentloom.model.figures import get_top_ten_per_entity
from patentloom.model.notices import get_latest_notices
from patentloom.operators.frames import union_by_name, union_with_label
from patentloom.operators.joins import adaptive_broadcast_join
from patentloom.operators.ranking import COUNT
from patentloom.sources.scratch import materialize
from patentloom.sources.versioned import VersionedTable


@dataclass(frozen=True)
class _LeaderboardSnapshot:
    counts: DataFrame
    leaders: DataFrame


def cascade_withdrawals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove withdrawn patents from the relationships and leaderboards, and return rank changes.

    Writes the full relationships table, then a new version without the patents whose latest notice
    is a withdrawal. The three leaderboard files are overwritten from that version. Names and
    countries are unchanged. Returns one row per label in the top ten before or after the
    withdrawals, with its count and position in both snapshots.
    """
    corpus = Corpus.open(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    schema = TABLE_SCHEMAS["patent_relationships"]
    bridge_table = VersionedTable(
        spark, f"{outputs.folder}/relationships_in_force", schema
    )
    base_version = bridge_table.latest_version() + 1
    inventors, companies, _ = run_concurrently(
        spark,
        [
            partial(materialize, corpus.inventors),
            partial(materialize, corpus.companies),
            lambda: bridge_table.replace(corpus.patent_relationships, base_version),
        ],
    )
    withdrawn_ids = (
        get_latest_notices(corpus.raw("patent_updates"))
        .where("withdrawn")
        .select("patent_id")
    )
    bridge_table.replace(
        adaptive_broadcast_join(
            bridge_table.read(base_version), withdrawn_ids, "patent_id", "left_anti"
        ),
        base_version + 1,
    )

    def build_snapshot(version: int) -> _LeaderboardSnapshot:
        links = bridge_table.read(version)
        counts = materialize(count_entities(links, inventors, links, companies))
        return _LeaderboardSnapshot(counts, get_top_ten_per_entity(counts))

    before, after = run_concurrently(
        spark, [partial(build_snapshot, base_version + offset) for offset in (0, 1)]
    )
    outputs.publish(build_leaderboard_reports(after.leaders))
    return _compare_rankings({"before": before, "after": after})


def _compare_rankings(snapshots: dict[str, _LeaderboardSnapshot]) -> DataFrame:
    join_keys = ["entity", "label"]
    # Safe to broadcast: at most 60 labels (top ten x three entities x two snapshots).
    top_labels = F.broadcast(
        union_by_name(snapshot.leaders for snapshot in snapshots.values()).select(
            join_keys
        )
    )
    rankings = {
        phase: union_by_name(
            [snapshot.counts.join(top_labels, join_keys, "left_semi"), snapshot.leaders]
        )
        for phase, snapshot in snapshots.items()
    }

    def get_value(phase: str, column: str) -> Column:
        return F.max(F.when(F.col("moment") == phase, F.col(column)))

    entity_to_report = [
        F.lit(value)
        for name, (entity, _) in LEADERBOARDS.items()
        for value in (entity, name)
    ]
    return (
        union_with_label("moment", rankings)
        .groupBy(
            F.create_map(*entity_to_report)[F.col("entity")].alias("report"), "label"
        )
        .agg(
            *[
                F.coalesce(get_value(phase, COUNT), F.lit(0)).alias(f"count_{phase}")
                for phase in rankings
            ],
            *[
                get_value(phase, "position").alias(f"position_{phase}")
                for phase in rankings
            ],
        )
    )
