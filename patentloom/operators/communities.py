"""Label propagation over group memberships, without generating member pairs."""

from collections.abc import Generator
from contextlib import closing
from itertools import cycle, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.ratios import integer_divide
from patentloom.operators.dedup import keep_last_per_key
from patentloom.operators.joins import skew_join
from patentloom.operators.partitions import Partitioner
from patentloom.sources.scratch import (
    materialize_counted,
    materialize_with_metrics,
    release,
)

# Votes are scaled to integers so that their sums do not depend on row order.
_VOTE_SCALE = 720_720

# Run a full pass while the fraction of active nodes exceeds this threshold.
_ACTIVE_FRACTION_THRESHOLD = 1 / 16
# Also run one when the changes since the last full pass exceed this fraction of the nodes.
_CHANGED_FRACTION_THRESHOLD = 1 / 4


def propagate_labels(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return (member, label) for each member that shares a group. Duplicate rows are allowed.

    Runs `iter_label_passes` until two consecutive passes, one of each type, change no labels.
    """
    with closing(iter_label_passes(memberships, group_col, member_col)) as passes:
        pass_pairs = pairwise(passes)
        return next(
            labels
            for (_, prev_changed), (labels, changed) in pass_pairs
            if not prev_changed and not changed
        )


def iter_label_passes(
    memberships: DataFrame, group_col: str, member_col: str
) -> Generator[tuple[DataFrame, int], None, None]:
    """Yield (labels, number of changed labels) per pass. Labels are valid until the next pass.

    Each member starts with its own label. In each pass, each of a member's groups votes for the
    most frequent label among its other members, weighted by the fraction that have it. The member
    adopts the label with the most votes (based on Raghavan, Albert and Kumara, 2007).

    Updates are synchronous, so labels could oscillate. To prevent this, switching to a lower label
    (that of a member with fewer groups) is allowed only in every other pass, and only with more
    votes than the member's last such switch (the `hurdle` column). Votes and labels are both
    bounded, which guarantees convergence.

    A member is active (the `restless` column) if either type of pass would change its label. Only
    active members and their neighbours can change next. Once few are active, passes become
    incremental: they count only those members' votes and materialize only the changes, so the many
    late passes shuffle and write very little data.
    """
    node_ids, node_count, node_memberships, membership_count = _assign_node_ids(
        memberships, group_col, member_col
    )

    def to_member_labels(state: DataFrame) -> DataFrame:
        labels = skew_join(state, node_ids.toDF("name", "label"), "label")
        return (
            labels.join(node_ids, "node")
            .select("member", "name")
            .toDF(member_col, "label")
        )

    metrics = {name: F.count_if(name) for name in ("moved", "restless")} | {
        "all": F.count("*")
    }
    with Partitioner(memberships.sparkSession, membership_count) as partitioner:
        by_node = partitioner.keep(node_memberships, "node")
        by_team = partitioner.keep(by_node, "team")

        def expand_to_teams(nodes: DataFrame) -> DataFrame:
            return partitioner.having(
                by_team, partitioner.having(by_node, nodes, "node"), "team"
            )

        initial_cols = {"label": F.col("node"), "hurdle": F.lit(-1).cast("bigint")}
        snapshot = node_ids.select("node").withColumns(initial_cols)
        base_state, changes = partitioner.keep(snapshot, "node"), snapshot.limit(0)
        active_count, changed_count, labels = node_count, 0, to_member_labels(snapshot)
        for higher_only in cycle([True, False]):
            if not active_count:
                yield labels, 0
                continue
            state, superseded = _apply_changes(base_state, changes, partitioner), [
                changes
            ]
            if (
                active_count > _ACTIVE_FRACTION_THRESHOLD * node_count
                or changed_count > _CHANGED_FRACTION_THRESHOLD * node_count
            ):
                updated = _choose_labels(
                    _compute_votes(by_node, state, partitioner),
                    state,
                    partitioner,
                    higher_only,
                )
                superseded.append(snapshot)
                snapshot, counts = materialize_with_metrics(updated, **metrics)
                partitioner.drop(base_state)
                base_state = partitioner.keep(
                    snapshot.select("node", "label", "hurdle"), "node"
                )
                changes, changed_count = snapshot.where("restless"), counts["restless"]
            else:
                frontier = expand_to_teams(changes.where("restless"))
                votes = _compute_votes(
                    partitioner.by(expand_to_teams(frontier), "node"),
                    state,
                    partitioner,
                )
                updated = _choose_labels(
                    votes,
                    partitioner.having(state, frontier, "node"),
                    partitioner,
                    higher_only,
                )
                prev_changes = changes.withColumns(
                    {"moved": F.lit(False), "restless": F.lit(False)}
                )
                merged_changes = keep_last_per_key(
                    updated.where("restless").union(prev_changes), "node", "restless"
                )
                changes, counts = materialize_with_metrics(merged_changes, **metrics)
                changed_count = counts["all"]
            release(*superseded)
            active_count, labels = counts["restless"], to_member_labels(
                _apply_changes(snapshot, changes, partitioner)
            )
            yield labels, counts["moved"]


def _assign_node_ids(
    memberships: DataFrame, group_col: str, member_col: str
) -> tuple[DataFrame, int, DataFrame, int]:
    """Return the (member, node) mapping and (team, node) memberships, each with its row count.

    Single-member groups are excluded. Node IDs increase with a member's number of groups.
    """
    group_window = Window.partitionBy(group_col)
    deduplicated = (
        memberships.select(group_col, member_col)
        .dropna()
        .repartition(group_col)
        .distinct()
    )
    shared_memberships, membership_count = materialize_counted(
        deduplicated.withColumn("seat", F.monotonically_increasing_id())
        .select(
            F.min("seat").over(group_window),
            member_col,
            F.count("*").over(group_window),
        )
        .toDF("team", "member", "size")
        .where(F.col("size") > 1)
        .drop("size")
    )
    sorted_members = (
        shared_memberships.groupBy("member").count().orderBy("count", "member")
    )
    node_id = F.monotonically_increasing_id().alias("node")
    node_ids, node_count = materialize_counted(sorted_members.select("member", node_id))
    return (
        node_ids,
        node_count,
        skew_join(shared_memberships, node_ids, "member").select("team", "node"),
        membership_count,
    )


def _apply_changes(
    state: DataFrame, changes: DataFrame, partitioner: Partitioner
) -> DataFrame:
    """Return (node, label, hurdle), with values from `changes` overriding those in `state`."""
    updates = changes.select("node", "label", "hurdle").toDF(
        "node", "new_label", "new_hurdle"
    )
    merged_cols = [
        F.coalesce(f"new_{name}", name).alias(name) for name in ("label", "hurdle")
    ]
    return partitioner.join(state, updates, "node", "left").select("node", *merged_cols)


def _compute_votes(
    memberships: DataFrame, state: DataFrame, partitioner: Partitioner
) -> DataFrame:
    """Return (node, offer, votes) for each membership, where `offer` is the candidate label.

    `memberships` must contain complete teams and be partitioned by node.
    """
    current_label = F.col("label")
    team_window = Window.partitionBy("team")

    def exclude_own_vote(entry: Column) -> Column:
        neighbour_count = entry["count"] - (entry["label"] == current_label).cast("int")
        return F.struct(neighbour_count.alias("backers"), entry["label"].alias("offer"))

    label_count = F.struct("count", "label")
    candidate = F.greatest(
        exclude_own_vote(F.col("best")), exclude_own_vote(F.col("runner_up"))
    )
    votes = integer_divide(candidate["backers"] * _VOTE_SCALE, F.col("size") - 1)
    return (
        partitioner.by(partitioner.join(memberships, state, "node"), "team")
        .withColumn("count", F.count("*").over(Window.partitionBy("team", "label")))
        .withColumns(
            {
                "best": F.max(label_count).over(team_window),
                "size": F.count("*").over(team_window),
            }
        )
        .withColumn(
            "runner_up",
            F.max(F.when(current_label != F.col("best.label"), label_count)).over(
                team_window
            ),
        )
        .select("node", candidate["offer"].alias("offer"), votes.alias("votes"))
    )


def _choose_labels(
    votes: DataFrame, state: DataFrame, partitioner: Partitioner, higher_only: bool
) -> DataFrame:
    """Return (node, label, hurdle, moved, restless) for nodes in `state`, given all their votes."""
    current_label = F.col("label")
    candidate_label = F.col("offer")
    vote_totals = (
        partitioner.by(votes, "node")
        .groupBy("node", "offer")
        .agg(F.sum("votes").alias("votes"))
    )
    eligibility = {
        "senior": candidate_label >= current_label,
        "open": (candidate_label >= current_label) | (F.col("votes") > F.col("hurdle")),
    }
    winner_exprs = [
        F.max(F.when(is_eligible, F.struct("votes", "offer"))).alias(kind)
        for kind, is_eligible in eligibility.items()
    ]
    best_labels = {
        kind: F.coalesce(f"{kind}.offer", current_label) for kind in eligibility
    }
    new_label = best_labels["senior" if higher_only else "open"]
    winners = (
        partitioner.join(vote_totals, state, "node")
        .groupBy("node", "label", "hurdle")
        .agg(*winner_exprs)
    )
    return winners.select(
        "node",
        new_label,
        F.when(new_label < current_label, F.col("open.votes")).otherwise(
            F.col("hurdle")
        ),
        new_label != current_label,
        (best_labels["senior"] != current_label)
        | (best_labels["open"] != current_label),
    ).toDF("node", "label", "hurdle", "moved", "restless")
