"""Test that later label propagation passes skip converged groups and still match full passes."""

from collections import Counter, defaultdict
from contextlib import closing
from itertools import cycle

from patentloom.operators.communities import iter_label_passes
from tests.comparison import assert_same_rows
from tests.samples import create_df
from tests.test_network import MEMBERSHIP_SCHEMA, build_sample_memberships


def reference_label_passes(memberships):
    """Yield the labels and the number of changed labels after each full pass over all members."""
    members_by_team = defaultdict(list)
    neighbor_groups = defaultdict(list)
    for team, member in memberships:
        members_by_team[team].append(member)
    for team, member in memberships:
        if len(members_by_team[team]) > 1:
            neighbor_groups[member].append(
                [other for other in members_by_team[team] if other != member]
            )
    labels = {
        member: (len(groups), member) for member, groups in neighbor_groups.items()
    }
    vote_thresholds = dict.fromkeys(neighbor_groups, -1)
    for higher_labels_only in cycle([True, False]):
        previous_labels = dict(labels)
        for member, old_label in previous_labels.items():
            votes_by_label = Counter()
            for neighbors in neighbor_groups[member]:
                label_counts = Counter(
                    previous_labels[neighbor] for neighbor in neighbors
                )
                count, candidate = max(
                    (count, candidate) for candidate, count in label_counts.items()
                )
                votes_by_label[candidate] += count * 720_720 // len(neighbors)
            eligible = [
                (votes, candidate)
                for candidate, votes in votes_by_label.items()
                if candidate >= old_label
                or (not higher_labels_only and votes > vote_thresholds[member])
            ]
            votes, labels[member] = max(eligible, default=(0, old_label))
            if labels[member] < old_label:
                vote_thresholds[member] = votes
        num_changed = sum(
            labels[member] != old_label for member, old_label in previous_labels.items()
        )
        yield [(member, label) for member, (_, label) in labels.items()], num_changed


def test_later_passes_skip_converged_teams(spark, measured):
    chain = [
        (f"link{step}", f"c{step + end:02}") for step in range(12) for end in (0, 1)
    ]
    isolated_pairs = [(f"pair{i // 2}", f"s{i}") for i in range(4000)]
    memberships = build_sample_memberships() + chain + isolated_pairs
    expected = reference_label_passes(memberships)
    with closing(
        iter_label_passes(
            create_df(spark, memberships, MEMBERSHIP_SCHEMA), "team", "id"
        )
    ) as passes:
        for _ in range(5):
            assert next(passes)[1] == next(expected)[1]
        with measured() as metrics:
            labels, num_changed = next(passes)
        assert_same_rows(labels, next(expected)[0])
    assert num_changed and metrics.shuffled_rows < len(memberships) / 2
