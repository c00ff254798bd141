"""A generative label model for weak supervision that combines noisy votes into label probabilities.

Each voter (labelling function) either flags a document or abstains. Conditioned on the true label,
the votes follow a dependency tree (Chow and Liu, 1968), so correlated voters are not double-counted.
The tree and its probabilities are fitted by expectation maximisation (EM), using only the document
count for each vote pattern. Ground-truth labels are optional and are used where available.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1

_PSEUDO_COUNT = 0.1
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """A fitted Chow-Liu label model.

    Attributes:
        counts: Expected document counts, indexed by (label, voter i, vote i, voter j, vote j).
        parents: Each voter's parent in the dependency tree. The root is its own parent.
    """

    counts: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> LabelModel:
        """Run EM on a table of vote patterns until the log-likelihood converges.

        Args:
            votes: Matrix of shape (patterns, voters), where 1 means flagged.
            weights: Number of documents with each pattern.
            labels: Label for each pattern, or `UNLABELLED`.
            initial_probs: Initial estimate of P(label = 1), which breaks the class symmetry.
        """
        is_unlabelled = labels == UNLABELLED
        probs = np.where(is_unlabelled, initial_probs, labels)
        prev_log_lik = -np.inf
        while True:
            model = cls._maximised(votes, weights, probs)
            log_joint = model._log_joint(votes)
            labelled_log_joint = np.where(labels == 1, log_joint[1], log_joint[0])
            log_lik = weights @ np.where(
                is_unlabelled, np.logaddexp(*log_joint), labelled_log_joint
            )
            if log_lik - prev_log_lik <= _TOLERANCE * abs(log_lik):
                return model
            probs = np.where(is_unlabelled, model.posterior(votes), labels)
            prev_log_lik = log_lik

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_joint = self._log_joint(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated precision of each voter: the fraction of its flags that are correct."""
        flags = np.einsum("yii->yi", self.counts[:, :, 1, :, 1])
        return flags[1] / flags.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Matrix of pairwise correlations between voters, controlling for the label."""
        co_flags = self.counts[:, :, 1, :, 1]
        totals = self.counts.sum(axis=(2, 4))
        flags = self.counts[:, :, 1].sum(axis=-1)
        covariance = (co_flags - flags * flags.transpose(0, 2, 1) / totals).sum(axis=0)
        stddev = np.sqrt((flags - flags**2 / totals).sum(axis=0))
        return covariance / (stddev * stddev.T)

    @classmethod
    def _maximised(
        cls, votes: np.ndarray, weights: np.ndarray, probs: np.ndarray
    ) -> LabelModel:
        n_voters = votes.shape[1]
        one_hot = (
            np.stack([1 - votes, votes], axis=2).reshape(-1, 2 * n_voters).astype(float)
        )
        tables = [
            (one_hot.T * (weights * prob)) @ one_hot for prob in (1 - probs, probs)
        ]
        counts = np.reshape(tables, (2, n_voters, 2, n_voters, 2)) + _PSEUDO_COUNT
        independent_counts = counts.sum(2, keepdims=True) * counts.sum(4, keepdims=True)
        independent_counts /= counts.sum((2, 4), keepdims=True)
        mutual_information = (counts * np.log(counts / independent_counts)).sum(
            axis=(0, 2, 4)
        )
        return cls(counts, _maximum_spanning_tree(mutual_information))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probabilities as a matrix of shape (labels, patterns)."""
        root_counts = self.counts[:, 0, :, 0].sum(axis=2)
        log_joint = np.log(root_counts / root_counts.sum())[:, votes[:, 0]]
        for voter, parent in enumerate(self.parents[1:], 1):
            pair_counts = self.counts[:, parent, :, voter]
            log_conditional = np.log(
                pair_counts / pair_counts.sum(axis=2, keepdims=True)
            )
            log_joint += log_conditional[:, votes[:, parent], votes[:, voter]]
        return log_joint


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
