"""Conditional random fields (CRFs) over a segment lattice (Sarawagi and Cohen, 2004).

A labelling is a path of adjacent segments from boundary 0 to the last boundary. Its score is the
sum of each segment's feature weights for its label, plus a transition weight for each pair of
consecutive labels. The initial state is label 0. With variable-length segments the model is a
semi-Markov CRF; if every segment has length one, it reduces to a linear-chain CRF.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import add, attrgetter
from typing import NamedTuple

import numpy as np

from patentloom.llm.fitting import minimise
from patentloom.llm.words import mark_run_starts

FORBIDDEN_SCORE = -1e9


class Segment(NamedTuple):
    """A span between two boundaries. `mask` is 0 for allowed labels, otherwise FORBIDDEN_SCORE."""

    start: int
    end: int
    features: Sequence[str]
    mask: tuple[float, ...]


# One lattice as (segment, label) pairs sorted by end. The label is None unless on the gold path.
Example = Sequence[tuple[Segment, int | None]]


@dataclass(frozen=True)
class ConditionalRandomField:
    """A CRF with emissions `weights[feature][label]` and transitions `arrivals[label][previous]`."""

    weights: dict[str, list[float]]
    arrivals: list[list[float]]

    @classmethod
    def fit(
        cls, examples: Iterable[Example], label_count: int, penalty: float
    ) -> ConditionalRandomField:
        """Maximise the L2-regularised likelihood of the gold paths, dropping features seen once."""
        examples = [example for example in examples if example]
        if not examples:
            return cls({}, np.zeros((label_count, label_count)).tolist())
        lattices = _Lattices(examples)
        n_parameters = (len(lattices.features) + label_count) * label_count
        parameters = minimise(lattices.loss, n_parameters, penalty).reshape(
            -1, label_count
        )
        weights = dict(zip(lattices.features, parameters[label_count:].tolist()))
        return cls(weights, parameters[:label_count].T.tolist())

    def best_path(self, segments: Iterable[Segment]) -> list[tuple[int, int, int]]:
        """Return the Viterbi path as (start, end, label) tuples. Segments must be sorted by end."""
        entry_scores = {0: [weights[0] for weights in self.arrivals]}
        trellis = {}
        end = 0
        for end, group in groupby(segments, attrgetter("end")):
            best: list[tuple[float, int]] = []
            for start, _, features, mask in group:
                terms = zip(
                    mask,
                    entry_scores[start],
                    *filter(None, map(self.weights.get, features)),
                )
                candidates = [(score, start) for score in map(sum, terms)]
                best = list(map(max, best, candidates)) if best else candidates
            scores, _ = trellis[end] = tuple(zip(*best))
            entry_scores[end] = [
                max(map(add, scores, weights)) for weights in self.arrivals
            ]

        path = []
        transition_scores = [0.0] * len(self.arrivals)
        while end:
            scores, starts = trellis[end]
            totals = list(map(add, scores, transition_scores))
            label = totals.index(max(totals))
            path.append((starts[label], end, label))
            end = starts[label]
            transition_scores = self.arrivals[label]
        return path[::-1]


class _Lattices:
    """All training lattices batched into one graph, with boundaries as nodes and segments as edges."""

    def __init__(self, examples: list[Example]):
        sources, targets, depths, example_ids, label_pairs = [], [], [], [], []
        for example_id, example in enumerate(examples):
            boundaries = sorted({0, *(segment.end for segment, _ in example)})
            node_ids = {
                boundary: len(depths) + rank for rank, boundary in enumerate(boundaries)
            }
            sources += [node_ids[segment.start] for segment, _ in example]
            targets += [node_ids[segment.end] for segment, _ in example]
            depths += range(len(boundaries))
            example_ids += [example_id] * len(boundaries)
            path = [0, *(label for _, label in example if label is not None)]
            label_pairs += zip(path, path[1:])
        self._sources = np.array(sources)
        self._targets = np.array(targets)
        self._owners = np.array(example_ids)
        depth = np.array(depths)
        self._origins = np.flatnonzero(depth == 0)
        self._goals = np.append(self._origins[1:], len(depth)) - 1
        self._forward = _schedule_edges(self._sources, self._targets, depth)
        self._backward = _schedule_edges(self._targets, self._sources, -depth)

        segments, labels = zip(*(pair for example in examples for pair in example))
        feature_counts = Counter(
            name for segment in segments for name in segment.features
        )
        self.features = sorted(
            name for name, count in feature_counts.items() if count > 1
        )
        vocab = {name: index for index, name in enumerate(self.features)}
        active = [
            [vocab[name] for name in segment.features if name in vocab]
            for segment in segments
        ]
        self._edge_of = np.repeat(np.arange(len(active)), list(map(len, active)))
        self._feature_of = np.array(
            [index for indices in active for index in indices], int
        )
        self._masks = np.array([segment.mask for segment in segments], float)
        n_labels = self._masks.shape[1]
        self._true_labels = np.array(labels, float)[:, None] == np.arange(n_labels)
        self._true_pairs = np.zeros((n_labels, n_labels))
        np.add.at(self._true_pairs, tuple(np.array(label_pairs).T), 1)

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the gold paths' negative log-likelihood and its gradient by forward-backward."""
        n_edges, n_labels = self._masks.shape
        transitions, weights = np.split(parameters.reshape(-1, n_labels), [n_labels])
        scores = self._masks + _scatter_add(
            weights, self._feature_of, self._edge_of, n_edges
        )

        alpha, alpha_out, beta_in, beta = np.full(
            (4, len(self._owners), n_labels), FORBIDDEN_SCORE
        )
        alpha[self._origins, 0], alpha_out[self._origins] = 0, transitions[0]
        beta[self._goals] = 0
        _propagate_log_sums(
            self._forward, scores, np.exp(transitions), alpha, alpha_out
        )
        _propagate_log_sums(
            self._backward, scores, np.exp(transitions.T), beta_in, beta
        )
        log_z = np.logaddexp.reduce(alpha[self._goals], axis=1)
        node_log_z = log_z[self._owners, None]

        log_marginals = (
            (alpha_out - node_log_z)[self._sources] + scores + beta[self._targets]
        )
        shift = alpha.max(axis=1, keepdims=True)
        pairs = (
            np.exp(alpha - shift).T
            @ np.exp(beta_in + shift - node_log_z)
            * np.exp(transitions)
        )
        residuals = np.exp(log_marginals) - self._true_labels
        grads = _scatter_add(residuals, self._edge_of, self._feature_of, len(weights))
        gold_score = (
            scores[self._true_labels].sum() + (transitions * self._true_pairs).sum()
        )
        return (
            log_z.sum() - gold_score,
            np.concatenate([pairs - self._true_pairs, grads]).ravel(),
        )


def _scatter_add(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Add row `sources[i]` of `matrix` to row `targets[i]` of a new zero matrix, for all i."""
    columns = [
        np.bincount(targets, values[sources], size) for values in matrix.T.copy()
    ]
    return np.column_stack(columns)


def _schedule_edges(
    sources: np.ndarray, targets: np.ndarray, depth: np.ndarray
) -> list[tuple]:
    """Group edges into steps by target depth, so each step is vectorised across all lattices."""
    order = np.lexsort((targets, depth[targets]))
    steps = []
    for edges in np.split(
        order, np.flatnonzero(mark_run_starts(depth[targets[order]]))[1:]
    ):
        run_starts = np.flatnonzero(mark_run_starts(targets[edges]))
        steps.append((edges, sources[edges], run_starts, targets[edges[run_starts]]))
    return steps


def _propagate_log_sums(
    steps: list[tuple],
    scores: np.ndarray,
    factors: np.ndarray,
    incoming: np.ndarray,
    outgoing: np.ndarray,
) -> None:
    """Fill in each node's log-sum-exp of path scores, in place.

    `incoming` receives the value before the label transition, and `outgoing` the value after it.
    """
    for edges, sources, run_starts, nodes in steps:
        incoming[nodes] = sums = np.logaddexp.reduceat(
            outgoing[sources] + scores[edges], run_starts
        )
        shift = sums.max(axis=1, keepdims=True)
        outgoing[nodes] = np.log(np.exp(sums - shift) @ factors) + shift
