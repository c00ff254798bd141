"""Tests for the conditional random field, checked against brute-force path enumeration."""

import numpy as np
import pytest

from patentloom.llm.crf import (
    FORBIDDEN_SCORE,
    ConditionalRandomField,
    Segment,
    _Lattices,
)
from patentloom.llm.fitting import minimise

LENGTH, LABELS = 5, 3

# Segments of length 1 to 3. Label 0 is only allowed on segments of length 1.
SEGMENTS = [
    Segment(
        end - size,
        end,
        [f"size={size}", f"odd={end % 2}"],
        (FORBIDDEN_SCORE * (size > 1), 0.0, 0.0),
    )
    for end in range(1, LENGTH + 1)
    for size in range(1, min(end, 3) + 1)
]
FEATURES = sorted({name for segment in SEGMENTS for name in segment.features})


def enumerate_scored_paths(parameters: np.ndarray, start: int = 0, prev_label: int = 0):
    if start == LENGTH:
        yield 0.0, ()
    for segment in (segment for segment in SEGMENTS if segment.start == start):
        rows = [
            prev_label,
            *(LABELS + FEATURES.index(name) for name in segment.features),
        ]
        for label in np.flatnonzero(np.equal(segment.mask, 0)):
            for score, suffix in enumerate_scored_paths(parameters, segment.end, label):
                yield parameters[rows, label].sum() + score, (
                    (start, segment.end, label),
                    *suffix,
                )


def random_parameters(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((LABELS + len(FEATURES), LABELS))


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_the_best_path(seed):
    parameters = random_parameters(seed)
    weights = dict(zip(FEATURES, parameters[LABELS:].tolist()))
    path = ConditionalRandomField(weights, parameters[:LABELS].T.tolist()).best_path(
        SEGMENTS
    )
    scores = {path: score for score, path in enumerate_scored_paths(parameters)}
    assert scores[tuple(path)] == pytest.approx(max(scores.values()))


def test_loss_matches_brute_force_and_gradient_matches_finite_differences():
    true_labels = {(0, 1): 0, (1, 4): 2, (4, 5): 1}
    parameters = random_parameters(0)
    loss = _Lattices(
        [[(segment, true_labels.get(segment[:2])) for segment in SEGMENTS]] * 2
    ).loss
    scores = {path: score for score, path in enumerate_scored_paths(parameters)}
    true_score = scores[tuple((*span, label) for span, label in true_labels.items())]
    value, gradient = loss(parameters.ravel())
    assert value == pytest.approx(
        2 * (np.logaddexp.reduce(list(scores.values())) - true_score)
    )
    perturbed_losses = [
        loss(parameters.ravel() + step)[0] for step in 1e-6 * np.eye(parameters.size)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - value) / 1e-6, abs=1e-4
    )


def test_minimise_matches_closed_form_ridge_regression():
    inputs, targets = np.split(
        np.random.default_rng(1).standard_normal((40, 9)), [8], axis=1
    )

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        residuals = inputs @ weights - targets[:, 0]
        return residuals @ residuals / 2, residuals @ inputs

    expected = np.linalg.solve(
        inputs.T @ inputs + 2 * np.eye(8), inputs.T @ targets[:, 0]
    )
    assert minimise(loss, 8, penalty=2, tolerance=1e-9) == pytest.approx(
        expected, abs=1e-5
    )
