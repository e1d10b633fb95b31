"""A linear-chain conditional random field with the two labels bad (0) and good (1) (Lafferty et al., 2001).

Sequences are concatenated and processed in one pass, with ``is_start`` marking the first element of each.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

ELEMENTS_PER_CHUNK = 1 << 15

_MAX_EMISSION_SCORE = 200.0
_LBFGS_HISTORY_SIZE = 20
_RELATIVE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``weights`` are the emission weights for good; ``transitions[i, j]`` scores label j after i."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, emissions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of good, given the emission scores (features times weights).

        Elements are processed in chunks. Each chunk needs only one forward and one backward message from the rest of
        the sequence, so working memory does not grow with sequence length.
        """
        chunks = [
            slice(start, start + ELEMENTS_PER_CHUNK)
            for start in range(0, len(is_start), ELEMENTS_PER_CHUNK)
        ]
        backward_messages = [np.ones(2)]
        for chunk in chunks[:0:-1]:
            potentials = self._steps(emissions[chunk], is_start[chunk])
            backward_messages.append(
                _backward(potentials, is_start[chunk], backward_messages[-1])[
                    :, 0
                ].copy()
            )
        prob_good = np.empty(len(is_start))
        forward_message = np.ones(2)
        for chunk in chunks:
            potentials = self._steps(emissions[chunk], is_start[chunk])
            forward = _forward(potentials, is_start[chunk], forward_message)
            beliefs = (
                forward
                * _backward(potentials, is_start[chunk], backward_messages.pop())
            )[:, 1:]
            prob_good[chunk], forward_message = (
                beliefs[1] / beliefs.sum(axis=0),
                forward[:, -1],
            )
        return prob_good

    def forward_backward(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the pairwise marginals ``[i, j, t]`` (label i at t - 1, j at t) and the log partition function."""
        potentials = self._steps(features @ self.weights, is_start)
        uniform = np.full(2, 0.5)
        forward_scores = (
            _forward(potentials, is_start, uniform)[:, None, :-1] * potentials
        )
        joint = forward_scores * _backward(potentials, is_start, uniform)[:, 1:]
        return joint / joint.sum(axis=(0, 1)), float(
            np.log(forward_scores.sum(axis=(0, 1))).sum()
        )

    def _steps(self, emissions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the potentials ``[i, j, t]``. Start elements ignore the previous label, decoupling the sequences."""
        potentials = np.where(is_start, 1.0, np.exp(self.transitions)[..., None])
        potentials[:, 1] *= np.exp(
            emissions.clip(-_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE)
        )
        return potentials

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> "ChainCrf":
        """Maximise the conditional log-likelihood minus ``penalty`` / 2 times the parameters' squared L2 norm."""
        transition_counts = np.bincount(
            (2 * np.roll(labels, 1) + labels)[~is_start], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])

        def unpack(parameters: np.ndarray) -> "ChainCrf":
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            joint, log_partition = unpack(parameters).forward_backward(
                features, is_start
            )
            expected = np.concatenate(
                [joint[:, 1].sum(axis=0) @ features, (joint @ ~is_start).ravel()]
            )
            loss = (
                log_partition
                - observed @ parameters
                + penalty / 2 * parameters @ parameters
            )
            return loss, expected - observed + penalty * parameters

        initial = np.zeros(len(observed))
        return unpack(_minimise(loss_and_gradient, initial) if len(labels) else initial)


def _forward(
    potentials: np.ndarray, is_start: np.ndarray, incoming: np.ndarray
) -> np.ndarray:
    """Return the incoming message followed by the forward message after each element, normalised to sum to one."""
    max_length = np.diff(
        np.flatnonzero(is_start), prepend=-1, append=len(is_start)
    ).max()
    messages = np.tensordot(incoming, _running_products(potentials, max_length), 1)
    return np.column_stack([incoming, messages / messages.sum(axis=0)])


def _backward(
    potentials: np.ndarray, is_start: np.ndarray, incoming: np.ndarray
) -> np.ndarray:
    """Return the backward message from each element, followed by the incoming message."""
    return _forward(potentials.transpose(1, 0, 2)[..., ::-1], is_start, incoming)[
        :, ::-1
    ]


def _running_products(matrices: np.ndarray, min_window: int) -> np.ndarray:
    """Compute normalised running products over at least the last ``min_window`` 2x2 matrices, by recursive doubling."""
    products = matrices / matrices.sum(axis=(0, 1))
    span = 1
    while span < min_window:
        left = products[..., :-span]
        right = products[..., span:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[..., span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective with L-BFGS, stopping once the decrease in loss is within tolerance."""
    loss, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (np.ones(1), np.ones(1) + np.linalg.norm(gradient))
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )

        while (
            not (trial := objective(point + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= _RELATIVE_TOLERANCE * max(abs(loss), 1):
            return point + direction
        history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
