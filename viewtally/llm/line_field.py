"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) that labels lines as good or bad.

A labelling's score sums the log odds of each good line, which are linear in the features of the line and its
two neighbours, and a coupling for each adjacent pair with the same label, which depends on their similarity.

Only document-level labels are available, so the CRF is trained on its downstream task: predicting the
document label from the expected fraction of good bytes under the line marginals. The gradient of the marginals
is estimated by finite differences, rerunning forward-backward on perturbed log odds (Domke, 2010).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from viewtally.llm.arrays import offsets_to_segment_ids, segment_sums
from viewtally.llm.boosting import probability
from viewtally.llm.line_features import FEATURES, LineFeatures

# Weight vector layout: three weights per feature; a bias plus first-line and last-line weights; the coupling's
# intercept and slope; and the log odds that an all-bad or an all-good document is labelled good.
_WEIGHT_SPLITS = np.cumsum([3 * len(FEATURES), 3, 2])
_INITIAL_WEIGHTS = np.append(np.zeros(_WEIGHT_SPLITS[1]), [1.0, 0.0, -4.0, 4.0])

# In uniformly good or bad documents, a neighbour is as predictive as the line itself. Scaling down neighbour
# features regularizes their weights more strongly, so a line next to junk is still scored mainly on its own features.
_NEIGHBOUR_SCALE = 0.4

_MAX_LOG_ODDS = 30
_MAX_Z_SCORE = 8
_FINITE_DIFF_STEP = 1e-5


def _forward(
    log_odds: np.ndarray, coupling: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each line's log odds given itself and the ``positions[i]`` lines before it.

    Uses a prefix scan over the 2x2 transition matrices. The stride doubles each pass, so a million lines take 20 passes.
    """
    pairwise_potential = np.exp(coupling.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    unary_potential = np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    products = np.array(
        [
            [pairwise_potential, unary_potential],
            [np.ones_like(unary_potential), pairwise_potential * unary_potential],
        ]
    )
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[..., indices], stride = combined / combined[0, 0], 2 * stride
    return np.log(products[0, 1] / products[0, 0])


def forward_backward(
    log_odds: np.ndarray, coupling: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each line is good and that it has the same label as the previous line.

    ``coupling`` is the pairwise score between a line and the previous one, and must be zero for the first line of a text.
    """
    line_indices = np.arange(len(log_odds))
    text_ids = offsets_to_segment_ids(offsets)
    forward = _forward(log_odds, coupling, line_indices - offsets[text_ids])
    backward = _forward(
        log_odds[::-1],
        np.roll(coupling, -1)[::-1],
        (offsets[text_ids + 1] - 1 - line_indices)[::-1],
    )[::-1]
    prev_forward = np.roll(forward, 1)
    agreement_log_odds = (
        coupling
        + np.logaddexp(0, prev_forward + backward)
        - np.logaddexp(prev_forward, backward)
    )
    return probability(
        forward + backward - log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    ), probability(agreement_log_odds)


def line_length_fractions(lines: LineFeatures) -> np.ndarray:
    """Return each line's length as a fraction of its text's length."""
    return (
        lines.sizes
        / segment_sums(lines.sizes, lines.offsets)[
            offsets_to_segment_ids(lines.offsets)
        ]
    )


class _ChainInputs:
    """Precomputed features for each line's log odds and its coupling to the previous line."""

    def __init__(self, lines: LineFeatures, centres: np.ndarray, scales: np.ndarray):
        z_scores = ((lines.features - centres) / scales).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        text_ids = offsets_to_segment_ids(lines.offsets)
        self._own, self._offsets = z_scores, lines.offsets
        self._follows = np.diff(text_ids, prepend=-1) == 0
        self._precedes = np.diff(text_ids, append=-1) == 0
        self._places = np.stack(
            [np.ones(len(z_scores)), ~self._follows, ~self._precedes], axis=1
        )
        dissimilarity = np.abs(z_scores - np.roll(z_scores, 1, axis=0)).mean(axis=1)
        self._links = np.stack([self._follows, self._follows * dissimilarity], axis=1)

    def marginals(
        self, weights: np.ndarray, perturbation: np.ndarray | float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        feature_weights, position_weights, coupling_weights, _ = np.split(
            weights, _WEIGHT_SPLITS
        )
        self_scores, scores_for_next, scores_for_prev = np.einsum(
            "lf,kf->kl", self._own, feature_weights.reshape(3, -1)
        )
        neighbour_scores = (
            np.roll(scores_for_next, 1) * self._follows
            + np.roll(scores_for_prev, -1) * self._precedes
        )
        log_odds = (
            self_scores
            + _NEIGHBOUR_SCALE * neighbour_scores
            + np.einsum("lf,f->l", self._places, position_weights)
        )
        return forward_backward(
            log_odds + perturbation,
            np.einsum("lf,f->l", self._links, coupling_weights),
            self._offsets,
        )

    def gradient(
        self, log_odds_grad: np.ndarray, coupling_grad: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the gradients of each line's log odds and coupling to the CRF weights."""
        score_grads = np.stack(
            [
                log_odds_grad,
                np.roll(log_odds_grad, -1) * self._precedes,
                np.roll(log_odds_grad, 1) * self._follows,
            ]
        )
        score_grads[1:] *= _NEIGHBOUR_SCALE
        grad_input_pairs = (
            (score_grads, self._own),
            (log_odds_grad[None], self._places),
            (coupling_grad[None], self._links),
        )
        return np.concatenate(
            [np.einsum("kl,lf->kf", *pair).ravel() for pair in grad_input_pairs]
        )


@dataclass(frozen=True)
class LineCRF:
    """A fitted CRF: the training mean and standard deviation of each feature, and the weights."""

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return the probability that each line is good, given all lines of its text."""
        return _ChainInputs(lines, self.centres, self.scales).marginals(self.weights)[0]

    def quality(self, good_fractions: np.ndarray) -> np.ndarray:
        """Return the probability of a good document label, which increases linearly with the fraction of good bytes."""
        min_prob, max_prob = probability(self.weights[_WEIGHT_SPLITS[-1] :])
        return min_prob + (max_prob - min_prob) * good_fractions


def make_objective(
    lines: LineFeatures, labels: np.ndarray, initial_model: LineCRF, ridge: float
) -> Callable:
    """Return a function mapping weights to loss and gradient: log loss plus an L2 penalty centred on ``initial_model``."""
    chain = _ChainInputs(lines, initial_model.centres, initial_model.scales)
    length_fractions = line_length_fractions(lines)
    text_ids = offsets_to_segment_ids(lines.offsets)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals = chain.marginals(weights)
        perturbed_marginals = chain.marginals(
            weights, _FINITE_DIFF_STEP * length_fractions
        )
        good_fractions = segment_sums(
            marginals[0] * length_fractions, lines.offsets, np.float64
        )
        min_prob, max_prob = bounds = probability(weights[_WEIGHT_SPLITS[-1] :])
        quality = (min_prob + (max_prob - min_prob) * good_fractions).clip(
            1e-12, 1 - 1e-12
        )
        quality_grad = (quality - labels) / (quality * (1 - quality))
        line_grads = (
            quality_grad[text_ids]
            * (max_prob - min_prob)
            * (perturbed - base)
            / _FINITE_DIFF_STEP
            for base, perturbed in zip(marginals, perturbed_marginals)
        )
        bounds_grad = (
            bounds
            * (1 - bounds)
            * [
                (quality_grad * (1 - good_fractions)).sum(),
                (quality_grad * good_fractions).sum(),
            ]
        )
        weight_delta = weights - initial_model.weights
        log_loss = -(labels * np.log(quality) + (1 - labels) * np.log1p(-quality)).sum()
        return (
            log_loss + ridge * weight_delta @ weight_delta / 2,
            np.append(chain.gradient(*line_grads), bounds_grad) + ridge * weight_delta,
        )

    return compute_loss_and_gradient


def _minimize_bfgs(objective: Callable, params: np.ndarray, steps: int) -> np.ndarray:
    """Run BFGS with a backtracking line search, stopping early once the expected improvement is negligible."""
    loss, gradient = objective(params)
    identity = np.eye(len(params))
    inverse_hessian = identity / max(np.linalg.norm(gradient), 1) ** 0.5
    for _ in range(steps):
        step = -inverse_hessian @ gradient
        step /= max(np.linalg.norm(step), 1)
        while (
            -step @ gradient > 1e-4 * loss
            and (trial := objective(params + step))[0] > loss + 1e-4 * step @ gradient
        ):
            step /= 3
        if -step @ gradient <= 1e-4 * loss:
            break
        if (curvature := step @ (gradient_delta := trial[1] - gradient)) > 0:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        params, (loss, gradient) = params + step, trial
    return params


def fit_crf(
    lines: LineFeatures, labels: np.ndarray, ridge: float = 1.0, steps: int = 60
) -> LineCRF:
    """Fit the CRF to document labels in [0, 1]. With no training lines, the model predicts 0.5 for every line."""
    features = (
        lines.features.astype(np.float64)
        if len(lines.sizes)
        else np.zeros((1, len(FEATURES)))
    )
    initial_model = LineCRF(
        features.mean(axis=0), features.std(axis=0).clip(0.05), _INITIAL_WEIGHTS
    )
    weights = _minimize_bfgs(
        make_objective(lines, labels, initial_model, ridge),
        initial_model.weights,
        steps,
    )
    return LineCRF(initial_model.centres, initial_model.scales, weights)
