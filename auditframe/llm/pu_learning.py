"""Positive-unlabelled (PU) learning of a linear classifier.

The unlabelled rows are a mixture of positives and negatives, and the class *prior* is the fraction
of positives. The loss on negatives is therefore the loss on unlabelled rows minus the prior times
the loss on positives. Training minimises this unbiased risk with the non-negative correction of
Kiryo et al. (2017).
"""

import numpy as np

from auditframe.llm.text_features import SparseRows

_STEPS, _BATCH_ROWS = 150, 256
# Adam hyperparameters: learning rates for the weights and intercept, decay rates, and epsilon.
_RATE, _INTERCEPT_RATE = 0.05, 0.2
_DECAYS = np.array([[0.9], [0.99]])
_DAMPING = 1e-3
# Features with a lower standard deviation are mostly rare words, so they are scaled down, not up.
_MIN_INFORMATIVE_SPREAD = 0.05


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Map logits to scores between 0 and 1, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def non_negative_risk(
    features: SparseRows,
    is_positive: np.ndarray,
    prior: float,
    weights: np.ndarray,
    intercept: float,
) -> tuple[float, np.ndarray, float]:
    """Return the PU risk under the sigmoid loss, and its weight and intercept gradients.

    The loss is bounded, which limits overfitting to any single example.
    """
    scores = sigmoid(features.times(weights) + intercept)
    pos_coeffs = is_positive * prior / is_positive.sum()
    neg_coeffs = ~is_positive / (~is_positive).sum() - pos_coeffs
    neg_risk = neg_coeffs @ scores
    logit_grads = ((neg_risk > 0) * neg_coeffs - pos_coeffs) * scores * (1 - scores)
    risk = pos_coeffs @ (1 - scores) + max(neg_risk, 0)
    return (
        float(risk),
        features.total(logit_grads, len(weights)),
        float(logit_grads.sum()),
    )


def minimise_risk(
    features: SparseRows,
    is_positive: np.ndarray,
    n_features: int,
    prior: float,
    penalty: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept using Adam on balanced mini-batches, with an L2 ``penalty``."""
    class_indices = np.flatnonzero(is_positive), np.flatnonzero(~is_positive)
    row_weights = ~is_positive / len(class_indices[1])
    means, mean_squares = (
        features._replace(values=features.values**n).total(row_weights, n_features)
        for n in (1, 2)
    )
    stds = np.sqrt(np.maximum(mean_squares - means**2, 0))
    scales = stds**2 / np.maximum(stds, _MIN_INFORMATIVE_SPREAD) ** 3

    # params holds the weights of the centred and scaled features, followed by the intercept.
    def unscale(params: np.ndarray) -> tuple[np.ndarray, float]:
        return params[:-1] * scales, float(params[-1] - params[:-1] * scales @ means)

    rng, params, moments = np.random.default_rng(seed), np.zeros(n_features + 1), 0
    learning_rates = np.append(np.full(n_features, _RATE), _INTERCEPT_RATE)
    for step in range(1, _STEPS + 1):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_ROWS) for indices in class_indices]
        )
        _, weight_grads, intercept_grad = non_negative_risk(
            features.take(batch), is_positive[batch], prior, *unscale(params)
        )
        gradient = np.append(
            (weight_grads - intercept_grad * means) * scales + penalty * params[:-1],
            intercept_grad,
        )
        moments = _DECAYS * moments + (1 - _DECAYS) * [gradient, gradient**2]
        m_hat, v_hat = moments / (1 - _DECAYS**step)
        params -= (
            learning_rates * (1 - step / _STEPS) * m_hat / (np.sqrt(v_hat) + _DAMPING)
        )
    return unscale(params)


def estimate_best_bin_prior(
    unlabelled_counts: np.ndarray, positive_counts: np.ndarray
) -> float:
    """Estimate the class prior from row counts per score bin, in descending score order.

    Above a score that only positives reach, the fraction of unlabelled rows is the prior times the
    fraction of positives. Following Garg et al. (2021), this picks the threshold whose ratio has
    the lowest upper confidence bound, here at three standard errors.
    """
    n_positives = positive_counts.sum()
    unlabelled_frac = np.cumsum(unlabelled_counts) / unlabelled_counts.sum()
    positive_frac = np.maximum(np.cumsum(positive_counts), 1e-9) / n_positives
    margin = (
        3 * np.sqrt(positive_frac * (1 - positive_frac) / n_positives) + 3 / n_positives
    )
    best_bin = np.argmin((unlabelled_frac + margin) / positive_frac)
    return float(min(unlabelled_frac[best_bin] / positive_frac[best_bin], 1.0))
