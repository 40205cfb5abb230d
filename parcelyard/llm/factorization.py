"""A second-order factorization machine (Rendle, 2010) for sparse features and a binary label."""

from dataclasses import dataclass

import numpy as np

from parcelyard.llm.batches import sizes_to_offsets, segment_sum


@dataclass(frozen=True, eq=False)
class FactorizationMachine:
    """Models a row's logit as ``bias`` plus its feature ``weights`` plus the pairwise dot products of their ``factors``.

    Rows are passed in CSR layout, as a flat ``features`` array and the row ``offsets`` into it. A feature that appears
    twice in a row is counted twice and interacts with itself.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict each row's probability in linear time, using pairwise sum = (square of sum - sum of squares) / 2."""
        return _forward(self, features, offsets)[0]


@dataclass(frozen=True)
class TrainingConfig:
    """Mini-batch Adam on the logistic loss, with the learning rate decaying to zero. Cost does not grow with row count."""

    rank: int = 4
    steps: int = 600
    batch_rows: int = 256
    step_size: float = 0.1
    seed: int = 0

    def fit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        weight_stds: np.ndarray,
        factor_stds: np.ndarray,
    ) -> FactorizationMachine:
        """Fit a model under Gaussian priors with per-feature standard deviations ``weight_stds`` and ``factor_stds``."""
        rng = np.random.default_rng(self.seed)
        num_rows = len(labels)
        dim = len(weight_stds)
        # Parameters are stored in units of their prior standard deviations, in the order weights, factors, bias.
        prior_stds = np.concatenate(
            [weight_stds, np.tile(factor_stds, self.rank), [5.0]]
        )
        params = np.concatenate(
            [np.zeros(dim), rng.normal(0, 0.3, self.rank * dim), [0.0]]
        )
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)

        def build_model() -> FactorizationMachine:
            scaled = params * prior_stds
            return FactorizationMachine(
                float(scaled[-1]), scaled[:dim], scaled[dim:-1].reshape(self.rank, dim)
            )

        for step in range(1, self.steps + 1):
            batch_indices = rng.choice(
                num_rows, min(self.batch_rows, num_rows), replace=False
            )
            grad = _gradient(
                build_model(),
                *_take_rows(features, offsets, batch_indices),
                labels[batch_indices]
            )
            grad = grad * prior_stds * num_rows / max(len(batch_indices), 1) + params
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1)
            )
            params -= self.step_size * (1 - step / self.steps) * update
        return build_model()


def _take_rows(
    features: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sizes = offsets[indices + 1] - offsets[indices]
    new_offsets = sizes_to_offsets(sizes)
    return (
        features[
            np.arange(new_offsets[-1])
            + np.repeat(offsets[indices] - new_offsets[:-1], sizes)
        ],
        new_offsets,
    )


def _forward(
    model: FactorizationMachine, features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted probability and the factor sums for each row."""
    factor_sums = np.array(
        [segment_sum(factor.take(features), offsets) for factor in model.factors]
    )
    linear_terms = model.weights - (model.factors**2).sum(axis=0) / 2
    logits = (
        model.bias
        + segment_sum(linear_terms.take(features), offsets)
        + (factor_sums**2).sum(axis=0) / 2
    )
    return (1 + np.tanh(logits / 2)) / 2, factor_sums


def _gradient(
    model: FactorizationMachine,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    features, sizes, dim = (
        features.astype(np.intp),
        np.diff(offsets),
        len(model.weights),
    )
    probabilities, factor_sums = _forward(model, features, offsets)
    errors = probabilities - labels
    weight_grad, *factor_grads = (
        np.bincount(features, np.repeat(terms, sizes), dim)
        for terms in (errors, *(errors * factor_sums))
    )
    return np.concatenate(
        [weight_grad, *(factor_grads - model.factors * weight_grad), [errors.sum()]]
    )
