"""A second-order factorization machine (Rendle, 2010) over sets of hashed terms.

    logit = bias + sum of weights[i] + sum over pairs i < j of factors[i] . factors[j] / n

Here i and j range over the n in-vocabulary terms of a text. The interaction term is computed in
linear time from the square of the factor sum, and divided by n so it does not dominate long texts.
"""

from dataclasses import dataclass

import numpy as np

from chatlens.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
)

_BATCH_ROWS = 64
_MIN_STEPS = 600


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad on the logistic loss, with regularization that favours sparsity."""

    rank: int = 4
    epochs: int = 6
    weight_step: float = 1.0
    factor_step: float = 0.1
    weight_penalty: float = 0.1
    factor_penalty: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. Row i of `weights` and `factors` corresponds to the hashed term terms[i]."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each list of distinct model row indices."""
        return self.forward(rows, offsets)[0]

    def forward(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and the per-example factor sums needed for the gradient."""
        factors = self.factors.take(rows, axis=0)
        factor_sums = list_sums(factors, offsets)
        sum_squares = list_sums(np.einsum("ij,ij->i", factors, factors), offsets)
        interactions = ((factor_sums**2).sum(axis=1) - sum_squares) / (
            2 * np.maximum(np.diff(offsets), 1)
        )
        logits = self.bias + list_sums(self.weights[rows], offsets) + interactions
        return np.exp(-np.logaddexp(0, -logits)), factor_sums


def fit(
    terms: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a model to pre-shuffled examples, each a list of distinct terms with a label of 0 or 1.

    Terms that occur in only one example are excluded from the vocabulary to avoid overfitting.
    """
    batch_ranges = list(chunk_ranges(np.ones(len(labels), int), _BATCH_ROWS))
    term_counts = np.zeros(terms.max(initial=0) + 1, np.int32)
    for start, stop in batch_ranges:
        np.add.at(term_counts, terms[offsets[start] : offsets[stop]], np.int32(1))
    vocabulary = np.flatnonzero(term_counts > 1)
    rng = np.random.default_rng(config.seed)
    model = FactorizationMachine(
        vocabulary,
        np.array(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
        np.zeros(len(vocabulary), np.float32),
        rng.normal(0, 0.01, (len(vocabulary), config.rank)).astype(np.float32),
    )
    row_lookup = build_row_lookup(vocabulary, len(term_counts))
    batches = [
        _MiniBatch(
            *terms_to_rows(row_lookup, terms, offsets[start : stop + 1]),
            labels[start:stop]
        )
        for start, stop in batch_ranges
    ]
    if batches:
        optimizer = _AdaGradOptimizer(model, batches, config)
        for _ in range(max(config.epochs, _MIN_STEPS // len(batches))):
            for index in rng.permutation(len(batches)):
                optimizer.step(batches[index])
    return model


def build_row_lookup(terms: np.ndarray, size: int) -> np.ndarray:
    """Build a lookup table from hashed term to model row, with -1 for out-of-vocabulary terms."""
    row_lookup = np.full(size, -1, np.int32)
    row_lookup[terms] = np.arange(len(terms))
    return row_lookup


def terms_to_rows(
    row_lookup: np.ndarray, terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map lists of terms to lists of model row indices, dropping out-of-vocabulary terms."""
    rows = row_lookup[terms[offsets[0] : offsets[-1]]]
    return rows[rows >= 0], lengths_to_offsets(rows >= 0)[offsets - offsets[0]]


class _MiniBatch:
    """A mini-batch of training examples.

    `touched` holds the distinct model rows used, and `places` each term occurrence's index into it.
    """

    def __init__(self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray):
        self.touched, inverse_idx = np.unique(rows, return_inverse=True)
        self.places = inverse_idx.astype(np.min_scalar_type(len(self.touched)))
        self.offsets, self.labels = offsets, labels

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """For each model row in `touched`, sum `values` over the examples that use it."""
        repeated_values = values[parent_indices(np.diff(self.offsets))]
        return np.bincount(self.places, repeated_values, len(self.touched))


class _AdaGradOptimizer:
    """Proximal AdaGrad with L1 regularization on the weights and L2 regularization on the factors."""

    def __init__(
        self,
        model: FactorizationMachine,
        batches: list[_MiniBatch],
        config: TrainingConfig,
    ):
        self._model, self._training = model, config
        self._bias_history = 1.0
        self._weight_history = np.full(len(model.terms), 1e-2)
        self._factor_history = np.full(len(model.terms), 1e-4)

        counts, positives, self._visits = np.zeros((3, len(model.terms)))
        for batch in batches:
            counts[batch.touched] += batch.per_row(np.ones(len(batch.labels)))
            positives[batch.touched] += batch.per_row(batch.labels)
            self._visits[batch.touched] += 1
        # Texts have hundreds of terms but few informative ones. Scale each weight's learning rate by
        # the term's association with the label, or the noisy terms would fit the labels first.
        base_rate = float(np.exp(-np.logaddexp(0, -model.bias)))
        signal = np.abs(positives - base_rate * counts) - 2 * np.sqrt(
            base_rate * (1 - base_rate) * counts
        )
        self._pace = (np.maximum(signal, 0) / (counts + 4)) ** 2 * 4 + 1e-3

    def step(self, batch: _MiniBatch) -> None:
        model = self._model
        config = self._training
        rows = batch.touched
        probabilities, factor_sums = model.forward(rows[batch.places], batch.offsets)
        errors = probabilities - batch.labels
        penalty_scale = 1 / self._visits[rows]

        self._bias_history += errors.sum() ** 2
        model.bias[...] -= (
            config.weight_step * errors.sum() / np.sqrt(self._bias_history)
        )

        gradient = batch.per_row(errors)
        self._weight_history[rows] += gradient**2
        step_sizes = (
            config.weight_step * self._pace[rows] / np.sqrt(self._weight_history[rows])
        )
        updated = model.weights[rows] - step_sizes * gradient
        l1_threshold = step_sizes * penalty_scale * config.weight_penalty
        model.weights[rows] = updated - np.clip(updated, -l1_threshold, l1_threshold)

        errors = errors / np.maximum(np.diff(batch.offsets), 1)
        gradient = np.column_stack(
            [batch.per_row(errors * column) for column in factor_sums.T]
        )
        gradient -= batch.per_row(errors)[:, None] * model.factors[rows]
        self._factor_history[rows] += (gradient**2).mean(axis=1)
        step_sizes = config.factor_step / np.sqrt(self._factor_history[rows])
        updated = model.factors[rows] - step_sizes[:, None] * gradient
        model.factors[rows] = (
            updated / (1 + step_sizes * penalty_scale * config.factor_penalty)[:, None]
        )
