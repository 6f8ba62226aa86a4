"""A second-order factorization machine over sets of hashed terms.

Based on Rendle, "Factorization Machines" (2010). A set's logit is the sum of a bias, a weight per
term, and the inner product of the factors of each pair of terms. The pairwise sum is computed as
half the difference between the squared sum and the sum of squares of the factors, so its cost is
linear in the number of terms.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillstar.llm.ragged import to_list_array, get_offsets, filter_values, row_sums

_TERMS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    Every term that occurs in more than one set gets a weight and latent factors. The two
    regularization penalties prevent noise from accumulating in long documents. They act as priors,
    so they are scaled relative to the total loss over the training set.
    """

    factors: int = 8
    steps: int = 800
    batch_rows: int = 128
    learning_rate: float = 0.1
    weight_penalty: float = 1.0
    factor_penalty: float = 2.0
    seed: int = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _term_counts(term_sets: pa.ListArray) -> np.ndarray:
    """Count term occurrences in batches, because NumPy makes a 64-bit copy of the index array."""
    terms = term_sets.flatten().to_numpy()
    counts = np.zeros(terms.max(initial=0) + 1, np.int32)
    for start in range(0, len(terms), _TERMS_PER_BATCH):
        np.add.at(counts, terms[start : start + _TERMS_PER_BATCH], np.int32(1))
    return counts


class _Adam:
    """Adam moment estimates for a parameter matrix, with per-row step counts for sparse updates."""

    def __init__(self, rows: int, columns: int):
        self._mean, self._variance = np.zeros((2, rows, columns), np.float32)
        self._steps = np.zeros((rows, 1), np.float32)

    def direction(
        self, grads: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        mean = self._mean[rows]
        variance = self._variance[rows]
        steps = self._steps[rows] + 1
        mean += 0.1 * (grads - mean)
        variance += 0.001 * (np.square(grads) - variance)
        self._mean[rows], self._variance[rows], self._steps[rows] = (
            mean,
            variance,
            steps,
        )
        return mean / (1 - 0.9**steps) / (np.sqrt(variance / (1 - 0.999**steps)) + 1e-9)


@dataclass
class FactorizationMachine:
    """A model with one `parameters` row per entry in sorted `terms`: its weight, then factors."""

    terms: np.ndarray
    parameters: np.ndarray
    bias: float

    @cached_property
    def _row_of_term(self) -> np.ndarray:
        rows = np.full(self.terms.max(initial=0) + 2, -1, np.int32)
        rows[self.terms] = np.arange(len(self.terms))
        return rows

    def rows_of(self, term_sets: pa.ListArray) -> pa.ListArray:
        """Map terms to parameter row indices, dropping out-of-vocabulary terms."""
        rows = self._row_of_term.take(term_sets.flatten().to_numpy(), mode="clip")
        return filter_values(rows, get_offsets(term_sets), rows >= 0)

    def _forward(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probability and the factor sums for each set."""
        contributions = self.parameters.copy()
        contributions[:, 0] -= 0.5 * np.square(contributions[:, 1:]).sum(axis=1)
        sums = np.stack(
            [row_sums(column[rows], offsets) for column in contributions.T], axis=1
        )
        logits = self.bias + sums[:, 0] + 0.5 * np.square(sums[:, 1:]).sum(axis=1)
        return _sigmoid(logits.astype(np.float64)), sums[:, 1:]

    def probabilities(self, rows: pa.ListArray) -> np.ndarray:
        """Return the positive-class probability for each set of distinct parameter row indices."""
        return self._forward(rows.flatten().to_numpy(), get_offsets(rows))[0]

    def _gradients(
        self, batch: pa.ListArray, labels: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the gradients of the mean log loss with respect to the parameters and bias."""
        rows = batch.flatten().to_numpy().astype(np.intp)
        offsets = get_offsets(batch)
        probabilities, factor_sums = self._forward(rows, offsets)
        errors = (probabilities - labels) / len(labels)
        grads = np.zeros_like(self.parameters)
        for column, sample_grads in enumerate([errors, *(errors * factor_sums.T)]):
            grads[:, column] = np.bincount(
                rows, sample_grads.repeat(np.diff(offsets)), len(grads)
            )
        grads[:, 1:] -= grads[:, :1] * self.parameters[:, 1:]
        return grads, errors.sum()

    @classmethod
    def fit(
        cls, term_sets: pa.ListArray, labels: np.ndarray, training: TrainingConfig
    ) -> "FactorizationMachine":
        """Fit the model by minimising regularized log loss with Adam on seeded mini-batches."""
        rng = np.random.default_rng(training.seed)
        counts = _term_counts(term_sets)
        terms = np.flatnonzero(counts > 1)
        parameters = np.zeros((len(terms), 1 + training.factors), np.float32)
        prior = (labels.sum() + 0.25) / (len(labels) + 1)
        model = cls(terms, parameters, float(np.log(prior / (1 - prior))))
        if not len(terms):
            return model

        counts = counts[terms]
        weights = parameters[:, :1]
        factors = parameters[:, 1:]
        # A long document's many rare terms get correlated updates, and their interactions would
        # dominate its score. Scale down the initial factors and factor step sizes of rarer terms.
        freq_scale = np.sqrt(counts / counts.max()).astype(np.float32)[:, None]
        factors += freq_scale * rng.normal(0, 0.01, factors.shape).astype(np.float32)
        weight_optim = _Adam(*weights.shape)
        factor_optim = _Adam(*factors.shape)
        for step in range(training.steps):
            batch_idx = rng.integers(len(labels), size=training.batch_rows)
            # Compute gradients on a submodel containing only the terms active in this batch.
            batch = model.rows_of(term_sets.take(batch_idx))
            encoded = batch.flatten().dictionary_encode()
            active = encoded.dictionary.to_numpy().astype(np.intp)
            codes = encoded.indices.to_numpy()
            submodel = cls(active, parameters.take(active, axis=0), model.bias)
            grads, bias_grad = submodel._gradients(
                to_list_array(codes, get_offsets(batch)), labels[batch_idx]
            )

            weight_grads = training.weight_penalty / len(labels) * np.sign(weights)
            weight_grads[active] += grads[:, :1]
            # Distribute each term's factor penalty evenly across its occurrences.
            reg_scale = np.bincount(codes) / counts[active] / training.batch_rows
            active_factors = submodel.parameters[:, 1:]
            shrinkage = (
                training.factor_penalty
                * reg_scale
                / (np.linalg.norm(active_factors, axis=1) + 1e-3)
            )
            factor_grads = (
                grads[:, 1:] + shrinkage.astype(np.float32)[:, None] * active_factors
            )

            lr_decay = 1 - step / training.steps
            lr = lr_decay * training.learning_rate
            weights -= lr * weight_optim.direction(weight_grads)
            # Pairwise interactions outnumber terms, so factors use a lower learning rate.
            updates = (
                0.1
                * lr
                * freq_scale[active]
                * factor_optim.direction(factor_grads, active)
            )
            factors[active] = active_factors - updates
            model.bias -= lr_decay * float(bias_grad)
        # Return a new model without the cached term index; it is cheaper to rebuild than serialize.
        return cls(terms, parameters, model.bias)
