"""A log-bilinear next-token model trained with noise-contrastive estimation (NCE).

The predicted vector is the sum of the context token embeddings, each multiplied by its position
matrix. A token's score is its log prior plus the dot product of the predicted vector and its
output vector (Mnih and Teh, 2012). The softmax is class-factored: the class is predicted first, so
exact normalisation takes two small matrix products instead of one over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from branchwise.llm.batches import sizes_to_offsets

CLASS_SIZE = 128

_NOISE_POOL_SIZE = 2048
_SCORING_BATCH_SIZE = 1024
# Ramp up the batch size so small datasets still get many updates and large ones train quickly.
_FIRST_BATCH = 256
_LARGEST_BATCH = 8192
_BATCH_GROWTH = 1.03


class LogBilinear:
    """A log-bilinear model with priors from token ``counts``, which must be positive.

    ``weights`` stacks the token and class output vectors, the embeddings and the position matrices
    row-wise. The last element of each output vector is its bias.
    """

    def __init__(
        self, counts: np.ndarray, context_size: int, weights: np.ndarray
    ) -> None:
        self.context, self.weights = context_size, weights
        counts_by_class = np.pad(counts, (0, -len(counts) % CLASS_SIZE)).reshape(
            -1, CLASS_SIZE
        )
        self._classes = len(counts_by_class)
        self._units = counts_by_class.size
        # One token prior per class, followed by the prior over classes.
        self._priors = [
            row / row.sum() for row in (*counts_by_class, counts_by_class.sum(axis=1))
        ]
        self._borders = [self._units + self._classes, 2 * self._units + self._classes]
        self._outputs, self._embeddings, self._positions = np.split(
            weights, self._borders
        )

    @staticmethod
    def initial_weights(
        vocab_size: int, context_size: int, dimensions: int, seed: int
    ) -> np.ndarray:
        """Initialise weights so that each token's probability equals its prior."""
        if dimensions % 2:
            raise ValueError("the number of dimensions must be even")
        n_classes = -(-vocab_size // CLASS_SIZE)
        outputs = np.zeros((n_classes * CLASS_SIZE + n_classes, dimensions))
        embeddings = np.random.default_rng(seed).normal(
            0, 0.1, (n_classes * CLASS_SIZE, dimensions)
        )
        position_matrices = np.tile(np.eye(dimensions), (context_size, 1)) / np.sqrt(
            context_size
        )
        return np.vstack([outputs, embeddings, position_matrices], dtype=np.float32)

    def log_probabilities(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each token at ``positions``, given its context."""
        class_ids, member_ids = np.divmod(stream[positions], CLASS_SIZE)
        by_class = np.argsort(
            class_ids.astype(np.min_scalar_type(self._classes)), kind="stable"
        )
        bounds = sizes_to_offsets(np.bincount(class_ids, minlength=self._classes))
        result = np.empty(len(positions))
        for class_id in range(self._classes):
            for start in range(
                bounds[class_id], bounds[class_id + 1], _SCORING_BATCH_SIZE
            ):
                batch = by_class[
                    start : min(start + _SCORING_BATCH_SIZE, bounds[class_id + 1])
                ]
                predicted = self._predict(
                    self._embed_histories(stream, positions[batch])
                )
                class_logp = self._log_softmax(self._classes, predicted, class_id)
                result[batch] = class_logp + self._log_softmax(
                    class_id, predicted, member_ids[batch]
                )
        return result

    def train(
        self,
        streams: Iterator[tuple[np.ndarray, np.ndarray]],
        noise_samples: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Run one AdaGrad epoch over each stream's ascending ``positions``, updating ``weights``.

        Returns:
            The sum of squared gradients for each weight row, which measures how informative
            these streams are for that row.
        """
        pools = self._noise_pools(rng)
        grad_sq_sum = np.zeros(len(self.weights), np.float32)
        gradient = np.zeros_like(self.weights)
        batch_size = float(_FIRST_BATCH)
        for stream, positions in streams:
            while positions.size:
                batch = positions[: int(batch_size)]
                positions = positions[int(batch_size) :]
                batch_size = min(batch_size * _BATCH_GROWTH, _LARGEST_BATCH)
                candidates = self._candidates(stream[batch], pools, noise_samples, rng)
                self._find_gradient(stream, batch, candidates, out=gradient)
                grad_sq_sum += np.einsum("vd,vd->v", gradient, gradient)
                gradient *= (learning_rate / np.sqrt(1 + grad_sq_sum))[:, None]
                self.weights += gradient
        return grad_sq_sum

    def _embed_histories(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        histories = stream[positions - np.arange(1, self.context + 1)[:, None]].T
        return self._embeddings.take(histories, axis=0).reshape(len(positions), -1)

    def _predict(self, embedded: np.ndarray) -> np.ndarray:
        predicted = embedded @ self._positions
        predicted[:, -1] = 1
        return predicted

    def _log_softmax(
        self, prior_idx: int, predicted: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log-probability under the softmax selected by ``prior_idx``."""
        prior = self._priors[prior_idx]
        scores = self._outputs[prior_idx * CLASS_SIZE :][: len(prior)] @ predicted.T
        scores -= scores.max(axis=0)
        target_scores = scores[targets, np.arange(len(predicted))] + np.log(
            prior[targets]
        )
        return target_scores - np.log(
            prior.astype(np.float32) @ np.exp(scores, out=scores)
        )

    def _noise_pools(self, rng: np.random.Generator) -> np.ndarray:
        """Sample a pool of output row indices for each softmax, in proportion to its prior."""
        quantiles = (np.arange(_NOISE_POOL_SIZE) + rng.random()) / _NOISE_POOL_SIZE
        cdfs = map(np.cumsum, self._priors)
        samples = [
            np.searchsorted(cdf, quantiles * cdf[-1], side="right") for cdf in cdfs
        ]
        return np.array(samples) + CLASS_SIZE * np.arange(len(samples))[:, None]

    def _candidates(
        self,
        targets: np.ndarray,
        pools: np.ndarray,
        noise_samples: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return output row indices to score: target token, target class, then noise for both."""
        class_ids = targets // CLASS_SIZE
        token_idx, class_idx = rng.integers(
            _NOISE_POOL_SIZE, size=(2, noise_samples, len(targets))
        )
        noise = pools.take(class_ids * _NOISE_POOL_SIZE + token_idx), pools[-1].take(
            class_idx
        )
        return np.vstack([targets, self._units + class_ids, *noise])

    def _find_gradient(
        self,
        stream: np.ndarray,
        positions: np.ndarray,
        candidates: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Write the gradient of the NCE log-likelihood (targets versus noise) to ``out``."""
        out.fill(0)
        output_grad, embedding_grad, position_matrix_grad = np.split(out, self._borders)
        embedded = self._embed_histories(stream, positions)
        predicted = self._predict(embedded)
        log_noise = np.log(len(candidates) / 2 - 1, dtype=np.float32)

        prediction_grad = np.zeros_like(predicted)
        for candidate_idx, rows in enumerate(candidates):
            vectors = self._outputs.take(rows, axis=0)
            # Noise is sampled from the prior, so the prior cancels out of the odds.
            log_odds = np.einsum("bd,bd->b", vectors, predicted) - log_noise
            errors = (0.5 if candidate_idx < 2 else -0.5) - 0.5 * np.tanh(
                0.5 * log_odds
            )
            errors = np.repeat(errors, predicted.shape[1]).reshape(predicted.shape)
            prediction_grad += np.multiply(vectors, errors, out=vectors)
            _scatter_add_rows(
                output_grad, rows, np.multiply(errors, predicted, out=errors)
            )
        prediction_grad[:, -1] = 0

        # Every token contributes to the position matrices, so use the mean rather than the sum.
        position_matrix_grad[:] = embedded.T @ prediction_grad / len(positions)
        # A token appears in several context windows; sum their gradients before the scatter-add.
        start = positions[0] - self.context
        span = positions[-1] - positions[0] + self.context
        dense_grad = np.zeros((span + self.context, predicted.shape[1]), np.float32)
        dense_grad[positions - start] = prediction_grad
        matrices = enumerate(np.split(self._positions, self.context), start=1)
        context_grad = sum(
            dense_grad[lag : lag + span] @ matrix.T for lag, matrix in matrices
        )
        _scatter_add_rows(embedding_grad, stream[start : start + span], context_grad)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``table[rows]`` in place, accumulating over duplicate indices.

    NumPy's fast path only handles scalars, so pairs of columns are viewed as complex numbers.
    """
    for totals, pairs in zip(table.view(np.complex64).T, values.view(np.complex64).T):
        np.add.at(totals, rows, pairs)
