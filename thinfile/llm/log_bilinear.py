"""A class-factored log-bilinear language model, trained by noise-contrastive estimation (NCE).

The context token embeddings are multiplied by position-specific matrices and summed to give a
predicted embedding (Mnih and Hinton, 2007). Its dot product with a candidate's embedding scores the
candidate in this context relative to its prior. A token's probability factors into P(class) and
P(token | class) over frequency classes, so exact normalisation takes two small matrix products
rather than one over the vocabulary. Both factors are trained with NCE (Mnih and Teh, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_NOISE_TABLE_SIZE = 2**19
_FIRST_BATCH = 128
_LARGEST_BATCH = 4096
_BATCH_GROWTH = 16
_LOGITS_PER_PRODUCT = 2**17


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model over token ids ordered by frequency.

    `weights` holds one column per token, then one per class, followed by the position matrices. The
    last element of each token or class embedding also serves as its bias.
    """

    prior: np.ndarray
    class_bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context_size: int, embedding_dim: int, seed: int
    ) -> LogBilinear:
        """Initialise a model close to the unigram distribution of `counts` (all positive)."""
        sqrt_counts = np.sqrt(counts)
        classes = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            / sqrt_counts.sum()
            * np.sqrt(len(counts))
        ).astype(int)
        bounds = np.append(np.unique(classes, return_index=True)[1], len(counts))
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.1, (embedding_dim, len(counts) + len(bounds) - 1))
        position_matrices = [np.eye(embedding_dim) / context_size] * context_size
        weights = np.hstack([embeddings, *position_matrices]).astype(np.float32)
        return cls(counts / counts.sum(), bounds, weights)

    @property
    def token_classes(self) -> np.ndarray:
        """The class id of each token."""
        return np.repeat(
            np.arange(len(self.class_bounds) - 1), np.diff(self.class_bounds)
        )

    @property
    def first_position_column(self) -> int:
        """The column offset of the position matrices in `weights`."""
        return len(self.prior) + len(self.class_bounds) - 1

    def vectors(self, columns: np.ndarray) -> np.ndarray:
        """Gather `weights` columns. Indices are in range; skipping bounds checks is 2x faster."""
        return self.weights.take(columns, axis=1, mode="wrap")

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the stacked input embeddings and predicted embedding for each context column."""
        inputs = np.vstack([self.vectors(tokens) for tokens in contexts])
        predicted = self.weights[:, self.first_position_column :] @ inputs
        predicted[-1] = 1
        return inputs, predicted

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of row 0 of `windows` given the rest."""
        classes = self.token_classes[windows[0]]
        sort_order = np.argsort(classes.astype(np.uint16), kind="stable")
        class_offsets = np.searchsorted(
            classes[sort_order], np.arange(len(self.class_bounds))
        )
        class_prior = np.add.reduceat(self.prior, self.class_bounds[:-1])
        class_embeddings = _with_prior(self.weights[:, len(self.prior) :], class_prior)

        log_probs = np.empty(len(sort_order))
        for class_id, (low, high) in enumerate(pairwise(self.class_bounds)):
            token_embeddings = _with_prior(self.weights[:, low:], self.prior[low:high])
            batch_size = (
                _LOGITS_PER_PRODUCT // max(len(token_embeddings), len(class_embeddings))
                + 1
            )
            for start in range(
                class_offsets[class_id], class_offsets[class_id + 1], batch_size
            ):
                indices = sort_order[
                    start : min(start + batch_size, class_offsets[class_id + 1])
                ]
                batch = windows.take(indices, axis=1)
                _, predicted = self.predict(batch[1:])
                class_log_probs = _log_softmax(class_embeddings @ predicted, class_id)
                log_probs[indices] = class_log_probs + _log_softmax(
                    token_embeddings @ predicted, batch[0] - low
                )
        return log_probs


class Trainer:
    """Trains a task-local copy of a model with AdaGrad on the NCE loss.

    Each target's class is contrasted with `num_noise_samples` classes sampled by frequency, and the
    target token with the same number of tokens from its class. Scores are relative to those
    frequencies, so the frequencies cancel out of the loss.
    """

    def __init__(
        self, model: LogBilinear, num_noise_samples: int, rate: float, seed: list[int]
    ) -> None:
        self.model = LogBilinear(model.prior, model.class_bounds, model.weights.copy())
        self.uses = np.zeros(model.weights.shape[1])
        self._noise, self._rate = num_noise_samples, rate
        self._random = np.random.default_rng(seed)
        self._squares = np.ones(model.weights.shape[1], np.float32)
        self._batch = _FIRST_BATCH
        self._classes = model.token_classes
        slots_per_token = np.maximum(
            np.rint(model.prior * _NOISE_TABLE_SIZE), 1
        ).astype(int)
        self._noise_tokens = np.repeat(
            np.arange(len(slots_per_token), dtype=np.int32), slots_per_token
        )
        self._noise_bounds = np.searchsorted(self._noise_tokens, model.class_bounds)

    def learn(self, windows: np.ndarray) -> None:
        """Train for one pass over the shuffled windows, gradually increasing the minibatch size."""
        windows = windows.take(self._random.permutation(windows.shape[1]), axis=1)
        while windows.size:
            self._step(windows[:, : self._batch])
            windows = windows[:, self._batch :]
            self._batch = min(self._batch + _BATCH_GROWTH, _LARGEST_BATCH)

    def _step(self, windows: np.ndarray) -> None:
        weights = self.model.weights
        position_offset = self.model.first_position_column
        inputs, predicted = self.model.predict(windows[1:])
        candidates = self._candidates(windows[0])
        embeddings = self.model.vectors(candidates)
        logits = np.einsum("dct,dt->ct", embeddings, predicted) - np.float32(
            np.log(self._noise)
        )
        errors = -0.5 - 0.5 * np.tanh(logits / 2)
        errors[:2] += 1

        grad_predicted = np.einsum("dct,ct->dt", embeddings, errors)
        grad_predicted[-1] = 0
        grad_inputs = (weights[:, position_offset:].T @ grad_predicted).reshape(
            -1, *predicted.shape
        )
        columns = np.concatenate([candidates, windows[1:]], axis=None)
        gradient = np.empty_like(weights)
        grad_terms = np.empty((len(errors) + len(grad_inputs), windows.shape[1]))
        for row in range(len(weights)):
            np.multiply(errors, predicted[row], out=grad_terms[: len(errors)])
            grad_terms[len(errors) :] = grad_inputs[:, row]
            gradient[row] = np.bincount(columns, grad_terms.ravel(), weights.shape[1])
        gradient[:, position_offset:] = grad_predicted @ inputs.T

        self._squares += np.einsum("dc,dc->c", gradient, gradient)
        weights += gradient * (self._rate / np.sqrt(self._squares))
        self.uses += np.bincount(columns, minlength=len(self.uses))
        self.uses[position_offset:] += windows.shape[1]

    def _candidates(self, tokens: np.ndarray) -> np.ndarray:
        """Return weight column indices for targets (row 0), their classes (row 1), then noise."""
        classes = self._classes[tokens]
        first_class_column = len(self._classes)
        low = self._noise_bounds[classes]
        high = self._noise_bounds[classes + 1]
        in_class_draws, unigram_draws = self._random.random(
            (2, self._noise, len(tokens))
        )
        noise_tokens = self._noise_tokens[
            low + (in_class_draws * (high - low)).astype(int)
        ]
        unigram_samples = self._noise_tokens[
            (unigram_draws * len(self._noise_tokens)).astype(int)
        ]
        noise_class_columns = first_class_column + self._classes[unigram_samples]
        return np.vstack(
            [tokens, first_class_column + classes, noise_tokens, noise_class_columns]
        )


def _with_prior(weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return the first `len(prior)` embeddings as rows, with the log prior added to each bias."""
    embeddings = weights[:, : len(prior)].T.copy()
    embeddings[:, -1] += np.log(prior)
    return embeddings


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log-softmax of each column at its target row."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
