"""Logistic regression on the word counts of a bounded sample of documents."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 1e-6
# Length normalisation: one occurrence counts as 1 in a typical text, and less in a longer one. The
# exponent is below the count's (0.5), so a long passage isn't diluted by the surrounding text.
_REFERENCE_LENGTH = 200
_LENGTH_SMOOTHING = 20
_LENGTH_EXPONENT = 0.4
# About one word in twenty million reaches this G statistic by chance.
_STRONG_EVIDENCE_THRESHOLD = 30.0
# There are too few dense features to overfit, so they get only this fraction of the L2 penalty.
_DENSE_PENALTY_RATIO = 0.02


@dataclass(frozen=True)
class WordCounts:
    """A sparse document-term matrix in COO format: (``row``, ``word`` hash, ``count``).

    Each row's entries are contiguous. ``lengths`` holds the number of words in each row's text.
    """

    row: np.ndarray
    word: np.ndarray
    count: np.ndarray
    lengths: np.ndarray

    def restricted(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, columns and normalised counts of the words in a sorted vocabulary."""
        width = max(self.word.max(initial=0), vocabulary.max(initial=0)) + 1
        word_to_column = np.full(width, -1, np.int32)
        word_to_column[vocabulary] = np.arange(len(vocabulary))
        column = word_to_column[self.word]
        in_vocab = np.flatnonzero(column >= 0)
        row = self.row[in_vocab].astype(np.intp)
        length_norm = (
            (self.lengths + _LENGTH_SMOOTHING) / _REFERENCE_LENGTH
        ) ** _LENGTH_EXPONENT
        value = np.sqrt(self.count[in_vocab]) / length_norm[row]
        return row, column[in_vocab].astype(np.intp), value


def sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum 32-bit values by group. Unlike ``bincount``, this makes no 64-bit copies of inputs."""
    sums = np.zeros(num_groups, np.int32)
    np.add.at(sums, group_ids, values)
    return sums


@dataclass(frozen=True)
class LinearModel:
    """A fitted logistic model. Clips dense features to the ``dense_range`` seen in training."""

    vocabulary: np.ndarray
    word_weights: np.ndarray
    dense_weights: np.ndarray
    dense_range: np.ndarray

    def probabilities(self, words: WordCounts, dense: np.ndarray) -> np.ndarray:
        row, column, value = words.restricted(self.vocabulary)
        word_logits = np.bincount(row, value * self.word_weights[column], len(dense))
        dense_logits = (dense.clip(*self.dense_range) * self.dense_weights).sum(axis=1)
        return _sigmoid(word_logits + dense_logits)


def fit_logistic(
    words: WordCounts,
    dense: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    min_evidence: float,
    min_lift: float = 1.0,
    balance: float = 0.0,
) -> LinearModel:
    """Fit an L2-regularised logistic regression on rows labelled 0 or 1, ignoring NaN labels.

    A word is selected if its association with the label is highly significant, or if it is
    ``min_lift`` times as common in positive rows and its G statistic reaches ``min_evidence``.
    Other rare words would overfit the sample. A ``balance`` of 0 weights all rows equally, and 1
    weights both classes equally.
    """
    vocabulary = _select_word_features(words, labels, min_evidence, min_lift)
    row, column, value = words.restricted(vocabulary)
    sample_weights = ~np.isnan(labels) * _balanced_class_weights(labels) ** balance
    target = np.nan_to_num(labels)
    vocab_size = len(vocabulary)
    # Precondition so steps affect common and rare words similarly, which saves most iterations.
    squared_norms = np.append(
        np.bincount(column, value**2, vocab_size), (dense**2).sum(axis=0)
    )
    penalties = penalty * np.repeat(
        [1, _DENSE_PENALTY_RATIO], [vocab_size, dense.shape[1]]
    )
    scale = (1 + squared_norms) ** -0.5
    # Each row's entries are contiguous, so use reduceat/repeat, which outperform scatter/gather.
    row_starts = np.flatnonzero(np.diff(row, prepend=-1))
    row, row_sizes = row[row_starts], np.diff(row_starts, append=len(row))
    products = np.empty_like(value)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scale * params
        logits = dense @ weights[vocab_size:]
        np.multiply(
            weights.take(column, out=products, mode="clip"), value, out=products
        )
        logits[row] += np.add.reduceat(products, row_starts)
        error = sample_weights * (_sigmoid(logits) - target)
        loss = sample_weights @ (np.logaddexp(0, logits) - target * logits)
        np.multiply(error[row].repeat(row_sizes), value, out=products)
        gradient = np.append(np.bincount(column, products, vocab_size), error @ dense)
        return loss + penalties @ weights**2 / 2, scale * (
            gradient + penalties * weights
        )

    weights = scale * _minimize(
        loss_and_gradient, np.zeros(vocab_size + dense.shape[1])
    )
    dense_range = np.quantile(dense, [0, 1], axis=0) if len(dense) else np.zeros(2)
    return LinearModel(
        vocabulary, weights[:vocab_size], weights[vocab_size:], dense_range
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _balanced_class_weights(labels: np.ndarray) -> np.ndarray:
    half_count = np.count_nonzero(~np.isnan(labels)) / 2
    return sum(
        (labels == y) * half_count / max(np.count_nonzero(labels == y), 1)
        for y in (0, 1)
    )


def _select_word_features(
    words: WordCounts, labels: np.ndarray, min_evidence: float, min_lift: float
) -> np.ndarray:
    def log_likelihood(*counts: np.ndarray) -> np.ndarray:
        total = np.maximum(sum(counts), 1)
        return sum(count * np.log(np.maximum(count, 1) / total) for count in counts)

    width = words.word.max(initial=0) + 1
    neg, pos = (
        sum_by(words.word, np.int32(labels == y)[words.row], width) for y in (0, 1)
    )
    candidates = np.flatnonzero(neg + pos > 1)
    neg = neg[candidates].astype(np.int64)
    pos = pos[candidates].astype(np.int64)
    total_neg, total_pos = (np.count_nonzero(labels == y) for y in (0, 1))
    split_ll = log_likelihood(neg, pos) + log_likelihood(
        total_neg - neg, total_pos - pos
    )
    g_stat = 2 * (split_ll - log_likelihood(total_neg, total_pos))
    smoothing = 1 / max(total_neg + total_pos, 1)
    lift = (pos / max(total_pos, 1) + smoothing) / (neg / max(total_neg, 1) + smoothing)
    return candidates[
        g_stat >= np.where(lift >= min_lift, min_evidence, _STRONG_EVIDENCE_THRESHOLD)
    ]


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= (1 - _CONVERGENCE_TOLERANCE) * loss:
            break
        history = [*history[-9:], (direction, trial[1] - gradient)]
        params, (loss, gradient) = params + direction, trial
    return params
