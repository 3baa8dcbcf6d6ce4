"""A small causal self-attention language model over subword ids, with manual backpropagation in numpy.

A single masked attention layer maps a window of tokens to a distribution over subword classes. Within a class, a
subword's probability is proportional to its corpus frequency (Goodman, "Classes for Fast Maximum Entropy Training",
2001). This gives a normalized distribution over the whole vocabulary at a small fraction of a full softmax's cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fillbook.llm.words import counts_to_offsets, counts_to_group_ids, concat_ranges

# Sums of unshifted exponentials in this range are numerically safe in float32.
_SAFE_EXP_SUM_RANGE = (1e-12, 1e12)


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters. ``window`` is the context length; its first ``overlap`` tokens are context only in scoring."""

    width: int = 16
    window: int = 32
    overlap: int = 8
    classes: int = 64
    batch_windows: int = 96


class WindowBatch(NamedTuple):
    """A batch of windows. Position ``t`` predicts ``targets[t]`` from ``inputs[:t + 1]``; ``counted`` masks the loss."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray
    texts: np.ndarray


def iter_window_batches(
    tokens: np.ndarray,
    lengths: np.ndarray,
    config: ModelConfig,
    overlap: int,
    rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows in which each token of each text is scored exactly once.

    Windows are shuffled if ``rng`` is given; otherwise the first windows of all texts come first. Every text ends
    with the same EOS token, which also serves as the BOS token of the next. No window spans two texts.
    """
    stride = config.window - overlap
    steps = np.arange(config.window)
    bounds = counts_to_offsets(lengths)
    counts = np.maximum(-((overlap - lengths) // stride), 1)
    text_ids = counts_to_group_ids(counts)
    offsets = stride * concat_ranges(0, counts)
    order = (
        np.argsort(offsets > 0, kind="stable")
        if rng is None
        else rng.permutation(len(text_ids))
    )
    for start in range(0, len(order), config.batch_windows):
        window_ids = order[start : start + config.batch_windows]
        batch_text_ids = text_ids[window_ids]
        batch_offsets = offsets[window_ids, None]
        ends = bounds[batch_text_ids + 1, None]
        positions = bounds[batch_text_ids, None] + batch_offsets + steps
        loss_mask = (positions < ends) & ((batch_offsets == 0) | (steps >= overlap))
        positions = np.minimum(positions, ends - 1)
        yield WindowBatch(
            tokens[positions - 1], tokens[positions], loss_mask, batch_text_ids
        )


def assign_subword_classes(
    counts: np.ndarray, subwords: Sequence[bytes], classes: int
) -> np.ndarray:
    """Return the class id of each subword. Classes are lexicographic ranges of roughly equal total frequency."""
    order = np.array(sorted(range(len(subwords)), key=subwords.__getitem__))
    cumulative = counts_to_offsets(counts[order])
    class_ids = np.zeros(len(order), np.int64)
    start = 0
    for class_id in range(classes):
        class_ids[order[start:]] = class_id
        cutoff = cumulative[start] + (cumulative[-1] - cumulative[start]) / (
            classes - class_id
        )
        start = min(
            max(np.searchsorted(cumulative, cutoff, "right") - 1, start + 1), len(order)
        )
    return class_ids


class AttentionModel:
    """Language model for a corpus in which ``subwords[i]`` occurs ``counts[i]`` times.

    It is initialized to that unigram distribution. All parameters are views into the flat ``weights`` array.
    """

    def __init__(
        self,
        counts: np.ndarray,
        subwords: Sequence[bytes],
        config: ModelConfig,
        seed: int = 0,
    ):
        self.shape = config
        self._class_of = assign_subword_classes(counts, subwords, config.classes)
        smoothed = counts + 0.1
        class_counts = np.bincount(self._class_of, smoothed)
        self._log_share = np.log(smoothed / class_counts[self._class_of])
        self._shapes = {
            "positions": (config.window, config.width),
            "query": (config.width, config.width),
            "key": (config.width, config.width),
            "value": (config.width, config.width),
            "output": (config.width, len(class_counts)),
            "bias": (len(class_counts),),
            "embeddings": (len(counts), config.width),
        }
        self._bounds = counts_to_offsets(
            [np.prod(shape) for shape in self._shapes.values()]
        )
        self.weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, self._bounds[-1])
            .astype(np.float32)
        )
        params = self.parts(self.weights)
        params["value"][:], params["output"][:] = np.eye(config.width), 0
        params["bias"][:] = np.log(class_counts / class_counts.mean())

    def parts(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return the named parameters as views into ``weights``."""
        layout = zip(self._shapes.items(), self._bounds, self._bounds[1:])
        return {
            name: weights[start:end].reshape(shape)
            for (name, shape), start, end in layout
        }

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text."""
        totals = np.zeros(len(lengths))
        params = self.parts(self.weights)
        for batch in iter_window_batches(
            tokens, lengths, self.shape, self.shape.overlap
        ):
            n_context = batch.counted.any(axis=0).argmax()
            targets = batch.targets[:, n_context:].ravel()
            hidden = _Attention(params, batch.inputs, n_context).hidden
            scores = _Softmax(
                params, hidden, self._class_of.take(targets)
            ).log_chances() + self._log_share.take(targets)
            np.add.at(
                totals,
                batch.texts,
                _row_sums(
                    scores.reshape(len(batch.texts), -1) * batch.counted[:, n_context:]
                ),
            )
        return totals

    def gradients(
        self, params: dict[str, np.ndarray], batch: WindowBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(dense gradient, embedding row ids, embedding row gradients)`` for the batch's summed loss."""
        attention = _Attention(params, batch.inputs)
        grads = {}
        softmax = _Softmax(
            params, attention.hidden, self._class_of.take(batch.targets.ravel())
        )
        d_inputs = attention.backward(
            softmax.backward(batch.counted.ravel(), grads), grads
        )
        order = np.argsort(
            batch.inputs.ravel().astype(np.min_scalar_type(len(self._class_of))),
            kind="stable",
        )
        rows = batch.inputs.take(order)
        group_starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        dense_grad = np.concatenate(
            [grads[name].ravel() for name in self._shapes if name in grads]
        )
        return (
            dense_grad,
            rows[group_starts],
            np.add.reduceat(d_inputs.take(order, axis=0), group_starts),
        )


class _Attention:
    """Masked self-attention layer with a residual connection, applied to a batch of windows.

    The matrix products are reassociated so that the inputs serve directly as keys and values: the key matrix is folded
    into the queries. The value matrix and normalization are applied after the weighted sum, where rows are narrower.
    """

    def __init__(
        self, params: dict[str, np.ndarray], tokens: np.ndarray, n_context: int = 0
    ):
        """Run the forward pass. The first ``n_context`` positions are only attended to and get no ``hidden`` row."""
        window, width = params["positions"].shape
        self._parts, self._scale = params, width**-0.5
        self._affinity = params["query"] @ params["key"].T * self._scale
        self._inputs = params["embeddings"].take(tokens, axis=0)
        self._inputs += params["positions"]
        query_inputs = np.ascontiguousarray(self._inputs[:, n_context:])
        mask = np.tri(window, dtype=query_inputs.dtype)[n_context:]
        self._queries = _project(query_inputs, self._affinity)
        self._odds, totals = _stable_exp_and_sums(
            self._queries, self._inputs.mT, np.ones_like(mask[0]), mask
        )
        self._norms = 1 / totals[..., None]
        self._mixed = self._odds @ self._inputs
        self._mixed *= self._norms
        self.hidden = _flatten_to_rows(
            query_inputs + _project(self._mixed, params["value"])
        )

    def backward(
        self, d_hidden: np.ndarray, grads: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Store the parameter gradients in ``grads`` and return the gradient with respect to the inputs."""
        d_sums = _project(d_hidden.reshape(self._inputs.shape), self._parts["value"].T)
        d_sums *= self._norms
        d_scores = d_sums @ self._inputs.mT
        d_scores -= _row_sums(d_sums * self._mixed)[..., None]
        d_scores *= self._odds
        d_queries = _flatten_to_rows(d_scores @ self._inputs)
        d_inputs = d_queries @ self._affinity.T
        for d_branch in (d_hidden, d_scores.mT @ self._queries, self._odds.mT @ d_sums):
            d_inputs += _flatten_to_rows(d_branch)
        d_affinity = _flatten_to_rows(self._inputs).T @ d_queries * self._scale
        grads["query"], grads["key"] = (
            d_affinity @ self._parts["key"],
            d_affinity.T @ self._parts["query"],
        )
        grads["value"] = _flatten_to_rows(self._mixed).T @ d_hidden
        grads["positions"] = d_inputs.reshape(self._inputs.shape).sum(axis=0)
        return d_inputs


class _Softmax:
    """Softmax output layer that computes the probability of each hidden row's target class.

    The exponentiated logits are the model's widest matrix, so bias and normalization are applied to the other operands.
    """

    def __init__(
        self, params: dict[str, np.ndarray], hidden: np.ndarray, classes: np.ndarray
    ):
        self._output = params["output"]
        self._hidden = hidden
        self._classes = classes
        self._priors = np.exp(params["bias"])
        self._odds, self._totals = _stable_exp_and_sums(
            hidden, self._output, self._priors
        )
        self._cells = np.arange(0, self._odds.size, len(self._priors)) + classes

    def log_chances(self) -> np.ndarray:
        probs = (
            self._odds.take(self._cells)
            * self._priors.take(self._classes)
            / self._totals
        )
        return np.log(np.maximum(probs, np.finfo(probs.dtype).tiny))

    def backward(
        self, loss_mask: np.ndarray, grads: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Store the parameter gradients for the rows in ``loss_mask`` in ``grads`` and return the input gradient."""
        self._odds.ravel()[self._cells] -= self._totals / self._priors.take(
            self._classes
        )
        norms = loss_mask / self._totals
        grads["output"] = (
            self._odds.T @ (self._hidden * norms[:, None])
        ).T * self._priors
        grads["bias"] = norms @ self._odds * self._priors
        return self._odds @ (self._output * self._priors).T * norms[:, None]


class Trainer:
    """Trains a copy of a model's weights, using Adam for dense parameters and row-wise Adagrad for embeddings."""

    def __init__(self, model: AttentionModel, rate: float):
        self.weights = model.weights.copy()
        self.tokens = 0
        self._model = model
        self._rate = rate
        self._steps = 0
        self._parts = model.parts(self.weights)
        self._mean, self._square = np.zeros(
            (2, self.weights.size - self._parts["embeddings"].size), np.float32
        )
        self._row_squares = np.ones(len(self._parts["embeddings"]), np.float32)
        # At the full learning rate, attention collapses onto one position before the values become informative.
        self._rates = np.full_like(self.weights, rate)
        for name in ("query", "key"):
            model.parts(self._rates)[name] /= 20

    def learn(
        self, tokens: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train on the given texts, taking one optimizer step per batch of windows."""
        self.tokens += len(tokens)
        for batch in iter_window_batches(tokens, lengths, self._model.shape, 0, rng):
            d_dense, rows, d_embeddings = self._model.gradients(self._parts, batch)
            self._steps += 1
            self._mean += (d_dense - self._mean) / min(self._steps, 10)
            self._square += (d_dense**2 - self._square) / min(self._steps, 200)
            self.weights[: len(d_dense)] -= (
                self._rates[: len(d_dense)]
                * self._mean
                / (np.sqrt(self._square) + 1e-3)
            )
            self._row_squares[rows] = sum_squares = self._row_squares.take(
                rows
            ) + _row_sums(d_embeddings**2)
            d_embeddings *= (100 * self._rate / np.sqrt(sum_squares))[:, None]
            self._parts["embeddings"][rows] = (
                self._parts["embeddings"].take(rows, axis=0) - d_embeddings
            )


def _stable_exp_and_sums(
    left: np.ndarray,
    right: np.ndarray,
    weights: np.ndarray,
    mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the masked ``exp(left @ right)``, up to a per-row scale factor, and the weighted sum of each row.

    Subtracting the row maximum doubles the cost, so it is done only when the sums fall outside the safe range.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        exp_logits = left @ right
        np.exp(exp_logits, out=exp_logits)
        if mask is not None:
            exp_logits *= mask
        totals = _flatten_to_rows(exp_logits) @ weights
    if (
        not _SAFE_EXP_SUM_RANGE[0]
        < totals.min()
        <= totals.max()
        < _SAFE_EXP_SUM_RANGE[1]
    ):
        logits = left @ right if mask is None else np.where(mask, left @ right, -np.inf)
        exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
        totals = _flatten_to_rows(exp_logits) @ weights
    return exp_logits, totals.reshape(exp_logits.shape[:-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis. For short rows, a matrix product is several times faster than ``sum``."""
    return (_flatten_to_rows(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        values.shape[:-1]
    )


def _flatten_to_rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _project(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_flatten_to_rows(values) @ matrix).reshape(values.shape)
