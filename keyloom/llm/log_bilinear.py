"""A log-bilinear network over symbol IDs (Mnih and Teh, ICML 2012) with a class-factored output layer.

The predicted vector is the sum of the context embeddings, each scaled by its position weights. An output's logit
is the dot product of its embedding with that vector, plus its bias. Symbols are assigned to contiguous classes,
and P(symbol) = P(class) P(symbol | class). Both factors are trained with noise-contrastive estimation (NCE) and
normalised exactly at scoring time, at the cost of two small matrix multiplications.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from keyloom.llm.words import sizes_to_offsets, concat_ranges

_BATCH_SIZE = 2048
_NOISE_SAMPLES = 4
_NOISE_TABLE_SIZE = 1 << 14
_LEARNING_RATE = 0.2
_INIT_SCALE = 0.1

# Size of a group of same-class examples that share noise samples, which turns most of the work into matrix products.
_TEAM = 16

# Number of examples whose logits fit in a per-core CPU cache.
_ROWS_IN_CACHE = 1024


class LogBilinear:
    """A log-bilinear network that stores all weights in one flat ``parameters`` array to simplify replica averaging."""

    def __init__(self, masses: np.ndarray, dimensions: int, context: int, seed: int):
        """Initialise the network to predict symbols in proportion to their positive ``masses``, for any context."""
        if dimensions < 2 or dimensions % 2 or context < 1:
            raise ValueError(
                "dimensions must be positive and even, and context positive"
            )
        self.n_symbols = len(masses)
        self.dimensions = dimensions
        self.context = context
        self.classes = classes = _assign_frequency_classes(masses)
        self._members = np.bincount(classes)
        self._firsts = sizes_to_offsets(self._members)
        class_probs = np.bincount(classes, masses) / masses.sum()
        slots = np.ceil(class_probs * _NOISE_TABLE_SIZE).astype(np.int64)
        self._noise_classes = np.repeat(np.arange(len(slots)), slots)
        noise_probs = np.append(1 / self._members[classes], slots / slots.sum())
        self._log_noise = np.log(_NOISE_SAMPLES * noise_probs).astype(np.float32)
        self.parameters = np.zeros(
            sum(math.prod(shape) for shape in self._shapes()), np.float32
        )
        inputs, positions, outputs, biases = self._parts(self.parameters)
        self._pair_numbers = np.arange(outputs.size // 2).reshape(len(outputs), -1)
        inputs[:] = np.random.default_rng(seed).normal(0, _INIT_SCALE, inputs.shape)
        positions[:] = 1
        biases[:] = np.log(
            np.append(masses / masses.sum() / class_probs[classes], class_probs)
        )

    @property
    def start(self) -> int:
        """The start-of-text input symbol, used to pad contexts."""
        return self.n_symbols

    def _shapes(self) -> list[tuple[int, ...]]:
        n_outputs = self.n_symbols + len(self._members)
        return [
            (self.n_symbols + 1, self.dimensions),
            (self.context, self.dimensions),
            (n_outputs, self.dimensions),
            (n_outputs,),
        ]

    def _parts(self, flat: np.ndarray) -> "_Parts":
        ends = np.cumsum([math.prod(shape) for shape in self._shapes()])
        return _Parts(*map(np.reshape, np.split(flat, ends[:-1]), self._shapes()))

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its row of ``contexts``."""
        inputs, positions, outputs, biases = self._parts(self.parameters)
        classes = self.classes.take(targets)
        class_order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(
            classes[class_order], np.arange(len(self._members) + 1)
        )
        contexts = contexts.take(class_order, axis=0)
        member_ids = (targets - self._firsts.take(classes)).take(class_order)
        log_probs = np.empty(len(targets))
        all_classes = slice(self.n_symbols, None)
        for class_id, (start, end) in enumerate(pairwise(bounds.tolist())):
            members = slice(self._firsts[class_id], self._firsts[class_id + 1])
            for block_start in range(start, end, _ROWS_IN_CACHE):
                rows = slice(block_start, min(block_start + _ROWS_IN_CACHE, end))
                predicted = np.einsum(
                    "bcd,cd->bd", inputs.take(contexts[rows], axis=0), positions
                ).T
                class_log_probs = _log_softmax(
                    outputs[all_classes] @ predicted, biases[all_classes], class_id
                )
                member_log_probs = _log_softmax(
                    outputs[members] @ predicted, biases[members], member_ids[rows]
                )
                log_probs[class_order[rows]] = class_log_probs + member_log_probs
        return log_probs

    def fit(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        grad_squares: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad pass over the examples, accumulating squared gradients into ``grad_squares`` in place."""
        groups = self._teams(targets)
        n_batches = math.ceil(groups.size / _BATCH_SIZE)
        # Specify the dtype explicitly: an unpickled array carries a copy of it, which disables np.add.at's fast path.
        gradient, scale = np.empty((2, len(self.parameters)), np.float32)
        weights = self._parts(self.parameters)
        grads = self._parts(gradient)
        for batch_index in rng.permutation(n_batches):
            # Striding stratifies each batch by class and draws its examples from across the texts.
            rows = groups[batch_index::n_batches]
            batch = _Batch(contexts.take(rows, axis=0), targets.take(rows), rows >= 0)
            gradient.fill(0)
            self._add_gradient(
                batch, self._contrasts(batch.targets[:, 0], rng), weights, grads
            )
            grad_squares += np.square(gradient, out=scale)
            gradient *= _LEARNING_RATE
            gradient /= np.sqrt(grad_squares, out=scale)
            self.parameters += gradient

    def _teams(self, targets: np.ndarray) -> np.ndarray:
        """Group example indices into rows with the same target class, padding incomplete rows with -1."""
        classes = self.classes.take(targets)
        sizes = np.bincount(classes)
        bounds = sizes_to_offsets(sizes + -sizes % _TEAM)
        indices = np.full(bounds[-1], -1)
        indices[concat_ranges(bounds[:-1], sizes)] = np.argsort(classes, kind="stable")
        return indices.reshape(-1, _TEAM)

    def _contrasts(self, targets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return output IDs per target: its class, noise symbols from that class, then noise classes by frequency."""
        classes = self.classes[targets, None].astype(np.int64)
        shape = (len(targets), _NOISE_SAMPLES)
        noise_symbols = self._firsts[classes] + rng.integers(
            self._members[classes], size=shape
        )
        noise_classes = rng.choice(self._noise_classes, shape)
        return np.hstack(
            [self.n_symbols + classes, noise_symbols, self.n_symbols + noise_classes]
        )

    def _add_gradient(
        self,
        batch: "_Batch",
        candidates: np.ndarray,
        weights: "_Parts",
        grads: "_Parts",
    ) -> None:
        """Accumulate into ``grads`` the gradient of the NCE log-likelihood for the targets and their classes."""
        embeddings = weights.inputs.take(batch.contexts, axis=0)
        offsets = weights.biases - self._log_noise
        target_vecs = weights.outputs.take(batch.targets, axis=0)
        candidate_vecs = weights.outputs.take(candidates, axis=0)
        predicted = np.einsum("tmcd,cd->tmd", embeddings, weights.positions)
        target_errors = (
            _sigmoid(
                -np.einsum("tmd,tmd->tm", target_vecs, predicted)
                - offsets[batch.targets]
            )
            * batch.present
        )
        errors = -_sigmoid(candidate_vecs @ predicted.mT + offsets[candidates, None])
        errors[:, 0] += 1
        errors *= batch.present[:, None]
        pred_grad = errors.mT @ candidate_vecs + np.einsum(
            "tm,tmd->tmd", target_errors, target_vecs
        )
        self._add_rows(
            grads.inputs,
            batch.contexts,
            np.einsum("tmd,cd->tmcd", pred_grad, weights.positions, order="C"),
        )
        self._add_rows(
            grads.outputs,
            batch.targets,
            np.einsum("tm,tmd->tmd", target_errors, predicted),
        )
        self._add_rows(grads.outputs, candidates, errors @ predicted)
        grads.positions[:] += np.einsum("tmcd,tmd->cd", embeddings, pred_grad)
        np.add.at(
            grads.biases,
            np.append(batch.targets, candidates),
            np.append(target_errors, errors.sum(axis=2)),
        )

    def _add_rows(
        self, table: np.ndarray, rows: np.ndarray, values: np.ndarray
    ) -> None:
        """Scatter-add ``values`` into ``table[rows]``, accumulating over duplicate row indices.

        Flat indices use numpy's fast path, and viewing each pair of floats as one complex number halves their count.
        """
        flat_indices = self._pair_numbers.take(rows, axis=0)
        np.add.at(
            table.view(np.complex64).reshape(-1),
            flat_indices.ravel(),
            values.view(np.complex64).ravel(),
        )


class _Batch(NamedTuple):
    """Examples indexed by group and member. The ``present`` mask is false for padding in incomplete groups."""

    contexts: np.ndarray
    targets: np.ndarray
    present: np.ndarray


class _Parts(NamedTuple):
    """Views into one flat array. In ``outputs`` and ``biases``, class entries follow symbol entries."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray


def _assign_frequency_classes(masses: np.ndarray) -> np.ndarray:
    """Assign each symbol to a class, placing frequent symbols in small classes.

    Normalising a token requires one logit per class and one per member of its own class. The expected number of
    logits is minimised when the square roots of the member probabilities sum to one in each class.
    """
    sqrt_probs = np.sqrt(masses / masses.sum())
    return np.unique(np.floor(np.cumsum(sqrt_probs) - sqrt_probs), return_inverse=True)[
        1
    ].astype(np.uint16)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _log_softmax(
    logits: np.ndarray, biases: np.ndarray, target_rows: np.ndarray | int
) -> np.ndarray:
    """Add ``biases`` and return the column-wise log-softmax at ``target_rows``. Overwrites ``logits``."""
    logits += biases[:, None]
    logits -= logits.max(axis=0)
    return logits[target_rows, np.arange(logits.shape[1])] - np.log(
        np.exp(logits, out=logits).sum(axis=0)
    )
