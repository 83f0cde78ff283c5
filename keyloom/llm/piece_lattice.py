"""Subword segmentation lattices over a fixed vocabulary, marginalized with the forward algorithm."""

import base64
import os
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from keyloom.functions.buffers import get_bytes_and_offsets
from keyloom.llm.words import offsets_to_run_ids

_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


class Vocabulary:
    """Byte-level subword pieces stored in a trie. Every single byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
            )
        )
        self.longest = max(map(len, self.pieces))
        # Pieces are numbered first, so a node is a complete piece if its ID is less than the vocabulary size.
        nodes = dict.fromkeys(
            [
                *self.pieces,
                *(piece[:end] for piece in self.pieces for end in range(2, len(piece))),
            ]
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(nodes)}
        self._steps = pd.Index(
            [node_ids.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in nodes]
        )

    @classmethod
    def from_ranks(cls, path: str | None = None) -> "Vocabulary":
        """Load a tiktoken rank file. Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY))
        return cls(
            base64.b64decode(line.split()[0])
            for line in file.read_bytes().splitlines()
            if line.strip()
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece ID of every match in ``data`` that ends at or before ``limits[start]``."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = data.astype(np.int64)
        length = 1
        matches = [(starts, starts + 1, nodes)]
        while len(starts):
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = self._steps.get_indexer(
                nodes[in_bounds] * 256 + data[starts + length]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            is_piece = nodes < len(self.pieces)
            matches.append(
                (starts[is_piece], starts[is_piece] + length, nodes[is_piece])
            )
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))


class Lattice:
    """Segmentation lattice for a batch of words, with one state per byte boundary and one arc per matching piece."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = get_bytes_and_offsets(words)
        data = data[offsets[0] : offsets[-1]]
        offsets = (offsets - offsets[0]).astype(np.int32)
        word_ids = offsets_to_run_ids(offsets).astype(np.int32)
        starts, ends, self.pieces = vocabulary.occurrences(data, offsets[1:][word_ids])
        self.words = word_ids[starts]
        self._tails, self._heads = starts + self.words, ends + self.words
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))
        self._n_states = len(data) + len(words)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood over all segmentations, per word and column of piece probabilities."""
        return self._sweep(self._tails, self._heads, self._firsts, log_probabilities)[
            self._lasts
        ]

    def last_states(
        self, log_probabilities: np.ndarray, initial_scores: np.ndarray, count: int
    ) -> np.ndarray:
        """Resume the forward pass and return the scores of each word's last ``count`` states.

        ``initial_scores`` holds the forward scores of each word's first states. Both it and the result are indexed
        by word, state and column of piece probabilities.
        """
        forward = self._sweep(
            self._tails, self._heads, self._firsts, log_probabilities, initial_scores
        )
        return forward[self._lasts[:, None] + np.arange(1 - count, 1)]

    def arc_posteriors(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each arc's posterior probability by forward-backward, given one column of piece probabilities."""
        forward = self._sweep(self._tails, self._heads, self._firsts, log_probabilities)
        backward = self._sweep(self._heads, self._tails, self._lasts, log_probabilities)
        arc_scores = (
            forward[self._tails]
            + log_probabilities[self.pieces]
            + backward[self._heads]
        )
        return np.exp(arc_scores - forward[self._lasts][self.words])

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        start_states: np.ndarray,
        log_weights: np.ndarray,
        initial_scores: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log of the total path weight from a word's start state to each state, vectorized over words."""
        depths = np.abs(targets - start_states[self.words])
        order = np.argsort(depths << 32 | targets, kind="stable")
        state_scores = np.zeros((self._n_states, *log_weights.shape[1:]))
        if initial_scores is not None:
            state_scores[start_states[:, None] + np.arange(initial_scores.shape[1])] = (
                initial_scores
            )
            order = order[depths[order] >= initial_scores.shape[1]]
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        arc_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        level_offsets = np.flatnonzero(
            np.diff(depths[order[arc_offsets[:-1]]], prepend=-1, append=-1)
        )
        for start, end in pairwise(level_offsets.tolist()):
            arcs = slice(arc_offsets[start], arc_offsets[end])
            path_scores = state_scores.take(sources[arcs], axis=0) + log_weights.take(
                pieces[arcs], axis=0
            )
            state_scores[targets[arc_offsets[start:end]]] = np.logaddexp.reduceat(
                path_scores, arc_offsets[start:end] - arcs.start
            )
        return state_scores
