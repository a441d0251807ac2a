"""Vectorized marginalization over all segmentations of words into subword vocabulary pieces."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import sentencepiece


class PieceTrie:
    """A trie of byte-string pieces. All single bytes are included so that any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # State 0 is the empty prefix. The (state, byte) transition at index i leads to state i + 1.
        self._steps = pd.Index(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[states[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )
        self._piece_of_prefix = dict(zip(prefixes, self._piece_at.tolist()))

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceTrie:
        """Build a trie from the lowercase pieces of a SentencePiece model, ignoring its scores and merges."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = (
            piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            for piece in model.id_to_piece(regular_ids)
        )
        return cls(piece.encode() for piece in pieces if piece == piece.lower())

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, int, np.ndarray]]:
        """Yield (word indices, start, end, piece ids) for the matches at each byte span, ordered by start."""
        lengths = np.diff(offsets)
        remaining_words = np.arange(len(lengths))
        for start in range(lengths.max(initial=0)):
            words = remaining_words = remaining_words[lengths[remaining_words] > start]
            states = np.zeros(len(words), np.int64)
            for end in itertools.count(start + 1):
                states = (
                    self._steps.get_indexer(
                        states << 8 | data[offsets[words] + end - 1]
                    )
                    + 1
                )
                pieces = self._piece_at[states]
                yield words[pieces >= 0], start, end, pieces[pieces >= 0]
                can_extend = (states > 0) & (lengths[words] > end)
                if not can_extend.any():
                    break
                words = words[can_extend]
                states = states[can_extend]

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return the positions in ``data`` that no piece spans, which are boundaries in every segmentation."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        max_ends = np.zeros(len(data) + 1, np.int64)
        for length in itertools.count(1):
            if not len(starts):
                return np.flatnonzero(
                    np.maximum.accumulate(max_ends[:-1]) == np.arange(len(data))
                )
            states = (
                self._steps.get_indexer(states << 8 | data[starts + length - 1]) + 1
            )
            matched = starts[self._piece_at[states] >= 0]
            max_ends[matched + 1] = matched + length
            can_extend = (states > 0) & (starts + length < len(data))
            starts = starts[can_extend]
            states = states[can_extend]

    def log_likelihood(self, word: bytes, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute one word's log-likelihood like ``Lattice``, but byte by byte, in memory independent of its length."""
        log_alpha = {0: np.zeros(log_probabilities.shape[1:])}
        for start in range(len(word)):
            prefix_score = log_alpha.pop(start)
            end = start + 1
            while (
                end <= len(word)
                and (piece := self._piece_of_prefix.get(word[start:end])) is not None
            ):
                if piece >= 0:
                    log_alpha[end] = np.logaddexp(
                        log_alpha.get(end, -np.inf),
                        prefix_score + log_probabilities[piece],
                    )
                end += 1
        return log_alpha[len(word)]


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray):
        self._first = offsets[:-1] + np.arange(len(offsets) - 1)
        self._last = self._first + np.diff(offsets)
        self._nodes = len(data) + len(self._first)
        self._edges = list(trie.matches(data, offsets))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, per column of ``log_probabilities``."""
        return self._forward(log_probabilities)[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighting each segmentation by its posterior."""
        log_alpha = self._forward(log_probabilities)
        log_beta = np.full(self._nodes, -np.inf)
        log_beta[self._last] = np.log(word_counts) - log_alpha[self._last]
        counts = np.zeros(len(log_probabilities))
        for words, start, end, pieces in reversed(self._edges):
            source = self._first[words] + start
            suffix_scores = log_probabilities[pieces] + log_beta[source + (end - start)]
            np.add.at(counts, pieces, np.exp(log_alpha[source] + suffix_scores))
            log_beta[source] = np.logaddexp(log_beta[source], suffix_scores)
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_alpha = np.full((self._nodes, *log_probabilities.shape[1:]), -np.inf)
        log_alpha[self._first] = 0
        for words, start, end, pieces in self._edges:
            first = self._first[words]
            log_alpha[first + end] = np.logaddexp(
                log_alpha[first + end],
                log_alpha[first + start] + log_probabilities[pieces],
            )
        return log_alpha
