"""A bidirectional LSTM in NumPy that labels each text block using the whole page as context."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
    segment_sums,
)
from tillflow.llm.html_blocks import Block

_NUM_BUCKETS = 1 << 16
_PATH_WIDTH = 16
_WORD_WIDTH = 8
_MEASURES = 8
_STATE_WIDTH = 24
_DIRECTIONS = np.arange(2)[:, None]


@dataclass(frozen=True, eq=False)
class HashedBags:
    """One bag of tokens per block, stored as hash bucket indices."""

    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> HashedBags:
        encoded = tokens.dictionary_encode()
        vocab = (
            pc.utf8_lower(encoded.dictionary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return cls(
            (np.fromiter(map(zlib.crc32, vocab), np.int64) % _NUM_BUCKETS)[
                encoded.indices.to_numpy()
            ],
            offsets,
        )


@dataclass(frozen=True, eq=False)
class BlockFeatures:
    """Input features for a batch of pages. ``offsets`` marks where each page's blocks start."""

    paths: HashedBags
    words: HashedBags
    measures: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> BlockFeatures:
        blocks = [block for page in pages for block in page]
        paths = pa.array(
            [path for page in pages for path in _extract_path_features(page)],
            pa.large_list(pa.large_string()),
        )
        return cls(
            HashedBags.of(paths.flatten(), list_offsets(paths)),
            HashedBags.of(
                *split_words(
                    pa.array([block.text for block in blocks], pa.large_string())
                )
            ),
            np.array(
                [row for page in pages for row in _extract_numeric_features(page)],
                np.float32,
            ).reshape(-1, _MEASURES),
            lengths_to_offsets([len(page) for page in pages]),
        )

    def steps(self) -> Iterator[np.ndarray]:
        """Yield each time step's forward and backward block indices for the pages still active, longest first."""
        lengths = np.diff(self.offsets)
        order = np.argsort(-lengths, kind="stable")
        endpoints = np.stack([self.offsets[order], self.offsets[order + 1] - 1])
        for step, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        ):
            yield endpoints[:, :n_active] + [[step], [-step]]

    def word_shares(self) -> np.ndarray:
        return (1 / np.maximum(np.diff(self.words.offsets), 1)).astype(np.float32)[
            :, None
        ]


def _extract_path_features(page: Sequence[Block]) -> Iterator[list[str]]:
    """Yield each block's path tokens, plus a token for its own tag.

    On pages with more than two containers, path tokens shared by every block are dropped.
    """
    has_many_containers = len({block.element.container for block in page}) > 2
    shared = (
        set(page[0].element.path).intersection(*(block.element.path for block in page))
        if has_many_containers
        else ()
    )
    for block in page:
        yield [
            *(token for token in block.element.path if token not in shared),
            f"/{block.element.block.tag}",
        ]


def _extract_numeric_features(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's numeric features.

    They cover its length, link density and final punctuation, its containers' share of the page's
    non-link text, and its DOM position relative to the previous block.
    """
    own_chars = Counter()
    chars_with_children = Counter()
    for block in page:
        container = block.element.container
        non_link_chars = len(block.text) * (1 - block.link_share)
        own_chars[container] += non_link_chars
        chars_with_children[container] += non_link_chars
        chars_with_children[container.outer] += non_link_chars
    total_chars = max(own_chars.total(), 1)
    max_chars = max(own_chars.values(), default=0)
    prev_container = None
    for block in page:
        container = block.element.container
        yield (
            min(math.log(len(block.text)) / 3, 2.5) - 1,
            block.link_share,
            block.text[-1] in ".!?",
            own_chars[container] / total_chars,
            own_chars[container] == max_chars,
            chars_with_children[container.outer] / total_chars,
            container is prev_container,
            (
                max(-2, min(container.depth - prev_container.depth, 2)) / 2
                if prev_container
                else 0
            ),
        )
        prev_container = container


class BlockLabeller:
    """Classifies blocks from their summed path embeddings, mean word embedding and numeric features."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        # Embeddings are zero-initialized, so tokens unseen in training contribute nothing.
        self.weights = {
            "paths": np.zeros((_NUM_BUCKETS, _PATH_WIDTH), np.float32),
            "words": np.zeros((_NUM_BUCKETS, _WORD_WIDTH), np.float32),
            "input": init_weights(
                2, _PATH_WIDTH + _WORD_WIDTH + _MEASURES + 1, 4 * _STATE_WIDTH
            ),
            "recurrent": init_weights(2, _STATE_WIDTH, 4 * _STATE_WIDTH),
            "output": init_weights(2, _STATE_WIDTH, 1),
        }

    def log_odds(self, features: BlockFeatures) -> np.ndarray:
        """Return the log odds that each block is main text."""
        return (
            self._states(self._inputs(features), features) @ self.weights["output"]
        ).sum(axis=(0, 2))

    def fit(
        self,
        batches: Sequence[tuple[BlockFeatures, np.ndarray]],
        epochs: int,
        learning_rate: float = 0.03,
        seed: int = 0,
    ) -> None:
        """Minimize the cross-entropy loss with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        moments = {
            name: (np.zeros_like(weight), np.zeros_like(weight))
            for name, weight in self.weights.items()
        }
        schedule = [
            batches[i] for _ in range(epochs) for i in rng.permutation(len(batches))
        ]
        for step, (features, labels) in enumerate(schedule, 1):
            step_size = (
                learning_rate
                * (1 - (step - 1) / len(schedule))
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, (rows, gradient) in self.gradients(features, labels).items():
                exp_avg, exp_avg_sq = moments[name]
                exp_avg[rows] = 0.9 * exp_avg[rows] + 0.1 * gradient
                exp_avg_sq[rows] = 0.99 * exp_avg_sq[rows] + 0.01 * gradient**2
                # A large epsilon prevents overfitting to rare words, whose gradients are tiny.
                self.weights[name][rows] -= (
                    step_size * exp_avg[rows] / (np.sqrt(exp_avg_sq[rows]) + 1e-4)
                )

    def gradients(
        self, features: BlockFeatures, labels: np.ndarray
    ) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Backpropagate the mean cross-entropy and return each weight array's affected rows and their gradients."""
        inputs, tape = self._inputs(features), []
        states = self._states(inputs, features, tape)
        d_logits = (
            _sigmoid((states @ self.weights["output"]).sum(axis=0)) - labels[:, None]
        ) / len(labels)
        d_states = d_logits * self.weights["output"].mT
        d_all_preacts = np.zeros((2, len(inputs), 4 * _STATE_WIDTH), inputs.dtype)
        d_recurrent = np.zeros_like(self.weights["recurrent"])
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(features.offsets) - 1, _STATE_WIDTH), inputs.dtype
        )
        for (
            block_indices,
            prev_state,
            prev_cell,
            gates,
            candidate,
            cell_tanh,
        ) in reversed(tape):
            n_active = block_indices.shape[1]
            input_gate, forget_gate, output_gate = _split_gates(gates)
            d_state = d_state_next[:, :n_active] + d_states[_DIRECTIONS, block_indices]
            d_cell = d_cell_next[:, :n_active] + d_state * output_gate * (
                1 - cell_tanh**2
            )
            d_gates = (
                np.concatenate(
                    [d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh],
                    axis=2,
                )
                * gates
                * (1 - gates)
            )
            d_preacts = np.concatenate(
                [d_gates, d_cell * input_gate * (1 - candidate**2)], axis=2
            )
            d_all_preacts[_DIRECTIONS, block_indices] = d_preacts
            d_recurrent += prev_state.mT @ d_preacts
            d_state_next[:, :n_active], d_cell_next[:, :n_active] = (
                d_preacts @ self.weights["recurrent"].mT,
                d_cell * forget_gate,
            )
        d_inputs = (d_all_preacts @ self.weights["input"].mT).sum(axis=0)
        d_paths, d_words, _ = np.split(
            d_inputs, [_PATH_WIDTH, _PATH_WIDTH + _WORD_WIDTH], axis=1
        )
        return {
            "paths": _sum_by_bucket(features.paths, d_paths),
            "words": _sum_by_bucket(features.words, d_words * features.word_shares()),
            "input": (slice(None), inputs.T @ d_all_preacts),
            "recurrent": (slice(None), d_recurrent),
            "output": (slice(None), states.mT @ d_logits),
        }

    def _inputs(self, features: BlockFeatures) -> np.ndarray:
        paths, words = features.paths, features.words
        return np.hstack(
            [
                segment_sums(
                    self.weights["paths"].take(paths.buckets, axis=0), paths.offsets
                ),
                segment_sums(
                    self.weights["words"].take(words.buckets, axis=0), words.offsets
                )
                * features.word_shares(),
                features.measures,
                np.ones((len(features.measures), 1), np.float32),
            ]
        )

    def _states(
        self, inputs: np.ndarray, features: BlockFeatures, tape: list | None = None
    ) -> np.ndarray:
        """Return each block's hidden state in both directions. ``tape`` records activations for backpropagation."""
        projected_inputs = inputs @ self.weights["input"]
        states = np.zeros((2, len(inputs), _STATE_WIDTH), inputs.dtype)
        state = cell = np.zeros(
            (2, len(features.offsets) - 1, _STATE_WIDTH), inputs.dtype
        )
        for block_indices in features.steps():
            prev_state = state[:, : block_indices.shape[1]]
            prev_cell = cell[:, : block_indices.shape[1]]
            preacts = (
                projected_inputs[_DIRECTIONS, block_indices]
                + prev_state @ self.weights["recurrent"]
            )
            gates = _sigmoid(preacts[..., :-_STATE_WIDTH])
            candidate = np.tanh(preacts[..., -_STATE_WIDTH:])
            input_gate, forget_gate, output_gate = _split_gates(gates)
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            states[_DIRECTIONS, block_indices] = state = output_gate * cell_tanh
            if tape is not None:
                tape.append(
                    (block_indices, prev_state, prev_cell, gates, candidate, cell_tanh)
                )
        return states


def _sum_by_bucket(
    bags: HashedBags, block_gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.flatnonzero(np.bincount(bags.buckets))
    block_indices = offsets_to_segment_ids(bags.offsets)
    return rows, np.stack(
        [
            np.bincount(bags.buckets, column[block_indices])[rows]
            for column in block_gradients.T
        ],
        axis=1,
    )


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        gates[..., :_STATE_WIDTH],
        gates[..., _STATE_WIDTH:-_STATE_WIDTH],
        gates[..., -_STATE_WIDTH:],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
