"""Utilities for ragged arrays: variable-length segments stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        totals[non_empty] = np.add.reduceat(
            values, offsets[non_empty], dtype=totals.dtype
        )
    return totals


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit keys. Several times faster if they differ mostly in their high bits."""
    index_mask = (1 << len(keys).bit_length()) - 1
    approx_order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``sorted_keys`` for each key, returning a membership mask and the positions of the matches."""
    positions = np.searchsorted(sorted_keys, keys)
    is_found = (
        sorted_keys.take(positions, mode="clip") == keys
        if len(sorted_keys)
        else np.zeros(len(keys), bool)
    )
    return is_found, positions[is_found]


def chunk_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_elements``, or a single oversized segment."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of ``column``. An oversized row gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in chunk_slices(lengths_to_offsets(sizes), max_bytes):
            yield batch[row_slice]


def list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[list_offsets(word_lists)]


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class KeyHashIndex:
    """Multi-level hash index for looking up 64-bit keys without sorting. Uses about 10 bytes per key.

    Each slot stores the position of its first key. On a collision, the slot's sign bit is set and the
    remaining keys overflow to the next table.
    """

    _MIXER, _SHARED = 0x9E3779B185EBCA87, -1 << 31

    def __init__(self, keys: np.ndarray):
        self._keys, self._tables = keys, []
        positions = np.arange(len(keys), dtype=np.int32)
        while len(keys):
            table = np.zeros(2 * len(keys) + 1024, np.int32)
            self._tables.append(table)
            slots = self._slots(keys, len(self._tables) - 1)
            table[slots[::-1]] = positions[::-1]
            collisions = np.flatnonzero(table.take(slots) != positions)
            table[slots.take(collisions)] |= self._SHARED
            keys = keys.take(collisions)
            positions = positions.take(collisions)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's index in ``keys`` and its position in the indexed keys, in no particular order."""
        empty = np.zeros(0, np.intp)
        found_indices = [empty]
        positions = [empty]
        pending_indices = np.arange(len(keys))
        for level, table in enumerate(self._tables):
            entries = table.take(self._slots(keys, level))
            candidates = (entries & ~self._SHARED).astype(np.intp)
            is_match = self._keys.take(candidates) == keys
            matches = np.flatnonzero(is_match)
            collisions = np.flatnonzero((entries < 0) & ~is_match)
            found_indices.append(pending_indices.take(matches))
            positions.append(candidates.take(matches))
            keys = keys.take(collisions)
            pending_indices = pending_indices.take(collisions)
        return np.concatenate(found_indices), np.concatenate(positions)

    def _slots(self, keys: np.ndarray, level: int) -> np.ndarray:
        slots = keys.view(np.uint64) * pow(self._MIXER, level + 1, 1 << 64)
        slots >>= 32
        slots *= len(self._tables[level])
        slots >>= 32
        return slots.view(np.int64)


class WordCache:
    """LFU cache that memoises a computed value per distinct word, retaining up to ``capacity`` words."""

    def __init__(self, compute_fn: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute = compute_fn
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._values = compute_fn(self._words)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.Array) -> pa.Array:
        # Arrow and NumPy use separate allocators, so neither can reuse memory freed by the other.
        pa.system_memory_pool().release_unused()
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.large_binary())]
        ).dictionary_encode()
        indices = encoded.indices[num_cached:]
        self._words = encoded.dictionary
        self._values = pa.concat_arrays(
            [self._values, self._compute(self._words[num_cached:])]
        )
        previous_counts, self._uses = self._uses, np.bincount(
            indices, minlength=len(self._words)
        )
        self._uses[:num_cached] += previous_counts
        values = self._values.take(indices)
        if len(self._words) > self._capacity:
            top_k = np.sort(
                np.argpartition(-self._uses, self._capacity // 2)[: self._capacity // 2]
            )
            self._words, self._values, self._uses = (
                self._words.take(top_k),
                self._values.take(top_k),
                self._uses[top_k],
            )
        pa.default_memory_pool().release_unused()
        return values
