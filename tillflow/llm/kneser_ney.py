"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1999).

    P(w | h) = (c(hw) - D(c(hw))) / c(h) + backoff(h) * P(w | h without its first word)

The highest order uses raw counts. Lower orders use continuation counts (the number of distinct preceding words).

Every word keeps its identity in n-grams, and each n-gram has a 64-bit key computed by ``ngrams``. Word shapes
are used only in the base distribution, which is the sole source of probability for an unseen word:

    P(w) = (distinct words of w's shape + 1) / (distinct words + shapes) / (distinct words + 1)

In log space the recursion unrolls into a sum: each known context adds its log backoff, and each known
n-gram adds its gain over backing off. The model is therefore a table with one ``weight`` per key, which
grows with the training corpus, and a text is scored by joining its counts with that table. A text has more
n-grams than words, so they are shuffled and stored in compressed blocks rather than as individual rows.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import blocks
from tillflow.llm.arrays import (
    KeyHashIndex,
    split_batches_by_size,
    find,
    lengths_to_offsets,
    find_run_offsets,
    offsets_to_segment_ids,
    chunk_slices,
    stable_argsort,
    segment_sums,
)
from tillflow.llm.blocks import (
    BLOCK_SCHEMA,
    ColumnArrays,
    concat_tables,
    partition_into_blocks,
    coalesce_tables,
    in_shard_range,
    take,
)
from tillflow.llm.executors import Batches, map_arrow_batches
from tillflow.llm.ngrams import (
    BEGIN,
    END,
    NOTHING,
    SHAPE_MASK,
    SHAPES,
    NGrams,
    WordCodes,
    HashedWords,
    encode,
    compute_ngram_keys,
    compute_shard_ids,
    suffix_keys,
    sliding_ngrams,
)
from tillflow.llm.tables import sanitize_text
from tillflow.session import session_settings
from tillflow.workspace import (
    broadcast_if_small,
    materialize,
    materialize_in_buckets,
    staged,
)

__all__ = [
    "BEGIN",
    "END",
    "SHAPES",
    "SHAPE_MASK",
    "KneserNeyModel",
    "discounts",
    "encode",
]

# Weights are fixed-point integers in this unit (in nats), so their sums don't depend on row order.
_WEIGHT_UNIT = 2.0**-20

_MAX_BATCH_BYTES = 2 << 20
_WEIGHTS_SCHEMA = pa.schema(
    {"gram": pa.int64(), "weight": pa.int32(), "frequency": pa.int64()}
)

# Partial totals for a text. ``own`` is the part of its ``weight`` that the model learned from that text alone.
_TOTALS_SCHEMA = pa.schema(
    dict.fromkeys(["case", "weight", "own", "n_words", "rows"], pa.int64())
)

# Bytes of training text per shard. A task holds one model shard at a time.
_LEAST_SHARD_BYTES = 1 << 19
_MOST_SHARD_BYTES = 5 << 20
_TRAINING_PASSES = 5

# Up to this many of the most frequent words get short codes, which are broadcast at 8 bytes each.
_SHORT_CODES = 1_000_000

# Resolution of the log-scale frequency histogram: adjacent bins differ by roughly 10%.
_STEPS_PER_BIT = 8

_SPARK_CONF = {
    # Every step writes a table, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts and blocks are large values. Batches of hundreds need multi-megabyte buffers, which executors then retain.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size": str(128 << 10),
    "parquet.dictionary.page.size": str(128 << 10),
    "parquet.read.allocation.size": str(256 << 10),
}


def discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    n = counts_of_counts
    if all(n):
        estimates = [
            k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class KneserNeyModel:
    """A model whose bucketed ``table`` stores each n-gram's ``key``, ``weight`` and training ``frequency`` in blocks.

    ``by_shape`` holds the base probability of a single word of each shape.
    ``per_symbol`` is the weight of the empty context. ``texts`` holds the training rows.
    """

    order: int
    by_shape: tuple[float, ...]
    per_symbol: int
    codes: Broadcast[WordCodes]
    table: DataFrame
    shards: int
    buckets: int
    texts: DataFrame

    @classmethod
    def train(
        cls, texts: DataFrame, order: int = 3, shards: int | None = None
    ) -> KneserNeyModel:
        """Train on every word n-gram in ``text``. Nothing is sampled or pruned; the counts stay distributed.

        The number of ``shards`` does not affect results. By default it is derived from the corpus and cluster size.
        """
        if order < 1:
            raise ValueError("The order must be at least 1")
        word_cols = _word_columns(order)
        shards = shards or _estimate_num_shards(texts)
        with session_settings(texts.sparkSession, _SPARK_CONF), ExitStack() as stack:
            codes = texts.sparkSession.sparkContext.broadcast(
                _rank_words(texts, shards)
            )
            observed = _count_observed(
                texts,
                word_cols,
                shards,
                lambda batch: _extract_ngrams(batch, word_cols, codes.value),
            )
            counts = {order: stack.enter_context(staged(observed))}
            for n in range(order - 1, 0, -1):
                counts[n] = stack.enter_context(
                    staged(_count_continuations(counts[n + 1], word_cols[-n:], shards))
                )
            shape_priors = _compute_shape_priors(counts[1], word_cols[-1], codes)
            per_symbol, unigrams = _compute_unigram_weights(
                counts[1], word_cols[-1], codes, shape_priors, shards, order == 1
            )
            buckets = blocks.get_num_tasks(texts.sparkSession, shards)
            write_table = functools.partial(
                materialize_in_buckets, buckets=buckets, key="shard"
            )
            table = (
                write_table(unigrams)
                if order == 1
                else _compute_weights_in_passes(
                    counts, unigrams, word_cols, shards, write_table
                )
            )
        return cls(
            order, shape_priors, per_symbol, codes, table, shards, buckets, texts
        )

    @property
    def weights(self) -> DataFrame:
        """The model as one row per ``gram``, with its ``weight`` and ``frequency``."""

        def to_batches(rows: ColumnArrays) -> Batches:
            yield pa.record_batch(
                [rows["key"], rows["weight"], rows["frequency"]], schema=_WEIGHTS_SCHEMA
            )

        return blocks.map_blocks(self.table, to_batches, _WEIGHTS_SCHEMA)

    def perplexity(
        self,
        rows: DataFrame,
        hot_grams: int = 3_000_000,
        passes: int = 5,
        left_out: str | None = None,
    ) -> DataFrame:
        """Replace ``text`` with its ``n_words`` and ``perplexity``; the other columns should be narrow.

        Up to ``hot_grams`` of the most frequent n-grams are broadcast to avoid join skew, at a cost of
        30 bytes of task memory each. All other n-grams are shuffled to their model shard. The texts are
        split across ``passes`` separate joins, which does not affect results but reduces the number of
        n-grams on disk at a time.

        ``left_out`` names a column with the number of copies of each row's text in the training data. Such
        texts get an approximate leave-one-out score that excludes the words, n-grams and contexts unique to them.
        Those shared with other texts keep their weights.
        """
        # Identify rows by content, which unlike position is stable across passes and retries.
        copies = (
            (F.greatest(left_out, F.lit(0)) if left_out else F.lit(0))
            .cast("bigint")
            .alias("copies")
        )
        passthrough = F.struct(*rows.drop("text").columns).alias("kept")
        texts = rows.select(
            passthrough, "text", F.xxhash64("text").alias("text_hash"), copies
        )
        with session_settings(rows.sparkSession, _SPARK_CONF), ExitStack() as stack:

            def stage(df: DataFrame) -> DataFrame:
                return stack.enter_context(staged(df))

            # Leave-one-out scoring also computes the full weight, so other rows with the same text can reuse it.
            metadata = stage(texts.drop("text"))
            max_copies = (
                metadata.filter("copies > 0")
                .groupBy("text_hash")
                .agg(F.max("copies").alias("proxy"))
            )
            max_copies = broadcast_if_small(stage(max_copies), most=5_000_000)
            case_key = F.xxhash64(
                "text_hash", F.coalesce(F.nullifzero("copies"), "proxy", "copies")
            ).alias("case")
            to_score = texts.join(max_copies, "text_hash", "left").filter(
                "copies > 0 OR proxy IS NULL"
            )
            to_score = to_score.select(
                sanitize_text("text"), "text_hash", "copies", case_key
            )
            pass_totals = [
                stage(_sum_partial_totals(partial))
                for partial in self._sums(to_score, hot_grams, passes)
            ]

            # Duplicate rows contribute equally to the same case key, so divide by the row count.
            per_row_exprs = [
                f"{name} DIV `rows` AS {name}" for name in ("weight", "own", "n_words")
            ]
            scored = metadata.join(max_copies, "text_hash", "left").select(
                "kept", "copies", case_key
            )
            scored = scored.join(
                _union_all(pass_totals).selectExpr("`case`", *per_row_exprs), "case"
            )
            weight = _WEIGHT_UNIT * F.expr("weight - if(copies > 0, own, 0)")
            perplexity = F.exp(
                -_WEIGHT_UNIT * self.per_symbol - weight / (F.col("n_words") + 1)
            ).alias("perplexity")
            return materialize(scored.select("kept.*", "n_words", perplexity))

    def _sums(
        self, texts: DataFrame, hot_grams: int, passes: int
    ) -> Iterator[DataFrame]:
        """Yield one DataFrame per pass, with all partial totals for that pass's subset of ``texts``."""
        order = self.order
        shards = self.shards
        codes = self.codes
        shape_weights = np.append(_to_fixed_point(np.log(self.by_shape)), 0).astype(
            np.int64
        )
        hot_threshold, packed = _select_hot_weights(self.table, hot_grams)
        hot_weights = texts.sparkSession.sparkContext.broadcast(
            _CompressedWeightTable(packed)
        )
        # Partial totals from hot n-grams go through the same shuffle, in extra shards after the model's.
        extra_shards = shards // 16 + 1

        def score_hot(batches: Batches) -> Iterator[tuple[ColumnArrays, ColumnArrays]]:
            for batch in split_batches_by_size(batches, "text", _MAX_BATCH_BYTES):
                yield _score_hot_ngrams(
                    batch, order, codes.value, shape_weights, hot_weights.value.rows
                )

        def score_broadcast_only(batches: Batches) -> Batches:
            return (_totals_to_batch(totals) for totals, _ in score_hot(batches))

        def emit_lookups(batches: Batches) -> Batches:
            for totals, cold_ngrams in score_hot(batches):
                yield from partition_into_blocks(
                    totals,
                    compute_shard_ids([totals["case"]], extra_shards).astype(np.int32)
                    + shards,
                    "asked",
                )
                yield from _partition_lookups(totals, cold_ngrams, shards)

        def resolve_lookups(
            shard: int,
            side_inputs: dict[str, ColumnArrays],
            stream: Iterator[ColumnArrays],
        ) -> Batches:
            if shard >= shards:
                yield from map(_totals_to_batch, stream)
            elif side_inputs:
                model = _WeightTable.merged(side_inputs.pop("weights"))
                yield from (
                    _totals_to_batch(
                        _score_cold_ngrams(lookups, order, model, hot_threshold)
                    )
                    for lookups in stream
                )

        if hot_threshold == 1:
            yield map_arrow_batches(texts, score_broadcast_only, _TOTALS_SCHEMA)
            return
        for pass_no in range(passes):
            lookup_blocks = map_arrow_batches(
                texts.filter(F.pmod("text_hash", F.lit(passes)) == pass_no),
                emit_lookups,
                BLOCK_SCHEMA,
            )
            yield blocks.map_shards(
                lookup_blocks,
                range(shards + extra_shards),
                "asked",
                resolve_lookups,
                _TOTALS_SCHEMA,
                (self.table, self.buckets),
            )


@dataclass(frozen=True)
class _WeightTable:
    """A lookup table of model rows. ``locate`` returns the indices of the matched keys and of their rows."""

    locate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    weight: np.ndarray
    frequency: np.ndarray

    @classmethod
    def hashed(cls, rows: ColumnArrays) -> _WeightTable:
        """Build a hash-indexed table, for rows that are looked up often enough to justify the index."""
        return cls(KeyHashIndex(rows["key"]).find, rows["weight"], rows["frequency"])

    @classmethod
    def merged(cls, rows: ColumnArrays) -> _WeightTable:
        """Build a sorted table, for rows that arrive in key-sorted runs and are mostly never looked up."""
        rows = _merge_sorted(rows)

        def locate(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            by_key = stable_argsort(keys)
            is_found, positions = find(keys[by_key], rows["key"])
            return by_key.compress(is_found), positions

        return cls(locate, rows["weight"], rows["frequency"])


@dataclass(frozen=True)
class _CompressedWeightTable:
    """Model rows that are decompressed lazily, when a task first accesses them."""

    packed: Sequence[bytes]

    @functools.cached_property
    def rows(self) -> _WeightTable:
        empty = {
            "key": np.zeros(0, np.int64),
            "weight": np.zeros(0, np.int32),
            "frequency": np.zeros(0, np.int64),
        }
        return _WeightTable.hashed(
            concat_tables([empty, *map(blocks.unpack, self.packed)])
        )


def _merge_sorted(rows: ColumnArrays) -> ColumnArrays:
    """Merge key-sorted runs of rows. Columns are replaced one at a time, so only one is duplicated in memory."""
    by_key = np.argsort(rows["key"], kind="stable")
    for name in rows:
        rows[name] = rows[name][by_key]
    return rows


def _select_hot_weights(table: DataFrame, max_rows: int) -> tuple[int, list[bytes]]:
    """Return a minimum ``frequency`` that selects at most ``max_rows`` rows (1 if all fit), and those rows as blocks."""

    def compute_histogram(rows: ColumnArrays) -> np.ndarray:
        return np.bincount(
            (_STEPS_PER_BIT * np.log2(rows["frequency"])).astype(np.int64)
        )

    histogram = blocks.sum_over_blocks(
        table, compute_histogram, 64 * _STEPS_PER_BIT, "frequency"
    )
    min_frequency = math.ceil(
        2 ** (np.sum(np.cumsum(histogram[::-1]) > max_rows) / _STEPS_PER_BIT)
    )

    def filter_frequent(rows: ColumnArrays) -> Batches:
        rows = take(rows, np.flatnonzero(rows["frequency"] >= min_frequency))
        return partition_into_blocks(
            rows, np.zeros(len(rows["frequency"]), np.uint8), "frequent"
        )

    return min_frequency, [
        bytes(row.block) for row in blocks.map_blocks(table, filter_frequent).collect()
    ]


def _score_hot_ngrams(
    batch: pa.RecordBatch,
    order: int,
    codes: WordCodes,
    shape_weights: np.ndarray,
    hot_weights: _WeightTable,
) -> tuple[ColumnArrays, ColumnArrays]:
    """Return partial totals from ``hot_weights``, and the n-grams still to look up, with their text index as ``owner``.

    A full-length lookup also covers its suffixes. Unigrams are looked up separately, padded with ``NOTHING``.
    """
    tokens, offsets = encode(batch["text"], codes)
    ngrams = sliding_ngrams(tokens, offsets, order)
    text_ids = offsets_to_segment_ids(offsets)
    totals = _init_totals(batch["case"].to_numpy(), batch["copies"].to_numpy()) | {
        "weight": segment_sums(shape_weights[codes.shapes(tokens)], offsets, np.int64),
        "n_words": np.diff(offsets) - 2,
        "rows": np.ones(len(batch), np.int64),
    }
    is_cold = np.ones((order, len(tokens)), bool)
    positions = np.arange(len(tokens))
    for cold_mask, keys in zip(is_cold, suffix_keys(ngrams)):
        # An n-gram is never more frequent than its suffix, so it can only be hot if its suffix is.
        positions = positions[
            _accumulate_weights(
                totals, keys[positions], text_ids[positions], hot_weights
            )
        ]
        cold_mask[positions] = False
    # A full-length n-gram of only padding is neither predicted nor used as a context.
    is_cold[-1, offsets[:-1]] = False
    higher_order_positions = np.flatnonzero(is_cold[1:].any(axis=0))
    word_cols = _word_columns(order)
    cold_ngrams = take(
        {**dict(zip(word_cols, ngrams)), "owner": text_ids},
        np.append(higher_order_positions, np.flatnonzero(is_cold[0])),
    )
    for word_col in word_cols[:-1]:
        cold_ngrams[word_col][len(higher_order_positions) :] = NOTHING
    return totals, cold_ngrams


def _partition_lookups(
    texts: ColumnArrays, cold_ngrams: ColumnArrays, shards: int
) -> Batches:
    """Yield one block per shard, with its n-grams grouped by text and each text's lookup count in ``asked``."""
    text_ids = cold_ngrams.pop("owner")
    shard_ids = compute_shard_ids(list(cold_ngrams.values()), shards)
    by_text = np.argsort(text_ids, kind="stable")
    by_shard = by_text[np.argsort(shard_ids[by_text], kind="stable")]
    for start, end in itertools.pairwise(find_run_offsets(shard_ids[by_shard])):
        indices = by_shard[start:end]
        offsets = find_run_offsets(text_ids[indices])
        text_metadata = take(
            {name: texts[name] for name in ("case", "copies")},
            text_ids[indices[offsets[:-1]]],
        )
        yield blocks.pack_block(
            {**take(cold_ngrams, indices), **text_metadata, "asked": np.diff(offsets)},
            int(shard_ids[indices[0]]),
            "asked",
        )


def _score_cold_ngrams(
    lookups: ColumnArrays, order: int, model: _WeightTable, hot_threshold: int
) -> ColumnArrays:
    """Resolve ``lookups`` against one model shard and return the partial totals for each text."""
    ngrams = _select_ngram_columns(lookups, _word_columns(order))
    text_ids = offsets_to_segment_ids(lengths_to_offsets(lookups["asked"]))
    totals = _init_totals(lookups["case"], lookups["copies"])
    is_unigram = (ngrams[0] == NOTHING) | (order == 1)
    unigram_positions = np.flatnonzero(is_unigram)
    positions = np.flatnonzero(~is_unigram)
    keys_by_order = suffix_keys(ngrams)
    _accumulate_weights(
        totals,
        next(keys_by_order)[unigram_positions],
        text_ids[unigram_positions],
        model,
        hot_threshold,
    )
    for keys in keys_by_order:
        # The model contains an n-gram only if it also contains its suffix.
        positions = positions[
            _accumulate_weights(
                totals, keys[positions], text_ids[positions], model, hot_threshold
            )
        ]
    return totals


def _accumulate_weights(
    totals: ColumnArrays,
    keys: np.ndarray,
    text_ids: np.ndarray,
    model: _WeightTable,
    frequency_limit: int = np.iinfo(np.int64).max,
) -> np.ndarray:
    """Add the weights of ``keys`` rarer than ``frequency_limit`` to ``totals``; return the indices of all matched keys.

    All occurrences of a key within a text must be passed in the same call.
    """
    matched, positions = model.locate(keys)
    matched_text_ids = text_ids.take(matched).astype(np.int64)
    frequency = model.frequency.take(positions)
    gains = np.multiply(
        model.weight.take(positions), frequency < frequency_limit, dtype=np.int64
    )
    np.add.at(totals["weight"], matched_text_ids, gains)

    # An n-gram is unique to a text if that text's copies account for all occurrences, usually one per copy.
    copies = totals["copies"]
    is_trivially_unique = frequency <= copies.take(matched_text_ids)
    np.add.at(totals["own"], matched_text_ids, gains * is_trivially_unique)

    # Any other unique n-gram must repeat within the text. Skip those too frequent for a text of that length.
    max_frequency = np.minimum(
        copies * np.bincount(matched_text_ids, minlength=len(copies)),
        frequency_limit - 1,
    )
    candidates = np.flatnonzero(
        (frequency <= max_frequency.take(matched_text_ids)) & ~is_trivially_unique
    )
    pairs = np.sort(
        positions.take(candidates) << 32 | matched_text_ids.take(candidates)
    )
    pairs, repeats = np.unique(pairs[1:][pairs[1:] == pairs[:-1]], return_counts=True)
    positions = pairs >> 32
    matched_text_ids = pairs & 0xFFFFFFFF
    count = repeats + 1
    is_unique = model.frequency[positions] <= copies[matched_text_ids] * count
    np.add.at(
        totals["own"], matched_text_ids, count * model.weight[positions] * is_unique
    )
    return matched


def _init_totals(case_keys: np.ndarray, copies: np.ndarray) -> ColumnArrays:
    return {name: np.zeros_like(case_keys) for name in _TOTALS_SCHEMA.names} | {
        "case": case_keys,
        "copies": copies,
    }


def _totals_to_batch(totals: ColumnArrays) -> pa.RecordBatch:
    return pa.record_batch(
        [totals[name] for name in _TOTALS_SCHEMA.names], schema=_TOTALS_SCHEMA
    )


def _sum_partial_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("case").agg(
        *(F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names[1:])
    )


def _word_columns(order: int) -> list[str]:
    return [f"word{position}" for position in range(order)]


def _select_ngram_columns(rows: ColumnArrays, word_cols: Sequence[str]) -> NGrams:
    return [rows[word_col] for word_col in word_cols]


def _estimate_num_shards(texts: DataFrame) -> int:
    """Choose a shard count so that each shard fits in a task and, given enough data, each core gets one per pass."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards_for_parallelism = (
        _TRAINING_PASSES * texts.sparkSession.sparkContext.defaultParallelism
    )
    return max(
        total_bytes // _MOST_SHARD_BYTES + 1,
        min(total_bytes // _LEAST_SHARD_BYTES, shards_for_parallelism),
    )


def _rank_words(texts: DataFrame, shards: int) -> WordCodes:
    def count_words(batch: pa.Array) -> ColumnArrays:
        words = HashedWords(batch)
        by_hash, offsets = _sort_and_group(words.hashes)
        return {
            "word": words.symbols(by_hash[offsets[:-1]]),
            "frequency": np.diff(offsets),
        }

    with staged(_count_observed(texts, ["word"], shards, count_words)) as counts:
        _, packed = _select_hot_weights(counts, _SHORT_CODES)
    if not packed:
        return WordCodes()
    frequent = concat_tables([blocks.unpack(block) for block in packed])
    return WordCodes(
        frequent["word"][np.lexsort((frequent["word"], -frequent["frequency"]))]
    )


def _extract_ngrams(
    texts: pa.Array, word_cols: Sequence[str], codes: WordCodes
) -> ColumnArrays:
    tokens, offsets = encode(texts, codes)
    ngrams = dict(zip(word_cols, sliding_ngrams(tokens, offsets, len(word_cols))))
    return take(ngrams, tokens != BEGIN)


def _count_observed(
    texts: DataFrame,
    word_cols: Sequence[str],
    shards: int,
    extract_ngrams: Callable[[pa.Array], ColumnArrays],
) -> DataFrame:
    """Count the occurrences of each n-gram returned by ``extract_ngrams``, with its word codes in ``word_cols``."""

    def emit_partial_counts(batches: Batches) -> Batches:
        for ngrams in coalesce_tables(
            extract_ngrams(batch["text"])
            for batch in split_batches_by_size(batches, "text", _MAX_BATCH_BYTES)
        ):
            yield from _partition_counts(ngrams, word_cols, shards)

    return _merge_counts(
        map_arrow_batches(
            texts.select(sanitize_text("text")), emit_partial_counts, BLOCK_SCHEMA
        ),
        word_cols,
        shards,
    )


def _count_continuations(
    higher_order: DataFrame, word_cols: Sequence[str], shards: int
) -> DataFrame:
    """Count the ``higher_order`` n-grams that end in each suffix given by ``word_cols``."""
    return _merge_counts(
        blocks.map_blocks(
            higher_order, lambda ngrams: _partition_counts(ngrams, word_cols, shards)
        ),
        word_cols,
        shards,
    )


def _partition_counts(
    ngrams: ColumnArrays, word_cols: Sequence[str], shards: int
) -> Batches:
    """Count each row once and partition the counts by context. Unigrams are partitioned by the word itself."""
    counts = _aggregate_counts(
        {name: column for name, column in ngrams.items() if name != "count"}, word_cols
    )
    return partition_into_blocks(
        counts,
        compute_shard_ids(
            _select_ngram_columns(counts, word_cols[:-1] or word_cols), shards
        ),
        "counts",
        _context_sort_columns(word_cols),
    )


def _merge_counts(
    partial_counts: DataFrame, word_cols: Sequence[str], shards: int
) -> DataFrame:
    """Merge partial counts into blocks of distinct n-grams, keeping those with the same context contiguous."""

    def merge_shard(
        shard: int, side_inputs: dict[str, ColumnArrays], stream: Iterator[ColumnArrays]
    ) -> Batches:
        counts = _aggregate_counts(next(stream), word_cols)
        for chunk in stream:
            counts = concat_tables([counts, chunk])
            counts = _aggregate_counts(counts, word_cols)
        by_context, offsets = _sort_and_group(
            compute_ngram_keys(
                _select_ngram_columns(counts, word_cols[:-1] or word_cols)
            )
        )
        for context_slice in chunk_slices(offsets, blocks.BLOCK_ROWS):
            indices = by_context[
                offsets[context_slice.start] : offsets[context_slice.stop]
            ]
            yield blocks.pack_block(
                take(counts, indices), shard, "counts", _context_sort_columns(word_cols)
            )

    return blocks.map_shards(partial_counts, range(shards), "counts", merge_shard)


def _context_sort_columns(word_cols: Sequence[str]) -> list[str]:
    """Return the columns that counts are sorted by."""
    return [*reversed(word_cols[:-1]), word_cols[-1]]


def _aggregate_counts(ngrams: ColumnArrays, word_cols: Sequence[str]) -> ColumnArrays:
    """Sum ``count`` and ``frequency`` per distinct n-gram. A missing column defaults to 1 per row."""
    by_key, offsets = _sort_and_group(
        compute_ngram_keys(
            _select_ngram_columns(ngrams, _context_sort_columns(word_cols)[::-1])
        )
    )
    totals = {
        name: np.diff(
            lengths_to_offsets(ngrams[name][by_key])[offsets]
            if name in ngrams
            else offsets
        )
        for name in ("count", "frequency")
    }
    return (
        take(
            {word_col: ngrams[word_col] for word_col in word_cols}, by_key[offsets[:-1]]
        )
        | totals
    )


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and the offsets of each run of equal keys in sorted order."""
    by_key = stable_argsort(keys)
    return by_key, find_run_offsets(keys[by_key])


def _compute_shape_priors(
    unigrams: DataFrame, word_col: str, codes: Broadcast[WordCodes]
) -> tuple[float, ...]:
    """Return each shape's smoothed share of the vocabulary, divided by vocabulary size + 1 to allow for unseen words."""
    shape_counts = blocks.sum_over_blocks(
        unigrams,
        lambda ngrams: np.bincount(codes.value.shapes(ngrams[word_col])),
        SHAPES,
    )
    vocab_size = sum(shape_counts)
    return tuple(
        (count + 1) / (vocab_size + SHAPES) / (vocab_size + 1) for count in shape_counts
    )


def _compute_unigram_weights(
    unigrams: DataFrame,
    word_col: str,
    codes: Broadcast[WordCodes],
    shape_priors: Sequence[float],
    shards: int,
    is_longest: bool,
) -> tuple[int, DataFrame]:
    """Return the weight of the empty context, and blocks containing that weight and the unigram gains."""
    discount_by_count, discount_mass = _compute_discounts(unigrams)
    total, frequency = blocks.sum_over_blocks(
        unigrams, lambda ngrams: [ngrams["count"].sum(), ngrams["frequency"].sum()], 2
    )
    if not total:
        return 0, unigrams

    def compute_weights(ngrams: ColumnArrays) -> Batches:
        odds = (
            ngrams["count"] - discount_by_count[np.minimum(ngrams["count"], 3)]
        ) / discount_mass
        unigram_stats = {
            **ngrams,
            "odds": odds,
            "backoff": np.full_like(odds, discount_mass / total),
        }
        rows = _compute_backoff_gains(
            unigram_stats,
            compute_ngram_keys([ngrams[word_col]]),
            np.array(shape_priors)[codes.value.shapes(ngrams[word_col])],
            is_longest,
        )
        return partition_into_blocks(
            rows,
            compute_shard_ids([ngrams[word_col]], shards),
            "weights" if is_longest else "known",
        )

    weight = _to_fixed_point(np.log([discount_mass / total]))
    empty_context = {
        "key": np.array([NOTHING]),
        "weight": weight,
        "frequency": np.array([frequency]),
    }
    block = pa.Table.from_batches([blocks.pack_block(empty_context, 0, "weights")])
    return int(weight[0]), blocks.map_blocks(unigrams, compute_weights).union(
        unigrams.sparkSession.createDataFrame(block)
    )


def _compute_weights_in_passes(
    counts: dict[int, DataFrame],
    unigrams: DataFrame,
    word_cols: Sequence[str],
    shards: int,
    write_table: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the final table. Each pass covers all orders for a shard range, so only its probabilities are on disk."""
    order = len(word_cols)
    discounts_by_order = {
        n: _compute_discounts(counts[n])[0] for n in range(2, order + 1)
    }

    def run_pass(lower_order: DataFrame, shard_range: range) -> DataFrame:
        final_weights = []
        with ExitStack() as stack:
            for n in range(2, order):
                level = _compute_ngram_weights(
                    counts[n],
                    discounts_by_order[n],
                    lower_order,
                    word_cols[-n:],
                    shards,
                    shard_range,
                    is_longest=False,
                )
                level = stack.enter_context(staged(level))
                final_weights.append(level.filter("part = 'weights'"))
                lower_order = level.filter("part = 'known'")
            highest_order = _compute_ngram_weights(
                counts[order],
                discounts_by_order[order],
                lower_order,
                word_cols,
                shards,
                shard_range,
                is_longest=True,
            )
            return write_table(_union_all([highest_order, *final_weights]))

    with staged(unigrams) as staged_unigrams:
        return _union_all(
            [
                run_pass(staged_unigrams, shard_range)
                for shard_range in blocks.split_into_passes(shards, _TRAINING_PASSES)
            ]
        )


def _compute_ngram_weights(
    counts: DataFrame,
    discount_by_count: np.ndarray,
    lower_order: DataFrame,
    word_cols: Sequence[str],
    shards: int,
    shard_range: range,
    is_longest: bool,
) -> DataFrame:
    """Compute this order's gains and the final weights of the ``lower_order`` n-grams, for ``shard_range``.

    Each n-gram is shuffled to its suffix's shard to look up the lower-order probability. Except for bigrams,
    that is also its own shard. Each context goes to its own shard, where its backoff is added to its n-gram gain.
    """
    is_bigram = len(word_cols) == 2

    def emit_contexts_and_ngrams(rows: ColumnArrays) -> Batches:
        ngrams = _select_ngram_columns(rows, word_cols)
        offsets = find_run_offsets(*ngrams[:-1])
        discount = discount_by_count[np.minimum(rows["count"], 3)]
        discount_mass = np.add.reduceat(discount, offsets[:-1])
        shard_ids = compute_shard_ids(
            [codes[offsets[:-1]] for codes in ngrams[:-1]], shards
        )
        indices = np.flatnonzero(in_shard_range(shard_ids, shard_range))
        backoff = (
            discount_mass / np.add.reduceat(rows["count"], offsets[:-1])
            if len(indices) or not is_longest
            else None
        )
        if len(indices):
            contexts = {
                "key": compute_ngram_keys(
                    [codes[offsets[indices]] for codes in ngrams[:-1]]
                ),
                "weight": _to_fixed_point(np.log(backoff[indices])),
                "frequency": segment_sums(rows["frequency"], offsets)[indices],
            }
            yield from partition_into_blocks(contexts, shard_ids[indices], "contexts")

        indices = np.flatnonzero(
            in_shard_range(compute_shard_ids(ngrams, shards), shard_range)
        )
        indices = indices[
            stable_argsort(compute_ngram_keys([codes[indices] for codes in ngrams]))
        ]
        rows = take(rows, indices)
        context_ids = offsets_to_segment_ids(offsets)[indices]
        rows["odds"] = (rows.pop("count") - discount[indices]) / discount_mass[
            context_ids
        ]
        if not is_longest:
            rows["backoff"] = backoff[context_ids]
        yield from partition_into_blocks(
            rows,
            compute_shard_ids(_select_ngram_columns(rows, word_cols[1:]), shards),
            "grams",
            word_cols[::-1],
        )

    def join_lower_order(
        shard: int, side_inputs: dict[str, ColumnArrays], stream: Iterator[ColumnArrays]
    ) -> Batches:
        final_weights = (
            [_merge_weights(list(side_inputs.values()))] if shard in shard_range else []
        )
        if suffix_table := side_inputs.get("known"):
            suffix_table = _merge_sorted(
                {name: suffix_table[name] for name in ("key", "probability")}
            )
            side_inputs.clear()
            for rows in stream:
                ngrams = _select_ngram_columns(rows, word_cols)
                *_, suffixes, keys = suffix_keys(ngrams)
                gains = _compute_backoff_gains(
                    rows,
                    keys,
                    suffix_table["probability"][
                        np.searchsorted(suffix_table["key"], suffixes)
                    ],
                    is_longest,
                )
                if is_longest and not is_bigram:
                    final_weights.append(gains)
                else:
                    yield from _partition_by_key(
                        gains,
                        compute_shard_ids(ngrams, shards),
                        "weights" if is_longest else "known",
                    )
        if final_weights:
            weights = concat_tables(final_weights)
            yield from _partition_by_key(
                weights, np.full(len(weights["key"]), shard), "weights"
            )

    partitioned = blocks.map_blocks(counts, emit_contexts_and_ngrams)
    return blocks.map_shards(
        partitioned.union(lower_order),
        range(shards) if is_bigram else shard_range,
        "grams",
        join_lower_order,
    )


def _compute_backoff_gains(
    ngrams: ColumnArrays,
    keys: np.ndarray,
    lower_order_probs: np.ndarray,
    is_longest: bool,
) -> ColumnArrays:
    """Compute gains over backing off. Highest-order n-grams are never contexts or suffixes, so their weights are final."""
    rows = {
        "key": keys,
        "weight": _to_fixed_point(np.log1p(ngrams["odds"] / lower_order_probs)),
        "frequency": ngrams["frequency"],
    }
    if not is_longest:
        rows["probability"] = ngrams["backoff"] * (ngrams["odds"] + lower_order_probs)
    return rows


def _partition_by_key(rows: ColumnArrays, shards: np.ndarray, part: str) -> Batches:
    by_key = stable_argsort(rows["key"])
    return partition_into_blocks(take(rows, by_key), shards[by_key], part)


def _merge_weights(tables: Sequence[ColumnArrays]) -> ColumnArrays:
    """Merge weights into one row per key. A key may appear as an n-gram, a context or both."""
    rows = concat_tables(
        [
            {name: table[name] for name in ("key", "weight", "frequency")}
            for table in tables
        ]
    )
    by_key, offsets = _sort_and_group(rows["key"])
    return {
        "key": rows["key"][by_key[offsets[:-1]]],
        "weight": segment_sums(rows["weight"][by_key], offsets),
        "frequency": np.maximum.reduceat(rows["frequency"][by_key], offsets[:-1]),
    }


def _compute_discounts(counts: DataFrame) -> tuple[np.ndarray, float]:
    """Return the discounts for counts of 0, 1, 2 and 3+, and the total discount over these n-grams."""
    n = blocks.sum_over_blocks(
        counts, lambda ngrams: np.bincount(np.minimum(ngrams["count"], 5)), 6, "count"
    )
    discount_by_count = np.array([0, *discounts(n[1:5])])
    return discount_by_count, float(discount_by_count @ [*n[:3], sum(n[3:])])


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats / _WEIGHT_UNIT).astype(np.int32)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, dfs)
