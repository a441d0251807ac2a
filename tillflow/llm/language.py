"""Language identification using unigram models over a fixed vocabulary of subword pieces.

Each language has its own probability for each piece. A text's likelihood is summed over all possible
segmentations, which avoids tokenizer bias towards any one language. Pieces never span whitespace,
so the sum factorises over words and each distinct word only needs to be scored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    WordCache,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    chunk_slices,
    split_words,
    segment_sums,
    to_bytes,
)
from tillflow.llm.executors import Batches, map_arrow_batches, prepare_executors
from tillflow.llm.segmentations import Lattice, PieceTrie
from tillflow.llm.tables import WHITESPACE_PATTERN, limit_read_buffers, sanitize_text
from tillflow.workspace import materialize, create_small_dataframe

UNDETERMINED = "und"

# Limits the size of the broadcast model, which takes four bytes per language and piece.
MAX_LANGUAGES = 1000

# A lattice takes one step per byte of its longest word, so its inputs are capped at this length.
SEGMENT_BYTES = 256

# Probability mass spread uniformly, so that a piece unseen in training favours no language.
_SMOOTHING = 0.01

# Tolerance in nats on the surprisal threshold, so that one rare name can't cause a short text to be rejected.
_LEEWAY = 20.0

# Work is chunked to keep arrays within roughly this many elements, regardless of the number of languages.
_MAX_BATCH_ELEMENTS = 1 << 19

# Number of word scores cached per task, across all languages.
_SCORE_CACHE_SIZE = 1_600_000

_SAMPLING_COLUMNS = {"lang": "string", "label": "int", "highest_draw": "bigint"}
_EXPECTED_COUNTS_SCHEMA = pa.schema(
    {"label": pa.int32(), "piece": pa.int64(), "count": pa.float64()}
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Unigram models whose ``log_probabilities`` have one row per piece in ``trie`` and one column per language."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        trie: PieceTrie,
        bytes_per_language: int = 4 << 20,
        iterations: int = 3,
    ) -> LanguageModel:
        """Fit piece probabilities by expectation-maximisation on each ``text`` that has a ``lang``.

        A language with more than ``bytes_per_language`` is hash-sampled down to about that size.
        Texts are sampled whole and deduplicated. Rows without text or language are ignored.
        During training only, text without whitespace is split every ``SEGMENT_BYTES``.
        """
        spark = documents.sparkSession
        limit_read_buffers(spark)
        labelled = documents.filter("lang IS NOT NULL AND text != ''").select(
            F.col("lang").cast("string"),
            sanitize_text("text"),
            F.pmod(F.xxhash64("text"), F.lit(1 << 53)).alias("draw"),
        )
        totals = labelled.groupBy("lang").agg(
            F.sum(F.octet_length("text")), F.min("draw")
        )
        language_stats = sorted(totals.limit(MAX_LANGUAGES + 1).collect())
        if len(language_stats) > MAX_LANGUAGES:
            raise ValueError(f"A model can have up to {MAX_LANGUAGES} languages")
        sampling_thresholds = [
            (
                lang,
                label,
                max(
                    min_hash, int(min(bytes_per_language / total_bytes, 1) * (1 << 53))
                ),
            )
            for label, (lang, total_bytes, min_hash) in enumerate(language_stats)
        ]
        word_counts = materialize(
            labelled.join(
                F.broadcast(
                    create_small_dataframe(
                        spark, _SAMPLING_COLUMNS, sampling_thresholds
                    )
                ),
                "lang",
            )
            .filter("draw <= highest_draw")
            .select("label", "text")
            .distinct()
            .select(
                "label",
                F.explode(
                    F.array_remove(F.split("text", WHITESPACE_PATTERN), "")
                ).alias("word"),
            )
            .groupBy("label", "word")
            .count()
            .sortWithinPartitions("label")
        )
        broadcast_trie = spark.sparkContext.broadcast(trie)
        log_probabilities = np.full(
            (len(trie.pieces), len(language_stats)),
            -np.log(len(trie.pieces)),
            np.float32,
        )
        for _ in range(iterations):
            log_probabilities = _run_em_step(
                word_counts, broadcast_trie, log_probabilities
            )
        return cls(trie, tuple(lang for lang, *_ in language_stats), log_probabilities)

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's log likelihood per language, over all segmentations regardless of word length."""
        segments, word_ids = _split_long_words(self.trie, _spelled(words))
        is_long = pc.binary_length(segments).to_numpy() > SEGMENT_BYTES
        scores = np.zeros((len(words), len(self.languages)))
        max_bytes = _MAX_BATCH_ELEMENTS // max(len(self.languages), 4)
        short_word_ids = word_ids[~is_long]
        for lattice, segment_ids in _build_lattices(
            self.trie, segments.filter(~is_long), max_bytes
        ):
            np.add.at(
                scores,
                short_word_ids[segment_ids],
                lattice.log_likelihoods(self.log_probabilities),
            )
        for word_id, segment in zip(word_ids[is_long], segments.filter(is_long)):
            scores[word_id] += self.trie.log_likelihood(
                segment.as_py(), self.log_probabilities
            )
        return scores.astype(np.float32)

    def usual_nats_per_byte(self) -> np.ndarray:
        """Return each language's expected surprisal per byte: piece entropy divided by mean piece length."""
        lengths = np.array([len(piece) for piece in self.trie.pieces])
        return np.array(
            [
                -(np.exp(log_probs) * log_probs).sum()
                / (np.exp(log_probs) * lengths).sum()
                for log_probs in self.log_probabilities.T
            ]
        )

    def predict(
        self, batches: Iterator[pa.Array], max_surprise: float = math.inf
    ) -> Iterator[pa.StructArray]:
        """Yield the ``lang`` and ``score`` of each text, batch by batch. See ``identify_language`` for details."""
        num_languages = len(self.languages)
        nats_per_byte = self.usual_nats_per_byte() if max_surprise < math.inf else None
        language_codes = pa.array([*self.languages, UNDETERMINED])
        cache = num_languages and WordCache(
            lambda words: pa.FixedSizeListArray.from_arrays(
                self.word_scores(words).ravel(), num_languages
            ),
            _SCORE_CACHE_SIZE // max(num_languages, 4),
        )
        for texts in batches:
            labels = np.full(len(texts), num_languages)
            scores = np.zeros(len(texts))
            for chunk in (
                chunk_slices(
                    to_bytes(texts)[1], 8 * _MAX_BATCH_ELEMENTS // max(num_languages, 4)
                )
                if num_languages
                else ()
            ):
                words, offsets = split_words(texts[chunk])
                log_likelihoods = segment_sums(
                    cache(words).flatten().to_numpy().reshape(-1, num_languages),
                    offsets,
                    np.float64,
                )
                is_identified = pc.match_substring_regex(texts[chunk], r"\pL").to_numpy(
                    zero_copy_only=False
                )
                if nats_per_byte is not None:
                    byte_counts = segment_sums(
                        pc.binary_length(words).to_numpy() + 1, offsets, np.int64
                    )
                    max_nats = (
                        max_surprise
                        * nats_per_byte[log_likelihoods.argmax(axis=1)]
                        * byte_counts
                        + _LEEWAY
                    )
                    is_identified = is_identified & (
                        -log_likelihoods.max(axis=1) <= max_nats
                    )
                labels[chunk] = np.where(
                    is_identified, log_likelihoods.argmax(axis=1), num_languages
                )
                scores[chunk] = is_identified / np.exp(
                    log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
                ).sum(axis=1)
            yield pa.StructArray.from_arrays(
                [language_codes.take(labels), scores], ["lang", "score"]
            )


def identify_language(
    spark: SparkSession,
    model: LanguageModel,
    text_col: str = "text",
    max_surprise: float = math.inf,
) -> Column:
    """Return a struct of the whole text's most likely ``lang`` and its ``score``, the posterior under uniform priors.

    A text that is null or has no letters is ``UNDETERMINED`` with score 0, as is every text if the
    model has no languages. Ties go to the language that sorts first. There is no shuffle and no
    other column is read, so duplicate rows and column name collisions have no effect.

    The posterior only compares trained languages, so it is also high for text in other languages. With ``max_surprise``,
    a text is also undetermined if its surprisal per byte exceeds that multiple of its most likely language's average.
    """
    prepare_executors(spark)
    limit_read_buffers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return broadcast_model.value.predict(batches, max_surprise)

    return language(sanitize_text(text_col))


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_surprise: float = 1.6,
) -> DataFrame:
    """Return the rows that satisfy ``min_score`` and ``max_surprise`` unchanged, or all rows if the model has no languages."""
    if not model.languages:
        return documents
    prediction = identify_language(
        documents.sparkSession, model, max_surprise=max_surprise
    )
    return documents.filter(prediction["score"] >= min_score)


def _spelled(words: pa.Array) -> pa.Array:
    """Normalise words to match the vocabulary: lowercase, with a leading space."""
    return pc.binary_replace_slice(
        pc.utf8_lower(words.cast(pa.large_string())), 0, 0, " "
    )


def _split_long_words(trie: PieceTrie, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return segments and their word indices. Short words stay whole; long ones split where the likelihood factorises."""
    data, offsets = to_bytes(words)
    is_long = np.diff(offsets) > SEGMENT_BYTES
    positions = concat_ranges(offsets[:-1][is_long], np.diff(offsets)[is_long])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[positions[trie.seams(data[positions])]] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        from_bytes(data, boundaries),
        np.searchsorted(offsets, boundaries[:-1], "right") - 1,
    )


def _build_lattices(
    trie: PieceTrie, words: pa.Array, max_bytes: int
) -> Iterator[tuple[Lattice, np.ndarray]]:
    """Yield lattices over segments of normalised words, with the word index of each segment."""
    data, offsets = to_bytes(words)
    segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
    word_ids = np.repeat(np.arange(len(words)), segment_counts)
    starts = np.append(
        offsets[word_ids]
        + SEGMENT_BYTES * concat_ranges(np.zeros_like(segment_counts), segment_counts),
        len(data),
    )
    for chunk in chunk_slices(starts, max_bytes):
        chunk_offsets = starts[chunk.start : chunk.stop + 1]
        yield Lattice(
            trie,
            data[chunk_offsets[0] : chunk_offsets[-1]],
            lengths_to_offsets(np.diff(chunk_offsets)),
        ), word_ids[chunk]


def _run_em_step(
    word_counts: DataFrame, trie: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one expectation-maximisation step and return the updated log probabilities."""
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(
        log_probabilities
    )

    def compute_expected_counts(batches: Batches) -> Batches:
        for batch in batches:
            for label in batch["label"].unique():
                label_rows = batch.filter(pc.equal(batch["label"], label))
                for lattice, word_ids in _build_lattices(
                    trie.value, _spelled(label_rows["word"]), _MAX_BATCH_ELEMENTS // 4
                ):
                    counts = lattice.expected_counts(
                        broadcast_log_probs.value[:, label.as_py()],
                        label_rows["count"].to_numpy()[word_ids],
                    )
                    piece_ids = np.flatnonzero(counts)
                    yield pa.record_batch(
                        [
                            pa.repeat(label, len(piece_ids)),
                            piece_ids,
                            counts[piece_ids],
                        ],
                        schema=_EXPECTED_COUNTS_SCHEMA,
                    )

    expected_counts = (
        map_arrow_batches(word_counts, compute_expected_counts, _EXPECTED_COUNTS_SCHEMA)
        .groupBy("piece", "label")
        .sum("count")
        .toArrow()
    )
    pieces, labels, totals = (column.to_numpy() for column in expected_counts.columns)
    counts = np.zeros_like(log_probabilities)
    counts[pieces, labels] = totals
    return np.log(
        (1 - _SMOOTHING) * counts / np.maximum(counts.sum(axis=0), 1)
        + _SMOOTHING / len(counts)
    )
