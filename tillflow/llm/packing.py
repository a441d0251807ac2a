"""Pack documents into training sequences with balanced compute cost.

With attention restricted to each piece, a sequence containing one long piece costs more than one
containing many short pieces. Devices wait for the most expensive sequence in each training step, so
pieces are balanced by cost as well as length.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import (
    split_batches_by_size,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from tillflow.llm.executors import prepare_executors
from tillflow.llm.tables import sanitize_text
from tillflow.llm.tokenizing import TOKEN_ID_DTYPE, broadcast_encoder

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "document_no": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "cost": pa.float64(),
        "token_ids": pa.binary(),
    }
)

# Estimated per-row overhead, added to the text size so that empty documents can't overfill a pool.
_ROW_BYTES = 16


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of ``capacity`` tokens for a model with the given ``hidden_size``.

    A document is split only if it fits in no sequence, and never to fill a gap smaller than ``min_gap_share``
    of the capacity. Such gaps are left as padding.
    """

    capacity: int = 2048
    hidden_size: int = 1024
    min_gap_share: float = 1 / 128

    @property
    def min_cut(self) -> int:
        return max(math.ceil(self.min_gap_share * self.capacity), 1)

    def cost(self, length):
        """Estimate per-layer FLOPs, 24*h^2*n for dense matmuls plus 4*h*n^2 for attention, in units of 24*h^2."""
        return length + length**2 / (6 * self.hidden_size)

    def place(self, lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
        """Assign documents to sequences and return sorted (sequence, offset, document, start, length) pieces.

        Start with the minimum number of sequences that could hold all tokens. Greedily assign the longest
        remaining document to the lowest-cost sequence it fits in. If it fits in none, split it to fill the
        sequence with the most free space and requeue the remainder.
        """
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        pending = sorted(
            (-length, document, 0) for document, length in enumerate(lengths)
        )
        # Lengths are non-increasing, so a sequence that can fit this document can also fit the next.
        cost_heap: list[tuple[float, int, int]] = []
        usage_heap = [(0, sequence, 0.0) for sequence in range(num_sequences)]
        pieces = []
        while pending:
            neg_length, document, start = heapq.heappop(pending)
            remaining_tokens = -neg_length
            while usage_heap and usage_heap[0][0] + remaining_tokens <= self.capacity:
                used_tokens, sequence, cost = heapq.heappop(usage_heap)
                heapq.heappush(cost_heap, (cost, sequence, used_tokens))
            if cost_heap:
                cost, sequence, used_tokens = heapq.heappop(cost_heap)
            elif usage_heap and usage_heap[0][0] + self.min_cut <= self.capacity:
                used_tokens, sequence, cost = heapq.heappop(usage_heap)
            else:
                used_tokens, sequence, cost, num_sequences = (
                    0,
                    num_sequences,
                    0.0,
                    num_sequences + 1,
                )
            length = min(remaining_tokens, self.capacity - used_tokens)
            pieces.append((sequence, used_tokens, document, start, length))
            if used_tokens + length < self.capacity:
                heapq.heappush(
                    usage_heap,
                    (used_tokens + length, sequence, cost + self.cost(length)),
                )
            if length < remaining_tokens:
                heapq.heappush(
                    pending, (length - remaining_tokens, document, start + length)
                )
        return sorted(pieces)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packer: SequencePacker = SequencePacker(),
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and return the packed pieces as rows of ``PIECE_SCHEMA``.

    Documents are hash-partitioned into pools of about ``pool_bytes``, which mixes the sources and is the
    only shuffle. Each pool is packed independently. ``token_ids`` holds a piece's ids as little-endian
    32-bit integers. Sequence ids are unique but not consecutive.

    Null or empty text encodes to just ``end_id``; long text spans multiple sequences. Every row is packed,
    even with a null or duplicate ``doc_id``, and ``document_no`` distinguishes such rows. Length ties are
    broken by id, then text. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    prepare_executors(spark)
    encoder = broadcast_encoder(spark, tokenizer_path)
    sanitized_df = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text")
    )
    total_bytes = (
        sanitized_df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 1
    )
    pool_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(total_bytes / pool_bytes))
    )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        base_document_no = base_sequence_id = key[0].as_py() << 32
        for batch in _split_pool(batches, 2 * pool_bytes):
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            lengths = np.diff(offsets)
            sequence, offset, document, start, length = np.array(
                packer.place(lengths.tolist())
            ).T
            token_ids = from_bytes(
                ids[concat_ranges(offsets[document] + start, length)],
                lengths_to_offsets(length),
            )
            columns = [
                batch["doc_id"].take(document),
                base_document_no + document,
                lengths[document],
                start,
                length,
            ]
            columns += [
                base_sequence_id + sequence,
                offset,
                packer.cost(length),
                token_ids.cast(pa.binary()),
            ]
            yield pa.record_batch(columns, schema=PIECE_SCHEMA)
            base_document_no += len(lengths)
            base_sequence_id += int(sequence[-1]) + 1

    return (
        sanitized_df.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_pool, from_arrow_schema(PIECE_SCHEMA))
    )


def _split_pool(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a pool as one sorted batch, or as several if duplicate or oversized rows push it past ``target_bytes``."""
    sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
    buffer, buffered_bytes = [], 0
    for batch in split_batches_by_size(batches, "text", target_bytes):
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer).sort_by(sort_keys)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer).sort_by(sort_keys)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``token_ids`` padded to ``capacity``, ``piece_lengths`` and ``cost``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("cost").alias("cost"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "token_ids"
            ),
            F.col("pieces.length").alias("piece_lengths"),
            "cost",
        )
    )
