"""Compressed, random-access storage of a corpus as a single stream of token ids.

The high bits of ids vary far less than the low ones. Each block of ids is therefore transposed into
planes, one per byte or bit position in use, and each plane is compressed as a separate zstandard frame.
Directory layout:

- ``planes/<shard>.bin``: the frames, in block order;
- ``chunks/<shard>.parquet``: the chunk index, with the location of each block's frames;
- ``documents/<shard>.parquet``: each document's token range within its shard;
- ``shards``: each shard's token range within the stream. It is written last and acts as the commit marker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import HadoopPath
from tillflow.llm.arrays import (
    split_batches_by_size,
    from_bytes,
    lengths_to_offsets,
    chunk_slices,
)
from tillflow.llm.executors import (
    Batches,
    create_file,
    create_output_dir,
    map_arrow_batches,
    open_file,
)
from tillflow.llm.tables import sanitize_text
from tillflow.llm.tokenizing import TOKEN_ID_DTYPE, broadcast_encoder
from tillflow.operators.ordered import with_window_columns, sum_preceding
from tillflow.workspace import materialize

DOCUMENT_TOKENS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)

_SHARD_STATS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "n_documents": pa.int64(), "n_tokens": pa.int64()}
)
_MAX_BATCH_TEXT_BYTES = 6 << 20
_MAX_BATCH_TOKENS = 1 << 21


def to_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    """Split ids into 1-bit or 8-bit planes, from the least significant to the highest nonzero plane."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    if plane_bits == 8:
        return [(ids >> shift).astype(np.uint8) for shift in shifts]
    return [np.packbits((ids >> shift).astype(np.uint8) & 1) for shift in shifts]


def from_planes(
    planes: Iterable[np.ndarray], plane_bits: int, count: int
) -> np.ndarray:
    ids = np.zeros(count, TOKEN_ID_DTYPE)
    for plane_index, plane in enumerate(planes):
        digits = plane if plane_bits == 8 else np.unpackbits(plane, count=count)
        ids |= digits.astype(TOKEN_ID_DTYPE) << (plane_index * plane_bits)
    return ids


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    *,
    plane_bits: int = 8,
    block_ids: int = 1 << 16,
    level: int = 3,
    shards: int | None = None,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each shard is a range partition that one task streams to disk. If ``shards`` is not set, the shard
    count follows the session's shuffle settings. ``output_dir`` must be new or empty.

    A null or empty text produces only ``end_id``; a long text spans multiple blocks. Null ids sort first,
    and rows with duplicate ids are all written, ordered by text hash. Other columns are ignored, and
    empty input produces a valid directory with no shards.
    """
    if plane_bits not in (1, 8):
        raise ValueError("A plane has 1 or 8 bits")
    spark = documents.sparkSession
    root = create_output_dir(spark, output_dir)
    encoder = broadcast_encoder(spark, tokenizer_path)

    def write_shard(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        index_parts = []

        def encode_batches() -> Iterator[np.ndarray]:
            for batch in split_batches_by_size(batches, "text", _MAX_BATCH_TEXT_BYTES):
                ids, offsets = encoder.value.encode(batch["text"], end_id)
                # Copy the column, since a reference to it would keep the whole batch's texts in memory.
                index_parts.append(
                    pa.table(
                        {
                            "doc_id": pa.concat_arrays([batch["doc_id"]]),
                            "n_tokens": np.diff(offsets),
                        }
                    )
                )
                yield ids

        if n_tokens := _write_blocks(
            _chunk_into_blocks(encode_batches(), block_ids),
            root,
            shard,
            plane_bits,
            level,
        ):
            index = pa.concat_tables(index_parts)
            index = index.append_column(
                "start", pa.array(lengths_to_offsets(index["n_tokens"].to_numpy())[:-1])
            )
            _write_index(index, root, "documents", shard)
            yield pa.record_batch(
                [[shard], [len(index)], [n_tokens]], schema=_SHARD_STATS_SCHEMA
            )

    rows = documents.select(F.col("doc_id").cast("bigint"), sanitize_text("text"))
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    partitioned = (
        rows.repartitionByRange(shards, *sort_keys)
        if shards
        else rows.repartitionByRange(*sort_keys)
    )
    shard_stats = materialize(
        map_arrow_batches(
            partitioned.sortWithinPartitions(*sort_keys),
            write_shard,
            _SHARD_STATS_SCHEMA,
        )
    )
    with_window_columns(
        shard_stats, [], ["shard"], start=sum_preceding(F.col("n_tokens"))
    ).write.parquet(f"{output_dir}/shards")


def _chunk_into_blocks(
    parts: Iterable[np.ndarray], block_size: int
) -> Iterator[np.ndarray]:
    """Rechunk token ids into blocks of ``block_size``; only the last block may be shorter."""
    pending = np.zeros(0, TOKEN_ID_DTYPE)
    for part in parts:
        pending = np.concatenate([pending, part])
        aligned_length = len(pending) // block_size * block_size
        yield from pending[:aligned_length].reshape(-1, block_size)
        pending = pending[aligned_length:]
    if len(pending):
        yield pending


def _write_blocks(
    blocks: Iterator[np.ndarray], root: str, shard: int, plane_bits: int, level: int
) -> int:
    """Write a shard's planes and chunk index, unless it is empty, and return its token count."""
    if (block := next(blocks, None)) is None:
        return 0
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    chunks, start = [], 0
    with create_file(_planes_path(root, shard)) as stream:
        while block is not None:
            frames = [
                compressor.compress(plane) for plane in to_planes(block, plane_bits)
            ]
            metadata = {
                "start": start,
                "n_tokens": len(block),
                "position": stream.tell(),
                "plane_bits": plane_bits,
            }
            chunks.append(
                {
                    **metadata,
                    "frame_bytes": np.array([len(frame) for frame in frames], np.int64),
                }
            )
            stream.write(b"".join(frames))
            start += len(block)
            block = next(blocks, None)
    _write_index(pa.Table.from_pylist(chunks), root, "chunks", shard)
    return start


def _planes_path(root: str, shard: int) -> str:
    return f"{root}/planes/{shard:06d}.bin"


def _write_index(index: pa.Table, root: str, name: str, shard: int) -> None:
    with create_file(f"{root}/{name}/{shard:06d}.parquet") as stream:
        pq.write_table(
            index.append_column("shard", pa.repeat(shard, len(index))), stream
        )


def _read_index(root: str, name: str, shard: int) -> pa.RecordBatch:
    with open_file(f"{root}/{name}/{shard:06d}.parquet") as file:
        return pa.concat_batches(
            pq.ParquetFile(file).read(use_threads=False).to_batches()
        )


class ShardReader:
    """Random-access reader for the token ids of one shard under the URI ``root``, for use in training loops."""

    def __init__(self, root: str, shard: int):
        self._file = _planes_path(root, shard)
        self._chunks = _read_index(root, "chunks", shard)

    def read(self, start: int, count: int) -> np.ndarray:
        """Return up to ``count`` ids from shard offset ``start``, reading only the blocks that contain them."""
        starts = self._chunks["start"].to_numpy()
        first = np.searchsorted(starts, start, "right") - 1
        end = np.searchsorted(starts, start + count)
        decompress = zstandard.ZstdDecompressor().decompress
        blocks = [np.zeros(0, TOKEN_ID_DTYPE)]
        with open_file(self._file) as file:
            for chunk in self._chunks[first:end].to_pylist():
                file.seek(chunk["position"])
                planes = [
                    np.frombuffer(decompress(file.read(size)), np.uint8)
                    for size in chunk["frame_bytes"]
                ]
                blocks.append(
                    from_planes(planes, chunk["plane_bits"], chunk["n_tokens"])
                )
        return np.concatenate(blocks)[start - starts[first] :][:count]


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the token files in ``input_dir`` into a DataFrame with ``DOCUMENT_TOKENS_SCHEMA``.

    ``start`` is a document's token offset in the whole stream, and ``token_ids`` holds its ids
    as little-endian 32-bit integers.
    """
    root = HadoopPath(spark, input_dir).uri().rstrip("/")

    def read_shards(batches: Batches) -> Batches:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            reader = ShardReader(root, shard["shard"])
            index = _read_index(root, "documents", shard["shard"])
            offsets = lengths_to_offsets(index["n_tokens"].to_numpy())
            for batch_slice in chunk_slices(offsets, _MAX_BATCH_TOKENS):
                bounds = offsets[batch_slice.start : batch_slice.stop + 1]
                token_ids = from_bytes(
                    reader.read(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]
                ).cast(pa.binary())
                columns = [
                    index["doc_id"][batch_slice],
                    shard["start"] + bounds[:-1],
                    np.diff(bounds),
                    token_ids,
                ]
                yield pa.record_batch(columns, schema=DOCUMENT_TOKENS_SCHEMA)

    shard_index = spark.read.parquet(f"{input_dir}/shards")
    return map_arrow_batches(
        shard_index.repartition(max(shard_index.count(), 1)),
        read_shards,
        DOCUMENT_TOKENS_SCHEMA,
    )
