"""Shuffle and store large, narrow tables as compressed columnar blocks.

A row of a few numbers takes several times its raw size in a shuffle. To avoid that overhead, tasks sort rows
by ``shard`` and pack many of them into one Spark row. ``block`` holds their columns, and ``part`` names their
logical table, so that several tables can share one shuffle.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import find_run_offsets
from tillflow.llm.executors import Batches, map_arrow_batches

ColumnArrays = dict[str, np.ndarray]

BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "part": pa.string(), "block": pa.binary()}
)

# Spark copies each value several times, so multi-megabyte blocks would inflate executor heap usage.
BLOCK_ROWS = 50_000

# A ``key`` column is split into three bit fields, which compress well when their values are small.
KEY_FIELD_BITS = 21
_KEY_FIELDS = ("key_high", "key_middle", "key_low")

# Placeholder for the next entry in a column's 64-bit overflow array.
_OVERFLOW_SENTINEL = -1 << 31

# Byte matches in numeric data are mostly coincidental, so searching widely for short ones costs time and saves no space.
_COMPRESSION = zstandard.ZstdCompressionParameters.from_level(
    1, hash_log=8, min_match=7
)

_MAX_BATCH_ROWS = 500_000
_SHARDS_PER_TASK = 4
_PARTIAL_SUMS_SCHEMA = pa.schema({"place": pa.int64(), "value": pa.int64()})


def take(table: ColumnArrays, selection: np.ndarray | slice) -> ColumnArrays:
    return {name: column[selection] for name, column in table.items()}


def concat_tables(tables: Sequence[ColumnArrays]) -> ColumnArrays:
    return {
        name: np.concatenate([table[name] for table in tables]) for name in tables[0]
    }


def coalesce_tables(tables: Iterable[ColumnArrays]) -> Iterator[ColumnArrays]:
    """Merge consecutive tables into fewer, non-empty tables of bounded size."""
    pending, n_rows = [], 0
    for table in tables:
        pending.append(table)
        n_rows += len(next(iter(table.values())))
        if n_rows >= _MAX_BATCH_ROWS:
            table = concat_tables(pending)
            pending = []
            n_rows = 0
            yield table
    if n_rows:
        yield concat_tables(pending)


def in_shard_range(shards: np.ndarray, shard_range: range) -> np.ndarray:
    return (shards >= shard_range.start) & (shards < shard_range.stop)


def split_into_passes(n_shards: int, n_passes: int) -> list[range]:
    """Split the shards into at most ``n_passes`` ranges.

    Each range is 25% shorter than the previous one, because earlier passes leave their results on disk.
    """
    bounds = [
        round(n_shards * (1 - 0.75**pass_no) / (1 - 0.75**n_passes))
        for pass_no in range(n_passes + 1)
    ]
    return [
        range(start, end) for start, end in itertools.pairwise(bounds) if start < end
    ]


def get_num_tasks(spark: SparkSession, n_shards: int) -> int:
    """Return a task count that assigns several shards to each task, unless that would leave cores idle."""
    return max(
        n_shards // _SHARDS_PER_TASK,
        min(n_shards, 2 * spark.sparkContext.defaultParallelism),
    )


def pack_block(
    table: ColumnArrays, shard: int, part: str, delta_cols: Sequence[str] = ()
) -> pa.RecordBatch:
    """Serialize a table into one compressed block. Its columns may differ in length.

    Compression is best when integers are small, floats repeat, and the rows are sorted by ``key`` or,
    if there is no such column, by ``delta_cols``. Those sort columns are delta-encoded.
    """
    if "key" in table:
        table, delta_cols, mask = dict(table), _KEY_FIELDS, (1 << KEY_FIELD_BITS) - 1
        keys = table.pop("key")
        table.update(
            zip(
                delta_cols,
                (
                    keys >> 2 * KEY_FIELD_BITS,
                    keys >> KEY_FIELD_BITS & mask,
                    keys & mask,
                ),
            )
        )
    columns = {name: _encode_int32(column) for name, column in table.items()}
    _delta_encode([columns[name][0] for name in delta_cols])
    layout, buffers = {}, []
    for name, (encoded, overflow) in columns.items():
        used_bits = int(np.bitwise_or.reduce(encoded))
        shifts = [shift for shift in (24, 16, 8, 0) if used_bits >> shift & 255]
        layout[name] = table[name].dtype.str, len(encoded), shifts, len(overflow)
        buffers += [
            *(
                (encoded >> shift if shift else encoded).astype(np.uint8)
                for shift in shifts
            ),
            overflow.tobytes(),
        ]
    block = _compress_frame(
        [json.dumps([layout, list(delta_cols)]).encode() + b"\n", *buffers]
    )
    return pa.record_batch([[shard], [part], [block]], schema=BLOCK_SCHEMA)


def unpack(block: bytes, names: Collection[str] | None = None) -> ColumnArrays:
    """Deserialize a block. Selecting columns with ``names`` is faster, but omits delta-encoded columns."""
    body = zstandard.decompress(block)
    offset = body.index(b"\n") + 1
    (layout, delta_cols), columns = json.loads(body[:offset]), {}
    for name, (_, length, shifts, n_overflow) in layout.items():
        planes = np.frombuffer(body, np.uint8, len(shifts) * length, offset).reshape(
            len(shifts), length
        )
        overflow = np.frombuffer(body, np.int64, n_overflow, offset + planes.nbytes)
        offset += planes.nbytes + overflow.nbytes
        if names is None or (name in names and name not in delta_cols):
            columns[name] = _from_byte_planes(planes, shifts), overflow
    delta_cols = delta_cols if names is None else ()
    _delta_decode([columns[name][0] for name in delta_cols])
    table = {
        name: _decode_int32(*column, np.dtype(layout[name][0]))
        for name, column in columns.items()
    }
    if tuple(delta_cols) == _KEY_FIELDS:
        keys, *lower_fields = map(table.pop, delta_cols)
        for field in lower_fields:
            keys <<= KEY_FIELD_BITS
            keys |= field
        table["key"] = keys
    return table


def partition_into_blocks(
    table: ColumnArrays, shards: np.ndarray, part: str, delta_cols: Sequence[str] = ()
) -> Batches:
    """Partition rows by shard and pack them into blocks, preserving row order within each block."""
    order = np.argsort(shards, kind="stable")
    for shard_start, shard_end in itertools.pairwise(find_run_offsets(shards[order])):
        for start in range(shard_start, shard_end, BLOCK_ROWS):
            indices = order[start : min(start + BLOCK_ROWS, shard_end)]
            yield pack_block(
                take(table, indices), int(shards[indices[0]]), part, delta_cols
            )


def map_blocks(
    blocks: DataFrame,
    func: Callable[[ColumnArrays], Batches],
    schema: pa.Schema = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to the unpacked rows, a few whole blocks at a time."""

    def process_partition(batches: Batches) -> Batches:
        for table in coalesce_tables(
            unpack(block.as_py()) for batch in batches for block in batch["block"]
        ):
            yield from func(table)

    return map_arrow_batches(blocks.select("block"), process_partition, schema)


def map_shards(
    blocks: DataFrame,
    shard_range: range,
    streamed_part: str,
    func: Callable[[int, dict[str, ColumnArrays], Iterator[ColumnArrays]], Batches],
    schema: pa.Schema = BLOCK_SCHEMA,
    bucketed: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """Shuffle the blocks in ``shard_range`` by shard, and call ``func(shard, buffered_parts, stream)`` on each shard.

    ``streamed_part`` arrives in batches of bounded size. All other parts are buffered in memory, keyed by name.
    ``bucketed`` gives additional blocks already bucketed by ``shard``, and their bucket count, to avoid reshuffling them.
    """

    def process_partition(batches: Batches) -> Batches:
        entries = (
            entry
            for batch in batches
            for entry in zip(
                batch["shard"].to_pylist(), batch["part"].to_pylist(), batch["block"]
            )
        )
        for shard, shard_entries in itertools.groupby(entries, itemgetter(0)):
            buffered_parts, stream = {}, iter(())
            for part, part_entries in itertools.groupby(shard_entries, itemgetter(1)):
                tables = (unpack(block.as_py()) for _, _, block in part_entries)
                if part == streamed_part:
                    stream = coalesce_tables(tables)
                    break
                buffered_parts[part] = concat_tables(list(tables))
            yield from func(shard, buffered_parts, stream)

    in_range = F.col("shard").between(shard_range[0], shard_range[-1])
    sort_keys = [F.col("part") == streamed_part, "part"]
    if bucketed is None:
        partitioned = blocks.filter(in_range).repartitionById(
            get_num_tasks(blocks.sparkSession, len(shard_range)), "shard"
        )
        return map_arrow_batches(
            partitioned.sortWithinPartitions("shard", *sort_keys),
            process_partition,
            schema,
        )
    bucketed_blocks, n_buckets = bucketed
    all_blocks = (
        blocks.filter(in_range)
        .repartition(n_buckets, "shard")
        .union(bucketed_blocks.filter(in_range))
    )
    # The window co-locates and sorts each shard, and shuffles only if Spark finds that the bucketing doesn't match.
    row_number = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys))
    return map_arrow_batches(
        all_blocks.withColumn("place", row_number), process_partition, schema
    )


def sum_over_blocks(
    blocks: DataFrame,
    func: Callable[[ColumnArrays], Sequence[int]],
    size: int,
    *names: str,
) -> list[int]:
    """Apply ``func``, which returns up to ``size`` integers, to each block and sum the results element-wise.

    If ``names`` are given, ``func`` receives only those columns, as with ``unpack``.
    """

    def sum_partition(batches: Batches) -> Batches:
        partial_sums = np.zeros(size, np.int64)
        for block in (block for batch in batches for block in batch["block"]):
            values = func(unpack(block.as_py(), names or None))
            partial_sums[: len(values)] += values
        yield pa.record_batch(
            [np.arange(size), partial_sums], schema=_PARTIAL_SUMS_SCHEMA
        )

    totals = dict(
        map_arrow_batches(blocks.select("block"), sum_partition, _PARTIAL_SUMS_SCHEMA)
        .groupBy("place")
        .sum("value")
        .collect()
    )
    return [totals.get(index, 0) for index in range(size)]


def _encode_int32(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a column as int32 values plus an int64 overflow array. Floats are dictionary-encoded."""
    if column.dtype == np.float64:
        dict_array = pa.array(column.view(np.int64)).dictionary_encode()
        indices = dict_array.indices.to_numpy()
        is_first_occurrence = np.diff(np.maximum.accumulate(indices), prepend=-1) > 0
        return (
            np.where(is_first_occurrence, _OVERFLOW_SENTINEL, indices),
            dict_array.dictionary.to_numpy(),
        )
    encoded = column.astype(np.int32)
    overflow_indices = np.flatnonzero(
        (encoded != column) | (encoded == _OVERFLOW_SENTINEL)
    )
    encoded[overflow_indices] = _OVERFLOW_SENTINEL
    return encoded, column[overflow_indices].astype(np.int64)


def _decode_int32(
    encoded: np.ndarray, overflow: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    if dtype == np.float64:
        encoded[encoded == _OVERFLOW_SENTINEL] = np.arange(len(overflow))
        return overflow[encoded].view(dtype)
    column = encoded.astype(dtype)
    if len(overflow):
        column[encoded == _OVERFLOW_SENTINEL] = overflow
    return column


def _from_byte_planes(planes: np.ndarray, shifts: Sequence[int]) -> np.ndarray:
    """Reassemble int32 values from byte planes at the given descending bit ``shifts``. Missing bytes are zero."""
    values = np.zeros(planes.shape[1], np.int32)
    for plane, shift, next_shift in zip(planes, shifts, [*shifts[1:], 0]):
        values |= plane
        if shift:
            values <<= shift - next_shift
    return values


def _delta_encode(columns: Sequence[np.ndarray]) -> None:
    """Delta-encode each column in place, restarting wherever an earlier column changes."""
    same_prefix = True
    for column in columns:
        column[1:] -= column[:-1] * same_prefix
        same_prefix &= column[1:] == 0


def _delta_decode(columns: Sequence[np.ndarray]) -> None:
    if not columns:
        return
    first, *rest = columns
    is_run_start = first != 0
    np.cumsum(first, dtype=np.int32, out=first)
    indices = np.arange(len(first), dtype=np.int32)
    for column in rest:
        run_starts = np.maximum.accumulate(indices * is_run_start)
        prefix_sums = np.cumsum(column, dtype=np.int32)
        is_run_start |= column != 0
        column -= prefix_sums
        np.add(prefix_sums, column.take(run_starts), out=column)


def _compress_frame(buffers: Sequence[bytes | np.ndarray]) -> bytes:
    """Compress buffers into one Zstandard frame, flushing after each large buffer to entropy-code it separately."""
    compressor = zstandard.ZstdCompressor(compression_params=_COMPRESSION).compressobj(
        sum(map(len, buffers))
    )
    chunks = []
    for buffer in buffers:
        chunks.append(compressor.compress(buffer))
        if len(buffer) >= 512:
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])
