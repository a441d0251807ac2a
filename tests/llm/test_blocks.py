"""Tests for lossless block serialization and cogrouping by shard. All values are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tillflow.llm import blocks
from tillflow.llm.arrays import stable_argsort
from tillflow.session import session_settings
from tillflow.workspace import materialize_in_buckets

BOUNDARY_VALUES = [
    0,
    1,
    -1,
    255,
    256,
    2**21,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
    2**63 - 1,
    -(2**63),
]


@pytest.mark.parametrize("length", [0, 1, 3000])
@pytest.mark.parametrize("first", ["key", "first"])
def test_block_round_trip_preserves_unsorted_values(length, first):
    rng = np.random.default_rng(0)
    columns = {
        first: rng.choice(BOUNDARY_VALUES, length),
        "second": rng.choice(BOUNDARY_VALUES, length),
        "weight": rng.choice(BOUNDARY_VALUES, length).astype(np.int32),
        "fraction": rng.choice([0.0, -0.0, np.nan, np.inf, *rng.random(500)], length),
        "other_length": np.arange(7),
    }
    unpacked = blocks.unpack(
        blocks.pack_block(columns, 0, "rows", [first, "second"])["block"][0].as_py()
    )
    assert {
        name: (column.dtype, column.tobytes()) for name, column in unpacked.items()
    } == {name: (column.dtype, column.tobytes()) for name, column in columns.items()}


@pytest.mark.parametrize("shift", [0, 8, 16, 24])
def test_unused_bytes_are_dropped_before_compression(shift):
    values = np.random.default_rng(0).integers(0, 100, 10_000) << shift
    block = blocks.pack_block({"value": values}, 0, "rows")["block"][0].as_py()
    assert np.array_equal(blocks.unpack(block)["value"], values)
    assert len(zstandard.decompress(block)) < 1.1 * len(values)


def test_unpack_supports_column_projection():
    block = blocks.pack_block(
        {"key": np.array(BOUNDARY_VALUES), "count": np.array(BOUNDARY_VALUES[::-1])},
        0,
        "rows",
    )["block"][0].as_py()
    ((name, column),) = blocks.unpack(block, ["count"]).items()
    assert (name, column.tolist()) == ("count", BOUNDARY_VALUES[::-1])


@pytest.mark.parametrize("length", [0, 1, 4096])
def test_stable_argsort_preserves_order_of_equal_keys(length):
    keys = np.random.default_rng(0).choice(BOUNDARY_VALUES, length)
    assert list(stable_argsort(keys)) == list(np.argsort(keys, kind="stable"))


@pytest.mark.parametrize(("uses_buckets", "shuffles"), [("true", 1), ("false", 2)])
def test_map_shards_cogroups_by_shard_and_avoids_shuffling_bucketed_blocks(
    spark, uses_buckets, shuffles
):
    def make_blocks_df(part: str, values: np.ndarray):
        return spark.createDataFrame(
            pa.Table.from_batches(
                blocks.partition_into_blocks({"value": values}, values % 7, part)
            )
        )

    schema = pa.schema(
        {"shard": pa.int64(), "held": pa.int64(), "streamed": pa.int64()}
    )

    def sum_shard(shard, buffered, stream):
        totals = [
            shard,
            buffered["kept"]["value"].sum(),
            sum(batch["value"].sum() for batch in stream),
        ]
        yield pa.record_batch([[total] for total in totals], schema=schema)

    tables_before = spark.catalog.listTables()
    low_df, high_df = (
        materialize_in_buckets(make_blocks_df("kept", np.arange(n, n + 50)), 3, "shard")
        for n in (0, 50)
    )
    assert spark.catalog.listTables() == tables_before
    with session_settings(spark, {"spark.sql.sources.bucketing.enabled": uses_buckets}):
        totals_df = blocks.map_shards(
            make_blocks_df("sent", np.arange(30)),
            range(7),
            "sent",
            sum_shard,
            schema,
            (low_df.union(high_df), 3),
        )
        assert (
            totals_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == shuffles
        )
        assert sorted(totals_df.collect()) == [
            (n, sum(range(n, 100, 7)), sum(range(n, 30, 7))) for n in range(7)
        ]
