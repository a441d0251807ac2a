"""Mix sources to target weights by apportioning fixed-size blocks of words.

Each source is hash-partitioned into shards. A shard's documents, in a seeded order, form a circular sequence
of words that is split into blocks. The Sainte-Laguë method allocates an integer number of blocks to each
source, and then to each of its shards. A shard samples that many consecutive blocks from a seeded start,
wrapping around if needed, so no word is repeated until every word in its shard has been sampled.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.logic import null_safe_join_condition
from tillflow.llm.apportionment import allocate_capped_shares, sainte_lague
from tillflow.llm.tables import WORD_PATTERN, row_as_struct
from tillflow.workspace import create_small_dataframe

# Maps source names, sorted by code point with nulls last, to their weights.
Weights = Callable[[Sequence[str | None]], Iterable[float]]

# These limits bound the size of the quota table, which is computed on the driver and broadcast.
MAX_SOURCES = 200_000
MAX_EXTRA_SHARDS = 200_000

_QUOTA_COLUMNS = {
    "source": "string",
    "shard": "bigint",
    "source_size": "bigint",
    "target": "double",
    "shard_size": "bigint",
    "shard_quota": "bigint",
}


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    return lambda sources: [weights.get(source, 0) for source in sources]


def repeating_weights(*pattern: float) -> Weights:
    """Assign weights to the sorted sources by cycling through ``pattern``."""
    return lambda sources: itertools.islice(itertools.cycle(pattern), len(sources))


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``budget`` times the corpus word count, using each word at most ``max_passes`` times."""

    weights: Weights
    budget: float = 1.0
    max_passes: int = 1
    block_words: int = 16
    shard_documents: int = 256
    seed: int = 0


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sampling plan for each row, keeping the original row in the ``document`` struct.

    ``size`` is the row's word count, ``spans`` holds the (``start``, ``length``) of each sampled word range,
    and ``taken`` is their total length. ``source_size`` and ``target`` are the source's available and target
    word counts, and ``shard_quota`` is the number of blocks allocated to the row's ``shard``. At most two
    documents are split per shard.

    Null or empty text has size 0, and a null source is treated as its own source. Every row is counted, even
    with a null or duplicate ``doc_id``; rows with the same id and text are interchangeable. The result
    depends on the seed but not on partitioning. Empty input returns no rows.
    """
    sharded_df = _assign_shards(documents, config)
    quotas_df = create_small_dataframe(
        documents.sparkSession, _QUOTA_COLUMNS, _allocate_quotas(sharded_df, config)
    )
    shard_window = (
        Window.partitionBy("source", "shard")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned_df = sharded_df.withColumn(
        "position", F.sum("size").over(shard_window) - F.col("size")
    )
    return (
        positioned_df.alias("placed")
        .join(
            F.broadcast(quotas_df).alias("quotas"),
            null_safe_join_condition("placed", "quotas", ["source", "shard"]),
        )
        .select(
            "placed.*",
            "source_size",
            "target",
            "shard_quota",
            _compute_spans(config).alias("spans"),
        )
        .withColumn(
            "taken",
            F.aggregate(
                "spans.length", F.lit(0).cast("bigint"), lambda total, n: total + n
            ),
        )
        .drop("draw", "position")
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return whole documents, one row per sampled copy. A partial copy counts if at least half is sampled."""
    plan_df = plan_mix(documents, config)
    num_copies = F.round(F.try_divide("taken", "size")).cast("int")
    return plan_df.select(
        "document", F.explode(F.array_repeat(F.lit(0), num_copies))
    ).select("document.*")


def _assign_shards(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Shard each source in proportion to its document count, so that every shard fits in one task."""
    source_counts = (
        documents.groupBy(F.col("source").cast("string"))
        .count()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_counts) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have up to {MAX_SOURCES} sources; group them first"
        )
    docs_per_shard = max(
        config.shard_documents,
        math.ceil(sum(count for _, count in source_counts) / MAX_EXTRA_SHARDS),
    )
    shard_counts_df = create_small_dataframe(
        documents.sparkSession,
        {"name": "string", "shards": "bigint"},
        [
            (source, math.ceil(count / docs_per_shard))
            for source, count in source_counts
        ],
    )
    hashed_df = documents.select(
        row_as_struct(),
        "doc_id",
        F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw"),
    )
    return (
        hashed_df.join(
            F.broadcast(shard_counts_df), F.col("source").eqNullSafe(F.col("name"))
        )
        .withColumn("shard", F.pmod("draw", "shards"))
        .drop("name", "shards")
    )


def _allocate_quotas(sharded_df: DataFrame, config: MixConfig) -> list[tuple]:
    """Allocate a block quota to each shard and return rows matching ``_QUOTA_COLUMNS``."""
    shards = (
        sharded_df.groupBy("source", "shard").agg(F.sum("size").alias("size")).toArrow()
    )
    sources = (
        shards.sort_by("shard")
        .group_by("source", use_threads=False)
        .aggregate([("shard", "list"), ("size", "list"), ("size", "sum")])
        .sort_by("source")
    )
    names = sources["source"].to_pylist()
    sizes = sources["size_sum"].to_pylist()
    weights = [Fraction(weight) for weight in config.weights(names)]
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative")
    targets = allocate_capped_shares(
        Fraction(config.budget) * sum(sizes),
        weights,
        [config.max_passes * size for size in sizes],
    )
    block_caps = [
        _max_blocks_per_shard(shard_sizes, config)
        for shard_sizes in sources["size_list"]
    ]
    # A fully sampled source needs all its blocks, including the partial block at the end of each shard.
    total_blocks = sum(
        (
            sum(shard_caps)
            if target == config.max_passes * size
            else target / config.block_words
        )
        for target, size, shard_caps in zip(targets, sizes, block_caps)
    )
    source_quotas = sainte_lague(
        round(total_blocks), weights, [sum(shard_caps) for shard_caps in block_caps]
    )
    return [
        (source["source"], shard, source["size_sum"], float(target), size, shard_quota)
        for source, target, source_quota, shard_caps in zip(
            sources.to_pylist(), targets, source_quotas, block_caps
        )
        for shard, size, shard_quota in zip(
            source["shard_list"],
            source["size_list"],
            sainte_lague(source_quota, source["size_list"], shard_caps),
        )
    ]


def _max_blocks_per_shard(shard_sizes: pa.ListScalar, config: MixConfig) -> list[int]:
    """Return the maximum number of blocks that can be sampled from each shard."""
    return [
        math.ceil(Fraction(config.max_passes * size, config.block_words))
        for size in shard_sizes.as_py()
    ]


def _compute_spans(config: MixConfig) -> Column:
    """Return the overlap between the document and the sampled block range on each pass over the shard."""
    shard_size = F.col("shard_size")
    shard_hash = F.xxhash64(F.lit(config.seed), "placed.source", "placed.shard")
    sample_start = (
        F.pmod(
            shard_hash, F.greatest(F.ceil(shard_size / config.block_words), F.lit(1))
        )
        * config.block_words
    )
    sample_end = sample_start + F.least(
        F.col("shard_quota") * config.block_words, shard_size * config.max_passes
    )

    def compute_overlap(pass_index: Column) -> Column:
        position = F.col("position") + pass_index * shard_size
        start = F.greatest(sample_start - position, F.lit(0))
        return F.struct(
            start.alias("start"),
            (F.least(sample_end - position, "size") - start).alias("length"),
        )

    pass_indices = F.sequence(F.lit(0), F.lit(config.max_passes))
    return F.filter(
        F.transform(pass_indices, compute_overlap), lambda span: span["length"] > 0
    )
