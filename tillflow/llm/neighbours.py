"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots in a similar order. Each vector is therefore represented by its
nearest pivots, sorted by distance, and added to those pivots' posting lists. A query reads the posting
lists of its own nearest pivots, ranks the candidates by Spearman's footrule distance, and reranks the
top candidates by exact cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import lengths_to_offsets, concat_ranges
from tillflow.llm.executors import Batches, map_arrow_batches
from tillflow.llm.tables import bounded_sample
from tillflow.operators.ordered import top_per_group
from tillflow.workspace import materialize

_PERMUTATION_SCHEMA = pa.schema({"permutation": pa.list_(pa.int16())})
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "footrule": pa.int64(),
    }
)
_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """A vector index whose ``entries`` have ``vec_id``, ``embedding`` and ``permutation`` columns.

    A permutation holds the indices of the ``prefix`` nearest rows of ``pivots``.
    """

    pivots: np.ndarray
    prefix: int
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int = 4096, prefix: int = 128, seed: int = 0
    ) -> PermutationIndex:
        """Index all valid rows, using a hash sample of at most ``n_pivots`` distinct vectors as pivots.

        A row is dropped if its id is null, or if its vector is null, is zero, has a null or non-finite
        component, or does not have the most common length. Duplicate rows are all indexed. Other columns
        are ignored, and empty input produces an empty index.
        """
        if not 0 < n_pivots <= 1 << 15:
            raise ValueError("An index has 1 to 32,768 pivots")
        length_counts_df = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimensions, _ = length_counts_df.orderBy(F.desc("count"), "length").first() or (
            1,
            0,
        )
        valid_df = _filter_valid_vectors(vectors).where(
            F.size("embedding") == dimensions
        )
        sample = bounded_sample(valid_df.select("embedding"), n_pivots, seed).toArrow()
        pivots = _l2_normalize(_to_matrix(sample["embedding"], dimensions))
        prefix = min(prefix, len(pivots))
        return cls(
            pivots, prefix, materialize(_with_permutations(valid_df, pivots, prefix))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = 0.1,
        min_rerank: int = 128,
        shard_rows: int = 8192,
    ) -> DataFrame:
        """Return the ``k`` approximate nearest neighbours of each query.

        The output columns are ``query_id``, ``rank``, ``vec_id``, ``score`` (cosine similarity) and ``footrule``.

        Entries are hashed into shards and queries into blocks of about ``shard_rows`` rows, so no vector
        or pivot becomes a hot key. Each task searches one shard for one block. Within a shard, a query reranks
        the top ``rerank_share`` of entries by footrule distance (at least ``min_rerank``), including ties.

        A query never matches its own id. Score ties are broken by ascending id. Invalid queries return no
        rows, and queries are deduplicated by id, keeping the lexicographically smallest vector.
        """
        dimensions = self.pivots.shape[1]
        prefix = self.prefix
        n_pivots = len(self.pivots)
        valid_df = _filter_valid_vectors(queries).where(
            F.size("embedding") == dimensions
        )
        deduplicated_df = valid_df.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        encoded_queries_df = materialize(
            _with_permutations(deduplicated_df, self.pivots, prefix)
        )
        num_shards, num_blocks = (
            max(math.ceil(df.count() / shard_rows), 1)
            for df in (self.entries, encoded_queries_df)
        )

        def search_shard(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(entries) or not len(query_block):
                return _NEIGHBOURS_SCHEMA.empty_table()
            inverted_index = InvertedIndex(
                _to_matrix(entries["permutation"], prefix), n_pivots
            )
            ids = entries["vec_id"].to_numpy()
            vectors = _l2_normalize(_to_matrix(entries["embedding"], dimensions))
            num_candidates = max(math.ceil(rerank_share * len(ids)), min_rerank, k)
            query_vectors = _l2_normalize(
                _to_matrix(query_block["embedding"], dimensions)
            )
            results = []
            for query_id, query_vector, permutation in zip(
                query_block["vec_id"].to_numpy(),
                query_vectors,
                _to_matrix(query_block["permutation"], prefix),
            ):
                footrule = inverted_index.footrule(permutation)
                candidates = _bottom_k_with_ties(
                    footrule, np.flatnonzero(ids != query_id), num_candidates
                )
                # Unlike a matrix product, this guarantees identical scores for identical vectors.
                scores = (vectors[candidates] * query_vector).sum(axis=1)
                top_k = np.lexsort((ids[candidates], -scores))[:k]
                row_indices = candidates[top_k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[row_indices],
                        scores[top_k],
                        footrule[row_indices],
                    )
                )
            return pa.table(
                [np.concatenate(column) for column in zip(*results)],
                schema=_NEIGHBOURS_SCHEMA,
            )

        def assign_bucket(num_buckets: int) -> Column:
            return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_buckets)).cast(
                "int"
            )

        def explode_buckets(num_buckets: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

        index_df = self.entries.select(
            "*",
            assign_bucket(num_shards).alias("shard"),
            explode_buckets(num_blocks).alias("block"),
        )
        query_df = encoded_queries_df.select(
            "*",
            explode_buckets(num_shards).alias("shard"),
            assign_bucket(num_blocks).alias("block"),
        )
        cogrouped = index_df.groupBy("shard", "block").cogroup(
            query_df.groupBy("shard", "block")
        )
        shard_results_df = cogrouped.applyInArrow(
            search_shard, from_arrow_schema(_NEIGHBOURS_SCHEMA)
        )
        nearest_df = top_per_group(
            shard_results_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return nearest_df.select("query_id", "rank", "vec_id", "score", "footrule")

    def recall(self, queries: DataFrame, k: int, **options) -> float | None:
        """Return recall@k of ``search`` with ``options`` against brute force, or None if there are no neighbours."""
        exact_df = self.search(queries, k, rerank_share=1).select("query_id", "vec_id")
        approx_df = (
            self.search(queries, k, **options)
            .select("query_id", "vec_id", F.lit(1).alias("hit"))
            .distinct()
        )
        return (
            exact_df.join(approx_df, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.coalesce("hit", F.lit(0))))
            .first()[0]
        )


class InvertedIndex:
    """Maps each pivot to the vectors whose permutations contain it, along with its rank in each."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._count, self._prefix = permutations.shape
        pivot_order = np.argsort(permutations.ravel(), kind="stable")
        self._vectors, self._places = np.divmod(pivot_order, max(self._prefix, 1))
        self._lengths = np.bincount(permutations.ravel(), minlength=n_pivots)
        self._starts = lengths_to_offsets(self._lengths)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance from ``permutation`` to each indexed vector.

        This is the sum of absolute rank differences over the pivots in either list, with a missing pivot
        ranked ``2 * prefix``. Only shared pivots reduce the distance from that of two disjoint lists, so
        only the posting lists of the query's pivots are read.
        """
        lengths = self._lengths[permutation]
        missing_rank = 2 * self._prefix
        postings = concat_ranges(self._starts[permutation], lengths)
        max_ranks = np.maximum(
            self._places[postings], np.repeat(np.arange(self._prefix), lengths)
        )
        overlap_scores = np.bincount(
            self._vectors[postings], missing_rank - max_ranks, self._count
        ).astype(np.int64)
        return 2 * ((missing_rank - np.arange(self._prefix)).sum() - overlap_scores)


def _bottom_k_with_ties(values: np.ndarray, indices: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` elements of ``indices`` with the lowest ``values``, plus any ties."""
    if len(indices) <= k:
        return indices
    return indices[values[indices] <= np.partition(values[indices], k - 1)[k - 1]]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return typed_df.where(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    dimensions = pivots.shape[1]
    chunk_size = _MAX_BATCH_ELEMENTS // max(len(pivots), 1)

    def append_permutations(batches: Batches) -> Batches:
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            distances = (
                -_l2_normalize(_to_matrix(chunk["embedding"], dimensions))
                @ broadcast_pivots.value.T
            )
            nearest = np.sort(
                np.argpartition(distances, max(prefix - 1, 0), axis=1)[:, :prefix],
                axis=1,
            )
            order = np.argsort(
                np.take_along_axis(distances, nearest, axis=1), axis=1, kind="stable"
            )
            pivot_ids = (
                np.take_along_axis(nearest, order, axis=1).astype(np.int16).ravel()
            )
            yield chunk.append_column(
                "permutation",
                pa.ListArray.from_arrays(np.arange(len(chunk) + 1) * prefix, pivot_ids),
            )

    return map_arrow_batches(
        vectors,
        append_permutations,
        _PERMUTATION_SCHEMA,
        passed_on=["vec_id", "embedding"],
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by a power of two first: this is exact and prevents overflow or underflow when squaring.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
