"""Near-duplicate detection with SimHash, using exact tiled comparison of fingerprints.

Fingerprints within Hamming distance ``radius`` have popcounts that differ by at most ``radius``. Distinct
fingerprints are therefore grouped into tiles of equal popcount, and only tile pairs with counts that close
are compared, using XOR and a bit count. To distribute the work, tiles are built within buckets (the ``zone``
column): close fingerprints match on at least one of any ``radius + 1`` disjoint bands of bits, and each
fingerprint is assigned to one bucket per band. Neither step introduces false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    split_batches_by_size,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
    to_bytes,
)
from tillflow.llm.executors import Batches, map_arrow_batches
from tillflow.llm.tables import document_key, sanitize_text, row_as_struct
from tillflow.operators.graph import connected_components
from tillflow.operators.ordered import top_per_group
from tillflow.workspace import broadcast_if_small, materialize

HASH_SEED = 42

_FINGERPRINT_SCHEMA = pa.schema({"bits": pa.int64()})
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_MAX_BATCH_BYTES = 1 << 20
_MAX_BATCH_ROWS = 64
_MAX_BATCH_EDGES = 1 << 19


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes, duplicates included.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text without words hashes to zero.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_starts = to_bytes(pc.binary_replace_slice(words, 0, 0, " "))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
    shingle_starts = concat_ranges(offsets[:-1], n_shingles)
    shingle_ends = shingle_starts + np.minimum(n_words, shingle_words)[text_indices]
    content = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        (word_starts[shingle_starts] + 1).tolist(), word_starts[shingle_ends].tolist()
    )
    hashes = np.array(
        [digest(content[start:stop], HASH_SEED) for start, stop in spans], "<u8"
    )
    # Counting byte values first, then expanding to bits, takes an eighth of the work of counting each bit.
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
    ).view("<i8")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    *,
    tile_size: int = 1024,
    zone_size: int = 8192,
) -> DataFrame:
    """Return each row's hex ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in its connected component.

    ``is_first`` flags that representative document. Several rows share its ``key`` only if they have the
    same id and text. ``tile_size`` and ``zone_size`` (the target bucket size) control how the work is
    distributed and do not affect the result.

    Null and empty texts have fingerprint zero and are matched normally; long texts are not truncated.
    Null ids sort last, and ties on id are broken by text hash. Other columns are ignored, and empty
    input returns no rows.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _MAX_BATCH_BYTES):
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "bits": compute_simhashes(batch["text"], shingle_words),
                }
            )

    texts = documents.select(document_key().alias("key"), sanitize_text("text"))
    rows = materialize(
        map_arrow_batches(
            texts, compute_fingerprints, _FINGERPRINT_SCHEMA, passed_on=["key"]
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key")
    distinct_fingerprints = materialize(
        rows.groupBy("bits").agg(F.min(sort_key).alias("rank"))
    )
    roots = connected_components(
        find_hamming_edges(
            distinct_fingerprints.select("bits"), radius, tile_size, zone_size
        )
    )
    members = distinct_fingerprints.join(
        roots, F.col("bits") == F.col("node"), "left"
    ).select("bits", "rank", F.coalesce("root", "bits").alias("root"))
    representatives = materialize(
        members.groupBy("root").agg(F.min("rank")["key"].alias("first"))
    )
    return rows.join(
        materialize(members.join(representatives, "root").select("bits", "first")),
        "bits",
    ).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("is_first"),
        "key",
    )


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the representative row, unchanged, of each group from ``find_near_duplicate_groups``.

    Only the keys of rows that may be dropped are joined to the documents. If they are small enough to
    broadcast, texts are not shuffled, except for rows that duplicate a representative's id and text.
    """
    duplicate_keys = materialize(
        groups.groupBy("key", "is_first").count().filter("NOT is_first OR count > 1")
    )
    rows = documents.select(row_as_struct(), document_key().alias("key"))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    ).select("document")
    if not (tied_keys := duplicate_keys.filter("is_first")).isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_keys), "key", "left_semi")
        deduplicated = deduplicated.union(
            top_per_group(
                tied_rows, ["key"], [F.to_json("document")], 1, "rank"
            ).select("document")
        )
    return deduplicated.select("document.*")


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int, zone_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) over the distinct ``bits`` with the same components as all pairs within ``radius``."""
    bucket_keys = _bucket_keys(fingerprints.count() // zone_size, radius)
    bucketed = fingerprints.select(
        "bits",
        F.bit_count("bits").alias("population"),
        F.explode(bucket_keys).alias("zone"),
    )
    group_keys = ["zone", "population"]
    tile_counts = materialize(
        bucketed.groupBy(*group_keys).agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        )
    )
    tiles = materialize(
        bucketed.join(broadcast_if_small(tile_counts), group_keys)
        .groupBy(
            F.struct(
                *group_keys, F.pmod(F.xxhash64("bits"), "tiles").alias("number")
            ).alias("tile")
        )
        .agg(F.collect_list("bits").alias("members"))
    )
    tile_ids = tile_counts.select(
        *group_keys, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("number")
    )
    tile_key = F.struct(*group_keys, "number")
    candidate_popcounts = F.explode(
        F.sequence("population", F.col("population") + radius)
    ).alias("population")
    tile_pairs = (
        tile_ids.select(tile_key.alias("left"), "zone", candidate_popcounts)
        .join(tile_ids.select(tile_key.alias("right"), *group_keys), group_keys)
        .filter(F.col("left") <= F.col("right"))
        .join(tiles.toDF("left", "a"), "left")
        .join(tiles.toDF("right", "b"), "right")
    )

    def compare_tiles(batches: Batches) -> Batches:
        edge_buffer = [np.zeros((2, 0), np.uint64)]
        n_buffered = 0
        for left, right in (
            pair for batch in batches for pair in zip(batch["a"], batch["b"])
        ):
            a, b = (side.values.to_numpy().view(np.uint64) for side in (left, right))
            for start in range(0, len(a), _MAX_BATCH_ROWS):
                matches = np.flatnonzero(
                    np.bitwise_count(a[start : start + _MAX_BATCH_ROWS, None] ^ b)
                    <= radius
                )
                if len(matches):
                    edge_buffer.append(
                        np.stack([a[start + matches // len(b)], b[matches % len(b)]])
                    )
                    n_buffered += len(matches)
                if n_buffered >= _MAX_BATCH_EDGES:
                    yield _reduce_to_star_edges(np.hstack(edge_buffer))
                    edge_buffer, n_buffered = edge_buffer[:1], 0
        yield _reduce_to_star_edges(np.hstack(edge_buffer))

    return map_arrow_batches(tile_pairs.select("a", "b"), compare_tiles, _EDGE_SCHEMA)


def _bucket_keys(target_buckets: int, radius: int) -> Column:
    """Return one bucket key per band, from the band index and enough bits for up to ``target_buckets`` buckets."""
    n_bands = radius + 1
    width = min(max(target_buckets, 1).bit_length() - 1, 64 // n_bands)
    if 1 << width <= n_bands:
        return F.array(F.lit(0).cast("bigint"))
    band_values = (
        F.shiftrightunsigned("bits", band * width).bitwiseAND((1 << width) - 1)
        for band in range(n_bands)
    )
    return F.array(*(value * n_bands + band for band, value in enumerate(band_values)))


def _reduce_to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each node only to its component's minimum, so a task never emits all pairs of a large group."""
    nodes, (a, b) = np.unique(edges.view(np.int64), return_inverse=True)
    root = np.arange(len(nodes))
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[has_parent], nodes[root[has_parent]]], schema=_EDGE_SCHEMA
    )
