"""SpotSigs document fingerprinting (Theobald, Siddharth and Paepcke, 2008) using built-in Spark functions.

Stopwords are frequent in prose and rare in menus and captions. A spot signature is a stopword (the anchor)
plus the chain of content words that follows it, and a text's fingerprint is the set of its signatures.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.graph import connected_components
from tillflow.workspace import materialize

# Articles, auxiliary verbs and the most common conjunctions and prepositions.
STOPWORDS = {
    "en": "a an the is are was were be been has have had and or of to in on at by for from with as that this it",
    "de": "der die das den dem des ein eine ist sind war hat und oder von zu in im auf mit für als sich nicht",
    "fr": "le la les un une des du est sont ont et ou de à en dans sur par pour avec que qui pas",
    "es": "el la los las un una del es son fue ha y o de a en por para con que se no",
}
ANCHORS = frozenset(word for words in STOPWORDS.values() for word in words.split())

# Prose has an anchor every few words. A text with less than one per this many words is a list or in another language.
WORDS_PER_ANCHOR = 20

# Prevents floating-point rounding from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9


def spot_signatures(
    text: Column, anchors: Collection[str] = ANCHORS, chain: int = 4, distance: int = 1
) -> Column:
    """Return the sorted, distinct 64-bit hashes of each anchor and the next ``chain`` content words at stride ``distance``.

    Words are lowercased runs of letters and digits, and content words are those not in ``anchors``.
    The text is not truncated, and chains near its end are shorter. If a text has very few anchors, every
    word is used as one, so that a single line can't determine the whole fingerprint. A text without words
    is hashed as a single signature. Null is treated as an empty string.
    """
    text = F.coalesce(text, F.lit(""))
    anchor_words = sorted(anchors)

    def hash_chain(anchor: Column, content: Column, start: Column) -> Column:
        return F.xxhash64(
            anchor,
            *(
                F.get(content, start + (step * distance - 1))
                for step in range(1, chain + 1)
            ),
        )

    def extract_signatures(words: Column) -> Column:
        anchor_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(word.isin(anchor_words), pos))
        )

        def hash_all_chains(content: Column) -> Column:
            # The number of content words before an anchor is its position minus the number of earlier anchors.
            anchored = F.transform(
                anchor_positions,
                lambda pos, i: hash_chain(F.get(words, pos), content, pos - i),
            )
            unanchored = F.transform(
                words, lambda word, pos: hash_chain(word, words, pos + 1)
            )
            return (
                F.when(F.size(words) == 0, F.array(F.xxhash64(text)))
                .when(
                    F.size(words) - F.size(content) < F.size(words) / WORDS_PER_ANCHOR,
                    unanchored,
                )
                .otherwise(anchored)
            )

        return _evaluate_once(
            F.filter(words, lambda word: ~word.isin(anchor_words)), hash_all_chains
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(_evaluate_once(words, extract_signatures)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), func)[0]


def signatures_to_hex(signatures: Column) -> Column:
    """Serialize a fingerprint for storage as space-separated hex signatures."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.lower(F.hex(signature))), " "
    )


def pruned_jaccard(a: Column, b: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, short-circuiting to 0 if their sizes rule out ``threshold``."""
    size_a, size_b = F.size(a), F.size(b)
    similarity = _evaluate_once(
        F.size(F.array_intersect(a, b)),
        lambda overlap: overlap / (size_a + size_b - overlap),
    )
    return F.when(
        _passes_length_filter(size_a, size_b, threshold), similarity
    ).otherwise(0.0)


def find_near_duplicate_classes(
    documents: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_signatures`` and ``class_id``, the minimum id in its connected component.

    The classes are identical to those from an all-pairs comparison. Fingerprints are deduplicated, then
    compared only within buckets keyed by a rare signature and a length range. The first pass compares
    each with its bucket's representative, which clusters a large group of near-duplicates in linear time.
    The second compares only pairs still in different classes. ``options`` are passed to ``spot_signatures``.

    Null and empty texts form one class. Rows with null or duplicate ids get their text's class, whose id
    is null only if all its ids are. The threshold is inclusive. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rows = materialize(
        documents.select(
            "doc_id", spot_signatures(F.col("text"), **options).alias("signatures")
        )
    )
    rows = rows.withColumn("member", F.xxhash64("signatures"))
    by_fingerprint = rows.groupBy("member")
    fingerprints = materialize(
        by_fingerprint.agg(
            F.first("signatures").alias("signatures"), F.min("doc_id").alias("id")
        )
    )
    postings = materialize(_build_prefix_postings(fingerprints, threshold))

    def assign_classes(members: DataFrame, edges: DataFrame) -> DataFrame:
        roots = connected_components(edges).toDF("member", "class")
        return materialize(
            members.join(roots, "member", "left").withColumn(
                "class", F.coalesce("class", "member")
            )
        )

    representatives = materialize(
        postings.groupBy("cell").agg(F.min("posting").alias("b"))
    )
    first_pass = postings.withColumnRenamed("posting", "a").join(
        representatives, "cell"
    )
    first_pass_edges = materialize(
        _verify_candidates(first_pass, fingerprints, threshold)
    )
    labeled_postings = assign_classes(postings, first_pass_edges).select(
        "cell", "class", "posting"
    )
    bucket_classes = labeled_postings.select(
        "cell", F.col("class").alias("other")
    ).distinct()
    second_pass = (
        labeled_postings.toDF("cell", "class", "a")
        .join(materialize(bucket_classes), "cell")
        .filter("class < other")
        .join(labeled_postings.toDF("cell", "other", "b"), ["cell", "other"])
    )
    classes = assign_classes(
        fingerprints.select("member", "id"),
        first_pass_edges.union(
            _verify_candidates(second_pass, fingerprints, threshold)
        ),
    )
    class_ids = materialize(classes.groupBy("class").agg(F.min("id").alias("class_id")))
    signature_counts = rows.select(
        "doc_id", F.size("signatures").alias("n_signatures"), "member"
    )
    return signature_counts.join(classes.join(class_ids, "class"), "member").select(
        "doc_id", "n_signatures", "class_id"
    )


def _build_prefix_postings(fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Assign each fingerprint to a bucket (``cell``) for each of its rarest signatures (prefix filtering).

    Similar fingerprints must share one of these signatures. Length ranges grow by a factor of
    ``1 / threshold``. Each fingerprint is indexed in its own range and the next, so it shares a
    range with every fingerprint whose length allows a match.
    """
    size = F.col("size")
    exploded = fingerprints.select(
        "member",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    shared_signatures = materialize(
        exploded.groupBy("signature").count().filter("count > 1")
    )
    # Ranking by descending frequency lets us omit signatures unique to one fingerprint without changing the ranks.
    frequency_window = Window.partitionBy("member").orderBy(
        F.desc("count"), "signature"
    )
    length_range = F.floor(F.log(size) / (1e-3 - math.log(threshold)))
    return (
        exploded.join(shared_signatures, "signature")
        .withColumn("remaining", F.row_number().over(frequency_window))
        .filter(F.col("remaining") >= (threshold - _EPSILON) * size)
        .withColumn("lengths", F.explode(F.array(length_range, length_range + 1)))
        .select(
            F.xxhash64("signature", "lengths").alias("cell"),
            "member",
            F.struct("member", "size", "remaining").alias("posting"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, fingerprints: DataFrame, threshold: float
) -> DataFrame:
    """Return the member pairs from postings ``a`` and ``b`` whose Jaccard similarity is at least ``threshold``."""
    a, b = F.col("a"), F.col("b")
    min_overlap = (threshold - _EPSILON) / (1 + threshold) * (a["size"] + b["size"])
    signatures = fingerprints.select("member", "signatures")
    return (
        candidates.filter(a["member"] != b["member"])
        .filter(
            _passes_length_filter(a["size"], b["size"], threshold)
            & (F.least(a["remaining"], b["remaining"]) >= min_overlap)
        )
        .select(a["member"].alias("a"), b["member"].alias("b"))
        .distinct()
        .join(signatures.toDF("a", "of_a"), "a")
        .join(signatures.toDF("b", "of_b"), "b")
        .filter(pruned_jaccard(F.col("of_a"), F.col("of_b"), threshold) >= threshold)
        .select("a", "b")
    )


def _passes_length_filter(size_a: Column, size_b: Column, threshold: float) -> Column:
    return F.least(size_a, size_b) >= (threshold - _EPSILON) * F.greatest(
        size_a, size_b
    )
