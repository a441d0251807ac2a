"""Tests for SimHash and SpotSigs near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    document,
    make_documents_df,
    min_component_ids,
    generate_text,
)
from tillflow.llm import jobs, simhash, spotsigs


def make_near_duplicates(seed: int, n_texts: int, n_words: int) -> list[str]:
    """Generate a chain of texts. Each step drops up to two trailing words and replaces one word."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    texts = []
    for i in range(n_texts):
        words = words[: len(words) - rng.randrange(3)]
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        document(100 * seed + n, text)
        for seed in range(1, 13)
        for n, text in enumerate(make_near_duplicates(seed, 12, 25 * seed))
    ),
]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def test_simhash_groups_match_brute_force_and_deduplicate_to_one_row_each(spark):
    fingerprints = [reference_simhash(row["text"]) for row in ROWS]
    roots = brute_force_components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert len(set(roots)) < len(set(fingerprints)) - 20

    docs_df = make_documents_df(spark, ROWS)
    groups_df = simhash.find_near_duplicate_groups(docs_df)
    assert Counter(
        collect_sorted_rows(groups_df, "doc_id", "fingerprint", "component_id")
    ) == Counter(
        (row["doc_id"], f"{bits:016x}", min_id)
        for row, bits, min_id in zip(ROWS, fingerprints, min_component_ids(ROWS, roots))
    )
    deduped_df = simhash.deduplicate_by_group(docs_df, groups_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        dict(zip(roots, min_component_ids(ROWS, roots))).values()
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "zone_size"),
    [(3, 8, 10_000), (3, 2, 10), (0, 4, 1), (7, 100, 1)],
)
def test_hamming_edges_preserve_components_for_any_tile_and_zone_size(
    spark, radius, tile_size, zone_size
):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1}
    for bits in [*fingerprints, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(6):
            fingerprints.add(
                bits := bits
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(0, radius + 1))
                )
            )
    signed_fingerprints = sorted(bits - (bits >> 63 << 64) for bits in fingerprints)
    fingerprints_df = make_df(
        spark, {"bits": "bigint"}, [{"bits": bits} for bits in signed_fingerprints]
    )
    edges = set(
        collect_sorted_rows(
            simhash.find_hamming_edges(fingerprints_df, radius, tile_size, zone_size)
        )
    )
    assert brute_force_components(
        signed_fingerprints, lambda a, b: (a, b) in edges
    ) == brute_force_components(
        signed_fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius
    )


def reference_spot_signatures(
    text: str | None, chain: int = 4, distance: int = 1
) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    is_prose = sum(
        word in spotsigs.ANCHORS for word in words
    ) * spotsigs.WORDS_PER_ANCHOR >= len(words)
    stopwords = spotsigs.ANCHORS if is_prose else ()
    anchor_positions = [
        i for i, word in enumerate(words) if word in stopwords or not is_prose
    ]
    contexts = (
        [word for word in words[i + 1 : i + 99] if word not in stopwords]
        for i in anchor_positions
    )
    signatures = {
        (words[i], *context[distance - 1 :: distance][:chain])
        for i, context in zip(anchor_positions, contexts)
    }
    return signatures or {text or ""}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / (len(a) + len(b) - len(a & b))


@pytest.mark.parametrize("options", [{}, {"chain": 2, "distance": 2}])
def test_spot_signatures_match_reference_without_python_udfs(spark, capsys, options):
    texts = [
        *(row["text"] for row in ROWS[:40]),
        "The cat, the DOG and the",
        "the cat the dog and the",
        "the of",
    ]
    pairs_df = make_df(
        spark,
        {"a": "string", "b": "string"},
        [{"a": a, "b": b} for a, b in zip(texts, texts[1:])],
    )
    a, b = (spotsigs.spot_signatures(F.col(name), **options) for name in "ab")
    result_df = pairs_df.select(
        spotsigs.signatures_to_hex(a), spotsigs.pruned_jaccard(a, b)
    )
    signature_sets = [reference_spot_signatures(text, **options) for text in texts]
    assert [
        (len(hex_signatures.split()), similarity)
        for hex_signatures, similarity in result_df.collect()
    ] == [(len(a), jaccard(a, b)) for a, b in zip(signature_sets, signature_sets[1:])]
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_spot_signature_classes_match_brute_force(spark, threshold):
    signature_sets = [reference_spot_signatures(row["text"]) for row in ROWS]
    roots = brute_force_components(
        signature_sets, lambda a, b: jaccard(a, b) >= threshold
    )
    assert Counter(
        collect_sorted_rows(
            spotsigs.find_near_duplicate_classes(
                make_documents_df(spark, ROWS), threshold
            )
        )
    ) == Counter(
        (row["doc_id"], len(signatures), min_id)
        for row, signatures, min_id in zip(
            ROWS, signature_sets, min_component_ids(ROWS, roots)
        )
    )


def test_near_duplicate_with_scattered_edits_is_grouped_with_original(spark, tmp_path):
    # Synthetic test data: replacing one word in 45 gives a similarity of 0.8 on five-word shingles.
    words = " ".join(f"the red{n} fox{n}" for n in range(200)).split()
    edited_words = ["edit" if i % 45 == 22 else word for i, word in enumerate(words)]
    rows = [
        document(1, " ".join(words)),
        document(2, " ".join(edited_words)),
        document(3, generate_text(3, 600)),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        jobs.spot_signature_classes(spark, str(tmp_path)), "doc_id", "class_id"
    ) == [(1, 1), (2, 1), (3, 3)]


def test_lists_sharing_only_boilerplate_have_low_similarity(spark):
    a, b = (
        f"Top of the page {' | '.join(f'{prefix}{n}' for n in range(200))} Terms of use apply here"
        for prefix in "ab"
    )
    similarity = spotsigs.pruned_jaccard(
        *(spotsigs.spot_signatures(F.lit(text)) for text in (a, b))
    )
    assert spark.range(1).select(similarity).first()[0] < 0.02


def test_empty_input_returns_no_groups(spark):
    empty_df = make_documents_df(spark, [])
    assert simhash.deduplicate_by_group(
        empty_df, simhash.find_near_duplicate_groups(empty_df)
    ).isEmpty()
    assert spotsigs.find_near_duplicate_classes(empty_df).isEmpty()
