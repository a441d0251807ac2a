"""Tests for the Kneser-Ney model (against a reference implementation) and the quality filter, using synthetic text."""

import codecs
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    generate_text,
)
from tillflow.filesystem import HadoopPath
from tillflow.llm.kneser_ney import (
    END,
    SHAPE_MASK,
    SHAPES,
    KneserNeyModel,
    discounts,
    encode,
)
from tillflow.llm.quality import (
    drop_rejected,
    evaluate_quality,
    select_trusted_documents,
)

TRUSTED_DOCUMENTS = [
    document(1000 + n, generate_text(1000 + n, lang=lang), lang)
    for n in range(60)
    for lang in ("en", "de")
]
LOW_QUALITY_DOCUMENTS = [
    document(901, generate_text(1).upper().replace(" ", "!! ")),
    document(902, generate_text(2, lang="de").replace(" ", " | "), "de"),
    document(903, "spamword " * 100),
]


def smoothed_probability(
    counts: Counter, outcome, discount_by_count: list[float], lower_order_prob: float
) -> float:
    if not counts:
        return lower_order_prob
    applied_discounts = [
        discount_by_count[min(count, 3)]
        for count in (counts[outcome], *counts.values())
    ]
    return (
        counts[outcome]
        - applied_discounts[0]
        + sum(applied_discounts[1:]) * lower_order_prob
    ) / counts.total()


class ReferenceKneserNey:
    """Non-vectorized reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, order: int, texts: list[str]):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            self.discounts[n] = [
                0,
                *discounts([list(counts.values()).count(k) for k in (1, 2, 3, 4)]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.words = list(self.followers[()])
        self.shapes = Counter(shape for _, shape in self.words)

    def grams(self, text: str) -> list[tuple]:
        shapes = (encode(pa.array([text]))[0] & SHAPE_MASK).tolist()[1:]
        symbols = [None] * (self.order - 1) + [*zip(text.split(), shapes), ("", END)]
        return [
            tuple(symbols[end - self.order : end])
            for end in range(self.order, len(symbols) + 1)
        ]

    def probability(
        self, ngram: tuple, excluded_ngrams: Collection[tuple] = ()
    ) -> float:
        vocab_size, context = len(self.words), ngram[:-1]
        shape_prior = (
            (self.shapes[ngram[-1][1]] + 1) / (vocab_size + SHAPES) / (vocab_size + 1)
        )
        lower_order_prob = (
            self.probability(ngram[1:], excluded_ngrams) if context else shape_prior
        )
        followers = Counter() if context in excluded_ngrams else self.followers[context]
        return smoothed_probability(
            followers,
            None if ngram in excluded_ngrams else ngram[-1],
            self.discounts[len(ngram)],
            lower_order_prob,
        )

    def total_probability(self, context: tuple) -> float:
        oov_counts = {
            ("not seen", shape): len(self.words) + 1 - self.shapes[shape]
            for shape in range(SHAPES)
        }
        outcomes = dict.fromkeys(self.words, 1) | oov_counts
        return sum(
            count * self.probability((*context, word))
            for word, count in outcomes.items()
        )

    def perplexity(self, text: str, excluded_ngrams: Collection[tuple] = ()) -> float:
        return math.exp(
            -np.log(
                [self.probability(ngram, excluded_ngrams) for ngram in self.grams(text)]
            ).mean()
        )

    def left_out_perplexities(self, texts: list[str]) -> dict[str, float]:
        spans = list(itertools.combinations(range(self.order + 1), 2))
        ngrams_by_text = {
            text: {
                ngram[start:end] for ngram in self.grams(text) for start, end in spans
            }
            for text in texts
        }
        doc_frequencies = Counter(
            ngram for ngrams in ngrams_by_text.values() for ngram in ngrams
        )
        excluded_ngrams = {
            ngram for ngram, count in doc_frequencies.items() if count == 1
        }
        return {text: self.perplexity(text, excluded_ngrams) for text in texts}


@pytest.fixture(scope="module")
def model(spark):
    return KneserNeyModel.train(make_documents_df(spark, TRUSTED_DOCUMENTS))


def assert_scores_match_reference(spark, model, **options):
    reference = ReferenceKneserNey(
        model.order, [row["text"] for row in TRUSTED_DOCUMENTS]
    )
    assert reference.total_probability(
        reference.grams(TRUSTED_DOCUMENTS[0]["text"])[5][:-1]
    ) == pytest.approx(1)
    rows = [
        *TRUSTED_DOCUMENTS[:1],
        *LOW_QUALITY_DOCUMENTS,
        document(1, generate_text(1)),
        document(2, "the"),
        document(3, ""),
    ]
    scored_df = model.perplexity(
        make_documents_df(spark, rows).select("doc_id", "text"), **options
    )
    assert dict(
        collect_sorted_rows(scored_df, "doc_id", "perplexity")
    ) == pytest.approx(
        {row["doc_id"]: reference.perplexity(row["text"]) for row in rows}, rel=1e-5
    )


@pytest.mark.parametrize(("hot_grams", "passes"), [(0, 3), (300, 1)])
def test_perplexity_matches_reference_across_join_settings(
    spark, model, hot_grams, passes
):
    assert_scores_match_reference(spark, model, hot_grams=hot_grams, passes=passes)


@pytest.mark.parametrize("order", [1, 4])
def test_perplexity_matches_reference_for_other_ngram_orders(spark, order):
    assert_scores_match_reference(
        spark, KneserNeyModel.train(make_documents_df(spark, TRUSTED_DOCUMENTS), order)
    )


def test_sharded_model_matches_reference_for_duplicates_and_leave_one_out(spark):
    texts = [row["text"] for row in TRUSTED_DOCUMENTS]
    reference = ReferenceKneserNey(3, texts)
    leave_one_out_scores = reference.left_out_perplexities(texts)
    cases = (
        [(texts[0], 0)] * 3
        + [(texts[0], 1)] * 2
        + [(generate_text(1), 0)] * 2
        + [(texts[1], 1), ("", 0)]
    )
    rows = [
        {"doc_id": n, "text": text, "learned": learned}
        for n, (text, learned) in enumerate(cases)
    ]
    input_df = make_df(
        spark, {"doc_id": "bigint", "text": "string", "learned": "int"}, rows
    )
    sharded_model = KneserNeyModel.train(
        make_documents_df(spark, TRUSTED_DOCUMENTS), shards=7
    )
    scored_df = sharded_model.perplexity(input_df, hot_grams=20, left_out="learned")
    expected = [
        leave_one_out_scores[text] if learned else reference.perplexity(text)
        for text, learned in cases
    ]
    assert [
        row.perplexity for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected, rel=1e-5)


def test_model_uses_under_ten_bytes_per_ngram_on_disk(spark):
    # Synthetic words with a Zipf distribution.
    word_ids = np.random.default_rng(0).zipf(1.2, (100, 1000)) % 50_000
    rows = [
        document(n, " ".join(map("w{}".format, ids))) for n, ids in enumerate(word_ids)
    ]
    weights_df = KneserNeyModel.train(make_documents_df(spark, rows)).weights
    assert (
        0
        < sum(HadoopPath(spark, path).size() for path in weights_df.inputFiles())
        < 10 * weights_df.count()
    )


@pytest.fixture(scope="module")
def model_in_one_shard(spark):
    # Synthetic words with a Zipf distribution.
    word_ids = np.random.default_rng(0).zipf(1.2, (400, 1000)) % 50_000
    rows = [
        document(n, " ".join(map("w{}".format, ids))) for n, ids in enumerate(word_ids)
    ]
    return KneserNeyModel.train(make_documents_df(spark, rows).coalesce(1), shards=1)


def test_frequent_word_ngrams_use_under_six_bytes_on_disk(spark, model_in_one_shard):
    weights_df = model_in_one_shard.weights
    assert (
        0
        < sum(HadoopPath(spark, path).size() for path in weights_df.inputFiles())
        / weights_df.count()
        < 6
    )


def test_large_shard_is_split_into_small_blocks(spark, model_in_one_shard):
    blocks_df = spark.read.parquet(*model_in_one_shard.weights.inputFiles())
    max_block_bytes, total_bytes = blocks_df.selectExpr(
        "max(length(block))", "sum(length(block))"
    ).first()
    assert max_block_bytes < 512 << 10 < total_bytes


@pytest.mark.parametrize(
    ("order", "short_codes"), [(1, 0), (2, 30), (3, 0), (3, 30), (4, 30)]
)
def test_perplexity_matches_reference_for_words_without_short_codes(
    spark, monkeypatch, order, short_codes
):
    monkeypatch.setattr("tillflow.llm.kneser_ney._SHORT_CODES", short_codes)
    model = KneserNeyModel.train(
        make_documents_df(spark, TRUSTED_DOCUMENTS), order, shards=2
    )
    assert_scores_match_reference(spark, model, hot_grams=10, passes=1)


def test_model_contains_all_training_words_and_ngrams(model):
    followers = ReferenceKneserNey(
        model.order, [row["text"] for row in TRUSTED_DOCUMENTS]
    ).followers
    ngrams = {
        (*context, word) for context, words in followers.items() for word in words
    }
    assert model.weights.count() == len(ngrams | set(followers))


def test_collocations_of_rare_words_are_learned(spark):
    rows = [
        document(n, " ".join(f"the a{k} b{k}" for k in range(50 * n, 50 * n + 50)))
        for n in range(60)
    ]
    seen_text = "the a998 b998 the a999 b999"
    swapped_text = "the a998 b999 the a999 b998"
    documents_df = make_documents_df(
        spark, [document(1, seen_text), document(2, swapped_text)]
    )
    scored_df = KneserNeyModel.train(make_documents_df(spark, rows * 2)).perplexity(
        documents_df.select("doc_id", "text")
    )
    perplexity = dict(collect_sorted_rows(scored_df, "doc_id", "perplexity"))
    assert perplexity[2] > 5 * perplexity[1]


def test_rejects_gibberish_with_prose_like_word_shapes(spark, model):
    rows = [
        *(document(n, generate_text(n)) for n in range(20)),
        document(904, codecs.encode(generate_text(904), "rot13")),
    ]
    assert collect_sorted_rows(
        evaluate_quality(make_documents_df(spark, rows), model).filter("NOT keep"),
        "doc_id",
    ) == [(904,)]


def test_discounts_use_counts_of_counts_or_fall_back_to_defaults():
    assert discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert discounts([100, 0, 20, 10]) == discounts([1, 1, 100, 1]) == [0.5, 1.0, 1.5]


def test_rejects_low_quality_and_empty_texts_and_keeps_unseen_prose(spark, model):
    clean_rows = [
        document(100 + n, generate_text(100 + n, lang=lang), lang)
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    documents_df = make_documents_df(
        spark,
        [
            *clean_rows,
            *LOW_QUALITY_DOCUMENTS,
            *EDGE_CASE_DOCUMENTS,
            document(7, LOW_QUALITY_DOCUMENTS[0]["text"]),
        ],
    )
    quality_df = evaluate_quality(documents_df, model)
    results = quality_df.collect()
    assert len(results) == documents_df.count()
    texts = [row["text"] for row in TRUSTED_DOCUMENTS]
    leave_one_out_scores = ReferenceKneserNey(model.order, texts).left_out_perplexities(
        texts
    )
    for lang in ("en", "de"):
        trusted_scores = [
            leave_one_out_scores[row["text"]]
            for row in TRUSTED_DOCUMENTS
            if row["lang"] == lang
        ]
        (threshold,) = {row.threshold for row in results if row.lang == lang}
        assert threshold == pytest.approx(
            4 * np.percentile(trusted_scores, 90, method="inverted_cdf"), rel=1e-5
        )
    (median,) = (row.perplexity for row in results if row.lang is None and row.n_words)
    assert {row.threshold for row in results if row.lang is None} == {4 * median}

    filtered_df = drop_rejected(documents_df, quality_df)
    assert filtered_df.columns == documents_df.columns
    dropped_counts = Counter(collect_sorted_rows(documents_df, "doc_id")) - Counter(
        collect_sorted_rows(filtered_df, "doc_id")
    )
    assert {doc_id for (doc_id,) in dropped_counts} - {2, 5} == {
        -5,
        0,
        1,
        3,
        7,
        901,
        902,
        903,
    }
    assert dropped_counts[7,] == 1


def test_rejects_low_quality_text_when_it_is_a_third_of_a_language(spark, model):
    # Deliberately corrupted synthetic text: distinct documents in English, near-duplicates in German.
    corrupted_rows = [
        document(100 + n, codecs.encode(generate_text(100 + n), "rot13"))
        for n in range(10)
    ]
    corrupted_rows += [
        document(200 + n, f"{LOW_QUALITY_DOCUMENTS[1]['text']} {n}", "de")
        for n in range(10)
    ]
    clean_rows = [
        document(n, generate_text(n, lang=lang), lang)
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, [*clean_rows, *corrupted_rows]), model
    )
    assert {row.doc_id for row in quality_df.collect() if row.keep} == set(range(40))


def test_keeps_unseen_prose_when_most_rows_are_duplicated_in_training_data(spark):
    duplicates_model = KneserNeyModel.train(
        make_documents_df(spark, TRUSTED_DOCUMENTS * 2)
    )
    quality_df = evaluate_quality(
        make_documents_df(
            spark,
            [
                *TRUSTED_DOCUMENTS,
                document(1, generate_text(1)),
                LOW_QUALITY_DOCUMENTS[0],
            ],
        ),
        duplicates_model,
    )
    assert collect_sorted_rows(quality_df.filter("NOT keep"), "doc_id") == [(901,)]


def test_keeps_short_text_with_one_unknown_word(spark, model):
    documents_df = make_documents_df(
        spark,
        [
            *(document(n, generate_text(n)) for n in range(20)),
            document(30, "the Zebra"),
        ],
    )
    (result,) = evaluate_quality(documents_df, model).filter("doc_id = 30").collect()
    assert result.perplexity > result.threshold and result.keep
    assert result.excess == pytest.approx(
        3 * math.log(result.perplexity / result.threshold)
    )


def test_keeps_all_documents_when_none_are_trusted(spark):
    documents_df = make_documents_df(
        spark, [document(1, generate_text(1)), *LOW_QUALITY_DOCUMENTS]
    )
    unusable_labels = [{"doc_id": 1}, {"quality": 1}, {"doc_id": 901, "quality": 0}]
    labels_df = make_df(spark, {"doc_id": "bigint", "quality": "int"}, unusable_labels)
    empty_model = KneserNeyModel.train(
        select_trusted_documents(documents_df, labels_df), order=2
    )
    assert (
        collect_sorted_rows(evaluate_quality(documents_df, empty_model), "keep")
        == [(True,)] * 4
    )
    assert evaluate_quality(make_documents_df(spark, []), empty_model).isEmpty()
