import codecs
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    generate_text,
)
from tillflow.llm.arrays import to_bytes
from tillflow.llm.language import (
    UNDETERMINED,
    LanguageModel,
    identify_language,
    filter_by_language_confidence,
)
from tillflow.llm.segmentations import Lattice, PieceTrie
from tillflow.llm.tokenizing import vocabulary_path

LANGUAGES = ("de", "en", "fr")


@pytest.fixture(scope="module")
def pieces():
    return PieceTrie.from_sentencepiece(vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model(spark, pieces):
    rows = [
        document(n, generate_text(n, lang=lang), lang)
        for n in range(30)
        for lang in LANGUAGES
    ]
    return LanguageModel.train(
        make_documents_df(spark, [*rows, *EDGE_CASE_DOCUMENTS[:4]]),
        pieces,
        bytes_per_language=8000,
    )


def enumerate_segmentations(word: bytes, pieces: list[bytes]):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def test_forward_backward_matches_brute_force_enumeration():
    trie = PieceTrie([b"ab", b"aba", b"ba", b"abcd", "é".encode(), "éa".encode()])
    words = ["abababa", "b", "abcabcd", "éab"]
    word_counts = np.array([3, 1, 2, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)))
    likelihoods = []
    expected_counts = np.zeros(len(trie.pieces))
    for word, word_count in zip(words, word_counts):
        segmentations = list(enumerate_segmentations(word.encode(), trie.pieces))
        likelihoods.append(
            sum(probabilities[segmentation].prod() for segmentation in segmentations)
        )
        for segmentation in segmentations:
            np.add.at(
                expected_counts,
                segmentation,
                word_count * probabilities[segmentation].prod() / likelihoods[-1],
            )

    lattice = Lattice(trie, *to_bytes(pa.array(words)))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(probabilities), word_counts) == pytest.approx(
        expected_counts
    )


def test_scores_for_long_runs_without_whitespace_match_unsplit_lattice(pieces):
    rng = np.random.default_rng(0)
    log_probabilities = np.log(rng.dirichlet(np.ones(len(pieces.pieces)), 2)).T
    words = [
        "short",
        "x" * 700,
        generate_text(1, 200).replace(" ", ""),
        "a",
        "漢字かな" * 60,
        "=" * 300 + "7" + "ab" * 200,
    ]
    unsplit_lattice = Lattice(
        pieces, *to_bytes(pa.array([f" {word}" for word in words]))
    )
    scores = LanguageModel(pieces, ("aa", "bb"), log_probabilities).word_scores(
        pa.array(words)
    )
    assert scores == pytest.approx(
        unsplit_lattice.log_likelihoods(log_probabilities), rel=1e-6
    )


def test_identifies_short_held_out_texts_in_upper_and_lower_case(spark, model):
    texts = [
        (generate_text(n, 6, lang), lang) for n in range(100, 140) for lang in LANGUAGES
    ]
    rows = [
        document(n, text.upper() if n % 2 else text, lang)
        for n, (text, lang) in enumerate(texts)
    ]
    predictions = (
        make_documents_df(spark, rows)
        .select("lang", identify_language(spark, model).alias("found"))
        .collect()
    )
    assert np.mean([row.lang == row.found.lang for row in predictions]) > 0.98


def test_predict_does_not_truncate_long_texts(model):
    [predictions] = model.predict(
        iter(
            [
                pa.array(
                    [
                        generate_text(1, 20_000, "en")
                        + " "
                        + generate_text(2, 60_000, "fr")
                    ]
                )
            ]
        )
    )
    assert predictions.to_pylist() == [{"lang": "fr", "score": 1.0}]


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    predictions = docs_df.select(
        "doc_id", identify_language(spark, model).alias("found")
    ).collect()
    assert {row.doc_id for row in predictions if row.found.lang == UNDETERMINED} == {
        -5,
        0,
        1,
        3,
    }
    assert all(
        score == 0 if lang == UNDETERMINED else 1 / 3 <= score <= 1
        for _, (lang, score) in predictions
    )
    # Documents 5 (one repeated letter) and 6 (mixed scripts) contain letters but match no trained language.
    expected_df = docs_df.filter(
        "text RLIKE '[a-z]' AND (doc_id IS NULL OR doc_id NOT IN (5, 6))"
    )
    assert collect_sorted_rows(
        filter_by_language_confidence(docs_df, model, 0.3)
    ) == collect_sorted_rows(expected_df)


def test_filter_drops_languages_not_seen_in_training(spark, pieces):
    training_rows = [
        document(n, generate_text(n, lang=lang), lang)
        for n in range(30)
        for lang in ("de", "en")
    ]
    model = LanguageModel.train(make_documents_df(spark, training_rows), pieces)
    known_lang_texts = [
        generate_text(n, lang=lang) for n in range(100, 110) for lang in ("de", "en")
    ]
    unseen_lang_texts = [generate_text(n, lang="fr") for n in range(10)]
    # Synthetic test data: prose deliberately corrupted with ROT13.
    scrambled_texts = [codecs.encode(text, "rot13") for text in known_lang_texts]
    rows = [
        document(n, text, None)
        for n, text in enumerate(
            [*known_lang_texts, *unseen_lang_texts, *scrambled_texts]
        )
    ]
    assert {
        row.text
        for row in filter_by_language_confidence(
            make_documents_df(spark, rows), model
        ).collect()
    } == set(known_lang_texts)


def test_predict_breaks_ties_by_language_order(pieces):
    uniform_log_probs = np.full((len(pieces.pieces), 2), -math.log(len(pieces.pieces)))
    [predictions] = LanguageModel(pieces, ("aa", "bb"), uniform_log_probs).predict(
        iter([pa.array(["word"])])
    )
    assert predictions.to_pylist() == [{"lang": "aa", "score": 0.5}]


def test_model_trained_on_empty_input_predicts_undetermined_and_drops_no_rows(
    spark, pieces, model
):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [document(1, "word")])
    empty_model = LanguageModel.train(empty_df, pieces, iterations=1)
    assert tuple(docs_df.select(identify_language(spark, empty_model)).first()[0]) == (
        UNDETERMINED,
        0,
    )
    assert filter_by_language_confidence(docs_df, empty_model).count() == 1
    assert filter_by_language_confidence(empty_df, model).isEmpty()
