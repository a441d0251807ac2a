"""Integration tests for the corpus jobs and pipeline, run on the sample tables."""

import html
import re

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm import jobs, quality
from tillflow.llm.kneser_ney import KneserNeyModel
from tillflow.llm.tables import read_corpus_table
from tillflow.workspace import materialize


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def test_web_archive_round_trip_matches_reference_sql(spark, sample_shop):
    actual = jobs.web_archive_round_trip(spark, sample_shop).toArrow()
    assert_same_rows(actual, run_sql(jobs.WEB_ARCHIVE_ROUND_TRIP_SQL, sample_shop))


def test_language_identification_is_accurate_on_held_out_documents(spark, sample_shop):
    predictions = (
        jobs.language_identification(spark, sample_shop)
        .toPandas()
        .merge(table(sample_shop, "documents"))
    )
    held_out = predictions[predictions.held_out]
    assert len(held_out) == pytest.approx(len(predictions) / 4, rel=0.2)
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_quality_filter_is_accurate_on_held_out_labels(
    spark, large_sample_shop, record_property
):
    docs_df, labels_df = (
        read_corpus_table(spark, large_sample_shop, name)
        for name in ("documents", "labels")
    )
    model = KneserNeyModel.train(
        quality.select_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    scored_df = quality.evaluate_quality(docs_df, model).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate = (
        scored_df.select("quality", "keep").toPandas().groupby("quality").keep.mean()
    )
    record_property("kept_share", keep_rate.to_dict())
    assert keep_rate[1] > 0.995 and keep_rate[0] < 0.02


def test_nearest_neighbour_recall_is_at_least_90_percent(
    spark, large_sample_shop, record_property
):
    embeddings = table(large_sample_shop, "embeddings")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (query_id, neighbour_id)
        for query_id, query_vector in zip(ids, unit_vectors)
        if query_id % 50 == 0
        for neighbour_id in ids[
            np.lexsort((ids, -unit_vectors @ query_vector, ids == query_id))[:5]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.nearest_neighbours(spark, large_sample_shop).collect()
    }
    record_property("recall", len(expected & actual) / len(expected))
    assert len(expected & actual) >= 0.9 * len(expected)


def test_extracted_main_text_matches_article_element(spark, sample_shop):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    extracted = (
        jobs.main_text_extraction(spark, sample_shop)
        .toPandas()
        .merge(table(sample_shop, "pages"))
    )
    assert (extracted.text == extracted.html.map(extract_article)).mean() > 0.99


def test_pipeline_filters_deduplicates_mixes_and_packs_documents(spark, sample_shop):
    sample_df = spark.read.parquet(f"{sample_shop}/documents.parquet").drop("n_chars")
    edge_cases = [
        {**row, "doc_id": row["doc_id"] and -abs(row["doc_id"])}
        for row in EDGE_CASE_DOCUMENTS
    ]
    edge_cases.append(document(-100, generate_text(4, 30_000) + " and a near copy"))
    docs_df = with_conflicting_columns(sample_df).unionByName(
        make_documents_df(spark, edge_cases)
    )
    stage_outputs = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_shop))
        stage_outputs[name] = docs_df.toPandas()
    filtered, identified, deduped, mixed, packed = stage_outputs.values()

    assert all(
        list(output.columns) == input_columns
        for output in (filtered, identified, deduped, mixed)
    )
    labels = table(sample_shop, "labels")
    keep_rate = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.1
    assert len(filtered) == pytest.approx(
        labels.quality.mean() * sample_df.count(), rel=0.05
    )
    assert len(identified) > 0.99 * len(filtered)
    assert (
        deduped.text.is_unique
        and 0.9 * identified.text.nunique() < len(deduped) < identified.text.nunique()
    )
    assert mixed.text.value_counts().max() == 2
    assert mixed.text.str.len().sum() == pytest.approx(
        1.5 * deduped.text.str.len().sum(), rel=0.1
    )
    token_counts = packed.groupby("document_no").agg(
        packed=("length", "sum"), tokens=("doc_tokens", "max")
    )
    assert (
        len(token_counts) == len(mixed)
        and (token_counts.packed == token_counts.tokens).all()
    )


def test_every_stage_handles_empty_input(spark, sample_shop):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), sample_shop).isEmpty()
