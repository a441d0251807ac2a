"""Document quality filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.kneser_ney import KneserNeyModel
from tillflow.llm.tables import document_key, row_as_struct
from tillflow.operators.percentiles import exact_percentiles
from tillflow.workspace import broadcast_if_small, materialize


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``lang`` and ``text`` of documents labeled with ``quality`` 1."""
    trusted_ids = broadcast_if_small(
        labels.filter("quality = 1").select("doc_id"), most=5_000_000
    )
    return (
        documents.select("doc_id", "lang", "text")
        .join(trusted_ids, "doc_id", "left_semi")
        .drop("doc_id")
    )


def evaluate_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    percent: int = 90,
    threshold_factor: float = 4.0,
    max_excess: float = 10.0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``keep`` flag.

    A language's threshold is ``threshold_factor`` times the exact ``percent``-th percentile perplexity of
    its distinct trusted texts, each scored leave-one-out (without the n-grams only it contributed). It is
    therefore unaffected by low-quality rows in ``documents``. A language without trusted text falls back
    to the median of its own rows, which is reliable as long as less than half of them are low quality.
    ``excess`` is the text's total negative log-likelihood, in nats, above that of a text at the threshold.
    A row is kept if ``excess <= max_excess``, so one rare name or number can't get a short text rejected.

    Null texts and texts without words have null perplexity and are rejected; long texts are not truncated.
    A null language is treated as its own language. Rows with null or duplicate ids are scored on their own
    text and distinguished by ``key``. A model trained on no text scores all texts equally and keeps them.
    Other columns are ignored, and empty input returns no rows.
    """
    rows = documents.select(document_key().alias("key"), "lang", "text")
    all_scores = model.perplexity(
        rows.unionByName(_deduplicate_trusted(model), allowMissingColumns=True),
        left_out="learned",
    )
    all_scores = all_scores.withColumn(
        "perplexity", F.when(F.col("n_words") > 0, F.col("perplexity"))
    )
    document_scores = all_scores.filter("learned IS NULL")
    thresholds = _compute_baseline_perplexities(all_scores, percent).select(
        F.col("lang").alias("of"),
        (threshold_factor * F.col("anchor")).alias("threshold"),
    )
    excess = (F.col("n_words") + 1) * F.log(F.col("perplexity") / F.col("threshold"))
    keep = F.coalesce(excess <= max_excess, F.lit(False))
    return document_scores.join(
        broadcast_if_small(materialize(thresholds)),
        F.col("lang").eqNullSafe(F.col("of")),
        "left",
    ).select(
        "key.doc_id",
        "lang",
        "n_words",
        "perplexity",
        "threshold",
        excess.alias("excess"),
        keep.alias("keep"),
        "key",
    )


def drop_rejected(documents: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Return the rows accepted by ``evaluate_quality``, unchanged."""
    rejected = broadcast_if_small(
        quality_results.filter("NOT keep").select(F.struct("key", "lang").alias("case"))
    )
    rows = documents.select(
        row_as_struct(), F.struct(document_key().alias("key"), "lang").alias("case")
    )
    return rows.join(rejected, "case", "left_anti").select("document.*")


def _deduplicate_trusted(model: KneserNeyModel) -> DataFrame:
    """Return one row per trusted ``text`` and ``lang``, with the text's total training count as ``learned``."""
    lang = (
        F.col("lang")
        if "lang" in model.texts.columns
        else F.lit(None).cast("string").alias("lang")
    )
    texts = model.texts.groupBy("text").agg(
        F.count("*").alias("learned"), F.collect_set(F.struct(lang)).alias("langs")
    )
    return texts.select(F.inline("langs"), "text", "learned")


def _compute_baseline_perplexities(scores: DataFrame, percent: int) -> DataFrame:
    """Return each language's baseline (``anchor``): the given percentile of its trusted texts, else its rows' median."""
    scores = scores.withColumn("is_trusted", F.col("learned").isNotNull())
    return (
        exact_percentiles(
            scores, ["lang", "is_trusted"], "perplexity", sorted({50, percent})
        )
        .filter(F.col("percent") == F.when(F.col("is_trusted"), percent).otherwise(50))
        .groupBy("lang")
        .agg(F.max_by("perplexity", "is_trusted").alias("anchor"))
    )
