"""Main text extraction from web pages, using a recurrent network to label HTML blocks."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import split_batches_by_size
from tillflow.llm.block_labeller import BlockLabeller, BlockFeatures
from tillflow.llm.executors import Batches, map_arrow_batches
from tillflow.llm.html_blocks import split_blocks
from tillflow.llm.page_examples import LayoutGenerator, labelled_by_markup
from tillflow.llm.tables import bounded_sample, sanitize_text

_TEXT_SCHEMA = pa.schema({"text": pa.string()})
_MAX_BATCH_BYTES = 1 << 20
_PAGES_PER_STEP = 32
_LAYOUT_WORDS = 100_000


def train_labeller(
    pages: DataFrame,
    sample_pages: int = 256,
    max_page_bytes: int = 256 << 10,
    layouts: int = 1536,
    epochs: int = 6,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on sampled ``html`` from ``pages``, plus ``layouts`` synthetic pages built from its words.

    Only the sample is collected to the driver: at most ``sample_pages`` distinct pages of up to
    ``max_page_bytes`` each. If there are no pages, training uses only the synthetic layouts.
    """
    small_pages = pages.filter(F.octet_length("html") <= max_page_bytes).select(
        sanitize_text("html")
    )
    sample = [
        split_blocks(row.html)
        for row in bounded_sample(small_pages, sample_pages, seed).collect()
    ]
    words = (
        word for blocks in sample for block in blocks for word in block.text.split()
    )
    generator = LayoutGenerator(list(itertools.islice(words, _LAYOUT_WORDS)), seed)
    examples = [
        *filter(None, map(labelled_by_markup, sample)),
        *(generator.example() for _ in range(layouts)),
    ]
    # Batch pages of similar length, since the longest page determines the cost of a training step.
    examples = sorted(
        (example for example in examples if example[0]),
        key=lambda example: len(example[0]),
    )
    batches = [
        (
            BlockFeatures.of([blocks for blocks, _ in batch]),
            np.concatenate([labels for _, labels in batch]),
        )
        for batch in itertools.batched(examples, _PAGES_PER_STEP)
    ]
    labeller = BlockLabeller(seed)
    labeller.fit(batches, epochs, seed=seed)
    return labeller


def predict_main_texts(html_pages: list[str], labeller: BlockLabeller) -> list[str]:
    """Return the blocks labelled as main text for each page, joined by newlines."""
    pages = [split_blocks(html) for html in html_pages]
    is_main = iter((labeller.log_odds(BlockFeatures.of(pages)) > 0).tolist())
    return [
        "\n".join([block.text for block in blocks if next(is_main)]) for blocks in pages
    ]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The fixed-size labeller is broadcast and there is no shuffle. HTML that is null, empty or has no main
    text yields an empty string, and blocks with log odds of exactly 0 are dropped. Null and duplicate
    IDs and URLs pass through. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_labeller = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "html", _MAX_BATCH_BYTES):
            texts = pa.array(
                predict_main_texts(batch["html"].to_pylist(), broadcast_labeller.value),
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    sanitized = pages.select("page_id", "url", sanitize_text("html"))
    extracted = map_arrow_batches(
        sanitized, extract, _TEXT_SCHEMA, passed_on=["page_id", "url"]
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
