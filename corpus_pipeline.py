"""Build training sequences from raw documents: filter by quality and language, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All stages
except the last return rows of ``docs`` unchanged, including any extra columns. Every stage handles
empty tables, null or duplicate ids, and texts of any length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import jobs, language, mixing, packing, quality, simhash
from tillflow.llm.kneser_ney import KneserNeyModel
from tillflow.llm.segmentations import PieceTrie
from tillflow.llm.tables import limit_read_buffers, read_corpus_table
from tillflow.llm.tokenizing import vocabulary_path
from tillflow.session import get_cli_session
from tillflow.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no words, or with high perplexity under a model trained on documents labelled as good."""
    limit_read_buffers(spark)
    model = KneserNeyModel.train(
        quality.select_trusted_documents(
            docs, read_corpus_table(spark, sf_dir, "labels")
        )
    )
    return quality.drop_rejected(docs, quality.evaluate_quality(docs, model))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or are not confidently identified as a language in the ``lang`` column."""
    trie = PieceTrie.from_sentencepiece(vocabulary_path(jobs.LANGUAGE_VOCAB_FILE))
    return language.filter_by_language_confidence(
        docs, language.LanguageModel.train(docs, trie)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group connected by SimHash Hamming distances of at most 3."""
    limit_read_buffers(spark)
    return simhash.deduplicate_by_group(
        docs, simhash.find_near_duplicate_groups(docs, shingle_words=3, radius=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Texts with no words are dropped."""
    limit_read_buffers(spark)
    return mixing.mix_documents(docs, jobs.TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 2,048-token sequences, with token ids and a checksum. Duplicate rows are each packed."""
    limit_read_buffers(spark)
    segments_df = packing.pack_documents(
        docs, vocabulary_path(jobs.PACKING_TOKENIZER), jobs.PACKING_END_ID
    )
    return segments_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the pieces, as Parquet"
    )
    args = parser.parse_args()
    run(get_cli_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
