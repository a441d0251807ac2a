"""Predefined jobs over a directory of corpus tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write files use ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Vocabulary files are looked up in ``tokenizer_dir``, which defaults to the directory set by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    language,
    main_text,
    mixing,
    packing,
    quality,
    simhash,
    spotsigs,
    token_files,
    warc,
)
from tillflow.llm.kneser_ney import KneserNeyModel
from tillflow.llm.neighbours import PermutationIndex
from tillflow.llm.segmentations import PieceTrie
from tillflow.llm.tables import read_corpus_table
from tillflow.llm.tokenizing import vocabulary_path
from tillflow.workspace import make_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
TOKEN_FILE_TOKENIZER = "word_bpe_49k.json"
TOKEN_FILE_END_ID = 2
LANGUAGE_VOCAB_FILE = "piece_bpe_32k.model"

TRAINING_MIX = mixing.MixConfig(
    mixing.repeating_weights(5, 2, 1), budget=1.5, max_passes=2
)


def cost_balanced_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk with a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(
        documents, vocabulary_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a training mix 1.5 times the size of the corpus."""
    mix_plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX
    )
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "shard_quota",
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and summarize the records."""
    output_dir = output_dir or make_scratch_path(spark, "archives")
    warc.write_archives(
        warc.build_page_records(
            read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        output_dir,
    )
    return warc.summarize_archived_pages(warc.read_archives(spark, output_dir))


WEB_ARCHIVE_ROUND_TRIP_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, n, 5))::INT + 1]
                        FOR n IN range(1, 160, 5)], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       if(refers_to IS NULL, greatest(ceil(payload_bytes / {warc.CHUNK_BYTES}), 1), 1)::BIGINT AS n_chunks
FROM payloads
"""


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read back each one's offset, token count and checksum."""
    output_dir = output_dir or make_scratch_path(spark, "tokens")
    tokenizer_path = vocabulary_path(TOKEN_FILE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        TOKEN_FILE_END_ID,
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours, by cosine similarity, of each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def language_identification(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. The 25% of documents flagged ``held_out`` are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    trie = PieceTrie.from_sentencepiece(
        vocabulary_path(LANGUAGE_VOCAB_FILE, tokenizer_dir)
    )
    prediction = language.identify_language(
        spark, language.LanguageModel.train(documents.filter(~is_held_out), trie)
    )
    return documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under a model trained on those labelled good, and flag whether to keep it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = KneserNeyModel.train(
        quality.select_trusted_documents(
            documents, read_corpus_table(spark, data_dir, "labels")
        )
    )
    return quality.evaluate_quality(documents, model).drop("key")


def main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.train_labeller(pages))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by SimHash of three-word shingles, linking pairs within Hamming distance 3."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose spot signature similarity is at least 0.8."""
    documents = read_corpus_table(spark, data_dir, "documents")
    # An edit changes every chain that spans it, so long chains would push true near-duplicates below the threshold.
    return spotsigs.find_near_duplicate_classes(documents, threshold=0.8, chain=2)
