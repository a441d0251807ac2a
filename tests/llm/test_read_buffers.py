"""Tests for memory retained after reading a corpus. All texts and attachments are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import document, generate_text
from tillflow.llm.tables import limit_read_buffers, read_corpus_table

ROWS, ATTACHMENT_BYTES = 1024, 64 << 10


def get_off_heap_bytes(spark) -> int:
    pool = getattr(spark._jvm, "org.apache.spark.metrics.DirectPoolMemory$")
    return getattr(pool, "MODULE$").getMetricValue(None)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_language, corpus_pipeline.mix_sources]
)
def test_stage_does_not_retain_large_column_off_heap(spark, tmp_path, stage):
    rng = random.Random(0)
    rows = [
        {
            **document(n, generate_text(n, 20)),
            "attachment": rng.randbytes(ATTACHMENT_BYTES),
        }
        for n in range(ROWS)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows), tmp_path / "documents.parquet", write_batch_size=8
    )
    new_session = spark.newSession()
    baseline_bytes = get_off_heap_bytes(spark)
    result_df = stage(
        new_session,
        read_corpus_table(new_session, str(tmp_path), "documents"),
        str(tmp_path),
    )
    assert (
        result_df.selectExpr("count(DISTINCT xxhash64(attachment))").first()[0] == ROWS
    )
    assert get_off_heap_bytes(spark) - baseline_bytes < ROWS * ATTACHMENT_BYTES / 2


def test_limit_read_buffers_preserves_user_settings(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "1000")
    new_session.conf.set("spark.hadoop.parquet.hadoop.vectored.io.enabled", "true")
    original_conf = new_session.conf.getAll
    limit_read_buffers(new_session)
    assert {
        name for name, _ in new_session.conf.getAll.items() - original_conf.items()
    } == {"parquet.read.allocation.size"}
