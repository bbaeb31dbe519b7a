"""Memory usage tests for batched Python UDFs, using synthetic text."""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, repeat

from kerbside.llm.batches import apply_batch_udf, map_batches, encode_utf8
from kerbside.llm.packing import tokenize_and_split
from kerbside.llm.tokens import Encoder

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_single_partition_df(
    session, n_texts: int = 2000, n_bytes: int = 10_000
) -> DataFrame:
    return session.range(n_texts, numPartitions=1).select(
        repeat(lit("a"), n_bytes).alias("text")
    )


def batch_sizes(df: DataFrame) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    return [size for (size,) in map_batches(df, measure_batches, "size long").collect()]


def test_map_batches_processes_full_partition_in_small_batches(spark):
    sizes = batch_sizes(make_single_partition_df(spark.newSession()))
    assert sum(sizes) == 20_000_000 and max(sizes) < 2_200_000


def test_batch_udf_input_buffer_size_is_bounded(spark):
    def get_buffer_sizes(batch):
        return pa.array([batch.get_total_buffer_size()] * len(batch))

    session = spark.newSession()
    buffer_sizes = (
        make_single_partition_df(session)
        .select(
            apply_batch_udf(session, get_buffer_sizes, "long", text=encode_utf8("text"))
        )
        .collect()
    )
    assert len(buffer_sizes) == 2000 and max(buffer_sizes)[0] < 2_200_000


def test_text_exceeding_batch_size_is_not_split(spark):
    assert (
        batch_sizes(make_single_partition_df(spark.newSession(), 2, 3_000_000))
        == [3_000_000] * 2
    )


def test_preserves_smaller_session_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SETTING, "64k")
    assert max(batch_sizes(make_single_partition_df(session, 50))) < 80_000
    assert session.conf.get(ARROW_BATCH_SETTING) == "64k"


def test_reused_workers_retain_no_tokenizer_or_pooled_buffers(spark):
    def inspect_worker_memory(batches):
        for _ in batches:
            n_encoders = sum(type(obj) is Encoder for obj in gc.get_objects())
            yield pa.record_batch(
                {
                    "n_encoders": [n_encoders],
                    "pool": [pa.default_memory_pool().backend_name],
                }
            )

    docs_df = spark.range(48, numPartitions=48).selectExpr(
        "id as doc_id", "'a few words' as text"
    )
    assert len(tokenize_and_split(docs_df, 1024, end_id=2).collect()) == 48
    assert set(
        map_batches(
            docs_df, inspect_worker_memory, "n_encoders long, pool string"
        ).collect()
    ) == {(0, "system")}
