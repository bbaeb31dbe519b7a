"""Tests that shard assignment is complete, balanced and deterministic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, length, lit

from kerbside.llm import sharding
from kerbside.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, edge_case_docs
from tests.support import assert_rows, to_tuples


def shard_documents(spark, docs, n_shards, n_partitions=3):
    docs_df = make_documents_df(spark, docs, n_partitions).withColumn(
        "slot", lit("replaced")
    )
    return assign_shards(docs_df, n_shards, length("text"), col("text"), col("doc_id"))


def assert_shards_complete(rows, docs):
    assert_rows(
        [row[:-2] for row in rows], [(*doc, *CONFLICTING_COLUMNS) for doc in docs]
    )
    for shard, n_rows in Counter(row[-2] for row in rows).items():
        assert sorted(row[-1] for row in rows if row[-2] == shard) == list(
            range(n_rows)
        )


def test_splits_oversized_groups_and_keeps_small_groups_in_one_shard(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_cut_into_ranges = sharding._cut_into_ranges
    weights = []

    def spy_cut_into_ranges(*args):
        ranged_df, weights_df = original_cut_into_ranges(*args)
        weights.extend(row.weight for row in weights_df.collect())
        return ranged_df, weights_df

    monkeypatch.setattr(sharding, "_cut_into_ranges", spy_cut_into_ranges)
    texts = [f"{n}" + "x" * rng.randrange(100) for n in range(1500)]
    docs = [
        *enumerate(texts + texts[:300] + ["hot" * 20] * 1500),
        *[(7, "same row" * 8)] * 1500,
    ]
    rows = to_tuples(shard_documents(spark, docs, 7))
    assert_shards_complete(rows, docs)

    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for _, text, *_, shard, _ in rows:
        shard_sizes[shard] += len(text)
        shards_by_text[text].add(shard)
    mean = shard_sizes.total() / 7
    assert sorted(shard_sizes) == list(range(7)) and all(
        abs(size - mean) <= 0.01 * mean for size in shard_sizes.values()
    )
    assert all(len(shards_by_text[text]) == 1 for text in texts)
    assert max(weights) <= shard_sizes.total() / 8


def test_assigns_slots_to_edge_case_rows_with_more_shards_than_rows(spark):
    rows = to_tuples(shard_documents(spark, edge_case_docs(), 40))
    assert_shards_complete(rows, edge_case_docs())
    assert all(0 <= row[-2] < 40 for row in rows)


def test_written_shards_are_independent_of_input_partitioning(spark, tmp_path):
    docs = [(n, "x" * (n % 50)) for n in range(400)]
    write_shards(
        shard_documents(spark, docs[::-1], 3, n_partitions=1), str(tmp_path / "shards")
    )
    written = pq.read_table(tmp_path / "shards")
    columns = "shard", "slot", "doc_id"
    assert to_tuples(written, *columns) == sorted(
        to_tuples(shard_documents(spark, docs, 3), *columns)
    )


def test_assignment_is_independent_of_shuffle_partition_count(spark):
    docs = list(
        enumerate(
            [
                "long" * 200,
                *["whole" * 20] * 7,
                *["cut" * 10] * 100,
                *map(str, range(300)),
            ]
        )
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "100")
    assert_rows(
        shard_documents(other_session, docs, 9), shard_documents(spark, docs, 9)
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(spark, [], 4).collect() == []
