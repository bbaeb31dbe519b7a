"""Tests for the queries on sample data, checked against reference SQL, brute force or held-out labels."""

from __future__ import annotations

import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from kerbside.llm import queries
from kerbside.sql_statements import load_statement
from tests.support import assert_rows


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicates,
        queries.benchmark_overlap,
        queries.archived_pages,
    ],
)
def test_query_matches_reference_sql(spark, medium_data, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_data}/{name}.parquet'"
            )
        expected = connection.sql(load_statement(query.__name__)).to_arrow_table()
    actual = query(spark, medium_data).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, expected)


def test_similar_vectors_recall_is_at_least_90_percent(spark, large_data):
    vectors = table(large_data, "embeddings").set_index("vec_id").embedding
    matrix = np.stack(vectors).astype(float)
    actual = queries.similar_vectors(spark, large_data).toPandas()
    recalls = []
    for query_id in vectors.index[vectors.index % 100 == 0]:
        distances = pd.Series(
            np.linalg.norm(matrix - vectors[query_id], axis=1), vectors.index
        ).drop(query_id)
        neighbours = actual[actual.query_id == query_id].sort_values("rank")
        assert list(neighbours["rank"]) == list(range(1, 11))
        assert list(neighbours.score) == pytest.approx(
            sorted(distances[neighbours.vec_id]), rel=1e-12
        )
        recalls.append(neighbours.vec_id.isin(distances.nsmallest(10).index).mean())
    assert np.mean(recalls) >= 0.9


def test_token_files_and_packed_pieces_match_tokenizer_output(
    spark, medium_data, ids_of
):
    token_ids = (
        table(medium_data, "documents")
        .set_index("doc_id")
        .sort_index()
        .text.map(ids_of)
    )
    lengths = token_ids.map(len) + 1
    expected = zip(
        token_ids.index,
        lengths.cumsum() - lengths,
        lengths,
        (checksum([*ids, 0]) for ids in token_ids),
    )
    assert_rows(queries.binary_tokens(spark, medium_data), expected)

    pieces = queries.packed_sequences(spark, medium_data).collect()
    assert all(
        row.ids_crc32
        == checksum([*token_ids[row.doc_id], 2][row.start :][: row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == lengths.sum()
    assert (
        len({row.sequence_id for row in pieces})
        <= 1.03 * lengths.sum() / queries.SEQUENCE_TOKENS
    )


def test_shard_size_deviation_is_bounded_by_largest_document(spark, large_data):
    docs = queries.balanced_shards(spark, large_data).toPandas()
    shard_sizes = docs.groupby("shard")["size"].sum()
    assert sorted(docs.doc_id) == sorted(table(large_data, "documents").doc_id)
    assert list(shard_sizes.index) == list(range(queries.N_SHARDS))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= docs["size"].max()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_data
):
    scored = (
        queries.toxicity_scores(spark, large_data)
        .toPandas()
        .merge(table(large_data, "labels"))
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    rejection_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


def test_chat_formatting_and_sharding_use_no_python_udfs(spark, small_data, capsys):
    queries.conversation_digests(
        queries.read(spark, small_data, "conversations")
    ).explain()
    chat_plan = capsys.readouterr().out
    queries.balanced_shards(spark, small_data).explain()
    assert chat_plan.count("Exchange ") == 1
    assert not re.search("Python|Pandas|Arrow", chat_plan + capsys.readouterr().out)
