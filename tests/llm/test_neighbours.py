"""Tests for multi-index hashing against a brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kerbside.llm.binary_codes import (
    BinaryQuantizer,
    MultiIndexHashTables,
    hamming_distance,
)
from kerbside.llm.neighbours import VectorIndex, nearest_neighbours
from tests.support import assert_rows, make_df, to_tuples

VECTOR_SCHEMA = (
    "vec_id long, embedding array<double>, shard string, code string, rank string"
)


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int = 10
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("radius", [0, 3, 4, 9, 24])
def test_within_radius_matches_linear_scan(radius):
    codes = np.random.default_rng(1).integers(0, 64, (3000, 4), np.int32)
    tables = MultiIndexHashTables(codes, 6, radius)
    for code in codes[:30]:
        assert np.array_equal(
            tables.within_radius(code),
            np.flatnonzero(hamming_distance(codes, code) <= radius),
        )


def test_learned_rotation_has_lower_quantization_error_than_pca():
    sample = np.random.default_rng(2).standard_normal((500, 8)) * 2.0 ** -np.arange(8)
    quantizer = BinaryQuantizer.fit(sample, 2, 4)
    assert np.allclose(quantizer.projection.T @ quantizer.projection, np.eye(8))
    assert np.abs(sample @ quantizer.projection).sum() > 1.3 * np.abs(sample).sum()


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    points = (
        rng.standard_normal((20, 24))[rng.integers(0, 20, 1800)] * 2
        + rng.standard_normal((1800, 24))
        + 5
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    index = VectorIndex.build(df, shard_size=400)
    radius = index.radius_for(0.98)
    actual = to_tuples(
        index.search(df.filter("vec_id % 20 = 0"), 10, radius, block_size=32).drop(
            "hamming"
        )
    )

    expected = brute_force_neighbours(vectors, range(0, 1800, 20))
    assert radius < index.coder.n_bits / 3 and len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.93 * len(expected)
    assert all(
        score == pytest.approx(math.dist(vectors[query_id], vectors[vec_id]))
        for query_id, _, vec_id, score in actual
    )
    assert_rows(
        [row for row in actual if row[0] % 3 == 0],
        [row for row in expected if row[0] % 3 == 0],
    )


def test_search_skips_invalid_rows_and_expands_radius_when_too_few_candidates(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, -1.0], 3: [-9.0, 0.5]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [0.0, 1.0]),
        (3, [5.0, 5.0]),
    ]
    df = make_df(spark, VECTOR_SCHEMA, [*valid_vectors.items(), *edge_case_rows])
    assert_rows(
        VectorIndex.build(df).search(df, 10, radius=0).drop("hamming"),
        brute_force_neighbours(valid_vectors, valid_vectors),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        nearest_neighbours(
            make_df(spark, VECTOR_SCHEMA, []),
            make_df(spark, VECTOR_SCHEMA, [(1, [1.0])]),
        ).collect()
        == []
    )
