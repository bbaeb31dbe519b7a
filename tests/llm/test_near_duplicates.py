"""Near-duplicate grouping tests, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from unittest.mock import patch

import numpy as np
import pytest

from kerbside.llm.batches import map_batches
from kerbside.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from kerbside.llm.signatures import SignatureScheme
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    apply_random_edits,
    edge_case_docs,
    random_words,
    expected_near_duplicate_groups,
)
from tests.support import assert_rows


@pytest.mark.parametrize(
    "scheme", [SignatureScheme(), SignatureScheme(6, 7, chunk_errors=2, bits=4)]
)
def test_signatures_at_max_distance_share_a_key_for_any_error_positions(scheme):
    rng = np.random.default_rng(1)
    for _ in range(200):
        signature = rng.integers(0, 1 << scheme.bits, (1, scheme.n_symbols), np.uint16)
        shuffled_positions = rng.permuted(
            np.arange(scheme.n_symbols).reshape(scheme.n_chunks, -1), axis=1
        )
        error_positions = rng.permutation(
            shuffled_positions[:, : scheme.chunk_errors + 1].ravel()
        )
        perturbed = signature.copy()
        perturbed[0, error_positions[1:]] ^= 1
        assert len(error_positions) - 1 == scheme.max_distance and scheme.are_close(
            signature == perturbed
        )
        assert (scheme.keys(signature) == scheme.keys(perturbed)).sum() == 1


def test_hamming_distance_mean_and_variance_match_error_bound_assumptions():
    rng = np.random.default_rng(2)
    scheme = SignatureScheme()
    distances = []
    for _ in range(1000):
        shingles = rng.integers(0, 1 << 64, 400, np.uint64)
        left, right = scheme.sign(
            np.concatenate([shingles[:350], shingles[50:]]), np.array([0, 350])
        )
        distances.append((left != right).sum())
    assert np.mean(distances) == pytest.approx(40, abs=0.7) and np.var(
        distances
    ) == pytest.approx(30, rel=0.15)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    rng = random.Random(3)
    chain = [random_words(rng, 200)]
    words = random_words(rng, 104)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    other_words = random_words(rng, 104)
    texts = [
        *chain,
        words,
        words[:79],
        other_words,
        other_words[:78],
        [word.upper() for word in "to be or not".split()],
    ]
    rng.shuffle(texts)
    docs = [
        *enumerate(map(" ".join, texts)),
        (50, "to be\nor  not"),
        (51, "to be or"),
        *edge_case_docs(),
    ]
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, docs)).drop("text_key"),
        expected_near_duplicate_groups(docs),
    )


def test_tiled_comparison_finds_all_matches_in_large_clusters_with_borderline_members(
    spark,
):
    rng = random.Random(4)
    dense_base = random_words(rng, 150)
    sparse_base = random_words(rng, 150)
    passage = random_words(rng, 60)
    texts = [dense_base] * 100 + [
        apply_random_edits(rng, dense_base, n) for n in [1] * 100 + [4, 5, 6] * 15
    ]
    texts += [apply_random_edits(rng, sparse_base, 3) for _ in range(60)] + [
        passage + random_words(rng, rng.randint(5, 40)) for _ in range(60)
    ]
    rng.shuffle(texts)
    docs = list(enumerate(map(" ".join, texts)))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, docs), block_shingles=12_000
    )
    assert_rows(groups_df.drop("text_key"), expected_near_duplicate_groups(docs))


def test_candidates_below_threshold_are_not_retiled_for_each_shared_key(spark):
    rng, tiled_row_counts = random.Random(5), []
    passage = random_words(rng, 100)
    docs = list(
        enumerate(
            " ".join(passage + random_words(rng, rng.randint(15, 30)))
            for _ in range(300)
        )
    )

    def map_batches_spy(df, *args, **kwargs):
        if "block" in df.columns:
            tiled_row_counts.append(df.count())
        return map_batches(df, *args, **kwargs)

    with patch("kerbside.llm.near_duplicates.map_batches", map_batches_spy):
        groups_df = near_duplicate_groups(
            make_documents_df(spark, docs), block_shingles=20_000
        )
    assert_rows(groups_df.drop("text_key"), expected_near_duplicate_groups(docs))
    assert 0 < sum(tiled_row_counts) < len(docs) * len(SignatureScheme().probes)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = [
        (2, "a b c"),
        (1, "A b c"),
        (1, "A b c"),
        (1, "d e f"),
        (3, None),
        (4, ""),
        (None, "a b c"),
    ]
    expected = [(1, "A b c"), (1, "d e f"), (3, None), (4, ""), (None, "a b c")]
    assert_rows(
        drop_near_duplicates(make_documents_df(spark, docs)),
        [(*doc, *CONFLICTING_COLUMNS) for doc in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
