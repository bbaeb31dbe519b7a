"""Tests for passage deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import random

import pytest

from kerbside.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    apply_random_edits,
    edge_case_docs,
    random_words,
    expected_passage_dedup,
    split_words,
)
from tests.support import assert_rows, to_tuples


def assert_matches_brute_force(spark, docs, window=50, **kwargs):
    result = remove_repeated_passages(make_documents_df(spark, docs), window, **kwargs)
    rows = to_tuples(result, "doc_id", "n_words", "n_removed", "text")
    assert_rows(
        [(*row[:3], " ".join(split_words(row[3]))) for row in rows],
        expected_passage_dedup(docs, window),
    )


def test_handles_edge_case_rows_and_passages_near_window_length(spark):
    rng = random.Random(1)
    source = random_words(rng, 400)
    quotes = [
        [
            *random_words(rng, 30),
            *source[10 * n : 10 * n + 48 + n],
            *random_words(rng, 30),
        ]
        for n in range(6)
    ]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(map(" ".join, [source, *quotes, source + source])),
            *edge_case_docs(),
        ],
    )


@pytest.mark.parametrize("window", [3, 50])
def test_skewed_minimiser_buckets_are_split_without_missing_duplicates(spark, window):
    rng = random.Random(2)
    passage = random_words(rng, 60)
    original = random_words(rng, 150)
    texts = [
        [*random_words(rng, 2)[:1], *passage, rng.choice("abc"), *random_words(rng, 40)]
        for _ in range(60)
    ]
    texts += (
        [original] * 40
        + [apply_random_edits(rng, original, 1) for _ in range(40)]
        + [["la"] * 300, ["la"] * 60]
    )
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, list(enumerate(map(" ".join, texts))), window, bucket_size=4
    )


def test_preserves_whitespace_and_extra_columns(spark):
    docs = [
        (1, " a b  c "),
        (2, " x\ta b\nc  y\n\nz a b c"),
        (3, None),
        (4, "p q r p q r"),
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, docs), window=3
    ).toArrow()
    assert_rows(
        to_tuples(result, "doc_id", "text"), [docs[0], (2, " x\ty\n\nz "), *docs[2:]]
    )
    passthrough_columns = [name for name in CONFLICTING_COLUMNS if name != "n_words"]
    assert set(to_tuples(result, *passthrough_columns)) == {tuple(passthrough_columns)}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
