"""Benchmark contamination tests, checked against a brute-force n-gram lookup."""

from __future__ import annotations

import random

import pytest

from kerbside.llm.contamination import drop_contaminated, find_contamination
from kerbside.session import defaulting
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    expected_benchmark_hits,
    make_documents_df,
    apply_random_edits,
    edge_case_docs,
    random_words,
)
from tests.support import assert_rows, make_df, track_shuffle_read_rows, to_tuples

ITEM_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(spark, docs, items, window=10):
    hits_df = find_contamination(
        make_documents_df(spark, docs), make_df(spark, ITEM_SCHEMA, items), window
    )
    assert_rows(hits_df.drop("text_key"), expected_benchmark_hits(docs, items, window))
    clean_df = drop_contaminated(
        make_documents_df(spark, docs), make_df(spark, ITEM_SCHEMA, items), window
    )
    assert_rows(
        clean_df.select("doc_id"),
        to_tuples(hits_df.filter("size(hit_words) = 0"), "doc_id"),
    )


def test_handles_edge_cases_short_items_and_partial_quotes(spark):
    rng = random.Random(1)
    long_item = random_words(rng, 40)
    short_item = random_words(rng, 7)
    items = [
        (10, " ".join(long_item)),
        (9, ", ".join(long_item[5:20])),
        (2, " ".join(short_item)),
        (2, "Who? Me!"),
        (3, "one"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "first"),
        items[0],
        (6, edge_case_docs()[7][1][-200:]),
    ]
    quotes = [
        long_item,
        long_item[:9],
        long_item[30:],
        apply_random_edits(rng, long_item, 2),
        short_item,
        short_item[:6],
        long_item[::-1],
        long_item + long_item,
    ]
    texts = [
        " - ".join([*random_words(rng, n % 3), *quote, *random_words(rng, n % 2)])
        for n, quote in enumerate(quotes)
    ]
    texts += [" ".join(long_item[:6]), " ".join(long_item[6:12]), "WHO me", "who, mé"]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_docs()], items)


@pytest.mark.parametrize("window", [3, 10])
def test_respects_word_order_when_all_shingles_are_common(spark, window):
    rng = random.Random(2)
    items, docs = (
        [(n, " ".join(rng.choices("ab", k=rng.randint(4, 30)))) for n in range(count)]
        for count in (8, 80)
    )
    assert_matches_brute_force(spark, docs, items, window)


def test_only_contaminated_rows_are_dropped(spark):
    docs = [
        (1, "the answer is 42"),
        (1, "no answer"),
        (None, "THE ANSWER, is 42"),
        (None, "fine"),
        (2, None),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, docs),
        make_df(spark, ITEM_SCHEMA, [(1, "The answer is 42.")]),
    )
    assert_rows(
        clean_df, [(*doc, *CONFLICTING_COLUMNS) for doc in (docs[1], *docs[3:])]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert_matches_brute_force(spark, [], [(1, "a b")])
    assert_matches_brute_force(spark, [(1, "a b")], [])


def test_clean_documents_are_not_shuffled_with_auto_broadcast_disabled(spark):
    question = "which of these ten words is the last one here"
    docs_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id as doc_id",
        f"if(id % 1000 = 0, '{question}', repeat(id || ' is a clean text ', 5)) as text",
    )
    benchmark_df = make_df(spark, "item_id long, text string", [(1, question)])
    with defaulting(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), track_shuffle_read_rows(spark) as shuffle_row_counts:
        clean_ids = to_tuples(drop_contaminated(docs_df, benchmark_df), "doc_id")
    assert sorted(clean_ids) == [(n,) for n in range(20_000) if n % 1000]
    assert 0 < sum(shuffle_row_counts) < 2000
