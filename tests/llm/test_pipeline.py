"""Tests for the corpus pipeline stages, using synthetic cases mixed in with clean documents."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from kerbside.llm.packing import assemble_sequences
from kerbside.sources.scratch import write_scratch_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    apply_random_edits,
    random_words,
)
from tests.support import assert_rows, make_df, to_tuples


def write_data(spark, data_dir, docs, labels, benchmark_items) -> str:
    docs_df = make_documents_df(spark, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, ids_of):
    rng = random.Random(1)
    clean = [random_words(rng, 120) for _ in range(100)]
    question = random_words(rng, 12)
    texts = dict(enumerate(clean)) | {
        n: [*random_words(rng, 50), "nitwit"] for n in range(100, 120)
    }
    texts |= {
        200: ["n1tw1t"],
        201: clean[0],
        202: apply_random_edits(rng, clean[1], 1),
        203: ["before", *clean[2][:60], "after"],
    }
    texts |= {
        204: clean[3][:55],
        205: [*random_words(rng, 30), *question],
        206: random_words(rng, 60_000),
    }
    docs = [(n, " ".join(words)) for n, words in texts.items()] + [
        (300, None),
        (301, ""),
        (None, "no id"),
    ]
    labels = [(n, int(n >= 100)) for n in range(120)]
    data_dir = write_data(
        spark, tmp_path, [*docs, docs[5]], labels, [(1, " ".join(question))]
    )

    def exclude_docs(doc_ids) -> list[tuple]:
        return [doc for doc in docs if doc[0] not in doc_ids]

    trimmed_doc = (203, "before after")
    expected = {
        "toxicity": [*exclude_docs(range(100, 201)), docs[5]],
        "near_dedup": exclude_docs(range(100, 203)),
        "substring_dedup": [*exclude_docs(range(100, 205)), trimmed_doc],
        "decontamination": [*exclude_docs(range(100, 206)), trimmed_doc],
    }
    stage_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = write_scratch_table(stage(spark, stage_df, data_dir))
        assert stage_df.dtypes == input_df.dtypes
        assert_rows(
            stage_df,
            [
                (n, text, *CONFLICTING_COLUMNS, None if text is None else len(text))
                for n, text in expected[name]
            ],
        )

    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    assert dict(to_tuples(token_counts_df)) == {
        n: len(ids_of(text)) + 1 for n, text in expected["decontamination"]
    }


def test_training_sequences_can_be_assembled_from_pipeline_output(
    spark, tmp_path, ids_of
):
    rng = random.Random(2)
    docs = [
        (doc_id, " ".join(random_words(rng, n_words)))
        for doc_id, n_words in enumerate([5, 40, 90, 1500])
    ]
    packed_df = corpus_pipeline.run(spark, write_data(spark, tmp_path, docs, [], []))
    sequences = dict(to_tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
    tokens_by_doc = {doc_id: [] for doc_id, _ in docs}
    for doc_id, _, sequence_id, offset, length in sorted(
        to_tuples(packed_df, "doc_id", "piece", "sequence_id", "offset", "length")
    ):
        tokens_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert tokens_by_doc == {doc_id: [*ids_of(text), 2] for doc_id, text in docs}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data(spark, tmp_path, [], [], [])).collect()
        == []
    )
