"""Pipeline that cleans, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves the `documents` schema.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from kerbside.llm import queries
from kerbside.llm.batches import unique_column_name
from kerbside.llm.contamination import drop_contaminated
from kerbside.llm.near_duplicates import drop_near_duplicates
from kerbside.llm.passages import remove_repeated_passages
from kerbside.llm.toxicity import with_toxicity
from kerbside.session import build_session
from kerbside.sources.scratch import write_scratch_table, workspace


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    score_col = unique_column_name(docs, "score")
    scored = with_toxicity(
        docs, queries.train_toxicity_model(spark, docs, data_dir), score_col
    )
    return scored.filter(col(score_col) < queries.TOXICITY_THRESHOLD).drop(score_col)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Documents with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and recompute `n_chars`. Drop documents that lose all their words."""
    n_words, n_removed = count_cols = unique_column_name(
        docs, "n_words"
    ), unique_column_name(docs, "n_removed")
    unchanged = col(n_removed) == 0
    df = remove_repeated_passages(docs, counts=count_cols).filter(
        unchanged | (col(n_removed) < col(n_words))
    )
    return df.withColumn(
        "n_chars", when(unchanged, col("n_chars")).otherwise(length("text"))
    ).drop(*count_cols)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with the `benchmark` table."""
    return drop_contaminated(docs, queries.read(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk's token `ids` and position in the training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet for the next stage."""
    docs = queries.read(spark, data_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialise:
        for _, stage in filter_stages:
            docs = materialise(stage(spark, docs, data_dir))
        return write_scratch_table(final_stage(spark, docs, data_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack the documents of a data folder."
    )
    parser.add_argument("data")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
