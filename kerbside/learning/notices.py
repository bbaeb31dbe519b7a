"""Predict severity and extract causes from the free text of disruption notices."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
    try_element_at,
    unhex,
)

from kerbside.functions.text import all_non_empty, all_not_null, extract_words
from kerbside.learning import DEFAULT_CUTOFF
from kerbside.operators.joins import join_dimension
from kerbside.operators.ranking import keep_first
from kerbside.operators.shaping import with_column_evaluated_once
from kerbside.schemas import NO_REASON, STATUSES
from kerbside.sources.inputs import read_table
from kerbside.sources.scratch import checkpoint

UNEXPLAINED = "unexplained"

# A cause clause runs from one of these English connectives to the next punctuation mark or adverbial.
_CAUSAL_CONNECTIVES = [
    "because of",
    "owing to",
    "due to",
    "caused by",
    "as a result of",
    "following",
    "after",
]
_CLAUSE_TERMINATORS = ["until", "from", "between", "at", "on", "in", "near"]
_CAUSE_CLAUSE_PATTERN = rf"\b(?:{'|'.join(_CAUSAL_CONNECTIVES)}) (.+?)(?=[,.;:!?()]| (?:{'|'.join(_CLAUSE_TERMINATORS)})\b|$)"

# N-grams that start or end with a stopword are discarded.
_STOPWORDS = [
    "a",
    "an",
    "and",
    "by",
    "for",
    "is",
    "of",
    "or",
    "some",
    "the",
    "to",
    "very",
    "with",
]


def find_notices(raw_statuses: DataFrame) -> DataFrame:
    """Return statuses with a non-placeholder reason, deduplicated because they repeat across polls."""
    is_valid = (
        all_not_null("id", "created", "statusSeverity")
        & all_non_empty("reason")
        & (col("reason") != NO_REASON)
    )
    notices = raw_statuses.filter(is_valid)
    return notices.selectExpr(
        "id as line_id",
        "created as created_at",
        "statusSeverity as status_severity",
        "reason",
    ).distinct()


def predict_severities(
    train_df: DataFrame, notices: DataFrame, n_features: int = 1 << 15
) -> DataFrame:
    """Add `predicted_severity` from a bag-of-words logistic regression, or NULL if the training set is empty.

    All words are hashed into `n_features` buckets. Regularisation is uniform, so rare words get small weights.
    """
    if train_df.isEmpty():
        return notices.withColumn("predicted_severity", lit(None).cast("long"))
    terms = array_distinct(extract_words("reason"))
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="status_severity", outputCol="label"),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=n_features,
                binary=True,
            ),
            LogisticRegression(
                regParam=0.01, standardization=False, maxIter=25, tol=1e-4
            ),
        ]
    ).fit(train_df.withColumn("terms", terms))
    indexer, hashing_tf, classifier = model.stages
    predictions = classifier.transform(
        hashing_tf.transform(notices.withColumn("terms", terms))
    )
    decoded = IndexToString(
        inputCol="prediction", outputCol="severity", labels=indexer.labels
    ).transform(predictions)
    return decoded.select(
        *notices.columns, col("severity").cast("long").alias("predicted_severity")
    )


def _explode_ngrams(df: DataFrame, text: Column, longest_phrase: int) -> DataFrame:
    """Explode the text into one row per n-gram (`phrase`), with length `n_words` from 1 to `longest_phrase`."""
    ngrams = (
        with_column_evaluated_once(df, "words", extract_words(text))
        .withColumn("n_words", explode(sequence(lit(1), lit(longest_phrase))))
        .withColumn(
            "span",
            explode(
                transform("words", lambda _, i: F.slice("words", i + 1, "n_words"))
            ),
        )
    )
    boundary_words = array(get("span", 0), try_element_at("span", lit(-1)))
    is_phrase = (size("span") == col("n_words")) & ~arrays_overlap(
        boundary_words, lit(_STOPWORDS)
    )
    return ngrams.filter(is_phrase).select(
        "text_id", "n_words", array_join("span", " ").alias("phrase")
    )


def label_causes(
    notices: DataFrame, min_doc_freq: int = 2, longest_phrase: int = 3
) -> DataFrame:
    """Label each notice with a recurring cause (`topic`) and that topic's notice count (`topic_size`).

    Causes are inferred from the data: they are phrases of at most `longest_phrase` words that occur in the cause
    clauses ("owing to ...") of at least `min_doc_freq` distinct texts. Each text is assigned its top cause, scored
    by phrase length and document frequency. Matches in its own cause clauses take priority over matches elsewhere
    in the text. Texts with no match are labelled "unexplained".
    """
    notices = checkpoint(notices.withColumn("text_id", unhex(md5("reason"))))
    texts = notices.select("text_id", "reason").distinct()
    normalised_text = regexp_replace(lower("reason"), r"\s+", " ")
    clauses = texts.withColumn(
        "clause",
        explode(regexp_extract_all(normalised_text, lit(_CAUSE_CLAUSE_PATTERN))),
    )

    clause_ngrams = _explode_ngrams(clauses, col("clause"), longest_phrase).distinct()
    causes = (
        clause_ngrams.groupBy("phrase").count().filter(col("count") >= min_doc_freq)
    )
    all_ngrams = clause_ngrams.withColumn("is_stated", lit(True)).unionByName(
        _explode_ngrams(texts, col("reason"), longest_phrase).withColumn(
            "is_stated", lit(False)
        )
    )
    rank_order = [
        desc("is_stated"),
        (col("count") * F.pow("n_words", 2)).desc(),
        "phrase",
    ]
    candidates = join_dimension(all_ngrams, causes, "phrase", hot=True)
    topics = keep_first(candidates, ["text_id"], rank_order).selectExpr(
        "text_id", "phrase as topic"
    )

    labelled = checkpoint(
        join_dimension(notices, topics, "text_id", "left")
        .fillna(UNEXPLAINED, ["topic"])
        .drop("text_id")
    )
    topic_sizes = labelled.groupBy("topic").agg(count("*").alias("topic_size"))
    return join_dimension(labelled, topic_sizes, "topic", hot=True).select(
        *labelled.columns, "topic_size"
    )


def learn_severity_from_reason(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict severity from the text of notices created at or after the cutoff, to help flag miscoded ones."""
    notices = checkpoint(find_notices(read_table(spark, data_dir, STATUSES)))
    is_before_cutoff = col("created_at") < cut
    return predict_severities(
        notices.filter(is_before_cutoff), notices.filter(~is_before_cutoff)
    )


def disruption_topics(
    spark: SparkSession, data_dir: str, longest_phrase: int = 3
) -> DataFrame:
    """Label every disruption notice with a recurring cause, such as "resurfacing" or "burst pipe"."""
    return label_causes(
        find_notices(read_table(spark, data_dir, STATUSES)),
        longest_phrase=longest_phrase,
    )
