"""Cross-document passage deduplication using super-k-mer partitioning.

A window's *minimiser* is the smallest hash among its short shingles. Identical windows share a minimiser, and
adjacent windows usually do too. Each run of windows with the same minimiser, a *super-k-mer*, is shuffled to that
minimiser's bucket as one packed string. This shuffles three times the text size, compared with fifty times for
individual fifty-word windows. Duplicates are then found by sorting each bucket's windows by their words. Hashes only
select the bucket, so collisions cannot cause false positives (Deorowicz et al., "KMC 2: fast and resource-frugal
k-mer counting", 2015).

Hot minimisers are salted across several buckets. Duplicates within a bucket are resolved locally, and only each
bucket's first occurrences go on to a second pass that groups them by their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    decode,
    explode,
    lit,
    pmod,
    sequence,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from kerbside.llm.batches import (
    Batches,
    apply_batch_udf,
    map_batches,
    concat_ranges,
    run_bounds,
    slice_batches,
    text_key,
    unique_column_name,
    encode_utf8,
    rebatch_by_keys,
)
from kerbside.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts, window_ranks
from kerbside.sources.scratch import Materializer, write_scratch_table, workspace

MINIMISER_WORDS = 5

_POSITION_SCHEMA = "doc_id long, text_key int, start int"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    bucket_size: int = 2000,
    counts: tuple[str, str] = ("n_words", "n_removed"),
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each `text`, and add total and removed word counts.

    `counts` names the two added columns, which replace any existing columns with those names. All rows and other
    columns are preserved. Texts without repeated spans are unchanged, including empty and NULL texts, which have zero
    words. Each passage is removed along with its trailing whitespace; the remaining text keeps its formatting.
    """
    temp_col = unique_column_name(docs, "found")
    spans = (
        find_repeated_spans(docs, window, bucket_size)
        .groupBy("doc_id", "text_key")
        .agg(collect_set(array("start", "end")).alias("spans"))
        .select(struct("*").alias(temp_col))
    )
    join_condition = (col("doc_id") == col(temp_col).doc_id) & (
        text_key() == col(temp_col).text_key
    )
    schema = "text binary, n_words long, n_removed long"
    removal_result = apply_batch_udf(
        docs.sparkSession,
        _remove_spans,
        schema,
        text=encode_utf8("text"),
        spans=col(temp_col).spans,
    )
    output_columns = {
        "text": coalesce(col(temp_col).text.cast("string"), "text"),
        counts[0]: col(temp_col).n_words,
        counts[1]: col(temp_col).n_removed,
    }
    return (
        docs.join(spans, join_condition, "left")
        .withColumn(temp_col, removal_result)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 50, bucket_size: int = 2000
) -> DataFrame:
    """Find the word spans covered by windows that also occur in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. A window is `window` consecutive words, anywhere in a
    text of any length. The result has `doc_id`, `text_key` and the word range [`start`, `end`); spans may overlap.
    Repeats within a document, or between rows with the same `doc_id`, are not reported. Rows with a NULL `doc_id`
    are ignored. Each task compares about `bucket_size` packed strings at a time.
    """
    texts = docs.filter("doc_id is not null").select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        encode_utf8("text").alias("text"),
    )
    with workspace(docs.sparkSession) as materialize:
        counts = (
            map_batches(texts, _extract_minimisers, "minimiser long", window=window)
            .groupBy("minimiser")
            .count()
        )
        hot_minimisers = materialize(counts.filter(col("count") > bucket_size))

        salt = pmod(xxhash64("doc_id", "start"), ceil(col("count") / bucket_size))
        bucketed_kmers = (
            map_batches(
                texts,
                _extract_super_kmers,
                f"{_POSITION_SCHEMA}, minimiser long, packed binary",
                window=window,
            )
            .join(hot_minimisers, "minimiser", "left")
            .withColumn("bucket", col("minimiser").bitwiseXOR(zeroifnull(salt)))
            .selectExpr(
                "bucket",
                "count is not null as crowded",
                "doc_id",
                "text_key",
                "start",
                "packed",
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        runs = materialize(
            map_batches(
                bucketed_kmers,
                _find_duplicate_windows,
                f"{_POSITION_SCHEMA}, end int, undecided binary",
                window=window,
            )
        )
        resolved_spans = runs.filter("undecided is null").drop("undecided")
        return write_scratch_table(
            resolved_spans.unionByName(
                _find_cross_bucket_repeats(
                    runs.filter("undecided is not null"), window, materialize
                )
            )
        )


def _find_cross_bucket_repeats(
    runs: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Find duplicate windows among the first occurrences from each of a hot minimiser's salted buckets."""
    windows = (
        runs.withColumn("words", split(decode("undecided", "ISO-8859-1"), " "))
        .withColumn(
            "skip", explode(sequence(lit(0), col("end") - col("start") - window))
        )
        .withColumn("words", array_join(F.slice("words", col("skip") + 1, window), " "))
        .selectExpr("doc_id", "text_key", "start + skip as start", "words")
        .withColumn("hash", xxhash64("words"))
    )
    # Prefilter by hash: most of these windows are unique, as they extend past a common passage into unshared text.
    hash_stats = windows.groupBy("hash").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    candidates = materialize(
        windows.join(materialize(hash_stats.filter("shared")), "hash", "left_semi")
    )
    return (
        candidates.join(
            materialize(
                candidates.groupBy("words").agg(F.min("doc_id").alias("first_doc"))
            ),
            "words",
        )
        .filter("doc_id > first_doc")
        .select("doc_id", "text_key", "start", (col("start") + window).alias("end"))
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _minimiser_runs(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end word offsets, and minimiser of each super-k-mer."""
    width = min(MINIMISER_WORDS, window)
    text_indices, window_starts = words.windows(window)
    minimisers = _sliding_minimum(
        words.shingle_hashes(width).view(np.int64), window - width + 1
    )[window_starts]
    bounds = run_bounds(text_indices, minimisers)
    # Split long runs, since repetitive text can keep the same minimiser indefinitely.
    n_parts = -(-np.diff(bounds) // window)
    run_starts = np.repeat(bounds[:-1], n_parts) + window * concat_ranges(0, n_parts)
    n_windows = np.diff(run_starts, append=len(window_starts))
    return (
        text_indices[run_starts],
        window_starts[run_starts],
        window_starts[run_starts] + n_windows + window - 1,
        minimisers[run_starts],
    )


def _extract_minimisers(batches: Batches, window: int) -> Batches:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "minimiser": _minimiser_runs(
                    TokenizedTexts(batch["text"], CASE_SENSITIVE_TABLE), window
                )[-1]
            }
        )


def _extract_super_kmers(batches: Batches, window: int) -> Batches:
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], CASE_SENSITIVE_TABLE)
        text_indices, starts, ends, minimisers = _minimiser_runs(words, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_indices),
                "text_key": batch["text_key"].take(text_indices),
                "start": (starts - words.bounds[text_indices]).astype(np.int32),
                "minimiser": minimisers,
                "packed": pa.array(words.phrases(starts, ends), pa.binary()),
            }
        )


def _filter_shared_minimisers(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop minimisers that occur in only one document. Hot minimisers are always retained."""
    bounds = run_bounds(batch["bucket"].to_numpy())
    doc_ids = batch["doc_id"].to_numpy()
    is_shared = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    return batch.filter(
        pc.or_(pa.array(np.repeat(is_shared, np.diff(bounds))), batch["crowded"])
    )


def _find_duplicate_windows(batches: Batches, window: int) -> Batches:
    """Yield runs of windows that occur in an earlier document, plus hot minimisers' unresolved runs and their words."""
    for batch in filter(
        len,
        map(
            _filter_shared_minimisers,
            rebatch_by_keys(slice_batches(batches, "packed"), "bucket"),
        ),
    ):
        encoded_strings = batch["packed"].dictionary_encode()
        words = pc.split_pattern(encoded_strings.dictionary, " ")
        offsets = words.offsets.to_numpy()
        string_indices = encoded_strings.indices.to_numpy()
        n_windows = np.diff(offsets)[string_indices] - window + 1
        rows = np.repeat(np.arange(len(batch)), n_windows)
        window_offsets = concat_ranges(0, n_windows)
        ranks = window_ranks(
            words.values.dictionary_encode().indices.to_numpy(), window
        )
        ranks = ranks[offsets[string_indices][rows] + window_offsets]

        doc_ids = batch["doc_id"].to_numpy()[rows]
        min_doc_ids = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, ranks, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[ranks]

        bounds = run_bounds(rows, is_duplicate)
        run_starts = bounds[:-1]
        n_words = np.diff(bounds) + window - 1
        should_emit = (
            is_duplicate[run_starts]
            | batch["crowded"].to_numpy(zero_copy_only=False)[rows[run_starts]]
        )
        run_starts = run_starts[should_emit]
        n_words = n_words[should_emit]
        runs = batch.take(rows[run_starts])
        unresolved_texts = [None] * len(runs)
        for run in np.flatnonzero(~is_duplicate[run_starts]):
            unresolved_texts[run] = b" ".join(
                runs["packed"][run]
                .as_py()
                .split(b" ")[window_offsets[run_starts[run]] :][: n_words[run]]
            )
        span_starts = runs["start"].to_numpy() + window_offsets[run_starts]
        yield pa.record_batch(
            {
                "doc_id": runs["doc_id"],
                "text_key": runs["text_key"],
                "start": span_starts.astype(np.int32),
                "end": (span_starts + n_words).astype(np.int32),
                "undecided": pa.array(unresolved_texts, pa.binary()),
            }
        )


def _remove_spans(batch: pa.RecordBatch) -> pa.Array:
    """Return each text with its spans removed (NULL if it has none), and its total and removed word counts."""
    words = TokenizedTexts(batch["text"], CASE_SENSITIVE_TABLE)
    texts = [None] * len(batch)
    n_removed = np.zeros(len(batch), np.int64)
    for row in np.flatnonzero(batch["spans"].is_valid()):
        n_words = words.counts[row]
        starts, ends = batch["spans"][row].values.flatten().to_numpy().reshape(-1, 2).T
        coverage = np.cumsum(
            np.bincount(starts, minlength=n_words + 1)
            - np.bincount(ends, minlength=n_words + 1)
        )
        n_removed[row] = np.count_nonzero(coverage)

        text_start = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        word_starts = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
        )
        segment_bounds = [
            text_start,
            *word_starts[np.diff(coverage > 0, prepend=False)],
            text_end,
        ]
        texts[row] = b"".join(
            words.written[start:end]
            for start, end in zip(segment_bounds[0::2], segment_bounds[1::2])
        )
    columns = {
        "text": pa.array(texts, pa.binary()),
        "n_words": words.counts,
        "n_removed": n_removed,
    }
    return pa.record_batch(columns).to_struct_array()
