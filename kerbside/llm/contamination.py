"""Detect benchmark contamination in a corpus using a prefix-filtered containment join.

Each window of a benchmark item is a set of shingles, and a document containing the window contains all of them. With
shingles ordered by ascending corpus frequency, a prefix of length one is therefore a sufficient join key (Chaudhuri
et al., "A primitive operator for similarity joins in data cleaning", 2006). Candidates must pass length and position
filters, and are then verified word for word.

The corpus is scanned but never shuffled. A size-bounded bitmap filter of benchmark shingles reduces each document to
the *candidate spans* that could contain a window. The filter allows false positives but no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from kerbside.llm.batches import (
    Batches,
    apply_batch_udf,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    slice_batches,
    text_key,
    unique_column_name,
    encode_utf8,
)
from kerbside.llm.words import NO_PUNCTUATION_TABLE, TokenizedTexts
from kerbside.sources.scratch import write_scratch_table, workspace

SHINGLE_WORDS = 5

# The bitmap uses about 1,000 bits per window, capped at 2 ** 28 bits (32 MB).
_MAX_ADDRESS_BITS = 28

_RUN_SCHEMA = "words array<binary>, shingles array<long>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return `doc_id`, `text_key`, `n_words`, matched positions (`hit_words`) and string `item_ids` for each row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is `window` consecutive
    words of an item's `text`, or the whole item if it is shorter. A word matches if it falls within an occurrence of
    any window, regardless of its position or the document's length.

    Empty and NULL texts in either table have no words. Items with a NULL `item_id` match but are not listed.
    Each row of `docs` is checked independently, including duplicates and NULL IDs. Other columns are ignored.
    """
    width = min(SHINGLE_WORDS, window)
    texts_df = docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        encode_utf8("text").alias("text"),
    )
    with workspace(docs.sparkSession) as materialize:
        windows_df = materialize(_build_benchmark_windows(benchmark, window, width))
        schema = f"row long, doc_id long, text_key int, n_words long, start int, {_RUN_SCHEMA}"
        scanned_df = materialize(
            map_batches(
                texts_df,
                _scan_documents,
                schema,
                **_build_bitmap_filter(windows_df, width),
            )
        )
        shingles_df = _explode_shingles(
            scanned_df.filter("start is not null"), window, width
        )
        hits_df = (
            _match_windows(
                shingles_df,
                materialize(_select_rarest_shingles(windows_df, shingles_df)),
            )
            .groupBy("row")
            .agg(
                array_distinct(flatten(collect_set("positions"))).alias("hit_words"),
                collect_set("item_id").alias("item_ids"),
            )
        )
        hit_columns = (
            sort_array(coalesce(name, array())).alias(name)
            for name in ("hit_words", "item_ids")
        )
        documents_df = scanned_df.filter("start is null")
        return write_scratch_table(
            documents_df.join(hits_df, "row", "left").select(
                "doc_id", "text_key", "n_words", *hit_columns
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, preserving all columns.

    Only rows with a candidate span are materialised and joined. All others go directly from the scan to the result.
    """
    key_column = unique_column_name(docs, "contaminated")
    width = min(SHINGLE_WORDS, window)
    prefilter = partial(
        _has_candidate_span,
        **_build_bitmap_filter(
            _build_benchmark_windows(benchmark, window, width), width
        ),
    )
    is_candidate = apply_batch_udf(
        docs.sparkSession, prefilter, "boolean", text=encode_utf8("text")
    )
    candidates_df = write_scratch_table(docs.filter(is_candidate))
    contaminated_df = find_contamination(candidates_df, benchmark, window).filter(
        size("hit_words") > 0
    )
    join_condition = col("doc_id").eqNullSafe(col(key_column).doc_id) & (
        text_key() == col(key_column).text_key
    )
    clean_df = candidates_df.join(
        contaminated_df.select(struct("doc_id", "text_key").alias(key_column)),
        join_condition,
        "left_anti",
    )
    return docs.filter(~is_candidate).union(clean_df)


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, width: int
) -> DataFrame:
    items_df = benchmark.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    )
    return map_batches(
        items_df,
        _generate_item_windows,
        f"item_id string, {_RUN_SCHEMA}",
        window=window,
        width=width,
    )


def _build_bitmap_filter(windows_df: DataFrame, width: int) -> dict:
    """Build a bitmap indexed by the top bits of shingle hashes, plus the minimum shingles per window for each width."""
    n_windows, lengths = windows_df.agg(count("*"), collect_set(size("words"))).first()
    min_shingles = {
        min(length, width): max(length - width, 0) + 1
        for length in sorted(lengths, reverse=True)
    }
    address_bits = min(n_windows.bit_length() + 10, _MAX_ADDRESS_BITS)
    bitmap_blocks = (
        windows_df.select(explode("shingles").alias("shingle"))
        .select(
            shiftrightunsigned("shingle", 64 - address_bits)
            .cast("int")
            .alias("address")
        )
        .groupBy(shiftright("address", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, address & 63)) as bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (address_bits - 6), "<i8")
    bitmap[bitmap_blocks["cell"].to_numpy()] = bitmap_blocks["bits"].to_numpy()
    broadcast_bitmap = windows_df.sparkSession.sparkContext.broadcast(
        bitmap.view(np.uint8)
    )
    return {
        "shortest": min_shingles,
        "bitmap": broadcast_bitmap,
        "address_bits": address_bits,
    }


def _explode_shingles(spans_df: DataFrame, window: int, width: int) -> DataFrame:
    """Explode candidate spans into one row per shingle, with enough context to verify any window containing it."""
    return (
        spans_df.select(
            "row", "start", "words", posexplode("shingles").alias("place", "shingle")
        )
        .withColumn("room_before", least("place", lit(window - width)))
        .select(
            "row",
            "shingle",
            "room_before",
            (col("start") + col("place")).alias("position"),
            F.slice(
                "words", expr("place - room_before + 1"), col("room_before") + window
            ).alias("context"),
        )
    )


def _select_rarest_shingles(windows_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Select each window's rarest `shingle` and its `offset`. Drop the window if that shingle is not in the corpus."""
    return (
        windows_df.select(
            "item_id", "words", posexplode("shingles").alias("offset", "shingle")
        )
        .join(shingles_df.groupBy("shingle").count(), "shingle", "left")
        .groupBy("item_id", "words")
        .agg(
            F.min(struct(zeroifnull("count").alias("n"), "offset", "shingle")).alias(
                "rarest"
            )
        )
        .filter("rarest.n > 0")
        .select("item_id", "words", "rarest.offset", "rarest.shingle")
    )


def _match_windows(shingles_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    length = size("words")
    context_offset = col("room_before") - col("offset")
    length_filter = length <= size("context")
    position_filter = context_offset.between(0, size("context") - length)
    is_match = when(
        length_filter & position_filter,
        F.slice("context", context_offset + 1, length) == col("words"),
    )
    match_start = col("position") - col("offset")
    matches_df = shingles_df.join(prefixes_df, "shingle").filter(is_match)
    return matches_df.select(
        "row",
        "item_id",
        sequence(match_start, match_start + length - 1).alias("positions"),
    )


def _build_run_columns(
    words: TokenizedTexts,
    shingles: np.ndarray,
    starts: np.ndarray,
    n_shingles: np.ndarray,
    width: int,
) -> dict:
    """Build the `words` and `shingles` Arrow columns for runs of consecutive shingles."""
    phrases = pa.array(
        words.phrases(starts, starts + n_shingles + width - 1), pa.binary()
    )
    hashes = shingles[concat_ranges(starts, n_shingles)].view(np.int64)
    return {
        "words": pc.split_pattern(phrases, " "),
        "shingles": pa.ListArray.from_arrays(
            sizes_to_offsets(n_shingles).astype(np.int32), hashes
        ),
    }


def _generate_item_windows(batches: Batches, window: int, width: int) -> Batches:
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], NO_PUNCTUATION_TABLE)
        lengths = np.minimum(words.counts, window)
        for length in set(lengths.tolist()) - {0}:
            item_indices, starts = words.windows(length)
            item_indices, starts = (
                item_indices[lengths[item_indices] == length],
                starts[lengths[item_indices] == length],
            )
            effective_width = min(width, length)
            n_shingles = np.full(len(starts), length - effective_width + 1)
            run_columns = _build_run_columns(
                words,
                words.shingle_hashes(effective_width),
                starts,
                n_shingles,
                effective_width,
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(item_indices), **run_columns}
            )


def _find_candidate_spans(
    words: TokenizedTexts,
    shingles: np.ndarray,
    width: int,
    shortest: dict[int, int],
    bitmap: Broadcast,
    address_bits: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start word and shingle count of each run of bitmap hits long enough for a window."""
    addresses = (shingles >> (64 - address_bits)).view(np.int64)
    starts = np.flatnonzero(
        (bitmap.value[addresses >> 3] >> (addresses & 7).astype(np.uint8)) & 1
    )
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    in_bounds = starts + width <= words.bounds[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]

    bounds = run_bounds(text_indices, starts - np.arange(len(starts)))
    runs = np.flatnonzero(np.diff(bounds) >= shortest[width])
    return text_indices[bounds[runs]], starts[bounds[runs]], np.diff(bounds)[runs]


def _has_candidate_span(batch: pa.RecordBatch, **bitmap_filter) -> pa.Array:
    words = TokenizedTexts(batch["text"], NO_PUNCTUATION_TABLE)
    has_span = np.zeros(len(batch), bool)
    for width in bitmap_filter["shortest"]:
        has_span[
            _find_candidate_spans(
                words, words.shingle_hashes(width), width, **bitmap_filter
            )[0]
        ] = True
    return pa.array(has_span)


def _scan_documents(batches: Batches, **bitmap_filter) -> Batches:
    """Emit one row per document, with a NULL `start`, plus one row per candidate span."""
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], NO_PUNCTUATION_TABLE)
        doc_columns = {name: batch[name] for name in ("row", "doc_id", "text_key")} | {
            "n_words": pa.array(words.counts)
        }
        span_types = {
            "start": pa.int32(),
            "words": pa.list_(pa.binary()),
            "shingles": pa.list_(pa.int64()),
        }
        yield pa.record_batch(
            doc_columns
            | {name: pa.nulls(len(batch), dtype) for name, dtype in span_types.items()}
        )

        for width in bitmap_filter["shortest"]:
            shingles = words.shingle_hashes(width)
            text_indices, starts, n_shingles = _find_candidate_spans(
                words, shingles, width, **bitmap_filter
            )
            yield pa.record_batch(
                {
                    name: column.take(text_indices)
                    for name, column in doc_columns.items()
                }
                | {"start": (starts - words.bounds[text_indices]).astype(np.int32)}
                | _build_run_columns(words, shingles, starts, n_shingles, width)
            )
