"""Longest common subsequence (LCS) comparison for many pairs of sequences stored in chunks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.operators.joins import repartition_for_join
from kerbside.sources.scratch import ship_package

_PAIRS_PER_BATCH = 10_000


def compute_lcs(chunks: DataFrame) -> DataFrame:
    """For each `pair`, compute the LCS length (`n_matched`) and whether the shorter sequence is a contiguous
    subsequence of the longer one (`is_stretch`).

    Each input row is a chunk with columns `pair`, `is_shorter` (which sequence it is from), `chunk_no` and `items`.
    Only the shorter sequence is held in memory, as one bitmask per distinct item. The longer sequence is streamed,
    and each of its items updates a full row of the dynamic programming table in a few bitwise operations.
    """
    schema = (
        StructType([chunks.schema["pair"]])
        .add("n_matched", "long")
        .add("is_stretch", "boolean")
    )
    arrow_schema = to_arrow_schema(schema)

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        results = (
            {"pair": pair, **_bit_parallel_lcs(group)}
            for pair, group in groupby(rows, itemgetter("pair"))
        )
        while batch_rows := list(islice(results, _PAIRS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    ship_package(chunks.sparkSession)
    sorted_chunks = repartition_for_join(chunks, "pair").sortWithinPartitions(
        "pair", desc("is_shorter"), "chunk_no"
    )
    return sorted_chunks.select("pair", "is_shorter", "items").mapInArrow(
        compare_pairs, schema
    )


def _bit_parallel_lcs(chunks: Iterable[dict]) -> dict:
    """Run bit-parallel LCS and substring matching on one pair. The shorter sequence's chunks must come first."""
    position_masks, length = defaultdict(int), 0
    unmatched = 0
    prefix_matches = 0
    is_contiguous = False
    for chunk in chunks:
        if chunk["is_shorter"]:
            for position, item in enumerate(chunk["items"], length):
                position_masks[item] |= 1 << position
            length += len(chunk["items"])
            unmatched = (1 << length) - 1
            continue
        full_mask = (1 << length) - 1
        for item in chunk["items"]:
            mask = position_masks.get(item, 0)
            matches = unmatched & mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
            # Shift-And matching: bit n is set when the last n + 1 items match a prefix of the shorter sequence.
            prefix_matches = (prefix_matches << 1 | 1) & mask
            is_contiguous |= prefix_matches.bit_length() == length
    return {"n_matched": length - unmatched.bit_count(), "is_stretch": is_contiguous}
