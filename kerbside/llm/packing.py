"""Bin packing of tokenised documents into training sequences: large pieces by matching, the rest by best fit.

Pieces of equal length are interchangeable, so packing is planned for the whole corpus from a length histogram with at
most `capacity` entries. Each piece is then placed according to its rank among pieces of the same length. No space is
wasted at partition boundaries, and the plan does not grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from kerbside.llm.batches import (
    Batches,
    map_batches,
    concat_ranges,
    slice_batches,
    encode_utf8,
)
from kerbside.llm.tokens import ENCODING_BYTES, Vocabulary, serialize_token_ids
from kerbside.sources.scratch import write_scratch_table


def tokenize_and_split(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and split into pieces of `capacity` tokens; only the first may be shorter.

    Each piece has `doc_id`, its index `piece`, its `start` offset in the document, its `length` and its token `ids` as
    little-endian unsigned 32-bit integers. An empty or NULL text yields only the end id. Duplicate rows and rows with
    a NULL id are processed too. Other columns are not read. See `Vocabulary` for the last two arguments.
    """
    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path, special_as_text)
    return map_batches(
        texts,
        _tokenize_and_split_batches,
        schema,
        vocabulary=vocabulary,
        capacity=capacity,
        end_id=end_id,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence using `plan_packing`.

    Both start at 0 and leave no gaps. Existing columns with these names are replaced; all others are preserved. Pieces
    of equal `length` are placed in input order. A length that is NULL, below 1 or above `capacity` raises ValueError.
    """
    spark = pieces.sparkSession
    staged_pieces = write_scratch_table(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            col("length").cast("long"),
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    counts = write_scratch_table(staged_pieces.groupBy("length", "part").count())
    histogram = dict(
        counts.groupBy("length").agg(F.sum("count")).limit(capacity + 1).collect()
    )
    plan = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = spark.createDataFrame(pa.table(list(plan.T), Placement._fields))

    # Rank pieces within their source partition to avoid skew on the most common length.
    preceding_partitions = (
        Window.partitionBy("length")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offsets = counts.select(
        "length",
        "part",
        zeroifnull(F.sum("count").over(preceding_partitions)).alias("base"),
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "part").orderBy("serial")
    )
    return (
        staged_pieces.join(rank_offsets, ["length", "part"])
        .withColumn("rank", col("base") + local_rank - 1)
        .join(broadcast(placements), "length")
        .filter("rank >= first_rank and rank < first_rank + n_sequences * per_sequence")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length as offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token `ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces).withColumn("ids", ids)
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id as doc_ids", "pieces.offset as offsets"
    )


class Placement(NamedTuple):
    """An assignment of equal-length pieces, starting at `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan a packing from a histogram of piece lengths, aiming to minimise the number of sequences.

    A sequence holds at most two pieces longer than a third of its capacity, so packing these is a matching problem.
    Pairing the largest piece with the largest one that fits solves it optimally. Smaller pieces are then placed by
    best-fit decreasing. Identical sequences are handled as one block. Each length adds only a few blocks and visits
    each block at most once, so there are O(capacity ** 2) placements in the worst case.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = _PackingPlan(histogram, capacity)
    lengths_desc = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths_desc if 3 * length > capacity]
    for index, length in enumerate(large_lengths):
        for other_length in large_lengths[index:]:
            if length + other_length <= capacity:
                n_pairs = (
                    plan.left(length) // 2
                    if other_length == length
                    else min(plan.left(length), plan.left(other_length))
                )
                plan.open_sequences(n_pairs, length, other_length)
        plan.open_sequences(plan.left(length), length)
    for length in lengths_desc[len(large_lengths) :]:
        plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._n_placed, self._n_sequences = Counter(), 0
        # Blocks of sequences as (first_sequence, n_sequences), indexed by free space.
        self._blocks: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def left(self, length: int) -> int:
        return self._histogram[length] - self._n_placed[length]

    def open_sequences(self, n_sequences: int, *lengths: int) -> None:
        """Open `n_sequences` new sequences, each containing one piece per entry in `lengths`."""
        if n_sequences:
            free_space = self._capacity
            for length in lengths:
                free_space = self._place(
                    length, self._n_sequences, n_sequences, 1, free_space
                )
            self._blocks[free_space].append((self._n_sequences, n_sequences))
            self._n_sequences += n_sequences

    def best_fit(self, length: int) -> None:
        """Place the remaining pieces of `length` in bulk, since a sequence stays the best fit until no more fit."""
        for free_space in range(length, self._capacity + 1):
            if free_space == self._capacity:
                self.open_sequences(-(-self.left(length) // (free_space // length)))
            while self._blocks[free_space] and self.left(length):
                first_sequence, n_sequences = self._blocks[free_space].pop()
                per_sequence = min(free_space // length, self.left(length))
                n_filled = min(n_sequences, self.left(length) // per_sequence)
                self._blocks[
                    self._place(
                        length, first_sequence, n_filled, per_sequence, free_space
                    )
                ].append((first_sequence, n_filled))
                if n_filled < n_sequences:
                    self._blocks[free_space].append(
                        (first_sequence + n_filled, n_sequences - n_filled)
                    )

    def _place(
        self,
        length: int,
        first_sequence: int,
        n_sequences: int,
        per_sequence: int,
        free_space: int,
    ) -> int:
        self.placements.append(
            Placement(
                length,
                self._n_placed[length],
                first_sequence,
                n_sequences,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self._n_placed[length] += n_sequences * per_sequence
        return free_space - per_sequence * length


def _tokenize_and_split_batches(
    batches: Batches, vocabulary: Vocabulary, capacity: int, end_id: int
) -> Batches:
    for batch in slice_batches(batches, n_bytes=ENCODING_BYTES):
        ids, offsets = vocabulary.encoder().encode(batch["text"], end_id)
        n_pieces = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        bounds = np.append(
            0,
            offsets[doc_indices + 1]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": bounds[:-1] - offsets[doc_indices],
                "length": np.diff(bounds),
                "ids": serialize_token_ids(ids, bounds),
            }
        )
