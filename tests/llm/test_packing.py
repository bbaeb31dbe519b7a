"""Tests for sequence packing, using a sequential reference implementation and round trips."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbside.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packing,
)
from tests.llm.corpora import make_documents_df, edge_case_docs, random_words
from tests.support import assert_rows, make_df


def expected_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if paired_length := max(
            (length for length in large_lengths if loads[-1] + length <= capacity),
            default=0,
        ):
            large_lengths.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def test_plan_from_length_counts_matches_sequential_pairing_and_best_fit():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 2, 9, 30, 64])
        lengths = [
            rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randrange(150))
        ]
        loads, n_placed = defaultdict(int), Counter()
        for (
            length,
            first_rank,
            first_sequence_id,
            n_sequences,
            per_sequence,
            offset,
        ) in plan_packing(Counter(lengths), capacity):
            assert first_rank == n_placed[length]
            n_placed[length] += n_sequences * per_sequence
            for sequence_id in range(
                first_sequence_id, first_sequence_id + n_sequences
            ):
                assert loads[sequence_id] == offset
                loads[sequence_id] += per_sequence * length
        assert n_placed == Counter(lengths) and sorted(loads) == list(range(len(loads)))
        assert sorted(loads.values()) == expected_bin_loads(lengths, capacity)


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rng, capacity = random.Random(2), 512
    docs = [
        *edge_case_docs(),
        *((n, " ".join(random_words(rng, rng.randrange(200)))) for n in range(200)),
        (200, " a" * 511),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, docs), capacity, end_id=2), capacity
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text in docs:
        ids = [*ids_of(text), 2]
        ends = sorted(range(len(ids), 0, -capacity))
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in packed_df.collect()
    ]
    assert_rows(actual, expected)
    assert sorted(map(len, sequences.values())) == expected_bin_loads(
        [len(row[3]) for row in expected], capacity
    )


def test_passes_through_extra_columns_with_conflicting_names(spark):
    schema = "length int, rank string, part string, offset string"
    pieces_df = make_df(spark, schema, [(6, "a", "b", "c"), (4, None, "", "")])
    assert_rows(pack_pieces(pieces_df, 10), [(6, "a", "b", 0, 0), (4, None, "", 0, 6)])


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_packing({length: 1}, 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), 8, end_id=2), 8
        ).collect()
        == []
    )
