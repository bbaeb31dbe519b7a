"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy-channel model.

Each suspicious span becomes a lattice in which every run of one character has several candidate decodings, each with
a channel cost. The Viterbi algorithm minimises the sum of the channel cost and the cost under a character language
model trained on the whole corpus. The unchanged span is always a candidate path.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.batches import (
    Batches,
    apply_batch_udf,
    map_batches,
    concat_ranges,
    slice_batches,
    encode_utf8,
)
from kerbside.llm.words import (
    SPACE,
    WHITE_SPACE,
    TokenizedTexts,
    make_translation_table,
)

# Maps digits and symbols to the letters they commonly replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Characters inserted between letters to break up a word.
SEPARATOR_CHARS = b".-_*+|"

# Channel costs, in nats, for each way of decoding a character.
SUBSTITUTED = 1.0
STRETCHED = 2.0
DOUBLED = 5.0
GAP_CLOSED = 0.2
GAP_KEPT = 2.0
SYMBOL_KEPT = 4.0

# Channel cost of merging two fragments that could also be separate words.
WORD_SPLIT_COST = 5.0

NGRAM_ORDER = 5

_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_SYMBOLS = "".join(LEET_SUBSTITUTIONS).encode()
_PLAIN_WORD_TABLE = make_translation_table(
    set(range(128)) - set(_LETTERS), lower_case=True
)
_OBFUSCATED_WORD_TABLE = make_translation_table(
    set(range(128)) - set(_LETTERS + _SYMBOLS), lower_case=True
)
_IS_LETTER, _IS_SYMBOL = (
    bytes(byte in charset for byte in range(256)) for charset in (_LETTERS, _SYMBOLS)
)
_IS_BLANK, _IS_SPACER = (
    bytes(byte in charset for byte in range(256))
    for charset in (WHITE_SPACE, SEPARATOR_CHARS)
)
_DEFAULT_SUBSTITUTION_TABLE = bytes.maketrans(
    _SYMBOLS, "".join(letters[0] for letters in LEET_SUBSTITUTIONS.values()).encode()
)

_CONTEXT_MASK = (1 << 8 * (NGRAM_ORDER - 1)) - 1
_CELL_BITS = 22
_ODD = 0x9E3779B97F4A7C15
_SMOOTHING = 5.0


def _ngram_bucket(ngram: int | np.ndarray) -> int | np.ndarray:
    """Hash an n-gram, packed into an integer, to its bucket in the count table."""
    return ((ngram * _ODD) & 0xFFFFFFFFFFFFFFFF) >> (64 - _CELL_BITS)


class CharacterModel:
    """Counts of byte n-grams up to `NGRAM_ORDER` over all words in the corpus, stored in a 16 MB hash table."""

    def __init__(self, docs: DataFrame):
        ngrams_df = map_batches(
            docs.select(encode_utf8("text").alias("text")),
            _count_ngrams,
            "cell int, n double",
        )
        bucket_counts = (
            ngrams_df.groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
        )
        counts = np.zeros(1 << _CELL_BITS, np.float32)
        counts[bucket_counts["cell"].to_numpy()] = bucket_counts["n"].to_numpy()
        self._counts = docs.sparkSession.sparkContext.broadcast(counts)
        self._decoder: ViterbiDecoder | None = None

    def restore(self, texts: pa.Array) -> list[bytes]:
        """Replace obfuscated words in binary texts with their lower-case decodings, leaving the rest unchanged."""
        self._decoder = self._decoder or ViterbiDecoder(self._counts.value)
        words = TokenizedTexts(texts, _OBFUSCATED_WORD_TABLE)
        chunks: list[list[bytes]] = [[] for _ in range(len(texts))]
        cursors = words.text_starts[:-1].tolist()
        for row, start, end in _find_suspicious_spans(
            words, self._counts.value
        ).tolist():
            span = words.data[start:end]
            if (decoded := self._decoder.decode(span)) != span:
                chunks[row] += words.written[cursors[row] : start], decoded
                cursors[row] = end
        ends = (words.text_starts[1:] - 1).tolist()
        return [
            b"".join([*row_chunks, words.written[start:end]])
            for row_chunks, start, end in zip(chunks, cursors, ends)
        ]


def deobfuscate_text(docs: DataFrame, model: CharacterModel) -> Column:
    """Return the `text` column with obfuscated words restored. NULL becomes an empty string."""

    def restore_batch(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(model.restore(batch["text"]), pa.binary())

    return apply_batch_udf(
        docs.sparkSession, restore_batch, "binary", text=encode_utf8("text")
    ).cast("string")


class ViterbiDecoder:
    """Viterbi decoder whose state is the trailing bytes of the current word. A leading space marks the word's start."""

    def __init__(self, counts: np.ndarray):
        self._counts = memoryview(counts)
        self._remembered = lru_cache(1 << 16)(self._decode)
        self._advance = lru_cache(1 << 17)(self._advanced)

    def decode(self, span: bytes) -> bytes:
        """Return the most likely original text of a span. Short spans recur, so their results are cached."""
        return self._remembered(span) if len(span) <= 64 else self._decode(span)

    def _decode(self, span: bytes) -> bytes:
        # Track the minimum-cost path to each state as a cost and a linked list of decodings.
        paths: dict[bytes, tuple[float, tuple]] = {b" ": (0.0, ())}
        for byte, run in groupby(span):
            candidates = _candidate_decodings(byte, len(list(run)))
            next_paths = {}
            for state, (cost, backpointer) in paths.items():
                for decoding, channel_cost in candidates:
                    next_state, lm_cost = self._advance(state, decoding)
                    total_cost = cost + channel_cost + lm_cost
                    if (
                        next_state not in next_paths
                        or total_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = total_cost, (decoding, backpointer)
            paths = next_paths

        best_state = min(
            paths, key=lambda state: paths[state][0] + self._advance(state, b" ")[1]
        )
        backpointer = paths[best_state][1]
        reversed_path = []
        while backpointer:
            decoding, backpointer = backpointer
            reversed_path.append(decoding)
        return b"".join(reversed(reversed_path))

    def _advanced(self, state: bytes, decoding: bytes) -> tuple[bytes, float]:
        """Return the next state and the language model cost of a decoding. Any non-letter ends a word."""
        cost = 0.0
        for byte in decoding.translate(_PLAIN_WORD_TABLE):
            ngram = state + bytes([byte])
            if ngram != b"  ":
                cost -= math.log(self._probability(ngram))
                state = b" " if ngram.endswith(b" ") else ngram[1 - NGRAM_ORDER :]
        return state, cost

    def _probability(self, ngram: bytes) -> float:
        """Return the probability of the last byte given its context, interpolating each order with the one below."""
        probability = 1 / 256
        for order in range(1, len(ngram) + 1):
            suffix = int.from_bytes(ngram[-order:])
            context_count = self._counts[_ngram_bucket(suffix >> 8)]
            ngram_count = min(self._counts[_ngram_bucket(suffix)], context_count)
            probability = (ngram_count + _SMOOTHING * probability) / (
                context_count + _SMOOTHING
            )
        return probability


@lru_cache(1024)
def _candidate_decodings(byte: int, run_length: int) -> list[tuple[bytes, float]]:
    """Return the candidate decodings for a run of one character, each with its channel cost."""
    char = bytes([byte])
    if byte in _LETTERS:
        letters, cost, candidates = [char], 0.0, []
    elif byte in _SYMBOLS:
        letters = [letter.encode() for letter in LEET_SUBSTITUTIONS[chr(byte)]]
        cost, candidates = SUBSTITUTED + math.log(len(letters)), [
            (char * run_length, SYMBOL_KEPT)
        ]
        if byte in SEPARATOR_CHARS:
            candidates.append((b"", SUBSTITUTED + GAP_CLOSED))
        if run_length == 2:
            candidates += [
                (first + second, 2 * cost) for first, second in permutations(letters, 2)
            ]
    else:
        return [(char * run_length, GAP_KEPT), (b"", GAP_CLOSED)]
    length_penalties = {
        1: DOUBLED if run_length == 2 else STRETCHED,
        min(2, run_length): STRETCHED,
        run_length: 0.0,
    }
    return candidates + [
        (letter * length, cost + penalty)
        for letter in letters
        for length, penalty in length_penalties.items()
    ]


def _find_suspicious_spans(words: TokenizedTexts, counts: np.ndarray) -> np.ndarray:
    """Return (text index, start, end) for each possibly obfuscated word or run of fragments that may form one word."""
    data = np.frombuffer(words.data, np.uint8)
    is_letter, is_symbol = (
        np.frombuffer(words.data.translate(table), bool)
        for table in (_IS_LETTER, _IS_SYMBOL)
    )
    # Treat a trailing exclamation mark as punctuation, not leetspeak.
    mixed_offsets = np.flatnonzero(
        (is_symbol[:-1] & is_letter[1:])
        | (is_letter[:-1] & is_symbol[1:] & (data[1:] != ord("!")))
    )
    suspicious_offsets = np.append(
        mixed_offsets, _unlikely_repeats(data, is_letter, counts)
    )

    sizes = words.ends - words.starts
    is_single_char = (sizes == 1) | ((sizes == 2) & (data[words.starts] >= 0xC0))
    triple_starts = np.flatnonzero(
        is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:]
    )
    split_indices = np.flatnonzero(
        np.isin(
            np.frombuffer(words.written, np.uint8)[words.ends], list(SEPARATOR_CHARS)
        )
    )
    split_indices = split_indices[is_letter[words.ends[split_indices] + 1]]
    # Indices of words that continue the previous word within the same text.
    continuations = np.setdiff1d(
        np.concatenate([triple_starts + 1, triple_starts + 2, split_indices + 1]),
        words.bounds,
    )
    continuations = np.union1d(
        continuations,
        _likely_continuations(
            words, _word_merge_costs(words, is_letter, continuations), counts
        ),
    )

    span_words = np.concatenate(
        [
            continuations - 1,
            continuations,
            np.searchsorted(words.starts, suspicious_offsets, side="right") - 1,
        ]
    )
    first_words = np.setdiff1d(span_words, continuations)
    last_words = np.setdiff1d(span_words, continuations - 1)
    text_indices = np.searchsorted(words.bounds, first_words, side="right") - 1
    return np.column_stack(
        [text_indices, words.starts[first_words], words.ends[last_words]]
    )


def _word_merge_costs(
    words: TokenizedTexts, is_letter: np.ndarray, continuations: np.ndarray
) -> np.ndarray:
    """Return the channel cost of merging each word with the previous one, across whitespace and separators only."""
    costs = np.full(len(words.starts) + 1, np.inf)
    if len(words.starts):
        is_space, is_separator = (
            np.frombuffer(words.written.translate(table), bool)
            for table in (_IS_BLANK, _IS_SPACER)
        )
        boundaries = np.column_stack([words.starts, words.ends]).ravel()
        flags = np.bitwise_or.reduceat(
            is_letter
            | is_space * np.uint8(2)
            | ~(is_space | is_separator) * np.uint8(4),
            boundaries,
        )
        has_letter = (flags[::2] & 1) > 0
        gap_flags = flags[1:-1:2]
        # Standalone numbers are not word fragments, and an exclamation mark ends a word.
        are_fragments = np.where(
            gap_flags & 2,
            has_letter[:-1] & has_letter[1:],
            has_letter[:-1] | has_letter[1:],
        )
        ends_with_exclamation = np.frombuffer(words.data, np.uint8)[
            words.ends[:-1] - 1
        ] == ord("!")
        costs[1:-1][
            are_fragments & ~ends_with_exclamation & ((gap_flags & 4) == 0)
        ] = WORD_SPLIT_COST
    costs[continuations], costs[words.bounds] = GAP_CLOSED - GAP_KEPT, np.inf
    return costs[:-1]


def _likely_continuations(
    words: TokenizedTexts, merge_costs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the indices of words merged with the previous word in the minimum-cost segmentation.

    Runs a Viterbi search over word gaps only, mapping each leetspeak symbol to its default letter. A word's state is
    the number of consecutive merges before it, capped at the model's context length.
    """
    data = np.frombuffer(words.data.translate(_DEFAULT_SUBSTITUTION_TABLE), np.uint8)
    sizes = words.ends - words.starts
    # For each state, the cost of a word's leading bytes and the cost of a word boundary after it.
    prefix_costs, end_costs = np.full((2, NGRAM_ORDER, len(sizes)), np.inf)
    can_merge = np.append(np.isfinite(merge_costs), False)
    indices = np.arange(len(sizes))
    contexts = np.full(len(sizes), SPACE, np.uint64)
    for state in range(NGRAM_ORDER):
        ngrams = [(contexts << 8) | data[words.starts[indices]]]
        for offset in range(1, NGRAM_ORDER - 1):
            ngrams.append(
                ((ngrams[-1] & _CONTEXT_MASK) << 8)
                | data[words.starts[indices] + offset]
            )
        ngrams = np.array(ngrams)
        in_word = np.arange(NGRAM_ORDER - 1)[:, None] < sizes[indices]
        if state:
            # Skip unseen n-grams: smoothing alone would decide between two unseen spellings and merge noise into words.
            is_seen = ((counts[_ngram_bucket(ngrams)] > 0) | ~in_word).all(axis=0)
            indices = indices[is_seen]
            ngrams = ngrams[:, is_seen]
            in_word = in_word[:, is_seen]
        contexts = (
            ngrams[in_word.sum(axis=0) - 1, np.arange(len(indices))] & _CONTEXT_MASK
        )
        is_long = sizes[indices] >= NGRAM_ORDER
        last_bytes = words.ends[indices[is_long]] - 1
        contexts[is_long] = sum(
            data[last_bytes - lag].astype(np.uint64) << (8 * lag)
            for lag in range(NGRAM_ORDER - 1)
        )
        costs = np.zeros(ngrams.shape)
        costs[in_word] = _ngram_costs(ngrams[in_word], counts)
        prefix_costs[state, indices] = costs.sum(axis=0) + (
            merge_costs[indices] if state else 0
        )
        end_costs[state, indices] = _ngram_costs((contexts << 8) | SPACE, counts)
        indices, contexts = (
            indices[can_merge[indices + 1]] + 1,
            contexts[can_merge[indices + 1]],
        )

    # Prune segments in which no step of any path costs less than leaving all words unmerged.
    indices = np.flatnonzero(np.isfinite(prefix_costs[1:]).any(axis=0))
    min_merged_costs = (
        prefix_costs[1:, indices]
        + np.minimum(end_costs[1:, indices] - end_costs[0, indices], 0)
    ).min(axis=0)
    candidates = indices[
        min_merged_costs < end_costs[0, indices - 1] + prefix_costs[0, indices]
    ]
    bounds = np.delete(np.arange(len(sizes) + 1), indices)
    continuations = []
    for segment in np.unique(np.searchsorted(bounds, candidates)).tolist():
        start, end = bounds[segment - 1 : segment + 1].tolist()
        continuations += (
            start + index
            for index in _find_min_cost_merges(
                prefix_costs[:, start:end], end_costs[:, start:end]
            )
        )
    return np.array(continuations, np.int64)


def _find_min_cost_merges(
    prefix_costs: np.ndarray, end_costs: np.ndarray
) -> Iterator[int]:
    """Yield the indices of a segment's words that the minimum-cost path merges with the previous word."""
    # Track the minimum-cost path to each state as a cost and a linked list of merged word indices.
    paths, best_path, get_cost = (
        [(math.inf, ())] * NGRAM_ORDER,
        (0.0, ()),
        itemgetter(0),
    )
    for index, (word_prefix_costs, word_end_costs) in enumerate(
        zip(prefix_costs.T.tolist(), end_costs.T.tolist())
    ):
        prev_paths = [
            best_path,
            *(
                (cost, (index, backpointer))
                for cost, backpointer in [*paths[:-2], min(paths[-2:], key=get_cost)]
            ),
        ]
        paths = [
            (cost + prefix_cost, backpointer)
            for (cost, backpointer), prefix_cost in zip(prev_paths, word_prefix_costs)
        ]
        best_path = min(
            (
                (cost + end_cost, backpointer)
                for (cost, backpointer), end_cost in zip(paths, word_end_costs)
            ),
            key=get_cost,
        )
    backpointer = best_path[1]
    while backpointer:
        index, backpointer = backpointer
        yield index


def _ngram_costs(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the `ViterbiDecoder` language model cost for the last byte of each integer-packed n-gram."""
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    probability = np.full(len(unique_ngrams), 1 / 256)
    for order in range(1, NGRAM_ORDER + 1):
        suffixes = unique_ngrams & ((1 << 8 * order) - 1)
        context_counts = counts[_ngram_bucket(suffixes >> 8)]
        smoothed = (
            np.minimum(counts[_ngram_bucket(suffixes)], context_counts)
            + _SMOOTHING * probability
        ) / (context_counts + _SMOOTHING)
        probability = np.where(suffixes >> 8 * (order - 1), smoothed, probability)
    return -np.log(probability)[encoded.indices.to_numpy()]


def _unlikely_repeats(
    data: np.ndarray, is_letter: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return offsets of tripled letters, and of doubled letters whose single form is far more common in that context."""
    offsets = np.flatnonzero(is_letter[:-1] & (data[:-1] == data[1:]))
    plain_table = np.frombuffer(_PLAIN_WORD_TABLE, np.uint8).astype(np.uint64)
    prev_byte, byte, next_byte = (
        plain_table[data[offsets + delta]] for delta in (-1, 0, 2)
    )
    single_counts = counts[_ngram_bucket(prev_byte << 16 | byte << 8 | next_byte)]
    double_counts = counts[
        _ngram_bucket(prev_byte << 24 | byte << 16 | byte << 8 | next_byte)
    ]
    return offsets[
        (byte == next_byte) | (double_counts * math.exp(DOUBLED) < single_counts)
    ]


def _count_ngrams(batches: Batches) -> Batches:
    """Count the n-grams of each distinct word, including its surrounding spaces, weighted by word frequency."""
    counts = np.zeros(1 << _CELL_BITS)
    for batch in slice_batches(batches, n_bytes=2 << 20):
        words = TokenizedTexts(batch["text"], _PLAIN_WORD_TABLE)
        word_ids, unique_indices = words.numbered()
        sizes = words.ends[unique_indices] - words.starts[unique_indices] + 1
        last_bytes = concat_ranges(words.starts[unique_indices], sizes)
        offsets_in_word = concat_ranges(0, sizes)
        weights = np.repeat(np.bincount(word_ids), sizes).astype(np.float64)
        counts[_ngram_bucket(0)] += weights.sum()

        data = np.frombuffer(words.data, np.uint8)
        ngrams = np.zeros(len(last_bytes), np.uint64)
        for lag in range(NGRAM_ORDER):
            ngrams |= data[last_bytes - lag].astype(np.uint64) << (8 * lag)
            np.add.at(
                counts,
                _ngram_bucket(ngrams).view(np.int64),
                weights * (lag <= offsets_in_word + 1),
            )
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"cell": buckets.astype(np.int32), "n": counts[buckets]})
