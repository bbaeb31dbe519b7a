"""Tokenize a batch of texts into word offsets in a shared buffer, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from kerbside.llm.batches import sizes_to_offsets, concat_ranges

SPACE = 0x20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN = 32


def make_translation_table(separators: Iterable[int], lower_case: bool) -> bytes:
    """Build a `bytes.translate` table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = SPACE
    return bytes(table.lower() if lower_case else table)


WHITE_SPACE = b" \t\n\v\f\r"
CASE_SENSITIVE_TABLE = make_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASE_TABLE = make_translation_table(WHITE_SPACE, lower_case=True)
NO_PUNCTUATION_TABLE = make_translation_table(
    (code for code in range(128) if not chr(code).isalnum()), lower_case=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span. `data` must have at least eight bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def window_ranks(word_ids: np.ndarray, width: int) -> np.ndarray:
    """Rank windows of `width` words by prefix doubling. Two windows share a rank if and only if they are equal."""
    ranks = word_ids.astype(np.int64)
    prefix_length = 1
    while prefix_length < width:
        step = min(prefix_length, width - prefix_length)
        ranks = np.unique((ranks[:-step] << 32) | ranks[step:], return_inverse=True)[1]
        prefix_length += step
    return ranks


class TokenizedTexts:
    """A tokenized batch of texts. Word indices are batch-wide: text `i` covers `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        """Tokenize `texts`, a binary array without NULLs, using a table from `make_translation_table`."""
        texts = texts.to_pylist()
        self.written = b" ".join([b"", *texts, b" " * 8])
        self.data = self.written.translate(translation_table)
        self._in_word = np.frombuffer(self.data, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self.starts = word_boundaries[0::2] + 1
        self.ends = word_boundaries[1::2] + 1
        self.text_starts = (
            sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends - self.starts)

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning each word's ID and the index of one occurrence of each ID."""
        normalized, offsets = self._single_spaced
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(normalized)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        example_indices = np.zeros(len(encoded.dictionary), np.int64)
        example_indices[word_ids] = np.arange(len(word_ids))
        return word_ids, example_indices

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Hash the `width`-word shingle starting at each word. Shingles that overrun their text are not valid."""
        shingles = self.hashes.copy()
        for offset in range(1, width):
            shingles *= _HASH_MULTIPLIER
            shingles[:-offset] += self.hashes[offset:]
        return shingles

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `width`-word window contained in a single text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.bounds[:-1], n_windows
        )

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the words in each [start, end) index range, joined by single spaces."""
        normalized, offsets = self._single_spaced
        end_offsets = np.maximum(offsets[end_indices] - 1, 0)
        return [
            normalized[start:end]
            for start, end in zip(offsets[start_indices].tolist(), end_offsets.tolist())
        ]

    @cached_property
    def _single_spaced(self) -> tuple[bytes, np.ndarray]:
        mask = self._in_word[1:] | self._in_word[:-1]
        return np.frombuffer(self.data, np.uint8)[1:][mask].tobytes(), sizes_to_offsets(
            self.ends - self.starts + 1
        )
