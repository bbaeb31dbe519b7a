"""Encode texts as token ids using a `tokenizers` vocabulary."""

from __future__ import annotations

import json
import os
import string
import uuid
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbside.llm.batches import get_or_create_cached, sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each lookup scans the whole fragment cache, so batches up to this size are encoded in one call.
ENCODING_BYTES = 6 << 20

_REMEMBERED_BYTES = 24 << 20
_FRAGMENTS_PER_CALL = 4096

_WHITE = 1
_VISIBLE = 2
_ALPHANUMERIC = 4
_STOP = 8
_LINE_FEED = 16

# Matches fragments that the byte-level pre-tokenizer never splits: Latin letters with an optional leading space.
_SINGLE_WORD_PATTERN = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+$"

# Byte-level models map printable bytes to the same code point, and non-printable bytes to code points from 256 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[_NON_PRINTABLE_BYTES] = range(256, 256 + len(_NON_PRINTABLE_BYTES))


def _byte_kinds(added_tokens: list[bytes]) -> bytes:
    classes = np.zeros(256, np.uint8)
    classes[0x21:0x7F] = classes[0xC3:] = _VISIBLE
    # Like 0xC2, these are UTF-8 lead bytes of some Unicode whitespace characters.
    classes[[0xE1, 0xE2, 0xE3]] = 0
    classes[list((string.ascii_letters + string.digits).encode())] |= _ALPHANUMERIC
    classes[list(b".,;:!?#$%&*")] |= _STOP
    # Whitespace before an added token is tokenized as if it were at the end of the text.
    classes[[token[0] for token in added_tokens]] = 0
    classes[list(b" \n")] |= _WHITE
    classes[list(b"\n")] |= _LINE_FEED
    return classes.tobytes()


def _find_safe_splits(data: bytes, class_table: bytes) -> np.ndarray:
    """Return a mask of byte offsets where the byte-level pre-tokenizer always splits, regardless of context."""
    classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_whitespace, is_visible, is_alphanumeric, is_punctuation, is_line_feed = (
        (classes & flag) != 0
        for flag in (_WHITE, _VISIBLE, _ALPHANUMERIC, _STOP, _LINE_FEED)
    )
    splits = np.zeros(len(data) + 1, bool)
    splits[:-2] = is_whitespace[:-1] & is_visible[1:]
    splits[1:-1] |= is_alphanumeric[:-1] & is_punctuation[1:]
    splits[2:-1] |= is_line_feed[1:-1] & is_visible[2:]
    return splits


class Encoder:
    """A caching encoder whose output matches tokenizing whole texts without adding special tokens.

    A byte-level tokenizer encodes each word independently, and most words repeat. Texts are therefore split at
    pre-tokenizer boundaries, and only cache misses are tokenized. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._byte_kinds = _build_byte_class_table(self._tokenizer)
        self._fragments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts, appending `end_id` to each, and return the flat token ids and per-text offsets."""
        texts = texts.to_pylist()
        data = b"".join(texts)
        text_starts = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )
        splits = _find_safe_splits(data, self._byte_kinds)
        # Discard splits before a text's last byte, since their lookahead reads into the next text.
        splits[text_starts[1:] - 1] = False
        splits[text_starts] = True
        splits = np.flatnonzero(splits)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        encoded = self._look_up(
            pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        )
        offsets = encoded.offsets.to_numpy()[np.searchsorted(splits, text_starts)]
        return np.insert(
            encoded.values.to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _look_up(self, fragments: pa.Array) -> pa.LargeListArray:
        if self._fragments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half: the cache is in insertion order, so common fragments are in the first half.
            half = len(self._fragments) // 2
            self._fragments, self._ids = self._fragments[:half], self._ids[:half]
        n_cached = len(self._fragments)
        distinct = fragments.dictionary_encode()
        # Build the hash table from this batch's fragments; one built from the whole cache would be much larger.
        batch_indices = pc.index_in(self._fragments, distinct.dictionary)
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = n_cached + np.arange(len(misses))
        self._fragments = pa.concat_arrays(
            [self._fragments, distinct.dictionary.take(misses)]
        )
        chunk_starts = range(n_cached, len(self._fragments), _FRAGMENTS_PER_CALL)
        new_ids = [
            self._tokenize(self._fragments.slice(start, _FRAGMENTS_PER_CALL))
            for start in chunk_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices).take(distinct.indices)

    def _tokenize(self, fragments: pa.Array) -> pa.LargeListArray:
        """Tokenize fragments. Single words go directly to the model, which is 3x as fast as the full pipeline."""
        texts = fragments.to_numpy(zero_copy_only=False)
        word_mask = np.asarray(
            pc.match_substring_regex(
                fragments.view(pa.large_string()), _SINGLE_WORD_PATTERN
            )
        )
        word_mask = word_mask & any(self._byte_kinds)
        fallback_texts = [text.decode(errors="replace") for text in texts[~word_mask]]
        encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )

        byte_chars = (
            _BYTE_CHARACTERS[np.frombuffer(b"".join(texts), np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        spans = pairwise(sizes_to_offsets(pc.binary_length(fragments)).tolist())
        tokenize = self._tokenizer.model.tokenize
        ids = [
            (
                [token.id for token in tokenize(byte_chars[start:end])]
                if is_word
                else next(encodings).ids
            )
            for is_word, (start, end) in zip(word_mask.tolist(), spans)
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return pa.LargeListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1])
        )


def _build_byte_class_table(tokenizer: Tokenizer) -> bytes:
    """Build the byte class table for `_find_safe_splits`.

    Returns all zeros, which disables splitting, unless the tokenizer is known to be compatible.
    """
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    contents = [token.content.encode() for token in added_tokens]
    class_table = _byte_kinds(contents)
    is_compatible = (
        tokenizer.normalizer is None
        and {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= config.items()
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            content.split() != [content]
            or _find_safe_splits(content, class_table).any()
            for content in contents
        )
    )
    return class_table if is_compatible else bytes(256)


class Vocabulary:
    """A tokenizer file, read once and broadcast to the executors. Defaults to `DEFAULT_VOCABULARY` in TOKENIZER_DIR.

    A literal special token in a text is encoded as that token's id, as the tokenizer itself does. With
    `special_as_text` it is encoded as ordinary text, so a document cannot inject an end-of-document token.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        special_as_text: bool = False,
    ):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._name = uuid.uuid4().hex
        self._special_as_text = special_as_text

    def encoder(self) -> Encoder:
        """Return this process's cached encoder, shared by the tasks it runs for the same step."""
        return get_or_create_cached(self._name, self._new_encoder)

    def _new_encoder(self) -> Encoder:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self._definition.value, self._special_as_text)


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive offsets as binary values of packed little-endian uint32."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
