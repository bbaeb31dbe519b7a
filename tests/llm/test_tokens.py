"""Tests that token ids match the reference tokenizer and that token files round-trip."""

from __future__ import annotations

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kerbside.llm import tokens
from kerbside.llm.packing import tokenize_and_split
from kerbside.llm.token_files import read_token_files, write_token_files
from kerbside.session import defaulting
from tests.llm.corpora import make_documents_df, edge_case_docs
from tests.support import assert_rows, to_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000.,!#*'_1aZé×íɏ日🚌",
    "  ",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_fragment_splitting_and_caching_preserve_token_ids(
    name, special_as_text, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokens.Encoder(tokenizer_json, special_as_text)
    reference = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    reference.encode_special_tokens = special_as_text
    for _ in range(10):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(1500)
        ]
        ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()), 7)
        expected = [
            [*encoding.ids, 7]
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(("end_id", "kind"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_all_rows_in_order(
    spark, tmp_path, ids_of, end_id, kind
):
    docs = [
        *edge_case_docs(),
        *((n * 37 % 101, f"text number {n}") for n in range(101)),
    ]
    output_dir = tmp_path / "token files"
    with defaulting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(make_documents_df(spark, docs), str(output_dir), end_id)
    # Simulate an orphaned file from a lost executor.
    (output_dir / "000001-lost.tokens").write_bytes(b"\1\2\3")

    rows = sorted(
        to_tuples(read_token_files(spark, str(output_dir))), key=lambda row: row[1]
    )
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, _, _, ids in rows
    ]
    assert_rows(actual, [(doc_id, [*ids_of(text), end_id]) for doc_id, text in docs])
    assert [row[0] for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
    ]
    assert [start + n_tokens for _, start, n_tokens, _ in rows] == list(
        accumulate(len(ids) for _, ids in actual)
    )

    parts = spark.read.parquet(str(output_dir / "manifest")).orderBy("base").collect()
    all_ids = np.concatenate(
        [np.memmap(output_dir / f"{part.name}.tokens", kind, "r") for part in parts]
    )
    assert len(parts) > 4 and all_ids.tolist() == [
        token for _, ids in actual for token in ids
    ]


def test_special_as_text_prevents_end_token_injection(spark, tmp_path, tokenizer):
    text = "before<|endoftext|>after"
    end_id = tokenizer.token_to_id("<|endoftext|>")
    docs_df = make_documents_df(spark, [(1, text)])
    write_token_files(docs_df, str(tmp_path), end_id, special_as_text=True)
    for encoded_df in read_token_files(spark, str(tmp_path)), tokenize_and_split(
        docs_df, 64, end_id, special_as_text=True
    ):
        *ids, last_id = np.frombuffer(encoded_df.first().ids, "<u4").tolist()
        assert last_id == end_id and end_id not in ids and tokenizer.decode(ids) == text


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, [(1, "a")]), str(tmp_path), 0)
