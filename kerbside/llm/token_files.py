"""Read and write a tokenised corpus as flat binary files that a training loop can memory-map.

Each *part* stores a range of documents in three files of little-endian integers:

    NAME.tokens    all token ids, as uint16 if the vocabulary fits and uint32 otherwise
    NAME.offsets   each document's start offset in the tokens file, plus the final end offset, as uint64
    NAME.docs      document ids, as int64

The Parquet table `manifest` lists the parts in order. A part's `base` is the total token count of all preceding parts
and converts its local offsets to corpus offsets, so parts can be written in parallel in a single pass.
"""

from __future__ import annotations

from contextlib import ExitStack
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbside.llm import files
from kerbside.llm.batches import (
    Batches,
    map_batches,
    run_bounds,
    slice_batches,
    text_key,
    encode_utf8,
)
from kerbside.llm.tokens import ENCODING_BYTES, Vocabulary, serialize_token_ids
from kerbside.operators.sequences import with_running_total
from kerbside.sources import folders
from kerbside.sources.scratch import workspace

_FILE_KINDS = ("tokens", "offsets", "docs")
_DOCS_AT_ONCE, _TOKENS_AT_ONCE = 1 << 16, 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    special_as_text: bool = False,
) -> None:
    """Tokenise each `text` in full, append `end_id`, and write the documents sorted by `doc_id`.

    An empty or NULL text produces only `end_id`. Every row is written: NULL ids sort first, and duplicate ids are
    ordered by text hash. An empty input produces an empty manifest. Other columns are not read.
    See `Vocabulary` for the last two arguments.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path, special_as_text)
    uri = files.prepare_output_dir(spark, output_dir)
    dtype = "<u2" if max(vocabulary.largest_id, end_id) < 1 << 16 else "<u4"
    sorted_docs = (
        docs.select(
            col("doc_id").cast("long"),
            text_key().alias("text_key"),
            encode_utf8("text").alias("text"),
        )
        .repartitionByRange("doc_id", "text_key")
        .sortWithinPartitions("doc_id", "text_key")
    )
    schema = "part long, name string, kind string, n_docs long, n_unnamed long, n_tokens long"
    parts = map_batches(
        sorted_docs,
        _write_part,
        schema,
        uri=uri,
        vocabulary=vocabulary,
        end_id=end_id,
        kind=dtype,
    )
    with workspace(spark) as materialize:
        totals = with_running_total(
            materialize(parts), [], "part", "n_tokens", expr("part div 4096"), "through"
        )
        manifest = totals.withColumn("base", expr("through - n_tokens")).drop("through")
        manifest.write.parquet(f"{output_dir}/{files.MANIFEST}")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, corpus offset `start`, `n_tokens` and `ids` (packed little-endian uint32)."""
    parts = files.repartition_by_file(
        spark.read.parquet(f"{input_dir}/{files.MANIFEST}")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        parts, _read_parts, schema, uri=folders.arrow_uri(spark, input_dir)
    )


def _write_part(
    batches: Batches, uri: str, vocabulary: Vocabulary, end_id: int, kind: str
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    name = files.new_attempt_name()
    counts = {"n_docs": 0, "n_unnamed": 0, "n_tokens": 0}
    with ExitStack() as stack:
        tokens, offsets, doc_ids = (
            stack.enter_context(files.open_output(f"{uri}/{name}.{ext}"))
            for ext in _FILE_KINDS
        )
        offsets.write(np.zeros(1, "<u8"))
        for batch in slice_batches(
            chain([first_batch], batches), n_bytes=ENCODING_BYTES
        ):
            ids, bounds = vocabulary.encoder().encode(batch["text"], end_id)
            tokens.write(ids.astype(kind))
            offsets.write((counts["n_tokens"] + bounds[1:]).astype("<u8"))
            doc_ids.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            counts["n_docs"] += len(batch)
            counts["n_unnamed"] += batch["doc_id"].null_count
            counts["n_tokens"] += len(ids)
    yield pa.RecordBatch.from_pylist(
        [
            {
                "part": TaskContext.get().partitionId(),
                "name": name,
                "kind": kind,
                **counts,
            }
        ]
    )


def _read_parts(batches: Batches, uri: str) -> Batches:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        with ExitStack() as stack:
            handles = [
                stack.enter_context(files.open_mapped(f"{uri}/{part['name']}.{ext}"))
                for ext in _FILE_KINDS
            ]
            for start in range(0, part["n_docs"], _DOCS_AT_ONCE):
                yield from _read_documents(
                    part, start, min(start + _DOCS_AT_ONCE, part["n_docs"]), *handles
                )


def _read_documents(
    part: dict,
    start: int,
    end: int,
    token_file: pa.NativeFile,
    offset_file: pa.NativeFile,
    doc_file: pa.NativeFile,
) -> Batches:
    offsets = files.read_array_slice(offset_file, "<u8", start, end + 1).astype(
        np.int64
    )
    doc_ids = pa.array(
        files.read_array_slice(doc_file, "<i8", start, end),
        mask=np.arange(start, end) < part["n_unnamed"],
    )
    for low, high in pairwise(run_bounds(offsets[:-1] // _TOKENS_AT_ONCE)):
        bounds = offsets[low : high + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[low:high],
                "start": part["base"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": serialize_token_ids(
                    files.read_array_slice(
                        token_file, part["kind"], bounds[0], bounds[-1]
                    ),
                    bounds - bounds[0],
                ),
            }
        )
