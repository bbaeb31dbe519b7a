"""Utilities for running NumPy functions over Arrow batches, in slices small enough to fit in the CPU cache."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import StructType

from kerbside.session import limit_arrow_batch_size
from kerbside.sources.scratch import ship_package

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 19

_worker_cache: dict[str, Any] = {}


def encode_utf8(column: str) -> Column:
    """Encode a column as UTF-8 bytes, treating NULL as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def text_key() -> Column:
    """Hash `text` to distinguish rows that share a `doc_id` but have different content."""
    return F.hash(encode_utf8("text"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about `n_bytes` of `column` each. Rows are never split, even if oversized."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // n_bytes)):
            yield batch.slice(start, end - start)


def rebatch_by_keys(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Rebatch input sorted by integer keys so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(*(batch[key].to_numpy() for key in keys))[-2]
        if last_group_start or (
            pending and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: StructType | str, **kwargs
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, forwarding any keyword arguments."""
    step_id = _prepare_step(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        _activate_step(step_id)
        return func(batches, **kwargs)

    return df.mapInArrow(process_partition, schema)


def apply_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    **inputs: Column,
) -> Column:
    """Apply `func` as an Arrow UDF over slices of the input columns. The first input must contain text."""
    step_id = _prepare_step(spark)
    names = list(inputs)

    def compute(*columns: pa.Array) -> pa.Array:
        _activate_step(step_id)
        return pa.concat_arrays(
            [
                func(batch)
                for batch in slice_batches(
                    [pa.record_batch(list(columns), names)], names[0]
                )
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for every filter that references it.
    return arrow_udf(compute, return_type).asNondeterministic()(*inputs.values())


def get_or_create_cached(key: str, factory: Callable[[], Any]) -> Any:
    """Get or create an expensive object cached across a worker's tasks. A different step or key evicts it."""
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = factory()
    return _worker_cache[key]


def _prepare_step(spark: SparkSession) -> str:
    """Configure the session for a Python step and return a unique ID that identifies the step on workers."""
    ship_package(spark)
    limit_arrow_batch_size(spark)
    return uuid.uuid4().hex


@lru_cache(maxsize=1)
def _activate_step(step_id: str) -> None:
    """Release memory from the worker's previous step. Spark reuses workers, so it would accumulate over a job.

    Arrow's default pool reserves freed buffers for Arrow. The system pool lets NumPy and Python reuse them too.
    """
    _worker_cache.clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the final end index."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
