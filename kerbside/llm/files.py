"""Direct file I/O from Spark tasks, on any file system that Arrow supports.

Each task attempt writes to a unique file name and emits that name as a row. Only rows from successful attempts are
committed to the manifest, and readers only open files listed there, so orphaned files from lost executors are ignored.
"""

from __future__ import annotations

import io
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources import folders

MANIFEST = "manifest"


def prepare_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create the output directory and return its URI. Raise `FileExistsError` if it already has a manifest."""
    if folders.exists(spark, f"{output_dir}/{MANIFEST}"):
        raise FileExistsError(f"{output_dir} has been written already")
    folders.create(spark, output_dir)
    return folders.arrow_uri(spark, output_dir)


def new_attempt_name() -> str:
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"


def open_output(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_input(uri: str) -> io.BufferedReader:
    file_system, path = fs.FileSystem.from_uri(uri)
    return io.BufferedReader(
        file_system.open_input_stream(path, compression=None), 1 << 20
    )


def open_mapped(uri: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map for local files and range requests otherwise."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


def read_array_slice(
    file: pa.NativeFile, dtype: str, start: int, end: int
) -> np.ndarray:
    """Read elements `[start, end)` from a flat binary array file. Zero-copy for memory-mapped files."""
    item_size = np.dtype(dtype).itemsize
    file.seek(int(start) * item_size)
    return np.frombuffer(
        file.read_buffer(int(end - start) * item_size), dtype, int(end - start)
    )


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest to one task per file, since each small row represents a large amount of work."""
    return manifest.repartition(max(manifest.count(), 1))
