"""Read and write the landing directory: newline-delimited JSON files under `topics/TOPIC/partition=N/`.

It can be populated by a sink connector, by the library's landing job, or from an archive of landed files. Tasks list,
read and write files directly through Arrow. Spark's built-in readers would keep every file name on the driver, skip
empty files and strip byte-order marks, and its writers cannot name a file after its start offset.
"""

from __future__ import annotations

import re
import textwrap
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import chain, groupby
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, explode, lit, posexplode, split
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.functions.numbers import floor_div
from kerbside.schemas import MESSAGE_KEY, TOPICS
from kerbside.session import defaulting
from kerbside.sources import folders
from kerbside.sources.scratch import ship_package

Batches = Iterator[pa.RecordBatch]

# `file_path` is the logical path in the landing directory. The physical path, `stored_as`, differs for unsafe paths.
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "stored_as": pa.string(),
        "topic": pa.string(),
        "partition_id": pa.int64(),
        "start_offset": pa.int64(),
    }
)
_TEXT_ARROW_SCHEMA = pa.schema(
    [*_LISTING_ARROW_SCHEMA, ("lines_before", pa.int32()), ("file_text", pa.binary())]
)
LISTING_SCHEMA = from_arrow_schema(_LISTING_ARROW_SCHEMA)

# Rows containing whole files would produce batches of tens of megabytes, and a worker holds several copies of each.
_BATCH_BYTES = 1 << 20
_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)
}

_CHUNK_BYTES = 8 << 20
_ESCAPED_PATH_MARKER = "/escaped/"
_EMPTY_NAME_PLACEHOLDER = "%"
_PARTITION_FOLDER_PATTERN = re.compile(r"partition=(-?\d+)")
_START_OFFSET_PATTERN = re.compile(r"\+(-?\d{1,18})\.json$")


def write_lines(messages: DataFrame, landing_dir: str, records_per_file: int) -> None:
    """Write the `line_text` of already deduplicated messages to `TOPIC+PARTITION+START_OFFSET.json` files.

    A new file starts after each offset gap and at each multiple of `records_per_file`, which also spreads a hot
    partition across tasks. File names are deterministic, so rewriting a batch is idempotent.
    """
    bucketed_df = messages.withColumn(
        "stretch", floor_div(col("message_offset"), records_per_file)
    )
    sorted_df = bucketed_df.repartition(
        "topic", "partition_id", "stretch"
    ).sortWithinPartitions(*MESSAGE_KEY)
    _force_execution(
        _map_partitions_with_file_system(sorted_df, landing_dir, _write_offset_runs)
    )


def list_files(
    spark: SparkSession, landing_dir: str, topics: Collection[str] | None = TOPICS
) -> DataFrame:
    """List landed files for `topics` (all if None) as `LISTING_SCHEMA` rows. Each partition is listed by one task."""
    topic_dirs = folders.names_in(spark, f"{landing_dir}/topics")
    topic_by_dir = {
        name: "" if name == _EMPTY_NAME_PLACEHOLDER else unquote(name)
        for name in topic_dirs
    }
    partitions = [
        (topic, int(match[1]), f"topics/{name}/{match[0]}")
        for name, topic in topic_by_dir.items()
        if topics is None or topic in topics
        for match in map(
            _PARTITION_FOLDER_PATTERN.fullmatch,
            folders.names_in(spark, f"{landing_dir}/topics/{name}"),
        )
        if match
    ]
    if not partitions:
        return spark.createDataFrame([], LISTING_SCHEMA).limit(0)
    partitions_df = spark.createDataFrame(
        pa.table(list(zip(*partitions)), ["topic", "partition_id", "folder"])
    )
    return _map_partitions_with_file_system(
        partitions_df, landing_dir, _list_partitions, _LISTING_ARROW_SCHEMA
    )


def read_files(listing: DataFrame, landing_dir: str) -> DataFrame:
    """Read the contents of the listed files into a `file_text` column.

    Large files are split at line boundaries into several rows, each with its own start offset and the number of
    preceding non-blank lines in `lines_before`.
    """
    n_tasks = listing.sparkSession.sparkContext.defaultParallelism
    contents_df = _map_partitions_with_file_system(
        listing.repartition(n_tasks, "file_path"),
        landing_dir,
        _read_texts,
        _TEXT_ARROW_SCHEMA,
    )
    return contents_df.withColumn("file_text", col("file_text").cast("string"))


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all landed lines, with the topic and partition taken from the directory path."""
    lines = explode(array_remove(split("file_text", "\n"), "")).alias("line_text")
    return read_files(list_files(spark, landing_dir), landing_dir).select(
        "topic", "partition_id", lines
    )


def read_numbered_lines(listing: DataFrame, landing_dir: str) -> DataFrame:
    """Read the listed files' non-blank lines with `line_no` and, if the file name has an offset, `message_offset`."""
    return explode_file_lines(read_files(listing, landing_dir)).selectExpr(
        "topic",
        "partition_id",
        "start_offset + line_no - 1 as message_offset",
        "file_path",
        "lines_before + line_no as line_no",
        "line_text",
    )


def move_files(listing: DataFrame, landing_dir: str, target_dir: str) -> None:
    """Move the listed files to `target_dir` on the same file system, skipping any whose target path already exists."""
    _force_execution(
        _map_partitions_with_file_system(
            listing,
            landing_dir,
            _move_files,
            target_uri=folders.arrow_uri(listing.sparkSession, target_dir),
        )
    )


def set_aside(listing: DataFrame, landing_dir: str, archive_dir: str) -> None:
    """Move the listed files to a new subdirectory of `archive_dir`."""
    move_files(listing, landing_dir, f"{archive_dir}/{uuid.uuid4().hex}")


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode `file_text` into one row per non-blank line, with `line_text` and a 1-based `line_no`."""
    lines = files.select(
        "*", posexplode(non_blank_lines("file_text")).alias("line_no", "line_text")
    )
    return lines.drop("file_text").withColumn("line_no", col("line_no") + 1)


def non_blank_lines(text_col: str) -> Column:
    return F.filter(split(text_col, "\n"), lambda line: line.rlike(r"\S"))


def unpack_archive(
    files: DataFrame, landing_dir: str, part: Column | None = None
) -> None:
    """Restore each row of a `landed_files` table to a file in the landing directory, byte for byte.

    Paths in the data are untrusted. The directory is derived from the topic and partition, and any path other than a
    non-hidden file name in that directory is stored percent-encoded and decoded on listing. If the numeric column
    `part` is given, each file goes to the landing directory `landing_dir/PART` instead.
    """
    part = (lit(None) if part is None else part).cast("long").alias("part")
    output_df = files.select("topic", "partition_id", "file_path", "file_text", part)
    with defaulting(files.sparkSession, _SMALL_BATCH_SETTINGS):
        _force_execution(
            _map_partitions_with_file_system(output_df, landing_dir, _write_files)
        )


def _map_partitions_with_file_system(
    df: DataFrame,
    landing_dir: str,
    func: Callable[..., Batches | None],
    schema: pa.Schema = _LISTING_ARROW_SCHEMA,
    **kwargs,
) -> DataFrame:
    """Call `func` with each partition's Arrow batches and the landing directory's file system and root path."""
    ship_package(df.sparkSession)
    uri = folders.arrow_uri(df.sparkSession, landing_dir)
    return df.mapInArrow(
        lambda batches: func(batches, *FileSystem.from_uri(uri), **kwargs) or iter(()),
        from_arrow_schema(schema),
    )


def _force_execution(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _partition_path(topic: str, partition_id: int) -> str:
    return f"topics/{_encode_path_segment(topic) or _EMPTY_NAME_PLACEHOLDER}/partition={partition_id}"


def _encode_path_segment(segment: str) -> str:
    return quote(segment, safe="").replace(".", "%2E").replace("_", "%5F")


def _write_atomically(
    file_system: FileSystem, path: str, chunks: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and rename it when complete, since a task can fail midway or run twice."""
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.writelines(chunks)
    file_system.move(temp_path, path)


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[str, bytes]]:
    """Yield `(path, chunk)` pairs, with one file path for each run of consecutive offsets."""
    path, expected_position = "", None
    for batch in batches:
        topics, partitions, offsets, offset_buckets = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in (*MESSAGE_KEY, "stretch")
        )
        group_changed = (
            (topics[1:] != topics[:-1])
            | (np.diff(partitions) != 0)
            | (np.diff(offset_buckets) != 0)
        )
        bounds = [
            0,
            *np.flatnonzero(group_changed | (np.diff(offsets) != 1)) + 1,
            len(batch),
        ]
        lines = batch["line_text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        for start, end in zip(bounds, bounds[1:]):
            topic = topics[start]
            partition = partitions[start]
            offset_bucket = offset_buckets[start]
            if (topic, partition, offset_bucket, offsets[start]) != expected_position:
                path = f"{_partition_path(topic, partition)}/{_encode_path_segment(topic)}+{partition}+{offsets[start]:010d}.json"
            expected_position = (
                topic,
                partition,
                offset_bucket,
                int(offsets[end - 1]) + 1,
            )
            yield path, b"\n".join([*lines[start:end], b""])


def _write_offset_runs(batches: Batches, file_system: FileSystem, root: str) -> None:
    for path, chunks in groupby(_iter_file_chunks(batches), key=lambda chunk: chunk[0]):
        _write_atomically(file_system, f"{root}/{path}", (text for _, text in chunks))


def _write_files(batches: Batches, file_system: FileSystem, root: str) -> None:
    for file in _iter_rows(batches):
        partition_dir = _partition_path(file["topic"], file["partition_id"])
        path = file["file_path"]
        if (
            not re.fullmatch(rf"{re.escape(partition_dir)}/[^._/\\\0][^/\\\0]*", path)
            or len(path.encode()) > 250
        ):
            path = f"{partition_dir}{_ESCAPED_PATH_MARKER}{'/'.join(textwrap.wrap(_encode_path_segment(path), 200))}-.json"
        landing_dir = root if file["part"] is None else f"{root}/{file['part']}"
        _write_atomically(
            file_system, f"{landing_dir}/{path}", [file["file_text"].encode()]
        )


def _list_partitions(batches: Batches, file_system: FileSystem, root: str) -> Batches:
    for partition in _iter_rows(batches):
        files = []
        for entry in file_system.get_file_info(
            FileSelector(f"{root}/{partition['folder']}", recursive=True)
        ):
            stored_as = entry.path.removeprefix(f"{root}/")
            if entry.is_file and not re.search("/[._]", stored_as):
                escaped_match = re.fullmatch(
                    f"{re.escape(partition['folder'])}{_ESCAPED_PATH_MARKER}(.*)-\\.json",
                    stored_as,
                )
                path = (
                    unquote(escaped_match[1].replace("/", ""))
                    if escaped_match
                    else stored_as
                )
                offset_match = _START_OFFSET_PATTERN.search(path)
                files.append(
                    {
                        "file_path": path,
                        "stored_as": stored_as,
                        "start_offset": offset_match and int(offset_match[1]),
                    }
                )
        yield pa.RecordBatch.from_pylist(
            [file | partition for file in files], _LISTING_ARROW_SCHEMA
        )


def _read_texts(batches: Batches, file_system: FileSystem, root: str) -> Batches:
    rows, n_bytes = [], 0
    for file in _iter_rows(batches):
        previous_chunk, lines_before = b"", 0
        with file_system.open_input_stream(f"{root}/{file['stored_as']}") as stream:
            for chunk in _iter_line_aligned_chunks(stream):
                lines_before += sum(
                    1 for line in previous_chunk.split(b"\n") if line.strip()
                )
                offset = (
                    None
                    if file["start_offset"] is None
                    else file["start_offset"] + lines_before
                )
                rows.append(
                    file
                    | {
                        "start_offset": offset,
                        "lines_before": lines_before,
                        "file_text": chunk,
                    }
                )
                previous_chunk = chunk
                n_bytes += len(chunk) + 256
                if n_bytes >= _BATCH_BYTES:
                    yield _build_text_batch(rows)
                    rows, n_bytes = [], 0
    yield _build_text_batch(rows)


def _build_text_batch(rows: list[dict]) -> pa.RecordBatch:
    """Build a batch in the system memory pool, as Arrow's default pool would retain many batches' freed buffers."""
    pool = pa.system_memory_pool()
    columns = [
        pa.array([row[field.name] for row in rows], field.type, memory_pool=pool)
        for field in _TEXT_ARROW_SCHEMA
    ]
    return pa.record_batch(columns, schema=_TEXT_ARROW_SCHEMA)


def _iter_line_aligned_chunks(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield a file's contents in one or more chunks, split at line boundaries."""
    buffer = stream.read(_CHUNK_BYTES)
    while next_chunk := stream.read(_CHUNK_BYTES):
        end = buffer.rfind(b"\n") + 1
        yield buffer[:end]
        buffer = buffer[end:] + next_chunk
    yield buffer


def _move_files(
    batches: Batches, file_system: FileSystem, root: str, target_uri: str
) -> None:
    _, target_root = FileSystem.from_uri(target_uri)
    for file in _iter_rows(batches):
        source_path = f"{root}/{file['stored_as']}"
        target_path = f"{target_root}/{file['stored_as']}"
        source_info, target_info = file_system.get_file_info([source_path, target_path])
        # An earlier attempt of this task may have already moved the file.
        if source_info.is_file and not target_info.is_file:
            file_system.create_dir(target_path.rpartition("/")[0])
            file_system.move(source_path, target_path)
