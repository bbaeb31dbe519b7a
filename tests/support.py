"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.schemas import FEEDS, LANDED_FILES, MESSAGES, RESPONSES, Table
from kerbside.sources.store import CommitFolder
from kerbside.sql_statements import load_statement

TABLES = (*FEEDS, LANDED_FILES, MESSAGES, RESPONSES)
MIDNIGHT = datetime(2026, 3, 4, tzinfo=timezone.utc)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after midnight on the first test day."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with NULL."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.fieldNames(), row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def add_file(data_dir: Path, table: Table, rows: Iterable[Mapping] | pa.Table) -> None:
    """Append one Parquet file to a table in `data_dir`."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping] | pa.Table]
) -> str:
    """Write all six tables to `data_dir`. Tables missing from `rows_by_table` are written empty."""
    for table in TABLES:
        add_file(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def read_arrow(data_dir: str, table: Table) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table.name}.parquet")


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str | Path, name: str) -> pa.Table:
    """Run the library's named reference SQL statement and return its result."""
    return run_sql(data_dir, load_statement(name))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[list, list]:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(rows, key=sort_key)


def to_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, optionally selecting only `columns`."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    arrays = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in (table.select(columns) if columns else table).columns
    )
    return list(zip(*(column.to_pylist() for column in arrays)))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that two results have the same rows, counting duplicates and ignoring order."""

    def normalise(rows) -> list[tuple]:
        rows = to_tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
        return _sort_rows(
            tuple(
                value.astimezone(timezone.utc) if isinstance(value, datetime) else value
                for value in row
            )
            for row in rows
        )

    actual_rows = normalise(actual)
    expected_rows = normalise(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        all(map(_values_match, left, right))
        for left, right in zip(actual_rows, expected_rows)
    ):
        extra = list(set(actual_rows) - set(expected_rows))
        missing = list(set(expected_rows) - set(actual_rows))
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}\n  extra: {extra[:3]}\n  missing: {missing[:3]}"
        )


def assert_matches_reference_sql(
    result_df: DataFrame, data_dir: str | Path, name: str
) -> None:
    """Assert that a result matches the columns, types and rows of the named reference SQL statement."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    actual = result_df.toArrow()
    expected = run_reference_sql(data_dir, name)
    assert get_column_types(actual) == get_column_types(expected), (
        get_column_types(actual),
        get_column_types(expected),
    )
    assert_rows(actual, expected)


@contextmanager
def failing_commit(folder_name: str) -> Iterator[None]:
    """Inject a failure just before a commit to the named folder, and assert that the block raises it."""
    original_commit = CommitFolder.commit

    def commit_or_fail(folder: CommitFolder, *args, **kwargs) -> None:
        if folder.path.endswith(folder_name):
            raise OSError("stopped for the test")
        original_commit(folder, *args, **kwargs)

    with patch.object(CommitFolder, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def _collect_task_metrics(
    spark: SparkSession, get_metric: Callable[..., int]
) -> Iterator[list[int]]:
    sc, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield counts
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        tasks = sc.statusStore().taskList(stage_id, 0, 10_000)
        task_metrics = (tasks.apply(n).taskMetrics() for n in range(tasks.size()))
        counts += [
            get_metric(metrics.get()) for metrics in task_metrics if metrics.isDefined()
        ]


def track_shuffle_read_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Record the shuffle rows read by each task in the block. The yielded list is populated on exit."""
    return _collect_task_metrics(
        spark, lambda metrics: metrics.shuffleReadMetrics().recordsRead()
    )


def track_shuffle_write_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Record the shuffle bytes written by each task in the block. The yielded list is populated on exit."""
    return _collect_task_metrics(
        spark, lambda metrics: metrics.shuffleWriteMetrics().bytesWritten()
    )


def split_randomly(table: pa.Table, n_splits: int) -> list[pa.Table]:
    shuffled_indices = random.Random(n_splits).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[i::n_splits]) for i in range(n_splits)]
