"""Parquet tables whose writes can be retried after a failure without losing or duplicating rows.

Each write goes to a staging directory and is published by an atomic rename to the next commit number: `000001`,
`000002` and so on. A metadata file in the latest commit identifies the live commits, so the history is never listed.
A write can have a label, and each label is committed only once, which makes micro-batch replays idempotent. Cleanup
of Parquet files from superseded commits is left to the storage system's lifecycle rules.

Like Spark's streaming checkpoints, this requires a file system with atomic renames and a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from kerbside.operators.changes import CHANGE_TYPE, DELETE, diff_snapshots
from kerbside.operators.joins import semi_join, anti_join
from kerbside.operators.ranking import keep_first
from kerbside.session import limit_split_size
from kerbside.sources import folders

APPEND = "append"
REPLACE = "replace"

_HEAD_FILE = "_commit.json"
_LABEL_PATTERN = re.compile(r"\w[\w.-]*")


class Commit(NamedTuple):
    number: int
    n_buckets: int = 1


class Head(NamedTuple):
    """Metadata of the latest commit. The table consists of the `merged` commits plus `since` through `number`."""

    number: int = 0
    label: str | None = None
    since: int = 1
    merged: Sequence[Commit] = ()
    note: Any = None


class CommitFolder:
    """A directory whose contents change only through atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._head = Head()

    def head(self) -> Head:
        """Find the latest commit by exponential search from the last known commit."""
        number, step = self._head.number, 1
        while step:
            found = folders.exists(self.spark, self.path_of(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        if number != self._head.number:
            head = Head(
                **json.loads(
                    folders.read_file(
                        self.spark, f"{self.path_of(number)}/{_HEAD_FILE}"
                    )
                )
            )
            self._head = head._replace(
                merged=[Commit(*commit) for commit in head.merged]
            )
        return self._head

    def path_of(self, number: int) -> str:
        return f"{self.path}/{number:06d}"

    def is_written(self) -> bool:
        return self.head().number > 0

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first."""
        head = self.head()
        return [*head.merged, *map(Commit, range(head.since, head.number + 1))]

    def latest_path(self) -> str:
        if not self.is_written():
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.path_of(self._head.number)

    def number_of(self, label: str | None) -> int | None:
        """Return the commit number for `label`, or None if it has not been committed."""
        if label is None:
            return None
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.head().label == label:
            return self._head.number
        return next(
            map(int, folders.names_in(self.spark, f"{self.path}/labels/{label}")), None
        )

    def has(self, label: str | None) -> bool:
        return self.number_of(label) is not None

    def next_number(self) -> int:
        return self.head().number + 1

    def new_draft(self) -> str:
        """Return a unique staging path. Readers ignore it until it is committed."""
        return f"{self.path}/draft-{uuid.uuid4().hex}"

    def commit(
        self, staging_path: str, mode: str, label: str | None = None, note: Any = None
    ) -> None:
        """Publish a staging directory. `note` is any JSON-serialisable metadata to store in the new head."""
        head = self.head()._replace(
            number=self._head.number + 1, label=label, note=note
        )
        self._publish(
            staging_path,
            head._replace(since=head.number, merged=()) if mode == REPLACE else head,
        )

    def _publish(self, staging_path: str, head: Head) -> None:
        # The head holds only the latest label, so index the current one before publishing the next commit.
        if self._head.label:
            folders.create(
                self.spark, f"{self.path}/labels/{self._head.label}/{self._head.number}"
            )
        folders.write_file(
            self.spark,
            f"{staging_path}/{_HEAD_FILE}",
            json.dumps(head._asdict()).encode(),
        )
        folders.rename(self.spark, staging_path, self.path_of(head.number))
        self._head = head


class StoredTable(CommitFolder):
    """A table that supports appends and overwrites. A write with an already committed label is a no-op."""

    _READ_OPTIONS: dict[str, bool] = {}

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = schema

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given commits."""
        commits = self.live_commits() if commits is None else commits
        return self._read_paths([self.path_of(commit.number) for commit in commits])

    def read_label(self, label: str) -> DataFrame:
        """Read the rows committed under `label`."""
        number = self.number_of(label)
        return self.read([Commit(number)] if number else [])

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._write(APPEND, df, label, ())

    def replace(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        self._write(REPLACE, df, label, partition_by)

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            # limit(0) tells the optimiser that the table is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        limit_split_size(self.spark)
        return self.spark.read.schema(self.schema).parquet(*paths, **self._READ_OPTIONS)

    def _write(
        self, mode: str, df: DataFrame, label: str | None, partition_by: Sequence[str]
    ) -> None:
        if not self.has(label):
            staging_path = self.new_draft()
            df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
            self.commit(staging_path, mode, label)


class StateTable(StoredTable):
    """A state table for unbounded streams, with appends and key lookups in every micro-batch.

    Appends are periodically compacted, together with earlier compacted commits that are not much larger. This keeps
    both the number of live commits and write amplification low. Compacted data is hash-partitioned on `bucket_by`
    into buckets of bounded size, and a lookup reads only the buckets for its keys.
    """

    APPENDS_BEFORE_MERGE = 8
    BUCKET_BYTES = 64 << 20

    _READ_OPTIONS = {"recursiveFileLookup": True}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        bucket_by: Sequence[Column | str],
    ):
        super().__init__(spark, path, schema)
        self._hash = xxhash64(*bucket_by)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        # Compact before appending so that a replayed batch still finds its own rows in a separate commit.
        if not self.has(label):
            self.merge_if_due()
            super().append(df, label)

    def read_near(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Read the buckets for `keys` from commits preceding label `before`. `keys` must have the bucketing columns."""
        end_commit = self.number_of(before) or self.next_number()
        commits = [
            commit for commit in self.live_commits() if commit.number < end_commit
        ]
        max_buckets = max((commit.n_buckets for commit in commits), default=1)
        key_buckets = (
            keys.select(self._bucket(max_buckets)).distinct().collect()
            if max_buckets > 1
            else []
        )
        paths = []
        for number, n_buckets in commits:
            bucket_paths = {
                f"{self.path_of(number)}/_bucket={bucket % n_buckets}"
                for (bucket,) in key_buckets
            }
            existing_paths = (
                path
                for path in sorted(bucket_paths)
                if folders.exists(self.spark, path)
            )
            paths += existing_paths if n_buckets > 1 else [self.path_of(number)]
        return self._read_paths(paths)

    def merge_if_due(self) -> None:
        retained_commits = list(self.head().merged)
        commits_to_compact = self.live_commits()[len(retained_commits) :]
        if len(commits_to_compact) < self.APPENDS_BEFORE_MERGE:
            return
        n_bytes = sum(map(self._bytes_of, commits_to_compact))
        while (
            retained_commits
            and (commit_bytes := self._bytes_of(retained_commits[-1])) <= 2 * n_bytes
        ):
            commits_to_compact.append(retained_commits.pop())
            n_bytes += commit_bytes
        # Bucket counts are powers of two, so a key's bucket in one commit determines its bucket in any smaller one.
        compacted_commit = Commit(
            self.next_number(), 1 << (n_bytes // self.BUCKET_BYTES).bit_length()
        )
        staging_path = self.new_draft()
        compacted_df = self._condensed(self.read(commits_to_compact)).withColumn(
            "_bucket", self._bucket(compacted_commit.n_buckets)
        )
        compacted_df.hint("rebalance", "_bucket").write.parquet(
            staging_path, partitionBy="_bucket"
        )
        self._publish(
            staging_path,
            Head(
                compacted_commit.number,
                since=compacted_commit.number + 1,
                merged=[*retained_commits, compacted_commit],
            ),
        )

    def _condensed(self, df: DataFrame) -> DataFrame:
        return df

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(self._hash, lit(n_buckets))

    def _bytes_of(self, commit: Commit) -> int:
        return folders.size_in_bytes(self.spark, self.path_of(commit.number))


class _ChangeLog(StateTable):
    """The change log of a keyed table. Compaction keeps only the top-ranked change for each key."""

    def __init__(
        self,
        *location,
        key: list[str],
        order: list[Column | str],
        bucket_by: Sequence[Column | str],
    ):
        super().__init__(*location, bucket_by)
        self._key, self._order = key, order

    def _condensed(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self._key, self._order)

    def standing(self, keys: DataFrame | None) -> DataFrame:
        """Return each key's top-ranked change. The oldest (largest) commit is ranked only for keys changed since."""
        if keys is not None:
            return self._condensed(semi_join(self.read_near(keys), keys))
        commits = self.live_commits()
        base_df = self.read(commits[:1])
        delta_df = self.read(commits[1:])
        changed_keys = delta_df.select(self._key)
        return anti_join(base_df, changed_keys).union(
            self._condensed(semi_join(base_df, changed_keys).union(delta_df))
        )


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Only changed rows are written, so write cost does not grow with the table. Reads select the first row per
    key in `prefer` order, breaking ties by the latest commit. With such an ordering, the result does not depend
    on arrival order. Deleted rows are kept as tombstones so that a lower-ranked row cannot restore the key.
    Lookups use the key columns in `looked_up_by`, which defaults to the full key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        prefer: Sequence[Column | str] = (),
        looked_up_by: Sequence[str] = (),
    ):
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = table_schema.fieldNames()
        self.key = list(key)
        self.prefer = list(prefer)
        log_schema = (
            StructType([*table_schema])
            .add(CHANGE_TYPE, "string")
            .add("_commit", "long")
        )
        order = [*prefer, desc("_commit")]
        self.log = _ChangeLog(
            spark,
            path,
            log_schema,
            key=self.key,
            order=order,
            bucket_by=looked_up_by or key,
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the rows that match `keys`."""
        return (
            self.log.standing(keys)
            .filter(col(CHANGE_TYPE) != DELETE)
            .select(self.columns)
        )

    def read_changes(self, label: str) -> DataFrame:
        """Read the changes committed under `label`."""
        return self.log.read_label(label).select(CHANGE_TYPE, *self.columns)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        self.apply(df.withColumn(CHANGE_TYPE, lit("upsert")), label)

    def apply(self, changes: DataFrame, label: str | None = None) -> None:
        """Apply change records with a `change_type` column. Keys must be unique unless a `prefer` order is set."""
        changes = changes.select(*self.columns, CHANGE_TYPE)
        if self.prefer:
            changes = keep_first(changes, self.key, self.prefer)
        self.log.append(
            changes.withColumn("_commit", lit(self.log.next_number()).cast("long")),
            label,
        )

    def synchronise(
        self,
        snapshot: DataFrame,
        label: str | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Insert, update and delete rows so that the table, or the subset matching `keys`, equals `snapshot`."""
        self.apply(diff_snapshots(self.read(keys), snapshot, self.key), label)
