"""Register stored Parquet tables in the Spark catalog so that any session sharing it can query them by name.

All tables are registered as external, so the catalog never deletes data files.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from kerbside.sources import folders
from kerbside.sources.store import Head, StoredTable


def full_name(spark: SparkSession, namespace: str | None, name: str) -> str:
    """Validate and return the qualified table name. `namespace` defaults to the session's current database."""
    qualified_name = f"{namespace or spark.catalog.currentDatabase()}.{name}"
    if not re.fullmatch(r"\w+(\.\w+)+", qualified_name, re.ASCII):
        raise ValueError(
            f"a name in the catalog may hold only letters, digits and '_': {qualified_name!r}"
        )
    return qualified_name


def location_clause(spark: SparkSession, path: str) -> str:
    """Build the SQL `LOCATION` clause for a directory."""
    escaped_path = (
        folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register `path` as an external table. If the schema is unchanged, an existing table stays available throughout."""
    if (
        _is_registered(spark, name)
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {name} SET {location_clause(spark, path)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(
            name, folders.qualify_path(spark, path), "parquet", schema
        )


def _is_registered(spark: SparkSession, name: str) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"the catalog already has a {name} that is not an external table"
        )
    return True


class CatalogTable(StoredTable):
    """A stored table that can be registered in the catalog and updates its catalog entries on every commit.

    Each entry has one `commit_no` partition per commit. Spark resolves partitions for every query, so new commits are
    immediately visible even to sessions that have already read the table. Registered names are recorded in the table
    directory, so writers in other sessions also keep the entries in sync.
    """

    def enter(self, name: str) -> None:
        if not self._has_name(name):
            if _is_registered(self.spark, name):
                self.spark.sql(f"DROP TABLE {name}")
            folders.create(self.spark, self._note_of(name))
            self.spark.sql(
                f"CREATE TABLE {name} ({self.read([]).schema.toDDL()}, commit_no int) USING parquet "
                f"PARTITIONED BY (commit_no) {location_clause(self.spark, self._note_of(name))}"
            )
        self._update_entry(name)

    def update_entries(self) -> None:
        """Sync the catalog entries. Each commit does this automatically, unless interrupted right after publishing."""
        for name in filter(
            self._has_name, folders.names_in(self.spark, f"{self.path}/names")
        ):
            self._update_entry(name)

    def _publish(self, staging_path: str, head: Head) -> None:
        super()._publish(staging_path, head)
        self.update_entries()

    def _note_of(self, name: str) -> str:
        return folders.qualify_path(self.spark, f"{self.path}/names/{name}")

    def _has_name(self, name: str) -> bool:
        """Check that `name` refers to this table. A recorded name may be from another catalog or since reassigned."""
        if not self.spark.catalog.tableExists(name):
            return False
        location = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        ).get("location")
        return bool(location) and folders.qualify_path(
            self.spark, location
        ) == self._note_of(name)

    def _update_entry(self, name: str) -> None:
        # The first commit always maps to partition 0 so that a snapshot is replaced atomically.
        commit_numbers = [commit.number for commit in self.live_commits()]
        target_locations = {
            key: location_clause(self.spark, self.path_of(number))
            for key, number in zip([0, *commit_numbers[1:]], commit_numbers)
        }
        existing_partitions = {
            int(spec.partition("=")[2])
            for (spec,) in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if stale_specs := [
            f"PARTITION (commit_no = {key})"
            for key in existing_partitions - target_locations.keys()
        ]:
            self.spark.sql(f"ALTER TABLE {name} DROP {', '.join(stale_specs)}")
        if 0 in existing_partitions & target_locations.keys():
            self.spark.sql(
                f"ALTER TABLE {name} PARTITION (commit_no = 0) SET {target_locations[0]}"
            )
        if new_specs := [
            f"PARTITION (commit_no = {key}) {target_locations[key]}"
            for key in target_locations.keys() - existing_partitions
        ]:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new_specs)}"
            )
