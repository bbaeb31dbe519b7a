"""Recover quarantined records so that one invalid value does not exclude a whole record from the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbside.ingest.loader import FeedLoader
from kerbside.ingest.messages import decode
from kerbside.schemas import Feed
from kerbside.sources.store import APPEND, Commit, StoredTable

_PROVENANCE_SCHEMA = (
    StructType()
    .add("file_path", "string")
    .add("line_no", "integer")
    .add("cleared_fields", "string")
)
_RECOVERABLE_FILTER = "problem = 'bad_value'"


def recover_records(quarantined: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines quarantined for bad values, setting invalid fields to NULL and listing them in `cleared_fields`.

    No values are imputed, and lines that are not JSON objects are excluded.
    """
    lines = quarantined.filter(_RECOVERABLE_FILTER).select(
        "file_path", "line_no", "line_text"
    )
    return decode(lines, "line_text", feed.schema, "cleared_fields").select(
        *_PROVENANCE_SCHEMA.fieldNames(), *feed.columns
    )


class QuarantineReplayer:
    """Replay quarantined records into a history table without modifying the quarantine table.

    Each replay reads only records quarantined since the previous one. It commits to `recovered` first, then to the
    history table under the same label, so a replay interrupted between the two commits resumes without reprocessing.
    """

    def __init__(self, loader: FeedLoader, warehouse_dir: str):
        if not loader.feed.is_history:
            raise ValueError(
                f"{loader.feed.name} is a snapshot, to which lines of earlier loads do not belong"
            )
        self.loader = loader
        schema = StructType([*_PROVENANCE_SCHEMA, *loader.feed.schema])
        self.recovered = StoredTable(
            loader.spark, f"{warehouse_dir}/recovered/{loader.feed.topic}", schema
        )

    def run(self) -> None:
        """Append each recoverable quarantined record to the history table exactly once."""
        self._append_latest()
        _, pending = self._quarantine_commits()
        if pending:
            staging_dir = self.recovered.new_draft()
            recover_records(
                self.loader.quarantine.read(pending), self.loader.feed
            ).write.parquet(staging_dir)
            self.recovered.commit(
                staging_dir,
                APPEND,
                f"replay-{pending[-1].number}",
                note=pending[-1].number,
            )
            self._append_latest()

    def still_quarantined(self) -> DataFrame:
        """Return quarantined records that are unrecoverable or have not been replayed yet."""
        replayed, pending = map(self.loader.quarantine.read, self._quarantine_commits())
        return replayed.filter(f"not {_RECOVERABLE_FILTER}").union(pending)

    def _quarantine_commits(self) -> tuple[list[Commit], list[Commit]]:
        """Split the live quarantine commits into (replayed, pending)."""
        commits = self.loader.quarantine.live_commits()
        last_replayed = self.recovered.head().note or 0
        return [c for c in commits if c.number <= last_replayed], [
            c for c in commits if c.number > last_replayed
        ]

    def _append_latest(self) -> None:
        if label := self.recovered.head().label:
            self.loader.table.append(
                self.recovered.read_label(label).select(self.loader.feed.columns), label
            )
