"""Tests that producing, landing and loading process records exactly once across failures and reruns."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import length, lit

from kerbside.ingest import lander
from kerbside.ingest.drain import FileLifecycle
from kerbside.ingest.lander import start_landing_stream
from kerbside.ingest.loader import Loader
from kerbside.ingest.producer import publish, count_messages_per_poll, start_producer
from kerbside.ingest.recovery import QuarantineReplayer
from kerbside.plans.backfill import load_arrivals_history
from kerbside.quality.landing_audits import (
    count_deliveries,
    landing_rejects,
    find_offset_gaps_and_overlaps,
)
from kerbside.schemas import (
    ARRIVALS,
    LANDED_FILES,
    MESSAGES,
    RESPONSES,
    STATUSES,
    STOPS,
    TOPICS,
)
from kerbside.sources.deliveries import DeliveryLog
from kerbside.sources.inputs import stream_table
from kerbside.sources.landing import (
    explode_file_lines,
    list_files,
    read_numbered_lines,
    read_files,
    read_lines,
    unpack_archive,
    write_lines,
)
from kerbside.sources.topics import FolderTopics
from tests.support import (
    add_file,
    assert_matches_reference_sql,
    assert_rows,
    timestamp_at,
    failing_commit,
    make_df,
    split_randomly,
    read_arrow,
    to_tuples,
    write_tables,
)


def test_publish_returns_sent_count_and_skips_empty_and_duplicate_batches(
    spark, tmp_path
):
    topics = FolderTopics(spark, str(tmp_path))
    stops_df = make_df(spark, STOPS, [{"naptanId": "S"}] * 3)
    assert publish(stops_df.limit(0), STOPS, topics, "none") == 0
    assert list(tmp_path.glob("stoppoints/[0-9]*")) == []
    assert [
        publish(stops_df, STOPS, topics, batch_id) for batch_id in ("one", "one", "two")
    ] == [3, 0, 3]
    assert (
        len(set(to_tuples(topics.read(), "topic", "partition_id", "message_offset")))
        == 6
    )


def test_producer_resumes_batch_after_failure_between_topics(
    spark, awkward_data, tmp_path
):
    first, second = split_randomly(read_arrow(awkward_data, RESPONSES), 2)
    topics = FolderTopics(spark, str(tmp_path / "topics"))

    def run_producer() -> None:
        start_producer(
            spark, str(tmp_path), topics, str(tmp_path / "checkpoint")
        ).awaitTermination()

    add_file(tmp_path, RESPONSES, first)
    with failing_commit("line-status"):
        run_producer()
    add_file(tmp_path, RESPONSES, second)
    run_producer()
    run_producer()
    assert_matches_reference_sql(
        count_messages_per_poll(topics.read()), awkward_data, "producer_stream"
    )


def test_two_producers_can_write_to_same_topics_sequentially(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    for poll in (1, 2):
        add_file(
            tmp_path / str(poll),
            RESPONSES,
            [{"poll_id": poll, "feed": "arrivals", "body": "[{}]"}],
        )
        query = start_producer(
            spark,
            f"{tmp_path}/{poll}",
            topics,
            f"{tmp_path}/checkpoint{poll}",
            every="1 second",
        )
        query.processAllAvailable()
        query.stop()
    assert_rows(
        count_messages_per_poll(topics.read()), [("arrivals", 1, 1), ("arrivals", 2, 1)]
    )


def test_lines_tracked_limits_producer_to_first_listed_lines(spark, tmp_path):
    listing = {"run_id": 1, "feed": "lines", "body": '[{"id": "A"}, {"id": "B"}]'}
    polls = [
        {
            "run_id": 1,
            "poll_id": n,
            "feed": "arrivals",
            "line_id": "AB"[n],
            "body": "[{}]",
        }
        for n in range(2)
    ]
    add_file(tmp_path, RESPONSES, [listing, *polls])
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    start_producer(
        spark, str(tmp_path), topics, str(tmp_path / "checkpoint"), lines_tracked=1
    ).awaitTermination()
    assert_rows(count_messages_per_poll(topics.read()), [("arrivals", 0, 1)])


def test_offsets_are_unique_when_tasks_outnumber_topic_partitions(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path), n_partitions=2)
    publish(make_df(spark, STOPS, [{}] * 100).repartition(9), STOPS, topics)
    keys = set(to_tuples(topics.read(), "partition_id", "message_offset"))
    assert (len(keys), {partition for partition, _ in keys}) == (100, {0, 1})


def test_landing_deduplicates_messages_across_batches_and_restarts(
    spark, awkward_data, tmp_path
):
    landing_dir = tmp_path / "landing"
    first, second = split_randomly(read_arrow(awkward_data, MESSAGES), 2)
    for batch in (first, second, first):
        add_file(tmp_path, MESSAGES, batch)
        messages_df = stream_table(spark, str(tmp_path), MESSAGES)
        start_landing_stream(
            messages_df,
            str(landing_dir),
            str(tmp_path / "checkpoint"),
            records_per_file=5,
        ).awaitTermination()

    assert (
        max(
            file.read_bytes().count(b"\n")
            for file in landing_dir.glob("topics/*/partition=*/*.json")
        )
        == 5
    )
    assert_matches_reference_sql(
        read_lines(spark, str(landing_dir)), awkward_data, "land_topics"
    )


def test_landing_resumes_after_failure_between_topics(spark, awkward_data, tmp_path):
    landing_dir = str(tmp_path / "landing")

    def run_landing_stream() -> None:
        messages_df = stream_table(spark, awkward_data, MESSAGES)
        start_landing_stream(
            messages_df, landing_dir, str(tmp_path / "checkpoint")
        ).awaitTermination()

    def write_one_topic_then_fail(messages_df, *args) -> None:
        write_lines(messages_df.filter("topic = 'arrivals'"), *args)
        raise OSError("stopped for the test")

    with patch.object(lander, "write_lines", write_one_topic_then_fail), pytest.raises(
        Exception, match="stopped"
    ):
        run_landing_stream()
    assert_rows(
        read_lines(spark, landing_dir).select("topic").distinct(), [("arrivals",)]
    )
    run_landing_stream()
    assert_matches_reference_sql(
        read_lines(spark, landing_dir), awkward_data, "land_topics"
    )


def test_audits_pass_on_clean_batches_and_detect_missing_file(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path / "topics"), n_partitions=2)
    landing_dir = str(tmp_path / "landing")
    for batch_id in ("one", "two"):
        publish(
            make_df(spark, STOPS, [{}] * 100).repartition(5), STOPS, topics, batch_id
        )
        start_landing_stream(
            topics.subscribe(),
            landing_dir,
            str(tmp_path / "checkpoint"),
            records_per_file=16,
        ).awaitTermination()

    assert_rows(
        count_deliveries(topics.read()).groupBy().sum("n_messages", "n_missing"),
        [(200, 0)],
    )
    files_df = read_files(list_files(spark, landing_dir), landing_dir)
    assert find_offset_gaps_and_overlaps(files_df).collect() == []
    remaining_df = files_df.filter(
        "file_path != 'topics/stoppoints/partition=1/stoppoints+1+0000000016.json'"
    )
    assert_rows(
        find_offset_gaps_and_overlaps(remaining_df),
        [("stoppoints", 1, 16, 31, "gap", 16)],
    )


def test_lineage_maps_each_landed_line_to_source_message_across_restarts(
    spark, awkward_data, tmp_path
):
    payloads = {offset: "{}" for offset in range(130)} | {
        60: " \t\n",
        61: None,
        70: "two\r\nlines",
    }
    contiguous_batch = [
        dict(zip(MESSAGES.columns, ("arrivals", 99, offset, timestamp_at(0), text)))
        for offset, text in payloads.items()
    ]
    first, second = split_randomly(read_arrow(awkward_data, MESSAGES), 2)
    for batches in ([first, contiguous_batch], [second, first]):
        for batch in batches:
            add_file(tmp_path, MESSAGES, batch)
        lineage = lander.landing_lineage(spark, str(tmp_path), str(tmp_path)).toArrow()

    sent = to_tuples(
        read_arrow(str(tmp_path), MESSAGES),
        "topic",
        "partition_id",
        "message_offset",
        "payload",
    )
    landed = {row for row in sent if row[0] in TOPICS and (row[3] or "").strip()}
    expected = [
        (*key, text.replace("\r", " ").replace("\n", " ")) for *key, text in landed
    ]
    assert_rows(lineage.drop_columns(["file_path", "line_no"]), expected)
    for topic, partition, offset, path, line_no, _ in to_tuples(lineage):
        assert (
            path
            == f"topics/{topic}/partition={partition}/{topic}+{partition}+{offset - line_no + 1:010d}.json"
        )
    assert max(to_tuples(lineage, "line_no")) == (50,)

    findings_df = find_offset_gaps_and_overlaps(
        read_files(list_files(spark, f"{tmp_path}/landing"), f"{tmp_path}/landing")
    )
    assert_rows(
        findings_df.filter("partition_id = 99 or finding = 'overlap'"),
        [("arrivals", 99, 60, 61, "gap", 2)],
    )


def test_line_with_bom_is_landed_but_rejected_by_load_and_audit(spark, tmp_path):
    bom_line = '\ufeff{"id": "a"}'
    file = dict(
        zip(
            LANDED_FILES.columns,
            ("topics/arrivals/partition=0/a.json", "arrivals", 0, 0, timestamp_at(0)),
        )
    )
    message = {
        "topic": "arrivals",
        "partition_id": 0,
        "message_offset": 0,
        "payload": bom_line,
    }
    data_dir = write_tables(
        tmp_path,
        {
            LANDED_FILES: [file | {"file_text": bom_line + '\n{"id": "b"}'}],
            MESSAGES: [message],
        },
    )
    assert_rows(lander.land_topics(spark, data_dir), [("arrivals", 0, bom_line)])
    assert_rows(load_arrivals_history(spark, data_dir).select("id"), [("b",)])
    assert_rows(landing_rejects(spark, data_dir).select("line_text"), [(bom_line,)])


def test_delivery_log_deduplicates_by_partition_and_offset(spark, tmp_path):
    log = DeliveryLog(spark, str(tmp_path))
    seen = set()
    batches = {
        "first": [(0, 0), (0, 0), (0, 63), (0, -1), (0, 2**62)],
        "second": [(0, 63), (1, 63), (0, 64), (0, 31), (0, 32)],
        "third": [(0, offset) for offset in [*range(-2, 130), 2**62, 2**62 + 1]],
    }
    for batch_id, keys in batches.items():
        messages_df = make_df(spark, MESSAGES, [("arrivals", *key) for key in keys])
        log.record(messages_df, batch_id)
        assert_rows(
            log.first_deliveries(messages_df, batch_id).select(
                "partition_id", "message_offset"
            ),
            set(keys) - seen,
        )
        seen.update(keys)


class IngestionHarness:
    """Test harness with a landing directory and a loader whose tables are each seeded with one row."""

    def __init__(self, spark, base_dir: Path):
        self.landing = base_dir / "landing"
        self.loader = Loader(spark, str(base_dir / "warehouse"))
        self.drain = FileLifecycle(self.loader, str(self.landing), str(base_dir))
        self.recovery = QuarantineReplayer(
            self.loader.feeds[ARRIVALS], str(base_dir / "warehouse")
        )
        for feed, feed_loader in self.loader.feeds.items():
            feed_loader.seed(make_df(spark, feed, [("old",)]))

    def land(
        self, feed, name: str, *keys: str, partition: int = 0, extra: str = ""
    ) -> None:
        file = self.landing / f"topics/{feed.topic}/partition={partition}/{name}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            "".join(json.dumps({feed.columns[0]: key}) + "\n" for key in keys) + extra
        )

    def run(self, seconds: int) -> None:
        self.loader.run(str(self.landing), timestamp_at(seconds))

    def keys(self, feed) -> list[str]:
        return sorted(
            key
            for (key,) in to_tuples(
                self.loader.feeds[feed].table.read(), feed.columns[0]
            )
        )

    def waiting(self) -> dict[str, str]:
        return {
            Path(path).stem: location
            for path, _, location in to_tuples(self.drain.waiting_files())
        }

    def retired(self, feed) -> list[str]:
        return sorted(
            Path(path).stem
            for (path,) in to_tuples(
                self.loader.feeds[feed].retired_files.read(), "file_path"
            )
        )


@pytest.fixture
def site(spark, tmp_path) -> IngestionHarness:
    return IngestionHarness(spark, tmp_path)


def test_load_appends_history_replaces_snapshots_and_quarantines_malformed_lines(site):
    # The truncated line is synthetic test data.
    site.land(ARRIVALS, "a", "1", "1", extra='\n{"id": "cut')
    site.land(ARRIVALS, "b", "2", partition=3)
    site.land(STATUSES, "c", "L1")
    site.land(STATUSES, "d", "L2", partition=1)
    site.land(STOPS, "e", extra='{"lat": "north"}')
    site.run(1)
    site.run(2)

    assert [site.keys(feed) for feed in (ARRIVALS, STATUSES, STOPS)] == [
        ["1", "1", "2", "old"],
        ["L1", "L2"],
        ["old"],
    ]
    quarantine_df = site.loader.feeds[ARRIVALS].quarantine.read()
    ((path, problem, line),) = to_tuples(
        quarantine_df, "file_path", "problem", "line_text"
    )
    assert (Path(path).name, problem, line) == ("a.json", "not_object", '{"id": "cut')
    assert_rows(
        site.loader.ledger(),
        [
            (timestamp_at(1), "arrivals", 2, 3, 1, 4),
            (timestamp_at(1), "line-status", 2, 2, 0, 2),
            (timestamp_at(1), "stoppoints", 1, 0, 1, 1),
        ],
    )


def test_load_is_idempotent_after_failure_to_mark_files_processed(site):
    site.land(ARRIVALS, "a", "1", extra="junk")
    with failing_commit("retired_files/arrivals"):
        site.run(1)
    assert (site.keys(ARRIVALS), site.retired(ARRIVALS)) == (["1", "old"], [])

    site.land(ARRIVALS, "b", "2")
    site.run(2)
    assert (site.keys(ARRIVALS), site.retired(ARRIVALS)) == (
        ["1", "2", "old"],
        ["a", "b"],
    )
    assert site.loader.feeds[ARRIVALS].quarantine.read().count() == 1
    assert_rows(
        site.loader.ledger().filter("topic = 'arrivals'"),
        [(timestamp_at(2), "arrivals", 2, 2, 1, 3)],
    )


def test_failed_feed_leaves_table_unchanged_and_does_not_block_other_feeds(site):
    site.land(ARRIVALS, "a", "1")
    site.land(STATUSES, "b", "L1", "L2")
    with failing_commit(f"raw/{STATUSES.name}"):
        site.run(1)
    assert (site.keys(ARRIVALS), site.keys(STATUSES), site.retired(STATUSES)) == (
        ["1", "old"],
        ["old"],
        [],
    )

    site.run(1)
    assert_rows(
        site.loader.ledger(),
        [
            (timestamp_at(1), "arrivals", 1, 1, 0, 2),
            (timestamp_at(1), "line-status", 1, 2, 0, 2),
            (timestamp_at(1), "stoppoints", 0, 0, 0, 1),
        ],
    )


def test_archiving_removes_loaded_files_from_listing_and_retry_is_idempotent(
    spark, site
):
    site.land(ARRIVALS, "a", "1")
    site.land(ARRIVALS, "empty")
    with patch(
        "kerbside.ingest.loader.set_aside", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        site.loader.run(
            str(site.landing), timestamp_at(1), archive_dir=f"{site.landing}/loaded"
        )
    site.land(ARRIVALS, "b", "2")
    site.loader.run(
        str(site.landing), timestamp_at(2), archive_dir=f"{site.landing}/loaded"
    )
    site.land(ARRIVALS, "c", "3")

    assert site.keys(ARRIVALS) == ["1", "2", "old"]
    assert_rows(
        site.loader.ledger().filter("topic = 'arrivals'").select("n_files", "n_loaded"),
        [(2, 1), (1, 1)],
    )
    assert_rows(
        list_files(spark, str(site.landing)).select("file_path"),
        [("topics/arrivals/partition=0/c.json",)],
    )
    assert sorted(file.stem for file in site.landing.glob("loaded/**/*.json")) == [
        "a",
        "b",
        "empty",
    ]


def test_drain_retains_files_of_failed_feed_and_retries_in_next_batch(site, tmp_path):
    site.land(ARRIVALS, "a", "1")
    site.land(STATUSES, "b", "L1")
    site.land(replace(STOPS, topic="road works"), "unknown", "S")
    with failing_commit(f"raw/{STATUSES.name}"):
        site.drain.run(timestamp_at(1))
    site.land(STATUSES, "c", "L2")
    assert site.waiting() == {"b": "processing", "c": "landing", "unknown": "landing"}
    assert (site.keys(ARRIVALS), site.keys(STATUSES)) == (["1", "old"], ["old"])

    site.drain.run(timestamp_at(2))
    assert (site.waiting(), site.keys(STATUSES)) == (
        {"unknown": "landing"},
        ["L1", "L2"],
    )
    assert sorted(file.stem for file in tmp_path.glob("cleared/**/*.json")) == [
        "a",
        "b",
        "c",
    ]


def test_drain_loads_file_once_despite_failed_cleanup_and_redelivery(site):
    site.land(ARRIVALS, "a", "1")
    with patch(
        "kerbside.ingest.loader.set_aside", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        site.drain.run(timestamp_at(1))
    assert site.waiting() == {"a": "processing"}
    site.land(ARRIVALS, "a", "1")
    site.drain.run(timestamp_at(2))
    site.drain.run(timestamp_at(3))
    assert (site.waiting(), site.keys(ARRIVALS)) == ({}, ["1", "old"])


def test_quarantine_replay_nulls_unparseable_fields_and_appends_each_line_once(site):
    # The malformed lines are synthetic test data.
    malformed = '{"id": "2", "timing_read": "noon", "timeToStation": "due", "timeToLive": "", "operationType": 1}\n'
    site.land(ARRIVALS, "a", "1", extra=f"{malformed}\n[]\n{malformed}")
    site.run(1)
    assert site.recovery.still_quarantined().count() == 3
    with failing_commit(f"raw/{ARRIVALS.name}"):
        site.recovery.run()
    site.land(ARRIVALS, "b", extra='{"id": "3", "operationType": 1.5}')
    site.run(2)
    site.recovery.run()
    site.recovery.run()

    assert site.keys(ARRIVALS) == ["1", "2", "2", "3", "old"]
    cleared_fields = "timeToStation,timing_read"
    assert_rows(
        site.recovery.recovered.read().select(
            "line_no", "cleared_fields", "operationType", "timeToStation"
        ),
        [
            (2, cleared_fields, 1, None),
            (4, cleared_fields, 1, None),
            (1, "operationType", None, None),
        ],
    )
    assert_rows(
        site.recovery.still_quarantined().select("line_no", "line_text"), [(3, "[]")]
    )


def test_unpack_archive_preserves_paths_and_content_and_prevents_path_traversal(
    spark, tmp_path
):
    # The malicious paths are synthetic test data.
    partition_dir = "topics/arrivals/partition=0"
    landing_dir = tmp_path / "my landing"
    names = [
        "a+0+1.json",
        "copy (2).json",
        "_hidden.json",
        "..",
        "escaped/x-.json",
        "é-." * 200,
    ]
    paths = [*(f"{partition_dir}/{name}" for name in names), "../../escaped.json", ""]
    files_df = make_df(
        spark,
        LANDED_FILES,
        [(path, "arrivals", 0, 0, timestamp_at(0), path) for path in paths],
    )
    unpack_archive(
        files_df.union(files_df.limit(1).withColumn("topic", lit(".."))),
        str(landing_dir),
    )

    written_files = [file for file in tmp_path.rglob("*") if file.is_file()]
    assert len(written_files) == len(paths) + 1 and all(
        file.is_relative_to(landing_dir / "topics") for file in written_files
    )
    assert (landing_dir / paths[1]).read_text(encoding="utf-8") == paths[1]
    result_df = read_files(list_files(spark, str(landing_dir)), str(landing_dir))
    assert_rows(result_df.select("file_path", "file_text"), zip(paths, paths))


def test_large_file_is_read_in_chunks_split_on_line_boundaries(spark, site):
    site.land(ARRIVALS, "large+0+7", *["x" * 990] * 20_000)
    chunks_df = read_files(list_files(spark, str(site.landing)), str(site.landing))
    assert (
        chunks_df.count() == 3
        and find_offset_gaps_and_overlaps(chunks_df).collect() == []
    )
    assert_rows(
        explode_file_lines(chunks_df).groupBy(length("line_text")).count(),
        [(1000, 20_000)],
    )
    lines_df = read_numbered_lines(
        list_files(spark, str(site.landing)), str(site.landing)
    )
    assert_rows(
        lines_df.select("line_no", "message_offset"),
        [(n + 1, n + 7) for n in range(20_000)],
    )


def test_unpack_archive_limits_batch_size_in_bytes(spark, tmp_path):
    def record_batch_sizes(batches, file_system, root):
        Path(root, "sizes").write_text(json.dumps([batch.nbytes for batch in batches]))

    files_df = spark.range(0, 400, numPartitions=1).selectExpr(
        "'arrivals' as topic",
        "0L as partition_id",
        "string(id) as file_path",
        "repeat('x', 50000) as file_text",
    )
    with patch("kerbside.sources.landing._write_files", record_batch_sizes):
        unpack_archive(files_df, str(tmp_path))
    batch_sizes = json.loads((tmp_path / "sizes").read_text())
    assert sum(batch_sizes) > 20_000_000 and max(batch_sizes) < 3_000_000
