"""Tests for feed latency deduplication and its shuffle cost. All records are synthetic."""

from __future__ import annotations

import random

import pytest

from kerbside.quality.feed_audits import feed_latency, measure_latency
from kerbside.schemas import ARRIVALS, INTEGER, TEXT, TIME
from kerbside.session import narrow_shuffles
from tests.support import (
    add_file,
    assert_matches_reference_sql,
    timestamp_at,
    make_df,
    track_shuffle_write_bytes,
    track_shuffle_read_rows,
    write_tables,
)

SAMPLE_RECORD = {
    "id": "a",
    "timestamp": timestamp_at(9),
    "timing_source": timestamp_at(1),
    "timing_insert": timestamp_at(3),
    "timing_read": timestamp_at(2),
}


def test_deduplicates_only_rows_identical_in_every_column(spark, tmp_path):
    values_by_type = {
        TEXT: [None, "", "x", "X", "x "],
        INTEGER: [None, 0, 1],
        TIME: [None, timestamp_at(5), timestamp_at(5.000001)],
    }
    rows = [
        SAMPLE_RECORD | {field.name: value}
        for field in ARRIVALS.schema
        for value in values_by_type[field.dataType]
    ]
    rows += [
        SAMPLE_RECORD | {"lineId": "ab", "lineName": "c"},
        SAMPLE_RECORD | {"lineId": "a", "lineName": "bc"},
        {},
    ]
    data_dir = write_tables(tmp_path, {ARRIVALS: rows})
    add_file(tmp_path, ARRIVALS, rows)
    assert_matches_reference_sql(
        feed_latency(spark, data_dir), data_dir, "feed_latency"
    )


def test_string_columns_are_not_shuffled(spark):
    rng = random.Random(1)
    raw_df = make_df(
        spark,
        ARRIVALS,
        [SAMPLE_RECORD | {"towards": rng.randbytes(500).hex()} for _ in range(2000)],
    )
    with track_shuffle_write_bytes(spark) as shuffle_bytes:
        assert [row.n_lags for row in measure_latency(raw_df).collect()] == [2000, 2000]
    assert 0 < sum(shuffle_bytes) < 2000 * 100


def test_duplicates_are_removed_before_shuffle(spark):
    raw_df = make_df(spark, ARRIVALS, [SAMPLE_RECORD] * 5000).coalesce(4)
    with track_shuffle_read_rows(spark) as shuffle_row_counts:
        assert [row.n_lags for row in measure_latency(raw_df).collect()] == [1, 1]
    assert 0 < max(shuffle_row_counts) < 10


@pytest.mark.parametrize(
    ("chosen", "within"), [(None, str(16 << 20)), ("1g", str(16 << 20)), ("2m", "2m")]
)
def test_narrow_shuffles_caps_and_restores_advisory_partition_size(
    spark, chosen, within
):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if chosen:
        session.conf.set(config_key, chosen)
    with narrow_shuffles(session):
        assert session.conf.get(config_key) == within
    assert session.conf.get(config_key, None) == chosen
