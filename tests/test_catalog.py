"""Tests for registering models in the catalog and querying them by name."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from kerbside.ingest.loader import Loader
from kerbside.plans.release import MartReleases, catalog_models
from kerbside.schemas import ARRIVALS, STOPS
from kerbside.sources.catalog_tables import (
    CatalogTable,
    full_name,
    register_external_table,
)
from kerbside.warehouse.staging import read_raw_tables, stage_arrivals, staging_query
from tests.support import assert_rows, timestamp_at, make_df


def test_fact_table_is_only_mart_that_scans_staged_arrivals(
    spark, small_data, tmp_path
):
    with patch.object(
        MartReleases, "store", autospec=True, side_effect=MartReleases.store
    ) as store_spy:
        MartReleases(spark, str(tmp_path)).build(read_raw_tables(spark, small_data))
    written_models = [
        model for call in store_spy.call_args_list for model in call.args[1].items()
    ]
    assert len(written_models) == 10
    assert [
        name for name, df in written_models if "/stg_arrivals/" in str(df.inputFiles())
    ] == ["fct_arrivals"]


def test_staged_arrivals_count_reads_only_id_column(spark, tmp_path, capsys):
    rows = [
        {"id": key, "timing_read": ts}
        for key in ("a", None)
        for ts in (timestamp_at(2), timestamp_at(1))
    ] + [{"id": "a"}]
    history = CatalogTable(spark, str(tmp_path), ARRIVALS.schema)
    history.append(make_df(spark, ARRIVALS, rows))
    history.enter("default.counted")
    staged_df = spark.sql(staging_query(ARRIVALS, "default.counted"))
    assert_rows(staged_df, stage_arrivals(history.read()))
    staged_df.groupBy().count().explain("formatted")
    assert re.findall("ReadSchema: (.*)", capsys.readouterr().out) == [
        "struct<id:string>"
    ]
    assert staged_df.count() == 2


def test_reader_sees_commits_from_another_session_without_refresh(spark, tmp_path):
    path = str(tmp_path / "it's here")
    reader = spark.newSession()
    CatalogTable(spark, path, "n int").enter("default.followed")
    writer = CatalogTable(spark.newSession(), path, "n int")
    assert reader.table("followed").collect() == []
    steps = [
        (writer.append, [0]),
        (writer.append, [0, 1]),
        (writer.replace, [2]),
        (writer.append, [2, 3]),
    ]
    for n, (write, expected) in enumerate(steps):
        write(make_df(spark, "n int", [(n,)]))
        assert_rows(reader.sql("SELECT n FROM followed"), zip(expected))


def test_append_does_not_overwrite_reassigned_catalog_entry(spark, tmp_path):
    old_table, new_table = (
        CatalogTable(spark, str(tmp_path / name), "n int")
        for name in ("former", "present")
    )
    for n, table in enumerate([old_table, new_table]):
        table.append(make_df(spark, "n int", [(n,)]))
        table.enter("default.handed_on")
    old_table.append(make_df(spark, "n int", [(2,)]))
    assert_rows(spark.sql("SELECT n FROM handed_on"), [(1,)])
    assert_rows(old_table.read(), [(0,), (2,)])


def test_resumed_load_retries_failed_catalog_update(spark, tmp_path):
    loader = Loader(spark, str(tmp_path))
    file = tmp_path / "topics/stoppoints/partition=0/a.json"
    loader.tables()[STOPS].enter("default.resumed")
    file.parent.mkdir(parents=True)
    file.write_text('{"naptanId": "S"}')
    with patch.object(
        CatalogTable, "update_entries", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        loader.run(str(tmp_path), feeds=[STOPS])
    loader.run(str(tmp_path), feeds=[STOPS])
    assert_rows(spark.sql("SELECT naptanId FROM resumed"), [("S",)])


def test_rejects_managed_table_replacement_and_sql_injection_in_names(spark, tmp_path):
    spark.range(1).write.saveAsTable("owned")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, "owned", str(tmp_path), STOPS.schema)
    with pytest.raises(ValueError, match="not an external table"):
        CatalogTable(spark, str(tmp_path), "n int").enter("default.owned")
    with pytest.raises(ValueError, match="only letters"):
        full_name(spark, "a; b", "c")
    assert spark.table("owned").count() == 1
