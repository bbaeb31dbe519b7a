"""Check that each job with reference SQL matches it exactly on sample, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside.catalog import JOBS
from kerbside.sql_statements import statement_names
from tests.support import assert_matches_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in statement_names()]
CASES = [
    (dataset, name)
    for name in JOBS_WITH_REFERENCE_SQL
    for dataset in ("small_data", "awkward_data", "empty_data")
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single job on so little data underutilises the cores."""

    def compare_with_reference(data_dir: str, job_name: str) -> None:
        assert_matches_reference_sql(
            JOBS[job_name](spark.newSession(), data_dir), data_dir, job_name
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(
            compare_with_reference, request.getfixturevalue(case["data"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS if name not in (*JOBS_WITH_REFERENCE_SQL, "catalog_models")],
)
def test_job_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_data, name
):
    assert JOBS[name](spark, empty_data).collect() == []


def test_catalog_lists_every_model_at_every_stage_for_empty_tables(spark, empty_data):
    rows = JOBS["catalog_models"](spark, empty_data).collect()
    assert len({(row.stage, row.model) for row in rows}) == 30
    assert [row.n_rows for row in rows] == [0] * 30
