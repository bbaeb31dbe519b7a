"""End-to-end CLI tests, from API responses to validated marts."""

from __future__ import annotations

from kerbside.catalog import JOBS
from kerbside.cli import main
from kerbside.plans.chain import Deployment
from kerbside.schemas import TOPICS
from tests.support import assert_matches_reference_sql, assert_rows, failing_commit


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_validate_exits_nonzero_on_failed_checks(spark, awkward_data, empty_data):
    assert main(["validate", "--data", awkward_data], spark) == 1
    assert main(["validate", "--data", empty_data], spark) == 0


def test_pipeline_resumes_after_failure_and_reports_data_quality_errors(
    spark, awkward_data, tmp_path, capsys
):
    def run_cli(*args: str) -> int:
        return main([*args, "--home", str(tmp_path)], spark)

    assert run_cli("check") == 1
    with failing_commit("retired_files/arrivals"):
        run_cli("run", "--data", awkward_data)
    assert run_cli("run", "--data", awkward_data) == 0

    deployment = Deployment(spark, str(tmp_path))
    assert_matches_reference_sql(
        deployment.marts.read("fct_arrivals"), awkward_data, "feeds_to_marts"
    )
    ledger_df = deployment.loader.ledger().filter("n_files > 0")
    assert ledger_df.count() == len(TOPICS)
    sent_counts_df = deployment.topics.read().groupBy("topic").count()
    assert_rows(
        ledger_df.selectExpr("topic", "table_rows + n_rejected"), sent_counts_df
    )

    assert run_cli("check") == 1
    assert "stg_arrivals.direction accepted_values" in capsys.readouterr().err
    assert run_cli("freshness", "--as-of", "2026-03-06") == 0
    assert run_cli("freshness", "--as-of", "2026-04-01T00:00:00+01:00") == 1
