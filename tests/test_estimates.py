"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from kerbside.reports import estimates
from kerbside.schemas import ARRIVALS
from kerbside.sources.inputs import read_table
from tests.support import timestamp_at, make_df, run_sql, to_tuples


@pytest.fixture(params=["large_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_per_hour_day_and_overall(spark, data):
    exact = run_sql(
        data,
        """SELECT grain, period_start, count(*), count(DISTINCT nullif(id, '')),
                  count(DISTINCT nullif(vehicleId, '')), count(DISTINCT nullif(naptanId, ''))
           FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                        unnest([date_trunc('hour', timestamp), date_trunc('day', timestamp), NULL]) AS period_start
                 FROM arrivals_native WHERE timestamp IS NOT NULL)
           GROUP BY ALL""",
    )
    estimated = {
        row[:3]: row[3:]
        for row in to_tuples(estimates.approx_active_counts(spark, data))
    }
    assert estimated == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in to_tuples(exact)
    }


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    waits_sql = """SELECT lineId, list_sort(list(timeToStation))
               FROM arrivals_native WHERE timeToStation IS NOT NULL GROUP BY lineId"""
    exact = dict(to_tuples(run_sql(data, waits_sql)))
    estimated = to_tuples(estimates.approx_wait_quantiles(spark, data))
    assert {line: n for line, n, *_ in estimated} == {
        line: len(values) for line, values in exact.items()
    }
    for line, n, *quantiles in estimated:
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(exact[line], value) + 1
            max_rank = bisect_right(exact[line], value)
            assert min_rank <= max_rank
            assert (
                min_rank - 1 - 0.005 * n <= probability * n <= max_rank + 1 + 0.005 * n
            )


def test_frequent_stations(spark, data):
    counts_sql = "SELECT stationName, count(*) FROM arrivals_native WHERE stationName <> '' GROUP BY stationName"
    exact = dict(to_tuples(run_sql(data, counts_sql)))
    total = sum(exact.values())
    estimated = to_tuples(estimates.approx_frequent_stations(spark, data))
    assert {name for name, n in exact.items() if n >= 0.005 * total} <= {
        name for name, _, _ in estimated
    }
    for name, estimated_rows, total_rows in estimated:
        assert total_rows == total
        assert exact[name] >= 0.004 * total
        assert estimated_rows == pytest.approx(exact[name], abs=0.001 * total)


def test_frequent_stations_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """case when id % 3 = 0 then 'hot' when id % 600 in (1, 2, 4) then 'just in'
                    when id % 768 in (5, 7, 8) then 'just out' else string(id) end as stationName"""
    result_df = estimates.estimate_frequent_stations(
        spark.range(0, 600_000, numPartitions=100).selectExpr(name_expr)
    )
    estimated = dict(to_tuples(result_df, "station_name", "estimated_rows"))
    assert estimated == pytest.approx({"hot": 200_000, "just in": 3000}, abs=600)


def test_rolling_vehicle_counts_from_sketches_of_overlapping_loads(
    spark, data, tmp_path
):
    exact = run_sql(
        data,
        """WITH seen AS (SELECT DISTINCT stationName, timestamp::DATE AS day, vehicleId FROM arrivals_native
                         WHERE timestamp IS NOT NULL AND stationName <> '' AND vehicleId <> '')
           SELECT stationName, own.day, count(DISTINCT seen.day),
                  count(DISTINCT vehicleId) FILTER (seen.day = own.day), count(DISTINCT vehicleId)
           FROM (SELECT DISTINCT stationName, day FROM seen) AS own JOIN seen USING (stationName)
           WHERE own.day - seen.day BETWEEN 0 AND 6 GROUP BY ALL""",
    )
    estimates.VehicleSketches(spark, str(tmp_path)).add(
        read_table(spark, data, ARRIVALS).filter("lineId = 'x1'")
    )
    estimated = {
        row[:3]: row[3:]
        for row in to_tuples(
            estimates.approx_rolling_vehicles(spark, data, str(tmp_path))
        )
    }
    assert estimated == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=1) for row in to_tuples(exact)
    }


def test_day_expires_from_rolling_window_after_seven_days(spark, tmp_path):
    rows = [
        {
            "stationName": "Oak",
            "vehicleId": f"V{day}",
            "timestamp": timestamp_at(day * 86400),
        }
        for day in (0, 6, 7, 14)
    ]
    sketches = estimates.VehicleSketches(spark, str(tmp_path))
    sketches.add(make_df(spark, ARRIVALS, rows))
    rolling_df = sketches.rolling_week().orderBy("feed_day")
    assert to_tuples(rolling_df, "n_days", "vehicles_1d", "vehicles_7d") == [
        (1, 1, 1),
        (2, 1, 2),
        (2, 1, 2),
        (1, 1, 1),
    ]
