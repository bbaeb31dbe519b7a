"""Cluster stops by hourly arrival profile and forecast each line's arrivals for the next two days."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    struct,
    sum_distinct,
    timestamp_seconds,
    transform,
    try_divide,
    zeroifnull,
)

from kerbside.functions.numbers import floor_div
from kerbside.functions.text import all_non_empty, all_not_null
from kerbside.functions.times import HOUR, period_number, utc_hour_of_day
from kerbside.learning import DEFAULT_CUTOFF
from kerbside.sources.scratch import checkpoint
from kerbside.warehouse.staging import stg_arrivals

HOURS_PER_DAY = 24


def _sum_by_hour_of_day(value_expr: str) -> Column:
    """Return an aggregate that sums `value_expr` into an array with one entry per `hour_of_day`."""
    sums = (
        f"sum(if(hour_of_day = {hour}, {value_expr}, 0))"
        for hour in range(HOURS_PER_DAY)
    )
    return expr(f"array({', '.join(sums)})")


def cluster_profiles(arrivals: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Cluster stops with k-means on the fraction of their arrivals in each hour of the day."""
    stop_profiles = checkpoint(
        arrivals.filter(all_not_null("expected_arrival") & all_non_empty("naptan_id"))
        .withColumn("hour_of_day", utc_hour_of_day("expected_arrival"))
        .groupBy("naptan_id")
        .agg(
            F.count("*").alias("num_arrivals"), _sum_by_hour_of_day("1").alias("counts")
        )
        .withColumn(
            "peak_hour", (array_position("counts", array_max("counts")) - 1).cast("int")
        )
        .withColumn(
            "profile",
            array_to_vector(
                transform("counts", lambda count: count / col("num_arrivals"))
            ),
        )
    )
    # Cap k because MLlib fails when it exceeds the number of distinct points.
    k = stop_profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        clustered = stop_profiles.withColumn("cluster_no", lit(0))
    else:
        kmeans = KMeans(
            featuresCol="profile",
            predictionCol="cluster_no",
            k=k,
            seed=seed,
            maxIter=100,
            tol=1e-3,
        )
        clustered = kmeans.fit(stop_profiles).transform(stop_profiles)
    return clustered.select("naptan_id", "num_arrivals", "peak_hour", "cluster_no")


def forecast_hourly_arrivals(
    arrivals: DataFrame,
    cut: datetime,
    n_hours: int = 48,
    half_life_days: float = 14.0,
    prior_days: float = 0.75,
) -> DataFrame:
    """Return actual and forecast hourly arrivals per line from the cutoff onward, training on earlier data.

    The forecast is the line's exponentially weighted mean for that hour of the day. It is shrunk toward the
    network-wide hourly profile, which acts as a prior with the weight of `prior_days` days of observations.
    """
    cutoff_hour = int(cut.timestamp()) // HOUR
    hour = col("hour")
    hourly_counts = checkpoint(
        arrivals.filter(all_not_null("expected_arrival") & all_non_empty("line_id"))
        .groupBy("line_id", period_number("expected_arrival", HOUR).alias("hour"))
        .agg(F.count("*").alias("num_arrivals"))
    )
    age_days = floor_div(cutoff_hour - 1 - hour, HOURS_PER_DAY)
    hour_of_day = pmod(hour, lit(HOURS_PER_DAY)).cast("int")
    history = (
        hourly_counts.filter(hour < cutoff_hour)
        .withColumns(
            {
                "hour_of_day": hour_of_day,
                "weight": F.pow(0.5, age_days / half_life_days),
            }
        )
        .withColumn("amount", col("weight") * col("num_arrivals"))
    )
    agg_exprs = [
        _sum_by_hour_of_day("amount").alias("hourly"),
        F.sum("amount").alias("total"),
    ]
    # Each day has a unique weight, so summing distinct weights gives the weighted number of observed days.
    network_totals = history.select(
        struct(*agg_exprs, sum_distinct("weight").alias("days"))
    ).scalar()

    n_days = col("network.days")
    hourly_share = try_divide(get("network.hourly", hour_of_day), col("network.total"))
    prior_mean = zeroifnull(try_divide("total", n_days) * hourly_share)
    forecasts = (
        history.groupBy("line_id")
        .agg(*agg_exprs)
        .withColumn("network", network_totals)
        .withColumn(
            "hour",
            explode(
                sequence(lit(cutoff_hour).cast("long"), lit(cutoff_hour + n_hours - 1))
            ),
        )
        .select(
            "line_id",
            "hour",
            (
                (get("hourly", hour_of_day) + prior_days * prior_mean)
                / (n_days + prior_days)
            ).alias("forecast_arrivals"),
        )
    )
    return forecasts.join(hourly_counts, ["line_id", "hour"], "left").select(
        "line_id",
        timestamp_seconds(hour * HOUR).alias("hour_start"),
        zeroifnull("num_arrivals").alias("num_arrivals"),
        "forecast_arrivals",
    )


def cluster_stop_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops by hourly arrival profile, for example into morning, evening and night stops."""
    return cluster_profiles(
        stg_arrivals(spark, data_dir, "naptan_id", "expected_arrival")
    )


def forecast_line_arrivals(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return actual and forecast hourly arrivals per line for the two days starting at the cutoff."""
    return forecast_hourly_arrivals(
        stg_arrivals(spark, data_dir, "line_id", "expected_arrival"), cut
    )
