"""Reconstruct journeys from calls and derive peak fleet size and route patterns."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from kerbside.functions.text import all_not_null
from kerbside.functions.times import (
    DAY,
    epoch_day_to_date,
    period_number,
    seconds_between,
)
from kerbside.operators.joins import join_dimension
from kerbside.operators.ranking import keep_top_ranked
from kerbside.operators.sequences import with_session_start, with_row_number
from kerbside.service.calls import read_calls
from kerbside.session import narrow_shuffles
from kerbside.sources.scratch import checkpoint

# A working is a vehicle operating a line under one journey number. Journey numbers are reused, so a gap of more
# than MAX_HOP_SECONDS between consecutive calls starts a new journey.
WORKING_KEY = ["vehicle_id", "line_id", "journey_no"]
MAX_HOP_SECONDS = 1800

JOURNEY_KEY = [*WORKING_KEY, "started_at"]
ROUTE_KEY = ["line_id", "direction"]
PATTERN_KEY = [*ROUTE_KEY, "n_stops", "fingerprint"]
STOPS_PER_CHUNK = 256

# Range join bin size: a call is compared with every journey overlapping its block, and journeys are replicated per block.
_CALLS_PER_BLOCK = 64


def _with_leg(calls: DataFrame) -> DataFrame:
    return calls.withColumn("leg", period_number("arrived_at", MAX_HOP_SECONDS))


def _aggregate_legs(calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate each working's calls into half-hour buckets (legs) and sessionise them to add the journey's `started_at`.

    The `first` and `last` call structs include `extra_cols`, which also break ties on arrival time.
    """
    call = struct("arrived_at", *extra_cols)
    legs = (
        _with_leg(calls)
        .groupBy(*WORKING_KEY, "leg")
        .agg(
            F.min(call).alias("first"),
            F.max(call).alias("last"),
            F.count("*").alias("n_calls"),
        )
        .withColumns(
            {"leg_start": col("first.arrived_at"), "leg_end": col("last.arrived_at")}
        )
    )
    return with_session_start(
        legs, WORKING_KEY, ("leg_start", "leg_end"), MAX_HOP_SECONDS, "started_at"
    )


def find_journeys(calls: DataFrame) -> DataFrame:
    """Return one row per journey, with its first and last stop and its run time."""
    endpoints = (
        _aggregate_legs(calls, "call_id", "naptan_id", "direction")
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_calls").alias("n_calls"),
        )
    )
    return endpoints.selectExpr(
        *JOURNEY_KEY,
        "last.arrived_at as ended_at",
        "first.direction",
        "first.naptan_id as first_stop",
        "last.naptan_id as last_stop",
        "n_calls",
    ).withColumn("run_seconds", seconds_between("started_at", "ended_at"))


def daily_peak_concurrency(journeys: DataFrame) -> DataFrame:
    """Compute peak concurrent journeys per line and day, measured at journey starts, and when the peak first occurred.

    Uses a sweep line with +1 at each journey's start and -1 one second after its end. A journey that crosses
    midnight emits another +1 at midnight, so each day is summed independently over at most 86,400 seconds.
    """
    day = col("day")
    start = unix_seconds("started_at")
    end_exclusive = unix_seconds("ended_at") + 1
    intervals = journeys.withColumn(
        "day",
        explode(
            sequence(period_number("started_at", DAY), period_number("ended_at", DAY))
        ),
    ).select(
        "line_id",
        "day",
        when(start >= day * DAY, col("vehicle_id")).alias("starting_vehicle"),
        greatest(start, day * DAY).alias("up"),
        least(end_exclusive, (day + 1) * DAY).alias("down"),
    )
    intervals = checkpoint(intervals)

    keys = ["line_id", "day"]
    peaks = (
        intervals.selectExpr(
            *keys,
            "stack(2, up, 1, starting_vehicle, down, -1, null) as (second, step, vehicle)",
        )
        .groupBy(*keys, "second")
        .agg(F.sum("step").alias("step"), F.count("vehicle").alias("n_starts"))
        .withColumn(
            "under_way", F.sum("step").over(Window.partitionBy(*keys).orderBy("second"))
        )
        .filter("n_starts > 0")
        .groupBy(*keys)
        .agg(
            F.sum("n_starts").alias("n_journeys"),
            F.max("under_way").alias("peak_journeys"),
            timestamp_seconds(
                max_by("second", struct("under_way", -col("second")))
            ).alias("peak_at"),
        )
    )
    vehicle_counts = intervals.groupBy(*keys).agg(
        count_distinct("starting_vehicle").alias("n_vehicles")
    )
    return peaks.join(vehicle_counts, keys).select(
        "line_id",
        epoch_day_to_date(day).alias("service_day"),
        "n_journeys",
        "n_vehicles",
        "peak_journeys",
        "peak_at",
    )


def find_most_common_routes(
    calls: DataFrame, stops_per_chunk: int = STOPS_PER_CHUNK
) -> DataFrame:
    """Return the most common stop sequence per line and direction, with one row per stop.

    Ties are broken by longest sequence, then by sort order. A stuck vehicle can produce a journey of unbounded
    length, so stops are only collected in chunks and full sequences are compared by a 128-bit fingerprint.
    Real routes fit in the first chunk, which is then enough to break any tie.
    """
    chunks = build_stop_chunks(calls, stops_per_chunk)
    top_patterns = select_most_common_patterns(
        distinct_patterns(journey_patterns(chunks, stops_per_chunk)), chunks
    )
    totals = (
        chunks.filter("chunk_no = 0")
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("n_journeys"))
    )
    route_stops = join_dimension(
        chunks, top_patterns.join(totals, ROUTE_KEY), [*ROUTE_KEY, "journey"], hot=True
    ).select("*", posexplode("stops").alias("pos", "naptan_id"))
    stop_no = (col("chunk_no") * stops_per_chunk + col("pos") + 1).cast("int")
    return route_stops.select(
        *ROUTE_KEY, stop_no.alias("stop_no"), "naptan_id", "n_matching", "n_journeys"
    )


def journey_patterns(chunks: DataFrame, stops_per_chunk: int) -> DataFrame:
    """Return each journey with its `PATTERN_KEY` columns and its first chunk of `stops`.

    A partially filled first chunk holds the entire journey, so only the chunks of longer journeys are shuffled.
    """
    hashes = [xxhash64(lit(seed), "chunk_no", "stops") for seed in (1, 2)]
    is_short_journey = (col("chunk_no") == 0) & (size("stops") < stops_per_chunk)
    short_journeys = chunks.filter(is_short_journey).select(
        *ROUTE_KEY,
        "journey",
        size("stops").cast("long").alias("n_stops"),
        array(hashes).alias("fingerprint"),
        "stops",
    )
    long_journeys = (
        chunks.filter(~is_short_journey)
        .groupBy(*ROUTE_KEY, "journey")
        .agg(
            F.sum(size("stops")).alias("n_stops"),
            array(*map(bit_xor, hashes)).alias("fingerprint"),
            min_by("stops", "chunk_no").alias("stops"),
        )
    )
    return short_journeys.unionByName(long_journeys)


def distinct_patterns(journeys: DataFrame) -> DataFrame:
    """Aggregate `journey_patterns` to one row per pattern, with its journey count and a representative `journey`."""
    return journeys.groupBy(*PATTERN_KEY, "stops").agg(
        F.count("*").alias("n_matching"), F.min("journey").alias("journey")
    )


def select_most_common_patterns(patterns: DataFrame, chunks: DataFrame) -> DataFrame:
    """Select the most common of each route's `distinct_patterns`, breaking ties one chunk at a time."""
    order_by = [desc("n_matching"), desc("n_stops"), "stops"]
    for chunk_no in count(1):
        top_patterns = checkpoint(
            keep_top_ranked(patterns, ROUTE_KEY, order_by).drop("stops", "fingerprint")
        )
        if top_patterns.groupBy(*ROUTE_KEY).count().filter("count > 1").isEmpty():
            return top_patterns
        next_chunk = chunks.filter(col("chunk_no") == chunk_no).drop("chunk_no")
        patterns = top_patterns.join(next_chunk, [*ROUTE_KEY, "journey"], "left")


def build_stop_chunks(calls: DataFrame, stops_per_chunk: int) -> DataFrame:
    """Build and checkpoint ordered chunks of stops for each inbound or outbound journey with at least two calls.

    Calls are numbered globally by working and time, so each journey is a contiguous range. A call's row number
    determines its journey and its position in it. The range join uses fixed-size blocks of row numbers to avoid skew.
    """
    order_by = [*WORKING_KEY, "arrived_at", "call_id", "naptan_id", "direction"]
    calls = with_row_number(
        calls.filter(all_not_null(*WORKING_KEY, "arrived_at")).select(order_by),
        order_by,
        "call_no",
    )
    journeys = (
        _aggregate_legs(calls, "call_no", "direction")
        .groupBy(*JOURNEY_KEY)
        .agg(F.min("first").alias("first"), F.sum("n_calls").alias("n_stops"))
        .filter("n_stops >= 2 and first.direction in ('inbound', 'outbound')")
        .selectExpr(
            "line_id",
            "first.direction",
            "struct(vehicle_id, journey_no, started_at) as journey",
            "first.call_no as first_no",
            "first.call_no + n_stops - 1 as last_no",
        )
    )
    blocks = expr(
        f"explode(sequence(first_no div {_CALLS_PER_BLOCK}, last_no div {_CALLS_PER_BLOCK}))"
    )
    stops = calls.selectExpr(
        "call_no", "naptan_id", f"call_no div {_CALLS_PER_BLOCK} as block"
    )
    chunks = (
        join_dimension(stops, journeys.withColumn("block", blocks), "block")
        .filter("call_no between first_no and last_no")
        .withColumn("place", expr("call_no - first_no"))
        .groupBy(
            *ROUTE_KEY, "journey", expr(f"place div {stops_per_chunk} as chunk_no")
        )
        .agg(
            sort_array(collect_list(struct("place", "naptan_id")))["naptan_id"].alias(
                "stops"
            )
        )
    )
    with narrow_shuffles(calls.sparkSession):
        return checkpoint(chunks)


def vehicle_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's journeys."""
    return find_journeys(read_calls(spark, data_dir))


def peak_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of buses running concurrently per line and day."""
    return daily_peak_concurrency(vehicle_journeys(spark, data_dir))


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most common stop sequence per line and direction."""
    return find_most_common_routes(read_calls(spark, data_dir))
