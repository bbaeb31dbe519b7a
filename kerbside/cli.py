"""The command line: `python -m kerbside --help`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from kerbside.catalog import JOBS
from kerbside.ingest.lander import RECORDS_PER_FILE
from kerbside.plans.chain import Deployment
from kerbside.quality.suite import (
    QualityError,
    enforce_quality,
    check_source_freshness,
    raise_on_failed_checks,
)
from kerbside.session import build_session
from kerbside.sources.topics import KafkaTopics

_MAX_DISPLAY_ROWS = 50


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _create_deployment(spark: SparkSession, args: argparse.Namespace) -> Deployment:
    return Deployment(
        spark, args.home, KafkaTopics(spark, args.kafka) if args.kafka else None
    )


def produce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish captured responses to the three topics."""
    _create_deployment(spark, args).produce(
        args.data, every=args.every, lines_tracked=args.lines_tracked
    )


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the topics' messages as newline-delimited JSON files."""
    _create_deployment(spark, args).land(
        every=args.every, records_per_file=args.records_per_file
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load whatever has landed into the raw tables."""
    deployment = _create_deployment(spark, args)
    deployment.load(args.landing, args.archive)
    deployment.loader.ledger().orderBy(
        ["run_at", "topic"], ascending=[False, True]
    ).show(_MAX_DISPLAY_ROWS, False)


def drain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the landed files aside, load them, and clear those whose load succeeded."""
    _create_deployment(spark, args).drain(args.landing)


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append quarantined arrivals to the history, without their unreadable values."""
    _create_deployment(spark, args).recovery.run()


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Release the marts and write the quality report."""
    _create_deployment(spark, args).build(args.namespace)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Produce, land, load and build in one go."""
    _create_deployment(spark, args).run(args.data)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest build's quality report; exit with 1 if a check failed."""
    stored = _create_deployment(spark, args).quality_report
    if not stored.is_written():
        raise QualityError("nothing has been built yet")
    stored.read().show(_MAX_DISPLAY_ROWS, truncate=False)
    raise_on_failed_checks(stored.read())


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the data tests on the raw tables of a data folder; exit with 1 if one failed."""
    enforce_quality(spark, args.data)


def freshness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rate the age of the raw tables; exit with 1 if one is rated an error."""
    raw = _create_deployment(spark, args).raw_tables()
    ratings = check_source_freshness(
        raw.arrivals, raw.statuses, [args.as_of or datetime.now(timezone.utc)]
    ).collect()
    for rating in ratings:
        print(
            f"{rating.source_table}: {rating.freshness} (age in seconds: {rating.age_seconds})"
        )
    if any(rating.freshness == "error" for rating in ratings):
        raise QualityError("a source is out of date")


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job over a data folder, and show or write its result."""
    result = JOBS[args.name](spark, args.data)
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Bus arrival feeds on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs.")

    options = {}
    for action in (
        job,
        validate,
        produce,
        land,
        load,
        drain,
        recover,
        build,
        run,
        check,
        freshness,
    ):
        options[action] = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options[action].set_defaults(action=action)

    def add(actions, *flags: str, **details) -> None:
        for action in actions:
            options[action].add_argument(*flags, **details)

    on_deployment = [action for action in options if action not in (job, validate)]
    add(
        [job], "name", choices=sorted(JOBS), metavar="NAME", help="see the list command"
    )
    add(
        [job, validate, produce, run],
        "--data",
        required=True,
        help="folder of input tables, each NAME.parquet",
    )
    add([job], "--output", help="new folder for the result")
    add([job], "--format", default="parquet", choices=["parquet", "json", "csv"])
    add(
        on_deployment,
        "--home",
        required=True,
        help="folder that holds the installation's state",
    )
    add(
        on_deployment,
        "--kafka",
        metavar="SERVERS",
        help="keep the topics in Kafka instead of folders",
    )
    add(
        [produce, land],
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "60 seconds" or so',
    )
    add([land], "--records-per-file", type=int, default=RECORDS_PER_FILE)
    add(
        [load, drain],
        "--landing",
        help="load this landing folder instead of the installation's own",
    )
    add(
        [load],
        "--archive",
        action="store_true",
        help="move loaded files to loaded/ in the landing folder",
    )
    add(
        [build],
        "--namespace",
        help="enter the models in this database instead of the current one",
    )
    add(
        [produce],
        "--lines-tracked",
        type=int,
        metavar="N",
        help="publish only the first N lines of each listing",
    )
    add(
        [freshness],
        "--as-of",
        type=_utc_time,
        help="ISO 8601 time of the check; now by default",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in JOBS.items():
            print(f"{name:28}{function.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(), args)
    except QualityError as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0
