"""Run the jobs and reports of the polling app from a scheduler or a shell."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from pollscope.functions.times import get_run_day
from pollscope.plans.categories import build_question_labels
from pollscope.plans.daily import run_daily_jobs
from pollscope.plans.incremental import (
    append_signups,
    backfill_metrics,
    merge_vote_points,
    metrics_by_day_table,
    publish_metrics_by_day,
)
from pollscope.plans.staging import describe_catalogue, stage_sources
from pollscope.plans.users import build_user_profiles
from pollscope.queries import all_queries
from pollscope.session import build_session
from pollscope.sources import Exports, Warehouse
from pollscope.streaming import activity, points
from pollscope.streaming.landing import LandingZone

STREAMS = {
    "point_ingest": points.start_point_ingest,
    "vote_points": points.start_vote_points,
    "user_counters": activity.start_user_counters,
    "hourly_votes": activity.start_hourly_votes,
    "category_rates": activity.start_category_rates,
}

_VALUE_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Publish the five daily tables, resuming an interrupted run if there is one."""
    warehouse = Warehouse(spark, args.target, args.database)
    run_daily_jobs(
        Exports(spark, args.source), warehouse, args.run_day, rebuild=args.rebuild
    )


def _run_staging(spark: SparkSession, args: Namespace) -> None:
    """Load every export into a staging table, overwriting existing data."""
    stage_sources(
        Exports(spark, args.source), Warehouse(spark, args.target, args.database)
    )
    describe_catalogue(spark, args.database).show()


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the votes and point transactions since the last run into the vote-point table."""
    merge_vote_points(
        Exports(spark, args.source), Warehouse(spark, args.target), args.run_day
    )


def _run_append(spark: SparkSession, args: Namespace) -> None:
    """Append signups that have not been loaded yet."""
    append_signups(
        build_user_profiles(Exports(spark, args.source)),
        Warehouse(spark, args.target),
        args.run_day,
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range of the daily question metrics; the first run does a full load."""
    exports = Exports(spark, args.source)
    warehouse = Warehouse(spark, args.target)
    if metrics_by_day_table(warehouse).last_label() is None:
        publish_metrics_by_day(exports, warehouse, args.run_day)
    else:
        backfill_metrics(
            exports, warehouse, args.first_day, args.last_day, args.run_day
        )


def _parse_query_parameters(
    query: Callable[..., object], args: Namespace
) -> dict[str, object]:
    """Parse ``--set`` values into their annotated types, including ``target`` if the query accepts it."""
    declared_params = inspect.signature(query).parameters
    query_kwargs = {"target": args.target} if "target" in declared_params else {}
    for setting in args.set:
        name, _, raw_value = setting.partition("=")
        if (
            name not in declared_params
            or declared_params[name].annotation not in _VALUE_PARSERS
        ):
            raise SystemExit(
                f"{args.name} has no parameter {name} that can be set here."
            )
        query_kwargs[name] = _VALUE_PARSERS[declared_params[name].annotation](raw_value)
    return query_kwargs


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one query and show or save its result."""
    query = all_queries()[args.name]
    result_df = query(spark, args.source, **_parse_query_parameters(query, args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from new files in the landing zone."""
    stream_args = [
        LandingZone(spark, args.landing, interval=args.interval),
        Warehouse(spark, args.target),
    ]
    if args.name == "category_rates":
        if not args.source:
            raise SystemExit(
                "category_rates needs --source for the questions and topics."
            )
        stream_args.append(build_question_labels(Exports(spark, args.source)))
    STREAMS[args.name](*stream_args).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pollscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and what each is for.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--source", required=name != "stream", help="folder of the app's exports"
        )
        subparser.add_argument(
            "--target", required=name != "query", help="folder of the published tables"
        )
        return subparser

    def add_dated_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        today = get_run_day(datetime.now(timezone.utc))
        subparser.add_argument(
            "--run-day",
            type=date.fromisoformat,
            default=today,
            help="default: today in Seoul",
        )
        return subparser

    daily = add_dated_command("daily", _run_daily)
    daily.add_argument(
        "--database", help="also enter the tables in this database of Spark's catalogue"
    )
    daily.add_argument(
        "--rebuild",
        action="store_true",
        help="redo tables that the run day already has",
    )
    add_command("stage", _run_staging).add_argument(
        "--database", default="staging", help="database for the staging tables"
    )
    add_dated_command("merge", _run_merge)
    add_dated_command("append", _run_append)
    backfill = add_dated_command("backfill", _run_backfill)
    backfill.add_argument("--first-day", type=date.fromisoformat, required=True)
    backfill.add_argument("--last-day", type=date.fromisoformat, required=True)

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="such as size=20",
    )
    query.add_argument("--output", help="new folder to write the result to as Parquet")
    query.add_argument("--rows", type=int, default=50, help="how many rows to show")

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of arriving files per table",
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pollscope").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
