"""Command-line interface for the streaming services and all jobs in the catalog."""

import inspect
import logging
import os
import shlex
import signal
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skygauge.catalog import JOBS, VIEWS
from skygauge.operators.lookup import RequestLimits
from skygauge.operators.windows import Windowing
from skygauge.plans.producer.shared_lookup import fetch_feed_conditions
from skygauge.schemas import WINDOW_STATS_SCHEMA
from skygauge.session import build_session
from skygauge.sources.database import Database, DatabaseTable, KeyedDatabaseTable
from skygauge.sources.location_lists import LocationListError
from skygauge.sources.provider import HttpProvider
from skygauge.sources.snapshots import read_snapshot, list_unreferenced_folders
from skygauge.sources.tables import read_table, read_tables
from skygauge.sources.topics import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    StartingOffsets,
    Topic,
)
from skygauge.streaming.archiving import DeadLetters
from skygauge.streaming.consumer import (
    append_to,
    keyed_table,
    revision_table,
    start_consumer,
    upsert_into,
)
from skygauge.streaming.polling import POLL_INTERVAL_S, Poller, load_pollable_locations
from skygauge.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Sink,
    Trigger,
    processing_time_trigger,
    await_termination,
    running,
)
from skygauge.streaming.service import serve

PASSWORD_VARIABLE = "SKYGAUGE_JDBC_PASSWORD"

_TYPE_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

log = logging.getLogger(__name__)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _topic_options(parser: ArgumentParser) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the broker"
    )
    topic_group.add_argument("--topic-dir", help="a shared folder to use as the topic")
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="name (default: %(default)s)"
    )
    parser.add_argument(
        "--kafka-option", metavar="KEY=VALUE", type=_pair, action="append"
    )


def _build_topic(args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.kafka_option or ()))
    return FolderTopic(args.topic_dir, args.topic)


def _provider_options(parser: ArgumentParser) -> None:
    parser.add_argument("--provider-url", required=True, help="the forecast endpoint")
    parser.add_argument("--request-size", type=int, default=RequestLimits.size)
    parser.add_argument("--concurrency", type=int, default=RequestLimits.concurrency)
    parser.add_argument("--attempts", type=int, default=RequestLimits.attempts)


def _build_request_limits(args: Namespace) -> RequestLimits:
    return RequestLimits(args.request_size, args.concurrency, args.attempts)


def _poller_options(parser: ArgumentParser) -> None:
    _provider_options(parser)
    parser.add_argument(
        "--locations", required=True, help="a JSON list, or a folder of them"
    )
    parser.add_argument(
        "--poller-dir", required=True, help="folder for its checkpoint and rejects"
    )
    parser.add_argument("--interval-s", type=float, default=POLL_INTERVAL_S)
    parser.add_argument(
        "--polls", type=int, help="stop after this many (default: never)"
    )


def _build_poller(spark: SparkSession, args: Namespace) -> Poller:
    locations = load_pollable_locations(spark, args.locations, args.poller_dir)
    provider = HttpProvider(args.provider_url)
    return Poller(
        locations,
        provider,
        _build_topic(args),
        args.poller_dir,
        _build_request_limits(args),
    )


def _consumer_options(parser: ArgumentParser) -> None:
    sink_group = parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument(
        "--jdbc-url", help=f"the password is read from {PASSWORD_VARIABLE}"
    )
    sink_group.add_argument("--table-dir", help="store the averages as Parquet")
    parser.add_argument("--jdbc-user")
    parser.add_argument(
        "--table", default="weather_stats", help="name (default: %(default)s)"
    )
    parser.add_argument(
        "--upsert", action="store_true", help="keep one row per window and place"
    )
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--zone", default=Windowing.zone, help="(default: %(default)s)")
    parser.add_argument("--window-s", type=int, default=Windowing.length_s)
    parser.add_argument("--delay-s", type=int, default=Windowing.delay_s)
    parser.add_argument(
        "--max-ahead-s", type=int, help="skip messages stamped this far ahead"
    )
    parser.add_argument(
        "--dead-letter-dir", help="keep skipped messages; --max-ahead-s needs it"
    )


def _build_windowing(args: Namespace) -> Windowing:
    return Windowing(args.window_s, args.delay_s, args.zone, args.max_ahead_s)


def _build_sink(spark: SparkSession, args: Namespace) -> Sink:
    if args.table_dir:
        if args.upsert:
            return upsert_into(keyed_table(spark, args.table_dir))
        return append_to(revision_table(spark, args.table_dir))
    credentials = {
        "user": args.jdbc_user,
        "password": os.environ.get(PASSWORD_VARIABLE),
    }
    database = Database(
        args.jdbc_url, {key: value for key, value in credentials.items() if value}
    )
    if args.upsert:
        return upsert_into(
            KeyedDatabaseTable(spark, database, args.table, WINDOW_STATS_SCHEMA)
        )
    return append_to(DatabaseTable(spark, database, args.table, WINDOW_STATS_SCHEMA))


@contextmanager
def _record_dead_letters(
    spark: SparkSession, args: Namespace, start: StartingOffsets
) -> Iterator[None]:
    """Run a dead-letter query alongside the consumer to record the messages it skips."""
    if not args.dead_letter_dir:
        if args.max_ahead_s is not None:
            sys.exit(
                "skygauge: --max-ahead-s needs a --dead-letter-dir for what it skips"
            )
        yield
        return
    dlq = DeadLetters(spark, args.dead_letter_dir, args.max_ahead_s)
    with running(
        dlq.start(_build_topic(args).stream(spark, dlq.checkpoint, start))
    ) as query:
        yield
    query.awaitTermination()
    dlq.catch_up(_build_topic(args).stream(spark, dlq.checkpoint, start))


def _pace_options(parser: ArgumentParser) -> None:
    start_help = "where a new checkpoint begins (default: %(default)s)"
    parser.add_argument(
        "--start", choices=("latest", "earliest"), default="latest", help=start_help
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every-s", type=float, default=0, help="seconds between batches"
    )
    trigger_group.add_argument(
        "--catch-up", action="store_true", help="work off the backlog, then stop"
    )


def _build_trigger(args: Namespace) -> Trigger:
    return (
        AVAILABLE_NOW_TRIGGER
        if args.catch_up
        else processing_time_trigger(args.every_s)
    )


def _result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet, not a preview"
    )


def _data_options(parser: ArgumentParser) -> None:
    parser.add_argument("data_dir", help="the folder of input tables")
    _result_options(parser)


def _view_options(parser: ArgumentParser) -> None:
    parser.add_argument("view", choices=VIEWS)
    parser.add_argument(
        "--out-dir", required=True, help="folder for its tables and checkpoint"
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=40)


def _poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the provider for a list of locations, and publish to the topic."""
    _build_poller(spark, args).run(args.interval_s, args.polls)


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the topic and write windowed averages to a table."""
    records = _build_topic(args).stream(spark, args.checkpoint, args.start)
    sink = _build_sink(spark, args)
    with _record_dead_letters(spark, args, args.start):
        await_termination(
            start_consumer(
                records,
                args.checkpoint,
                sink,
                _build_windowing(args),
                _build_trigger(args),
            )
        )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Poll and consume in one application."""
    poller = _build_poller(spark, args)
    sink = _build_sink(spark, args)
    with _record_dead_letters(spark, args, "latest"):
        serve(
            poller,
            sink,
            args.checkpoint,
            _build_windowing(args),
            args.interval_s,
            args.polls,
        )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view of the topic."""
    view = VIEWS[args.view](spark, args.out_dir)
    if args.archive:
        if not hasattr(view, "load_archive"):
            sys.exit(f"skygauge: {args.view} has no use for an archive")
        view.load_archive(read_table(spark, args.archive, "observations"))
    await_termination(
        view.start(
            _build_topic(args).stream(spark, view.checkpoint, args.start),
            _build_trigger(args),
        )
    )


def _show(spark: SparkSession, args: Namespace) -> None:
    """Read a view as of its last batch, whether or not its streaming query is running."""
    _save_or_show(VIEWS[args.view](spark, args.out_dir).read(), args)


def _read(spark: SparkSession, args: Namespace) -> None:
    """Read the current snapshot of a Parquet table that a job upserts into or rewrites."""
    _save_or_show(read_snapshot(spark, args.table_dir), args)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the unreferenced folders of a versioned Parquet table. Nothing is deleted."""
    for folder in list_unreferenced_folders(spark, args.table_dir):
        print(folder)


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Fetch the current conditions for all feeds, with one lookup per distinct coordinate."""
    tables = read_tables(spark, args.data_dir, "feed_locations", "locations")
    _save_or_show(
        fetch_feed_conditions(
            *tables, HttpProvider(args.provider_url), _build_request_limits(args)
        ),
        args,
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run one job on a folder of tables."""
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    _save_or_show(args.job(spark, args.data_dir, **job_kwargs), args)


def _add_subcommand(
    subparsers, func: Callable, *option_adders: Callable
) -> ArgumentParser:
    """Add a subcommand named after ``func``, using its docstring as the help text."""
    docstring = inspect.getdoc(func)
    name = func.__name__.lstrip("_")
    parser = subparsers.add_parser(
        name, help=docstring.partition("\n")[0], description=docstring
    )
    for add_options in option_adders:
        add_options(parser)
    return parser


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="skygauge",
        description="Weather observations on Apache Spark.",
        epilog="@FILE stands for the options in a file.",
        fromfile_prefix_chars="@",
    )
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument("--conf", metavar="KEY=VALUE", type=_pair, action="append")
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(action: Callable, *option_adders: Callable) -> ArgumentParser:
        subparser = _add_subcommand(commands, action, *option_adders)
        subparser.set_defaults(action=action)
        return subparser

    add_command(_serve, _poller_options, _topic_options, _consumer_options)
    add_command(_poll, _poller_options, _topic_options)
    add_command(_consume, _topic_options, _consumer_options, _pace_options)
    follow = add_command(_follow, _view_options, _topic_options, _pace_options)
    follow.add_argument(
        "--archive", metavar="DATA_DIR", help="observations to start the view from"
    )
    follow.set_defaults(start="earliest")
    add_command(_show, _view_options, _result_options)
    add_command(_read, _result_options).add_argument("table_dir")
    add_command(_unused).add_argument("table_dir")
    add_command(_lookup, _data_options, _provider_options)

    job_subparsers = add_command(_run).add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = _add_subcommand(job_subparsers, job, _data_options)
        subparser.set_defaults(job=job)
        for param in _get_job_parameters(job):
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_TYPE_PARSERS.get(param.annotation, str),
                default=param.default,
                help="(default: %(default)s)",
            )
    return parser


def _interrupt_on_signals() -> None:
    """Raise ``KeyboardInterrupt`` on SIGINT and SIGTERM so that queries are stopped on exit.

    It must be this exception: Py4J aborts a blocking call only on ``KeyboardInterrupt``. Otherwise
    the call to stop the query would wait behind the blocked call indefinitely.
    """
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    logging.root.addFilter(
        lambda record: "KeyboardInterrupt" not in record.getMessage()
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skygauge").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf or ()))
    _interrupt_on_signals()
    try:
        args.action(spark, args)
    except LocationListError as error:
        sys.exit(f"skygauge: {error}")
    except KeyboardInterrupt:
        log.info("stopped on request")
        sys.exit(128 + signal.SIGINT)
