"""Command-line interface. Run ``python -m depotflow``, or pass ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from depotflow.operators.days import FIRST_REPORT_DAY, collect_days, date_spine
from depotflow.plans.backfill import Backfill
from depotflow.plans.export import export_tables
from depotflow.plans.nightly import FEED_LOADS, TABLE_BY_LOAD, NightlyRun
from depotflow.plans.scorecard import SCORECARD, refresh_scorecard
from depotflow.queries.catalog import get_all_queries
from depotflow.schemas import TABLES
from depotflow.session import build_session
from depotflow.sinks.database import Database
from depotflow.sinks.partitions import PartitionPeriod
from depotflow.sinks.warehouse import Warehouse
from depotflow.sources.extracts import CSV_WRITE_OPTIONS, scan_daily_feed
from depotflow.sources.tables import scan_table
from depotflow.streaming.jobs import STREAM_JOBS, STREAM_TABLES, watch_input

EXPORTABLE = {spec.name: spec for spec in (*TABLES, *STREAM_TABLES, SCORECARD)}
SOURCE_HELP = "a warehouse, a folder of <table>.parquet exports, or a connection string that starts with jdbc:"

# Parsers for feed options with non-string values.
FEED_OPTION_TYPES = {
    "start": date.fromisoformat,
    "end": date.fromisoformat,
    "force": json.loads,
    "strict": json.loads,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("depotflow").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    args.command(args)


def build_parser() -> argparse.ArgumentParser:
    write_options = argparse.ArgumentParser(add_help=False)
    write_options.add_argument(
        "--warehouse",
        required=True,
        help="shared folder for tables, quarantines and progress",
    )
    write_options.add_argument(
        "--period",
        type=PartitionPeriod,
        choices=list(PartitionPeriod),
        default="day",
        help="partitions of new tables",
    )
    write_options.add_argument(
        "--format",
        default="parquet",
        help="file format of the daily extracts (%(default)s)",
    )

    date_options = argparse.ArgumentParser(add_help=False)
    date_options.add_argument(
        "--start",
        type=date.fromisoformat,
        default=FIRST_REPORT_DAY,
        help="first day (%(default)s)",
    )
    date_options.add_argument(
        "--end", type=date.fromisoformat, help="last day, included (yesterday)"
    )

    database_options = argparse.ArgumentParser(add_help=False)
    database_options.add_argument(
        "--database-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE[.COLUMN]", "NAME"),
        help="what the database calls a table or a column; may be repeated",
    )

    parser = argparse.ArgumentParser(
        prog="depotflow", description="Load and report on bus and ferry operating data."
    )
    parser.add_argument(
        "--quiet", action="store_true", help="do not log each job's progress"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, error=subparser.error)
        return subparser

    load_parser = add_command(
        "load", _load, write_options, date_options, database_options
    )
    load_parser.add_argument(
        "--database-url",
        help="JDBC connection string of a database to keep the tables in",
    )
    for name, spec in TABLE_BY_LOAD.items():
        load_parser.add_argument(
            f"--{name}",
            metavar="PATH",
            help=f"load {spec.name} from this file or folder",
        )
    load_parser.add_argument(
        "--force",
        action="store_true",
        help="also reload the days that the tables already have",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on unfit input instead of quarantining it",
    )
    load_parser.add_argument(
        "--fail-on-repeats",
        action="store_true",
        help="fail on a repeated or stored dispatch key",
    )
    load_parser.add_argument(
        "--feed-option",
        nargs=3,
        action="append",
        default=[],
        metavar=("FEED", "NAME", "VALUE"),
        help="start, end, force, file_format or an option of Spark's reader, for one feed; may be repeated",
    )
    load_parser.add_argument(
        "--run-id", help="name of this run; repeat it to resume a run that was stopped"
    )

    backfill_parser = add_command(
        "backfill", _run_backfill, write_options, date_options
    )
    backfill_parser.add_argument("feed", choices=FEED_LOADS)
    backfill_parser.add_argument("path", help="folder of the feed's daily extracts")

    stream_parser = add_command("stream", _run_stream, write_options)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "folders",
        nargs="+",
        help="for each of the job's inputs, the folder in which it lands",
    )
    stream_parser.add_argument(
        "--every", help='keep running, with a batch every so often, such as "5 minutes"'
    )

    query_parser = add_command("query", _run_query, database_options)
    query_parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of the names that `list` prints",
    )
    query_parser.add_argument("source", help=SOURCE_HELP)
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; otherwise a preview is printed",
    )

    export_parser = add_command("export", _export_table, database_options)
    export_parser.add_argument("table", choices=EXPORTABLE)
    export_parser.add_argument("source", help=SOURCE_HELP)
    export_parser.add_argument("output", help="new folder for the files")
    export_parser.add_argument(
        "--format", default="parquet", help="file format (%(default)s)"
    )

    copy_parser = add_command("copy-database", _copy_database, database_options)
    copy_parser.add_argument("url", help="JDBC connection string")
    copy_parser.add_argument("warehouse", help="folder whose tables are replaced")
    copy_parser.add_argument(
        "--table", choices=[spec.name for spec in TABLES], help="copy only this table"
    )

    add_command("scorecard", _refresh_scorecard).add_argument("warehouse")
    add_command("list", _list_queries)
    return parser


def _load(args: argparse.Namespace) -> None:
    """Run one or more of the six load jobs."""
    input_paths = {
        name: getattr(args, name) for name in TABLE_BY_LOAD if getattr(args, name)
    }
    if not input_paths:
        args.error("give the path of at least one load")
    database = (
        Database(args.database_url, dict(args.database_name))
        if args.database_url
        else None
    )
    warehouse = Warehouse(build_session(), args.warehouse, args.period, database)
    options = {"dispatch": {"fail_on_repeats": args.fail_on_repeats}}
    for feed, name, value in args.feed_option:
        if feed not in FEED_LOADS:
            args.error(f"the feeds are {list(FEED_LOADS)}, not {feed}")
        options.setdefault(feed, {})[name] = FEED_OPTION_TYPES.get(name, str)(value)
    run_kwargs = {"run_id": args.run_id} if args.run_id else {}
    job = NightlyRun(
        warehouse,
        args.start,
        args.end,
        args.force,
        args.strict,
        args.format,
        options,
        **run_kwargs,
    )
    _preview(job.run(input_paths))


def _run_backfill(args: argparse.Namespace) -> None:
    """Backfill a feed, newest first, resuming where the last backfill stopped."""
    spark = build_session()
    feed = FEED_LOADS[args.feed]
    days = collect_days(date_spine(spark, args.start, args.end))
    lines = scan_daily_feed(spark, args.path, feed.lines, days, args.format)
    backfill = Backfill(Warehouse(spark, args.warehouse, args.period), feed, lines)
    backfill.run()
    _preview(backfill.account())


def _run_stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAM_JOBS[args.job]
    if len(args.folders) != len(job.inputs):
        args.error(
            f"give one folder for each of {[schema.name for schema in job.inputs]}"
        )
    spark = build_session()
    streams = (
        watch_input(spark, folder, schema, args.format)
        for folder, schema in zip(args.folders, job.inputs)
    )
    job.start(
        Warehouse(spark, args.warehouse, args.period), *streams, every=args.every
    ).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    """Run a report, an audit, a model or a dry run of a load."""
    result_df = get_all_queries()[args.name](build_session(), _resolve_source(args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _preview(result_df)


def _export_table(args: argparse.Namespace) -> None:
    """Export a table's current snapshot as plain files for use by other tools."""
    df = scan_table(build_session(), _resolve_source(args), EXPORTABLE[args.table])
    df.write.save(
        args.output, args.format, **(CSV_WRITE_OPTIONS if args.format == "csv" else {})
    )


def _copy_database(args: argparse.Namespace) -> None:
    """Overwrite warehouse tables from a database and profile each column written."""
    database = Database(args.url, dict(args.database_name))
    specs = [EXPORTABLE[args.table]] if args.table else TABLES
    profile_df = export_tables(
        database, Warehouse(build_session(), args.warehouse), specs
    )
    profile_df.show(sum(len(spec.columns) for spec in specs), truncate=40)


def _refresh_scorecard(args: argparse.Namespace) -> None:
    """Refresh the daily scorecard from its source tables."""
    warehouse = Warehouse(build_session(), args.warehouse)
    days = refresh_scorecard(warehouse)
    _preview(warehouse.table(SCORECARD).read(days))


def _resolve_source(args: argparse.Namespace) -> str | Database:
    return (
        Database(args.source, dict(args.database_name))
        if args.source.startswith("jdbc:")
        else args.source
    )


def _list_queries(_args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


def _preview(df: DataFrame) -> None:
    df.show(truncate=40)
