"""Command-line interface for batch jobs, dashboard pages, streams and predefined queries."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdgauge import schemas
from crowdgauge.functions.labels import WEEKDAYS
from crowdgauge.functions.timeparts import PERIODS, lookback_start
from crowdgauge.jobs import collector, history, levels, logs, pages, statistics
from crowdgauge.operators.baseline import LOOKBACKS, baseline_profile
from crowdgauge.operators.charts import format_labels
from crowdgauge.operators.filters import filter_time_range
from crowdgauge.operators.logs import normalize_readings, to_registered_readings
from crowdgauge.plans.live import LOOKBACK_WEEKS
from crowdgauge.queries.catalog import QUERIES
from crowdgauge.session import get_session
from crowdgauge.sources.commits import Store
from crowdgauge.sources.folders import materialize
from crowdgauge.sources.log_files import scan_weekly_logs
from crowdgauge.sources.releases import publish, publish_table
from crowdgauge.sources.store import HISTORY_TABLE, open_table, read_stored_table
from crowdgauge.sources.tables import read_table
from crowdgauge.sources.week_range import WeekRange
from crowdgauge.streaming import collector as collector_streams
from crowdgauge.streaming import live, refresh, slots
from crowdgauge.streaming.runner import read_landed

Arguments = argparse.Namespace

# Jobs that take only an input and an output directory.
BATCH_JOBS = {
    "collect": collector.collect_snapshots,
    "write-logs": collector.write_weekly_logs,
    "audit": collector.audit_snapshots,
    "import-logs": logs.import_logs,
    "reload-logs": logs.reload_logs,
    "prepare": history.prepare,
    "upsert": history.upsert_readings,
    "merge-feeds": history.merge_feeds,
    "rebuild-statistics": statistics.rebuild_statistics,
    "fill-series": statistics.fill_series,
    "clean-until-stable": statistics.clean_until_stable,
    "update-ceilings": statistics.update_ceilings,
}
SIMPLE_STREAMS = {
    "sessions": collector_streams.stream_collector_sessions,
    "slots": slots.stream_slot_latest,
    "final-slots": slots.stream_final_slots,
    "board": live.stream_live_board,
    "daily": live.stream_daily_peak_mean,
}
STREAMS_WITH_TABLES = ("collect", "deviation", "refresh", "pages")
HISTORY_STREAMS = ("refresh", "pages")
SNAPSHOT_STREAMS = ("collect", "sessions", "pages")
REQUIRES_AS_OF = ("live", "trends", "deviation")


def _parse_weekdays(args: Arguments) -> list[int] | None:
    return args.day and [WEEKDAYS.index(name) for name in args.day]


def _build_page_request(args: Arguments) -> pages.PageRequest:
    return pages.PageRequest(
        args.name,
        places=args.place,
        as_of=args.as_of,
        lookback=args.lookback,
        weekdays=_parse_weekdays(args),
        years=args.year,
        since=args.since,
        periods=args.period,
        picked_months=args.picked_months,
        centre_id=args.centre,
    )


def _run_batch_job(spark: SparkSession, args: Arguments) -> None:
    BATCH_JOBS[args.command](spark, args.input, args.output)


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    history.refresh_weeks(spark, args.input, args.output, args.file_rows)


def _run_slot_statistics(spark: SparkSession, args: Arguments) -> None:
    logs.slot_statistics(
        spark, args.input, args.output, args.weeks, _parse_weekdays(args), args.place
    )


def _run_heatmap(spark: SparkSession, args: Arguments) -> None:
    logs.weekday_heatmap(spark, args.input, args.output, args.weeks)


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    history.compact(open_table(Store(spark, args.store)), args.weeks)


def _run_maintain_levels(spark: SparkSession, args: Arguments) -> None:
    levels.keep_levels(Store(spark, args.store))


def _run_export(spark: SparkSession, args: Arguments) -> None:
    read_stored_table(spark, args.input, args.table).write.parquet(args.output)


def _run_obsolete_files(spark: SparkSession, args: Arguments) -> None:
    for path in Store(spark, args.store).obsolete_files(args.keep_versions):
        print(path)


def _run_page(spark: SparkSession, args: Arguments) -> None:
    if args.store:
        tables = pages.serve_page(spark, args.store, args.input, args.request)
    elif args.logs:
        log_readings = normalize_readings(scan_weekly_logs(spark, args.logs))
        readings = to_registered_readings(
            log_readings, read_table(spark, args.input, "places")
        )
        tables = pages.build_page_tables(
            materialize(readings), args.input, args.request
        )
    else:
        readings = read_table(spark, args.input, "readings")
        tables = pages.build_page_tables(readings, args.input, args.request)
    if args.labels:
        tables = {name: format_labels(df) for name, df in tables.items()}
    publish(tables, args.output)


def _start_stream(spark: SparkSession, args: Arguments) -> StreamingQuery:
    load_table = partial(read_table, spark, args.tables)
    schema = schemas.SNAPSHOTS if args.name in SNAPSHOT_STREAMS else schemas.READINGS
    stream = read_landed(spark, args.input, schema, args.format, args.max_files)
    match args.name:
        case "collect":
            places = load_table("places")
            opening_hours = load_table("opening_hours")
            return collector_streams.stream_ingest(
                stream, places, opening_hours, args.output, args.every
            )
        case "deviation":
            lookback_weeks = args.lookback or LOOKBACK_WEEKS
            baseline = materialize(
                baseline_profile(load_table("readings"), args.as_of, lookback_weeks)
            )
            current_readings = filter_time_range(stream, lookback_start(args.as_of))
            return live.stream_baseline_deviation(
                current_readings, baseline, args.output, args.every
            )
        case "refresh":
            refresh.store_history(
                load_table("readings"), args.output, file_rows=args.file_rows
            )
            return refresh.stream_refresh(stream, args.output, args.every)
        case "pages":
            refresh.store_history(
                load_table("readings"), args.output, file_rows=args.file_rows
            )
            places = load_table("places")
            opening_hours = load_table("opening_hours")
            return refresh.stream_pages(
                stream, places, opening_hours, args.output, args.every
            )
        case name:
            return SIMPLE_STREAMS[name](stream, args.output, args.every)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    _start_stream(spark, args).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    result = QUERIES[args.name](spark, args.input)
    if args.output:
        publish_table(result, args.output, args.name)
    else:
        result.show(truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _add_week_range_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=int, default=0, help="position of the first week, from 0"
    )
    parser.add_argument(
        "--end", type=int, help="position after the last week; default: no end"
    )
    parser.add_argument(
        "--reverse", action="store_true", help="count from the newest week"
    )
    parser.add_argument(
        "--latest", type=int, help="keep only so many newest weeks of the range"
    )


def _add_file_rows_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--file-rows", type=int, help="of a new history: the most rows in a file"
    )


def _add_filter_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--day", action="append", choices=WEEKDAYS, help="default: all weekdays"
    )
    parser.add_argument(
        "--place", action="append", help="exact name; default: all places"
    )


def _add_baseline_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the time taken as now"
    )
    parser.add_argument(
        "--lookback",
        type=int,
        choices=LOOKBACKS,
        help=f"in weeks; default: {LOOKBACK_WEEKS}",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crowdgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, name_choices: Sequence[str] = ()
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if name_choices:
            subparser.add_argument("name", choices=name_choices)
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument("output", help="the folder to write to")
        return subparser

    for name, job in BATCH_JOBS.items():
        add_command(name, _run_batch_job, _get_docstring_summary(job))

    _add_file_rows_option(
        add_command(
            "refresh", _run_refresh, _get_docstring_summary(history.refresh_weeks)
        )
    )

    slot_stats_parser = add_command(
        "slot-statistics",
        _run_slot_statistics,
        _get_docstring_summary(logs.slot_statistics),
    )
    _add_week_range_options(slot_stats_parser)
    _add_filter_options(slot_stats_parser)
    _add_week_range_options(
        add_command(
            "heatmap", _run_heatmap, _get_docstring_summary(logs.weekday_heatmap)
        )
    )

    compact_parser = subparsers.add_parser(
        "compact", help=_get_docstring_summary(history.compact)
    )
    compact_parser.set_defaults(run=_run_compact)
    compact_parser.add_argument("store", help="the folder that holds the weekly table")
    _add_week_range_options(compact_parser)

    levels_parser = subparsers.add_parser(
        "keep-levels", help=_get_docstring_summary(levels.keep_levels)
    )
    levels_parser.set_defaults(run=_run_maintain_levels)
    levels_parser.add_argument(
        "store", help="the output of prepare, merge-feeds or import-logs"
    )

    export_parser = add_command(
        "export", _run_export, "Write a stored table, as it is now, as plain Parquet."
    )
    export_parser.add_argument(
        "--table", default=HISTORY_TABLE, help=f"default: {HISTORY_TABLE}"
    )

    obsolete_parser = subparsers.add_parser(
        "obsolete-files", help="List the files that may be removed."
    )
    obsolete_parser.set_defaults(run=_run_obsolete_files)
    obsolete_parser.add_argument("store", help="a job's output folder")
    obsolete_parser.add_argument(
        "--keep-versions", type=int, required=True, help="those still being read"
    )

    page_parser = add_command(
        "page",
        _run_page,
        "Publish the tables of a dashboard page.",
        [*pages.PAGE_OPTIONS],
    )
    _add_filter_options(page_parser)
    _add_baseline_options(page_parser)
    page_parser.add_argument(
        "--centre", type=int, help="the id of one centre; default: all centres"
    )
    source_group = page_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--store", help="a job's output folder, to read instead of the readings"
    )
    source_group.add_argument(
        "--logs", help="a log folder, to read instead of the readings"
    )
    page_parser.add_argument(
        "--year", action="append", type=int, help="default: all years"
    )
    page_parser.add_argument("--since", type=int, help="annual page: the first year")
    page_parser.add_argument(
        "--period", action="append", choices=PERIODS, help="annual page"
    )
    page_parser.add_argument(
        "--picked-months",
        action="store_const",
        const=True,
        help="cross-filter by month_picks",
    )
    page_parser.add_argument("--labels", action="store_true", help="add Spanish labels")

    stream_names = (*STREAMS_WITH_TABLES, *SIMPLE_STREAMS)
    stream_parser = add_command(
        "stream", _run_stream, "Run a streaming job on a landing folder.", stream_names
    )
    _add_baseline_options(stream_parser)
    stream_parser.add_argument(
        "--tables", help="the folder of places, opening hours and stored readings"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; default: catch up and stop"
    )
    stream_parser.add_argument(
        "--format", default="parquet", choices=("parquet", "json")
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files in one batch"
    )
    _add_file_rows_option(stream_parser)

    query_parser = subparsers.add_parser(
        "query",
        help="Show or publish a ready-made query.",
        epilog="\n".join(
            f"{name}: {_get_docstring_summary(function)}"
            for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those listed below"
    )
    query_parser.add_argument("input", help="the folder of input tables")
    query_parser.add_argument(
        "output", nargs="?", help="where to publish; default: show the first rows"
    )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse and validate the arguments. Invalid arguments cause an exit before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "as_of" in args and args.name in REQUIRES_AS_OF and args.as_of is None:
        parser.error(f"{args.command} {args.name} needs --as-of")
    if args.command == "stream":
        if (args.name in STREAMS_WITH_TABLES) != (args.tables is not None):
            parser.error(
                f"stream {args.name} {'takes no' if args.tables else 'needs'} --tables"
            )
        if args.name not in REQUIRES_AS_OF and (args.as_of or args.lookback):
            parser.error(f"stream {args.name} takes neither --as-of nor --lookback")
        if args.name not in HISTORY_STREAMS and args.file_rows:
            parser.error(f"stream {args.name} takes no --file-rows")
    try:
        if "start" in args:
            args.weeks = WeekRange(args.start, args.end, args.reverse, args.latest)
        if args.command == "page":
            args.request = _build_page_request(args)
    except ValueError as error:
        parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    args.run(get_session(f"crowdgauge {args.command}"), args)
