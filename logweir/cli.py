"""Log monitoring and event-time window jobs. Run a command with --help to see its options."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import SECOND
from logweir.index.mappings import read_mappings
from logweir.index.scan import resolve_fields, scan_export
from logweir.logs.loads import backfill
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule
from logweir.logs.redrive import LogArchive
from logweir.operators.arguments import OnError
from logweir.operators.early_fire import EarlyFiringSpec
from logweir.operators.sql import query_table
from logweir.operators.totals import max_of
from logweir.payloads import WINDOW_MS
from logweir.plans.catalog import discover_queries
from logweir.session import build_session
from logweir.sinks.files import BatchTable, write_table
from logweir.sources.tables import (
    ACCESS_LOG,
    INDEX_MAPPINGS,
    INT_ELEMENTS,
    TIMED_EVENTS,
    Table,
)
from logweir.storage import scratch_scope
from logweir.streaming.count_windows import (
    start_count_windows,
    start_two_stage_count_windows,
)
from logweir.streaming.early_fire import finish_early_fire, start_early_fire
from logweir.streaming.ingest import start_file_ingest
from logweir.streaming.monitor import MonitorStores, read_open_windows, run_monitor
from logweir.streaming.payload_windows import (
    finish_corrections,
    finish_payload_windows,
    read_payload_stream,
    run_payload_windows,
    start_corrections,
)
from logweir.streaming.runner import wait_for
from logweir.streaming.search_delivery import run_topic_to_search

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    source, output = (getattr(args, name, None) for name in ("source", "output"))
    if source and output and f"{source}/".startswith(f"{output.rstrip('/')}/"):
        parser.error("--output must not contain --source")
    if getattr(args, "finish", False) and args.interval is not None:
        parser.error("--finish needs --once")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"logweir {args.command}")
    with scratch_scope():
        args.run(spark, args)


def _run_monitor(spark: SparkSession, args: Arguments) -> None:
    """Write details, error counts and alerts. The source is kafka://servers/topic or a folder of message files."""
    locations = (
        args.source,
        MonitorStores.under(args.output, dict(args.store_option)),
        args.checkpoint,
    )
    settings = _rule(args), args.on_error, args.interval, args.batch_limit
    run_monitor(spark, *locations, *settings, dict(args.source_option))


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Deliver detail and metric documents to a search cluster."""
    locations = args.source, args.search_url, args.checkpoint
    settings = _rule(args), args.on_error, args.interval, args.batch_limit
    quarantine = (
        BatchTable(args.quarantine, options=dict(args.store_option))
        if args.quarantine
        else None
    )
    run_topic_to_search(
        spark,
        *locations,
        *settings,
        dict(args.source_option),
        dict(args.header),
        quarantine,
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the monitor's tables from stored messages, including late-arriving errors in the counts."""
    backfill(spark, args.source, args.output, _rule(args))


def _run_archive(spark: SparkSession, args: Arguments) -> None:
    """Load stored messages into archive tables that redrive can update."""
    LogArchive(spark, args.output, _rule(args)).load(
        ACCESS_LOG.read(spark, args.source)
    )


def _run_redrive(spark: SparkSession, args: Arguments) -> None:
    """Reprocess an archive's quarantined lines using lenient timestamp parsing."""
    LogArchive(spark, args.archive, _rule(args)).redrive()


def _show_open_windows(spark: SparkSession, args: Arguments) -> None:
    """Show the windows that are still open in a monitor's checkpoint."""
    read_open_windows(spark, args.checkpoint).orderBy("window_start").show(
        truncate=False
    )


def _run_ingest_files(spark: SparkSession, args: Arguments) -> None:
    """Ingest plain-text log files as they arrive in a folder."""
    wait_for(
        start_file_ingest(
            spark, args.source, args.output, args.checkpoint, args.interval
        )
    )


def _run_early_fire(spark: SparkSession, args: Arguments) -> None:
    """Emit running counts of timestamped events before their windows close."""
    spec_options = {
        name: getattr(args, name)
        for name in ("every_rows", "every_ms", "keys", "delay_ms", "refresh_ms")
    }
    spec = EarlyFiringSpec("event_time_ms", args.window_ms, **spec_options)
    events_df = TIMED_EVENTS.stream(spark, args.source, args.batch_limit)
    output = BatchTable(args.output)
    per_row = not args.periodic_clock
    wait_for(
        start_early_fire(
            events_df,
            TIMED_EVENTS.order,
            spec,
            output,
            args.checkpoint,
            args.interval,
            per_row,
        )
    )
    if args.finish:
        finish_early_fire(spark, spec, output, args.checkpoint)


def _run_count_windows(spark: SparkSession, args: Arguments) -> None:
    """Emit the maximum value in each count-based window of an integer stream."""
    integers_df = INT_ELEMENTS.stream(spark, args.source, args.batch_limit).dropna(
        subset=["val"]
    )
    aggregates = {"last_seq": max_of("seq"), "max_val": max_of("val")}
    keys = {"key": F.expr(args.key)} if args.key else {}
    settings = (
        INT_ELEMENTS.order,
        aggregates,
        BatchTable(args.output),
        args.checkpoint,
        keys,
        args.interval,
    )
    if args.then is None:
        wait_for(start_count_windows(integers_df, args.size, *settings))
    else:
        wait_for(
            start_two_stage_count_windows(integers_df, args.size, args.then, *settings)
        )


def _run_payload_windows(spark: SparkSession, args: Arguments) -> None:
    """Emit payload size and line count per timestamp in the text feed."""
    locations = args.source, args.output, args.checkpoint
    run_payload_windows(
        spark,
        *locations,
        args.window_ms,
        args.on_error,
        args.interval,
        args.format,
        args.batch_limit,
    )
    if args.finish:
        finish_payload_windows(spark, args.output, args.checkpoint)


def _run_payload_corrections(spark: SparkSession, args: Arguments) -> None:
    """Like payload-windows, but keep closed windows a little longer and fire again for each late line."""
    lines_df = read_payload_stream(spark, args.source, args.format, args.batch_limit)
    durations_ms = (args.window_ms, args.allowed_ms)
    wait_for(
        start_corrections(
            lines_df,
            args.output,
            args.checkpoint,
            *durations_ms,
            args.on_error,
            args.interval,
        )
    )
    if args.finish:
        finish_corrections(spark, args.output, args.checkpoint)


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Register a Parquet table with an explicit schema and write the result of a SQL statement."""
    df = Table(args.table, args.schema).read(spark, args.source)
    write_table(query_table(df, args.table, args.statement), args.output)


def _run_scan_index(spark: SparkSession, args: Arguments) -> None:
    """Write the current documents of an exported index as a typed table."""
    mappings_df = INDEX_MAPPINGS.read(spark, args.mappings)
    fields = resolve_fields(read_mappings(mappings_df, args.alias), args.fields)
    scan_export(
        spark,
        args.source,
        mappings_df,
        args.alias,
        args.output,
        "documents",
        fields,
        args.format,
    )


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a folder of tables, and write or show its result."""
    result_df: DataFrame = discover_queries()[args.name](spark, args.tables)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show()


def _rule(args: Arguments) -> MonitorRule:
    return MonitorRule(args.level, args.window_ms, args.threshold, args.delay_ms)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


_SETTING_ARG_OPTIONS = {
    "type": _parse_setting,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def _build_parser() -> argparse.ArgumentParser:
    paths, stream, rule, errors, limit, feed, finish = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    paths.add_argument("--source", required=True, help="where the input is")
    paths.add_argument("--output", required=True, help="folder for the results")
    stream.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress and state"
    )
    stream.add_argument(
        "--interval",
        default="5 seconds",
        help="how often to take in new input (default: %(default)s)",
    )
    stream.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="stop when input runs out",
    )
    rule.add_argument(
        "--level",
        default=DEFAULT_RULE.level,
        help="the level to count (default: %(default)s)",
    )
    rule.add_argument("--window-ms", type=int, default=DEFAULT_RULE.window_ms)
    rule.add_argument(
        "--threshold",
        type=int,
        default=DEFAULT_RULE.threshold,
        help="highest count without an alert",
    )
    rule.add_argument(
        "--delay-ms", type=int, default=DEFAULT_RULE.delay_ms, help="tolerated disorder"
    )
    errors.add_argument(
        "--on-error",
        choices=[mode.value for mode in OnError],
        default=OnError.FAIL.value,
    )
    limit.add_argument(
        "--batch-limit",
        type=int,
        help="most messages of a topic, or files of a folder, in one batch",
    )
    feed.add_argument("--window-ms", type=int, default=WINDOW_MS)
    feed.add_argument("--format", choices=["parquet", "text"], default="parquet")
    finish.add_argument(
        "--finish",
        action="store_true",
        help="with --once: the input has ended, so close all windows",
    )
    connections = argparse.ArgumentParser(add_help=False)
    connections.add_argument(
        "--source-option",
        help="for Spark's reader, such as kafka.sasl.mechanism",
        **_SETTING_ARG_OPTIONS,
    )
    connections.add_argument(
        "--store-option",
        help="for Spark's writer and its file system",
        **_SETTING_ARG_OPTIONS,
    )

    epilog = "@FILE stands for the arguments in FILE, one to a line. Use it to keep credentials off the command line."
    parser = argparse.ArgumentParser(
        prog="logweir", description=__doc__, epilog=epilog, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command(
        "monitor", _run_monitor, paths, stream, rule, errors, limit, connections
    )
    add_command("backfill", _run_backfill, paths, rule)
    add_command("archive", _run_archive, paths, rule)
    add_command("redrive", _run_redrive, rule)(
        "--archive", required=True, help="the output folder of archive"
    )
    add_command("ingest-files", _run_ingest_files, paths, stream)

    add_arg = add_command("deliver", _deliver, stream, rule, errors, limit, connections)
    add_arg(
        "--source",
        required=True,
        help="kafka://servers/topic, or a folder of message files",
    )
    add_arg("--search-url", required=True)
    add_arg(
        "--header",
        help="sent with every request, such as Authorization",
        **_SETTING_ARG_OPTIONS,
    )
    add_arg(
        "--quarantine",
        help="with --on-error quarantine: folder for the lines with bad times",
    )

    add_arg = add_command("open-windows", _show_open_windows)
    add_arg("--checkpoint", required=True, help="the monitor's checkpoint folder")

    add_arg = add_command("early-fire", _run_early_fire, paths, stream, limit, finish)
    add_arg("--window-ms", type=int, default=10 * SECOND)
    add_arg("--every-rows", type=int, help="fire after this many rows of a window")
    add_arg(
        "--every-ms", type=int, help="fire at each multiple of this much event time"
    )
    add_arg("--delay-ms", type=int, default=0, help="tolerated disorder")
    add_arg(
        "--keys", nargs="*", default=[], help="columns that get windows of their own"
    )
    add_arg(
        "--refresh-ms",
        type=int,
        help="refresh the clock only when event time enters a new period of this length",
    )
    add_arg(
        "--periodic-clock",
        action="store_true",
        help="refresh the clock once per interval, not after every row",
    )

    add_arg = add_command("count-windows", _run_count_windows, paths, stream, limit)
    add_arg("--size", type=int, default=10)
    add_arg("--key", help="a SQL expression of val that splits the stream")
    add_arg("--then", type=int, help="size of a second, overall stage of windows")

    add_command(
        "payload-windows",
        _run_payload_windows,
        paths,
        stream,
        limit,
        feed,
        errors,
        finish,
    )
    add_arg = add_command(
        "payload-corrections",
        _run_payload_corrections,
        paths,
        stream,
        limit,
        feed,
        errors,
        finish,
    )
    add_arg(
        "--allowed-ms",
        type=int,
        default=SECOND,
        help="how long a closed window still takes lines",
    )

    add_arg = add_command("sql", _run_sql, paths)
    add_arg("--table", required=True, help="the name that the statement uses")
    add_arg("--schema", required=True, help="such as 'name string, age bigint'")
    add_arg("statement")

    add_arg = add_command("scan-index", _run_scan_index, paths)
    add_arg("--mappings", required=True, help="the Parquet table of index mappings")
    add_arg("--alias", required=True)
    add_arg("--fields", nargs="*", default=[], help="default: all mapped fields")
    add_arg("--format", choices=["parquet", "json"], default="parquet")

    add_arg = add_command("query", _run_query)
    add_arg(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    add_arg(
        "--tables", required=True, help="folder with one <name>.parquet per input table"
    )
    add_arg("--output")
    return parser
