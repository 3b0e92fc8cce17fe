"""Parse and aggregate the payload feed: ``epoch_ms,payload`` lines expected in ascending timestamp order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.errors import raise_permanent_error
from logweir.functions.columns import with_column_evaluated_once
from logweir.functions.text import comma_field, parse_strict_long, utf16_length
from logweir.functions.times import SECOND, floor_div
from logweir.operators.arguments import OnError
from logweir.operators.lateness import DROPPED, compute_corrected_firings, mark_late
from logweir.operators.ordering import SlicedOrder, with_event_time_clock
from logweir.operators.time_windows import aggregate_tumbling_windows
from logweir.operators.totals import Totals, count_rows, sum_of
from logweir.sinks.files import write_table
from logweir.sources.tables import PAYLOAD_LINES

WINDOW_MS = 2 * SECOND
FIELD_RECORD_SCHEMA = "seq bigint, field_no int, ts_ms bigint, payload string"


def _has_payload(line: Column) -> Column:
    """Check whether the line has a second field, ignoring trailing commas."""
    return line.rlike(",[^,]")


def _parse_line_time(line: Column) -> Column:
    return F.when(_has_payload(line), parse_strict_long(comma_field(line, 1)))


def parse_payloads(
    lines: DataFrame, on_error: OnError | str = OnError.FAIL
) -> DataFrame:
    """Return the valid lines with ``ts_ms``, ``payload`` and ``payload_size`` (in UTF-16 code units).

    Whitespace is not trimmed, and fields after the second are ignored.
    """
    line = F.col("line")
    event_time = _parse_line_time(line)
    if OnError(on_error) is OnError.FAIL:
        event_time = F.coalesce(
            event_time,
            raise_permanent_error(
                F.concat_ws(" ", F.lit("invalid payload line:"), line)
            ),
        )
    return (
        with_column_evaluated_once(lines, "ts_ms", event_time)
        .where(F.col("ts_ms").isNotNull())
        .withColumn("payload", comma_field(line, 2))
        .withColumn("payload_size", utf16_length(F.col("payload")))
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_payloads` rejects, with a ``status`` of ``missing_field`` or ``bad_number``."""
    line = F.col("line")
    status = F.when(_has_payload(line), "bad_number").otherwise("missing_field")
    return lines.where(_parse_line_time(line).isNull()).withColumn("status", status)


def load_payloads(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid rows to ``output_dir/payloads`` and the rest to ``output_dir/quarantine``; return both with a status."""
    valid_df = write_table(
        parse_payloads(lines, OnError.QUARANTINE).drop("line"), f"{output_dir}/payloads"
    )
    invalid_df = write_table(get_invalid_lines(lines), f"{output_dir}/quarantine")
    return invalid_df.drop("line").unionByName(
        valid_df.withColumn("status", F.lit("ok")), allowMissingColumns=True
    )


def volume_totals() -> Totals:
    """Return the aggregates used by the payload jobs: total payload size and row count."""
    return {"payload_size": sum_of("payload_size"), "row_count": count_rows()}


def aggregate_volume_by_timestamp(
    payloads_df: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute `volume_totals` per timestamp and window, regardless of arrival order."""
    return aggregate_tumbling_windows(
        payloads_df, F.col("ts_ms"), size_ms, volume_totals(), ["ts_ms"]
    )


def aggregate_volume_by_window(
    payloads_df: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute each window's volume and the timestamp with the largest total payload size (the earliest on ties)."""
    return (
        aggregate_volume_by_timestamp(payloads_df, size_ms)
        .groupBy("window_start_ms")
        .agg(
            F.count("*").alias("key_count"),
            F.sum("row_count").alias("row_count"),
            F.sum("payload_size").alias("payload_size"),
            F.min_by("ts_ms", F.struct(-F.col("payload_size"), "ts_ms")).alias(
                "top_ts_ms"
            ),
            F.max("payload_size").alias("top_size"),
        )
    )


def find_out_of_order_lines(
    payloads_df: DataFrame,
    order: SlicedOrder | Sequence[str] = PAYLOAD_LINES.order,
    size_ms: int = WINDOW_MS,
) -> DataFrame:
    """Return lines with a lower timestamp than an earlier arrival, flagging those whose window had already closed."""
    event_time = F.col("ts_ms")
    prior_max = F.col("prior_max_ms")
    window_closed = floor_div(prior_max, size_ms) > floor_div(event_time, size_ms)
    out_of_order_df = with_event_time_clock(
        payloads_df, event_time, order, "prior_max_ms"
    ).where(event_time < prior_max)
    return out_of_order_df.select(
        "seq", "ts_ms", "prior_max_ms", window_closed.alias("window_closed")
    )


def fire_with_lateness(
    payloads_df: DataFrame,
    dropped_path: str,
    size_ms: int = WINDOW_MS,
    allowed_ms: int = SECOND,
) -> DataFrame:
    """Emit each timestamp's result, followed by a correction for each line up to ``allowed_ms`` late.

    Lines beyond the allowed lateness are written to ``dropped_path``.
    """
    marked_df = mark_late(
        payloads_df, F.col("ts_ms"), PAYLOAD_LINES.order, size_ms, allowed_ms=allowed_ms
    )
    write_table(
        marked_df.where(F.col("arrival") == DROPPED).select("seq", "ts_ms", "line"),
        dropped_path,
    )
    return compute_corrected_firings(
        marked_df, PAYLOAD_LINES.order, volume_totals(), ["ts_ms"]
    )


def field_records(lines: DataFrame) -> Column:
    """Build one `FIELD_RECORD_SCHEMA` record per non-empty field after a valid timestamp, for use with `flat_map`."""
    event_time = parse_strict_long(comma_field(lines["line"], 1))
    fields = F.split(lines["line"], ",")

    def build_records(ts_ms: Column) -> Column:
        def build_record(field: Column, field_no: Column) -> Column:
            return F.when(
                (field_no > 0) & (field != ""),
                F.struct(lines["seq"], field_no, ts_ms, field),
            )

        return F.array_compact(F.transform(fields, build_record))

    # Wrap the timestamp in a zero- or one-element array so it is parsed once per line rather than once per field.
    return F.flatten(F.transform(F.array_compact(F.array(event_time)), build_records))
