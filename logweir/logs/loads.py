"""Idempotent batch loads of stored messages into tables."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.functions.columns import with_column_evaluated_once
from logweir.functions.times import to_utc_date
from logweir.logs.documents import entries_to_details, details_to_entries
from logweir.logs.metrics import (
    DEFAULT_RULE,
    MonitorRule,
    to_metrics,
    count_errors_by_window,
    metric_key_columns,
)
from logweir.logs.parsing import (
    get_bad_time_lines,
    parse_entry_time,
    parse_logs,
    rejection_reason,
)
from logweir.operators.arguments import OnError
from logweir.operators.lookup import join_summary
from logweir.operators.totals import max_of, sum_of
from logweir.sinks.files import create_overwrite_writer, write_table
from logweir.sinks.keyed_table import KeyedTable
from logweir.sources.tables import ACCESS_LOG
from logweir.storage import materialize, scratch_scope

log = logging.getLogger(__name__)


def load_entries(
    messages: DataFrame, output: str, on_bad_time: OnError | str = OnError.FAIL
) -> DataFrame:
    """Write the parsed log to ``output/entries`` and, optionally, bad-timestamp lines to ``output/quarantine``."""
    if OnError(on_bad_time) is OnError.QUARANTINE:
        write_table(get_bad_time_lines(messages), f"{output}/quarantine")
    return write_table(parse_logs(messages, on_bad_time), f"{output}/entries")


@dataclass(frozen=True)
class QuarantineResult:
    """The quarantined messages, with the accepted and rejected row counts."""

    messages: DataFrame
    accepted: int
    rejected: int


def quarantine_messages(messages: DataFrame, path: str) -> QuarantineResult:
    """Write every malformed message with its rejection ``reason``, collecting row counts in the same scan."""
    line, is_entry = F.col("line"), F.col("_is_entry")
    observation = Observation()
    flagged = with_column_evaluated_once(
        messages, "_is_entry", parse_entry_time(line).isNotNull()
    ).observe(
        observation,
        F.count_if(is_entry).alias("accepted"),
        F.count_if(~is_entry).alias("rejected"),
    )
    quarantined = write_table(
        flagged.where(~is_entry)
        .drop("_is_entry")
        .withColumn("reason", rejection_reason(line)),
        path,
    )
    result = QuarantineResult(quarantined, **observation.get)
    log.info("%d messages accepted, %d rejected", result.accepted, result.rejected)
    return result


def backfill(
    spark: SparkSession, source: str, output: str, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Rebuild ``details``, ``quarantine``, ``metrics`` and ``alerts`` under ``output`` and return the metrics.

    Unlike the streaming monitor, this counts every error, including late arrivals.
    """
    messages = ACCESS_LOG.read(spark, source)
    write_table(get_bad_time_lines(messages), f"{output}/quarantine")
    details = write_table(
        entries_to_details(parse_logs(messages, OnError.QUARANTINE)),
        f"{output}/details",
    )
    metrics = write_table(
        to_metrics(count_errors_by_window(details_to_entries(details), rule), rule),
        f"{output}/metrics",
    )
    write_table(metrics.where("alert").drop("alert"), f"{output}/alerts")
    return metrics


def load_days_strict(messages: DataFrame, output: str) -> DataFrame:
    """Load each UTC arrival day in full, or skip it entirely if it contains an invalid timestamp.

    Valid days overwrite their partition of ``output/entries``; other partitions are unchanged. Returns the
    report written to ``output/loads``, which identifies one invalid message for each failed day.
    """
    line, reason = F.col("line"), F.col("reason")
    messages = messages.withColumn("load_day", to_utc_date(F.col("broker_ts")))
    has_bad_time = reason == "bad_time"
    with scratch_scope():
        daily_stats = materialize(
            with_column_evaluated_once(
                messages,
                "reason",
                F.when(parse_entry_time(line).isNull(), rejection_reason(line)),
            )
            .groupBy("load_day", "partition_id")
            .agg(
                F.count("*").alias("messages"),
                F.count_if(~has_bad_time).alias("dropped_lines"),
                F.count_if(has_bad_time).alias("bad_times"),
                F.min(F.when(has_bad_time, F.col("msg_offset"))).alias("msg_offset"),
            )
            .groupBy("load_day")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("messages", "dropped_lines", "bad_times")
                ),
                F.min(
                    F.when(
                        F.col("bad_times") > 0, F.struct("partition_id", "msg_offset")
                    )
                ).alias("offender"),
            )
        )
        is_valid_day = F.col("bad_times") == 0
        valid_days = daily_stats.where(is_valid_day).select("load_day", "messages")
        messages_to_load = join_summary(
            messages,
            valid_days,
            ["load_day"],
            ACCESS_LOG.order,
            "messages",
            is_stored=True,
        )
        entries = parse_logs(messages_to_load.drop("messages"), OnError.DROP)
        target = f"{output}/entries"
        create_overwrite_writer(entries, target).option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("load_day").parquet(target)

        published_counts = (
            messages.sparkSession.read.schema(entries.schema)
            .parquet(target)
            .groupBy("load_day")
            .count()
        )
        report = daily_stats.join(published_counts, "load_day", "left").select(
            "load_day",
            F.when(is_valid_day, "published").otherwise("failed").alias("status"),
            "messages",
            "dropped_lines",
            "bad_times",
            F.when(is_valid_day, F.zeroifnull("count"))
            .otherwise(0)
            .alias("published_rows"),
            "offender",
        )
        return write_table(report, f"{output}/loads")


def get_merged_metric_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that `merge_daily_loads` maintains, partitioned by window date."""
    schema = (
        "time string, interval bigint, count bigint, loads bigint, last_load_day date"
    )
    return KeyedTable(
        spark,
        path,
        schema,
        ["time", "interval"],
        part_by=F.unix_date(F.col("time").cast("date")),
    )


def merge_daily_loads(
    messages: DataFrame, table: KeyedTable, rule: MonitorRule = DEFAULT_RULE
) -> list[str]:
    """Merge each UTC arrival day into the stored counts, oldest first, so that late errors update earlier windows.

    Pass complete days only: a merged day is recorded and never read again. Returns the days merged by this call.
    """
    totals = {
        "count": sum_of("count"),
        "loads": sum_of("loads"),
        "last_load_day": max_of("last_load_day"),
    }
    suffix = f" by {rule.window_ms} ms"
    merged_days = {
        date.fromisoformat(name.removesuffix(suffix))
        for name in table.applied()
        if name.endswith(suffix)
    }
    load_day = F.col("last_load_day")
    pending = _exclude_days(messages, merged_days).withColumn(
        "last_load_day", to_utc_date(F.col("broker_ts"))
    )
    counts = count_errors_by_window(
        parse_logs(pending, OnError.DROP), rule, ["last_load_day"]
    )
    with scratch_scope():
        loads = materialize(
            counts.select(
                *metric_key_columns(rule),
                F.col("errors").alias("count"),
                F.lit(1).alias("loads"),
                load_day,
            )
        )
        # Only the pending dates are collected to the driver.
        days = sorted(loads.agg(F.collect_set(load_day)).first()[0])
        for day in days:
            table.accumulate(
                loads.where(load_day == day), totals, source=f"{day}{suffix}"
            )
    return [day.isoformat() for day in days]


def _exclude_days(messages: DataFrame, days: set[date]) -> DataFrame:
    """Filter out arrival days by timestamp range, so that predicate pushdown can skip their row groups."""
    one_day = timedelta(days=1)
    starts = sorted(day for day in days if day - one_day not in days)
    ends = sorted(day + one_day for day in days if day + one_day not in days)
    for start, end in zip(starts, ends):
        start_ts, end_ts = (
            datetime.combine(day, time(), timezone.utc) for day in (start, end)
        )
        messages = messages.where(
            (F.col("broker_ts") < start_ts) | (F.col("broker_ts") >= end_ts)
        )
    return messages
