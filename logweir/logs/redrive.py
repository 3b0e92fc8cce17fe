"""Reprocess quarantined lines with lenient timestamp parsing and update the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.text import comma_field
from logweir.functions.times import format_log_time, parse_log_time_lenient, to_utc_date
from logweir.logs.documents import METRIC_FIELDS, entries_to_details, details_to_entries
from logweir.logs.metrics import (
    DEFAULT_RULE,
    MonitorRule,
    to_metrics,
    count_errors_by_window,
)
from logweir.logs.parsing import get_bad_time_lines, parse_logs
from logweir.operators.arguments import OnError
from logweir.operators.totals import sum_of
from logweir.sinks.files import BatchTable
from logweir.sinks.keyed_table import KeyedTable
from logweir.sources.tables import ACCESS_LOG

_OFFSET_KEY = ["partition_id", "msg_offset"]
_WINDOW_KEY = ["time", "interval"]
_STEPS_DIR = "steps"


class LogArchive:
    """A log's ``details``, ``metrics``, ``alerts`` and ``quarantine`` tables under one path. Late errors always count.

    The initial load is step 0 and each redrive is the next step. Every table commits a step at most once, and the
    quarantine, which is the redrive's input, commits last. An interrupted step is therefore safe to retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: MonitorRule = DEFAULT_RULE
    ):
        self._rule = rule
        window_day = F.unix_date(F.col("time").cast("date"))
        arrival_day = F.unix_date(to_utc_date(F.col("broker_ts")))
        self.details = BatchTable(f"{path}/details")
        self.metrics = KeyedTable(
            spark, f"{path}/metrics", METRIC_FIELDS, _WINDOW_KEY, window_day
        )
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", METRIC_FIELDS, _WINDOW_KEY, window_day
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", ACCESS_LOG.schema, _OFFSET_KEY, arrival_day
        )

    def load(self, messages: DataFrame) -> None:
        """Run the initial load with strict timestamp parsing. No-op if the tables are already loaded."""
        if not self.quarantine.applied():
            self._store_entries(messages, step=0)
            self.quarantine.upsert(
                get_bad_time_lines(messages).drop("reason"), _STEPS_DIR, 0
            )

    def redrive(self) -> None:
        """Move quarantined lines that `parse_log_time_lenient` accepts to ``details``, without rereading the log."""
        line = F.col("line")
        raw_time = comma_field(line, 1)
        parsed_time = parse_log_time_lenient(raw_time)
        recoverable = self.quarantine.read().where(parsed_time.isNotNull())
        if recoverable.isEmpty():
            return
        step = self.quarantine.applied()[_STEPS_DIR] + 1
        normalized_line = F.concat(
            format_log_time(parsed_time), F.substr(line, F.length(raw_time) + 1)
        )
        self._store_entries(recoverable.withColumn("line", normalized_line), step)
        self.quarantine.merge(
            recoverable,
            lambda existing, _: existing.where(parsed_time.isNull()),
            _STEPS_DIR,
            step,
        )

    def _store_entries(self, messages: DataFrame, step: int) -> None:
        """Append details and update metrics and alerts, rewriting only the day partitions with new errors."""
        details = self.details.append(
            entries_to_details(parse_logs(messages, OnError.DROP)), step
        )
        metric_deltas = to_metrics(
            count_errors_by_window(details_to_entries(details), self._rule), self._rule
        ).drop("alert")
        self.metrics.accumulate(
            metric_deltas, {"count": sum_of("count")}, _STEPS_DIR, step
        )
        alerts = self.metrics.read_near(metric_deltas).where(self._rule.alerts("count"))
        self.alerts.upsert(alerts, _STEPS_DIR, step)
