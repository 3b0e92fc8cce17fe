"""Run the log monitor from a topic to a search cluster, recovering from outages of either."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.logs.documents import (
    entries_to_details,
    build_detail_documents,
    build_metric_documents,
)
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule
from logweir.logs.parsing import get_bad_time_lines, parse_logs
from logweir.operators.arguments import OnError
from logweir.sinks.files import BatchTable
from logweir.sinks.search import HttpTransport, SearchSink
from logweir.sources.topic import read_messages
from logweir.storage import Options
from logweir.streaming.monitor import (
    WINDOW_STATE_PARTITIONS,
    save_or_validate_rule,
    aggregate_closed_windows,
    compute_window_metrics,
)
from logweir.streaming.runner import (
    run_with_restarts,
    start_foreach_batch,
    state_partitions,
)


def start_search_delivery(
    messages: DataFrame,
    sink: SearchSink,
    checkpoint: str,
    rule: MonitorRule = DEFAULT_RULE,
    on_bad_time: OnError | str = OnError.FAIL,
    interval: str | None = None,
    quarantine: BatchTable | None = None,
) -> list[StreamingQuery]:
    """Index detail and metric documents. A batch commits only after all of its documents have been accepted."""
    if (OnError(on_bad_time) is OnError.QUARANTINE) != (quarantine is not None):
        raise ValueError(
            "a quarantine table is needed exactly when bad times are to be quarantined"
        )
    save_or_validate_rule(messages.sparkSession, checkpoint, rule)

    def write_details(batch_df: DataFrame, batch_id: int) -> None:
        sink.write(
            build_detail_documents(
                entries_to_details(parse_logs(batch_df, on_bad_time))
            )
        )
        if quarantine is not None:
            quarantine.append(get_bad_time_lines(batch_df), batch_id)

    details_query = start_foreach_batch(
        messages, write_details, f"{checkpoint}/details", interval
    )
    metrics_df = build_metric_documents(
        compute_window_metrics(
            aggregate_closed_windows(parse_logs(messages, on_bad_time), rule), rule
        )
    )
    with state_partitions(messages.sparkSession, WINDOW_STATE_PARTITIONS):
        return [
            details_query,
            start_foreach_batch(
                metrics_df,
                lambda batch_df, _: sink.write(batch_df),
                f"{checkpoint}/metrics",
                interval,
            ),
        ]


def run_topic_to_search(
    spark: SparkSession,
    source: str,
    search_url: str,
    checkpoint: str,
    rule: MonitorRule = DEFAULT_RULE,
    on_bad_time: OnError | str = OnError.FAIL,
    interval: str | None = "5 seconds",
    batch_limit: int | None = None,
    source_options: Options | None = None,
    headers: Options | None = None,
    quarantine: BatchTable | None = None,
) -> None:
    """Run `start_search_delivery`, restarting it when a prolonged broker or search cluster outage fails a query.

    ``source_options`` are passed to the reader and ``headers`` are sent with every request. An invalid timestamp or a
    rejected document is a permanent error and stops the job immediately.
    """
    messages = read_messages(spark, source, batch_limit, source_options)
    sink = SearchSink(HttpTransport(search_url, dict(headers or {})))
    run_with_restarts(
        lambda: start_search_delivery(
            messages, sink, checkpoint, rule, on_bad_time, interval, quarantine
        )
    )
