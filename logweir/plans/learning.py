"""Models trained on the stored log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import to_utc_date
from logweir.learning.incidents import classify_minutes
from logweir.learning.levels import classify_levels
from logweir.learning.templates import assign_templates, learn_templates
from logweir.learning.volumes import forecast_last_day
from logweir.logs.metrics import DEFAULT_RULE
from logweir.plans.inputs import load_log_entries
from logweir.sinks.files import write_table
from logweir.sources.tables import ACCESS_LOG, ONCALL_INCIDENTS
from logweir.storage import create_run_folder


def log_level_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict log levels from message text for the last day's entries and for all entries with an unknown level."""
    return classify_levels(
        ACCESS_LOG.load(spark, sf_dir), create_run_folder(spark, "levels").path
    ).rows


def incident_minute_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the incident probability for each minute of the last day."""
    messages = ACCESS_LOG.load(spark, sf_dir)
    incidents = ONCALL_INCIDENTS.load(spark, sf_dir)
    return classify_minutes(
        messages, incidents, create_run_folder(spark, "incidents").path
    ).rows


def log_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each host's forecast and actual hourly log volume for the last day."""
    forecast = forecast_last_day(
        ACCESS_LOG.load(spark, sf_dir), create_run_folder(spark, "forecast").path
    )
    return forecast.rows.drop("day_before")


def log_template_mining(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every entry with its assigned message template."""
    entries = load_log_entries(spark, sf_dir)
    entries_with_templates = assign_templates(
        entries, _learn_and_store_templates(entries)
    )
    return entries_with_templates.select(
        "partition_id", "msg_offset", "event_type", "template_id", "template"
    )


def log_template_error_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count errors per day and `log_template_mining` template, with the distinct host count and earliest event time."""
    entries = load_log_entries(spark, sf_dir)
    return (
        assign_templates(
            entries.where(DEFAULT_RULE.matches), _learn_and_store_templates(entries)
        )
        .groupBy(
            to_utc_date(F.col("event_time")).alias("log_day"), "template_id", "template"
        )
        .agg(
            F.count("*").alias("errors"),
            F.count_distinct("host").alias("hosts"),
            F.min("event_time").alias("first_time"),
        )
    )


def _learn_and_store_templates(entries: DataFrame) -> DataFrame:
    return write_table(
        learn_templates(entries),
        create_run_folder(entries.sparkSession, "templates").path,
    )
