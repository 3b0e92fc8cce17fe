"""Forecast each host's hourly message volume one day ahead.

The forecast blends the host's own mean for each hour with a lower-variance pooled estimate: its daily mean distributed
by the fleet-wide hourly profile. The blend weight is fitted by least squares on a backtest of the last observed day.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import DAY, HOUR, add_millis, floor_div
from logweir.learning.holdout import last_day_start
from logweir.sinks.files import write_table
from logweir.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

_HOURS_PER_DAY = DAY // HOUR


@dataclass(frozen=True)
class VolumeForecast:
    """Saved forecasts, their mean squared error (MSE), and the MSE of a naive previous-day baseline."""

    rows: DataFrame
    error: float | None
    repeat_error: float | None


def forecast_last_day(messages: DataFrame, path: str) -> VolumeForecast:
    """Forecast the log's last day from earlier days for every host with history, and write the result to ``path``."""
    midnight = last_day_start(messages)
    with scratch_scope():
        counts = materialize(count_messages_by_hour(messages, midnight))
        forecasts = forecast_day(counts).join(
            _get_counts_for_day(counts, 0, "actual"), ["host", "hour"], "left"
        )
        forecasts = forecasts.join(
            _get_counts_for_day(counts, -1, "day_before"), ["host", "hour"], "left"
        ).fillna(0)
        hour_start = add_millis(midnight, F.col("hour") * HOUR).alias("hour_start")
        output_df = write_table(
            forecasts.select("host", hour_start, "actual", "forecast", "day_before"),
            path,
        )
    mse_values = output_df.agg(
        *(
            F.avg((F.col(name) - F.col("actual")) ** 2)
            for name in ("forecast", "day_before")
        )
    ).first()
    log.info(
        "mean squared error %s, against %s for repeating the day before", *mse_values
    )
    return VolumeForecast(output_df, *mse_values)


def count_messages_by_hour(messages: DataFrame, midnight: Column) -> DataFrame:
    """Count ``messages`` per non-null ``host``, ``day`` and ``hour``. Day 0 starts at ``midnight``."""
    hour_offset = floor_div(F.unix_millis("broker_ts") - F.unix_millis(midnight), HOUR)
    return (
        messages.where(F.col("host").isNotNull())
        .groupBy(
            "host",
            floor_div(hour_offset, _HOURS_PER_DAY).alias("day"),
            F.pmod(hour_offset, _HOURS_PER_DAY).alias("hour"),
        )
        .agg(F.count("*").alias("messages"))
    )


def forecast_day(counts: DataFrame) -> DataFrame:
    """Return ``host``, ``hour`` and ``forecast`` for day 0 of `count_messages_by_hour`, using only earlier days."""
    own_residual = F.col("own") - F.col("pooled")
    actual_residual = F.zeroifnull("actual") - F.col("pooled")
    backtest_df = _estimate_hourly_volume(counts, -1).join(
        _get_counts_for_day(counts, -1, "actual"), ["host", "hour"], "left"
    )
    slope = backtest_df.agg(
        F.try_divide(F.sum(own_residual * actual_residual), F.sum(own_residual**2))
    ).first()[0]
    # Round so that floating-point summation order cannot change the forecasts.
    own_weight = round(min(max(slope or 0.0, 0.0), 1.0), 2)
    return _estimate_hourly_volume(counts, 0).select(
        "host", "hour", (F.col("pooled") + own_weight * own_residual).alias("forecast")
    )


def _get_counts_for_day(counts: DataFrame, day: int, output_col: str) -> DataFrame:
    return counts.where(F.col("day") == day).select(
        "host", "hour", F.col("messages").alias(output_col)
    )


def _estimate_hourly_volume(counts: DataFrame, day: int) -> DataFrame:
    """Compute hourly ``own`` and ``pooled`` estimates for ``day``, averaging from the day each host was first seen."""
    history = counts.where(F.col("day") < day)
    hourly_totals = F.array(
        *(
            F.sum(F.when(F.col("hour") == hour, F.col("messages")).otherwise(0))
            for hour in range(_HOURS_PER_DAY)
        )
    )
    fleet_totals = [count or 0 for count in history.agg(hourly_totals).first()[0]]
    fleet_shares = F.lit([count / max(sum(fleet_totals), 1) for count in fleet_totals])
    return (
        history.groupBy("host")
        .agg(
            hourly_totals.alias("by_hour"),
            F.sum("messages").alias("total"),
            (day - F.min("day")).alias("days"),
        )
        .select(
            "host", "total", "days", F.posexplode("by_hour").alias("hour", "messages")
        )
        .select(
            "host",
            "hour",
            (F.col("messages") / F.col("days")).alias("own"),
            (F.col("total") / F.col("days") * F.get(fleet_shares, "hour")).alias(
                "pooled"
            ),
        )
    )
