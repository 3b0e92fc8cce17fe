"""Train a classifier on on-call reports to detect which minutes of log activity are real incidents."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.times import MINUTE, add_millis, floor_time, to_utc_date
from logweir.learning.holdout import last_day_start
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule
from logweir.logs.parsing import parse_lines
from logweir.operators.arguments import OnError
from logweir.sinks.files import write_table
from logweir.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

# Trailing window sizes for the traffic features. Each window includes the current minute.
LOOKBACK_MINUTES = (1, 3, 10)
_NUM_FEATURES = 3 * len(LOOKBACK_MINUTES)


@dataclass(frozen=True)
class IncidentScores:
    """Saved incident scores and their ROC AUC (None unless both classes are present)."""

    rows: DataFrame
    area_under_roc: float | None


def build_minute_features(
    entries: DataFrame, rule: MonitorRule = DEFAULT_RULE
) -> DataFrame:
    """Compute counts and trailing-window ``features`` for each arrival minute that has entries, with no lookahead."""
    lag = F.col("lag")

    def trailing_sum(col_name: str, minutes: int) -> Column:
        return F.sum(F.when(lag < minutes, F.col(col_name)))

    features = []
    for minutes in LOOKBACK_MINUTES:
        volume = trailing_sum("entries", minutes)
        errors = trailing_sum("errors", minutes)
        features += [F.log1p(volume), F.log1p(errors), errors / (volume + 1)]
    return (
        entries.groupBy(floor_time(F.col("broker_ts"), MINUTE).alias("minute"))
        .agg(F.count("*").alias("entries"), F.count_if(rule.matches).alias("errors"))
        .withColumn(
            "lag", F.explode(F.sequence(F.lit(0), F.lit(max(LOOKBACK_MINUTES) - 1)))
        )
        .groupBy(add_millis(F.col("minute"), lag * MINUTE).alias("minute_start"))
        .agg(
            *(trailing_sum(name, 1).alias(name) for name in ("entries", "errors")),
            F.array(*features).alias("features"),
        )
        .where(F.col("entries").isNotNull())
    )


def with_incident_labels(minutes_df: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``in_incident``: whether a minute overlaps a reported incident. Reports must end after they start to count.

    The range join is binned by day, so a mistyped end date adds one row per day rather than one per minute.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    minute = F.col("minute_start")
    periods = (
        incidents.where(end > start)
        .select(
            start,
            end,
            F.explode(
                F.sequence(
                    F.unix_date(to_utc_date(start)), F.unix_date(to_utc_date(end))
                )
            ).alias("day"),
        )
        .distinct()
    )
    overlaps = (
        (F.col("day") == F.unix_date(to_utc_date(minute)))
        & (start < add_millis(minute, MINUTE))
        & (end > minute)
    )
    incident_minutes = (
        minutes_df.select(minute)
        .join(periods, overlaps, "left_semi")
        .withColumn("in_incident", F.lit(True))
    )
    return minutes_df.join(incident_minutes, "minute_start", "left").fillna(
        {"in_incident": False}
    )


def train_incident_model(labelled_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the labelled output of `build_minute_features`."""
    examples = labelled_df.select(
        "features",
        F.col("in_incident").cast("long").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    # Add a low-weight, all-zero example per class so the fit is defined even with no incidents or no data.
    priors = labelled_df.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * _NUM_FEATURES), "id", F.lit(0.01)
    )
    training_df = examples.union(priors).withColumn(
        "features", array_to_vector("features")
    )
    return LogisticRegression(
        regParam=0.01, maxIter=20, tol=1e-4, weightCol="weight"
    ).fit(training_df)


def score_minutes(model: LogisticRegressionModel, minutes_df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of an incident."""
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return minutes_df.withColumn(
        "score", 1 / (1 + F.exp(-(sum(terms) + model.intercept)))
    ).drop("features")


def classify_minutes(
    messages: DataFrame, incidents: DataFrame, output_dir: str
) -> IncidentScores:
    """Train on earlier days and score the held-out last day. Writes ``output_dir/model`` and ``output_dir/scores``."""
    is_held_out = F.col("minute_start") >= last_day_start(messages)
    with scratch_scope():
        minutes_df = materialize(
            build_minute_features(parse_lines(messages, OnError.DROP))
        )
        labelled_df = materialize(with_incident_labels(minutes_df, incidents))
        model = train_incident_model(labelled_df.where(~is_held_out))
        model.write().overwrite().save(f"{output_dir}/model")
        scores_df = write_table(
            score_minutes(model, labelled_df.where(is_held_out)), f"{output_dir}/scores"
        )

    auc = None
    if scores_df.select("in_incident").distinct().count() == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        auc = evaluator.evaluate(
            scores_df.withColumn("label", F.col("in_incident").cast("double"))
        )
    log.info("area under the ROC curve on the last day: %s", auc)
    return IncidentScores(scores_df, auc)
