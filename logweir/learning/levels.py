"""Predict an entry's log level from its text, to detect errors whose level is missing or misspelt."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.learning.holdout import last_day_start
from logweir.logs.parsing import parse_lines
from logweir.operators.arguments import OnError
from logweir.sinks.files import write_table
from logweir.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

LEVELS = ["debug", "info", "warn", "error"]

# Match a word, plus its value if that is a short code: "status=500" is predictive, but ids and durations are not.
_TOKEN_PATTERN = r"\p{L}++(?:=\d{1,3}\b)?"


@dataclass(frozen=True)
class LevelPredictions:
    """Saved predictions and their accuracy on the last day's entries with a known level (None if there are none)."""

    rows: DataFrame
    accuracy: float | None


def known_level() -> Column:
    """Return the entry's lower-cased level if it is one of `LEVELS`, otherwise null."""
    level = F.lower("event_type")
    return F.when(level.isin(LEVELS), level)


def train_level_model(entries: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the entries with a known level.

    The log is scanned once. Entries with identical tokens are aggregated into one weighted example before training.
    """
    tokenizer = RegexTokenizer(
        inputCol="content", outputCol="tokens", pattern=_TOKEN_PATTERN, gaps=False
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=2**13, binary=True
    )
    label = F.array_position(F.lit(LEVELS), known_level()) - 1
    # Mask numbers the tokenizer would drop, then pre-aggregate. This is much cheaper than tokenizing every entry.
    masked_content = F.regexp_replace("content", r"\d(?:\d{3,}|\d*(?=[a-z]))", "0000")
    content_counts = (
        entries.groupBy(masked_content.alias("content"), label.alias("label"))
        .count()
        .dropna()
    )
    # Add a low-weight empty example per level so the fit is defined even if a level never occurs.
    priors = entries.sparkSession.range(len(LEVELS), numPartitions=1).select(
        F.lit(""), "id", F.lit(0.01)
    )
    examples = (
        tokenizer.transform(content_counts.union(priors))
        .groupBy("tokens", "label")
        .agg(F.sum("count").alias("weight"))
    )
    classifier = LogisticRegression(weightCol="weight", regParam=0.03, maxIter=15)
    with scratch_scope():
        return PipelineModel(
            [
                tokenizer,
                hashing_tf,
                classifier.fit(hashing_tf.transform(materialize(examples))),
            ]
        )


def predict_levels(model: PipelineModel, entries: DataFrame) -> DataFrame:
    """Add ``predicted_level``, based only on the entry's content."""
    predicted_level = F.get(F.lit(LEVELS), F.col("prediction").cast("int"))
    return model.transform(entries).select(
        *entries.columns, predicted_level.alias("predicted_level")
    )


def classify_levels(messages: DataFrame, output_dir: str) -> LevelPredictions:
    """Train on earlier days, then predict levels for the held-out last day and all entries with an unknown level.

    Writes ``output_dir/model`` and ``output_dir/predictions``.
    """
    is_held_out = F.col("broker_ts") >= last_day_start(messages)
    entries = parse_lines(messages, OnError.DROP).withColumn(
        "known_level", known_level()
    )
    train_level_model(entries.where(~is_held_out)).write().overwrite().save(
        f"{output_dir}/model"
    )
    # Reload the model to drop its training summary, which would otherwise be serialized with every task.
    model = PipelineModel.load(f"{output_dir}/model")

    predictions = predict_levels(
        model, entries.where(is_held_out | F.col("known_level").isNull())
    )
    output_df = write_table(
        predictions.select(
            "partition_id", "msg_offset", "known_level", "predicted_level"
        ),
        f"{output_dir}/predictions",
    )
    accuracy = output_df.agg(
        F.avg((F.col("known_level") == F.col("predicted_level")).cast("int"))
    ).first()[0]
    log.info("level accuracy on the last day: %s", accuracy)
    return LevelPredictions(output_df, accuracy)
