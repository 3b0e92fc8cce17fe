from pyspark.ml import PipelineModel

from logweir.learning.incidents import classify_minutes
from logweir.learning.levels import classify_levels, predict_levels
from logweir.learning.templates import assign_templates, learn_templates
from logweir.learning.volumes import forecast_last_day
from logweir.sources.tables import ACCESS_LOG, ONCALL_INCIDENTS
from logweir.storage import materialize
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    make_log_line,
    collect_tuples,
)

SECONDS_PER_DAY = 86_400


def messages(spark, arrivals):
    """Build a DataFrame of access log messages from (second, host, level, content) tuples."""
    records = [
        (0, offset, timestamp_at(second), host, make_log_line(second, *fields))
        for offset, (second, host, *fields) in enumerate(arrivals)
    ]
    return make_df(spark, records, ACCESS_LOG)


def test_saved_level_model_is_not_trained_on_holdout_day(spark, feed):
    history = [(n, "a", "ERROR", f"disk {n} failed") for n in range(3)]
    history += [(n, "a", "info", "all well") for n in range(5)]
    holdout = [(SECONDS_PER_DAY, "a", "warn", "disk 9 failed")] * 30 + [
        (SECONDS_PER_DAY, "a", "info", "all well")
    ] * 10
    assert (
        classify_levels(messages(spark, history + holdout), feed.output).accuracy
        == 0.25
    )
    saved_model = PipelineModel.load(f"{feed.output}/model")
    predictions_df = predict_levels(
        saved_model, make_df(spark, [("disk 77 failed",), ("...",)], "content string")
    )
    assert_rows_equal(predictions_df, [("disk 77 failed", "error"), ("...", "info")])


def test_minute_scores_ignore_future_messages_and_holdout_labels(spark, tmp_path):
    history = [
        (60 * n, "a", "error" if 20 <= n < 30 else "info", "x") for n in range(60)
    ]
    arrivals = [
        *history,
        (SECONDS_PER_DAY, "a", "info", "x"),
        (SECONDS_PER_DAY + 3600, "a", "error", "x"),
    ]
    incidents = [
        (1, timestamp_at(1200), timestamp_at(1800)),
        (2, timestamp_at(0), None),
        (3, timestamp_at(600), timestamp_at(600)),
    ]
    before = classify_minutes(
        messages(spark, arrivals),
        make_df(spark, incidents, ONCALL_INCIDENTS),
        f"{tmp_path}/before",
    )
    after = classify_minutes(
        messages(spark, [*arrivals, (SECONDS_PER_DAY + 3660, "a", "error", "x")]),
        make_df(
            spark,
            [
                *incidents,
                (
                    4,
                    timestamp_at(SECONDS_PER_DAY + 3659),
                    timestamp_at(SECONDS_PER_DAY + 3661),
                ),
            ],
            ONCALL_INCIDENTS,
        ),
        f"{tmp_path}/after",
    )
    scores = [
        sorted(collect_tuples(result.rows.select("minute_start", "score")))
        for result in (before, after)
    ]
    assert scores[0] == scores[1][:2]
    assert (before.area_under_roc, after.area_under_roc) == (None, 1.0)


def test_forecasts_follow_per_host_seasonality_and_ignore_holdout_day(spark, feed):
    history = [
        (day * SECONDS_PER_DAY + hour * 3600, host, "info", "x")
        for day in range(3)
        for host, hour in (("a", 2), ("b", 20))
    ]
    holdout = [
        (3 * SECONDS_PER_DAY + 5, host, "info", "x") for host in ("a", "a", "new", None)
    ]
    forecast = forecast_last_day(messages(spark, history + holdout), feed.output)
    assert forecast.rows.count() == 48
    assert_rows_equal(
        forecast.rows.where("forecast > 0 OR actual > 0").drop("day_before"),
        [
            ("a", timestamp_at(3 * SECONDS_PER_DAY), 2, 0.0),
            ("a", timestamp_at(3 * SECONDS_PER_DAY + 7200), 0, 1.0),
            ("b", timestamp_at(3 * SECONDS_PER_DAY + 72_000), 0, 1.0),
        ],
    )


def test_high_cardinality_tokens_become_wildcards_and_low_cardinality_tokens_stay_literal(
    spark,
):
    contents = [
        f"user {name} left  after {n}s"
        for n, name in enumerate(["ann", "bo", "cy", "di", "é"])
    ]
    contents += ["link is up", "link is down", "link is up", "vol7: full", "?!"]
    templates_df = learn_templates(
        make_df(spark, [(content,) for content in contents], "content string")
    )
    assert_rows_equal(
        templates_df.groupBy("template").sum("entries"),
        [
            ("user <*> left after <*>", 5),
            ("link is up", 2),
            ("link is down", 1),
            ("<*>: full", 1),
            ("?!", 1),
        ],
    )


def test_rare_message_matches_frequent_template_by_longest_prefix(spark):
    frequent_messages = [f"lock on {name} lost" for name in "abcd"] * 500 + [
        "lock on a lost again"
    ] * 500
    rare_messages = [
        "lock on b lost at x.y(line 3)",
        "lock on a lost again at z",
        "lock on",
        "lock: on a lost too",
    ]
    templates_df = learn_templates(
        make_df(
            spark,
            [(content,) for content in frequent_messages + rare_messages],
            "content string",
        )
    )
    rare_template_counts = [
        (text, 1)
        for text in (
            "lock on <*> lost <*>",
            "lock on a lost again <*>",
            *rare_messages[2:],
        )
    ]
    assert_rows_equal(
        templates_df.groupBy("template").sum("entries"),
        [
            ("lock on <*> lost", 2000),
            ("lock on a lost again", 500),
            *rare_template_counts,
        ],
    )


def test_unseen_patterns_are_assigned_new_templates(spark):
    train_df = make_df(
        spark, [(f"user {name} left",) for name in "abcd"], "content string"
    )
    schema = "partition_id int, msg_offset int, content string"
    new_entries_df = make_df(
        spark, [(0, 1, "user a left"), (0, 2, "disk 7 full")], schema
    )
    assigned_df = assign_templates(
        new_entries_df, materialize(learn_templates(train_df))
    )
    assert_rows_equal(
        assigned_df.select("msg_offset", "template"),
        [(1, "user <*> left"), (2, "disk <*> full")],
    )
