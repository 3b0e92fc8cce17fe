"""The low-quality texts in these tests are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm.quality import (
    STATISTICS,
    drop_low_quality,
    score_quality,
    train_quality_model,
    with_statistics,
)
from logweir.llm.rule_ensemble import EnsembleParams, RuleEnsemble, fit_rule_ensemble
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_ensemble_learns_sparse_interaction_rules_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(2000) for name in "abcd"} for _ in range(2))

    def compute_labels(features):
        return (
            (features["a"] > 0.3) & (features["b"] < 0.6) | (features["c"] > 0.9)
        ).astype(int)

    model = fit_rule_ensemble(
        train, compute_labels(train), EnsembleParams(penalty=0.005)
    )
    assert 0 < len(model.rules) < 20
    assert RuleEnsemble.from_json(model.to_json()) == model
    assert " and " in str(model)

    log_odds = model.intercept + sum(
        w * np.all([c.holds(test[c.feature]) for c in rule], 0)
        for rule, w in model.rules
    )
    scores = np.ravel(
        spark.createDataFrame(pa.table(test)).select(model.probability()).collect()
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((scores >= 0.5) == compute_labels(test)) > 0.98


def test_statistics_for_known_and_null_text(spark):
    docs = documents(spark, ["Ab ab ab | 12!\nAb ab ab | 12!", None])
    text_stats, null_stats = with_statistics(docs).select(*STATISTICS).collect()
    assert text_stats == pytest.approx(
        (10, 5, 2, 0.1, 0.2, 0.1, 0.1, 0.2, 0.6, 0.4, 0.18, 0.2, 1, 0.5)
    )
    assert set(null_stats) == {0}


def test_drops_unseen_low_quality_text_and_handles_edge_case_rows_and_labels(spark):
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:20] * 30,
    ]
    texts = [transforms[n % 5](prose(n, 20 + n)) for n in range(200)]
    labels = [(n, int(n % 5 < 2)) for n in range(150)] * 2 + [
        (None, 1),
        (0, None),
        (1, 7),
        (999, 0),
    ]
    model = train_quality_model(
        documents(spark, texts),
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA), "text"),
        100,
    )

    held_out_df = with_conflicting_columns(
        documents(spark, texts).where("doc_id >= 150"), "score", "words"
    )
    assert_rows_equal(
        drop_low_quality(held_out_df, model),
        [row for row in collect_tuples(held_out_df) if row[0] % 5 < 2],
    )
    edge_case_rows = score_quality(
        make_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], DOCS_SCHEMA),
        model,
    ).collect()
    assert len(edge_case_rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )
    assert edge_case_rows[0].score == edge_case_rows[1].score


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1)], 2 / 3)])
def test_model_is_intercept_only_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["a b"])
    assert_rows_equal(
        score_quality(
            docs, train_quality_model(docs, make_df(spark, labels, LABELS_SCHEMA))
        ),
        [(0, "a b", score)],
    )
