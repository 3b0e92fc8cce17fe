import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweir.llm.mixing import MixTarget, mix_sources
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_tuples

SOURCES = ["web"] * 600 + ["books"] * 100 + [None] * 20
RECORDS = [(n, source, 5 + n * 7 % 11) for n, source in enumerate(SOURCES)]


def collect_mix(spark, target: MixTarget, partitions: int = 1):
    docs = make_df(
        spark, RECORDS, "doc_id bigint, source string, tokens int"
    ).repartition(partitions)
    mix = mix_sources(docs, target, F.col("tokens"))
    return mix.weights.collect(), sorted(
        mix.draws.collect(), key=lambda sample: sample.position
    )


def test_weights_meet_target_entropy_and_samples_match_weights(spark):
    target = MixTarget(entropy=0.8, max_epochs=10, block_tokens=50)
    weights, samples = collect_mix(spark, target)
    raw_weights = [row.source_tokens**row.exponent for row in weights]
    assert [row.weight for row in weights] == pytest.approx(
        [value / sum(raw_weights) for value in raw_weights]
    )
    assert (
        0.8 <= -sum(row.weight * math.log(row.weight, 3) for row in weights) < 0.80001
    )
    assert [sample.position for sample in samples] == list(range(len(samples)))
    for row in weights:
        source_samples = [sample for sample in samples if sample.source == row.source]
        assert abs(sum(sample.n_tokens for sample in source_samples) - row.budget) <= 8
        doc_counts = Counter(sample.doc_id for sample in source_samples)
        epochs = row.budget / row.source_tokens
        assert {doc_counts[n] for n, source, _ in RECORDS if source == row.source} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
        assert (
            0.4
            < sum(sample.position < len(samples) / 2 for sample in source_samples)
            / len(source_samples)
            < 0.6
        )
    first_epoch, second_epoch = (
        [
            sample.doc_id
            for sample in samples
            if sample.source is None and sample.epoch == n
        ]
        for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert collect_mix(spark, target, partitions=5)[1] == samples


def test_max_epochs_overrides_target_entropy(spark):
    weights, samples = collect_mix(
        spark, MixTarget(entropy=1.0, max_epochs=2, budget=5000)
    )
    assert max(row.budget / row.source_tokens for row in weights) == 2
    assert max(Counter(sample.doc_id for sample in samples).values()) == 2
    assert sum(sample.n_tokens for sample in samples) == pytest.approx(5000, abs=25)


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="within 2 epochs"):
        collect_mix(spark, MixTarget(max_epochs=2, budget=10**6))


def test_single_source_samples_each_edge_case_row_exactly_once(spark):
    records = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a", None),
        (3, "x", None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, records, "doc_id bigint, text string, source string"),
        "n_tokens",
        "epoch",
    )
    assert_rows_equal(mix_sources(docs).apply(docs), collect_tuples(docs))
