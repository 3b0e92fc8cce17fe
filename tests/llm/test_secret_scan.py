"""All credentials in these tests are fake."""

import random
import string

import pytest

from logweir.llm.secret_scan import (
    ALPHABET,
    bootstrap_samples,
    scan_secrets,
    train_randomness_model,
)
from tests.llm import models
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

SAMPLES_SCHEMA = "text string, is_random boolean"
SAMPLE_SECRET = "q7Zk2LxP9vTb4WnJ8sYc1HdR"
IDENTIFIERS = """getConfigurationValueOrDefault AbstractSingletonProxyFactoryBean maximum_retry_backoff_seconds
    DEFAULT_CONNECTION_TIMEOUT_MS src/main/resources/templates internationalization 2025-03-03-quarterly-results
    Donaudampfschifffahrtsgesellschaft convertUtf8ToUtf16Buffer ------------------------""".split()


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return train_randomness_model(
        bootstrap_samples(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    )


@pytest.mark.parametrize(
    "alphabet", [ALPHABET, "0123456789ABCDEF", string.ascii_letters]
)
def test_unseen_keys_are_classified_as_random(model, alphabet):
    rng = random.Random(0)
    assert (
        sum(model.bits("".join(rng.choices(alphabet, k=32))) >= 12 for _ in range(1000))
        >= 970
    )


def test_unseen_identifiers_are_not_classified_as_random(model):
    assert [name for name in IDENTIFIERS if model.bits(name) >= 12] == []


def test_pattern_matches_report_code_point_offsets_with_untrained_model(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀 PASSWORD : 'hunter22' é api_key={'ab12' * 6} token=short token=token=abcdef",
        f"\N{LATIN SMALL LETTER LONG S}ecret=abcdefgh to\N{KELVIN SIGN}en=abcdefgh secret\n=abcdefgh {'f' * 23}",
        f"AKIA{'Z' * 15} xAKIA{'0' * 30}",
        f'{EDGE_CASE_TEXTS[-1]} passwd"="{SAMPLE_SECRET}',
    ] * 2
    untrained_model = train_randomness_model(
        make_df(spark, [(None, True), ("é", False), ("abc", None)], SAMPLES_SCHEMA)
    )
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, texts), "secrets"), untrained_model
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "secrets"),
        enumerate(map(models.shaped_secrets, texts)),
    )


def test_model_detects_secrets_missed_by_patterns(spark, model):
    texts = [
        f"é {SAMPLE_SECRET} and {IDENTIFIERS[0]}",
        f"token={SAMPLE_SECRET}",
        "z" * 3000,
        "order 1234567890" + "0" * 12,
    ]
    expected = [[("random", 2, 26)], [("assign", 0, 30)], [], []]
    assert_rows_equal(
        scan_secrets(documents(spark, texts), model).select("doc_id", "secrets"),
        enumerate(expected),
    )
