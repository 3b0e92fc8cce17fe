"""The garbled texts in these tests are synthetic."""

import math
import os
import random
from collections import Counter

import pytest
import sentencepiece

from logweir.llm.fertility import (
    ENTROPY_WINDOW_TOKENS,
    flag_fertility_outliers,
    measure_fertility,
)
from logweir.llm.vocabulary import Vocabulary
from tests.llm import models
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def vocabularies(spark):
    return [Vocabulary(spark, "piece_bpe_32k.model")]


def test_fertility_metrics_match_reference_tokenizer(spark, vocabularies):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    texts = [*EDGE_CASE_TEXTS, "# a\n \n# a\n# a \n \n|<>", "это просто текст and more"]
    metrics = measure_fertility(documents(spark, texts), vocabularies).collect()
    for text, row in zip(texts, metrics, strict=True):
        ids = [
            token for word in models.words_of(text) for token in tokenizer.encode(word)
        ]
        windows = [
            ids[start : start + ENTROPY_WINDOW_TOKENS]
            for start in range(0, len(ids), ENTROPY_WINDOW_TOKENS)
        ]
        entropy_sum = sum(
            n * math.log(len(w) / n, max(len(w), 2))
            for w in windows
            for n in Counter(w).values()
        )
        totals = row.word_chars, sum(map(tokenizer.is_byte, ids)), entropy_sum
        assert row[2:8] == models.base_counts(text)
        assert row[9:] == pytest.approx([total / max(len(ids), 1) for total in totals])
    assert [metrics[n].script for n in (0, 3, -1)] == ["none", "latin", "cyrillic"]


def test_flags_outliers_using_per_language_thresholds(spark, vocabularies):
    rng = random.Random(0)

    def generate_gibberish() -> str:
        return " ".join("".join(rng.choices("qxzjkvw", k=6)) for _ in range(300))

    cases = [("en", prose(n, 300), None) for n in range(30)] + [
        ("xx", generate_gibberish(), None) for _ in range(12)
    ]
    cases += [
        ("en", generate_gibberish(), "chars_per_token"),
        (None, generate_gibberish(), "chars_per_token"),
        ("rare", prose(99, 300), None),
        ("en", prose(98, 12), None),
        (
            "en",
            prose(97, 300).replace("ly ", "ly 𐀀 international environmental ", 12),
            "byte_fallback_share",
        ),
        (
            "en",
            " ".join(rng.choices("the and for not but it is of to in".split(), k=300)),
            "token_entropy",
        ),
        ("ru", " ".join(f"слово{n}" for n in range(20)), None),
        *[("en", text, "base") for text in (None, "", "too short", "again " * 3000)]
        * 2,
    ]
    records = [(n, lang, text) for n, (lang, text, _) in enumerate(cases)]
    docs = with_conflicting_columns(
        make_df(spark, records, "doc_id bigint, lang string, text string"),
        "kept",
        "script",
        "bands",
    )
    flagged_df = flag_fertility_outliers(docs, vocabularies).select(
        "doc_id", "kept", "reason"
    )
    assert_rows_equal(
        flagged_df,
        [(n, reason is None, reason) for n, (*_, reason) in enumerate(cases)],
    )
