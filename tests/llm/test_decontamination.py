"""Tests for benchmark decontamination. All questions and the people in them are fictional."""

import pytest

from logweir.llm.decontamination import (
    decontaminate,
    find_contamination,
    flag_contamination,
    with_templates,
)
from logweir.operators import lookup
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_tuples

QUESTION_TEMPLATE = (
    "{0} carries {2} {4} of flour to the bakery and {1} carries {3} {4} more than that. "
    "If {5} spills {2} {4} on the road, how much more flour does {6} deliver than {7} does?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ansa", "Borin", "12", "five", "pounds", "Ansa", "Borin", "Ansa"
)
SHORT_TEXT = "Die Straße führt über den Fluß"


def test_replaces_numbers_names_and_units_with_placeholders(spark):
    template = (
        with_templates(documents(spark, ["How far? Ansa ran 1,200.5 km, TWICE; 日本"]))
        .first()
        .template
    )
    assert template == [
        "how",
        "far",
        "<name>",
        "ran",
        "<number>",
        "<unit>",
        "<number>",
        "日",
        "本",
    ]


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 1024, 0])
def test_detects_copies_and_consistent_variants_without_false_positives(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    variant = QUESTION_TEMPLATE.format(
        "Cato", "Dree", "3.5", "40", "kg", "Cato", "Dree", "Cato"
    )
    cases = [
        (f"{prose(1)} {ORIGINAL_QUESTION} {prose(2)}", (1, 0)),
        (ORIGINAL_QUESTION.upper().replace(" ", "\n"), (1, 0)),
        (ORIGINAL_QUESTION.title(), (1, 0)),
        (ORIGINAL_QUESTION.replace("bakery", "old village bakery"), (1, 0)),
        (" ".join(ORIGINAL_QUESTION.split()[10:24]), (1, 0)),
        (variant, (1, 5)),
        (f"{variant} {variant.replace('Cato', 'Emel')}", (1, 5)),
        (ORIGINAL_QUESTION.lower().replace("12", "13"), (1, 1)),
        (f"so: {SHORT_TEXT.upper()}.", (2, 0)),
        (
            QUESTION_TEMPLATE.format(
                "Cato", "Dree", "3", "4", "kg", "Emel", "Finn", "Gila"
            ),
            None,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[10:19]), None),
        ("9 8 7 6 5 4 3 2 1 0", None),
        ("yes, it is", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    benchmark_items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_TEXT),
        (3, "1 2 3 4 5 6 7 8 9"),
        (4, "yes"),
        (5, None),
        (None, ""),
    ]
    matches = find_contamination(
        documents(spark, [text for text, _ in cases]),
        make_df(spark, benchmark_items, BENCHMARK_SCHEMA),
    ).collect()
    expected = [
        (doc_id, *expected_match)
        for doc_id, (_, expected_match) in enumerate(cases)
        if expected_match
    ]
    assert (
        sorted((row.doc_id, row.item_id, row.changed_slots) for row in matches)
        == expected
    )
    assert [
        (row.first_word, row.last_word, row.coverage)
        for row in matches
        if row.doc_id == 0
    ] == [(60, 94, 1.0)]


def test_preserves_duplicate_ids_nulls_and_conflicting_columns(spark):
    records = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (1, "clean"),
        (None, ORIGINAL_QUESTION),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, records, DOCS_SCHEMA), "doc_key", "coverage", "words", "item_id"
    )
    benchmark_df = with_conflicting_columns(
        make_df(
            spark, [(None, ORIGINAL_QUESTION), (7, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA
        ),
        "doc_id",
        "item",
    )
    flagged_df = flag_contamination(docs_df, benchmark_df).select(
        "contaminated", "n_items", "item_id", "words"
    )
    assert_rows_equal(
        flagged_df, [(True, 2, 7, "mine")] * 3 + [(False, 0, None, "mine")] * 2
    )
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df),
        [row for row in collect_tuples(docs_df) if row[1] != ORIGINAL_QUESTION],
    )


def test_flags_and_drops_documents_when_matches_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 256)
    docs_df = documents(
        spark, [f"{prose(n, 10)} {SHORT_TEXT * (n % 2)}" for n in range(60)]
    )
    benchmark_df = make_df(spark, [(1, SHORT_TEXT)], BENCHMARK_SCHEMA)
    flagged_df = flag_contamination(docs_df, benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert_rows_equal(flagged_df, [(n, n % 2 == 1) for n in range(60)])
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df),
        [row for row in collect_tuples(docs_df) if row[0] % 2 == 0],
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert_rows_equal(
        decontaminate(
            documents(spark, [ORIGINAL_QUESTION]), make_df(spark, [], BENCHMARK_SCHEMA)
        ),
        [(0, ORIGINAL_QUESTION)],
    )
