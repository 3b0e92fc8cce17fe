"""The copyright holders in these tests are fictional."""

import itertools
import re

import pytest

from logweir.llm.licenses import Automaton, scan_licenses
from tests.llm import models
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

MIT_LICENSE_HEADER = """# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
# documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
# rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""


def test_automaton_matches_equivalent_regex():
    optional_markup = (
        "<<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>"
    )
    automaton = Automaton(
        f'A {optional_markup} <<var;name="x";match=".{{1,2}}">>, <<var;match="a|b c">>'
    )
    pattern = re.compile("a(bc?)?.{1,2}(a|bc)")
    for words in map("".join, itertools.product("abc", repeat=7)):
        match_lengths = [
            length for length in range(8) if pattern.fullmatch(words[:length])
        ]
        assert automaton.longest_match(iter(words)) == max(match_lengths, default=0)


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        '<<var;match=".+">> a',
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton(markup)


def test_scan_requires_mandatory_text_and_allows_other_variations(spark):
    cases = [
        (MIT_LICENSE_HEADER, ["mit"]),
        (MIT_LICENSE_HEADER.replace("without restriction", "with restriction"), []),
        (f"{prose(0, 40_000)} Released under the terms of the MIT licence", ["mit"]),
        (
            "Copyright (c) 2031 Example Works. ALL RIGHTS\nRESERVED",
            ["copyright", "reserved"],
        ),
        (
            "GNU General Public License as published by the Free Software Foundation, version 2",
            ["gpl-2.0", "gpl"],
        ),
        ("CC-BY-NC-SA", ["cc-by", "cc-by-nc", "cc-by-nc-sa"]),
        ("it ends in cc", []),
        ("by the next text; écc by; Apache License, Version 1.1", []),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ] * 2
    scanned_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, [text for text, _ in cases]), "notices"
        )
    )
    expected = [
        (n, models.family_phrases(text)[0], labels)
        for n, (text, labels) in enumerate(cases)
    ]
    assert_rows_equal(scanned_df.select("doc_id", "n_words", "notices.label"), expected)


def test_custom_template_returns_spans_and_notice_share(spark):
    scanned_df = scan_licenses(
        documents(spark, ["x", "keep out: Private! or private"]), [("own", "private")]
    )
    assert_rows_equal(
        scanned_df.select("notices", "notice_share"),
        [([], 0.0), ([("own", 2, 3), ("own", 4, 5)], 0.4)],
    )
