"""Detect licence notices by matching tokenized text against automata compiled from licence templates.

Templates use SPDX licence template markup, except that lengths are measured in words:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional section. Optional sections can be nested.
- ``<<var;match="this|or that">>`` matches one of several alternatives.
- ``<<var;match=".{2,5}">>`` matches any two to five words. ``.+`` and ``.*`` are capped at `MAX_REPLACED_WORDS`.

All other text is required and must match word for word. A word is a run of ASCII alphanumeric or non-ASCII
characters, with A-Z lower-cased, so punctuation, line breaks and comment markers are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logweir.llm.frames import with_text_columns
from logweir.llm.license_templates import FAMILY_PHRASES, NOTICES
from logweir.llm.words import ALPHANUMERIC, Words, split_words

MAX_REPLACED_WORDS = 20

_ANY_WORD = "*"
_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(r'var;(?:.*;)?match="([^"]*)"', re.DOTALL)
_BOUNDED_WILDCARDS = {
    ".+": f".{{1,{MAX_REPLACED_WORDS}}}",
    ".*": f".{{0,{MAX_REPLACED_WORDS}}}",
}


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


class Automaton:
    """Word-level NFA compiled from a template. State 0 is the start state, and each transition consumes one word."""

    def __init__(self, markup: str):
        self._moves: list[dict[str, set[int]]] = [{}]
        end_states, optional_stack = {0}, []
        for index, part in enumerate(_MARKUP_PATTERN.split(markup)):
            if index % 2 == 0:
                end_states = self._add_wording(end_states, part)
            elif part == "beginOptional":
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif variable_match := _VARIABLE_PATTERN.fullmatch(part):
                end_states = self._add_variable(end_states, variable_match[1])
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        if optional_stack:
            raise ValueError("a template leaves an optional region open")
        if 0 in end_states or _ANY_WORD in self._moves[0]:
            raise ValueError(
                "a template needs mandatory wording and cannot begin with free text"
            )
        self._accepting = end_states

    def _add_word(self, end_states: set[int], word: str) -> set[int]:
        new_state = len(self._moves)
        self._moves.append({})
        for state in end_states:
            self._moves[state].setdefault(word, set()).add(new_state)
        return {new_state}

    def _add_wording(self, end_states: set[int], phrase: str) -> set[int]:
        words = _tokenize(pa.array([phrase]))
        for word in words.vocabulary.take(words.values).to_pylist():
            end_states = self._add_word(end_states, word)
        return end_states

    def _add_variable(self, end_states: set[int], pattern: str) -> set[int]:
        quantifier = re.fullmatch(
            r"\.\{(\d+),(\d+)\}", _BOUNDED_WILDCARDS.get(pattern, pattern)
        )
        if not quantifier:
            return set().union(
                *(
                    self._add_wording(end_states, phrase)
                    for phrase in pattern.split("|")
                )
            )
        states_by_length = [end_states]
        for _ in range(int(quantifier[2])):
            states_by_length.append(self._add_word(states_by_length[-1], _ANY_WORD))
        return set().union(*states_by_length[int(quantifier[1]) :])

    @property
    def wording(self) -> set[str]:
        return {word for transitions in self._moves for word in transitions}

    def openings(self) -> Iterator[tuple[str, str]]:
        """Yield the bigrams that can start a match. The second word is ``*`` if it is unconstrained."""
        for first, states in self._moves[0].items():
            for state in states:
                for second in (
                    [_ANY_WORD] if state in self._accepting else self._moves[state]
                ):
                    yield first, second

    def longest_match(self, words: Iterator[str]) -> int:
        """Return the length of the longest matching prefix of ``words``, or 0 if there is no match."""
        states, longest = {0}, 0
        for length, word in enumerate(words, 1):
            states = {
                dst
                for state in states
                for key in (word, _ANY_WORD)
                for dst in self._moves[state].get(key, ())
            }
            if not states:
                break
            if not states.isdisjoint(self._accepting):
                longest = length
        return longest


class _LicenseScanner:
    """Template automata indexed by leading bigram, so that vectorized lookups filter out nearly all text."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._automata = [(label, Automaton(markup)) for label, markup in templates]
        vocabulary = set().union(
            *(automaton.wording for _, automaton in self._automata)
        ) - {_ANY_WORD}
        self._known = [_ANY_WORD, *sorted(vocabulary)]
        word_ids = {word: word_id for word_id, word in enumerate(self._known)}
        self._opened_by = defaultdict(set)
        for index, (_, automaton) in enumerate(self._automata):
            for first, second in automaton.openings():
                for second_id in (
                    word_ids.values() if second == _ANY_WORD else [word_ids[second]]
                ):
                    self._opened_by[word_ids[first] * len(word_ids) + second_id].add(
                        index
                    )

    def matches(self, words: Words) -> Iterator[tuple[int, str, int, int]]:
        """Yield (text index, label, start, end) for each template's leftmost-longest matches.

        Word offsets are relative to the whole batch.
        """
        word_ids = (
            pc.index_in(words.vocabulary, pa.array(self._known, pa.large_string()))
            .fill_null(0)
            .to_numpy()
        )
        symbols = np.append(word_ids[words.values], 0)
        starts = np.flatnonzero(symbols)
        bigrams = (
            symbols[starts].astype(np.int64) * len(self._known) + symbols[starts + 1]
        )
        is_candidate = np.isin(bigrams, list(self._opened_by))
        starts = starts[is_candidate]
        bigrams = bigrams[is_candidate]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        last_match_end = [0] * len(self._automata)
        for text_index, start, bigram in zip(
            text_indices.tolist(), starts.tolist(), bigrams.tolist()
        ):
            for index in sorted(self._opened_by[bigram]):
                label, automaton = self._automata[index]
                remaining_words = map(
                    self._known.__getitem__,
                    symbols[start : words.bounds[text_index + 1]],
                )
                if start >= last_match_end[index] and (
                    length := automaton.longest_match(remaining_words)
                ):
                    last_match_end[index] = start + length
                    yield text_index, label, start, start + length


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = (*FAMILY_PHRASES, *NOTICES)
) -> DataFrame:
    """Match (label, markup) templates against the full ``text``, adding or replacing three columns without a shuffle.

    ``n_words`` is the word count. ``notices`` lists each match's ``label``, ``start`` and exclusive ``end``, as
    zero-based word offsets. ``notice_share`` is the fraction of words covered by a match, which distinguishes a
    licence file from a document that only contains a notice. Matches of different templates may overlap. Null or
    empty text has no words, no notices and a ``notice_share`` of 0.
    """
    schema = "n_words long, notices array<struct<label: string, start: long, end: long>>, notice_share double"
    return with_text_columns(
        docs, "text", partial(_scan_batch, _LicenseScanner(templates)), schema
    )


def _scan_batch(scanner: _LicenseScanner, texts: pa.Array) -> dict:
    words = _tokenize(texts)
    notices = [[] for _ in range(len(words))]
    is_covered = np.zeros(len(words.values), bool)
    for text_index, label, start, end in scanner.matches(words):
        notices[text_index].append(
            (label, start - words.bounds[text_index], end - words.bounds[text_index])
        )
        is_covered[start:end] = True
    coverage = words.total(is_covered) / np.maximum(words.sizes, 1)
    return {"n_words": words.sizes, "notices": notices, "notice_share": coverage}
