"""Document quality filter: a sparse rule ensemble trained on language-agnostic statistics of the full text."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.frames import (
    sample_by_key_hash,
    temp_column_name,
    stored,
    with_text_columns,
)
from logweir.llm.rule_ensemble import EnsembleParams, RuleEnsemble, fit_rule_ensemble
from logweir.llm.words import (
    count_lines_and_duplicates,
    count_repeated_ngram_words,
    split_words,
    utf8_bytes,
)

STATISTICS = (
    "words",
    "words_per_line",
    "word_length",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "letterless_word_share",
    "short_word_share",
    "distinct_word_share",
    "word_concentration",
    "stutter_share",
    "repeated_word_share",
    "repeated_line_share",
)

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = _KINDS = range(5)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the `STATISTICS` columns, computed from ``text``. All are 0 for null or blank text."""
    return with_text_columns(
        docs,
        "text",
        _compute_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    params: EnsembleParams = EnsembleParams(),
) -> RuleEnsemble:
    """Train a model to predict ``labels`` (``doc_id``, ``quality``) using only the text of ``docs``.

    Up to ``max_examples`` labelled documents are sampled by id hash, and only their statistics are collected to the
    driver. Labels other than 0 and 1 and labels with no matching document are ignored. Rows are deduplicated.
    With no training examples, the model scores every document 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = stored(sample_by_key_hash(valid_labels, "doc_id", max_examples))
    examples = with_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    ).drop("text")
    table = (
        examples.distinct()
        .orderBy(F.xxhash64("doc_id"), *examples.columns)
        .limit(max_examples)
        .toArrow()
    )
    return fit_rule_ensemble(
        {name: table[name].to_numpy() for name in STATISTICS},
        table["quality"].to_numpy(),
        params,
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that ``text`` is high quality. Null is scored as empty."""
    row_col = temp_column_name()
    features = with_statistics(docs.select(F.struct("*").alias(row_col), "text"))
    return features.select(
        F.col(row_col).withField(output_col, model.probability()).alias(row_col)
    ).select(f"{row_col}.*")


def is_accepted(score_col: str) -> Column:
    return F.col(score_col) >= 0.5


def drop_low_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return the rows with a quality score of at least 0.5, leaving their columns unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col)
        .where(is_accepted(score_col))
        .drop(score_col)
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return (
        _PUNCTUATION if category[0] == "P" and character not in "#%&*/@\\_" else _SYMBOL
    )


def _count_characters_by_class(vocabulary: pa.Array) -> np.ndarray:
    """Return a matrix of character counts, with one row per character class and one column per word."""
    code_points = np.frombuffer(
        utf8_bytes(vocabulary).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    word_indices = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy()
    )
    flat_indices = class_lookup[code_points] * len(vocabulary) + word_indices
    return np.bincount(flat_indices, minlength=len(_KINDS) * len(vocabulary)).reshape(
        len(_KINDS), len(vocabulary)
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    by_class = _count_characters_by_class(words.vocabulary)
    word_lengths = by_class.sum(axis=0)
    term_freqs = words.tallies()
    n_lines, n_duplicate_lines = count_lines_and_duplicates(texts)

    def sum_per_doc(vocab_values: np.ndarray) -> np.ndarray:
        return words.total(vocab_values[words.values])

    n_chars = sum_per_doc(word_lengths)
    per_character, per_word, per_line = (
        1 / np.maximum(count, 1) for count in (n_chars, words.sizes, n_lines)
    )
    return {
        "words": words.sizes.astype(float),
        "words_per_line": words.sizes * per_line,
        "word_length": n_chars * per_word,
        "upper_share": sum_per_doc(by_class[_UPPER]) * per_character,
        "digit_share": sum_per_doc(by_class[_DIGIT]) * per_character,
        "punctuation_share": sum_per_doc(by_class[_PUNCTUATION]) * per_character,
        "symbol_share": sum_per_doc(by_class[_SYMBOL]) * per_character,
        "letterless_word_share": sum_per_doc(
            by_class[_LOWER] + by_class[_UPPER] + by_class[_DIGIT] == 0
        )
        * per_word,
        "short_word_share": sum_per_doc((word_lengths <= 3) & (by_class[_LOWER] > 0))
        * per_word,
        "distinct_word_share": term_freqs.sizes * per_word,
        "word_concentration": term_freqs.total(
            term_freqs.values * (term_freqs.values - 1)
        )
        * per_word**2,
        "stutter_share": words.total(~words.changes()) * per_word,
        "repeated_word_share": count_repeated_ngram_words(words) * per_word,
        "repeated_line_share": n_duplicate_lines * per_line,
    }
