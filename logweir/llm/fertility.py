"""Quality filters based on tokeniser fertility.

Public vocabularies are trained on natural text, so documents with unusually short tokens, heavy byte fallback or low
token entropy are rarely prose. Typical values vary by language, so the accepted ranges (bands) are fitted to the
corpus itself, per language and script, from histograms over all its documents.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.frames import temp_column_name, stored, with_text_columns
from logweir.llm.vocabulary import Vocabulary
from logweir.llm.words import (
    Ragged,
    Words,
    count_lines_and_duplicates,
    count_repeated_ngram_words,
    split_words,
)
from logweir.operators.lookup import join_summary

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Entropy is averaged over non-overlapping windows of this many tokens, so that it does not grow with text length.
ENTROPY_WINDOW_TOKENS = 256
BINS_PER_UNIT = 1000
# Distance from the median to a quartile of a normal distribution, in standard deviations.
QUARTILE_Z_SCORE = 0.6745

# Metric name -> (minimum spread, reject low outliers, reject high outliers).
MEASURES = {
    "chars_per_token": (0.05, True, True),
    "byte_fallback_share": (0.01, False, True),
    "token_entropy": (0.01, True, False),
}

_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, script string, chars_per_token double, byte_fallback_share double, token_entropy double"""


@dataclass(frozen=True)
class BandTolerance:
    """Settings that control the width of the accepted bands.

    A band extends ``deviations`` robust standard deviations from the median. For texts shorter than ``steady_words``
    words, it is scaled by ``sqrt(steady_words / n_words)`` to allow for sampling noise. Fitting a band requires at
    least ``min_documents`` documents.
    """

    deviations: float = 6.0
    steady_words: int = 200
    min_documents: int = 10


def measure_fertility(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Add or overwrite metric columns computed over the full ``text``. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
      ``n_repeat_words`` (words covered by a 5-gram that occurs more than once in the text).
    - ``base_failed``: fewer than `MIN_WORDS` words, or more than `MAX_REPEATED_PERCENT` of them repeated.
    - ``script``: the most common script among word-initial letters, or ``none``.
    - ``chars_per_token``, ``byte_fallback_share`` and ``token_entropy``, averaged over ``vocabularies``.

    Null or blank texts get 0 for every metric and fail the base rule.
    """
    if not vocabularies:
        raise ValueError("fertility needs at least one vocabulary")
    return with_text_columns(
        docs, "text", partial(_measure_batch, vocabularies), _SCHEMA
    )


def fit_bands(
    metrics_df: DataFrame, tolerance: BandTolerance = BandTolerance()
) -> DataFrame:
    """Compute each metric's ``median`` and ``spread`` per ``script`` and ``lang``, over rows passing the base rule.

    A language that is null or has too few documents falls back to script-level statistics. If the script also has too
    few, no band is produced. ``row_count`` includes all of the language's rows, even those failing the base rule.
    """
    bins = [
        F.expr(f"struct('{name}' AS measure, round({name} * {BINS_PER_UNIT}) AS bin)")
        for name in MEASURES
    ]
    histogram = metrics_df.where("NOT base_failed").select(
        "script", "lang", F.inline(F.array(*bins))
    )
    histogram = stored(histogram.groupBy("script", "lang", "measure", "bin").count())
    language_stats = _compute_robust_stats(
        histogram.where("lang IS NOT NULL"), ["script", "lang"], "own", tolerance
    )
    script_stats = _compute_robust_stats(histogram, ["script"], "pooled", tolerance)
    language_counts = metrics_df.groupBy("script", "lang").agg(
        F.count("*").alias("row_count")
    )
    joined_df = language_counts.join(language_stats, ["script", "lang"], "left").join(
        script_stats, "script"
    )
    return joined_df.select(
        "script", "lang", "row_count", F.coalesce("own", "pooled").alias("bands")
    )


def _compute_robust_stats(
    histogram: DataFrame, keys: list[str], output_col: str, tolerance: BandTolerance
) -> DataFrame:
    window = Window.partitionBy(*keys, "measure")
    q1, median, q3 = (
        F.min(F.when(4 * F.col("reached") >= quartile * F.col("total"), F.col("bin")))
        / BINS_PER_UNIT
        for quartile in (1, 2, 3)
    )
    # Estimate the spread from the quartile nearer the median, since low-quality text tends to skew only one tail.
    spread = F.least(median - q1, q3 - median) / QUARTILE_Z_SCORE
    band_cols = [
        F.max(F.when(F.col("measure") == metric, F.col("band"))).alias(metric)
        for metric in MEASURES
    ]
    return (
        histogram.groupBy(*keys, "measure", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "reached": F.sum("count").over(window.orderBy("bin")),
                "total": F.sum("count").over(window),
            }
        )
        .where(F.col("total") >= tolerance.min_documents)
        .groupBy(*keys, "measure")
        .agg(F.struct(median.alias("median"), spread.alias("spread")).alias("band"))
        .groupBy(*keys)
        .agg(F.struct(*band_cols).alias(output_col))
    )


def apply_bands(
    metrics_df: DataFrame, bands: DataFrame, tolerance: BandTolerance = BandTolerance()
) -> DataFrame:
    """Add or overwrite ``kept`` and ``reason`` (``base``, the first metric outside its band, or null if kept).

    Rows without a band are checked against the base rule only. Duplicate rows all get the same result.
    """
    row_col = temp_column_name()
    required_cols = ["doc_id", "script", "lang", "n_words", "base_failed", *MEASURES]
    packed_df = metrics_df.select(F.struct("*").alias(row_col), *required_cols)
    joined_df = join_summary(
        packed_df, bands, ["script", "lang"], ["doc_id"], how="left"
    )
    outlier_reasons = [
        F.when(_is_outside_band(name, tolerance), name) for name in MEASURES
    ]
    reason = F.coalesce(F.when(F.col("base_failed"), "base"), *outlier_reasons)
    flagged_row = (
        F.col(row_col).withField("kept", reason.isNull()).withField("reason", reason)
    )
    return joined_df.select(flagged_row.alias(row_col)).select(f"{row_col}.*")


def _is_outside_band(metric: str, tolerance: BandTolerance) -> Column:
    min_spread, rejects_low, rejects_high = MEASURES[metric]
    band = F.col("bands")[metric]
    length_factor = F.sqrt(
        F.greatest(F.try_divide(F.lit(tolerance.steady_words), "n_words"), F.lit(1.0))
    )
    threshold = (
        tolerance.deviations
        * F.greatest(band["spread"], F.lit(min_spread))
        * length_factor
    )
    deviation = F.col(metric) - band["median"]
    return (F.lit(rejects_low) & (deviation < -threshold)) | (
        F.lit(rejects_high) & (deviation > threshold)
    )


def flag_fertility_outliers(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    tolerance: BandTolerance = BandTolerance(),
) -> DataFrame:
    """Fit and apply bands to ``docs``, returning ``doc_id``, ``lang``, the metrics, ``kept`` and ``reason``."""
    metrics_df = stored(
        measure_fertility(docs.select("doc_id", "lang", "text"), vocabularies).drop(
            "text"
        )
    )
    return apply_bands(metrics_df, fit_bands(metrics_df, tolerance), tolerance)


def _measure_batch(
    vocabularies: Sequence[Vocabulary], texts: pa.Array
) -> dict[str, np.ndarray]:
    words = split_words(texts)
    char_counts = words.total(words.lengths())
    repeat_counts = count_repeated_ngram_words(words)
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()
    metric_sums = np.zeros((len(MEASURES), len(texts)))
    for vocabulary in vocabularies:
        tokens = vocabulary.encode_words(words)
        token_counts = np.maximum(tokens.sizes, 1)
        metric_sums += (
            char_counts / token_counts,
            tokens.total(vocabulary.is_raw_byte[tokens.values]) / token_counts,
            _compute_normalized_entropy(tokens),
        )
    return {
        "n_words": words.sizes,
        "word_chars": char_counts,
        "n_symbols": words.total(symbol_counts[words.values]),
        "n_dup_lines": count_lines_and_duplicates(texts)[1],
        "n_repeat_words": repeat_counts,
        "base_failed": (words.sizes < MIN_WORDS)
        | (100 * repeat_counts > MAX_REPEATED_PERCENT * words.sizes),
        "script": _detect_scripts(words),
        **dict(zip(MEASURES, metric_sums / len(vocabularies))),
    }


def _compute_normalized_entropy(tokens: Ragged) -> np.ndarray:
    """Compute each window's entropy as a fraction of its maximum, and return the token-weighted mean per text."""
    text_ids = tokens.owners
    window_starts = np.flatnonzero(
        (np.arange(len(text_ids)) - tokens.bounds[text_ids]) % ENTROPY_WINDOW_TOKENS
        == 0
    )
    windows = Ragged(tokens.values, np.append(window_starts, len(text_ids)))
    frequencies = windows.tallies()
    window_sizes = windows.sizes[frequencies.owners]
    entropy_terms = (
        frequencies.values
        * np.log2(window_sizes / frequencies.values)
        / np.log2(np.maximum(window_sizes, 2))
    )
    return np.bincount(
        text_ids[window_starts][frequencies.owners], entropy_terms, len(tokens)
    ) / np.maximum(tokens.sizes, 1)


def _detect_scripts(words: Words) -> np.ndarray:
    """Return each text's most common word-initial script, taken from the first word of the letter's Unicode name."""
    initials = pc.utf8_slice_codeunits(words.vocabulary, 0, 1).dictionary_encode()
    scripts = [
        (
            unicodedata.name(initial, "other").split()[0].lower()
            if initial.isalpha()
            else ""
        )
        for initial in initials.dictionary.to_pylist()
    ]
    script_names, script_ids = np.unique(["", *scripts], return_inverse=True)
    flat_indices = (
        words.owners * len(script_names)
        + script_ids[1:][initials.indices.to_numpy()][words.values]
    )
    script_counts = np.bincount(
        flat_indices, minlength=len(words) * len(script_names)
    ).reshape(len(words), len(script_names))
    script_counts[:, 0] = 0
    return np.array(["none", *script_names[1:]])[script_counts.argmax(axis=1)]
