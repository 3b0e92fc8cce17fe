"""Detect credentials in text using known patterns and a randomness score.

Two character-level Markov chains are trained from labelled strings, one on random keys and one on ordinary
identifiers. A long run of key characters is reported when it is much more likely under the first. Unlike an entropy
threshold, this ignores ``getConfigurationValueOrDefault`` while still detecting a key of the same length.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.columns import with_column_evaluated_once
from logweir.llm.frames import sample_by_key_hash, clean_text_column, with_text_columns
from logweir.operators.arguments import require_positive

# Known credential formats: (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

# Characters that can appear in a key, grouped by class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Transition probabilities interpolate character-level, class-level and uniform estimates, so that neither an unseen
# word nor a single rare transition causes a false positive.
CHARACTER_WEIGHT = 0.7
CLASS_WEIGHT = 0.27
CHANCE_WEIGHT = 0.03

# Common words in identifiers and paths.
IDENTIFIER_WORDS = """abstract access account adapter api application array async authentication backup batch block buffer
    build cache callback check class client column command component config connection context controller copy count
    create database debug default delete dispatch document download element engine event exception execute export
    factory field file filter format function get graph group handler header http image import index input instance item
    java job json key layout length library link list load local log manager map max message method model module name
    network node number object option output package page parse path player plugin policy process project property
    provider proxy public query queue read record request resource response result schema search security server service
    session set size source spring start state static status stream string style system table task test text thread
    timeout type update user util value version view widget window workflow write""".split()

_CHAR_TO_INDEX = bytes.maketrans(ALPHABET.encode(), bytes(range(len(ALPHABET))))


@dataclass(frozen=True, eq=False)
class RandomnessModel:
    """``log_ratios[a, b]`` is the log2 likelihood ratio of ``b`` following ``a`` in a key versus an identifier."""

    log_ratios: np.ndarray

    def bits(self, candidate: str) -> float:
        """Return the log-likelihood ratio of a string over `ALPHABET`. It is positive if the string looks random.

        Each distinct bigram counts once, so repeating a rare bigram does not inflate the score.
        """
        char_indices = np.frombuffer(
            candidate.encode().translate(_CHAR_TO_INDEX), np.uint8
        )
        bigram_mask = np.zeros(self.log_ratios.shape, bool)
        bigram_mask[char_indices[:-1], char_indices[1:]] = True
        return float(self.log_ratios[bigram_mask].sum())


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to all ``samples`` (``text``, ``is_random``). Only bigram counts are collected.

    Nulls and characters outside `ALPHABET` are skipped. With no samples, every string scores 0.
    """
    bigrams = F.regexp_extract_all("text", F.lit(f"(?=([{ALPHABET}]{{2}}))"), 1)
    bigrams_df = samples.where("is_random IS NOT NULL").select(
        "is_random", F.explode(bigrams).alias("pair")
    )
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for is_random, (first, second), count in (
        bigrams_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[int(is_random), ALPHABET.index(first), ALPHABET.index(second)] = count
    return RandomnessModel(
        np.log2(
            _estimate_transition_probs(counts[1])
            / _estimate_transition_probs(counts[0])
        )
    )


def _estimate_transition_probs(counts: np.ndarray) -> np.ndarray:
    class_sizes = np.array([len(chars) for chars in CHARACTER_CLASSES])
    membership = np.repeat(np.eye(len(CHARACTER_CLASSES)), class_sizes, axis=0)
    class_counts = membership.T @ counts @ membership + 1
    class_probs = (
        membership
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / class_sizes)
        @ membership.T
    )
    char_probs = counts + len(ALPHABET) * class_probs
    char_probs /= char_probs.sum(axis=1, keepdims=True)
    return (
        CHARACTER_WEIGHT * char_probs
        + CLASS_WEIGHT * class_probs
        + CHANCE_WEIGHT / len(ALPHABET)
    )


def bootstrap_samples(docs: DataFrame, max_documents: int = 200) -> DataFrame:
    """Generate labelled training samples from at most ``max_documents`` documents of an unlabelled corpus.

    Negative samples join adjacent words from the text and `IDENTIFIER_WORDS` in common identifier, path and slug
    styles. Each is paired with a positive sample: a digest in one of the common key encodings.
    """
    texts_df = sample_by_key_hash(
        docs.select("doc_id", "text"), "doc_id", max_documents
    ).select(clean_text_column("text").alias("text"))
    texts_df = texts_df.union(docs.sparkSession.range(1).select(F.lit("")))
    augmented_text = F.lower(
        F.concat_ws(" ", F.lit(" ".join(IDENTIFIER_WORDS)), "text")
    )
    phrases_df = (
        with_column_evaluated_once(
            texts_df,
            "words",
            F.regexp_extract_all(augmented_text, F.lit(r"\b[a-z]{2,}\b"), 0),
        )
        .select(
            F.xxhash64("text").alias("seed"),
            "words",
            F.expr("explode(sequence(1, size(words) - 2)) AS at"),
        )
        .selectExpr(
            "slice(words, at, 3) AS parts",
            "unhex(sha2(concat_ws(' ', seed, at), 256)) AS digest",
        )
    )
    snake_case = F.array_join("parts", "_")
    title_case = F.initcap(F.array_join("parts", " "))
    number = F.pmod(F.hash("digest"), F.lit(2100)).cast("string")
    identifiers = [
        snake_case,
        F.replace(title_case, F.lit(" ")),
        F.upper(snake_case),
        F.array_join("parts", ""),
        F.regexp_replace(title_case, " ", F.right(number, F.lit(2))),
        F.concat_ws("/", "parts", number, "parts"),
        F.concat_ws("-", number, "parts", number),
    ]
    base64 = F.replace(F.base64("digest"), F.lit("="))
    alphanumeric = F.translate(base64, "+/", "")
    keys = [
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
        F.hex("digest"),
        F.lower(F.hex("digest")),
    ]

    def build_sample(styles: list[Column], is_random: bool) -> Column:
        text = F.array(*styles)[F.pmod(F.xxhash64("digest"), F.lit(len(styles)))]
        return F.struct(text.alias("text"), F.lit(is_random).alias("is_random"))

    return phrases_df.select(
        F.inline(F.array(build_sample(identifiers, False), build_sample(keys, True)))
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_bits: float = 12.0,
) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and exclusive ``end``, in code points, of each finding.

    Each entry in `SECRET_PATTERNS` reports the full span of its leftmost non-overlapping matches. Any run of at least
    ``min_length`` key characters scoring at least ``min_bits`` is then reported as ``random``, unless pattern matches
    already cover it. Findings are sorted by start, then by kind in that same order. A null or empty ``text`` has no
    findings. Does not shuffle.
    """
    require_positive(min_length=min_length)
    scan = partial(_scan_batch, model, f"[{ALPHABET}]{{{min_length},}}", min_bits)
    return with_text_columns(
        docs,
        "text",
        scan,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (text index, match) pairs. Arrow's regex engine is a fast prefilter but cannot report match positions."""
    regex = re.compile(pattern, re.ASCII)
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in regex.finditer(texts[index].as_py()):
            yield index, match


def _scan_batch(
    model: RandomnessModel, candidate: str, min_bits: float, texts: pa.Array
) -> dict:
    findings = [[] for _ in range(len(texts))]
    coverage_masks: dict[int, np.ndarray] = {}
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for index, match in _find_matches(texts, pattern):
            if len(match[group]) >= min_length:
                findings[index].append((kind, *match.span()))
                if index not in coverage_masks:
                    coverage_masks[index] = np.zeros(len(match.string), bool)
                coverage_masks[index][slice(*match.span())] = True
    for index, match in _find_matches(texts, candidate):
        is_covered = (
            index in coverage_masks
            and coverage_masks[index][slice(*match.span())].all()
        )
        if not is_covered and model.bits(match[0]) >= min_bits:
            findings[index].append((RANDOM_KIND, *match.span()))
    return {
        "secrets": [
            sorted(text_findings, key=lambda finding: finding[1])
            for text_findings in findings
        ]
    }
