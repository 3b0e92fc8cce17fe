"""Learn message templates from free text, such as ``slow <*> lookup took <*>``, so that errors count by kind.

1. Words with a digit are parameters from the start, which reduces the log to its distinct patterns.
2. Patterns with the same first word and punctuation form a family. Within one, a word is a parameter too if many
   different words stand in its place next to the same neighbour.
3. A rare template that begins like a common one joins it, with whatever follows, such as a stack trace, as one
   more parameter.

Messages are counted and joined, never compared in pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.arguments import require_positive
from logweir.operators.lookup import broadcast_if_small, join_summary
from logweir.operators.ranking import get_top_row_per_key
from logweir.storage import materialize

PARAMETER_PLACEHOLDER = "<*>"

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"


def message_pattern(content: Column) -> Column:
    """Replace every number in a message with 0. This is the only per-entry computation."""
    return F.regexp_replace(content, r"\d+", "0")


def learn_templates(
    entries: DataFrame, min_variants: int = 4, min_share: float = 0.001
) -> DataFrame:
    """Return one row per distinct ``pattern``, with its ``template``, ``template_id`` and ``entries`` count.

    Rare templates are merged into common ones, which cover at least ``min_share`` of the entries. The result is a
    plain table that can be saved and reused to assign new entries to the same templates.
    """
    require_positive(min_variants=min_variants, min_share=min_share)
    pattern_counts = entries.groupBy(
        message_pattern(F.col("content")).alias("pattern")
    ).agg(F.count("*").alias("entries"))
    words, separators = _split_words_and_separators()
    tokenized_df = pattern_counts.withColumns(
        {"pattern_id": F.unhex(F.md5("pattern")), "words": words, "gaps": separators}
    )
    patterns = _merge_into_common_templates(
        materialize(_mask_parameters(materialize(tokenized_df), min_variants)),
        min_share,
    )
    templates = patterns.select(
        "pattern",
        _join_words_and_separators(F.col("words"), F.col("gaps")).alias("template"),
        "entries",
    )
    return templates.withColumn("template_id", F.md5("template"))


def assign_templates(entries: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``template`` and ``template_id`` to every entry, using the saved output of `learn_templates`.

    A pattern not seen during training becomes its own template, with its numbers as parameters.
    """
    keyed_df = entries.withColumn("pattern", message_pattern(F.col("content")))
    lookup_df = templates.select("pattern", "template", "entries")
    joined_df = join_summary(
        keyed_df,
        lookup_df,
        ["pattern"],
        ["partition_id", "msg_offset"],
        "entries",
        "left",
        True,
    )
    assigned_df = joined_df.withColumn(
        "template",
        F.coalesce(
            "template", _join_words_and_separators(*_split_words_and_separators())
        ),
    )
    return assigned_df.withColumn("template_id", F.md5("template")).drop(
        "pattern", "entries"
    )


def _split_words_and_separators() -> tuple[Column, Column]:
    """Split ``pattern`` into words and the separators around them, masking words that contain a number."""
    text = F.trim(F.regexp_replace("pattern", r"\s+", " "))
    words = F.transform(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lambda word: F.when(word.contains("0"), PARAMETER_PLACEHOLDER).otherwise(word),
    )
    return words, F.split(text, _WORD_PATTERN)


def _join_words_and_separators(words: Column, separators: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, words, lambda sep, word: F.concat_ws("", sep, word)), ""
    )


def _mask_parameters(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Mask positions where at least ``min_variants`` distinct words in a family share the previous or next word."""
    position = F.col("place")
    context_keys = (
        F.xxhash64("family", position, F.lit(offset), F.get("words", position + offset))
        for offset in (-1, 1)
    )
    word_contexts = (
        patterns.withColumn("family", F.xxhash64(F.get("words", 0), "gaps"))
        .select(
            "pattern_id",
            "family",
            "words",
            F.posexplode("words").alias("place", "word"),
        )
        .select(
            "pattern_id",
            "place",
            "word",
            F.explode(F.array(*context_keys)).alias("slot"),
        )
    )
    variable_contexts = (
        word_contexts.groupBy("slot")
        .agg(
            F.count_distinct("word").alias("variants"), F.count("*").alias("row_count")
        )
        .where(F.col("variants") >= min_variants)
    )
    parameter_positions = (
        join_summary(word_contexts, variable_contexts, ["slot"], ["pattern_id"])
        .groupBy("pattern_id")
        .agg(F.collect_set("place").alias("places"))
    )
    masked_words = F.transform(
        "words",
        lambda word, i: F.when(
            F.array_contains("places", i), PARAMETER_PLACEHOLDER
        ).otherwise(word),
    )
    return patterns.join(parameter_positions, "pattern_id", "left").select(
        "pattern", "entries", masked_words.alias("words"), "gaps"
    )


def _merge_into_common_templates(patterns: DataFrame, min_share: float) -> DataFrame:
    """Map each pattern to a common template by longest prefix match, leaving unmatched patterns unchanged."""
    total_entries = patterns.agg(F.sum("entries")).scalar()
    common_templates = materialize(
        patterns.groupBy(
            F.col("words").alias("common_words"), F.col("gaps").alias("common_gaps")
        )
        .agg(F.sum("entries").alias("common_entries"))
        .where(F.col("common_entries") >= min_share * total_entries)
        .withColumns(
            {
                "length": F.size("common_words"),
                "fixed": F.size(F.array_remove("common_words", PARAMETER_PLACEHOLDER)),
            }
        )
    )
    prefix_condition = f"""
        get(words, 0) = get(common_words, 0) AND fixed > 0 AND length <= size(words)
        AND slice(gaps, 1, length) = slice(common_gaps, 1, length)
        AND size(filter(common_words, (word, at) -> word NOT IN ('{PARAMETER_PLACEHOLDER}', get(words, at)))) = 0
    """
    matches = patterns.join(
        broadcast_if_small(common_templates), F.expr(prefix_condition), "left"
    )
    has_suffix = "size(words) > length"
    return get_top_row_per_key(
        matches, ["pattern"], "length", "fixed", "common_words"
    ).selectExpr(
        "pattern",
        "entries",
        f"if({has_suffix}, array_append(common_words, '{PARAMETER_PLACEHOLDER}'), nvl(common_words, words)) AS words",
        f"if({has_suffix}, slice(gaps, 1, length + 1), gaps) AS gaps",
    )
