"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are converted to templates that replace those words with typed placeholders (slots). Template n-grams are
hash-joined, and each match aligns a document span with an item. An alignment is kept if its slot substitutions are
consistent: each value has a single replacement, and distinct names stay distinct. N-grams of the lower-cased words are
joined in the same pass, so verbatim copies are detected regardless of case or number of slots.

Only DataFrame functions are used. If the benchmark is small enough to broadcast, the corpus is scanned without a
shuffle and later steps process only the matches. Larger benchmarks are joined using a Bloom filter.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.columns import with_column_evaluated_once
from logweir.llm.frames import temp_column_name, stored
from logweir.llm.sparse_join import join_sparse
from logweir.operators.arguments import require_positive
from logweir.operators.lookup import broadcast_if_small

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Match a run of letters, a number with its separators, or one kana or Han character. Anything else is a delimiter.
WORD_PATTERN = r"[a-z\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]++|[0-9]++(?:[.,][0-9]++)*+|[\x{3040}-\x{9FFF}]"

# English words for quantities.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen half quarter twice thrice double triple""".split()

# English units of length, mass, volume, time and money, followed by their symbols. Nouns also match with a plural "s".
UNIT_NOUNS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile milligram gram
    kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon second minute hour day week
    month year cent dollar euro rupee peso degree""".split()
UNIT_SYMBOLS = "mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml sec min hr hrs mph kph yen percent".split()
UNIT_WORDS = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_SYMBOLS]

# English words that often begin a sentence and are not names when capitalised.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can compute did do does each every find for
    from given he her his how i if in is it its let of on she so solve suppose that the their then there these they
    this to was we what when where which while who why will with you""".split()


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments must cover at least ``min_words`` words or a ``min_coverage`` fraction of the item. An
    alignment is consistent if at least ``min_consistency`` of its distinct substitutions are conflict-free. Items
    shorter than ``window`` (the n-gram size) must match in full. Items shorter than ``shortest_item`` are ignored,
    since they could appear in any text by chance.
    """

    window: int = 8
    min_words: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.8
    shortest_item: int = 5

    def __post_init__(self):
        require_positive(
            window=self.window,
            min_words=self.min_words,
            shortest_item=self.shortest_item,
        )


def with_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with lower-cased ``words`` and a ``template`` that masks their numbers, names and units."""

    def mask_word(raw_word: Column, word: Column) -> Column:
        is_capitalised = (raw_word != word) & (
            F.substr(raw_word, F.lit(2)) == F.substr(word, F.lit(2))
        )
        return (
            F.when((word < ":") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNIT_WORDS), UNIT)
            .when(is_capitalised & ~word.isin(SENTENCE_OPENERS), NAME)
            .otherwise(word)
        )

    # Normalise sharp s to "ss", since it does not round-trip through upper case.
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("ß"), F.lit("ss"))
    df = with_column_evaluated_once(
        df, "written", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    )
    df = df.withColumn(
        "words", F.transform("written", lambda raw_word: F.lower(raw_word))
    )
    return df.withColumn("template", F.zip_with("written", "words", mask_word)).drop(
        "text", "written"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per matching pair of document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``).

    ``matched_words`` and ``coverage`` measure how much of the item matched. ``changed_slots`` counts its substituted
    values and is 0 for a verbatim copy. ``first_word`` and ``last_word`` are zero-based positions in the document.
    ``doc_key`` is a hash of the document's id and text. Null and empty texts never match, null ids are kept, and
    duplicate rows are counted once.
    """
    keyed_docs = docs.select(_doc_key().alias("doc_key"), "doc_id", "text")
    items = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", "text"
    ).distinct()
    aligned_positions = stored(
        _align_words(keyed_docs, stored(_build_item_ngrams(items, rule)))
    )
    item_words = with_templates(items).select(
        "item",
        "item_id",
        F.size("words").alias("item_words"),
        F.posexplode(F.arrays_zip("words", "template")).alias("item_at", "original"),
    )
    candidate_docs = join_sparse(
        keyed_docs,
        stored(aligned_positions.select("doc_key").distinct()),
        "doc_key",
        "left_semi",
    )
    doc_words = with_templates(candidate_docs).select(
        "doc_key", F.posexplode("words").alias("doc_at", "found")
    )
    word_pairs = aligned_positions.join(
        broadcast_if_small(stored(item_words)), ["item", "item_at"]
    ).join(doc_words, ["doc_key", "doc_at"])
    return (
        _find_consistent_alignments(word_pairs, rule)
        .groupBy("doc_key", "doc_id", "item", "item_id", "item_words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("covered"))))
            .cast("bigint")
            .alias("matched_words"),
            F.max("changed_slots").cast("bigint").alias("changed_slots"),
            F.min("first_word").cast("bigint").alias("first_word"),
            F.max("last_word").cast("bigint").alias("last_word"),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item_words"))
        .where(
            (F.col("matched_words") >= rule.min_words)
            | (F.col("coverage") >= rule.min_coverage)
        )
        .drop("item", "item_words")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add ``contaminated`` and ``n_items`` to every row, plus details of the highest-coverage match, if any.

    The details are ``item_id`` (ties go to the highest id), ``coverage`` and ``changed_slots``. Existing columns with
    these names are overwritten.
    """
    key_col = temp_column_name()
    match_col = temp_column_name()
    best_match = F.max(F.struct("coverage", "item_id", "changed_slots"))
    match_summary = (
        find_contamination(docs, benchmark, rule)
        .groupBy(F.col("doc_key").alias(key_col))
        .agg(best_match.withField("n_items", F.count("*")).alias(match_col))
    )
    columns = {
        "contaminated": F.col(match_col).isNotNull(),
        "n_items": F.coalesce(F.col(match_col)["n_items"], F.lit(0)),
        "item_id": F.col(match_col)["item_id"],
        "coverage": F.coalesce(F.col(match_col)["coverage"], F.lit(0.0)),
        "changed_slots": F.col(match_col)["changed_slots"],
    }
    joined_df = join_sparse(
        docs.withColumn(key_col, _doc_key()), stored(match_summary), key_col, "left"
    )
    return joined_df.withColumns(columns).drop(key_col, match_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving all other rows unchanged."""
    key_col = temp_column_name()
    contaminated_keys = stored(
        find_contamination(docs, benchmark, rule)
        .select(F.col("doc_key").alias(key_col))
        .distinct()
    )
    return join_sparse(
        docs.withColumn(key_col, _doc_key()), contaminated_keys, key_col, "left_anti"
    ).drop(key_col)


def _doc_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _build_item_ngrams(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Return ``window`` (the hash), ``width``, ``item`` and ``item_at`` for each item's word and template n-grams.

    A template is also built from the lower-cased text, since names cannot be detected in a single-case copy. Template
    n-grams that are mostly placeholders would match any numeric table, so only their literal words are hashed.
    """
    case_variants = with_templates(
        items.withColumn("text", F.explode(F.array("text", F.lower("text"))))
    )
    literal_count = F.size(
        F.filter("template", lambda word: ~word.isin(NUMBER, NAME, UNIT))
    )
    hashes = F.array(
        F.xxhash64("words"),
        F.when(2 * literal_count >= F.col("width"), F.xxhash64("template")),
    )
    return (
        case_variants.where(F.size("words") >= rule.shortest_item)
        .withColumn("width", F.least(F.size("words"), F.lit(rule.window)))
        .withColumn("item_at", F.expr("explode(sequence(0, size(words) - width))"))
        .withColumns(
            {
                name: F.expr(f"slice({name}, item_at + 1, width)")
                for name in ("words", "template")
            }
        )
        .select(
            F.explode(F.array_compact(hashes)).alias("window"),
            "width",
            "item",
            "item_at",
        )
        .distinct()
    )


def _align_words(keyed_docs: DataFrame, item_ngrams: DataFrame) -> DataFrame:
    """Return the distinct pairs of document and item word positions aligned by a matching n-gram."""
    widths = [
        width for (width,) in item_ngrams.select("width").distinct().collect()
    ] or [1]
    hashes = [
        F.expr(
            f"if(doc_at + {width} <= size(words), xxhash64(slice({name}, doc_at + 1, {width})), NULL)"
        )
        for width in widths
        for name in ("words", "template")
    ]
    doc_ngrams = (
        with_templates(keyed_docs)
        .withColumn("doc_at", F.expr("explode(sequence(0, size(words)))"))
        .select(
            "doc_key", "doc_id", "doc_at", F.explode(F.array(*hashes)).alias("window")
        )
    )
    return (
        join_sparse(doc_ngrams, item_ngrams, "window")
        .withColumn("ahead", F.expr("explode(sequence(0, width - 1))"))
        .selectExpr(
            "doc_key",
            "doc_id",
            "item",
            "item_at + ahead AS item_at",
            "doc_at + ahead AS doc_at",
        )
        .distinct()
    )


def _find_consistent_alignments(word_pairs: DataFrame, rule: MatchRule) -> DataFrame:
    """Group word pairs into alignments by position offset, and keep those with consistent substitutions."""
    slot = F.struct(
        F.col("original.template").alias("kind"),
        F.col("original.words").alias("was"),
        "found",
    )
    return (
        word_pairs.groupBy(
            "doc_key",
            "doc_id",
            "item",
            "item_id",
            "item_words",
            F.col("doc_at") - F.col("item_at"),
        )
        .agg(
            F.sort_array(F.collect_set("item_at")).alias("covered"),
            F.collect_set(
                F.when(F.col("original.template") != F.col("original.words"), slot)
            ).alias("slots"),
            F.min("doc_at").alias("first_word"),
            F.max("doc_at").alias("last_word"),
        )
        .withColumn(
            "names", F.filter("slots", lambda slot: slot["kind"] == NAME)["found"]
        )
        .withColumn(
            "split_values", F.expr("size(slots) - size(array_distinct(slots.was))")
        )
        .withColumn("merged_names", F.expr("size(names) - size(array_distinct(names))"))
        .where(
            F.expr("size(slots) - split_values - merged_names")
            >= rule.min_consistency * F.size("slots")
        )
        .withColumn(
            "changed_slots",
            F.size(F.filter("slots", lambda slot: slot["was"] != slot["found"])),
        )
    )
