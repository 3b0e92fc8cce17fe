"""Predefined corpus queries. Each takes a SparkSession and a table directory, and runs one operator on a full table."""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.decontamination import flag_contamination
from logweir.llm.fertility import flag_fertility_outliers
from logweir.llm.html_text import extract_main_text, label_by_markup, train_extractor
from logweir.llm.jaccard import JaccardJoin
from logweir.llm.license_templates import FAMILY_PHRASES
from logweir.llm.licenses import scan_licenses
from logweir.llm.mixing import mix_sources
from logweir.llm.quality import is_accepted, score_quality, train_quality_model
from logweir.llm.rule_ensemble import RuleEnsemble
from logweir.llm.secret_scan import (
    RANDOM_KIND,
    SECRET_PATTERNS,
    bootstrap_samples,
    scan_secrets,
    train_randomness_model,
)
from logweir.llm.sharding import assign_shards
from logweir.llm.token_files import PackingConfig, read_token_files, write_token_files
from logweir.llm.vocabulary import Vocabulary
from logweir.storage import materialize_and_release_intermediates, create_run_folder

NUM_SHARDS = 16
TRAINING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_PACKING = PackingConfig(end_id=2)
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

Query = Callable[[SparkSession, str], DataFrame]


def _with_scratch_cleanup(query: Query) -> Query:
    """Wrap a query to materialize its result, so that its intermediate tables can be released."""

    @wraps(query)
    def wrapper(spark: SparkSession, sf_dir: str) -> DataFrame:
        return materialize_and_release_intermediates(partial(query, spark, sf_dir))

    return wrapper


def load_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: one third of the ids, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def build_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> RuleEnsemble:
    """Train the quality model on the labelled ``docs``, excluding the holdout set."""
    return train_quality_model(
        docs, load_table(spark, sf_dir, "labels").where(~is_held_out())
    )


def write_and_summarize_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as a new token file dataset in the shared folder, then read it back and summarize it."""
    path = create_run_folder(spark, "tokens").path
    write_token_files(
        docs, path, Vocabulary(spark, TRAINING_VOCABULARY), TRAINING_PACKING
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


@_with_scratch_cleanup
def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, load_table(spark, sf_dir, "benchmark")).drop("text")


@_with_scratch_cleanup
def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size. Identical texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("digest"),
    )
    sharded = assign_shards(
        docs,
        NUM_SHARDS,
        size=F.col("size"),
        group=F.col("digest"),
        order=F.col("doc_id"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


@_with_scratch_cleanup
def temperature_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training stream, one row per draw, with source weights rebalanced to 95% of maximum entropy."""
    return mix_sources(load_table(spark, sf_dir, "documents")).draws


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on two thirds of the labels."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_quality(docs, build_quality_model(spark, docs, sf_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        is_accepted("score").cast("int").alias("predicted"),
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using a model trained on pages whose markup identifies it."""
    pages = load_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(label_by_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to Arrow token files and read back each one's offset, length and checksum."""
    return write_and_summarize_tokens(spark, load_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence labels. The ``base`` columns and word offsets only cover `FAMILY_PHRASES`."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    base_notices = F.filter(
        "notices",
        lambda notice: notice["label"].isin([label for label, _ in FAMILY_PHRASES]),
    )
    return scan_licenses(load_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("bigint").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.col("notice_share").alias("score"),
    )


@_with_scratch_cleanup
def fertility_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and tokenizer fertility, and whether they are in range for its language."""
    vocabularies = [Vocabulary(spark, name) for name in FERTILITY_VOCABULARIES]
    flagged = flag_fertility_outliers(
        load_table(spark, sf_dir, "documents"), vocabularies
    )
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged.select(
        *first_cols, *(name for name in flagged.columns if name not in first_cols)
    )


@_with_scratch_cleanup
def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, at 75% Jaccard similarity over five-word shingles."""
    return JaccardJoin(load_table(spark, sf_dir, "documents")).components()


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of credentials in each document. The counts and digest only cover `SECRET_PATTERNS`."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = load_table(spark, sf_dir, "documents")
    return scan_secrets(docs, train_randomness_model(bootstrap_samples(docs))).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda s: s["kind"] != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
