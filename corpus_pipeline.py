"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels`` and ``benchmark``.
Every stage but the last returns rows of ``docs`` with the same schema. See each stage's underlying operator for how
it handles null, empty and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logweir.llm.decontamination import decontaminate
from logweir.llm.jaccard import drop_near_duplicates
from logweir.llm.mixing import mix_sources
from logweir.llm.plans import (
    load_table,
    build_quality_model,
    write_and_summarize_tokens,
)
from logweir.llm.quality import drop_low_quality
from logweir.storage import materialize_and_release_intermediates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the rule ensemble rejects."""
    return drop_low_quality(docs, build_quality_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document appears once for each time it is sampled."""
    return mix_sources(docs).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return write_and_summarize_tokens(spark, docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_by_temperature),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` to ``documents``. Each result is written as Parquet and read back by the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_intermediates(
            partial(stage, spark, docs, sf_dir)
        )
    return docs
