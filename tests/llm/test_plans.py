"""Tests for the predefined corpus queries and the pipeline, using sample tables and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logweir.llm import frames, plans, plans_sql
from logweir.llm.frames import stored
from logweir.storage import materialize
from tests.llm import models
from tests.support import assert_rows_equal, collect_tuples

QUERIES = [
    corpus_pipeline.run,
    plans.near_duplicate_components,
    plans.benchmark_contamination,
    plans.balanced_shards,
    plans.temperature_mix,
    plans.quality_scores,
    plans.page_main_text,
    plans.token_sequences,
    plans.license_notices,
    plans.fertility_verdicts,
    plans.secret_spans,
]


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def find_contaminated_ids(texts: dict, data_dir: str) -> set[int]:
    benchmark_texts = [
        item.casefold()
        for item in read_column_by_id(data_dir, "benchmark", "text").values()
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(map(text.casefold().__contains__, benchmark_texts))
    }


@pytest.fixture(scope="module")
def texts(sample_tables):
    return read_column_by_id(sample_tables, "documents", "text")


@pytest.fixture(scope="module")
def quality(sample_tables):
    return read_column_by_id(sample_tables, "labels", "quality")


@pytest.fixture
def without_python_or_cross_joins(monkeypatch, capsys):
    """Assert that materialized steps use no Python operators, RDD scans, cross joins or nested loop joins."""

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(frames, "materialize", explain_and_materialize)
    monkeypatch.setattr("logweir.storage.materialize", explain_and_materialize)
    yield
    explain_output = capsys.readouterr().out
    assert "Physical Plan" in explain_output and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", explain_output
    )


@pytest.mark.usefixtures("without_python_or_cross_joins")
def test_flags_exactly_the_documents_containing_benchmark_text(
    spark, sample_tables, texts
):
    contaminated_ids = find_contaminated_ids(texts, sample_tables)
    flagged_df = plans.benchmark_contamination(spark, sample_tables).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_rows_equal(
        flagged_df, [(doc_id, doc_id in contaminated_ids) for doc_id in texts]
    )


@pytest.mark.usefixtures("without_python_or_cross_joins")
def test_shards_are_balanced_and_colocate_identical_texts(spark, sample_tables, texts):
    rows = collect_tuples(plans.balanced_shards(spark, sample_tables))
    encoded = sorted((doc_id, text.encode()) for doc_id, text in texts.items())
    assert sorted(row[:4] for row in rows) == [
        (n, len(b) + 1, zlib.crc32(b), "bytes") for n, b in encoded
    ]
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, _, _, shard, slot, _ in rows:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) < 1.05 * shard_sizes.total() / 16
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(texts[row[0]], row[4]) for row in rows}) == len(set(texts.values()))


@pytest.mark.usefixtures("without_python_or_cross_joins")
def test_balanced_sources_are_not_resampled(spark, sample_tables, texts):
    assert_rows_equal(
        plans.temperature_mix(spark, sample_tables).select("doc_id", "exponent"),
        [(n, 1.0) for n in texts],
    )


def test_quality_model_predicts_held_out_labels(spark, sample_tables, quality):
    rows = collect_tuples(plans.quality_scores(spark, sample_tables))
    assert all(
        is_held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, is_held_out, *_ in rows
    )
    assert all(label == (score >= 0.5) for *_, score, label in rows)
    for true_label in (0, 1):
        predictions = [
            label
            for n, is_held_out, _, label in rows
            if is_held_out and quality.get(n) == true_label
        ]
        assert predictions.count(true_label) >= 0.9 * len(predictions) > 0


def test_main_text_matches_article_content(spark, sample_tables):
    expected = []
    for page_id, page in read_column_by_id(sample_tables, "pages", "html").items():
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page_id, text, len(text)))
    assert_rows_equal(plans.page_main_text(spark, sample_tables).drop("url"), expected)


def test_token_files_contain_every_document(spark, sample_tables, texts):
    assert_rows_equal(
        plans.token_sequences(spark, sample_tables),
        models.token_receipts(texts.items()),
    )


def test_license_labels(spark, sample_tables, texts):
    for doc_id, *base_fields, labels, score in collect_tuples(
        plans.license_notices(spark, sample_tables)
    ):
        assert tuple(base_fields) == models.family_phrases(texts[doc_id])
        assert set(base_fields[-1].split(",")) <= {"", *labels.split(",")}
        assert ("mit" in labels) == ("under the mit license" in texts[doc_id].lower())
        assert (0 < score <= 1) if labels else score == 0


def test_fertility_keeps_high_quality_and_rejects_most_low_quality_documents(
    spark, sample_tables, texts, quality
):
    rows = plans.fertility_verdicts(spark, sample_tables).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        n: models.base_counts(text) for n, text in texts.items()
    }
    confusion_matrix = Counter(
        (quality.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
    )


def test_near_duplicates_match_reference_sql(spark, sample_tables):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_tables}/documents.parquet").create_view("documents")
    expected = conn.sql(plans_sql.NEAR_DUPLICATE_COMPONENTS).fetchall()
    assert_rows_equal(plans.near_duplicate_components(spark, sample_tables), expected)


def test_secret_digests(spark, sample_tables, texts):
    expected = []
    for doc_id, text in texts.items():
        secrets = models.shaped_secrets(text)
        spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        kinds = [kind for kind, *_ in secrets]
        counts = map(kinds.count, ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert_rows_equal(plans.secret_spans(spark, sample_tables), expected)


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, sample_tables, quality
):
    docs = plans.load_table(spark, sample_tables, "documents")
    docs = docs.selectExpr(
        "doc_id",
        "text",
        "lang",
        "if(doc_id % 2 = 0, 'hot', source) AS source",
        "n_chars",
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], sample_tables)))
    assert all(
        df.dtypes == docs.dtypes and df.subtract(docs).isEmpty() for df in results[1:-1]
    )

    high_quality, deduplicated, decontaminated, mixed = (
        collect_tuples(df.select("doc_id", "text")) for df in results[1:-1]
    )
    label_counts = Counter(quality.get(doc_id) for doc_id, _ in high_quality)
    assert (
        label_counts[1] >= 0.99 * list(quality.values()).count(1)
        and label_counts[0] <= 3
    )
    assert dict(deduplicated).keys() == {
        root for *_, root in models.components(high_quality)
    }
    assert dict(decontaminated).keys() == dict(
        deduplicated
    ).keys() - find_contaminated_ids(dict(deduplicated), sample_tables)
    assert dict(mixed).keys() < dict(decontaminated).keys()
    assert 0.15 < sum(doc_id % 2 == 0 for doc_id, _ in mixed) / len(mixed) < 0.3
    assert_rows_equal(results[-1], models.token_receipts(mixed))


def test_empty_tables_give_empty_results(spark, sample_tables, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_table(f"{sample_tables}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        assert set(
            pool.map(lambda query: query(spark, str(tmp_path)).count(), QUERIES)
        ) == {0}
