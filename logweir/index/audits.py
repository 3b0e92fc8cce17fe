"""Audits of an index export: row counts, schema conformance, and reconciliation of details with metrics."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from logweir.functions.columns import with_column_evaluated_once
from logweir.functions.json_values import (
    matches_type,
    is_present,
    get_json_field,
    members,
)
from logweir.functions.times import parse_log_time
from logweir.index.mappings import (
    COLUMN_TYPES,
    OBJECT,
    IndexMapping,
    create_mapping_df,
    filter_by_alias,
)
from logweir.index.scan import (
    DOCUMENT_KEY,
    Field,
    build_alias_table,
    get_live_documents,
    with_parsed_documents,
)
from logweir.logs.documents import DETAIL_INDEX, METRIC_INDEX, details_to_entries
from logweir.logs.metrics import DEFAULT_RULE, MonitorRule
from logweir.operators.lookup import join_summary
from logweir.operators.ranking import get_top_row_per_key
from logweir.sinks.files import write_table
from logweir.storage import materialize

log = logging.getLogger(__name__)


def count_rows_by_shard(writes_df: DataFrame) -> DataFrame:
    """Break down each shard's stored rows into duplicate, superseded, deleted and consumed counts.

    Document bodies are validated during the scan, so only keys and flags are shuffled.
    """
    shard_keys = ["index_name", "shard_no"]
    stored_counts_df = (
        writes_df.groupBy(*shard_keys, "segment_name", "doc_id", "doc_version")
        .agg(F.count("*").alias("copies"))
        .groupBy(*shard_keys)
        .agg(
            F.count_distinct("segment_name").alias("segments"),
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("versions"),
        )
    )
    is_live = ~F.col("is_deleted")
    latest_counts_df = (
        get_top_row_per_key(
            with_parsed_documents(writes_df), DOCUMENT_KEY, "doc_version"
        )
        .groupBy(*shard_keys)
        .agg(
            F.count_if("is_deleted").alias("deleted"),
            F.count_if(is_live).alias("records_consumed"),
            F.count_if(is_live & ~F.col("is_readable")).alias("unreadable"),
        )
    )
    return (
        stored_counts_df.join(latest_counts_df, shard_keys, "left")
        .fillna(0)
        .select(
            *shard_keys,
            "segments",
            "stored_rows",
            (F.col("stored_rows") - F.col("versions")).alias("repeated_rows"),
            (F.col("versions") - F.col("deleted") - F.col("records_consumed")).alias(
                "superseded"
            ),
            "deleted",
            "records_consumed",
            "unreadable",
        )
    )


def audit_scan(writes_df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the `count_rows_by_shard` result and return it with the total records consumed, observed in the same job."""
    observation = Observation()
    audit_df = write_table(
        count_rows_by_shard(writes_df).observe(
            observation, F.sum("records_consumed").alias("records")
        ),
        path,
    )
    records_consumed = observation.get["records"] or 0
    log.info("a scan of the export consumes %d records", records_consumed)
    return audit_df, records_consumed


def compute_schema_coverage(
    writes_df: DataFrame, mappings: Sequence[IndexMapping]
) -> DataFrame:
    """Count the live documents that populate each mapped leaf field, and flag type conflicts within an alias."""
    records = [
        (mapping.index_name, mapping.alias_name, list(path), column_type)
        for mapping in mappings
        for path, column_type in (mapping.fields or {}).items()
    ]
    declared_df = create_mapping_df(
        writes_df.sparkSession,
        records,
        "index_name string, alias_name string, path array<string>, column_type string",
    )
    is_parent = F.col("column_type") == OBJECT
    child_name = F.col("name")
    values_df = with_parsed_documents(get_live_documents(writes_df)).where(
        "is_readable"
    )
    values_df = values_df.withColumns(
        {
            "path": F.array().cast("array<string>"),
            "value": get_json_field(F.col("document")),
            "column_type": F.lit(OBJECT),
        }
    )
    # Each iteration flattens one nesting level of declared objects; leaf fields pass through unchanged.
    for _ in range(max((len(path) for _, _, path, _ in records), default=0)):
        children = F.explode_outer(F.when(is_parent, members(F.col("value")))).alias(
            "name", "child"
        )
        values_df = (
            values_df.select("index_name", "path", "value", children)
            .select(
                "index_name",
                F.when(child_name.isNull(), F.col("path"))
                .otherwise(F.array_append("path", child_name))
                .alias("path"),
                F.when(child_name.isNull(), F.col("value"))
                .otherwise(F.col("child"))
                .alias("value"),
            )
            .join(F.broadcast(declared_df), ["index_name", "path"])
        )
    coverage_df = values_df.groupBy("index_name", "path").agg(
        F.count_if(is_present(F.col("value"))).alias("filled_docs")
    )

    field_path = F.array_join("path", ".")
    field_window = Window.partitionBy("alias_name", field_path)
    has_type_conflict = F.min("column_type").over(field_window) != F.max(
        "column_type"
    ).over(field_window)
    return (
        declared_df.where(~is_parent)
        .join(coverage_df, ["index_name", "path"], "left")
        .select(
            "index_name",
            field_path.alias("field_path"),
            "column_type",
            F.zeroifnull("filled_docs").alias("filled_docs"),
            (F.col("alias_name").isNotNull() & has_type_conflict).alias("conflict"),
        )
    )


def find_type_violations(
    writes_df: DataFrame, mappings: Sequence[IndexMapping]
) -> DataFrame:
    """Return the live documents that violate their mapping, with their raw ``body`` and a list of ``problems``.

    Document-level problems are ``no_mapping`` and ``unreadable``. Field-level problems are ``undeclared`` and
    ``wrong_kind``; only top-level fields are checked.
    """
    records = [
        (
            mapping.index_name,
            {
                path[0]: data_type
                for path, data_type in mapping.fields.items()
                if len(path) == 1
            },
        )
        for mapping in mappings
        if mapping.fields is not None
    ]
    declared_df = create_mapping_df(
        writes_df.sparkSession,
        records,
        "index_name string, declared map<string,string>",
    )

    def build_problem(field_name: Column, description: Column) -> Column:
        return F.struct(field_name.alias("field_name"), description.alias("problem"))

    def validate_field(field: Column) -> Column:
        column_type = F.try_element_at("declared", field["key"])
        problem = F.when(~is_present(field["value"]), None).when(
            column_type.isNull(), "undeclared"
        )
        for data_type in sorted({*COLUMN_TYPES.values(), OBJECT}):
            problem = problem.when(
                (column_type == data_type) & ~matches_type(field["value"], data_type),
                "wrong_kind",
            )
        return build_problem(field["key"], problem)

    validation_results = F.transform(
        F.map_entries(members(get_json_field(F.col("document")))), validate_field
    )
    problems = (
        F.when(
            F.col("declared").isNull(),
            F.array(build_problem(F.lit(""), F.lit("no_mapping"))),
        )
        .when(
            ~F.col("is_readable"),
            F.array(build_problem(F.lit(""), F.lit("unreadable"))),
        )
        .otherwise(
            F.filter(validation_results, lambda result: result.problem.isNotNull())
        )
    )
    documents_df = with_parsed_documents(get_live_documents(writes_df)).join(
        F.broadcast(declared_df), "index_name", "left"
    )
    validated_df = with_column_evaluated_once(documents_df, "problems", problems)
    return validated_df.where(F.size("problems") > 0).select(
        *DOCUMENT_KEY, "body", "problems"
    )


def find_replay_duplicates(
    writes_df: DataFrame, mappings: Sequence[IndexMapping]
) -> DataFrame:
    """Return duplicate detail documents by time, type and content, each with the key of the document to keep."""
    fields = [Field(name, "string") for name in ("time", "type", "content")]
    dedup_keys = [field.name for field in fields]
    details_df = materialize(
        build_alias_table(writes_df, filter_by_alias(mappings, DETAIL_INDEX), fields)
    ).dropna(subset=dedup_keys)
    duplicate_groups_df = (
        details_df.groupBy(*dedup_keys)
        .agg(
            F.min(F.struct("doc_id", "index_name")).alias("kept"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    return (
        join_summary(
            details_df, duplicate_groups_df, dedup_keys, DOCUMENT_KEY, "copies"
        )
        .where(F.struct("doc_id", "index_name") != F.col("kept"))
        .select(
            *DOCUMENT_KEY,
            *(F.col(f"kept.{name}").alias(f"kept_{name}") for name in DOCUMENT_KEY),
            "copies",
        )
    )


def find_metric_mismatches(
    writes_df: DataFrame,
    mappings: Sequence[IndexMapping],
    rule: MonitorRule = DEFAULT_RULE,
) -> DataFrame:
    """Return windows where the metric total differs from the detail error count. A missing side counts as zero."""
    details_df = build_alias_table(
        writes_df,
        filter_by_alias(mappings, DETAIL_INDEX),
        [Field("time", "timestamp"), Field("type", "string")],
    )
    metrics_df = build_alias_table(
        writes_df,
        filter_by_alias(mappings, METRIC_INDEX),
        [
            Field("time", "string"),
            Field("interval", "bigint"),
            Field("count", "bigint"),
        ],
    )
    errors_df = (
        details_to_entries(details_df)
        .where(rule.matches)
        .select(rule.window_start, F.lit(True).alias("is_detail"))
    )
    counts_df = metrics_df.where(F.col("interval") == rule.window_ms).select(
        parse_log_time(F.col("time")).alias("window_start"), "count"
    )
    return (
        errors_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            F.count("is_detail").alias("detail_errors"),
            F.count("count").alias("metric_docs"),
            F.zeroifnull(F.sum("count")).alias("metric_total"),
        )
        .where(
            F.col("window_start").isNotNull()
            & (F.col("detail_errors") != F.col("metric_total"))
        )
    )
