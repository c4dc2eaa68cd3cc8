"""Document keys and helpers for joining per-document results back to the source rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, lit, sort_array, struct

from auditframe.llm.bloom import split_by_bloom_filter
from auditframe.llm.expressions import or_empty, unused_column_name
from auditframe.operators.joins import broadcast_if_small
from auditframe.sources.scratch import write_through

# Composite document key. The hash stops results from joining to a different text with the same id.
DOC_KEY = ("doc_id", "text_hash")


def doc_key_columns() -> list[Column]:
    """Compute the :data:`DOC_KEY` columns from a document's ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        F.hash("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select :data:`DOC_KEY` and ``text``, replacing null text with an empty string."""
    return docs.select(*doc_key_columns(), or_empty("text").alias("text"))


def ensure_deterministic(df: DataFrame) -> DataFrame:
    """Ensure that a retried task reads the same rows in the same order.

    Deterministic filters and projections over a file scan are returned unchanged. Anything else,
    such as shuffle output, is first materialized to the shared scratch directory.
    """
    plan = source = df._jdf.queryExecution().optimizedPlan()
    while source.nodeName() in ("Project", "Filter"):
        source = source.child()
    is_scan = source.nodeName() == "LogicalRelation" and len(df._jdf.inputFiles()) > 0
    return df if is_scan and plan.deterministic() else write_through(df)


def with_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to ``docs`` derived from ``results``, which must have at most one row per key.

    ``build_columns`` receives a document's result as a struct, or null if it has none.

    Results grow with the corpus, so they are never broadcast. Instead, a Bloom filter on their ids
    lets documents without results bypass the join and its shuffle.
    """
    results = write_through(results)
    result_col = unused_column_name(docs, "found")
    id_col = unused_column_name(docs, "number")
    keyed_docs = docs.withColumn(id_col, col("doc_id").cast("bigint"))
    candidates, unmatched = split_by_bloom_filter(
        keyed_docs, results.select(col("doc_id").alias(id_col)), [id_col]
    )
    joined = _join_on_doc_key(candidates, results.hint("merge"), result_col, "left")
    all_docs = joined.union(unmatched.withColumn(result_col, lit(None)))
    return all_docs.withColumns(dict(build_columns(col(result_col)))).drop(
        result_col, id_col
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected``, broadcasting small key sets to avoid shuffling text."""
    keys = write_through(rejected.select(*DOC_KEY))
    keys = broadcast_if_small(keys, keys.count())
    return _join_on_doc_key(docs, keys, unused_column_name(docs, "found"), "left_anti")


def _join_on_doc_key(
    docs: DataFrame, results: DataFrame, result_col: str, how: str
) -> DataFrame:
    # Compute the keys before the join so that text isn't shuffled unless it is needed downstream.
    key_cols = [unused_column_name(docs, name) for name in DOC_KEY]
    conditions = [
        col(key_col).eqNullSafe(col(result_col)[name])
        for key_col, name in zip(key_cols, DOC_KEY)
    ]
    result_structs = results.select(struct("*").alias(result_col))
    return (
        docs.withColumns(dict(zip(key_cols, doc_key_columns())))
        .join(result_structs, conditions, how)
        .drop(*key_cols)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals within each document.

    Returns the sorted, disjoint ``spans`` and the number of ``covered`` positions per key.
    """
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("island", count_if("after_gap").over(window_spec))
        .groupBy(*DOC_KEY, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return islands.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("covered"),
    )
