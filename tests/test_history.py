"""Tests for summary table maintenance: upserts and schema evolution."""

from datetime import datetime

from auditframe import Store
from auditframe.history.upkeep import (
    CURRENT_SUMMARIES,
    add_counter,
    append_summaries,
    read_summaries,
    upsert_summaries,
)
from auditframe.plans.policy import POOLS, STAGES
from auditframe.sources.store import TableSpec
from tests.support import create_df, rows_of


def summaries(spark, *rows):
    counter_fields = ", ".join(f"{stage} int" for stage in STAGES)
    schema = f"id bigint, period int, employee string, loaded_at timestamp_ntz, {counter_fields}"
    return create_df(spark, schema, [(*row, *[1] * len(STAGES)) for row in rows])


def test_upsert_keeps_latest_summary_regardless_of_batch_order(spark):
    early = datetime(2019, 8, 1)
    late = datetime(2019, 8, 9)
    batch_a = [
        (1, 201907, "e1 ", late),
        (5, 201907, "E2", None),
        (6, 201906, "E1", None),
    ]
    batch_b = [
        (2, 201907, "E1", early),
        (3, 201907, "E2", early),
        (4, 201907, "e2", early),
    ]
    for batches in ([batch_a, batch_b, batch_a], [batch_b, batch_a]):
        store = Store(spark)
        for batch in batches:
            upsert_summaries(store, summaries(spark, *batch))
        current = rows_of(store.read(CURRENT_SUMMARIES), "period", "employee", "id")
        assert current == [(201906, "E1", 6), (201907, "E1", 1), (201907, "E2", 4)]


def test_add_counter_makes_total_null_for_existing_rows(spark):
    legacy_df = summaries(spark, (1, 201906, "E1", None)).select("id", *POOLS)
    table = add_counter(
        Store(spark).table(TableSpec("summaries", legacy_df.schema)), "medical_opinion"
    )
    append_summaries(table, legacy_df)
    assert rows_of(spark.read.parquet(table.path), "total_cases") == [(5,)]
    table = add_counter(table, "top_up")
    append_summaries(
        table, summaries(spark, (2, 201907, "E1", None)).select("id", *STAGES)
    )
    actual = rows_of(read_summaries(table), "id", "top_up", "total_cases")
    assert actual == [(1, None, None), (2, 1, 6)]
