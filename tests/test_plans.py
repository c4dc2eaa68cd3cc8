"""Tests for physical plan properties that affect scalability: pruning, shuffles and skew."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from auditframe import RoundRobin, Sources
from auditframe.analytics import queries as analytics
from auditframe.audit import queries
from auditframe.audit.pools import LINEAGE_TABLES
from auditframe.audit.population import population
from auditframe.audit.sample import draw_keys
from auditframe.audit.stages import build_fixed_quota_table
from auditframe.functions.periods import is_in_periods
from auditframe.operators import joins, sampling
from auditframe.operators.joins import IdFilter, lookup
from auditframe.plans.draw import sample_fixed_quotas
from auditframe.sources.scratch import pin
from auditframe.workload.feeds import consolidate
from tests.support import (
    get_executed_plan,
    create_df,
    rows_of,
    session_settings,
    measure_shuffle_bytes,
)
from tests.worlds import PERIOD

# Simulate large inputs: disable automatic broadcast joins and lower the skew threshold to a few KB.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.maxMetadataStringLength": 2000,
}


@pytest.fixture(autouse=True)
def at_scale(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def test_draw_keys_scans_one_month_of_payments_once_and_prunes_detail_columns(
    spark, realistic
):
    plan = get_executed_plan(draw_keys(Sources(spark, realistic), [PERIOD]))
    assert not re.search(
        "claim_no|contract_no|agreement_type|requested_amount|decided_by", plan
    )
    [scan] = find_file_scans(plan, "payments")
    assert "GreaterThanOrEqual(decision_date,2019-09-01)" in scan
    assert "LessThanOrEqual(decision_date,2019-09-30)" in scan
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)


def test_medical_pool_shuffle_size_stays_bounded_with_10x_history(spark, realistic):
    sources = Sources(spark, realistic)
    id_cols = ("component_id", "customer_contract_id", "claim_id")

    def with_history(df):
        exploded_df = df.withColumn("age", explode(sequence(lit(0), lit(10))))
        shifted_ids = {
            name: col(name) - col("age") * 10**7
            for name in id_cols
            if name in df.columns
        }
        return pin(exploded_df.withColumns(shifted_ids).drop("age"))

    scaled_tables = {
        name: with_history(sources[name]) for name in ("dashboard", *LINEAGE_TABLES)
    }
    pools = [
        queries.pool_medical_opinion(spark, inputs)
        for inputs in (sources, Sources(spark, realistic, **scaled_tables))
    ]
    plan = get_executed_plan(pools[0])
    assert (
        len(find_file_scans(plan, "dashboard")) == 1
        and plan.count("SortMergeJoin") == 4
    )
    assert rows_of(pools[0]) == rows_of(pools[1])
    assert 0 < measure_shuffle_bytes(pools[1]) < 1.5 * measure_shuffle_bytes(pools[0])


@pytest.mark.parametrize(
    "wanted", [[], [None], [7], [-(2**63), -1, 5, 2**62, 2**63 - 1]]
)
def test_id_filter_has_no_false_negatives(spark, wanted):
    ids = [*wanted, 2**60, 2**61]
    df, keys_df = (
        create_df(spark, "id bigint", [(n,) for n in values])
        for values in (ids, wanted)
    )
    assert rows_of(IdFilter(keys_df, "id").apply(df)) == rows_of(keys_df.dropna())


@pytest.mark.parametrize(
    "query",
    [queries.pool_medical_opinion, queries.audit_sample, queries.monthly_audit_run],
)
def test_job_builds_component_contract_and_claim_bitmaps_once(
    spark, messy, monkeypatch, query
):
    literal_array_spy = Mock(wraps=joins.literal_array)
    monkeypatch.setattr(joins, "literal_array", literal_array_spy)
    query(spark, messy)
    assert literal_array_spy.call_count == 3


@pytest.mark.parametrize(
    "query, spans",
    [
        (analytics.risk_guided_audit_sample, 1),
        (analytics.findings_guided_audit_sample, 2),
    ],
)
def test_guided_sample_builds_bitmaps_once_per_period_range(
    spark, data_dir, monkeypatch, query, spans
):
    literal_array_spy = Mock(wraps=joins.literal_array)
    monkeypatch.setattr(joins, "literal_array", literal_array_spy)
    query(spark, str(data_dir / "sf0.001"))
    assert literal_array_spy.call_count == 3 * spans


def test_joining_details_shuffles_only_final_sample(spark, messy):
    plan = get_executed_plan(queries.audit_sample(spark, messy))
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_pruning_does_not_change_medical_pool_or_sample(spark, messy, monkeypatch):
    query_fns = queries.pool_medical_opinion, queries.audit_sample
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        unpruned = [rows_of(query(spark, messy)) for query in query_fns]
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert [rows_of(query(spark, messy)) for query in query_fns] == unpruned


def test_many_noncontiguous_periods_push_down_date_range_to_parquet(spark, realistic):
    is_may = is_in_periods(
        "decision_date", [year * 100 + 5 for year in range(1990, 2020)]
    )
    plan = get_executed_plan(
        Sources(spark, realistic)["payments"].where(is_may).select("payment_id")
    )
    assert "LessThanOrEqual(decision_date,2019-05-31)" in plan


def test_audit_summary_prunes_detail_columns(spark, realistic):
    plan = get_executed_plan(queries.audit_summary(spark, realistic))
    assert find_file_scans(plan, "payments") and not re.search(
        "claim_no|claim_type|agreement_type", plan
    )


def test_consolidate_uses_single_scan_without_shuffle(spark, realistic):
    plan = get_executed_plan(consolidate(Sources(spark, realistic)["workload_feeds"]))
    assert len(find_file_scans(plan, "workload_feeds")) == 1 and "Exchange" not in plan


def test_sampler_applies_partial_group_limit_before_each_shuffle(spark):
    df = spark.range(0, 10_000, numPartitions=4).selectExpr(
        "id % 2 team", "id % 3 kind", "id"
    )
    lines = get_executed_plan(
        RoundRobin(["team"], "kind", ["id"]).sample(df, 3)
    ).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert len(shuffle_inputs) == 2
    assert all(
        re.search(r"WindowGroupLimit .*, 3, Partial", line) for line in shuffle_inputs
    )


def test_review_queue_shuffles_payments_once_without_random_sort_keys(
    spark, messy, monkeypatch
):
    pin_spy = Mock(wraps=pin)
    monkeypatch.setattr(sampling, "pin", pin_spy)
    lines = get_executed_plan(queries.review_queue(spark, messy)).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert shuffle_inputs and all("Scan ExistingRDD" in line for line in shuffle_inputs)
    cases_plan = get_executed_plan(pin_spy.call_args_list[0].args[0])
    assert find_file_scans(cases_plan, "payments") and "Exchange" not in cases_plan


def test_queue_distributes_group_skewed_by_duplicates_across_tasks(spark, monkeypatch):
    number_within_spy = Mock(wraps=sampling.number_within)
    monkeypatch.setattr(sampling, "number_within", number_within_spy)
    ids_df = spark.range(0, 5000, numPartitions=4).selectExpr(
        "IF(id % 5 = 0, 0, id) AS id"
    )
    df = ids_df.selectExpr("id DIV 5 AS team", "'a' AS kind", "id")
    assert (
        RoundRobin(["team"], "kind", ["id"]).queue(df, 500, distinct=True).count()
        == 4001
    )
    assert rows_of(number_within_spy.call_args_list[0].args[0], "id") == [
        (n,) for n in range(5)
    ]


def test_fixed_quota_numbering_reuses_roster_join_shuffle(spark, messy):
    lines = get_executed_plan(queries.quota_sample(spark, messy)).splitlines()
    shuffle_indices = [
        n
        for n, line in enumerate(lines)
        if "Exchange hashpartitioning(employee" in line
    ]
    assert len(shuffle_indices) == 2
    assert re.search(
        r"WindowGroupLimit .*stratum.*, 2, Partial", lines[shuffle_indices[-1] + 1]
    )


def test_pool_without_quota_is_not_shuffled(spark):
    roster = create_df(spark, "employee bigint, audit_role string", [(1, "regular")])
    candidates = spark.range(20_000).selectExpr(
        "IF(id < 100, 'refusal', 'approval') AS pool",
        "id AS candidate_id",
        f"{PERIOD} AS period",
        "id % 2 AS employee",
        "string(id) AS stratum",
    )
    both_pools_bytes, refusal_only_bytes = (
        measure_shuffle_bytes(
            sample_fixed_quotas(df, roster, build_fixed_quota_table(spark))
        )
        for df in (candidates, candidates.where("pool = 'refusal'"))
    )
    assert both_pools_bytes == refusal_only_bytes > 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_where_plain_join_does_not(spark, how):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 1, id) AS key"
    )
    lookup_df = (
        spark.range(9000)
        .groupBy((col("id") % 3000).alias("key"))
        .count()
        .where("count > 1")
    )
    assert "skew=true" in get_executed_plan(
        lookup(skewed_df, lookup_df, "key", how).agg(F.sum("id"))
    )
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(lookup_df, "key", how).agg(F.sum("id"))
    )


def test_all_medical_pool_joins_handle_skewed_component(spark, realistic):
    sources = Sources(spark, realistic)
    opinion_id = (
        population(sources, [PERIOD], pools=["medical_opinion"]).first().candidate_id
    )
    opinions = sources["medical_decisions"]
    hot_key_row = opinions.where(col("opinion_id") == opinion_id).first().asDict()
    skewed_df = spark.range(10**6, 10**6 + 100_000, numPartitions=8).select(
        col("id").alias("opinion_id"),
        *(
            lit(value).alias(name)
            for name, value in hot_key_row.items()
            if name != "opinion_id"
        ),
    )
    skewed_sources = Sources(
        spark, realistic, medical_decisions=pin(skewed_df.to(opinions.schema))
    )
    candidates = population(
        skewed_sources, [PERIOD], pools=["medical_opinion"], details=["claim_type"]
    )
    assert get_executed_plan(candidates).count("skew=true") == 4
