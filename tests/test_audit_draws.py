"""Validate random samples stage by stage against candidate pools computed in SQL."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from auditframe import FILL, LEGACY, STANDARD, Policy, Sources, draw_sample
from auditframe.analytics.queries import risk_guided_audit_sample
from auditframe.audit import queries
from auditframe.audit.pools import CATEGORIES
from auditframe.audit.population import build_stratified_population
from auditframe.audit.roster import build_audit_roster
from auditframe.audit.sample import plan_summary, summarize_sample
from auditframe.plans.draw import sample_cascade, sample_fixed_quotas
from auditframe.plans.policy import STAGES
from auditframe.sources.schemas import TABLE_SCHEMAS
from auditframe.specs import sql_of
from tests.draws import Case, assert_round_robin, load_cases, group_by, load_roles
from tests.support import connect_duckdb, create_df, rows_of, write_tables
from tests.worlds import (
    PERIOD,
    component,
    normalize_text,
    make_roster_tables,
    opinion,
    payment,
    make_linked_dashboard_tables,
)

POOL_BY_CATEGORY = {label: pool for pool, label in CATEGORIES.items()}
CUSTOM_POLICY = replace(STANDARD, cap=8).with_quotas(
    fast_track=(6, 1), refusal=(FILL, 3), medical_opinion=(1, 4), top_up=(1, 2)
)


def row_to_case(row) -> Case:
    return Case(
        POOL_BY_CATEGORY[row.category], row.candidate_id, normalize_text(row.claim_type)
    )


def assert_follows_cascade(rows: list, folder: str, policy: Policy) -> None:
    cases = load_cases(folder, policy.copies_compete)
    roles = load_roles(folder)
    by_stage = group_by(rows, lambda row: (row.period, row.employee, row.stage))
    for employee, role in roles.items():
        candidates, already_sampled = cases[PERIOD, employee], []
        for stage in STAGES:
            pool = [case for case in candidates if case.pool == stage]
            if stage == "top_up":
                eligible = [
                    c
                    for c in candidates
                    if role == "medical" or c.pool != "medical_opinion"
                ]
                excluded = [] if policy.top_up_repeats else already_sampled
                pool = list((Counter(eligible) - Counter(excluded)).elements())
            quota = getattr(policy.quotas[stage], role)
            free_slots = policy.cap - len(already_sampled)
            quota = free_slots if quota is FILL else min(quota, free_slots)
            stage_rows = by_stage.pop((PERIOD, employee, stage), [])
            sampled = [row_to_case(row) for row in stage_rows]
            assert_round_robin(stage_rows, sampled, pool, quota)
            already_sampled += sampled
    assert rows and not by_stage


@pytest.mark.parametrize(
    "policy", [STANDARD, LEGACY, CUSTOM_POLICY], ids=["standard", "legacy", "custom"]
)
def test_sample_follows_cascade_and_matches_planned_summary(spark, folder, policy):
    sources = Sources(spark, folder)
    sample = draw_sample(sources, [PERIOD], policy, seed=3).checkpoint()
    assert_follows_cascade(sample.collect(), folder, policy)
    summary = summarize_sample(sample, build_audit_roster(sources), [PERIOD], policy)
    assert rows_of(summary) == rows_of(plan_summary(sources, [PERIOD], policy))


def test_risk_guided_sample_respects_quotas_and_round_robin_order(spark, folder):
    assert_follows_cascade(
        risk_guided_audit_sample(spark, folder).collect(), folder, STANDARD
    )


def test_small_team_summary_matches_hand_computed_counts(spark, team):
    assert rows_of(queries.audit_summary(spark, team), "employee", *STAGES) == [
        ("E1", 2, 2, 1, 0, 0, 0),
        ("E2", 1, 1, 0, 3, 0, 0),
        ("E3", 2, 0, 0, 0, 0, 2),
        ("E4", 0, 0, 0, 0, 0, 0),
        ("M1", 2, 1, 0, 0, 2, 0),
        ("M2", 0, 0, 0, 0, 1, 0),
    ]


def test_legacy_policy_skips_repeats_and_miscounts_top_ups(spark, team):
    stage_counts = rows_of(
        queries.legacy_audit_summary(spark, team), "employee", *STAGES
    )
    assert [stage_counts[n] for n in (2, 3, 5)] == [
        ("E3", 2, 0, 0, 0, 0, 1),
        ("E4", 0, 0, 0, 0, 0, 1),
        ("M2", 0, 0, 0, 1, 1, 0),
    ]
    sampled = rows_of(
        queries.legacy_audit_sample(spark, team), "employee", "candidate_id"
    )
    assert Counter(employee for employee, _ in sampled) == dict(
        E1=5, E2=5, E3=2, M1=5, M2=2
    )
    assert sampled[-2:] == [("M2", 3), ("M2", 3)]


@pytest.mark.parametrize("seed", [0, -1, 2**40])
def test_only_case_of_a_claim_type_is_always_sampled(spark, team, seed):
    sample = queries.audit_sample(spark, team, seed=seed)
    assert set(rows_of(sample, "employee", "stage", "candidate_id")) >= {
        ("E1", "fast_track", 3),
        ("E1", "refusal", 3),
        ("E2", "approval", 4),
        ("E2", "approval", 7),
        ("E3", "fast_track", 12),
    }


def test_payout_limit_moves_payments_between_pools(spark, team):
    summary = plan_summary(
        Sources(spark, team), [PERIOD], replace(STANDARD, payout_limit=35000)
    )
    assert rows_of(summary, "employee", "fast_track", "second_approval", "approval")[
        :4
    ] == [
        ("E1", 2, 0, 0),
        ("E2", 1, 0, 1),
        ("E3", 2, 0, 0),
        ("E4", 1, 0, 0),
    ]


def test_sample_depends_on_seed_but_not_input_partitioning(spark, messy):
    sources = Sources(spark, messy)
    repartitioned = Sources(
        spark, **{name: sources[name].repartition(5) for name in TABLE_SCHEMAS}
    )
    sample = rows_of(draw_sample(sources, [PERIOD], seed=1))
    assert rows_of(draw_sample(repartitioned, [PERIOD], seed=1)) == sample
    assert rows_of(draw_sample(sources, [PERIOD], seed=2)) != sample
    multi_month_sample = draw_sample(sources, [201908, PERIOD], seed=1)
    assert rows_of(multi_month_sample.filter(col("period") == PERIOD)) == sample


def test_top_up_samples_remaining_cases_uniformly_within_claim_type(spark):
    # Each employee has 8 fast-track cases, of which 2 are sampled first, and 2 unsampled approvals.
    num_employees = 4000
    candidates = spark.range(num_employees * 10).selectExpr(
        f"{PERIOD} AS period",
        "string(id DIV 10) AS employee",
        "IF(id % 10 < 8, 'fast_track', 'approval') AS pool",
        "id % 10 AS candidate_id",
        "'A' AS stratum",
    )
    roster = spark.range(num_employees).selectExpr(
        "string(id) AS employee", "'medical' AS audit_role"
    )
    top_ups = sample_cascade(candidates, roster, STANDARD).filter("stage = 'top_up'")
    pool_counts = dict(rows_of(top_ups.groupBy("pool").count()))
    assert pool_counts["approval"] / (3 * num_employees) == pytest.approx(
        2 / 8, abs=0.015
    )


@pytest.mark.parametrize(
    "query, whole, role",
    [
        (queries.regular_top_up, queries.audit_sample, "regular"),
        (queries.legacy_medical_top_up, queries.legacy_audit_sample, "medical"),
    ],
)
def test_top_up_query_matches_top_up_stage_of_full_sample(
    spark, realistic, query, whole, role
):
    roles = load_roles(realistic)
    columns = ("employee", "draw_no", "turn", "candidate_id")
    top_ups = rows_of(whole(spark, realistic).filter("stage = 'top_up'"), *columns)
    expected = [row for row in top_ups if roles[row[0]] == role]
    assert rows_of(query(spark, realistic), *columns) == expected != []


def test_payments_are_sampled_per_registrar_and_month(spark, folder):
    payments = connect_duckdb(folder).sql(
        "SELECT DISTINCT payment_id, decision_date, payment_registered_by, claim_type FROM payments"
        " WHERE decision_date IS NOT NULL AND payment_registered_by IS NOT NULL"
    )
    pools = group_by(
        payments.fetchall(),
        lambda p: (p[1].year * 100 + p[1].month, normalize_text(p[2])),
    )
    samples = group_by(
        queries.round_robin_sample(spark, folder).collect(), lambda row: row[:2]
    )
    assert samples.keys() == pools.keys()
    for key, rows in samples.items():
        sampled = [Case("", row.payment_id, row.claim_type) for row in rows]
        assert_round_robin(
            rows, sampled, [Case("", p[0], normalize_text(p[3])) for p in pools[key]], 5
        )


def test_review_queue_lists_all_candidates_in_round_robin_order(spark, folder):
    queue = queries.review_queue(spark, folder).withColumnRenamed("queue_no", "draw_no")
    queues = group_by(queue.collect(), lambda row: (row.period, row.employee, row.pool))
    for period_employee, cases in load_cases(folder).items():
        for pool_name, pool in group_by(cases, lambda case: case.pool).items():
            rows = queues.pop((*period_employee, pool_name))
            queued = [Case(pool_name, row.candidate_id, row.claim_type) for row in rows]
            assert_round_robin(rows, queued, pool, len(pool))
    assert not queues


@pytest.fixture
def repeated_ids(tmp_path) -> str:
    """Write tables with duplicate rows and null or repeated IDs that violate key constraints."""
    payments = [
        *[payment(1, "E1", claim_type=None)] * 3,
        *(payment(2, "E2", claim_type=variant) for variant in ("a ", "A", "a ")),
        *[payment(None, "E1", "E2", 20000)] * 2,
        payment(3, None),
    ]
    return write_tables(
        tmp_path,
        payments=payments,
        medical_decisions=[opinion(1, 1, "M1")] * 2,
        **make_linked_dashboard_tables([component(1, "E1")] * 2),
        **make_roster_tables(["E1", "E2"], ["M1"]),
    )


def test_review_queue_deduplicates_only_payments_and_components(
    spark, repeated_ids, empty
):
    queue = queries.review_queue(spark, repeated_ids)
    assert rows_of(queue.drop("period")) == [
        ("E1", "fast_track", 1, 1, None, 1),
        ("E1", "refusal", 1, 1, "A", 1),
        ("E1", "second_approval", 1, 1, "A", None),
        ("E2", "approval", 1, 1, "A", None),
        ("E2", "fast_track", 1, 1, "A", 2),
        ("E2", "fast_track", 2, 2, "A", 2),
        ("M1", "medical_opinion", 1, 1, "A", 1),
        ("M1", "medical_opinion", 2, 2, "A", 1),
    ]
    assert queries.review_queue(spark, empty).isEmpty()


def test_audit_sample_matches_head_of_each_review_queue(spark, messy):
    sample = queries.audit_sample(spark, messy, seed=5).filter("stage <> 'top_up'")
    queue = queries.review_queue(spark, messy, seed=5)
    sampled = rows_of(sample, "period", "employee", "stage", "draw_no", "candidate_id")
    queued = rows_of(queue, "period", "employee", "pool", "queue_no", "candidate_id")
    assert set(sampled) < set(queued)


def test_fixed_quotas_are_sampled_for_every_month(spark, folder):
    quotas = {
        "regular": {"fast_track": 2, "refusal": 2, "second_approval": 1},
        "medical": {"fast_track": 2, "refusal": 1, "medical_opinion": 2},
    }
    samples = group_by(
        queries.quota_sample(spark, folder).collect(), lambda row: row[:4]
    )
    roles = load_roles(folder)
    for (period, employee), cases in load_cases(folder).items():
        for stage, quota in quotas.get(roles.get(employee), {}).items():
            rows = samples.pop((period, employee, roles[employee], stage), [])
            sampled = [Case(stage, row.candidate_id, row.claim_type) for row in rows]
            assert_round_robin(
                rows, sampled, [case for case in cases if case.pool == stage], quota
            )
    assert not samples


def test_fixed_quotas_handle_duplicate_and_null_ids_like_review_queue(
    spark, repeated_ids, empty
):
    queue = queries.review_queue(spark, repeated_ids).filter("pool <> 'approval'")
    assert rows_of(
        queries.quota_sample(spark, repeated_ids).drop("audit_role")
    ) == rows_of(queue)
    assert queries.quota_sample(spark, empty).isEmpty()


@pytest.mark.parametrize(
    "quotas, expected",
    [
        ([], []),
        (
            [
                ("regular", "refusal", 0),
                ("regular", "approval", None),
                ("regular", None, 1),
            ],
            [],
        ),
        (
            [("regular", "approval", 3), ("medical", "approval", 0)],
            [("E2", "approval")] * 3,
        ),
    ],
)
def test_quota_table_determines_which_pools_are_sampled(spark, team, quotas, expected):
    sources = Sources(spark, team)
    quotas_df = create_df(spark, "audit_role string, stage string, quota int", quotas)
    candidates = build_stratified_population(sources, [PERIOD])
    sample = sample_fixed_quotas(candidates, build_audit_roster(sources), quotas_df)
    assert rows_of(sample, "employee", "stage") == expected


def test_approvals_fill_free_slots_of_regular_employees(spark, folder):
    samples = group_by(
        queries.approval_fill(spark, folder).collect(), lambda row: row[:3]
    )
    roles = load_roles(folder)
    assert samples
    for (period, employee), cases in load_cases(folder).items():
        if roles.get(employee) == "regular":
            pool_sizes = Counter(case.pool for case in cases)
            used_slots = min(pool_sizes["fast_track"], 2) + min(
                pool_sizes["refusal"], 2
            )
            free_slots = 5 - used_slots - min(pool_sizes["second_approval"], 1)
            rows = samples.pop((period, employee, free_slots), [])
            sampled = [
                Case("approval", row.candidate_id, row.claim_type) for row in rows
            ]
            assert_round_robin(
                rows, sampled, [c for c in cases if c.pool == "approval"], free_slots
            )
    assert not samples


def test_stored_months_are_topped_up_with_unaudited_claims(spark, folder):
    connection = connect_duckdb(folder)
    roles = load_roles(folder)
    history = group_by(
        connection.sql(
            "SELECT period, employee, claim_no FROM audit_history"
        ).fetchall(),
        lambda row: (row[0], normalize_text(row[1])),
    )
    candidates = group_by(
        connection.sql(sql_of(queries.candidate_pools)).fetchall(), lambda c: c[2:4]
    )
    summary_rows = connection.sql(
        "SELECT period, employee FROM summary_history"
    ).fetchall()
    samples = group_by(
        queries.top_up_stored_months(spark, folder).collect(), lambda row: row[:3]
    )
    assert samples
    for period_employee in {
        (period, normalize_text(employee)) for period, employee in summary_rows
    }:
        free_slots = 5 - len(history[period_employee])
        if roles.get(period_employee[1]) == "regular" and free_slots > 0:
            audited = {
                normalize_text(claim_no) for *_, claim_no in history[period_employee]
            } - {None}
            pool = [
                Case(pool_name, candidate_id, claim_type)
                for pool_name, candidate_id, _, _, claim_type, claim_no, _ in candidates[
                    period_employee
                ]
                if pool_name != "medical_opinion" and claim_no not in audited
            ]
            rows = samples.pop((*period_employee, free_slots), [])
            sampled = [Case(row.pool, row.candidate_id, row.claim_type) for row in rows]
            assert_round_robin(rows, sampled, pool, free_slots)
    assert not samples


@pytest.mark.parametrize(
    "build",
    [
        lambda: STANDARD.with_quotas(refusal=(-1, 1)),
        lambda: STANDARD.with_quotas(appeal=(1, 1)),
        lambda: replace(STANDARD, cap=0),
    ],
)
def test_invalid_policies_are_rejected(build):
    with pytest.raises(ValueError):
        build()
