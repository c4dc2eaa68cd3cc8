"""Test estimates against exact values, and models against baselines on held-out months."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansSummary
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, log

from auditframe import Sources
from auditframe.analytics import effort, hindcast, queries, risk
from auditframe.analytics.network import assign_auditors
from auditframe.analytics.profiles import SHARES, assign_profiles
from auditframe.audit.queries import audit_sample, audit_summary, candidate_pools
from auditframe.controls.queries import approx_payout_quantiles
from auditframe.operators.allocation import allocate
from auditframe.operators.backfitting import backfit
from auditframe.plans.policy import POOLS
from auditframe.sources.schemas import TABLE_SCHEMAS
from auditframe.specs import sql_of
from tests.draws import load_cases, group_by, load_roles
from tests.support import connect_duckdb, create_df, sort_rows, rows_of, write_tables
from tests.worlds import PERIOD, component, make_roster_tables, payment

PAID = "upper(rtrim(payment_status)) = 'PAID' AND upper(rtrim(component_status)) = 'PAIDOUT'"


def test_approx_quantiles_are_payouts_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT year(decision_date) * 100 + month(decision_date), upper(rtrim(claim_type)),
                   list(payout_amount ORDER BY payout_amount)
            FROM (SELECT DISTINCT * FROM payments)
            WHERE {PAID} AND decision_date IS NOT NULL AND payout_amount IS NOT NULL
            GROUP BY ALL"""
    )
    estimates = {
        row[:2]: row for row in approx_payout_quantiles(spark, folder).collect()
    }
    for period, claim_type, payouts in exact.fetchall():
        row, n = estimates.pop((period, claim_type)), len(payouts)
        assert (row.payments, row.above_limit) == (
            n,
            sum(payout > 10000 for payout in payouts),
        )
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [
                rank for rank, payout in enumerate(payouts, 1) if payout == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.001 * n + 1
    assert not estimates


def test_approx_distinct_claims_are_within_tolerance(spark, folder):
    candidates = connect_duckdb(folder).sql(sql_of(candidate_pools)).fetchall()
    by_pool_period = group_by(candidates, lambda row: (row[0], row[2]))
    estimates = rows_of(queries.approx_distinct_claims(spark, folder))
    seen = {}
    assert [row[:2] for row in estimates] == sorted(by_pool_period)
    for pool, period, count, monthly_estimate, cumulative_estimate in estimates:
        claims = {row[5] for row in by_pool_period[pool, period]} - {None}
        seen[pool] = seen.get(pool, set()) | claims
        assert count == len(by_pool_period[pool, period])
        assert abs(monthly_estimate - len(claims)) <= 0.03 * len(claims) + 1
        assert abs(cumulative_estimate - len(seen[pool])) <= 0.03 * len(seen[pool]) + 1


def test_month_with_only_null_claim_numbers_has_zero_distinct_claims(spark, tmp_path):
    payments = [payment(1, "E1", claim_no=None), payment(2, "E1", day="2019-10-01")]
    estimates = queries.approx_distinct_claims(
        spark, write_tables(tmp_path, payments=payments)
    )
    assert rows_of(estimates) == [
        ("fast_track", 201909, 1, 0, 0),
        ("fast_track", 201910, 1, 1, 1),
    ]


def test_first_draw_counts_match_expected_frequencies(spark, folder):
    counts_by_employee = {}
    for (_, employee), cases in load_cases(folder).items():
        counts_by_employee.setdefault(employee, Counter()).update(
            case.claim_type for case in cases
        )
    rows = queries.sampler_fairness(spark, folder).collect()
    assert sum(row.draws for row in rows) == len(counts_by_employee)
    assert Counter(row.claim_type for row in rows) == Counter(
        set().union(*counts_by_employee.values())
    )
    for row in rows:
        matching = [
            counts for counts in counts_by_employee.values() if row.claim_type in counts
        ]
        assert row.employees == len(matching)
        assert row.candidates == sum(counts[row.claim_type] for counts in matching)
        assert row.expected_draws == pytest.approx(
            sum(1 / len(counts) for counts in matching)
        )
        assert abs(row.draws - row.expected_draws) <= 2 + 4 * math.sqrt(
            row.expected_draws
        )


def test_each_employee_audits_one_colleague_outside_their_approval_circle(
    spark, realistic
):
    members = connect_duckdb(realistic).sql(sql_of(queries.approval_circles)).fetchall()
    circles = {employee: circle for employee, circle, *_ in members}
    pairs = rows_of(queries.auditor_assignment(spark, realistic), "employee", "auditor")
    audited, auditors = zip(*pairs)
    assert list(audited) == sorted(auditors) == sorted(load_roles(realistic))
    assert all(
        circles.get(employee, employee) != circles.get(auditor, auditor)
        for employee, auditor in pairs
    )


@pytest.mark.parametrize("outsiders, loads", [(0, [7]), (1, [7]), (2, [3, 4])])
def test_majority_circle_audits_are_balanced_across_non_members(
    spark, outsiders, loads
):
    members = [f"IN{n}" for n in range(7)]
    non_members = [f"OUT{n}" for n in range(outsiders)]
    roster_df = create_df(
        spark, "employee string", [(key,) for key in members + non_members]
    )
    members_df = create_df(
        spark, "employee string, circle string", [(key, "IN0") for key in members]
    )
    auditors = dict(
        rows_of(assign_auditors(roster_df, members_df), "employee", "auditor")
    )
    audit_counts = Counter(auditors[key] for key in members)
    assert (
        audit_counts.keys() == set(non_members or [None])
        and sorted(audit_counts.values()) == loads
    )
    assert all(auditors[key] not in (None, key) for key in non_members)


def log_loss(pairs) -> float:
    return fmean(-math.log(prob if refused else 1 - prob) for refused, prob in pairs)


def test_refusal_model_outperforms_claim_type_baseline(spark, realistic):
    decisions = connect_duckdb(realistic).sql(
        """SELECT DISTINCT decision_date < DATE '2019-09-01', component_id,
                  upper(rtrim(claim_type)), upper(rtrim(component_status)) = 'REFUSED'
           FROM dashboard
           WHERE decision_date IS NOT NULL
             AND upper(rtrim(component_status)) IN ('REFUSED', 'PAIDOUT')"""
    )
    splits = group_by(decisions.fetchall(), lambda row: row[0])
    totals = Counter(row[2] for row in splits[True])
    refusals = Counter(row[2] for row in splits[True] if row[3])
    baseline = [
        (row[3], (refusals[row[2]] + 1) / (totals[row[2]] + 2)) for row in splits[False]
    ]
    scored = rows_of(queries.refusal_risk_model(spark, realistic))
    assert [row[:2] for row in scored] == sorted(
        (row[1], row[3]) for row in splits[False]
    )
    assert log_loss(row[1:] for row in scored) < log_loss(baseline)


def test_payout_model_outperforms_claim_type_baseline(spark, realistic):
    payments = connect_duckdb(realistic).sql(
        f"""SELECT DISTINCT decision_date < DATE '2019-09-01', payment_id,
                   upper(rtrim(claim_type)), ln(payout_amount / requested_amount)
            FROM payments
            WHERE {PAID} AND decision_date IS NOT NULL
              AND payout_amount > 0 AND requested_amount > 0"""
    )
    splits = group_by(payments.fetchall(), lambda row: row[0])
    by_type = group_by(splits[True], lambda row: row[2])
    type_means = {
        claim_type: fmean(row[3] for row in rows)
        for claim_type, rows in by_type.items()
    }
    baseline_mse = fmean(
        (row[3] - type_means.get(row[2], 0)) ** 2 for row in splits[False]
    )
    scored = rows_of(queries.expected_payout_model(spark, realistic))
    assert [row[0] for row in scored] == sorted(row[1] for row in splits[False])
    assert all(
        ratio == pytest.approx(float(paid) / predicted)
        for _, paid, predicted, ratio in scored
    )
    assert fmean(math.log(row[3]) ** 2 for row in scored) < 0.9 * baseline_mse


def test_held_out_outcomes_do_not_leak_into_models(spark, messy):
    sources = Sources(spark, messy)
    is_held_out = "decision_date >= DATE '2019-09-01'"
    status = expr(
        f"IF({is_held_out} AND component_status = 'PAIDOUT', 'REFUSED', component_status)"
    )
    payout = expr(f"IF({is_held_out}, 10, 1) * payout_amount")
    modified = Sources(
        spark,
        dashboard=sources["dashboard"].withColumn("component_status", status),
        payments=sources["payments"].withColumn("payout_amount", payout),
    )
    for model in (queries.refusal_risk_model, queries.expected_payout_model):
        before, after = (
            [row[2] for row in rows_of(model(spark, s))] for s in (sources, modified)
        )
        assert before and after == pytest.approx(before)


@pytest.mark.parametrize("history", [0, 1, 500])
def test_predictions_are_bounded_with_empty_or_constant_training_data(
    spark, tmp_path, history
):
    def make_cases(make_row):
        train_rows = [make_row(n, "E1", day="2019-01-01") for n in range(history)]
        return [
            *train_rows,
            make_row(-1, "E1"),
            make_row(-2, "E1", claim_type="never seen"),
        ]

    folder = write_tables(
        tmp_path, dashboard=make_cases(component), payments=make_cases(payment)
    )
    unseen, seen = (
        row[2] for row in rows_of(queries.refusal_risk_model(spark, folder))
    )
    assert 0.5 - 1e-9 <= unseen <= seen < 1
    unseen, seen = (
        row[2] for row in rows_of(queries.expected_payout_model(spark, folder))
    )
    assert 100 <= seen <= unseen <= 123.45


def test_refusal_model_handles_perfect_separation_and_singleton_categories(
    spark, tmp_path
):
    def make_decision(n: int, day: str) -> dict:
        status = "REFUSED" if n % 4 == 0 else "PAIDOUT"
        return component(
            n, "E1", status, day, claim_type=status, agreement_type=f"Annex {n}"
        )

    rows = [
        make_decision(n, "2019-01-01" if n < 3000 else "2019-09-01")
        for n in range(3008)
    ]
    scored = rows_of(
        queries.refusal_risk_model(spark, write_tables(tmp_path, dashboard=rows))
    )
    assert len(scored) == 8
    assert all(0.99 < p < 1 if refused else 0 < p < 0.01 for _, refused, p in scored)


@pytest.mark.parametrize("types", [1_500, 10_000])
def test_models_match_baselines_with_high_cardinality_claim_types(spark, types):
    # Every claim type has 30 rows, of which 24 are decided before September.
    df = spark.range(30 * types).selectExpr(
        "id AS component_id",
        "id AS payment_id",
        f"string(id % {types}) AS claim_type",
        "string(hash(id) % 20000) AS contract_type",
        f"IF(id < {24 * types}, DATE '2019-05-01', DATE '2019-09-01') AS decision_date",
        "'PAID' AS payment_status",
        "100 AS requested_amount",
        "round(IF(id % 2 = 0, 50, 95) * (0.9 + pmod(xxhash64(id), 1000) / 5000), 2) payout_amount",
        "pmod(xxhash64(-id), 100) < IF(id % 2 = 0, 10, 80) AS refused",
    )
    statuses = {
        "dashboard": "IF(refused, 'REFUSED', 'PAIDOUT')",
        "payments": "'PAIDOUT'",
    }
    tables = {
        name: df.withColumn("component_status", expr(status)).to(TABLE_SCHEMAS[name])
        for name, status in statuses.items()
    }
    is_train = "month(decision_date) < 9"
    log_ratio = log(col("payout_amount") / 100)
    refusal_rate = ((count_if("refused") + 1) / (F.count("*") + 2)).alias("p")
    type_stats = (
        df.filter(is_train)
        .groupBy("claim_type")
        .agg(refusal_rate, avg(log_ratio).alias("s"))
    )
    baseline = df.filter(f"NOT {is_train}").join(type_stats, "claim_type")

    def mean_log_loss(scored, prob_col: str) -> float:
        return scored.selectExpr(
            f"avg(-ln(IF(refused, {prob_col}, 1 - {prob_col})))"
        ).first()[0]

    refusals = queries.refusal_risk_model(spark, Sources(spark, **tables))
    assert mean_log_loss(refusals, "refusal_probability") <= 1.01 * mean_log_loss(
        baseline, "p"
    )
    payouts = queries.expected_payout_model(spark, Sources(spark, **tables))
    mse = payouts.agg(avg(log("payout_ratio") ** 2)).first()[0]
    assert mse <= 1.02 * baseline.agg(avg((log_ratio - col("s")) ** 2)).first()[0]


def test_effect_plan_size_estimates_do_not_grow_with_backfit_iterations(spark):
    features = {f"mod_{n}": (col("id") % n).cast("string") for n in (2, 3, 4, 6)}
    df = spark.range(600).withColumns(features)
    model = backfit(df, list(features), col("id") % 12)
    plans = (
        effects._jdf.queryExecution().optimizedPlan()
        for effects in model.effects.values()
    )
    assert all(plan.stats().sizeInBytes() < 100_000 for plan in plans)


def test_assign_profiles_raises_on_empty_cluster(spark, monkeypatch):
    vectors = [tuple(float(pool == i) for pool in range(5)) for i in range(3)]
    shares = create_df(spark, ", ".join(f"{share} double" for share in SHARES), vectors)
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [3, 0])
    with pytest.raises(RuntimeError, match="no 2 settled profiles"):
        assign_profiles(shares, profiles=2)


def test_profiles_are_converged_clusters_of_actual_pool_shares(spark, realistic):
    rows = queries.employee_work_profiles(spark, realistic).collect()
    roles, pool_counts = load_roles(realistic), {}
    for (_, employee), cases in load_cases(realistic).items():
        pool_counts.setdefault(employee, Counter()).update(case.pool for case in cases)
    assert sorted(row[:2] for row in rows) == sorted(
        (e, roles[e]) for e in roles.keys() & pool_counts
    )
    shares = np.array([row[2:7] for row in rows])
    counts = np.array(
        [[pool_counts[row.employee][pool] for pool in POOLS] for row in rows]
    )
    assert shares == pytest.approx(counts / counts.sum(axis=1, keepdims=True))

    profiles = np.array([row.profile for row in rows])
    assert set(profiles) == {1, 2, 3, 4}
    centroids = np.array(
        [shares[profiles == profile].mean(axis=0) for profile in (1, 2, 3, 4)]
    )
    nearest = np.linalg.norm(shares[:, None] - centroids, axis=2).argmin(axis=1) + 1
    assert (nearest == profiles).mean() >= 0.98


@pytest.mark.parametrize("kinds", [1, 3])
def test_distinct_vectors_get_separate_profiles_when_fewer_than_k(spark, kinds):
    vectors = [tuple(float(pool == i) for pool in range(5)) for i in range(kinds)] * 2
    shares = create_df(spark, ", ".join(f"{share} double" for share in SHARES), vectors)
    expected = sorted((*vector, vector.index(1.0) + 1) for vector in vectors)
    assert rows_of(assign_profiles(shares)) == expected


def test_risk_guided_sample_finds_overpayments_that_baseline_mostly_misses(
    spark, tmp_path
):
    # Each employee has 40 payments, the first of which is ten times the normal amount.
    employees = [f"E{n}" for n in range(60)]
    history = [
        payment(-n, "E0", payout=95 + n % 10, day="2019-05-01") for n in range(1, 300)
    ]
    current = [
        payment(n, employees[n // 40], payout=100 if n % 40 else 1000)
        for n in range(2400)
    ]
    outcomes = enumerate(["PAIDOUT"] * 180 + ["REFUSED"] * 20)
    decisions = [component(n, "X", status, "2019-05-01") for n, status in outcomes]
    folder = write_tables(
        tmp_path,
        payments=history + current,
        dashboard=decisions,
        **make_roster_tables(employees),
    )

    def count_overpayments(sample) -> int:
        return sample.filter("candidate_id % 40 = 0").count()

    assert count_overpayments(audit_sample(spark, folder)) < 20
    guided = queries.risk_guided_audit_sample(spark, folder).checkpoint()
    assert (
        count_overpayments(guided) == guided.filter("amount_risk > 0.9").count() >= 58
    )


def test_focus_increases_mean_sample_risk_over_baseline(spark, realistic):
    sources = Sources(spark, realistic)
    baseline, focused = (
        rows_of(risk.sample_by_risk(sources, PERIOD, focus=n)) for n in (0.0, 3.0)
    )
    assert [row[:-3] for row in baseline] == rows_of(audit_sample(spark, sources))
    assert all(risk.MIN_RISK <= row[-1] <= 1 for row in focused)
    assert fmean(row[-1] for row in focused) > 1.1 * fmean(row[-1] for row in baseline)


def test_guided_samples_show_significant_lift_on_held_out_month(spark, data_dir):
    lifts = queries.guided_draw_lift(spark, str(data_dir / "sf0.1"))
    by_strategy = {row.draw: row for row in lifts.collect()}
    baseline = by_strategy.pop("plain")
    assert baseline.lift == 1 and sorted(by_strategy) == ["by_findings", "by_risk"]
    # The samples mostly overlap, so only the added and dropped cases distinguish them.
    variance = baseline.finding_rate * (1 - baseline.finding_rate)
    for guided in by_strategy.values():
        std_err = math.sqrt(variance / guided.added + variance / guided.dropped)
        assert guided.drawn == baseline.drawn and guided.lift > 1
        assert guided.added_rate > max(
            1.5 * guided.dropped_rate, guided.dropped_rate + 2 * std_err
        )


@pytest.mark.parametrize("score", [risk.score_candidates, hindcast.score_by_findings])
def test_top_risk_decile_has_much_higher_finding_rate(spark, data_dir, score):
    sources = Sources(spark, str(data_dir / "sf0.1"))
    join_keys = ["period", "pool", "candidate_id"]
    reviews = score(sources, 201908).join(
        hindcast.get_reviewed_cases(sources), join_keys
    )
    labels = [
        row[-1] for row in rows_of(reviews, "risk", "candidate_id", "is_mishandled")
    ]
    assert fmean(labels[-len(labels) // 10 :]) > 1.75 * fmean(labels)


def test_findings_guided_sample_trains_on_earlier_months_only(spark, tmp_path):
    def make_payments(first_id: int, day: str) -> list[dict]:
        ids = range(first_id, first_id + 600)
        return [
            payment(n, employees[n % 600 // 20], day=day, business_line=f"L{n % 4}")
            for n in ids
        ]

    # August's findings are all in business line 0. September's verdicts are the opposite.
    employees = [f"E{n}" for n in range(30)]
    case_ids = range(1200)
    is_mishandled = {n: n % 4 == 0 if n < 600 else n % 4 > 0 for n in case_ids}
    folder = write_tables(
        tmp_path,
        payments=make_payments(0, "2019-08-05") + make_payments(600, "2019-09-05"),
        audit_history=[
            dict(id=n, period=201908 + n // 600, category="Fast Track")
            for n in case_ids
        ],
        audit_case_links=[dict(id=n, payment_id=n) for n in case_ids],
        audit_findings=[
            dict(id=n, verdict=["correct", "mishandled"][is_mishandled[n]])
            for n in case_ids
        ],
        **make_roster_tables(employees),
    )
    sample = queries.findings_guided_audit_sample(spark, folder)
    assert rows_of(sample, "business_line") == [("L0",)] * 150


def greedy_min_variance(sizes: list[int], weights: list[float], budget: int) -> float:
    """Return the variance after greedily allocating each draw where it reduces variance most."""
    draws = [1] * len(sizes)
    for _ in range(budget - len(sizes)):
        eligible = (n for n, size in enumerate(sizes) if draws[n] < size)
        draws[
            max(eligible, key=lambda n: weights[n] / (draws[n] * (draws[n] + 1)))
        ] += 1
    return stratified_variance(sizes, weights, draws)


def stratified_variance(
    sizes: list[int], weights: list[float], draws: list[int]
) -> float:
    assert all(1 <= n <= size for n, size in zip(draws, sizes))
    return sum(
        weight * (1 / n - 1 / size) for size, weight, n in zip(sizes, weights, draws)
    )


def test_effort_allocation_minimizes_variance(spark, folder):
    actual = rows_of(queries.audit_effort_allocation(spark, folder))
    strata = connect_duckdb(folder).sql(sql_of(effort.reviewed_strata)).fetchall()
    assert [row[:-1] for row in actual] == sort_rows(strata) != []
    [(total_cases,)] = (
        connect_duckdb(folder).sql(sql_of(audit_summary)).sum("total_cases").fetchall()
    )
    _, _, sizes, _, _, rates, draws = zip(*actual)
    weights = [size**2 * rate * (1 - rate) for size, rate in zip(sizes, rates)]
    assert sum(draws) == max(total_cases, len(actual))
    assert stratified_variance(sizes, weights, draws) <= 1.00001 * greedy_min_variance(
        sizes, weights, sum(draws)
    )


@pytest.mark.parametrize("budget", [40, 57, 333, 530])
def test_allocation_sums_to_budget_with_tied_and_saturated_strata(spark, budget):
    sizes = [10] * 30 + [1, 2, 3, 200] + [4] * 6
    weights = [5.0] * 30 + [1e9] * 4 + [0.0] * 6
    strata = create_df(
        spark, "id int, size bigint, weight double", zip(range(40), sizes, weights)
    )
    allocation = allocate(strata, ["id"], "size", col("weight"), budget)
    draws = [n for _, n in rows_of(allocation, "id", "draws")]
    assert sum(draws) == budget
    assert stratified_variance(sizes, weights, draws) == pytest.approx(
        greedy_min_variance(sizes, weights, budget)
    )
