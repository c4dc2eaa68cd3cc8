"""Sampling stages that can be run independently of a full audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from auditframe.audit.population import population, build_stratified_population
from auditframe.audit.roster import build_audit_roster
from auditframe.functions.periods import to_period, collect_periods
from auditframe.functions.text import normalize_text, normalize_columns
from auditframe.operators.grouping import count_by_label, count_by_group
from auditframe.operators.joins import lookup
from auditframe.operators.sampling import RoundRobin
from auditframe.plans.cascade import allocate_draws, slots_before, stage_quota
from auditframe.plans.draw import EMPLOYEE_MONTH, draw_order, fill_slots, pool_order
from auditframe.plans.policy import (
    FILL,
    POOLS,
    REGULAR,
    REGULAR_POOLS,
    STANDARD,
    TOP_UP,
    Policy,
)
from auditframe.sources.tables import Sources, inline_table


def sample_payments(payments: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Sample ``n`` payments of any status per registrar and month, stratified by claim type."""
    registered = payments.dropna(
        subset=["payment_registered_by", "decision_date"]
    ).select(
        to_period("decision_date").alias("period"),
        normalize_text("payment_registered_by").alias("employee"),
        *normalize_columns("claim_type"),
        "payment_id",
    )
    sampler = RoundRobin(["employee", "period"], "claim_type", ["payment_id"], seed)
    return sampler.sample(registered.distinct(), n)


def build_review_queues(
    sources: Sources, policy: Policy = STANDARD, seed: int = 0
) -> DataFrame:
    """Rank all cases in each pool in the order an audit with this seed would sample them."""
    sampler = pool_order(seed)
    cases = build_stratified_population(
        sources, policy=policy, pools=REGULAR_POOLS, collapse=False
    )
    opinions = build_stratified_population(
        sources, policy=policy, pools=["medical_opinion"]
    )
    queues = sampler.queue(cases.drop("copies"), distinct=True).drop("claim_type")
    return queues.union(sampler.queue(opinions.drop("claim_type", "copies")))


def build_fixed_quota_table(
    spark: SparkSession, policy: Policy = STANDARD
) -> DataFrame:
    """Return the policy's quotas that don't depend on earlier stages."""
    quotas = [
        {"audit_role": role, "stage": stage, "quota": n}
        for stage, quota in policy.quotas.items()
        for role, n in quota._asdict().items()
        if n is not FILL
    ]
    return inline_table(spark, quotas, "audit_role string, stage string, quota int")


def fill_with_approvals(
    sources: Sources, policy: Policy = STANDARD, seed: int = 0
) -> DataFrame:
    """Fill the sample slots left by earlier stages with payments the employee approved."""
    prior_candidates = population(
        sources, policy=policy, pools=POOLS[: POOLS.index("approval")]
    )
    pool_sizes = prior_candidates.groupBy(*EMPLOYEE_MONTH).agg(
        *count_by_label("pool", POOLS)
    )
    approvals = build_stratified_population(sources, policy=policy, pools=["approval"])
    ranked_approvals = (
        draw_order(seed)
        .sample(approvals.withColumn("stage", col("pool")), policy.cap)
        .join(pool_sizes, EMPLOYEE_MONTH, "left")
        .fillna(0, list(POOLS))
        .join(build_audit_roster(sources), "employee")
    )
    return (
        allocate_draws(ranked_approvals, policy)
        .withColumn("free_slots", slots_before("approval", policy).cast("int"))
        .filter(col("draw_no") <= stage_quota("approval", policy))
        .select(*approvals.columns, "free_slots", "draw_no", "turn")
    )


def sample_missed_top_ups(
    sources: Sources, policy: Policy = STANDARD, seed: int = 0
) -> DataFrame:
    """Sample the cases that would bring regular employees up to the cap in months already audited.

    The stored sample has no case ids, so audited cases are excluded by employee, month and claim.
    """
    audit_history, summaries = sources.open("audit_history", "summary_history")
    audited = audit_history.select("period", *normalize_columns("employee", "claim_no"))
    regular_employees = build_audit_roster(sources).filter(col("audit_role") == REGULAR)
    free_slots = (
        summaries.select("period", *normalize_columns("employee"))
        .distinct()
        .join(count_by_group(audited, EMPLOYEE_MONTH, "taken"), EMPLOYEE_MONTH, "left")
        .withColumn("free_slots", (policy.cap - zeroifnull("taken")))
        .filter("free_slots > 0")
        .join(regular_employees, "employee", "left_semi")
        .select(*EMPLOYEE_MONTH, col("free_slots").cast("int"))
    )
    periods = collect_periods(summaries)
    candidates = build_stratified_population(
        sources, periods, policy, REGULAR_POOLS, ["claim_no"]
    )
    unaudited = lookup(
        candidates.withColumn("claim_no", normalize_text("claim_no")),
        audited.distinct(),
        [*EMPLOYEE_MONTH, "claim_no"],
        "left_anti",
    )
    return fill_slots(unaudited, free_slots, TOP_UP, policy.cap, seed)
