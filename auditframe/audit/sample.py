"""The audit's sample and summary, computed from the source tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when

from auditframe.audit.pools import (
    OpinionTables,
    category,
    get_opinion_cases,
    get_payment_cases,
    get_refusal_cases,
)
from auditframe.audit.population import (
    build_audit_population,
    population,
    build_stratified_population,
)
from auditframe.audit.roster import build_audit_roster
from auditframe.functions.values import literal_array
from auditframe.operators.grouping import count_by_label
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.operators.stacking import union_all
from auditframe.plans.cascade import planned_counts, report_counts
from auditframe.plans.draw import EMPLOYEE_MONTH, sample_cascade
from auditframe.plans.policy import POOLS, STAGES, STANDARD, Policy
from auditframe.sources.schemas import CASE_DETAILS_SCHEMA
from auditframe.sources.scratch import pin
from auditframe.sources.tables import Sources

SAMPLE_COLUMNS = (
    *EMPLOYEE_MONTH,
    "stage",
    "draw_no",
    "turn",
    "candidate_id",
    *CASE_DETAILS_SCHEMA.names,
    "category",
)


def draw_sample(
    sources: Sources, periods: Collection[int], policy: Policy = STANDARD, seed: int = 0
) -> DataFrame:
    """Sample the cases to audit for every roster employee in the given periods."""
    medical = OpinionTables(sources, periods, policy)
    sampled = draw_keys(sources, periods, policy, seed, medical)
    return select_sample_columns(
        with_case_details(sampled, sources, periods, policy, medical)
    )


def draw_keys(
    sources: Sources,
    periods: Collection[int],
    policy: Policy = STANDARD,
    seed: int = 0,
    medical: OpinionTables | None = None,
) -> DataFrame:
    """Sample the keys of the cases to audit. Only keys and strata are shuffled and sorted."""
    candidates = build_audit_population(sources, periods, policy, medical=medical)
    return sample_cascade(candidates, build_audit_roster(sources), policy, seed)


def with_case_details(
    sampled: DataFrame,
    sources: Sources,
    periods: Collection[int],
    policy: Policy = STANDARD,
    medical: OpinionTables | None = None,
) -> DataFrame:
    """Join the sampled cases to their details with a second scan of their periods.

    If the sample is small enough to broadcast, only the joined rows are shuffled, to remove
    duplicates that come from the sources. Pass ``medical`` to avoid pruning those tables again.
    """
    join_keys = ["pool", "candidate_id"]
    sampled = pin(sampled)
    sample_size = sampled.count()
    payments, dashboard = sources.open("payments", "dashboard")
    medical = medical or OpinionTables(sources, periods, policy)

    # Opinion ids are unique, so the sample size is an upper bound on the matching opinions.
    opinion_ids = sampled.filter("pool = 'medical_opinion'").selectExpr(
        "candidate_id AS opinion_id"
    )
    opinions = medical.opinions.join(
        broadcast_if_small(opinion_ids, sample_size), "opinion_id", "left_semi"
    )
    case_dfs = [
        get_payment_cases(payments, periods, policy.payout_limit),
        get_refusal_cases(dashboard, periods),
        get_opinion_cases(broadcast_if_small(opinions, sample_size), medical.dashboard),
    ]
    details = union_all(
        cases.select(*join_keys, *CASE_DETAILS_SCHEMA.names) for cases in case_dfs
    )
    return lookup(
        details, broadcast_if_small(sampled, sample_size), join_keys
    ).distinct()


def select_sample_columns(sampled: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns shown to auditors for each sampled case."""
    return sampled.withColumn("category", category()).select(
        *SAMPLE_COLUMNS, *extra_cols
    )


def summarize_sample(
    sample: DataFrame,
    roster: DataFrame,
    periods: Collection[int],
    policy: Policy = STANDARD,
) -> DataFrame:
    """Count a sample's cases per stage, with one row per roster employee and period."""
    counts = sample.groupBy(*EMPLOYEE_MONTH).agg(*count_by_label("stage", STAGES))
    return report_counts(reindex_to_roster(counts, roster, periods, STAGES), policy)


def plan_summary(
    sources: Sources, periods: Collection[int], policy: Policy = STANDARD
) -> DataFrame:
    """Compute the summary from pool sizes alone; it is the same for every seed."""
    return report_counts(
        planned_counts(pool_sizes(sources, periods, policy), policy), policy
    )


def pool_sizes(
    sources: Sources, periods: Collection[int], policy: Policy = STANDARD
) -> DataFrame:
    """Count each roster employee's candidates per period, one column per pool, including zeros."""
    weight = col("copies") if policy.copies_compete else 1
    pool = col("pool")
    counts = (
        population(sources, periods, policy)
        .groupBy(*EMPLOYEE_MONTH)
        .agg(*(F.sum(when(pool == name, weight)).alias(name) for name in POOLS))
    )
    return reindex_to_roster(counts, build_audit_roster(sources), periods, POOLS)


def summarize_pools(
    sources: Sources, periods: Collection[int], policy: Policy = STANDARD
) -> DataFrame:
    """Count each employee-month's distinct candidates per pool and its distinct ``claim_types``."""
    counts = (
        build_stratified_population(sources, periods, policy)
        .groupBy(*EMPLOYEE_MONTH, "stratum")
        .agg(*count_by_label("pool", POOLS))
        .groupBy(*EMPLOYEE_MONTH)
        .agg(
            *(F.sum(pool).alias(pool) for pool in POOLS),
            count("*").alias("claim_types")
        )
    )
    return reindex_to_roster(
        counts, build_audit_roster(sources), periods, [*POOLS, "claim_types"]
    )


def reindex_to_roster(
    counts: DataFrame,
    roster: DataFrame,
    periods: Collection[int],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return one row per roster employee and period, filling missing counts with zero.

    Employees who are not on the roster are dropped.
    """
    period_col = explode(literal_array(sorted(set(periods)), "int"))
    roster_periods = roster.withColumn("period", period_col)
    return roster_periods.join(counts, EMPLOYEE_MONTH, "left").fillna(
        0, list(count_cols)
    )
