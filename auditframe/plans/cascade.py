"""The quota cascade: the number of cases to sample at each stage.

The counts depend only on an employee's role and pool sizes, never on which cases are selected. The
cascade is therefore column arithmetic on one row per employee and month, with no iterative sampling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, least, lit, struct, when

from auditframe.functions.values import total
from auditframe.plans.policy import (
    FILL,
    MEDICAL,
    POOLS,
    REGULAR_POOLS,
    STAGES,
    TOP_UP,
    Policy,
)


def is_medical() -> Column:
    """Return a predicate that matches rows with the medical ``audit_role``."""
    return col("audit_role") == MEDICAL


def allocate_draws(pool_sizes_df: DataFrame, policy: Policy) -> DataFrame:
    """Add ``drawn_<stage>`` for every stage, from ``audit_role`` and one size column per pool."""
    for stage in STAGES:
        draw_count = least(
            stage_quota(stage, policy), _available_candidates(stage, policy)
        )
        pool_sizes_df = pool_sizes_df.withColumn(drawn(stage), draw_count)
    return pool_sizes_df


def drawn(stage: str) -> str:
    """Return the name of the draw count column that :func:`allocate_draws` adds for ``stage``."""
    return f"drawn_{stage}"


def explain_cascade(pool_sizes_df: DataFrame, policy: Policy) -> DataFrame:
    """Return the remaining slots, quota, candidate count and draw count per employee and stage."""
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            slots_before(stage, policy).alias("slots_before"),
            stage_quota(stage, policy).alias("quota"),
            _available_candidates(stage, policy).alias("available"),
            col(drawn(stage)).alias("drawn"),
        )
        for stage_no, stage in enumerate(STAGES, start=1)
    ]
    return allocate_draws(pool_sizes_df, policy).select(
        "period", "employee", inline(array(*stage_structs))
    )


def planned_counts(pool_sizes_df: DataFrame, policy: Policy) -> DataFrame:
    """Return the draw count per stage for each employee and month, without sampling."""
    count_columns = [col(drawn(stage)).alias(stage) for stage in STAGES]
    return allocate_draws(pool_sizes_df, policy).select(
        "period", "employee", "audit_role", *count_columns
    )


def report_counts(counts_df: DataFrame, policy: Policy) -> DataFrame:
    """Build the audit summary from per-stage draw counts, adding their total.

    Legacy counters report a medical employee's top-ups as approvals, and one top-up for every
    regular employee below the cap, whether or not one was drawn.
    """
    if policy.legacy_counters:
        is_medical_role = is_medical()
        is_below_cap = total(POOLS) < policy.cap
        counts_df = counts_df.withColumns(
            {
                "approval": col("approval")
                + when(is_medical_role, col(TOP_UP)).otherwise(0),
                TOP_UP: (~is_medical_role & is_below_cap).cast("bigint"),
            }
        )
    return counts_df.select(
        "period", "employee", *STAGES, total(STAGES).alias("total_cases")
    )


def slots_before(stage: str, policy: Policy) -> Column:
    """Return the slots remaining before ``stage``. Requires the draw counts of earlier stages."""
    return policy.cap - total(map(drawn, STAGES[: STAGES.index(stage)]))


def stage_quota(stage: str, policy: Policy) -> Column:
    """Return the role's effective quota for ``stage``. Requires earlier stages' draw counts."""
    regular_quota, medical_quota = (
        policy.cap if n is FILL else n for n in policy.quotas[stage]
    )
    return least(
        when(is_medical(), medical_quota).otherwise(regular_quota),
        slots_before(stage, policy),
    )


def _available_candidates(stage: str, policy: Policy) -> Column:
    if stage != TOP_UP:
        return col(stage)

    def count_available(pools: tuple[str, ...]) -> Column:
        return (
            total(pools)
            if policy.top_up_repeats
            else total(pools) - total(map(drawn, pools))
        )

    return when(is_medical(), count_available(POOLS)).otherwise(
        count_available(REGULAR_POOLS)
    )
