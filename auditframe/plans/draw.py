"""Policy-based case sampling for all employees and months at once.

Candidates need the columns ``period``, ``employee``, ``pool``, ``candidate_id`` and ``stratum``.
Other columns are passed through. Pools are reduced to a shortlist first, so all downstream steps,
including the roster join, see at most ``cap`` rows per employee, month, pool and claim type.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count_if, explode, lit, when

from auditframe.functions.values import choose_by_key
from auditframe.operators.sampling import RoundRobin
from auditframe.plans.cascade import allocate_draws, drawn, is_medical
from auditframe.plans.policy import POOLS, REGULAR_POOLS, STAGES, TOP_UP, Policy

EMPLOYEE_MONTH = ["period", "employee"]


def draw_order(seed: int, weight: str | None = None) -> RoundRobin:
    """Return the sampling order of an employee's cases within each stage."""
    group = ["employee", "period", "stage"]
    return RoundRobin(group, "stratum", ["pool", "candidate_id"], seed, weight)


def pool_order(seed: int) -> RoundRobin:
    """Return :func:`draw_order` for stages named after their pool, without a ``stage`` column."""
    return replace(draw_order(seed), group=["employee", "period", "pool"])


def sample_cascade(
    candidates_df: DataFrame,
    roster_df: DataFrame,
    policy: Policy,
    seed: int = 0,
    weight: str | None = None,
) -> DataFrame:
    """Sample all six stages, weighting candidates by the ``weight`` column if given.

    Adds ``audit_role``, ``stage``, ``draw_no`` and ``turn``.
    """
    sampler = draw_order(seed, weight)
    if policy.top_up_repeats:
        staged_df = candidates_df.withColumn(
            "stage", explode(array("pool", lit(TOP_UP)))
        )
    else:
        staged_df = candidates_df.withColumn("stage", col("pool"))
    if policy.copies_compete:
        staged_df = sampler.issue_tickets_to_copies(staged_df, "copies", policy.cap)
    else:
        staged_df = sampler.issue_tickets(staged_df)
    shortlist_df = sampler.shortlist(staged_df, policy.cap).join(roster_df, "employee")

    # The shortlist only undercounts pools that exceed the cap, so the allocation is unaffected.
    stage = col("stage")
    employee_month_window = Window.partitionBy(*EMPLOYEE_MONTH)
    pool_sizes = {
        pool: count_if(stage == pool).over(employee_month_window) for pool in POOLS
    }
    ranked_df = sampler.number_draws(
        allocate_draws(shortlist_df.withColumns(pool_sizes), policy)
    )

    is_drawn = col("draw_no") <= choose_by_key(
        stage, {name: col(drawn(name)) for name in STAGES}
    )
    if not policy.top_up_repeats:
        is_top_up_eligible = (col(drawn(TOP_UP)) > 0) & (
            is_medical() | stage.isin(*REGULAR_POOLS)
        )
        eligible_df = sampler.renew_tickets(
            ranked_df.filter(is_drawn | is_top_up_eligible), is_drawn
        )
        restaged_df = eligible_df.withColumn(
            "stage", when(is_drawn, stage).otherwise(TOP_UP)
        )
        ranked_df = sampler.number_draws(sampler.shortlist(restaged_df, policy.cap))
    return ranked_df.filter(is_drawn).select(
        *candidates_df.columns, "audit_role", "stage", "draw_no", "turn"
    )


def sample_fixed_quotas(
    candidates_df: DataFrame, roster_df: DataFrame, quotas_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample each pool by an (``audit_role``, ``stage``, ``quota``) table, without filling slots.

    Given the same seed and quotas, this selects the same cases as :func:`sample_cascade`.
    """
    max_quota, stages = (
        quotas_df.filter("quota > 0").agg(F.max("quota"), collect_set("stage")).first()
    )
    return (
        pool_order(seed)
        .sample(
            candidates_df.filter(col("pool").isin(stages)), max_quota or 0, ["employee"]
        )
        .withColumn("stage", col("pool"))
        .join(roster_df, "employee")
        .join(quotas_df, ["audit_role", "stage"])
        .filter(col("draw_no") <= col("quota"))
    )


def fill_slots(
    candidates_df: DataFrame, slots_df: DataFrame, stage: str, cap: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``free_slots`` cases per employee and month, limited to ``cap``."""
    return (
        draw_order(seed)
        .sample(candidates_df.withColumn("stage", lit(stage)), cap)
        .join(slots_df, EMPLOYEE_MONTH)
        .filter(col("draw_no") <= col("free_slots"))
    )
