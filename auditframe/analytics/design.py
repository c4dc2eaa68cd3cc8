"""Sample design: inclusion probabilities, weights, fairness checks and distinct claim counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
)

from auditframe.audit.population import population, build_stratified_population
from auditframe.audit.roster import build_audit_roster
from auditframe.audit.stages import build_fixed_quota_table
from auditframe.functions.text import normalize_text, normalize_columns
from auditframe.history.hindsight import load_output_and_population
from auditframe.operators.grouping import count_by_group, sum_tables_by_key
from auditframe.operators.joins import lookup
from auditframe.operators.raking import rake
from auditframe.operators.sampling import RoundRobin
from auditframe.plans.draw import EMPLOYEE_MONTH, draw_order
from auditframe.plans.policy import STANDARD, Policy
from auditframe.sources.scratch import pin
from auditframe.sources.tables import Sources

# 2**15 registers estimate a distinct count with a standard error of about 0.6 percent.
_SKETCH_LG_K = 15


def compute_inclusion_probabilities(
    sources: Sources, period: int, policy: Policy = STANDARD
) -> DataFrame:
    """Compute each candidate's inclusion ``probability`` within its fixed-quota stage."""
    sampler = draw_order(seed=0)
    stratum_keys = [*sampler.group, sampler.stratum]
    candidates = build_stratified_population(sources, [period], policy).withColumn(
        "stage", col("pool")
    )
    candidates = pin(candidates.select("pool", "candidate_id", *stratum_keys))
    strata = (
        count_by_group(candidates, stratum_keys, "size")
        .join(build_audit_roster(sources), "employee")
        .join(
            build_fixed_quota_table(sources.spark, policy).filter("quota > 0"),
            ["audit_role", "stage"],
        )
    )
    max_quota = max(n or 0 for quota in policy.quotas.values() for n in quota)
    probabilities = sampler.chances(strata, "size", "quota", max_quota).select(
        *stratum_keys, "probability"
    )
    return lookup(candidates, probabilities, stratum_keys, null_is_key=True)


def compute_raking_weights(
    sources: Sources, policy: Policy = STANDARD, iterations: int = 10
) -> DataFrame:
    """Rake stored case weights to match monthly candidate totals by claim type and by employee.

    Only employee-months with both stored cases and candidates are included.
    """
    history, candidates = load_output_and_population(
        sources, "audit_history", policy, ["claim_type"]
    )
    cell_keys = [*EMPLOYEE_MONTH, "claim_type"]
    cases = history.select("id", "period", *normalize_columns("employee", "claim_type"))
    counts = sum_tables_by_key(
        [
            cases.select(*cell_keys, lit(1).alias("sampled")),
            candidates.select(
                *EMPLOYEE_MONTH,
                *normalize_columns("claim_type"),
                lit(1).alias("population")
            ),
        ],
        cell_keys,
    )
    window = Window.partitionBy(*EMPLOYEE_MONTH)
    in_both = least(F.sum("sampled").over(window), F.sum("population").over(window)) > 0
    cells = counts.withColumn("in_both", in_both).filter("in_both").drop("in_both")
    weights = rake(cells, ["period", "claim_type"], EMPLOYEE_MONTH, iterations)
    return lookup(cases, weights, cell_keys, null_is_key=True)


def check_sampling_fairness(
    sources: Sources, policy: Policy = STANDARD, seed: int = 0
) -> DataFrame:
    """Sample one case per employee and compare observed and expected counts by claim type."""
    sampler = RoundRobin(["employee"], "stratum", ["pool", "candidate_id"], seed)
    candidates = build_stratified_population(sources, policy=policy)
    candidates = pin(candidates.select("employee", "stratum", *sampler.key))
    strata_per_employee = count("*").over(Window.partitionBy("employee"))
    expected = count_by_group(candidates, ["employee", "stratum"], "candidates").select(
        "stratum",
        "candidates",
        lit(1).alias("employees"),
        (1 / strata_per_employee).alias("expected_draws"),
    )
    observed = sampler.sample(candidates, 1).select("stratum", lit(1).alias("draws"))
    return sum_tables_by_key([expected, observed], ["stratum"]).withColumnRenamed(
        "stratum", "claim_type"
    )


def estimate_distinct_claims(sources: Sources, policy: Policy = STANDARD) -> DataFrame:
    """Estimate monthly and cumulative distinct claims per pool using HyperLogLog sketches."""
    monthly_sketches = (
        population(sources, policy=policy, details=["claim_no"])
        .groupBy("pool", "period")
        .agg(
            count("*").alias("candidates"),
            hll_sketch_agg(normalize_text("claim_no"), _SKETCH_LG_K).alias("claims"),
        )
    )
    cumulative_sketch = hll_union_agg("claims").over(
        Window.partitionBy("pool").orderBy("period")
    )
    return monthly_sketches.withColumns(
        {
            "claims_in_month": hll_sketch_estimate("claims"),
            "claims_to_date": hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("claims")
