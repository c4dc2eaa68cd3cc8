"""Allocation of a month's sample across strata to best estimate the number of mishandled cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from auditframe.audit.jobs import AUDIT_TABLES
from auditframe.audit.pools import category_to_pool
from auditframe.audit.population import build_stratified_population
from auditframe.audit.roster import build_audit_roster
from auditframe.functions.text import normalize_columns
from auditframe.functions.values import total
from auditframe.history.findings import with_verdicts
from auditframe.operators.allocation import allocate
from auditframe.operators.grouping import count_by_group, sum_tables_by_key
from auditframe.plans.cascade import planned_counts
from auditframe.plans.policy import POOLS, STAGES, STANDARD, Policy
from auditframe.sources.scratch import pin
from auditframe.sources.tables import Sources

_STRATUM_KEYS = ["pool", "claim_type"]


def allocate_effort(
    sources: Sources, period: int, policy: Policy = STANDARD
) -> DataFrame:
    """Allocate the total quota of ``draws`` across the roster's pools and claim types.

    Larger strata and those with higher variance in past verdicts get more draws. Every stratum
    gets at least one draw, even if that exceeds the total quota, and no more than its number of
    ``candidates``. Duplicate source rows are counted once.
    """
    sources.open(*AUDIT_TABLES, "audit_history", "audit_findings")
    cell_keys = ["period", "employee", "pool", col("stratum").alias("claim_type")]
    cells = count_by_group(
        build_stratified_population(sources, [period], policy), cell_keys, "candidates"
    )
    cells = pin(cells.join(build_audit_roster(sources), "employee"))

    pool_sizes = (
        expr(f"sum(IF(pool = '{pool}', candidates, 0)) AS {pool}") for pool in POOLS
    )
    planned = planned_counts(
        cells.groupBy("period", "employee", "audit_role").agg(*pool_sizes), policy
    )
    budget = planned.agg(F.sum(total(STAGES))).first()[0] or 0
    strata = pin(reviewed_strata(cells, sources, period))
    rate = col("expected_rate")
    variance = F.pow("candidates", 2) * rate * (1 - rate)
    return allocate(
        strata, _STRATUM_KEYS, "candidates", variance, max(budget, strata.count())
    )


def reviewed_strata(cells: DataFrame, sources: Sources, period: int) -> DataFrame:
    """Aggregate ``candidates`` per stratum, along with verdict counts from before ``period``.

    Laplace (add-one) smoothing keeps ``expected_rate`` strictly between 0 and 1.
    """
    history = sources["audit_history"].filter(col("period") < period)
    past_cases = history.select(
        "id", category_to_pool(), *normalize_columns("claim_type")
    )
    reviews = with_verdicts(past_cases, sources["audit_findings"]).selectExpr(
        *_STRATUM_KEYS,
        "int(is_mishandled IS NOT NULL) AS reviewed",
        "int(is_mishandled) AS mishandled",
    )
    strata = sum_tables_by_key(
        [cells.select(*_STRATUM_KEYS, "candidates"), reviews], _STRATUM_KEYS
    )
    smoothed_rate = (col("mishandled") + 1) / (col("reviewed") + 2)
    return strata.filter("candidates > 0").withColumn("expected_rate", smoothed_rate)
