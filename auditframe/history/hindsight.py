"""Validate past audits against current source data.

Source reads are limited to the audited months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from auditframe.audit.pools import CASE_TABLES, category_to_pool
from auditframe.audit.population import population
from auditframe.functions.periods import collect_periods
from auditframe.functions.text import normalize_columns
from auditframe.operators.grouping import count_by_group, sum_tables_by_key
from auditframe.operators.joins import lookup
from auditframe.plans.draw import EMPLOYEE_MONTH
from auditframe.plans.policy import STANDARD, Policy
from auditframe.sources.tables import Sources


def load_output_and_population(
    sources: Sources, output_table: str, policy: Policy, detail_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return a stored output table and the current candidates for the months it covers."""
    output, *_ = sources.open(output_table, *CASE_TABLES)
    return output, population(
        sources, collect_periods(output), policy, details=detail_columns
    )


def verify_sample(sources: Sources, policy: Policy = STANDARD) -> DataFrame:
    """Check whether each stored case's claim is still in the pool it was sampled from."""
    history, candidates = load_output_and_population(
        sources, "audit_history", policy, ["claim_no"]
    )
    match_counts = count_by_group(
        candidates, [*EMPLOYEE_MONTH, "pool", *normalize_columns("claim_no")], "matches"
    )
    cases = history.select(
        "id", "period", *normalize_columns("employee", "claim_no"), category_to_pool()
    )
    has_null_key = expr(
        "period IS NULL OR employee IS NULL OR pool IS NULL OR claim_no IS NULL"
    )
    verdict = (
        when(has_null_key, "unverifiable")
        .when(col("matches") > 0, "confirmed")
        .otherwise("not_in_pool")
    )
    return (
        lookup(cases, match_counts, [*EMPLOYEE_MONTH, "pool", "claim_no"], "left")
        .fillna(0, ["matches"])
        .select("id", *EMPLOYEE_MONTH, "pool", "matches", verdict.alias("verdict"))
    )


def coverage(sources: Sources, policy: Policy = STANDARD) -> DataFrame:
    """Compare sampled and candidate counts per audited month and claim type."""
    history, candidates = load_output_and_population(
        sources, "audit_history", policy, ["claim_type"]
    )
    keys = ["period", *normalize_columns("claim_type")]
    counts = sum_tables_by_key(
        [
            candidates.select(*keys, lit(1).alias("candidates")),
            history.dropna(subset=["period"]).select(*keys, lit(1).alias("draws")),
        ],
        ["period", "claim_type"],
    )
    sample_share = col("draws") / F.sum("draws").over(Window.partitionBy("period"))
    coverage_rate = try_divide("draws", "candidates")
    return counts.withColumns({"coverage": coverage_rate, "sample_share": sample_share})


def find_late_candidates(sources: Sources, policy: Policy = STANDARD) -> DataFrame:
    """Return candidates loaded after the latest audit of their employee-month."""
    summaries, candidates = load_output_and_population(
        sources, "summary_history", policy, ["loaded_at"]
    )
    latest_audits = summaries.groupBy("period", *normalize_columns("employee")).agg(
        F.max("loaded_at").alias("audited_at")
    )
    return lookup(candidates.drop("copies"), latest_audits, EMPLOYEE_MONTH).filter(
        "loaded_at > audited_at"
    )
