"""The audit population: the deduplicated candidates of every pool."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from auditframe.audit.pools import (
    CASE_TABLES,
    PAYMENT_POOLS,
    POOL_TABLES,
    OpinionTables,
    Periods,
    filter_independent_opinions,
    get_opinion_cases,
    get_payment_cases,
    get_refusal_cases,
)
from auditframe.functions.periods import (
    is_in_periods,
    is_period,
    to_period,
    collect_periods,
)
from auditframe.functions.text import normalize_text, normalize_columns
from auditframe.operators.grouping import deduplicate_with_counts
from auditframe.operators.stacking import union_all
from auditframe.plans.policy import POOLS, STANDARD, Policy
from auditframe.sources.tables import Sources


def population(
    sources: Sources,
    periods: Periods = None,
    policy: Policy = STANDARD,
    pools: Collection[str] = POOLS,
    details: Sequence[str] = (),
    authors: DataFrame | None = None,
    medical: OpinionTables | None = None,
    collapse: bool = True,
) -> DataFrame:
    """Return one row per pool and candidate, deduplicating the source rows.

    The columns are ``pool``, ``candidate_id``, ``period``, ``employee``, the source columns named
    in ``details`` (null in pools that lack them) and ``copies``. Nothing else is read or shuffled.
    If ``authors`` is given, only opinions by an ``employee`` listed in it are included. Pass
    ``medical`` to reuse the same periods' opinion tables across the steps of a job.

    With ``collapse=False``, payments and refusals are not deduplicated. This saves a shuffle in
    jobs that can drop the duplicates during a later shuffle.
    """
    sources.open(*{table for pool in pools for table in POOL_TABLES[pool]})
    keys = ["pool", "candidate_id", to_period("case_date").alias("period"), "employee"]

    def select_columns(cases: DataFrame, *extra_cols: str) -> DataFrame:
        detail_cols = [
            name if name in cases.columns else lit(None).alias(name) for name in details
        ]
        return cases.select(*keys, *detail_cols, *extra_cols)

    def with_copy_count(cases: DataFrame) -> DataFrame:
        return (
            deduplicate_with_counts(cases)
            if collapse
            else cases.selectExpr("*", "1L AS copies")
        )

    pool_dfs = []
    if any(pool in pools for pool in PAYMENT_POOLS):
        cases = get_payment_cases(
            sources["payments"], periods, policy.payout_limit, pools
        )
        pool_dfs.append(with_copy_count(select_columns(cases)))
    if "refusal" in pools:
        pool_dfs.append(
            with_copy_count(
                select_columns(get_refusal_cases(sources["dashboard"], periods))
            )
        )
    if "medical_opinion" in pools:
        medical = medical or OpinionTables(sources, periods, policy)
        pool_dfs.append(
            select_columns(_get_opinion_candidates(medical, details, authors), "copies")
        )
    return union_all(pool_dfs)


def _get_opinion_candidates(
    medical: OpinionTables, details: Sequence[str], authors: DataFrame | None
) -> DataFrame:
    """Return the opinion candidates, deduplicating the dashboard first to avoid join fan-out."""
    opinions, dashboard, lineage = medical.opinions, medical.dashboard, medical.trail
    if authors is not None:
        opinions = opinions.join(
            authors, normalize_text("opinion_user_code") == col("employee"), "semi"
        )
    dashboard = dashboard.select(
        "component_id", *(c for c in details if c in dashboard.columns)
    )
    return get_opinion_cases(
        filter_independent_opinions(opinions, *lineage),
        deduplicate_with_counts(dashboard),
    )


def build_audit_population(
    sources: Sources,
    periods: Periods,
    policy: Policy = STANDARD,
    details: Sequence[str] = (),
    medical: OpinionTables | None = None,
) -> DataFrame:
    """Return the sampling frame: each candidate's keys and ``stratum``, plus any ``details``.

    If the policy audits only medical employees on their opinions, other authors' opinions are
    filtered out before the lineage joins.
    """
    authors = None
    if policy.quotas["medical_opinion"].regular == 0:
        authors = (
            sources["roster_keys"]
            .filter("is_medical")
            .select(*normalize_columns("employee"))
        )
    columns = list(dict.fromkeys([*details, "claim_type"]))
    candidates = population(sources, periods, policy, POOLS, columns, authors, medical)
    return candidates.withColumn("stratum", normalize_text("claim_type")).drop(
        *set(columns) - set(details)
    )


def build_stratified_population(
    sources: Sources,
    periods: Periods = None,
    policy: Policy = STANDARD,
    pools: Collection[str] = POOLS,
    details: Sequence[str] = (),
    collapse: bool = True,
) -> DataFrame:
    """Return the :func:`population` with each case's ``stratum``: its normalized claim type."""
    columns = list(dict.fromkeys([*details, "claim_type"]))
    return population(
        sources, periods, policy, pools, columns, collapse=collapse
    ).withColumn("stratum", normalize_text("claim_type"))


def find_periods_with_candidates(
    sources: Sources, policy: Policy = STANDARD, skip: Collection[int] = ()
) -> list[int]:
    """Return the periods, excluding ``skip``, in which any owner has a candidate.

    Payments and refusals need only a scan. Opinions need four joins, so these run only for
    periods with no other candidates.
    """
    payments, dashboard, opinions, *_ = sources.open(*CASE_TABLES)

    def get_distinct_periods(df: DataFrame, date_col: str) -> set[int]:
        filtered = df.filter(~is_in_periods(date_col, filter(is_period, skip)))
        return set(
            collect_periods(filtered.select(to_period(date_col).alias("period")))
        )

    case_dfs = [
        get_payment_cases(payments, None, policy.payout_limit),
        get_refusal_cases(dashboard),
    ]
    periods = get_distinct_periods(
        union_all(df.select("case_date") for df in case_dfs), "case_date"
    )
    if (
        opinion_only_periods := get_distinct_periods(opinions, "medical_opinion_date")
        - periods
    ):
        periods.update(
            collect_periods(
                population(sources, opinion_only_periods, policy, ["medical_opinion"])
            )
        )
    return sorted(periods)
