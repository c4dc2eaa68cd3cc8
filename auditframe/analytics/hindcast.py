"""Risk scoring trained on audit findings, and backtesting of risk-weighted sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    rtrim,
    try_divide,
    when,
)

from auditframe.analytics.models import log_payout_ratio
from auditframe.analytics.risk import (
    DEFAULT_RISK_EXPONENT,
    MIN_RISK,
    sample_scored_candidates,
    score_candidates,
)
from auditframe.audit.jobs import AUDIT_TABLES
from auditframe.audit.pools import PAYMENT_POOLS, OpinionTables, category_to_pool
from auditframe.audit.population import build_audit_population, population
from auditframe.audit.sample import select_sample_columns, with_case_details
from auditframe.functions.periods import collect_periods
from auditframe.functions.values import choose_by_key
from auditframe.history.findings import with_verdicts
from auditframe.operators.backfitting import backfit
from auditframe.operators.stacking import union_all
from auditframe.plans.policy import STANDARD, Policy
from auditframe.session import map_concurrently
from auditframe.sources.scratch import pin
from auditframe.sources.tables import Sources

REVIEW_TABLES = ("audit_history", "audit_case_links", "audit_findings")

_CASE_KEYS = ["period", "pool", "candidate_id"]
_DETAIL_COLUMNS = (
    "claim_type",
    "business_line",
    "component_status",
    "medical_decision",
    "requested_amount",
    "payout_amount",
)


def get_reviewed_cases(sources: Sources) -> DataFrame:
    """Return the candidate key and ``is_mishandled`` label for each review with a verdict."""
    history, links, findings = sources.open(*REVIEW_TABLES)
    id_by_pool = dict.fromkeys(PAYMENT_POOLS, col("payment_id"))
    id_by_pool |= {"refusal": col("component_id"), "medical_opinion": col("opinion_id")}
    cases = with_verdicts(history.select("id", "period", category_to_pool()), findings)
    linked = cases.join(links, "id").withColumn(
        "candidate_id", choose_by_key("pool", id_by_pool)
    )
    return linked.select(*_CASE_KEYS, "is_mishandled").dropna()


def score_by_findings(
    sources: Sources,
    period: int,
    policy: Policy = STANDARD,
    medical: OpinionTables | None = None,
) -> DataFrame:
    """Score a month's candidates with ``risk``, the probability of being judged mishandled.

    Fits a logistic regression on verdicts from earlier months, using case attributes and outcome
    as features. The employee is excluded because quotas are per employee, so that feature could
    not affect the sample. With no verdicts, all cases get the same risk. Pass ``medical`` to reuse
    the month's medical opinion tables across a job.
    """
    sources.open(*AUDIT_TABLES, *REVIEW_TABLES)
    reviews = pin(get_reviewed_cases(sources).filter(col("period") < period))
    training = population(
        sources, collect_periods(reviews), policy, details=_DETAIL_COLUMNS
    ).join(reviews, _CASE_KEYS)
    features = _feature_columns()
    label = col("is_mishandled").cast("double")
    input_cols = ["claim_type", "business_line", *features]
    model = backfit(training.withColumns(features), input_cols, label, logistic=True)

    candidates = build_audit_population(
        sources, [period], policy, _DETAIL_COLUMNS, medical
    )
    scored = model.predict(candidates.withColumns(features), "risk").drop(
        *_DETAIL_COLUMNS, *features
    )
    return scored.withColumn("risk", greatest("risk", lit(MIN_RISK)))


def _feature_columns() -> dict[str, Column]:
    """Build the outcome (status, medical decision, payout ratio bucket) and magnitude features."""
    ratio_bucket = ceil(5 * log_payout_ratio())
    outcome = concat_ws(
        " ", rtrim("component_status"), rtrim("medical_decision"), ratio_bucket
    )
    return {
        "outcome": outcome,
        "magnitude": floor(log("requested_amount")).cast("string"),
    }


def sample_by_findings(
    sources: Sources,
    period: int,
    policy: Policy = STANDARD,
    seed: int = 0,
    focus: float = DEFAULT_RISK_EXPONENT,
) -> DataFrame:
    """Sample a month weighted by :func:`score_by_findings`, keeping quotas and round-robin order."""
    medical = OpinionTables(sources, [period], policy)
    scored = score_by_findings(sources, period, policy, medical)
    sample = sample_scored_candidates(scored, sources, policy, seed, focus)
    return select_sample_columns(
        with_case_details(sample, sources, [period], policy, medical), "risk"
    )


def backtest_sampling_strategies(
    sources: Sources,
    period: int,
    policy: Policy = STANDARD,
    seed: int = 0,
    focus: float = DEFAULT_RISK_EXPONENT,
) -> DataFrame:
    """Backtest unweighted sampling and both risk scores against an audited month's verdicts.

    Returns, per strategy (``draw``), the number of cases ``drawn``, how many of those were
    ``reviewed``, their ``finding_rate``, and its ``lift`` over the unweighted baseline. Neither
    score is trained on this month. Lift is underestimated because cases in small pools are the
    most likely to have a verdict and appear in every sample. The reviewed cases ``added`` and
    ``dropped`` relative to the baseline isolate a strategy's effect where the samples differ.
    """
    sources.open(*AUDIT_TABLES, *REVIEW_TABLES)
    by_risk, by_findings = map_concurrently(
        sources.spark,
        lambda score_fn: pin(score_fn(sources, period, policy)),
        [score_candidates, score_by_findings],
    )
    strategies = [
        ("plain", by_risk, 0),
        ("by_risk", by_risk, focus),
        ("by_findings", by_findings, focus),
    ]
    samples = union_all(
        sample_scored_candidates(scored, sources, policy, seed, exponent).select(
            lit(name).alias("draw"), *_CASE_KEYS
        )
        for name, scored, exponent in strategies
    )
    verdicts = get_reviewed_cases(sources).filter(col("period") == period)
    cases = (
        samples.unionByName(verdicts, allowMissingColumns=True)
        .groupBy(*_CASE_KEYS)
        .agg(
            collect_set("draw").alias("draws"),
            bool_or("is_mishandled").alias("is_faulted"),
        )
        .withColumn("draw", explode(lit([name for name, *_ in strategies])))
    )
    in_sample, in_baseline = (
        array_contains("draws", name) for name in (col("draw"), "plain")
    )

    def build_review_aggs(
        condition: Column, count_alias: str, rate_alias: str
    ) -> list[Column]:
        mishandled = when(condition, col("is_faulted").cast("int"))
        return [count(mishandled).alias(count_alias), avg(mishandled).alias(rate_alias)]

    metrics = cases.groupBy("period", "draw").agg(
        count_if(in_sample).alias("drawn"),
        *build_review_aggs(in_sample, "reviewed", "finding_rate"),
        *build_review_aggs(in_sample & ~in_baseline, "added", "added_rate"),
        *build_review_aggs(in_baseline & ~in_sample, "dropped", "dropped_rate"),
        *build_review_aggs(in_baseline, "plain_reviewed", "plain_rate"),
    )
    lift = try_divide("finding_rate", "plain_rate")
    return metrics.withColumn("lift", lift).drop("plain_reviewed", "plain_rate")
