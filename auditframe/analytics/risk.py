"""Audit sampling weighted towards the cases most likely to have been mishandled.

The risk score needs no findings, so it is available from the first audit. Errors are more common in
decisions that require judgement, so the score increases with the historical refusal rate of similar
cases and with the share of the claim withheld. Anomalous payout amounts also increase it.
:mod:`auditframe.analytics.hindcast` backtests the score against the auditors' verdicts.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

from auditframe.analytics import models
from auditframe.audit.jobs import AUDIT_TABLES
from auditframe.audit.pools import PAYMENT_POOLS, OpinionTables
from auditframe.audit.population import build_audit_population
from auditframe.audit.roster import build_audit_roster
from auditframe.audit.sample import select_sample_columns, with_case_details
from auditframe.functions.periods import period_bounds
from auditframe.functions.text import matches_label
from auditframe.plans.draw import sample_cascade
from auditframe.plans.policy import STANDARD, Policy
from auditframe.session import map_concurrently
from auditframe.sources.tables import Sources

# Log-scale deviation from the expected payout at which the probability of error is taken as 0.5.
SUSPICIOUS_LOG_RATIO = 1.0

# Lower bound on risk, so that every case has a nonzero sampling weight.
MIN_RISK = 0.01

DEFAULT_RISK_EXPONENT = 3.0


def score_candidates(
    sources: Sources,
    period: int,
    policy: Policy = STANDARD,
    medical: OpinionTables | None = None,
) -> DataFrame:
    """Score a month's candidates with a ``risk`` from 0 to 1, training on earlier months only.

    The score combines ``decision_risk`` and ``amount_risk``, which tell the auditor what to review.
    Pass ``medical`` to reuse the month's medical opinion tables across a job.
    """
    sources.open(*AUDIT_TABLES)
    month_start, _ = period_bounds(period)
    fit_fns = [
        partial(
            models.fit_refusals, models.get_decided_components(sources["dashboard"])
        ),
        partial(models.fit_payouts, models.get_settled_payments(sources["payments"])),
    ]
    refusal_model, payout_model = map_concurrently(
        sources.spark, lambda fit_fn: fit_fn(month_start), fit_fns
    )
    input_cols = [
        *models.REFUSAL_FEATURES,
        "requested_amount",
        "payout_amount",
        "component_status",
    ]
    candidates = build_audit_population(sources, [period], policy, input_cols, medical)
    scored = payout_model.predict(
        refusal_model.predict(candidates, "refusal_chance"), "usual_log_share"
    )
    subscores = {
        "decision_risk": _refusal_risk_score(),
        "amount_risk": _payout_anomaly_score(),
    }
    combined_risk = 1 - (1 - col("decision_risk")) * (1 - col("amount_risk"))
    risk = greatest(combined_risk, lit(MIN_RISK)).alias("risk")
    return (
        scored.withColumns(subscores)
        .select(*candidates.columns, *subscores, risk)
        .drop(*input_cols)
    )


def _refusal_risk_score() -> Column:
    """Scale refusal probability by a factor from 0.5 (fully paid) to 1 (at least half withheld)."""
    unpaid_share = greatest(
        1 - try_divide("payout_amount", "requested_amount"), lit(0.0)
    )
    withheld_share = when(matches_label("component_status", "REFUSED"), 1.0).otherwise(
        unpaid_share
    )
    return col("refusal_chance") * least(0.5 + withheld_share, lit(1.0))


def _payout_anomaly_score() -> Column:
    """Score a payout's deviation from the expected amount, defaulting to 0.5 if it is undefined.

    The curve is steep so that normal variation in payouts scores close to zero.
    """
    deviation = F.pow(
        (models.log_payout_ratio() - col("usual_log_share")) / SUSPICIOUS_LOG_RATIO, 6
    )
    anomaly_score = coalesce(deviation / (1 + deviation), lit(0.5))
    return when(col("pool").isin(*PAYMENT_POOLS), anomaly_score).otherwise(0.0)


def sample_by_risk(
    sources: Sources,
    period: int,
    policy: Policy = STANDARD,
    seed: int = 0,
    focus: float = DEFAULT_RISK_EXPONENT,
) -> DataFrame:
    """Sample a month weighted by :func:`score_candidates`; see :func:`sample_scored_candidates`."""
    medical = OpinionTables(sources, [period], policy)
    scored = score_candidates(sources, period, policy, medical)
    sample = sample_scored_candidates(scored, sources, policy, seed, focus)
    enriched = with_case_details(sample, sources, [period], policy, medical)
    return select_sample_columns(enriched, "decision_risk", "amount_risk", "risk")


def sample_scored_candidates(
    scored: DataFrame, sources: Sources, policy: Policy, seed: int, focus: float
) -> DataFrame:
    """Sample candidates with weight ``risk ** focus``, keeping quotas and round-robin order.

    A ``focus`` of 0 gives the unweighted sample; 100 almost always selects the highest-risk cases.
    """
    if not 0 <= focus <= 100:
        raise ValueError("focus must lie between 0 and 100")
    candidates = scored.withColumn("weight", F.pow("risk", focus))
    return sample_cascade(
        candidates, build_audit_roster(sources), policy, seed, weight="weight"
    )
