"""Predefined statistical reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from auditframe.analytics import (
    design,
    effort,
    hindcast,
    models,
    monetary,
    network,
    profiles,
    risk,
)
from auditframe.audit.population import population
from auditframe.audit.queries import PERIOD
from auditframe.audit.roster import build_audit_roster
from auditframe.functions.periods import period_bounds
from auditframe.history.findings import estimate_mishandling_rates
from auditframe.sources.tables import Inputs, as_sources, read_table


def inclusion_probability(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Return each candidate's inclusion probability in its fixed-quota stage, for weighting findings."""
    probabilities = design.compute_inclusion_probabilities(
        as_sources(spark, inputs), period
    )
    return probabilities.selectExpr(
        "pool", "candidate_id", "employee", "stratum AS claim_type", "probability"
    )


def sample_weight_raking(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute weights for stored cases that correct for oversampling of rare claim types."""
    return design.compute_raking_weights(as_sources(spark, inputs))


def finding_rate_estimate(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate mishandled cases per audited month by extrapolating from the findings."""
    sources = as_sources(spark, inputs)
    return estimate_mishandling_rates(
        design.compute_raking_weights(sources), sources["audit_findings"]
    )


def sampler_fairness(spark: SparkSession, inputs: Inputs, seed: int = 0) -> DataFrame:
    """Check that rare claim types are as likely to be sampled as common ones."""
    return design.check_sampling_fairness(as_sources(spark, inputs), seed=seed)


def approx_distinct_claims(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate monthly and cumulative distinct claim counts per pool."""
    return design.estimate_distinct_claims(as_sources(spark, inputs))


def approval_circles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find groups of employees who approve one another's large payouts."""
    return network.find_approval_groups(
        network.get_second_approvals(read_table(spark, inputs, "payments"))
    )


def auditor_assignment(spark: SparkSession, inputs: Inputs, seed: int = 0) -> DataFrame:
    """Assign auditors so that nobody reviews cases from their own approval group."""
    sources = as_sources(spark, inputs, "payments", "staff", "roster_keys")
    return network.assign_auditors(
        build_audit_roster(sources), approval_circles(spark, sources), seed
    )


def approver_influence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score how much the second-approval control depends on each employee."""
    return network.influence(
        network.get_second_approvals(read_table(spark, inputs, "payments"))
    )


def refusal_risk_model(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Predict the refusal probability of each component decided since the start of ``period``."""
    cutoff, _ = period_bounds(period)
    components = models.get_decided_components(read_table(spark, inputs, "dashboard"))
    recent = components.filter(col("decision_date") >= cutoff)
    scored = models.fit_refusals(components, cutoff).predict(
        recent, "refusal_probability"
    )
    return scored.select("component_id", "refused", "refusal_probability")


def expected_payout_model(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Compare actual and expected payouts for payments decided since the start of ``period``."""
    cutoff, _ = period_bounds(period)
    payments = models.get_settled_payments(read_table(spark, inputs, "payments"))
    recent = payments.filter(col("decision_date") >= cutoff)
    scored = models.compare_payouts(recent, models.fit_payouts(payments, cutoff))
    return scored.select(
        "payment_id", "payout_amount", "expected_payout", "payout_ratio"
    )


def employee_work_profiles(
    spark: SparkSession, inputs: Inputs, seed: int = 0
) -> DataFrame:
    """Cluster audited employees into four work profiles, reported alongside their audit role."""
    sources = as_sources(spark, inputs)
    shares = profiles.compute_pool_shares(
        population(sources), build_audit_roster(sources)
    )
    return profiles.assign_profiles(shares, seed=seed)


def risk_guided_audit_sample(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD, seed: int = 0
) -> DataFrame:
    """Sample a month under standard quotas, weighted towards difficult cases and anomalous payouts."""
    return risk.sample_by_risk(as_sources(spark, inputs), period, seed=seed)


def findings_guided_audit_sample(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD, seed: int = 0
) -> DataFrame:
    """Sample a month under standard quotas, weighted by risk predicted from past audit findings."""
    return hindcast.sample_by_findings(as_sources(spark, inputs), period, seed=seed)


def guided_draw_lift(
    spark: SparkSession, inputs: Inputs, period: int = 201908, seed: int = 0
) -> DataFrame:
    """Measure the lift in finding rate from risk-weighted sampling for a reviewed month."""
    return hindcast.backtest_sampling_strategies(
        as_sources(spark, inputs), period, seed=seed
    )


def audit_effort_allocation(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Allocate the month's sample to minimize the variance of the mishandled case estimate."""
    return effort.allocate_effort(as_sources(spark, inputs), period)


def monetary_unit_sample(
    spark: SparkSession, inputs: Inputs, interval: int = 100_000, start: int = 37_500
) -> DataFrame:
    """Sample each month's paid payments in proportion to their amounts, regardless of employee."""
    return monetary.sample_monetary_units(
        read_table(spark, inputs, "payments"), interval, start
    )
