"""Audit coverage gaps: excluded payments, opinions and employees, with the first matching reason."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from auditframe.audit.pools import (
    LINEAGE_TABLES,
    is_independent_author,
    filter_paid_payments,
    self_approved,
)
from auditframe.audit.population import population
from auditframe.audit.roster import get_known_user_keys
from auditframe.functions.periods import to_period
from auditframe.functions.text import normalize_text
from auditframe.functions.values import first_matching_label
from auditframe.operators.joins import lookup
from auditframe.plans.policy import PAYOUT_LIMIT, STANDARD, Policy
from auditframe.sources.tables import Sources


def find_unpooled_payments(
    payments: DataFrame, payout_limit: int | Decimal = PAYOUT_LIMIT
) -> DataFrame:
    """Return paid payments that don't belong to any payment pool."""
    exceeds_limit = col("payout_amount") > payout_limit
    reason = first_matching_label(
        {
            "no_date": isnull("decision_date"),
            "no_payout": isnull("payout_amount"),
            "no_user": isnull("payment_registered_by") | isnull("payment_approved_by"),
            "large_self_approved": exceeds_limit & self_approved(),
            "small_two_person": ~exceeds_limit & ~self_approved(),
        }
    )
    classified = filter_paid_payments(payments).select(
        "payment_id",
        to_period("decision_date").alias("period"),
        normalize_text("payment_registered_by").alias("employee"),
        "payout_amount",
        reason.alias("reason"),
    )
    return classified.dropna(subset=["reason"]).distinct()


def find_excluded_opinions(sources: Sources) -> DataFrame:
    """Return medical opinions excluded as incomplete, untraceable or not independent."""
    opinions, dashboard, components, contracts, claims = sources.open(
        "medical_decisions", "dashboard", *LINEAGE_TABLES
    )

    def with_match_flag(df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, lit(True))

    joined = (
        opinions.join(
            with_match_flag(components, "has_component"), "component_id", "left"
        )
        .join(
            with_match_flag(contracts, "has_contract"), "customer_contract_id", "left"
        )
        .join(with_match_flag(claims, "has_claim"), "claim_id", "left")
    )
    dashboard_keys = with_match_flag(
        dashboard.select("component_id").distinct(), "has_dashboard"
    )
    reason = first_matching_label(
        {
            "no_date": isnull("medical_opinion_date"),
            "no_component": isnull("has_component"),
            "no_contract": isnull("has_contract"),
            "no_claim": isnull("has_claim"),
            "no_dashboard": isnull("has_dashboard"),
            "no_user": isnull("opinion_user_code") | isnull("registration_user_code"),
            "own_component": ~is_independent_author(),
        }
    )
    classified = lookup(joined, dashboard_keys, "component_id", "left").select(
        "opinion_id",
        "component_id",
        normalize_text("opinion_user_code").alias("employee"),
        reason.alias("reason"),
    )
    return classified.dropna(subset=["reason"])


def find_unaudited_owners(sources: Sources, policy: Policy = STANDARD) -> DataFrame:
    """Return unaudited owners of candidate cases, with their case count and period range."""
    owners = (
        population(sources, policy=policy)
        .groupBy("employee")
        .agg(
            count("*").alias("candidates"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )
    reason = first_matching_label(
        {
            "unknown": isnull("in_staff"),
            "not_in_staff": ~col("in_staff"),
            "not_listed": isnull("is_medical"),
        }
    )
    return (
        owners.join(get_known_user_keys(sources), "employee", "left")
        .select(
            "employee",
            reason.alias("reason"),
            "candidates",
            "first_period",
            "last_period",
        )
        .dropna(subset=["reason"])
    )
