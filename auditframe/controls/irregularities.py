"""Anomaly checks on payouts and decisions, run over all cases rather than a sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from auditframe.audit.pools import filter_paid_payments
from auditframe.functions.periods import to_period
from auditframe.functions.text import normalize_text, normalize_columns
from auditframe.operators.joins import lookup
from auditframe.operators.scan import (
    running_count,
    running_max,
    with_running_aggregates,
)
from auditframe.sources.scratch import write_through


def find_duplicate_payouts(payments: DataFrame, max_gap_days: int) -> DataFrame:
    """Return payments that may duplicate an earlier payment.

    Paid payments are grouped by claim, contract, claim type and amount. Contract and claim type
    are matched null-safely; rows with a null claim are dropped. Each group is sessionized into
    *series* of payments at most ``max_gap_days`` after the previous one. All but the first payment
    of a series are returned, with ``first_payment_id``, a 1-based ``repeat_no`` and
    ``series_size``. Same-day payments are ordered by id, and rows loaded twice are deduplicated.
    """
    benefit_keys = ["claim_no", "contract_no", "claim_type"]
    valid_payments = payments.dropna(subset=["claim_no", "decision_date"]).filter(
        "payout_amount > 0"
    )
    employee = normalize_text("payment_registered_by").alias("employee")
    paid_payments = filter_paid_payments(valid_payments).select(
        "payment_id",
        *normalize_columns(*benefit_keys),
        "decision_date",
        "payout_amount",
        employee
    )
    is_within_gap = coalesce(
        datediff("decision_date", "last_date") <= max_gap_days, lit(False)
    )
    sessionized = with_running_aggregates(
        write_through(paid_payments.distinct()),
        [*benefit_keys, "payout_amount"],
        ["decision_date", "payment_id"],
        {"place": running_count(), "last_date": running_max("decision_date")},
        {"opener": running_max(when(~is_within_gap, struct("place", "payment_id")))},
    )
    duplicates = write_through(
        sessionized.filter(is_within_gap).selectExpr(
            "payment_id",
            "claim_no",
            "decision_date",
            "payout_amount",
            "employee",
            "opener.payment_id AS first_payment_id",
            "place - opener.place AS repeat_no",
        )
    )
    series_sizes = duplicates.groupBy("first_payment_id").agg(
        (count("*") + 1).alias("series_size")
    )
    return lookup(duplicates, series_sizes, "first_payment_id")


def find_overridden_opinions(dashboard: DataFrame, opinions: DataFrame) -> DataFrame:
    """Return components that were paid out or refused against the effective medical opinion.

    The effective opinion is the latest as of the decision date, with ties broken by highest id.
    Opinions that agree with the decision count as ``earlier_support`` on or before that date, and
    as ``later_support`` after it. Opinions without a date or a clear recommendation are ignored.
    """
    decisions = dashboard.select(
        "component_id",
        "decision_date",
        *normalize_columns("component_status", "decided_by")
    ).filter("decision_date IS NOT NULL AND component_status IN ('PAIDOUT', 'REFUSED')")
    recommendation = normalize_text("medical_decision")
    valid_opinions = opinions.filter(
        isnotnull("medical_opinion_date") & recommendation.isin("TRUE", "FALSE")
    )

    on_or_before_decision = col("medical_opinion_date") <= col("decision_date")
    matches_decision = (recommendation == "TRUE") == (
        col("component_status") == "PAIDOUT"
    )
    opinion = struct(
        "medical_opinion_date",
        "opinion_id",
        *normalize_columns("opinion_user_code"),
        matches_decision.alias("agrees")
    )
    period = to_period("decision_date").alias("period")
    return (
        lookup(valid_opinions, decisions.distinct(), "component_id")
        .groupBy("component_id", period, "component_status", "decided_by")
        .agg(
            inline(array(F.max(when(on_or_before_decision, opinion)))),
            count_if(matches_decision & on_or_before_decision).alias("earlier_support"),
            count_if(matches_decision & ~on_or_before_decision).alias("later_support"),
        )
        .filter("NOT agrees")
        .drop("medical_opinion_date", "agrees")
    )
