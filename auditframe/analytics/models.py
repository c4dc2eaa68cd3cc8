"""Baseline refusal and payout models for detecting anomalous cases.

Both are regressions on categorical features, with a coefficient for every level seen in training.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, isnotnull, log

from auditframe.audit.pools import filter_paid_payments
from auditframe.functions.text import normalize_text
from auditframe.operators.backfitting import CategoryModel, backfit

REFUSAL_FEATURES = ("claim_type", "business_line", "contract_type", "agreement_type")
PAYOUT_FEATURES = ("claim_type", "business_line", "contract_type")


def get_decided_components(dashboard: DataFrame) -> DataFrame:
    """Return distinct refused or paid-out components that have a decision date."""
    status = normalize_text("component_status")
    decided = dashboard.filter(
        isnotnull("decision_date") & status.isin("REFUSED", "PAIDOUT")
    )
    refused = (status == "REFUSED").alias("refused")
    return decided.select(
        "component_id", "decision_date", refused, *REFUSAL_FEATURES
    ).distinct()


def fit_refusals(components: DataFrame, before: date) -> CategoryModel:
    """Fit a logistic regression for refusal probability on :func:`get_decided_components` rows."""
    training = components.filter(col("decision_date") < before)
    return backfit(
        training, REFUSAL_FEATURES, col("refused").cast("double"), logistic=True
    )


def get_settled_payments(payments: DataFrame) -> DataFrame:
    """Return distinct paid payments with a decision date and positive requested and payout amounts."""
    settled = filter_paid_payments(payments).filter(
        "decision_date IS NOT NULL AND requested_amount > 0 AND payout_amount > 0"
    )
    return settled.select(
        "payment_id",
        "decision_date",
        "requested_amount",
        "payout_amount",
        *PAYOUT_FEATURES
    ).distinct()


def log_payout_ratio() -> Column:
    """Return the log ratio of payout to requested amount, or null unless both are positive."""
    return log("payout_amount") - log("requested_amount")


def fit_payouts(payments: DataFrame, before: date) -> CategoryModel:
    """Fit a linear regression for :func:`log_payout_ratio` on :func:`get_settled_payments` rows."""
    training = payments.filter(col("decision_date") < before)
    return backfit(training, PAYOUT_FEATURES, log_payout_ratio())


def compare_payouts(payments: DataFrame, model: CategoryModel) -> DataFrame:
    """Add ``expected_payout`` and the actual-to-expected ``payout_ratio`` to each payment."""
    expected = col("requested_amount") * exp("expected_payout")
    return (
        model.predict(payments, "expected_payout")
        .withColumn("expected_payout", expected)
        .withColumn("payout_ratio", col("payout_amount") / col("expected_payout"))
    )
