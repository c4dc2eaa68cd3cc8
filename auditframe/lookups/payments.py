"""Lookup queries for payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, desc, lit

from auditframe.audit.pools import filter_paid_payments, self_approved
from auditframe.functions.periods import to_period
from auditframe.functions.text import normalize_text, normalize_columns
from auditframe.operators.grouping import top_n
from auditframe.operators.numbering import number_rows
from auditframe.operators.pivot import dynamic_pivot
from auditframe.operators.sampling import RoundRobin
from auditframe.plans.policy import PAYOUT_LIMIT
from auditframe.sources.scratch import pin
from auditframe.sources.tables import Inputs, read_table


def payment_worklist(
    spark: SparkSession, inputs: Inputs, label: str = "Payment"
) -> DataFrame:
    """Return each payment as a labeled worklist item for the user who registered it."""
    return _read_payments(spark, inputs).select(
        col("payment_id").alias("candidate_id"),
        normalize_text("payment_registered_by").alias("employee"),
        "claim_no",
        "requested_amount",
        lit(label).alias("category"),
    )


def paid_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return payments that were actually paid out."""
    return filter_paid_payments(_read_payments(spark, inputs)).select(
        "payment_id", "claim_no", "payout_amount"
    )


def payments_by_handling(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag whether each payment was self-approved, dropping rows where either user is missing."""
    flagged = _read_payments(spark, inputs).select(
        "payment_id", self_approved().alias("self_approved")
    )
    return flagged.dropna(subset=["self_approved"])


def large_payouts(
    spark: SparkSession, inputs: Inputs, limit: int = PAYOUT_LIMIT
) -> DataFrame:
    """Return payouts above ``limit``, which require a second approver."""
    over_limit = _read_payments(spark, inputs).filter(col("payout_amount") > limit)
    return over_limit.select("payment_id", "payout_amount", "payment_approved_by")


def costly_claims(
    spark: SparkSession, inputs: Inputs, limit: int = PAYOUT_LIMIT
) -> DataFrame:
    """Return claims whose total paid amount exceeds ``limit``."""
    totals = (
        paid_payments(spark, inputs)
        .dropna(subset=["claim_no"])
        .distinct()
        .groupBy(*normalize_columns("claim_no"))
        .agg(F.sum("payout_amount").alias("total_payout"))
    )
    return totals.filter(col("total_payout") > limit)


def largest_payouts_per_registrar(
    spark: SparkSession, inputs: Inputs, n: int = 2
) -> DataFrame:
    """Return the top ``n`` payouts per registrar, breaking ties by lowest payment ID."""
    payouts = _read_payments(spark, inputs).select(
        normalize_text("payment_registered_by").alias("employee"),
        "payment_id",
        "payout_amount",
    )
    sort_keys = [desc("payout_amount"), "payment_id"]
    return top_n(payouts.dropna().distinct(), ["employee"], sort_keys, n)


def payment_turns(spark: SparkSession, inputs: Inputs, seed: int = 0) -> DataFrame:
    """Number payments in seeded random order within each month and claim type."""
    payments = _read_payments(spark, inputs).select(
        to_period("decision_date").alias("period"),
        *normalize_columns("claim_type"),
        "payment_id"
    )
    sampler = RoundRobin(["period"], "claim_type", ["payment_id"], seed)
    return sampler.turns(payments.distinct())


def payment_register(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign consecutive line numbers to all payment rows, ordered by decision date."""
    payments = _read_payments(spark, inputs).select(
        "decision_date", "payment_id", "payout_amount"
    )
    numbered, _ = number_rows(
        payments, "line_no", order_by=["decision_date", "payment_id"]
    )
    return numbered


def largest_payout_by_status(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the maximum payout per claim type, pivoted on every payment status in the data."""
    max_payout = F.max("payout_amount")
    grouped = _read_payments(spark, inputs).groupBy(
        *normalize_columns("claim_type", "payment_status")
    )
    grouped = pin(grouped.agg(max_payout.alias("payout_amount")))
    return dynamic_pivot(grouped, ["claim_type"], "payment_status", max_payout)


def payments_as_text(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Format payments for systems that expect string IDs and amounts and yyyyMMdd integer dates."""
    return _read_payments(spark, inputs).select(
        col("payment_id").cast("string"),
        col("requested_amount").cast("string"),
        date_format("decision_date", "yyyyMMdd").cast("int").alias("decision_day"),
    )


def _read_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs, "payments")
