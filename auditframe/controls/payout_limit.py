"""Analysis of the second-approval payout limit: what-if counts, split payments and quantiles."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    percentile_approx,
    when,
)

from auditframe.audit.pools import (
    filter_paid_payments,
    get_payment_cases,
    self_approved,
)
from auditframe.functions.periods import to_period
from auditframe.functions.text import normalize_columns
from auditframe.functions.values import literal_array
from auditframe.operators.grouping import count_by_group
from auditframe.plans.policy import PAYOUT_LIMIT

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of an estimate is at most the number of payouts divided by this value.
_QUANTILE_ACCURACY = 5_000


def count_pools_by_limit(payments: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count payments in each pool and in the two unpooled categories, per month and limit.

    Payments are pre-aggregated by the lowest limit they don't exceed, so adding limits explodes
    the bucket counts rather than the payment rows.
    """
    payout, limits = col("payout_amount"), sorted(set(limits))
    bucketed = filter_paid_payments(
        payments.dropna(subset=["decision_date", "payout_amount"])
    ).select(
        "payment_id",
        to_period("decision_date").alias("period"),
        self_approved().alias("alone"),
        coalesce(*(when(payout <= limit, limit) for limit in limits)).alias("within"),
    )
    bucket_counts = count_by_group(
        bucketed.dropna(subset=["alone"]).distinct(), bucketed.columns[1:], "payments"
    )
    is_within_limit = expr("within IS NOT NULL AND within <= payout_limit")
    is_self_approved = col("alone")
    categories = {
        "fast_track": is_within_limit & is_self_approved,
        "small_two_person": is_within_limit & ~is_self_approved,
        "large_self_approved": ~is_within_limit & is_self_approved,
        "second_approval": ~is_within_limit & ~is_self_approved,
    }
    count_exprs = [
        F.sum(when(condition, col("payments")).otherwise(0)).alias(category)
        for category, condition in categories.items()
    ]
    scenarios = bucket_counts.withColumn(
        "payout_limit", explode(literal_array(limits, "int"))
    )
    return scenarios.groupBy("period", "payout_limit").agg(*count_exprs)


def find_split_payments(
    payments: DataFrame, payout_limit: int | Decimal = PAYOUT_LIMIT
) -> DataFrame:
    """Return claims where one employee's monthly total of fast-track payouts exceeds the limit."""
    cases = get_payment_cases(
        payments.dropna(subset=["claim_no"]), None, payout_limit, ["fast_track"]
    )
    return (
        cases.select(
            "payment_id",
            "employee",
            *normalize_columns("claim_no"),
            "case_date",
            "payout_amount",
        )
        .distinct()
        .groupBy(to_period("case_date").alias("period"), "employee", "claim_no")
        .agg(
            count("*").alias("payments"),
            F.sum("payout_amount").alias("total_payout"),
            F.min("case_date").alias("first_date"),
            F.max("case_date").alias("last_date"),
        )
        .filter(col("total_payout") > payout_limit)
    )


def estimate_payout_quantiles(
    payments: DataFrame, payout_limit: int | Decimal = PAYOUT_LIMIT
) -> DataFrame:
    """Estimate payout quantiles per month and claim type using mergeable sketches.

    Each estimate is an actual payout amount from its group; the two counts are exact.
    """
    payouts = filter_paid_payments(
        payments.dropna(subset=["decision_date", "payout_amount"])
    ).select(
        "payment_id",
        to_period("decision_date").alias("period"),
        *normalize_columns("claim_type"),
        "payout_amount",
    )
    estimates = percentile_approx(
        "payout_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        payouts.distinct()
        .groupBy("period", "claim_type")
        .agg(
            count("*").alias("payments"),
            count_if(col("payout_amount") > payout_limit).alias("above_limit"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
