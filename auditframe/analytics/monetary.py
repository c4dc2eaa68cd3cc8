"""Monetary unit sampling, which selects payments in proportion to their payout amount."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, greatest, lit

from auditframe.audit.pools import filter_paid_payments
from auditframe.functions.periods import to_period
from auditframe.functions.text import normalize_text
from auditframe.operators.scan import running_sum, with_running_aggregates
from auditframe.sources.schemas import MONEY
from auditframe.sources.scratch import write_through


def sample_monetary_units(
    payments: DataFrame, interval: int | Decimal, start: int | Decimal
) -> DataFrame:
    """Sample each month's cumulative payouts, ordered by id, every ``interval`` from ``start``.

    Returns the deduplicated, dated, paid payments that contain a sampling point, with the preceding
    running total (``amount_before``), the number of points (``hits``) and the ``represented_amount``
    used for estimation. Payouts of at least one interval are always selected. Choose ``start`` at
    random.
    """
    if not 0 < start <= interval:
        raise ValueError("the start must be positive and at most one interval")
    paid = filter_paid_payments(
        payments.filter("decision_date IS NOT NULL AND payout_amount > 0")
    ).select(
        "payment_id",
        to_period("decision_date").alias("period"),
        normalize_text("payment_registered_by").alias("employee"),
        "payout_amount",
    )
    aggregates = {"amount_before": running_sum("payout_amount")}
    cumulative = with_running_aggregates(
        write_through(paid.distinct()), ["period"], ["payment_id"], aggregates
    )

    def count_points_up_to(amount: Column) -> Column:
        return call_function("div", amount + (interval - start), lit(interval))

    amount_before = col("amount_before").cast("decimal(28,2)")
    payout = col("payout_amount")
    output_cols = {
        "amount_before": amount_before,
        "hits": count_points_up_to(amount_before + payout)
        - count_points_up_to(amount_before),
        "represented_amount": greatest(payout, lit(interval).cast(MONEY)),
    }
    return cumulative.withColumns(output_cols).filter("hits > 0")
