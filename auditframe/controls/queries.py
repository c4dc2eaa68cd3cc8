"""Routine control queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from auditframe.controls import blind_spots, irregularities, payout_limit, quality
from auditframe.sources.store import Store
from auditframe.sources.tables import Inputs, as_sources, read_table

WHAT_IF_LIMITS = (5_000, 10_000, 20_000, 50_000)


def source_validation(
    spark: SparkSession, inputs: Inputs, store: str | None = None
) -> DataFrame:
    """Quarantine rows with missing values, duplicate ids or overlong text, and return the issues."""
    issues = quality.quarantine_invalid_rows(
        as_sources(spark, inputs), Store(spark, store)
    )
    return issues.drop("record")


def employee_spellings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize spelling variants per employee key and flag keys missing from the staff table."""
    return quality.summarize_key_variants(as_sources(spark, inputs))


def unpooled_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return paid payments that are excluded from audit sampling."""
    return blind_spots.find_unpooled_payments(read_table(spark, inputs, "payments"))


def opinion_exclusions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return medical opinions that are excluded from audit sampling."""
    return blind_spots.find_excluded_opinions(as_sources(spark, inputs))


def unaudited_owners(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return employees who own auditable cases but are not audited."""
    return blind_spots.find_unaudited_owners(as_sources(spark, inputs))


def threshold_what_if(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count payments per pool under alternative payout limits."""
    return payout_limit.count_pools_by_limit(
        read_table(spark, inputs, "payments"), WHAT_IF_LIMITS
    )


def split_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return claims whose payouts may have been split to avoid a second approver."""
    return payout_limit.find_split_payments(read_table(spark, inputs, "payments"))


def approx_payout_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate payout quantiles and count payouts above the limit, per month and claim type."""
    return payout_limit.estimate_payout_quantiles(read_table(spark, inputs, "payments"))


def double_payouts(
    spark: SparkSession, inputs: Inputs, max_gap_days: int = 14
) -> DataFrame:
    """Return payments made shortly after another of the same amount on the same claim."""
    return irregularities.find_duplicate_payouts(
        read_table(spark, inputs, "payments"), max_gap_days
    )


def opinion_overrides(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return components decided against the latest medical opinion as of the decision date."""
    tables = as_sources(spark, inputs).open("dashboard", "medical_decisions")
    return irregularities.find_overridden_opinions(*tables)
