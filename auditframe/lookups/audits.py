"""Lookup queries for audit history and job runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, make_dt_interval

from auditframe.audit.ledger import SAMPLE, SUMMARY
from auditframe.audit.pools import category_to_pool
from auditframe.functions.periods import period_like, to_utc_wall_time
from auditframe.functions.text import normalize_columns
from auditframe.functions.values import total
from auditframe.joblog.reports import UNFINISHED, to_partial_runs, merge_partial_runs
from auditframe.operators.grouping import (
    count_by_label,
    count_by_group,
    find_oversized_groups,
)
from auditframe.plans.policy import CAP, POOLS, STAGES
from auditframe.sources.tables import Inputs, read_table


def cases_per_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the stored cases per month and employee."""
    return count_by_group(
        read_table(spark, inputs, SAMPLE),
        ["period", *normalize_columns("employee")],
        "cases",
    )


def audits_over_cap(
    spark: SparkSession, inputs: Inputs, cap: int = CAP - 1
) -> DataFrame:
    """Return stored employee-months over ``cap``, which would block every run using that cap."""
    sampled_cases = read_table(spark, inputs, SAMPLE)
    return find_oversized_groups(
        sampled_cases, ["period", *normalize_columns("employee")], cap, "cases"
    )


def fullest_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the employee-month with the most stored cases, breaking ties by earliest period."""
    return (
        cases_per_audit(spark, inputs)
        .orderBy(desc("cases"), "period", "employee")
        .limit(1)
    )


def cases_per_pool(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each employee-month's stored cases by pool."""
    sampled_cases = read_table(spark, inputs, SAMPLE)
    cases = sampled_cases.select(
        "period", *normalize_columns("employee"), category_to_pool()
    )
    return cases.groupBy("period", "employee").agg(*count_by_label("pool", POOLS))


def summaries_of_months(
    spark: SparkSession, inputs: Inputs, pattern: str = "____07"
) -> DataFrame:
    """Return summaries whose period matches a LIKE pattern (July of any year by default)."""
    return read_table(spark, inputs, SUMMARY).filter(period_like("period", pattern))


def summary_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sum each summary's six stage counts. The total is null if any count is null."""
    summaries = read_table(spark, inputs, SUMMARY)
    return summaries.select(
        "id", "period", "employee", total(STAGES).alias("total_cases")
    )


def slots_left_for_top_up(
    spark: SparkSession, inputs: Inputs, cap: int = CAP
) -> DataFrame:
    """Return the number of slots remaining in each summary after the five pool stages."""
    summaries = read_table(spark, inputs, SUMMARY)
    return summaries.select(
        "id", "period", "employee", (cap - total(POOLS)).alias("free_slots")
    )


def overdue_runs(
    spark: SparkSession, inputs: Inputs, hours: int = 24, now: datetime | None = None
) -> DataFrame:
    """Return unfinished runs that started more than ``hours`` wall-clock hours ago.

    Log timestamps are UTC regardless of the session time zone. A naive ``now`` is treated as UTC.
    """
    runs = merge_partial_runs(to_partial_runs(read_table(spark, inputs, "run_events")))
    cutoff = to_utc_wall_time(now) - make_dt_interval(hours=lit(hours))
    overdue = runs.filter((col("outcome") == UNFINISHED) & (col("start_time") < cutoff))
    return overdue.select("run_id", "job_name", "start_time")
