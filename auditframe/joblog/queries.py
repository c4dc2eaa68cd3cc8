"""Predefined reports on the job log in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from auditframe.joblog.reports import (
    get_default_months,
    aggregate_run_events,
    summarize_reliability,
)
from auditframe.sources.tables import Inputs, read_table


def run_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per run with its timestamps, outcome and error details."""
    return aggregate_run_events(read_table(spark, inputs, "run_events"))


def run_reliability(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return outcome counts and successful run durations per job and month."""
    return summarize_reliability(run_history(spark, inputs))


def previous_month_bounds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the default audit month for each run date."""
    return get_default_months(read_table(spark, inputs, "run_events"))
