"""Aggregate run events into one row per run and build reports from the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    last_day,
    lit,
    struct,
    to_date,
    when,
)

from auditframe.functions.periods import to_period, previous_month_start
from auditframe.joblog.events import COMMITTED, ERROR, MIDDLE, REJECTED, START

UNFINISHED = "unfinished"

# In ascending order of precedence: a run takes the highest outcome among its events.
_OUTCOMES = (UNFINISHED, COMMITTED, REJECTED, ERROR)

ERROR_COLUMNS = (
    "error_number",
    "error_severity",
    "error_state",
    "error_procedure",
    "error_line",
    "error_message",
    "error_condition",
    "sql_state",
)


def to_partial_runs(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert each event to a partial run record populated from that event alone."""
    kind = col("event_kind")
    event_at = col("event_at")
    return events.select(
        "run_id",
        "job_name",
        when(kind == START, event_at).alias("start_time"),
        when(kind == MIDDLE, event_at).alias("middle_time"),
        when(kind.isin(COMMITTED, REJECTED), event_at).alias("end_time"),
        when(kind == ERROR, event_at).alias("error_time"),
        when(kind.isin(*_OUTCOMES), kind).otherwise(UNFINISHED).alias("outcome"),
        *extra_columns,
    )


def merge_partial_runs(partial_runs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial records into one row per run. Row order and duplicates have no effect."""
    outcomes = lit(list(_OUTCOMES))
    max_precedence = F.max(array_position(outcomes, col("outcome"))).cast("int")
    return partial_runs.groupBy("run_id").agg(
        F.min("job_name").alias("job_name"),
        F.min("start_time").alias("start_time"),
        F.max("middle_time").alias("middle_time"),
        F.max("end_time").alias("end_time"),
        F.max("error_time").alias("error_time"),
        element_at(outcomes, max_precedence).alias("outcome"),
        *extra_aggs,
    )


def aggregate_run_events(events: DataFrame) -> DataFrame:
    """Return each run's timestamps, outcome and any logged details of its latest error."""
    error_columns = [name for name in ERROR_COLUMNS if name in events.columns]
    error = when(col("event_kind") == ERROR, struct("event_at", *error_columns))
    partial_runs = to_partial_runs(events, error.alias("error"))
    runs = merge_partial_runs(partial_runs, F.max("error").alias("error"))
    return runs.select("*", *(f"error.{name}" for name in error_columns)).drop("error")


def summarize_reliability(runs: DataFrame) -> DataFrame:
    """Compute outcome counts and committed run durations per job and start month."""
    outcome = col("outcome")
    elapsed = (col("end_time") - col("start_time")).cast("decimal(20,6)").cast("double")
    committed_seconds = when(outcome == COMMITTED, elapsed)
    return runs.groupBy("job_name", to_period("start_time").alias("period")).agg(
        count("*").alias("runs"),
        count_if(outcome == COMMITTED).alias("committed_runs"),
        count_if(outcome == REJECTED).alias("rejected_runs"),
        count_if(outcome == ERROR).alias("failed_runs"),
        count_if(outcome == UNFINISHED).alias("unfinished_runs"),
        avg(committed_seconds).alias("mean_seconds"),
        F.max(committed_seconds).alias("max_seconds"),
    )


def get_default_months(events: DataFrame) -> DataFrame:
    """Return the previous month and the run count for each run start date."""
    month_start = previous_month_start("run_date")
    return (
        events.filter(col("event_kind") == START)
        .groupBy(to_date("event_at").alias("run_date"))
        .agg(count_distinct("run_id").alias("runs"))
        .select(
            "run_date",
            month_start.alias("month_start"),
            last_day(month_start).alias("month_end"),
            to_period(month_start).alias("period"),
            "runs",
        )
    )
