"""Standard workload reports over a directory of input tables.

Reports that persist their result accept a store path and default to a temporary store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditframe.functions.periods import to_period
from auditframe.sources.store import Store
from auditframe.sources.tables import Inputs, as_sources, read_table
from auditframe.workload.backlog import get_case_intervals, roll_forward
from auditframe.workload.feeds import consolidate, build_feeds_from_sources
from auditframe.workload.matrix import (
    CONSOLIDATED_TABLE,
    build_aspect_report,
    build_matrix,
    column_list,
    unpivot_matrix,
    matrix_to_arrays,
    store_matrix,
)

REPORTED_ASPECTS = ("new", "closed", "overdue", "paid", "escalated")


def workload_consolidated(
    spark: SparkSession, inputs: Inputs, store: str | None = None
) -> DataFrame:
    """Save the readings from all feeds as one table of employee, aspect, volume and category."""
    return Store(spark, store).save(CONSOLIDATED_TABLE, _load_readings(spark, inputs))


def workload_matrix(
    spark: SparkSession, inputs: Inputs, store: str | None = None
) -> DataFrame:
    """Save the matrix of maximum volumes and return its rows with the cells as arrays."""
    return matrix_to_arrays(
        store_matrix(Store(spark, store), _load_readings(spark, inputs))
    )


def workload_matrix_totals(
    spark: SparkSession, inputs: Inputs, store: str | None = None
) -> DataFrame:
    """Save the matrix of total volumes by month, category and aspect, and return it unpivoted."""
    readings = _load_readings(spark, inputs, "loaded_at").withColumn(
        "period", to_period("loaded_at")
    )
    matrix = build_matrix(readings, ("period", "category", "aspect"), F.sum)
    return unpivot_matrix(
        Store(spark, store).save("workload_totals", matrix), "total_volume"
    )


def pivot_column_list(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the matrix's pivot columns (the employees) as a single quoted list."""
    return column_list(_load_readings(spark, inputs))


def pivot_given_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Pivot the maximum volumes of the reported aspects into a fixed set of columns."""
    return build_aspect_report(_load_readings(spark, inputs), REPORTED_ASPECTS)


def workload_feeds_from_sources(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the four feeds that can be derived directly from components, payments and opinions."""
    return build_feeds_from_sources(as_sources(spark, inputs))


def workload_backlog(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each employee's month-end backlog of undecided cases, with case flow and age."""
    return roll_forward(get_case_intervals(as_sources(spark, inputs)))


def _load_readings(
    spark: SparkSession, inputs: Inputs, *extra_columns: str
) -> DataFrame:
    return consolidate(read_table(spark, inputs, "workload_feeds"), *extra_columns)
