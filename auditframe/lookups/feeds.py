"""Lookup queries for the workload feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from auditframe.functions.text import quote_name
from auditframe.operators.pivot import pivot
from auditframe.sources.tables import Inputs, read_table
from auditframe.workload.feeds import consolidate, normalise_readings
from auditframe.workload.matrix import list_pivot_employees

BACKLOG_FEEDS = ("open", "pending", "waiting")


def matrix_employees(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the normalized employee names used as pivot columns in the workload matrix."""
    return list_pivot_employees(_load_readings(spark, inputs))


def quoted_employee_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Quote each distinct raw employee name as a SQL identifier, or return null if too long."""
    names = _load_readings(spark, inputs).select("employee").dropna().distinct()
    return names.withColumn("quoted", quote_name("employee"))


def aspects_per_feed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each feed's distinct normalized aspects as a comma-separated list."""
    aspects = (
        normalise_readings(_load_readings(spark, inputs))
        .select("feed", "aspect")
        .distinct()
    )
    aspect_list = expr("listagg(aspect, ',') WITHIN GROUP (ORDER BY aspect)")
    return aspects.groupBy("feed").agg(aspect_list.alias("aspects"))


def peak_backlogs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each employee's maximum volume, pivoted on the three backlog feeds."""
    readings = normalise_readings(_load_readings(spark, inputs))
    return pivot(readings, ["employee"], "feed", F.max("volume"), BACKLOG_FEEDS)


def _load_readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return consolidate(read_table(spark, inputs, "workload_feeds"), "feed")
