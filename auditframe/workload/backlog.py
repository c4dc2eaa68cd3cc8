"""Reconstruct historical backlogs from case report and decision dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    percentile,
    when,
)

from auditframe.audit.pools import LINEAGE_TABLES
from auditframe.functions.periods import to_period, collect_periods
from auditframe.functions.text import normalize_text
from auditframe.functions.values import literal_array
from auditframe.operators.grouping import count_by_group
from auditframe.sources.scratch import pin
from auditframe.sources.tables import Sources


def get_case_intervals(sources: Sources) -> DataFrame:
    """Return each component's registrar as ``employee``, with its open and close dates.

    ``opened_on`` is the claim's reported date; components without a traceable one are dropped.
    ``closed_on`` is the later of the decision date and ``opened_on``, or null if undecided.
    """
    dashboard, components, contracts, claims = sources.open(
        "dashboard", *LINEAGE_TABLES
    )
    employee = normalize_text("component_registered_by").alias("employee")
    closed_on = when(
        isnotnull("decision_date"), greatest("decision_date", "reported_date")
    )
    return (
        dashboard.select("component_id", employee, "decision_date")
        .distinct()
        .join(components, "component_id")
        .join(contracts, "customer_contract_id")
        .join(claims.dropna(subset=["reported_date"]), "claim_id")
        .select(
            "employee",
            col("reported_date").alias("opened_on"),
            closed_on.alias("closed_on"),
        )
    )


def roll_forward(cases: DataFrame) -> DataFrame:
    """Compute a monthly backlog roll-forward per employee from :func:`get_case_intervals`.

    Covers every month in which any case opens or closes. The month-end ``backlog`` equals
    ``brought_forward + opened - closed``. ``over_30_days`` and the exact ``median_age`` use the
    ages of cases still open at month end. Cases are pre-aggregated by day, so the cost per employee
    is bounded by the date range rather than case volume. Null employees form their own group.
    """
    group_keys = ["employee", "opened_on", to_period("closed_on").alias("last")]
    daily_counts = pin(
        count_by_group(cases, group_keys, "cases").withColumn(
            "first", to_period("opened_on")
        )
    )
    active_periods = collect_periods(
        daily_counts.select(explode(array("first", "last")).alias("period"))
    )
    periods = literal_array(active_periods, "int")

    open_periods = F.filter(
        periods, lambda p: p.between(col("first"), coalesce("last", p))
    )
    employee_periods = (
        daily_counts.select("employee")
        .distinct()
        .withColumn("period", explode(periods))
    )
    exploded_counts = daily_counts.withColumn("period", explode(open_periods))

    def count_cases_if(condition: Column) -> Column:
        return F.sum(when(condition, col("cases")).otherwise(0))

    period = col("period")
    is_open = isnotnull("cases") & ~period.eqNullSafe(col("last"))
    month_end = expr("last_day(make_date(period DIV 100, period % 100, 1))")
    age_days = when(is_open, datediff(month_end, "opened_on"))
    return (
        exploded_counts.unionByName(employee_periods, allowMissingColumns=True)
        .groupBy("period", "employee")
        .agg(
            count_cases_if(col("first") < period).alias("brought_forward"),
            count_cases_if(col("first") == period).alias("opened"),
            count_cases_if(col("last") == period).alias("closed"),
            count_cases_if(is_open).alias("backlog"),
            count_cases_if(age_days > 30).alias("over_30_days"),
            percentile(age_days, 0.5, col("cases")).alias("median_age"),
        )
    )
