"""The audit roster: audited employees and their roles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, lit, when

from auditframe.functions.text import normalize_columns
from auditframe.plans.policy import MEDICAL, REGULAR
from auditframe.sources.tables import Sources


def get_known_user_keys(sources: Sources) -> DataFrame:
    """Return each normalized employee key in ``staff`` or ``roster_keys``, flagged by source.

    ``is_medical`` is null for keys that are not in ``roster_keys``.
    """
    staff, roster_keys = sources.open("staff", "roster_keys")
    return (
        staff.select("employee", lit(True).alias("in_staff"))
        .unionByName(
            roster_keys.withColumn("in_staff", lit(False)), allowMissingColumns=True
        )
        .filter(isnotnull("employee"))
        .groupBy(*normalize_columns("employee"))
        .agg(
            bool_or("in_staff").alias("in_staff"),
            bool_or("is_medical").alias("is_medical"),
        )
    )


def build_audit_roster(sources: Sources) -> DataFrame:
    """Return one row per employee in both ``roster_keys`` and ``staff``, with ``audit_role``."""
    role = when(col("is_medical"), MEDICAL).otherwise(REGULAR)
    return (
        get_known_user_keys(sources)
        .filter("in_staff AND is_medical IS NOT NULL")
        .select("employee", role.alias("audit_role"))
    )
