"""Validated or persisted extracts of input tables for downstream tools.

Functions that persist their result take a store path and default to a temporary store.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from auditframe.audit.pools import filter_paid_payments
from auditframe.functions.text import normalize_text
from auditframe.sources.loads import append_by_position, with_load_time
from auditframe.sources.schemas import BIGINT, DATE, TABLE_SCHEMAS, TEXT, schema
from auditframe.sources.scratch import pin, stage
from auditframe.sources.store import TableSpec, Store
from auditframe.sources.tables import Inputs, as_sources, read_table


def checked_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all payments after validating them against the declared schema."""
    return as_sources(spark, inputs)["payments"]


def staged_payouts(
    spark: SparkSession, inputs: Inputs, view: str = "staged_payouts"
) -> DataFrame:
    """Materialize the paid payouts and register them as a view for later SQL queries."""
    paid = filter_paid_payments(read_table(spark, inputs, "payments"))
    return stage(paid.select("payment_id", "decision_date", "payout_amount"), view)


def stored_sign_offs(
    spark: SparkSession, inputs: Inputs, store: str | None = None
) -> DataFrame:
    """Write component decisions and payment approvals to a single sign-off table."""
    dashboard, payments = as_sources(spark, inputs).open("dashboard", "payments")
    batches = [
        dashboard.selectExpr(
            "'component'", "component_id", "decided_by", "decision_date"
        ),
        payments.selectExpr(
            "'payment'", "payment_id", "payment_approved_by", "decision_date"
        ),
    ]
    table_schema = schema(kind=TEXT, source_id=BIGINT, signed_by=TEXT, signed_on=DATE)
    table = Store(spark, store).table(TableSpec("sign_offs", table_schema))
    table.reset()
    for batch in batches:
        append_by_position(table, batch)
    return table.read()


def reloaded_dashboard(
    spark: SparkSession, inputs: Inputs, store: str | None = None
) -> DataFrame:
    """Append the dashboard to its stored table, then truncate and reload it without duplicates."""
    table = Store(spark, store).table(
        TableSpec("dashboard", TABLE_SCHEMAS["dashboard"])
    )
    table.append(read_table(spark, inputs, "dashboard"))
    deduplicated = pin(table.read().distinct())
    table.reset()
    table.append(deduplicated)
    return table.read()


def stamped_claims(
    spark: SparkSession, inputs: Inputs, load_time: datetime | None = None
) -> DataFrame:
    """Return all claims with the load timestamp of this extract."""
    return with_load_time(read_table(spark, inputs, "claims"), load_time)


def extended_directory(
    spark: SparkSession, inputs: Inputs, store: str | None = None
) -> DataFrame:
    """Write the staff directory, then evolve its schema and append the missing roster keys.

    The new ``is_medical`` column is populated only for appended rows and is null for existing ones.
    """
    staff, roster_keys = as_sources(spark, inputs).open("staff", "roster_keys")
    directory = Store(spark, store).table(TableSpec("directory", staff.schema))
    directory.overwrite(staff)
    evolved_table = directory.with_columns(is_medical=BooleanType())
    existing_keys = staff.select(normalize_text("employee").alias("key"))
    evolved_table.append(
        roster_keys.join(
            existing_keys, normalize_text("employee") == col("key"), "left_anti"
        )
    )
    return evolved_table.read().withColumn("employee_key", normalize_text("employee"))
