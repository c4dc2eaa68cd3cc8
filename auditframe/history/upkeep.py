"""Schema migrations for the output tables and maintenance of the current summaries table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, trim, when

from auditframe.audit.ledger import SAMPLE, Ledger, with_total_cases
from auditframe.functions.text import normalize_columns
from auditframe.functions.values import parse_amount
from auditframe.operators.grouping import latest_per_key
from auditframe.plans.draw import EMPLOYEE_MONTH
from auditframe.plans.policy import STAGES
from auditframe.sources.loads import merge
from auditframe.sources.schemas import BIGINT, INT, MONEY, TEXT, TIME, schema
from auditframe.sources.store import TableSpec, Store, Table

INVALID_AMOUNTS = "invalid_amounts"
CURRENT_SUMMARIES = TableSpec(
    "current_summaries",
    schema(
        period=INT,
        employee=TEXT,
        id=BIGINT,
        **dict.fromkeys(STAGES, INT),
        loaded_at=TIME,
    ),
    partition_by="period",
)


def with_decimal_amounts(history: DataFrame) -> DataFrame:
    """Parse ``requested_amount`` from string to decimal where it is a valid amount.

    Every row keeps the original string in ``amount_text`` and gets a ``verdict`` of
    ``'converted'``, ``'missing'`` or ``'invalid'``. Already migrated history is returned unchanged.
    """
    if history.schema["requested_amount"].dataType == MONEY:
        return history
    verdict = (
        when(isnotnull("requested_amount"), "converted")
        .when(trim("amount_text") != "", "invalid")
        .otherwise("missing")
    )
    return (
        history.withColumn("amount_text", col("requested_amount"))
        .withColumn("requested_amount", parse_amount("amount_text"))
        .withColumn("verdict", verdict)
    )


def migrate_amounts(store: Store, history: DataFrame) -> DataFrame:
    """Write the audit history with decimal amounts and copy invalid rows to a quarantine table."""
    migrated = store.save(SAMPLE, with_decimal_amounts(history), partition_by="period")
    store.save(INVALID_AMOUNTS, migrated.filter("verdict = 'invalid'"))
    return migrated


def migrate_ledger(ledger: Ledger) -> None:
    """Migrate a ledger's sample in place, as in :func:`migrate_amounts`, so audits can continue."""
    ledger.convert_amounts(with_decimal_amounts)
    ledger.store.save(
        INVALID_AMOUNTS, ledger.outputs()[0].filter("verdict = 'invalid'")
    )


def add_counter(summaries: Table, counter: str) -> Table:
    """Add a stage counter column to a summary table's schema. It is null for existing rows."""
    if counter not in STAGES:
        raise ValueError(f"{counter} is not a stage")
    return summaries.with_columns(**{counter: INT})


def append_summaries(summaries: Table, df: DataFrame) -> None:
    """Append summary rows, computing ``total_cases`` from the counters in the current schema."""
    summaries.with_columns(total_cases=BIGINT).append(
        with_total_cases(df.to(summaries.schema))
    )


def read_summaries(summaries: Table) -> DataFrame:
    """Read rows of all schema versions, recomputing ``total_cases`` with its current definition."""
    return with_total_cases(summaries.read())


def upsert_summaries(store: Store, batch: DataFrame) -> None:
    """Upsert summary rows into a table keyed by month and normalized employee.

    The latest ``loaded_at`` wins, with ties broken by highest id, so batches may be replayed or
    arrive out of order.
    """
    updates = batch.select(
        "period", *normalize_columns("employee"), "id", *STAGES, "loaded_at"
    )
    keep_latest = partial(
        latest_per_key, key=EMPLOYEE_MONTH, version=["loaded_at", "id"]
    )
    merge(store.table(CURRENT_SUMMARIES), updates, keep_latest)
