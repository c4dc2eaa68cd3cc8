"""Predefined reports and maintenance jobs for the audit history in a directory of input tables.

Jobs that modify data operate on a working copy, never on the input directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from auditframe.audit.ledger import OUTPUTS, SAMPLE, SUMMARY, Ledger
from auditframe.history import case_files, findings, hindsight, reports, upkeep
from auditframe.operators.stacking import union_all
from auditframe.sources.schemas import TABLE_SCHEMAS
from auditframe.sources.scratch import pin
from auditframe.sources.store import Store
from auditframe.sources.tables import Inputs, as_sources, read_table


def stage_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return progress messages for past audits, one per employee, run and stage."""
    return reports.build_progress_messages(read_table(spark, inputs, SUMMARY))


def under_quota_report(
    spark: SparkSession, inputs: Inputs, month: str = "201907"
) -> DataFrame:
    """Return staff whose audit for the given month reported fewer than five cases."""
    return reports.find_staff_under_quota(
        *as_sources(spark, inputs).open("staff", SUMMARY), month
    )


def duplicate_summary_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return employee-months with more than one summary."""
    return reports.find_duplicate_summaries(read_table(spark, inputs, SUMMARY))


def summary_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return employee-months whose summaries do not match their stored cases."""
    return reports.reconcile_summaries(*as_sources(spark, inputs).open(*OUTPUTS))


def repeat_draws(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return claims that were sampled more than once."""
    return reports.find_resampled_claims(read_table(spark, inputs, SAMPLE))


def stored_sample_verification(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Verify each stored case against current source data."""
    return hindsight.verify_sample(as_sources(spark, inputs))


def audit_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the fraction of auditable cases covered by past audits, per month and claim type."""
    return hindsight.coverage(as_sources(spark, inputs))


def late_candidates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return cases that arrived too late to be sampled."""
    return hindsight.find_late_candidates(as_sources(spark, inputs))


def employee_finding_scorecard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return actual and expected mishandled counts for each employee's reviewed cases."""
    return findings.build_scorecard(
        *as_sources(spark, inputs).open(SAMPLE, "audit_findings")
    )


def audit_case_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each sampled claim with all its records in date order, flagging the sampled ones."""
    return case_files.build_case_files(as_sources(spark, inputs))


def migrate_history_amounts(
    spark: SparkSession, inputs: Inputs, store: str | None = None
) -> DataFrame:
    """Write the history with decimal amounts and return each row's conversion result."""
    migrated = upkeep.migrate_amounts(
        Store(spark, store), read_table(spark, inputs, SAMPLE)
    )
    return migrated.select("id", "amount_text", "requested_amount", "verdict")


def delete_period(
    spark: SparkSession, inputs: Inputs, period: int = 201908
) -> DataFrame:
    """Delete a month from both outputs and return the remaining rows. The delete is idempotent."""
    ledger = Ledger.working_copy(as_sources(spark, inputs))
    for _ in range(2):
        ledger.delete_period(period)
    return union_all(
        df.select(
            lit(name).alias("stored_table"), "id", "period", "employee", "loaded_at"
        )
        for name, df in zip(OUTPUTS, ledger.outputs())
    )


def reset_outputs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Truncate both outputs, reload them with new ids and return table statistics per phase."""
    sources = as_sources(spark, inputs)
    ledger = Ledger.working_copy(sources)
    initial_stats = _describe_outputs(ledger, "before")
    ledger.reset()
    reset_stats = _describe_outputs(ledger, "reset")
    ledger.reload(*sources.open(*OUTPUTS))
    return union_all(
        [initial_stats, reset_stats, _describe_outputs(ledger, "reloaded")]
    )


def _describe_outputs(ledger: Ledger, phase: str) -> DataFrame:
    """Materialize statistics for the outputs before the next phase replaces their files."""
    table_stats = [
        df.agg(
            lit(name).alias("stored_table"),
            lit(phase).alias("phase"),
            count("*").alias("row_count"),
            lit(len(set(df.columns) & set(TABLE_SCHEMAS[name].names))).alias(
                "column_count"
            ),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        for name, df in zip(OUTPUTS, ledger.outputs())
    ]
    return pin(union_all(table_stats))
