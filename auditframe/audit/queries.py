"""Step-by-step and end-to-end queries for the September 2019 audit over an input directory.

Jobs that persist results write to a working copy of the history, never to the input directory.
"""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import TimestampType

from auditframe.audit import jobs, roster, sample, stages
from auditframe.audit.jobs import AUDIT_TABLES
from auditframe.audit.ledger import Ledger
from auditframe.audit.pools import list_pool
from auditframe.audit.population import population, build_stratified_population
from auditframe.functions.text import normalize_columns
from auditframe.operators.grouping import count_by_group
from auditframe.operators.stacking import union_all
from auditframe.plans.cascade import explain_cascade
from auditframe.plans.draw import EMPLOYEE_MONTH, sample_cascade, sample_fixed_quotas
from auditframe.plans.policy import (
    CAP,
    LEGACY,
    MEDICAL,
    REGULAR,
    STAGES,
    STANDARD,
    TOP_UP,
    Policy,
)
from auditframe.session import map_concurrently
from auditframe.sources.loads import append_with_ids
from auditframe.sources.schemas import BIGINT, MONEY, extend_schema
from auditframe.sources.scratch import pin
from auditframe.sources.store import TableSpec, Store
from auditframe.sources.tables import Inputs, Sources, as_sources, read_table

PERIOD = 201909


def audit_roster(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """The audited employees and their roles."""
    return roster.build_audit_roster(as_sources(spark, inputs))


def candidate_pools(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the auditable cases of all periods, each with the responsible employee."""
    details = ["claim_type", "claim_no"]
    candidates = population(as_sources(spark, inputs), details=details)
    return candidates.select(
        "pool", "candidate_id", *EMPLOYEE_MONTH, *normalize_columns(*details), "copies"
    )


def pool_fast_track(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Return the period's payouts within the limit that one person registered and approved."""
    return list_pool(as_sources(spark, inputs), "fast_track", period)


def pool_refusal(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Return the period's refused components, attributed to their registrar."""
    return list_pool(as_sources(spark, inputs), "refusal", period)


def pool_second_approval(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Return the period's large payouts with a second approver, attributed to their registrar."""
    return list_pool(as_sources(spark, inputs), "second_approval", period)


def pool_approval(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Return the period's large payouts with a second approver, attributed to that approver."""
    return list_pool(as_sources(spark, inputs), "approval", period)


def pool_medical_opinion(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Return the period's independent medical opinions, attributed to their author."""
    return list_pool(as_sources(spark, inputs), "medical_opinion", period)


def pool_medical_favourable(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Return the period's independent medical opinions, excluding those that advise refusal."""
    policy = replace(STANDARD, favourable_opinions_only=True)
    return list_pool(as_sources(spark, inputs), "medical_opinion", period, policy)


def stored_pools(
    spark: SparkSession,
    inputs: Inputs,
    period: int = PERIOD,
    store_path: str | None = None,
) -> DataFrame:
    """Store the period's fast-track and refusal pools as two batches with consecutive ids."""
    sources = as_sources(spark, inputs)
    batches = [list_pool(sources, pool, period) for pool in ("fast_track", "refusal")]
    schema = batches[0].schema
    spec = TableSpec(
        "pools", extend_schema(schema, id=BIGINT, loaded_at=TimestampType())
    )
    table = Store(spark, store_path).table(spec)
    for batch in batches:
        append_with_ids(table, batch, schema.names, order_by=["candidate_id"])
    stored = table.read()
    return stored.select("id", *EMPLOYEE_MONTH, "category", "candidate_id", "loaded_at")


def pool_sizes(spark: SparkSession, inputs: Inputs, period: int = PERIOD) -> DataFrame:
    """Count the candidates in each pool for each audited employee."""
    return sample.summarize_pools(
        as_sources(spark, inputs, *AUDIT_TABLES), [period]
    ).drop("period")


def remaining_quota(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Show how each stage's sample size is derived for each employee."""
    sizes = sample.pool_sizes(as_sources(spark, inputs, *AUDIT_TABLES), [period])
    return explain_cascade(sizes, STANDARD).drop("period")


def audit_summary(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Return the number of cases sampled per employee and stage."""
    return sample.plan_summary(as_sources(spark, inputs, *AUDIT_TABLES), [period])


def legacy_audit_summary(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Return the counts that the legacy policy reports, including its miscounted top-ups."""
    return sample.plan_summary(
        as_sources(spark, inputs, *AUDIT_TABLES), [period], LEGACY
    )


def round_robin_sample(spark: SparkSession, inputs: Inputs, seed: int = 0) -> DataFrame:
    """Sample up to five payments per registrar and period, round-robin across claim types."""
    sampled = stages.sample_payments(read_table(spark, inputs, "payments"), CAP, seed)
    return sampled.select(
        *EMPLOYEE_MONTH, "draw_no", "turn", "claim_type", "payment_id"
    )


def review_queue(spark: SparkSession, inputs: Inputs, seed: int = 0) -> DataFrame:
    """Return every pool in sampling order, for replacing sampled cases that can't be reviewed."""
    queues = stages.build_review_queues(as_sources(spark, inputs), seed=seed)
    return queues.select(
        *EMPLOYEE_MONTH, "pool", "queue_no", "turn", *_sampled_case_columns()
    )


def quota_sample(spark: SparkSession, inputs: Inputs, seed: int = 0) -> DataFrame:
    """Sample the fixed-quota stages for all periods."""
    sources = as_sources(spark, inputs, *AUDIT_TABLES)
    candidates = build_stratified_population(sources)
    quotas = stages.build_fixed_quota_table(spark)
    sampled = sample_fixed_quotas(
        candidates, roster.build_audit_roster(sources), quotas, seed
    )
    return sampled.select(
        *EMPLOYEE_MONTH,
        "audit_role",
        "stage",
        "draw_no",
        "turn",
        *_sampled_case_columns(),
    )


def approval_fill(spark: SparkSession, inputs: Inputs, seed: int = 0) -> DataFrame:
    """Sample approvals to fill regular employees' free slots, for all periods."""
    sampled = stages.fill_with_approvals(as_sources(spark, inputs), seed=seed)
    return sampled.select(
        *EMPLOYEE_MONTH, "free_slots", "draw_no", "turn", *_sampled_case_columns()
    )


def top_up_stored_months(
    spark: SparkSession, inputs: Inputs, seed: int = 0
) -> DataFrame:
    """Sample the top-ups that past audits missed for regular employees."""
    sampled = stages.sample_missed_top_ups(as_sources(spark, inputs), seed=seed)
    return sampled.select(
        *EMPLOYEE_MONTH,
        "free_slots",
        "draw_no",
        "turn",
        "pool",
        *_sampled_case_columns(),
    )


def regular_top_up(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD, seed: int = 0
) -> DataFrame:
    """Sample from the remaining cases to top regular employees up to the cap."""
    return _sample_top_ups(
        as_sources(spark, inputs, *AUDIT_TABLES), period, STANDARD, REGULAR, seed
    )


def legacy_medical_top_up(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD, seed: int = 0
) -> DataFrame:
    """Return the legacy policy's top-up for medical employees, which may sample a case twice."""
    return _sample_top_ups(
        as_sources(spark, inputs, *AUDIT_TABLES), period, LEGACY, MEDICAL, seed
    )


def audit_sample(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD, seed: int = 0
) -> DataFrame:
    """Sample the cases to audit: up to five per employee, stratified by pool and claim type."""
    return sample.draw_sample(
        as_sources(spark, inputs, *AUDIT_TABLES), [period], STANDARD, seed
    )


def legacy_audit_sample(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD, seed: int = 0
) -> DataFrame:
    """Sample the cases to audit under the legacy policy."""
    return sample.draw_sample(
        as_sources(spark, inputs, *AUDIT_TABLES), [period], LEGACY, seed
    )


def monthly_audit_run(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD, seed: int = 0
) -> DataFrame:
    """Run the audit and return the cases it stored, or no rows if it failed the cap check."""
    return _run_and_read_back(as_sources(spark, inputs), period, STANDARD, seed).drop(
        "turn"
    )


def legacy_audit_run(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD, seed: int = 0
) -> DataFrame:
    """Run the audit under the legacy policy and return the cases it stored."""
    return _run_and_read_back(as_sources(spark, inputs), period, LEGACY, seed)


def audit_dry_run(
    spark: SparkSession, inputs: Inputs, period: int = 201906
) -> DataFrame:
    """Return the employee-months that would block another audit of a period; nothing is stored."""
    sources = as_sources(spark, inputs, *AUDIT_TABLES, "audit_history")
    return jobs.dry_run(sources, sources["audit_history"], period)


def audit_rerun_guard(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Audit a period twice with different seeds, and return each attempt's cap check result."""
    sources = as_sources(spark, inputs)
    ledger = Ledger.working_copy(sources)
    attempts = []
    for attempt in (1, 2):
        cap_check = jobs.run_audit(sources, ledger, period, seed=attempt).verdict
        attempts.append(
            pin(ledger.row_counts()).select(
                lit(attempt).alias("attempt"),
                lit(cap_check.outcome).alias("outcome"),
                *(
                    lit(n).cast("bigint").alias(name)
                    for name, n in asdict(cap_check).items()
                ),
                "*",
            )
        )
    return union_all(attempts)


def audit_redraw_month(
    spark: SparkSession, inputs: Inputs, period: int = 201908
) -> DataFrame:
    """Resample a stored period, then count the rows of both outputs per period and employee."""
    sources = as_sources(spark, inputs)
    ledger = Ledger.working_copy(sources)
    jobs.redraw_month(sources, ledger, period)
    return ledger.row_counts(*EMPLOYEE_MONTH)


def audit_backfill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backfill all missed periods, and return their summaries with the stored sample row counts.

    The backfill runs twice to simulate a scheduler restart; the second run finds no pending periods.
    """
    sources = as_sources(spark, inputs)
    ledger = Ledger.working_copy(sources)
    for _ in range(2):
        jobs.backfill(sources, ledger)
    cases, summaries = (
        output.filter(isnotnull("run_id")) for output in ledger.outputs()
    )
    return (
        summaries.join(
            count_by_group(cases, EMPLOYEE_MONTH, "sample_rows"), EMPLOYEE_MONTH, "left"
        )
        .withColumns({stage: col(stage).cast("bigint") for stage in STAGES})
        .select(*EMPLOYEE_MONTH, *STAGES, "total_cases", "sample_rows")
        .fillna(0, ["sample_rows"])
    )


def _sampled_case_columns() -> list[Column | str]:
    return [col("stratum").alias("claim_type"), "candidate_id"]


def _sample_top_ups(
    sources: Sources, period: int, policy: Policy, role: str, seed: int
) -> DataFrame:
    candidates = build_stratified_population(sources, [period], policy)
    return (
        sample_cascade(candidates, roster.build_audit_roster(sources), policy, seed)
        .filter((col("stage") == TOP_UP) & (col("audit_role") == role))
        .select(*EMPLOYEE_MONTH, "draw_no", "turn", "pool", *_sampled_case_columns())
    )


def _run_and_read_back(
    sources: Sources, period: int, policy: Policy, seed: int
) -> DataFrame:
    steps = partial(Ledger.working_copy, sources), partial(sources.open, *AUDIT_TABLES)
    ledger, _ = map_concurrently(sources.spark, lambda step: step(), steps)
    result = jobs.run_audit(sources, ledger, period, policy, seed)
    stored, _ = ledger.outputs()
    return (
        stored.filter((col("period") == period) & (col("run_id") == result.run_id))
        .withColumn("requested_amount", col("requested_amount").cast(MONEY))
        .select(*sample.SAMPLE_COLUMNS)
    )
