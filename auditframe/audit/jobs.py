"""Scheduled audit jobs: sample cases, check the cap, store the results and log the run."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from auditframe.audit.ledger import Ledger, CapCheckResult, compute_cap_usage
from auditframe.audit.pools import CASE_TABLES, OpinionTables
from auditframe.audit.population import find_periods_with_candidates
from auditframe.audit.roster import build_audit_roster
from auditframe.audit.sample import (
    draw_keys,
    select_sample_columns,
    pool_sizes,
    summarize_sample,
    with_case_details,
)
from auditframe.functions.periods import previous_period
from auditframe.functions.values import total
from auditframe.joblog.events import REJECTED
from auditframe.plans.cascade import planned_counts
from auditframe.plans.policy import STAGES, STANDARD, Policy
from auditframe.sources.scratch import pin
from auditframe.sources.tables import Sources

JOB_NAME = "monthly_audit"
AUDIT_TABLES = (*CASE_TABLES, "staff", "roster_keys")


@dataclass(frozen=True)
class AuditResult:
    """Result of a completed run. Its stored rows and log entries are tagged with ``run_id``."""

    run_id: int
    periods: tuple[int, ...]
    verdict: CapCheckResult


def run_audit(
    sources: Sources,
    ledger: Ledger,
    period: int | None = None,
    policy: Policy = STANDARD,
    seed: int = 0,
) -> AuditResult:
    """Audit one month, by default the previous one.

    The sample and summary are committed atomically, so a failed or killed run is safe to retry.
    Errors are logged and re-raised.
    """
    return _execute_audit(
        sources, ledger, [previous_period() if period is None else period], policy, seed
    )


def redraw_month(
    sources: Sources,
    ledger: Ledger,
    period: int,
    policy: Policy = STANDARD,
    seed: int = 0,
) -> AuditResult:
    """Rerun a month's audit, overwriting its rows in the ledger.

    Existing rows are deleted only after the new ones are written, so a failure loses no data. If
    the cap check rejects the new rows, the existing rows are still deleted.
    """
    return _execute_audit(sources, ledger, [period], policy, seed, replacing=[period])


def backfill(
    sources: Sources,
    ledger: Ledger,
    policy: Policy = STANDARD,
    seed: int = 0,
    months_per_run: int = 12,
) -> list[AuditResult]:
    """Audit every month that has candidates but no stored results, oldest first.

    Each run samples a batch of months in one pass over the sources and commits them together.
    Pending months are determined from the ledger, so a restart resumes after the last commit.
    """
    if months_per_run < 1:
        raise ValueError("a run must cover at least one month")
    pending = find_periods_with_candidates(sources, policy, skip=ledger.periods())
    results = []
    for offset in range(0, len(pending), months_per_run):
        results.append(
            _execute_audit(
                sources, ledger, pending[offset : offset + months_per_run], policy, seed
            )
        )
        if results[-1].verdict.outcome == REJECTED:
            # Rejection means a stored month exceeds the cap, which would block all later batches too.
            break
    return results


def dry_run(
    sources: Sources, stored_sample: DataFrame, period: int, policy: Policy = STANDARD
) -> DataFrame:
    """Return employee-months in any period whose ``excess`` over the cap would block an audit.

    The number of cases an audit adds to ``stored_sample`` doesn't depend on which are selected.
    """
    planned = planned_counts(pool_sizes(sources, [period], policy), policy)
    usage = compute_cap_usage(
        stored_sample, planned.withColumn("new_rows", total(STAGES))
    )
    excess = total(["stored_rows", "new_rows"]) - policy.cap
    return usage.withColumn("excess", excess).filter("excess > 0")


def _execute_audit(
    sources: Sources,
    ledger: Ledger,
    periods: Collection[int],
    policy: Policy,
    seed: int,
    replacing: Collection[int] = (),
) -> AuditResult:
    with ledger.log.run(JOB_NAME) as run:
        sources.open(*AUDIT_TABLES)
        medical = OpinionTables(sources, periods, policy)
        sampled_keys = pin(draw_keys(sources, periods, policy, seed, medical))
        sample = select_sample_columns(
            with_case_details(sampled_keys, sources, periods, policy, medical)
        )
        summary = summarize_sample(
            sampled_keys, build_audit_roster(sources), periods, policy
        )
        run.reach_middle()
        cap_check = ledger.publish(sample, summary, policy.cap, run.run_id, replacing)
        run.end(cap_check.outcome)
    return AuditResult(run.run_id, tuple(periods), cap_check)
