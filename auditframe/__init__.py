"""Audit sampling and workload reporting for claims teams, on Spark."""

from auditframe.audit.jobs import (
    AuditResult,
    backfill,
    dry_run,
    redraw_month,
    run_audit,
)
from auditframe.audit.ledger import Ledger
from auditframe.audit.sample import draw_sample
from auditframe.operators.sampling import RoundRobin
from auditframe.plans.policy import FILL, LEGACY, STANDARD, Policy, Quota
from auditframe.session import build_session
from auditframe.sources.store import Store
from auditframe.sources.tables import SchemaError, Sources

__all__ = [
    "FILL",
    "LEGACY",
    "STANDARD",
    "AuditResult",
    "Ledger",
    "Policy",
    "Quota",
    "RoundRobin",
    "SchemaError",
    "Sources",
    "Store",
    "backfill",
    "build_session",
    "draw_sample",
    "dry_run",
    "redraw_month",
    "run_audit",
]
