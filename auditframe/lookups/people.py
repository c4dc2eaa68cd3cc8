"""Lookup queries for the staff directory and the audit roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from auditframe.audit.pools import get_refusal_cases
from auditframe.audit.roster import build_audit_roster
from auditframe.controls.quality import extract_user_keys
from auditframe.functions.text import collate_case_insensitive, normalize_columns
from auditframe.functions.values import choose_by_key
from auditframe.operators.grouping import count_by_group, find_oversized_groups, top_n
from auditframe.operators.joins import lookup
from auditframe.plans.policy import STANDARD
from auditframe.sources.tables import Inputs, as_sources, read_table


def repeated_staff_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return normalized employee keys that are duplicated in the staff directory."""
    staff = read_table(spark, inputs, "staff").dropna(subset=["employee"])
    return find_oversized_groups(staff, normalize_columns("employee"), 1, "copies")


def user_keys_in_use(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all user keys referenced in the four case tables, including duplicates."""
    return extract_user_keys(as_sources(spark, inputs))


def own_decisions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return components registered and decided by the same user, compared by Polish collation."""
    dashboard = read_table(spark, inputs, "dashboard")
    self_decided = dashboard.filter(
        collate_case_insensitive("decided_by")
        == collate_case_insensitive("component_registered_by")
    )
    return self_decided.select("component_id", "component_registered_by", "decided_by")


def roster_refusals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return refusals for employees on the audit roster, with each employee's audit role."""
    sources = as_sources(spark, inputs)
    refusals = lookup(
        get_refusal_cases(sources["dashboard"]), build_audit_roster(sources), "employee"
    )
    return refusals.select("employee", "component_id", "decision_date", "audit_role")


def latest_refusals_by_quota(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each audited employee's latest refusals, up to the sampling quota for their role."""
    quota = STANDARD.quotas["refusal"]
    refusals = roster_refusals(spark, inputs).distinct()
    sort_keys = [desc("decision_date"), desc("component_id")]
    role_quota = choose_by_key("audit_role", quota._asdict())
    return top_n(refusals, ["employee"], sort_keys, max(quota), role_quota)


def audited_cases_per_employee(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count all audited cases per roster employee, including employees with none."""
    sources = as_sources(spark, inputs)
    counts = count_by_group(
        sources["audit_history"], normalize_columns("employee"), "cases"
    )
    return (
        build_audit_roster(sources)
        .join(counts, "employee", "left")
        .fillna(0, ["cases"])
    )


def staff_ever_audited(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return directory rows for employees with at least one case in the audit history."""
    staff, audit_history = as_sources(spark, inputs).open("staff", "audit_history")
    audited_employees = audit_history.select(*normalize_columns("employee")).distinct()
    directory = staff.select(*normalize_columns("employee"), "display_name", "team")
    return lookup(directory, audited_employees, "employee", "left_semi")
