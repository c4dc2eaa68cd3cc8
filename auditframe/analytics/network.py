"""Graph analysis of approvals between employees for large payouts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    try_mod,
    zeroifnull,
)

from auditframe.audit.pools import filter_paid_payments, self_approved
from auditframe.functions.lottery import random_sort_key
from auditframe.functions.text import normalize_text
from auditframe.operators.graph import connected_components, page_rank
from auditframe.operators.grouping import count_by_group
from auditframe.operators.joins import lookup
from auditframe.operators.numbering import number_rows
from auditframe.plans.policy import PAYOUT_LIMIT
from auditframe.sources.scratch import pin


def get_second_approvals(
    payments: DataFrame, payout_limit: int | Decimal = PAYOUT_LIMIT
) -> DataFrame:
    """Return large paid payouts, dated or not, with normalized ``registrar`` and ``approver``."""
    return (
        filter_paid_payments(payments.filter(col("payout_amount") > payout_limit))
        .filter(~self_approved())
        .select(
            "payment_id",
            normalize_text("payment_registered_by").alias("registrar"),
            normalize_text("payment_approved_by").alias("approver"),
        )
    )


def find_approval_groups(approvals: DataFrame) -> DataFrame:
    """Find the connected components of employees who approve each other's payouts.

    Each group (``circle``) is identified by its first member. An independent auditor must come
    from outside the group.
    """
    mutual_edges = pin(
        approvals.groupBy(
            least("registrar", "approver").alias("one"),
            greatest("registrar", "approver").alias("other"),
        )
        .agg(expr("any(registrar < approver) AND any(registrar > approver) AS mutual"))
        .filter("mutual")
        .drop("mutual")
    )
    endpoints = mutual_edges.select(explode(array("one", "other")).alias("employee"))
    members = connected_components(mutual_edges).toDF("employee", "circle")
    members_with_size = lookup(
        members, count_by_group(members, ["circle"], "circle_size"), "circle"
    )
    return members_with_size.join(
        count_by_group(endpoints, ["employee"], "partners"), "employee"
    )


def assign_auditors(roster: DataFrame, members: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each roster employee a random ``auditor`` from outside their approval group.

    Employees are ordered by group and matched by a circular shift equal to the largest group's
    size. Each therefore audits exactly one colleague, unless a group contains over half the roster,
    in which case its members are distributed evenly among the other employees. If there are no
    others, the auditor is null. Employees missing from ``members``, the output of
    :func:`find_approval_groups`, are treated as singleton groups.
    """
    employees = roster.join(members, "employee", "left").selectExpr(
        "employee", "coalesce(circle, employee) AS circle"
    )
    sort_keys = [
        random_sort_key(seed, "circle"),
        "circle",
        random_sort_key(seed, "employee"),
        "employee",
    ]
    indexed, roster_size = number_rows(employees, "place", start=0, order_by=sort_keys)
    group_ranges = indexed.groupBy("circle").agg(
        F.min("place").alias("first"), count("*").alias("members")
    )
    shift = group_ranges.agg(F.max("members")).first()[0] or 0

    group_end = col("first") + col("members")
    auditor_offset = try_mod(
        col("place") + shift - group_end, roster_size - col("members")
    )
    auditors = indexed.selectExpr("place AS auditor_place", "employee AS auditor")
    auditor_index = (group_end + auditor_offset) % roster_size
    assignments = lookup(indexed, group_ranges, "circle").withColumn(
        "auditor_place", auditor_index
    )
    return lookup(assignments, auditors, "auditor_place", "left").select(
        "employee", "circle", "auditor"
    )


def influence(approvals: DataFrame, iterations: int = 20) -> DataFrame:
    """Use PageRank to score how much the second-approval control depends on each employee.

    Edges run from registrar to approver, so approving another approver's payouts counts for more.
    """
    pair_counts = count_by_group(approvals.distinct(), ["registrar", "approver"])
    edges = pin(pair_counts.toDF("source", "target", "weight"))
    approval_counts = (
        edges.groupBy("target").sum("weight").toDF("employee", "approvals")
    )
    return (
        page_rank(edges, iterations)
        .toDF("employee", "influence")
        .join(approval_counts, "employee", "left")
        .select("employee", zeroifnull("approvals").alias("approvals"), "influence")
    )
