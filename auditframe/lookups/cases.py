"""Lookup queries for components and medical opinions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from auditframe.audit.pools import LINEAGE_TABLES, is_independent_author
from auditframe.audit.queries import PERIOD
from auditframe.functions.lottery import random_sort_key
from auditframe.functions.periods import is_in_periods, to_period
from auditframe.functions.text import normalize_text, splice
from auditframe.operators.joins import lookup
from auditframe.operators.numbering import number_rows
from auditframe.operators.stacking import conform_to_schema, union_with_schema
from auditframe.sources.schemas import (
    BIGINT,
    CASE_DETAILS_SCHEMA,
    TEXT,
    TIME,
    extend_schema,
    schema,
)
from auditframe.sources.tables import Inputs, as_sources, read_table

SETTLED_STATUSES = ("PAIDOUT", "REFUSED")


def decisions_of_month(
    spark: SparkSession, inputs: Inputs, period: int = PERIOD
) -> DataFrame:
    """Return components decided in the given month, including its first and last day."""
    decided = _dashboard(spark, inputs).filter(is_in_periods("decision_date", [period]))
    return decided.select(
        "component_id", "decision_date", "component_status", "decided_by"
    )


def settled_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return components that were paid out or refused."""
    settled = _dashboard(spark, inputs).filter(
        normalize_text("component_status").isin(*SETTLED_STATUSES)
    )
    return settled.select("component_id", "claim_no", "component_status")


def unsettled_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return components with a non-null status other than paid out or refused."""
    unsettled = _dashboard(spark, inputs).filter(
        ~normalize_text("component_status").isin(*SETTLED_STATUSES)
    )
    return unsettled.select("component_id", "claim_no", "component_status")


def components_as_cases(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Conform components to the audit case schema, with empty payment status and user fields."""
    defaults = dict.fromkeys(
        ["payment_status", "payment_registered_by", "payment_approved_by"], ""
    )
    return conform_to_schema(
        _dashboard(spark, inputs),
        extend_schema(CASE_DETAILS_SCHEMA, component_id=BIGINT),
        defaults,
    )


def file_labels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build each component's file label, which is null if its claim or contract number is null."""
    label = concat("claim_no", lit(" / "), "contract_no")
    return _dashboard(spark, inputs).select("component_id", label.alias("label"))


def masked_contract_numbers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Mask the middle of each contract number for sharing outside the team."""
    masked = splice("contract_no", 5, 8, "********")
    return _dashboard(spark, inputs).select("component_id", masked.alias("contract_no"))


def components_in_random_order(
    spark: SparkSession, inputs: Inputs, seed: int = 0
) -> DataFrame:
    """Number all components in seeded random order, for spot checks outside the monthly audit."""
    components = read_table(spark, inputs, "components").select("component_id")
    sort_keys = [random_sort_key(seed, "component_id"), "component_id"]
    numbered, _ = number_rows(components, "position", order_by=sort_keys)
    return numbered


def component_claims(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Map each component to its claim through its contract."""
    components, contracts = as_sources(spark, inputs).open(
        "components", "customer_contracts"
    )
    joined = components.join(contracts, "customer_contract_id")
    return joined.select("component_id", "customer_contract_id", "claim_id")


def opinion_trails(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return opinions that have a matching component, contract, claim and dashboard row."""
    opinions, dashboard, components, contracts, claims = as_sources(spark, inputs).open(
        "medical_decisions", "dashboard", *LINEAGE_TABLES
    )
    joined = (
        opinions.join(components, "component_id")
        .join(contracts, "customer_contract_id")
        .join(claims, "claim_id")
        .select(
            "opinion_id",
            "component_id",
            "customer_contract_id",
            "claim_id",
            "reported_date",
        )
    )
    return lookup(
        joined, dashboard.select("component_id", "claim_no").distinct(), "component_id"
    )


def second_opinions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return opinions written by someone other than the user who registered the component."""
    opinions, components = as_sources(spark, inputs).open(
        "medical_decisions", "components"
    )
    return (
        opinions.join(components, "component_id")
        .filter(is_independent_author())
        .select(
            "opinion_id", "component_id", "opinion_user_code", "registration_user_code"
        )
    )


def opinion_periods(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the monthly audit period of each opinion."""
    opinions = read_table(spark, inputs, "medical_decisions")
    return opinions.select(
        "opinion_id", to_period("medical_opinion_date").alias("period")
    )


def case_timeline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Union reported claims, medical opinions and loaded payments into timestamped events."""
    claims, opinions, payments = as_sources(spark, inputs).open(
        "claims", "medical_decisions", "payments"
    )
    events = [
        claims.selectExpr("'claim'", "claim_id", "NULL", "reported_date"),
        opinions.selectExpr(
            "'opinion'", "opinion_id", "opinion_user_code", "medical_opinion_date"
        ),
        payments.selectExpr(
            "'payment'", "payment_id", "payment_registered_by", "loaded_at"
        ),
    ]
    return union_with_schema(
        schema(kind=TEXT, source_id=BIGINT, user_key=TEXT, happened_at=TIME), events
    )


def _dashboard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs, "dashboard")
