"""The five pools of cases that an audit samples from, and the owner of each case.

===============  ==================================================  =====================
Pool             Cases                                               Owner
===============  ==================================================  =====================
fast_track       Payouts up to the limit, handled by one person      That person
refusal          Refused components                                  Their registrar
second_approval  Payouts above the limit, approved by someone else   The payment registrar
approval         The same payouts                                    The approver
medical_opinion  Opinions on a component someone else registered     The author
===============  ==================================================  =====================

The ``get_*_cases`` functions keep all source rows and columns, including duplicates, and add
``pool``, ``candidate_id``, ``employee`` (the normalized owner) and ``case_date``. Passing ``None``
for ``periods`` selects all periods.
"""

import operator
from collections.abc import Collection
from decimal import Decimal
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnotnull, lit, when

from auditframe.functions.periods import is_in_periods, to_period
from auditframe.functions.text import normalize_text, matches_label, equals_normalized
from auditframe.functions.values import choose_by_key
from auditframe.operators.joins import IdFilter, lookup
from auditframe.plans.policy import PAYOUT_LIMIT, STANDARD, Policy
from auditframe.sources.schemas import CASE_DETAILS_SCHEMA, MONEY, TEXT
from auditframe.sources.tables import Sources

Periods = Collection[int] | None

# The label under which each pool's cases are shown to auditors and stored.
CATEGORIES = {
    "fast_track": "Fast Track",
    "refusal": "Odmowa",
    "second_approval": "Akceptacja na drugą rękę",
    "approval": "Akceptacja Payment Requesta",
    "medical_opinion": "Opinia medyczna",
}
PAYMENT_POOLS = ("fast_track", "second_approval", "approval")

LINEAGE_TABLES = ("components", "customer_contracts", "claims")
CASE_TABLES = ("payments", "dashboard", "medical_decisions", *LINEAGE_TABLES)
POOL_TABLES = {
    **dict.fromkeys(PAYMENT_POOLS, ("payments",)),
    "refusal": ("dashboard",),
    "medical_opinion": ("medical_decisions", "dashboard", *LINEAGE_TABLES),
}


def filter_paid_payments(payments: DataFrame) -> DataFrame:
    """Keep the payments with payment status ``PAID`` and component status ``PAIDOUT``."""
    return payments.filter(
        matches_label("payment_status", "PAID")
        & matches_label("component_status", "PAIDOUT")
    )


def self_approved() -> Column:
    """Return whether a payment's registrar also approved it; null if either user is null."""
    return equals_normalized(col("payment_registered_by"), col("payment_approved_by"))


def get_payment_cases(
    payments: DataFrame,
    periods: Periods = None,
    payout_limit: int | Decimal = PAYOUT_LIMIT,
    pools: Collection[str] = PAYMENT_POOLS,
) -> DataFrame:
    """Assign paid payments to each of the ``pools`` they qualify for, in a single pass."""
    within_limit = col("payout_amount") <= payout_limit
    amount_filters = {
        "fast_track": within_limit,
        "second_approval": ~within_limit,
        "approval": ~within_limit,
    }
    filters = {
        pool: condition for pool, condition in amount_filters.items() if pool in pools
    }
    in_scope = is_in_periods("decision_date", periods) & reduce(
        operator.or_, filters.values()
    )
    cases = (
        filter_paid_payments(payments.filter(in_scope))
        .filter(within_limit == self_approved())
        .withColumn(
            "pool", explode(array(*(when(filters[pool], pool) for pool in filters)))
        )
        .filter(isnotnull("pool"))
    )
    owner = expr("IF(pool = 'approval', payment_approved_by, payment_registered_by)")
    return _with_candidate_columns(cases, "payment_id", owner, "decision_date")


def get_refusal_cases(dashboard: DataFrame, periods: Periods = None) -> DataFrame:
    """Return refused components.

    They have no payment, so the payment text columns are empty and the amount is null.
    """
    blank = lit("")
    cases = dashboard.filter(
        is_in_periods("decision_date", periods)
        & matches_label("component_status", "REFUSED")
        & isnotnull("component_registered_by")
    ).withColumns(
        {
            "pool": lit("refusal"),
            "payment_status": blank,
            "requested_amount": lit(None).cast(MONEY),
            "payment_registered_by": blank,
            "payment_approved_by": blank,
        }
    )
    return _with_candidate_columns(
        cases, "component_id", "component_registered_by", "decision_date"
    )


def is_independent_author() -> Column:
    """Return whether an opinion's author differs from the registrar; null if either is null."""
    return normalize_text("opinion_user_code") != normalize_text(
        "registration_user_code"
    )


def get_traceable_components(sources: Sources) -> DataFrame:
    """Return the components whose contract and claim both exist, with their registrar."""
    components, contracts, claims = sources.open(*LINEAGE_TABLES)
    joined = components.join(contracts, "customer_contract_id").join(claims, "claim_id")
    return joined.select("component_id", "registration_user_code")


class OpinionTables:
    """The ``opinions`` of the given periods, and the related tables pruned to their join keys.

    Pruning is approximate, so unrelated rows may remain. The filters are computed once: share an
    instance across the steps of a job, but create a new one for the next job, since new opinions
    may have arrived.
    """

    def __init__(self, sources: Sources, periods: Periods, policy: Policy = STANDARD):
        opinions, self._dashboard, *self._trail = sources.open(
            *POOL_TABLES["medical_opinion"]
        )
        self.opinions = filter_opinions_by_period(
            opinions, periods, policy.favourable_opinions_only
        )
        self._components = (
            None if periods is None else IdFilter(self.opinions, "component_id")
        )

    @cached_property
    def dashboard(self) -> DataFrame:
        """The dashboard rows that may match the opinions."""
        return (
            self._components.apply(self._dashboard)
            if self._components
            else self._dashboard
        )

    @cached_property
    def trail(self) -> list[DataFrame]:
        """The components, contracts and claims that may join to the opinions."""
        components, contracts, claims = self._trail
        if self._components:
            components = self._components.apply(components)
            contracts = IdFilter(components, "customer_contract_id").apply(contracts)
            claims = IdFilter(contracts, "claim_id").apply(claims)
        return [components, contracts, claims]


def filter_independent_opinions(
    opinions: DataFrame, components: DataFrame, contracts: DataFrame, claims: DataFrame
) -> DataFrame:
    """Keep the opinions that join through to a claim and whose author is not the registrar.

    The joins start from the opinions, which have far fewer rows than the result of
    :func:`get_traceable_components`.
    """
    return (
        opinions.join(components, "component_id")
        .filter(is_independent_author())
        .join(contracts, "customer_contract_id")
        .join(claims, "claim_id")
        .select(*opinions.columns)
    )


def filter_opinions_by_period(
    opinions: DataFrame, periods: Periods = None, favourable_only: bool = False
) -> DataFrame:
    """Keep the opinions in ``periods``, optionally only those that don't advise refusal."""
    opinions = opinions.filter(is_in_periods("medical_opinion_date", periods))
    return (
        opinions.filter(~matches_label("medical_decision", "false"))
        if favourable_only
        else opinions
    )


def get_opinion_cases(opinions: DataFrame, dashboard: DataFrame) -> DataFrame:
    """Join opinions from :func:`filter_independent_opinions` to their component's dashboard rows.

    ``decided_by`` is set to the author, and ``period`` is derived from the opinion date.
    """
    null_text = lit(None).cast(TEXT)
    cases = lookup(opinions, dashboard.drop("loaded_at"), "component_id").withColumns(
        {
            "pool": lit("medical_opinion"),
            "period": to_period("medical_opinion_date"),
            "decided_by": col("opinion_user_code"),
            "payment_status": lit(""),
            "requested_amount": lit(None).cast(MONEY),
            "payment_registered_by": null_text,
            "payment_approved_by": null_text,
        }
    )
    return _with_candidate_columns(
        cases, "opinion_id", "opinion_user_code", "medical_opinion_date"
    )


def _with_candidate_columns(
    cases: DataFrame, id_col: str, owner: Column | str, date_col: str
) -> DataFrame:
    return cases.withColumns(
        {
            "candidate_id": col(id_col),
            "employee": normalize_text(owner),
            "case_date": col(date_col),
        }
    )


def category() -> Column:
    """Map a row's ``pool`` to its category label."""
    return choose_by_key("pool", CATEGORIES).alias("category")


def category_to_pool() -> Column:
    """Map a stored ``category`` label to its pool, or to null if the label is unknown."""
    pool_by_label = {label.upper(): pool for pool, label in CATEGORIES.items()}
    return choose_by_key(normalize_text("category"), pool_by_label).alias("pool")


def list_pool(
    sources: Sources, pool: str, period: int, policy: Policy = STANDARD
) -> DataFrame:
    """Return one period of a pool in the audit schema, for all owners and without deduplication."""
    if pool in PAYMENT_POOLS:
        cases = get_payment_cases(
            sources["payments"], [period], policy.payout_limit, [pool]
        )
    elif pool == "refusal":
        cases = get_refusal_cases(sources["dashboard"], [period])
    else:
        tables = OpinionTables(sources, [period], policy)
        opinions = filter_independent_opinions(tables.opinions, *tables.trail)
        cases = get_opinion_cases(opinions, tables.dashboard)
    return cases.select(
        "period", "employee", *CASE_DETAILS_SCHEMA.names, category(), "candidate_id"
    )
