"""Audit case files: all source records for each sampled claim."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
)

from auditframe.functions.text import normalize_text, normalize_columns
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.operators.stacking import union_all
from auditframe.sources.schemas import MONEY
from auditframe.sources.scratch import pin
from auditframe.sources.tables import Sources

# The id, date, status and person columns for each record kind.
_COLUMNS_BY_KIND = {
    "component": ("component_id", "decision_date", "component_status", "decided_by"),
    "opinion": (
        "opinion_id",
        "medical_opinion_date",
        "medical_decision",
        "opinion_user_code",
    ),
    "payment": ("payment_id", "decision_date", "payment_status", "payment_approved_by"),
}
_RECORD_KEYS = ["claim_no", "kind", "source_id"]
_ENTRY_FIELDS = (
    "kind",
    "source_id",
    "event_date",
    "status",
    "person",
    "payout_amount",
    "drawn",
)


def build_case_files(sources: Sources) -> DataFrame:
    """Return each sampled claim with its ``audit_ids`` and records (``entries``, oldest first).

    A record is flagged as ``drawn`` if a stored case of the same claim links to it. When the
    sampled claims are small enough to broadcast, records of unsampled claims are filtered out at
    the scan. Records are deduplicated before they are aggregated per claim.
    """
    history, links, dashboard, payments, opinions = sources.open(
        "audit_history",
        "audit_case_links",
        "dashboard",
        "payments",
        "medical_decisions",
    )
    cases = history.select("id", *normalize_columns("claim_no")).dropna()
    audit_ids = sort_array(collect_list("id")).alias("audit_ids")
    claim_audits = pin(cases.groupBy("claim_no").agg(audit_ids))
    claims = broadcast_if_small(claim_audits.select("claim_no"), claim_audits.count())

    def filter_to_sampled(rows: DataFrame) -> DataFrame:
        return rows.withColumn("claim_no", normalize_text("claim_no")).join(
            claims, "claim_no", "left_semi"
        )

    components = filter_to_sampled(dashboard)
    component_claims = components.select("component_id", "claim_no").distinct()
    tables = (
        components,
        lookup(opinions, component_claims, "component_id"),
        filter_to_sampled(payments),
    )
    records = union_all(map(_to_records, _COLUMNS_BY_KIND, tables)).distinct()

    id_columns = [
        col(columns[0]).alias(kind) for kind, columns in _COLUMNS_BY_KIND.items()
    ]
    linked_keys = cases.join(links, "id").unpivot(
        "claim_no", id_columns, "kind", "source_id"
    )
    sampled_keys = linked_keys.dropna().distinct().withColumn("drawn", lit(True))
    flagged = records.join(sampled_keys, _RECORD_KEYS, "left").fillna(False, "drawn")

    sortable_entry = struct(
        isnull("event_date"), "event_date", struct(*_ENTRY_FIELDS).alias("entry")
    )
    entries = sort_array(collect_list(sortable_entry))["entry"].alias("entries")
    case_files = claim_audits.join(
        flagged.groupBy("claim_no").agg(entries), "claim_no", "left"
    )
    return case_files.withColumn("entries", coalesce("entries", array()))


def _to_records(kind: str, rows: DataFrame) -> DataFrame:
    id_col, date_col, status_col, person_col = _COLUMNS_BY_KIND[kind]
    amount = col("payout_amount") if kind == "payment" else lit(None).cast(MONEY)
    fields = (
        lit(kind),
        id_col,
        date_col,
        normalize_text(status_col),
        normalize_text(person_col),
        amount,
    )
    return rows.select("claim_no", *fields).toDF("claim_no", *_ENTRY_FIELDS[:-1])
