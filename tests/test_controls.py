"""Tests for the quarantine table and for reconciling exclusion reports with the audit pools."""

import json

from auditframe import Sources, Store
from auditframe.audit.pools import filter_paid_payments
from auditframe.audit.queries import candidate_pools
from auditframe.controls.quality import QUARANTINE_TABLE
from auditframe.controls.queries import (
    opinion_exclusions,
    source_validation,
    unaudited_owners,
    unpooled_payments,
)
from tests.support import rows_of, write_tables
from tests.worlds import payment


def test_quarantine_stores_full_record_per_issue(spark, tmp_path):
    payments = [payment(1, "E1"), *[payment(2, "  ", payout=None)] * 3]
    folder = write_tables(tmp_path / "in", payments=payments)
    store_path = str(tmp_path / "out")
    source_validation(spark, folder, store_path)
    issues = rows_of(Store(spark, store_path).read(QUARANTINE_TABLE))
    assert [row[1:4] for row in issues] == [
        (2, issue, 3) for issue in ("no_owner", "no_payout", "repeated")
    ]
    assert {json.loads(row[4])["decision_date"] for row in issues} == {"2019-09-10"}


def test_coverage_gaps_are_reported_with_reasons(spark, team):
    assert rows_of(unpooled_payments(spark, team), "payment_id", "reason") == [
        (15, "large_self_approved"),
        (16, "small_two_person"),
        (17, "no_user"),
    ]
    opinions = rows_of(opinion_exclusions(spark, team), "opinion_id", "reason")
    assert opinions == [(4, "own_component"), (5, "no_claim")]
    owners = rows_of(unaudited_owners(spark, team), "employee", "reason")
    assert owners == [("E7", "not_in_staff"), ("X9", "not_listed")]


def test_every_paid_payment_and_opinion_is_either_pooled_or_reported_as_excluded(
    spark, folder
):
    sources = Sources(spark, folder)
    pooled = rows_of(candidate_pools(spark, sources), "pool", "candidate_id")

    def get_candidate_ids(*pools: str) -> list[tuple]:
        return [(candidate_id,) for pool, candidate_id in pooled if pool in pools]

    unpooled_ids = rows_of(unpooled_payments(spark, sources), "payment_id")
    paid_df = filter_paid_payments(sources["payments"]).select("payment_id").distinct()
    assert sorted(
        get_candidate_ids("fast_track", "approval") + unpooled_ids
    ) == rows_of(paid_df)
    excluded_ids = rows_of(opinion_exclusions(spark, sources), "opinion_id")
    opinion_ids = rows_of(sources["medical_decisions"], "opinion_id")
    assert sorted(get_candidate_ids("medical_opinion") + excluded_ids) == opinion_ids
