"""Tests for lookup queries not covered by a SQL specification."""

from datetime import datetime, timedelta, timezone
from unittest.mock import Mock

import pytest

from auditframe.lookups.audits import overdue_runs
from auditframe.lookups.cases import components_in_random_order
from auditframe.lookups.extracts import (
    extended_directory,
    reloaded_dashboard,
    stamped_claims,
)
from auditframe.lookups.payments import largest_payout_by_status, payment_turns
from auditframe.operators import numbering
from auditframe.operators.pivot import unpivot
from tests.draws import group_by
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_executed_plan,
    rows_of,
    session_settings,
    write_tables,
)
from tests.worlds import component, payment


def test_random_order_is_a_reproducible_permutation(spark, messy):
    ids = sorted(
        n
        for (n,) in connect_duckdb(messy)
        .sql("SELECT component_id FROM components")
        .fetchall()
    )
    first, rerun, reseeded = (
        rows_of(components_in_random_order(spark, messy, seed)) for seed in (1, 1, 2)
    )
    assert [row[0] for row in first] == ids
    assert sorted(row[1] for row in first) == list(range(1, len(ids) + 1))
    assert first == rerun != reseeded


def test_payments_are_numbered_within_month_and_claim_type(spark, messy):
    numbered_df = payment_turns(spark, messy)
    expected_sql = """SELECT DISTINCT CAST(strftime(decision_date, '%Y%m') AS INTEGER) AS period,
                         upper(rtrim(claim_type)) AS claim_type, payment_id FROM payments"""
    assert_matches_sql(numbered_df.drop("turn"), expected_sql, messy)
    for rows in group_by(numbered_df.collect(), lambda row: row[:2]).values():
        assert sorted(row.turn for row in rows) == list(range(1, len(rows) + 1))


def test_payment_numbering_uses_single_global_sort(spark, messy, monkeypatch):
    number_rows_spy = Mock(wraps=numbering.number_rows)
    monkeypatch.setattr(numbering, "number_rows", number_rows_spy)
    assert "Window" not in get_executed_plan(payment_turns(spark, messy))
    assert number_rows_spy.call_count == 1


def test_payout_pivot_has_column_per_distinct_status(spark, messy, tmp_path):
    statuses = ["", "(blank)", "X" * 200, "X" * 201]
    payments = [
        payment(n, "E1", payout=n, payment_status=status)
        for n, status in enumerate(statuses)
    ]
    expected_sql = """SELECT upper(rtrim(claim_type)) AS claim_type,
                         upper(rtrim(payment_status)) AS status, max(payout_amount) AS payout
                  FROM payments WHERE status IS NOT NULL AND payout_amount IS NOT NULL
                  GROUP BY 1, 2"""
    for folder in (messy, write_tables(tmp_path, payments=payments)):
        unpivoted_df = unpivot(
            largest_payout_by_status(spark, folder), "status", "payout"
        )
        assert_matches_sql(
            unpivoted_df.filter("payout IS NOT NULL"), expected_sql, folder
        )


def test_dashboard_table_is_truncated_before_reload(spark, tmp_path):
    folder = write_tables(tmp_path / "in", dashboard=[component(1, "E1")] * 2)
    for _ in range(2):
        reloaded_dashboard(spark, folder, str(tmp_path))
        assert spark.read.parquet(str(tmp_path / "dashboard")).count() == 1


def test_directory_reads_rows_with_old_and_new_schemas(spark, team):
    rows = rows_of(extended_directory(spark, team), "is_medical", "employee")
    assert [is_medical for is_medical, _ in rows] == [None] * 7 + [False] and rows[-1][
        1
    ] == "E7"


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_overdue_runs_uses_utc_regardless_of_session_time_zone(spark, tmp_path, zone):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    start_times = {hours: now - timedelta(hours=hours) for hours in (23, 25)}
    events = [
        {"run_id": n, "event_kind": "start", "event_at": ts}
        for n, ts in start_times.items()
    ]
    folder = write_tables(tmp_path, run_events=events)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert rows_of(overdue_runs(spark, folder), "run_id") == [(25,)]
        assert overdue_runs(spark, folder, now=now + timedelta(hours=2)).count() == 2


def test_extract_has_single_load_timestamp(spark, messy):
    before = datetime.now()
    [(loaded_at,)] = rows_of(
        stamped_claims(spark, messy).select("loaded_at").distinct()
    )
    assert before <= loaded_at <= datetime.now()
    fixed_ts = datetime(2019, 10, 1, tzinfo=timezone.utc)
    assert (
        stamped_claims(spark, messy, fixed_ts)
        .first()
        .loaded_at.astimezone(timezone.utc)
        == fixed_ts
    )
