"""Tests for audit jobs: cap validation, failure recovery, run logging and ledger maintenance."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import pytest

from auditframe import Ledger, SchemaError, Sources, backfill, redraw_month, run_audit
from auditframe.audit import jobs
from auditframe.audit.ledger import OUTPUTS, SAMPLE, SUMMARY, CapCheckResult
from auditframe.audit.queries import pool_fast_track, pool_refusal, stored_pools
from auditframe.functions.periods import previous_period
from auditframe.history.queries import summary_reconciliation
from auditframe.history.upkeep import INVALID_AMOUNTS, migrate_ledger
from auditframe.joblog.reports import aggregate_run_events
from auditframe.sources.store import Table
from auditframe.specs import sql_of
from tests.support import connect_duckdb, create_df, rows_of
from tests.worlds import PERIOD


def cases(spark, *groups):
    """Build a DataFrame of sample rows from (period, employee, row count) tuples."""
    rows = [
        (period, employee) for period, employee, count in groups for _ in range(count)
    ]
    records = [(n + 1, *row, datetime(2019, 9, 2)) for n, row in enumerate(rows)]
    return create_df(
        spark,
        "id bigint, period int, employee string, loaded_at timestamp_ntz",
        records,
    )


def create_ledger(spark, *groups) -> Ledger:
    ledger = Ledger.create(spark)
    ledger.import_history(
        cases(spark, *groups), cases(spark, *((p, e, 1) for p, e, _ in groups))
    )
    return ledger


def contents(ledger: Ledger) -> list[list[tuple]]:
    return [rows_of(output) for output in ledger.outputs()]


def get_run_outcomes(ledger: Ledger) -> list[str]:
    return [
        row[1]
        for row in rows_of(
            aggregate_run_events(ledger.log.events()), "start_time", "outcome"
        )
    ]


@contextmanager
def failing_for_the_summary(monkeypatch, method: str, error: type[BaseException]):
    original = getattr(Table, method)

    def fail_on_summary(table, df):
        if table.name == SUMMARY:
            raise error
        original(table, df)

    with monkeypatch.context() as patch, pytest.raises(error):
        patch.setattr(Table, method, fail_on_summary)
        yield


@pytest.mark.parametrize(
    "stored, offered, verdict",
    [
        ([], [], CapCheckResult(0, 0, 0)),
        ([(201909, "E3", 2)], [(201909, "E3", 3)], CapCheckResult(3, 5, 0)),
        ([(201909, "e3 ", 3)], [(201909, "E3", 3)], CapCheckResult(3, 6, 1)),
        (
            [(201909, " E3", 3), (201908, "E3", 3)],
            [(201909, "E3", 3)],
            CapCheckResult(3, 3, 0),
        ),
        ([(201908, "E1", 6)], [(201909, "E2", 1)], CapCheckResult(1, 6, 1)),
        ([(None, None, 6)], [(201909, "E2", 1)], CapCheckResult(1, 6, 1)),
    ],
)
def test_publish_checks_cap_and_writes_both_outputs_or_neither(
    spark, stored, offered, verdict
):
    ledger = create_ledger(spark, *stored)
    before = contents(ledger)
    assert (
        ledger.publish(cases(spark, *offered), cases(spark, (201909, "E2", 1)))
        == verdict
    )
    added_counts = [len(new) - len(old) for new, old in zip(contents(ledger), before)]
    assert added_counts == (
        [0, 0] if verdict.groups_over_cap else [verdict.new_rows, 1]
    )


def test_run_appends_rows_with_new_ids_and_logs_events(spark, team):
    ledger = create_ledger(spark, (201908, "E1", 3))
    before = contents(ledger)
    result = run_audit(Sources(spark, team), ledger, PERIOD)

    assert result.verdict == CapCheckResult(
        new_rows=20, largest_count=5, groups_over_cap=0
    )
    for output, old_rows, count in zip(ledger.outputs(), before, (23, 7)):
        assert rows_of(output)[: len(old_rows)] == old_rows
        assert rows_of(output, "id") == [(n,) for n in range(1, count + 1)]
    new_dfs = [output.filter(f"period = {PERIOD}") for output in ledger.outputs()]
    [(run_id, loaded_at)] = {
        row for df in new_dfs for row in rows_of(df, "run_id", "loaded_at")
    }
    assert run_id == result.run_id and loaded_at > datetime(2020, 1, 1)
    assert sum(n for (n,) in rows_of(ledger.outputs()[1], "total_cases") if n) == 20
    [run] = aggregate_run_events(ledger.log.events()).collect()
    assert (run.run_id, run.job_name, run.outcome) == (
        run_id,
        "monthly_audit",
        "committed",
    )
    assert run.start_time < run.middle_time < run.end_time


def test_rerun_is_rejected_and_leaves_outputs_unchanged(spark, team):
    sources = Sources(spark, team)
    ledger = Ledger.create(spark)
    run_audit(sources, ledger, PERIOD)
    before = contents(ledger)
    assert run_audit(sources, ledger, PERIOD, seed=1).verdict == CapCheckResult(
        20, 10, 4
    )
    assert contents(ledger) == before
    assert get_run_outcomes(ledger) == ["committed", "rejected"]
    assert summary_reconciliation(spark, Sources(spark, **ledger.as_inputs())).isEmpty()


def test_period_defaults_to_previous_month(spark, team):
    ledger = Ledger.create(spark)
    assert run_audit(Sources(spark, team), ledger).periods == (previous_period(),)
    assert ledger.periods() == {previous_period()}


def test_failure_is_logged_and_raised_without_writing_outputs(spark, team):
    ledger = Ledger.create(spark)
    payments = Sources(spark, team)["payments"]
    with pytest.raises(SchemaError):
        run_audit(
            Sources(spark, team, payments=payments.drop("payout_amount")),
            ledger,
            PERIOD,
        )
    [run] = aggregate_run_events(ledger.log.events()).collect()
    assert (run.outcome, run.middle_time, run.end_time) == ("error", None, None)
    assert run.error_time > run.start_time and "payout_amount" in run.error_message
    assert contents(ledger) == [[], []]


def test_run_killed_between_writes_commits_nothing_and_is_restartable(
    spark, team, monkeypatch
):
    sources = Sources(spark, team)
    ledger = Ledger.create(spark)
    with failing_for_the_summary(monkeypatch, "append", SystemExit):
        run_audit(sources, ledger, PERIOD)

    reopened = Ledger(spark, ledger.store.path)
    [staging_dir] = (
        name for name in reopened.store.folder.names("") if name.startswith("_work")
    )
    assert (
        spark.read.parquet(f"{ledger.store.path}/{staging_dir}/{SAMPLE}").count() == 20
    )
    assert contents(reopened) == [[], []]
    run_audit(sources, reopened, PERIOD)
    assert rows_of(reopened.row_counts()) == [(20, 6)]
    assert get_run_outcomes(reopened) == ["unfinished", "committed"]


def test_redraw_replaces_one_month_without_reusing_ids(spark, team):
    ledger = create_ledger(
        spark, (201908, "E1", 2), (None, "E1", 1), (PERIOD, "GONE", 5)
    )
    other_period_rows = contents(ledger)[0][:3]
    redraw_month(Sources(spark, team), ledger, PERIOD)
    sample, summary = contents(ledger)
    assert sample[:3] == other_period_rows
    assert [row[0] for row in sample[3:]] == list(range(9, 29))
    assert "GONE" not in {row[2] for row in sample + summary}


def test_rejected_redraw_still_deletes_month(spark, team):
    ledger = create_ledger(spark, (201908, "E1", 6), (PERIOD, "E1", 1))
    assert (
        redraw_month(Sources(spark, team), ledger, PERIOD).verdict.outcome == "rejected"
    )
    assert ledger.periods() == {201908}


def test_redraw_with_invalid_source_schema_deletes_nothing(spark, team):
    ledger = create_ledger(spark, (PERIOD, "E1", 1))
    with pytest.raises(SchemaError):
        redraw_month(Sources(spark, team, staff=spark.range(1)), ledger, PERIOD)
    assert ledger.periods() == {PERIOD}


def test_redraw_write_failure_preserves_existing_month(spark, team, monkeypatch):
    ledger = create_ledger(spark, (PERIOD, "E1", 2))
    before = contents(ledger)
    with failing_for_the_summary(monkeypatch, "append", OSError):
        redraw_month(Sources(spark, team), ledger, PERIOD)
    assert contents(ledger) == before


def test_write_killed_after_commit_marker_is_visible_and_completed_by_next_write(
    spark, monkeypatch
):
    ledger = create_ledger(spark, (PERIOD, "E1", 1))
    batch_df = cases(spark, (PERIOD, "E2", 1))
    with failing_for_the_summary(monkeypatch, "overwrite_partitions", SystemExit):
        ledger.publish(batch_df, batch_df)
    assert rows_of(ledger.row_counts()) == [(2, 2)]
    ledger.publish(batch_df, batch_df)
    for name in OUTPUTS:
        stored_df = spark.read.parquet(f"{ledger.store.path}/{name}")
        assert rows_of(stored_df, "id") == [(1,), (2,), (3,)]


def test_conflicting_concurrent_publish_fails_and_commits_nothing(spark, monkeypatch):
    slow_ledger = Ledger.create(spark)
    batch_df = cases(spark, (PERIOD, "SLOW", 1))
    stale_state = slow_ledger._finished()
    Ledger(spark, slow_ledger.store.path).publish(
        *[cases(spark, (PERIOD, "QUICK", 1))] * 2
    )
    monkeypatch.setattr(slow_ledger, "_finished", lambda: stale_state)
    with pytest.raises(FileExistsError):
        slow_ledger.publish(batch_df, batch_df)
    assert rows_of(slow_ledger.row_counts("employee")) == [("QUICK", 1, 1)]


def test_delete_period_removes_rows_from_parquet_files(spark):
    ledger = create_ledger(spark, (201908, "E1", 2), (PERIOD, "E1", 1), (None, "E1", 1))
    ledger.delete_period(201908)
    for name in OUTPUTS:
        stored_df = spark.read.parquet(f"{ledger.store.path}/{name}")
        assert rows_of(stored_df, "period") == [(None,), (PERIOD,)]


def test_backfill_resumes_after_interruption(spark, team, monkeypatch):
    sources = Sources(spark, team)
    ledger = Ledger.create(spark)
    original_draw_keys = jobs.draw_keys

    def exit_on_september(sources, periods, *args):
        if PERIOD in periods:
            raise SystemExit
        return original_draw_keys(sources, periods, *args)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(jobs, "draw_keys", exit_on_september)
        backfill(sources, ledger, months_per_run=1)
    assert ledger.periods() == {201908}
    assert [result.periods for result in backfill(sources, ledger)] == [
        (201909, 201910)
    ]
    assert backfill(sources, ledger) == []
    assert rows_of(ledger.row_counts("period")) == [
        (201908, 1, 6),
        (201909, 20, 6),
        (201910, 2, 6),
    ]


def test_backfill_skips_opinion_only_months_without_candidates(spark, team):
    opinions = Sources(spark, team)["medical_decisions"].selectExpr(
        "* EXCEPT (medical_opinion_date)",
        "make_date(2018, int(opinion_id), 1) AS medical_opinion_date",
    )
    sources = Sources(
        spark, team, medical_decisions=opinions.filter("opinion_id BETWEEN 2 AND 5")
    )
    ledger = create_ledger(
        spark, (201802, "M1", 1), (201909, "M1", 1), (999999, "M1", 1)
    )
    assert [result.periods for result in backfill(sources, ledger)] == [
        (201803, 201908, 201910)
    ]


def test_history_over_cap_blocks_backfill(spark, team):
    ledger = create_ledger(spark, (201801, "E1", 6))
    [result] = backfill(Sources(spark, team), ledger, months_per_run=1)
    assert result.verdict.outcome == "rejected" and ledger.periods() == {201801}


def test_import_history_requires_empty_ledger(spark):
    ledger = create_ledger(spark, (201908, "E1", 1))
    df = cases(spark, (201907, "E1", 1))
    with pytest.raises(ValueError, match="already holds"):
        ledger.import_history(df, df)


def test_audit_runs_after_in_place_amount_migration(spark, team):
    ledger = Ledger.create(spark)
    legacy_rows = [(1, 201908, "12,50"), (2, None, "n/a"), (9, 201907, "1")]
    ledger.import_history(
        create_df(spark, "id bigint, period int, requested_amount string", legacy_rows),
        cases(spark),
    )
    ledger.delete_period(201907)
    for _ in range(2):
        migrate_ledger(ledger)
    run_audit(Sources(spark, team), ledger, PERIOD)
    amounts = rows_of(ledger.outputs()[0], "id", "requested_amount")
    assert amounts[:3] == [(1, Decimal("12.50")), (2, None), (10, amounts[2][1])]
    assert {amount for _, amount in amounts[2:]} == {None, Decimal("123.45")}
    assert rows_of(ledger.store.read(INVALID_AMOUNTS), "id", "amount_text") == [
        (2, "n/a")
    ]


def test_stored_pools_get_consecutive_ids_in_candidate_order(spark, folder):
    expected = [
        (row[0], row[1], row[-2], row[-1])
        for query in (pool_fast_track, pool_refusal)
        for row in sorted(
            connect_duckdb(folder).sql(sql_of(query)).fetchall(),
            key=lambda row: row[-1],
        )
    ]
    actual = rows_of(stored_pools(spark, folder))
    assert [row[:-1] for row in actual] == [
        (n + 1, *row) for n, row in enumerate(expected)
    ]
    (first_pool, first_ts), (second_pool, second_ts) = sorted(
        {(row[3], row[-1]) for row in actual}
    )
    assert (first_pool, second_pool) == (
        "Fast Track",
        "Odmowa",
    ) and first_ts <= second_ts
