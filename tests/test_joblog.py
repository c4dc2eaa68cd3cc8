"""Tests for run event aggregation, using hand-computed expected results."""

from datetime import datetime

import pytest

from auditframe.joblog.events import RunLog
from auditframe.joblog.queries import run_history, run_reliability
from auditframe.joblog.reports import aggregate_run_events
from tests.support import rows_of, session_settings, write_tables

NOON = datetime(2019, 5, 1, 12)
LATER = datetime(2019, 5, 1, 13)


def make_event(run_id: int, event_kind: str, event_at: datetime, **columns) -> dict:
    return {"run_id": run_id, "event_kind": event_kind, "event_at": event_at, **columns}


def test_error_details_come_from_single_latest_error_event(spark, tmp_path):
    events = [
        make_event(1, "committed", NOON),
        make_event(1, "error", NOON, error_number=9, error_message="earlier"),
        make_event(1, "error", LATER, error_number=None, error_message="no number"),
        make_event(1, "error", LATER, error_number=2, error_message=None),
        make_event(2, "START", NOON, error_number=7),
    ]
    runs = run_history(spark, write_tables(tmp_path, run_events=events))
    assert rows_of(
        runs, "run_id", "outcome", "end_time", "error_number", "error_message"
    ) == [
        (1, "error", NOON, 2, None),
        (2, "unfinished", None, None, None),
    ]


def test_durations_ignore_dst_in_session_time_zone(spark, tmp_path):
    # Daylight saving time began in Warsaw that night: clocks jumped from 02:00 to 03:00.
    events = [
        make_event(1, "start", datetime(2019, 3, 31, 2, 30)),
        make_event(1, "committed", datetime(2019, 3, 31, 3, 30, 0, 250)),
    ]
    folder = write_tables(tmp_path, run_events=events)
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Warsaw"}):
        assert rows_of(run_reliability(spark, folder), "max_seconds") == [(3600.00025,)]


def test_log_is_readable_before_first_run(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    assert log.events().isEmpty()
    with log.run("export") as run:
        run.end()
    events = rows_of(log.events(), "run_id", "job_name", "event_kind")
    assert events == [
        (run.run_id, "export", "committed"),
        (run.run_id, "export", "start"),
    ]


def test_logs_underlying_spark_error_instead_of_wrapper_exception(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    with pytest.raises(RuntimeError), log.run("export"):
        try:
            spark.range(-5, 1, 1, 1).selectExpr("1 / id AS n").write.parquet(
                str(tmp_path / "out")
            )
        except Exception as error:
            raise RuntimeError("the export failed") from error
    with pytest.raises(KeyError), log.run("plain"):
        raise KeyError("month")
    runs = rows_of(
        aggregate_run_events(log.events()), "job_name", "error_condition", "sql_state"
    )
    assert runs == [("export", "DIVIDE_BY_ZERO", "22012"), ("plain", None, None)]
