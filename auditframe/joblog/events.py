"""An append-only log of job run events."""

import json
import secrets
import time
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from auditframe.sources.files import Folder
from auditframe.sources.schemas import TABLE_SCHEMAS, TEXT, extend_schema
from auditframe.sources.tables import empty_table

START = "start"
MIDDLE = "middle"
COMMITTED = "committed"
REJECTED = "rejected"
ERROR = "error"

_EVENT_SCHEMA = extend_schema(
    TABLE_SCHEMAS["run_events"], error_condition=TEXT, sql_state=TEXT
)
_RANDOM_ID_BITS = 20


class Run:
    """A single job run. Run ids sort by start time, and event timestamps are in UTC."""

    def __init__(self, folder: Folder, job_name: str):
        self._folder = folder
        self.job_name = job_name
        epoch_ms = time.time_ns() // 1_000_000
        self.run_id = epoch_ms << _RANDOM_ID_BITS | secrets.randbits(_RANDOM_ID_BITS)

    def reach_middle(self) -> None:
        """Record that the results are computed and about to be written."""
        self.record(MIDDLE)

    def end(self, outcome: str = COMMITTED) -> None:
        """Record that the run ended as ``'committed'`` or ``'rejected'``."""
        self.record(outcome)

    def record(self, kind: str, **details: object) -> None:
        """Write one event from the driver, so logging works even if executors are unavailable."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        event = {
            "run_id": self.run_id,
            "job_name": self.job_name,
            "event_kind": kind,
            "event_at": now.isoformat(timespec="microseconds"),
            **details,
        }
        self._folder.create_text(f"{self.run_id}-{kind}.json", json.dumps(event) + "\n")


class RunLog:
    """An event directory with the ``run_events`` schema plus ``error_condition`` and ``sql_state``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    @contextmanager
    def run(self, job_name: str) -> Iterator[Run]:
        """Log the start of a run, then log and re-raise any exception from the ``with`` block."""
        run = Run(self._folder, job_name)
        run.record(START)
        try:
            yield run
        except Exception as error:
            last_frame = traceback.extract_tb(error.__traceback__)[-1]
            run.record(
                ERROR,
                error_procedure=last_frame.name,
                error_line=last_frame.lineno,
                **_extract_error_details(error),
            )
            raise

    def events(self) -> DataFrame:
        """Read all events logged so far."""
        if not self._folder.exists("."):
            return empty_table(self._spark, _EVENT_SCHEMA)
        return self._spark.read.schema(_EVENT_SCHEMA).json(self._folder.path)


def _extract_error_details(error: Exception) -> dict[str, str | None]:
    """Describe the innermost cause with a Spark error condition, falling back to ``error``."""
    details = {"error_message": f"{type(error).__name__}: {error}"}
    for cause in _iter_causes(error):
        if "getCondition" in dir(cause) and cause.getCondition():
            details = {
                "error_condition": cause.getCondition(),
                "sql_state": cause.getSqlState() or details.get("sql_state"),
                "error_message": cause.getMessage(),
            }
    return details


def _iter_causes(error: BaseException | None) -> Iterator:
    """Iterate over an exception's cause chain, in Python and then in the JVM."""
    while error is not None:
        jvm_error = getattr(error, "java_exception", None) or getattr(
            error, "_origin", None
        )
        if jvm_error is None:
            yield error
        while jvm_error is not None:
            yield jvm_error
            jvm_error = jvm_error.getCause()
        error = error.__cause__
