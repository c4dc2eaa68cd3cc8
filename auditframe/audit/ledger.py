"""Storage for the audit's sample, summary and run log."""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from auditframe.functions.text import normalize_columns
from auditframe.functions.values import total
from auditframe.joblog.events import COMMITTED, REJECTED, RunLog
from auditframe.operators.grouping import sum_tables_by_key
from auditframe.operators.numbering import number_rows
from auditframe.operators.stacking import union_all
from auditframe.plans.policy import CAP, STAGES
from auditframe.session import map_concurrently
from auditframe.sources.loads import largest_id, with_load_time
from auditframe.sources.schemas import (
    BIGINT,
    INT,
    MONEY,
    TABLE_SCHEMAS,
    TEXT,
    extend_schema,
)
from auditframe.sources.scratch import pin
from auditframe.sources.store import TableSpec, Store, Table
from auditframe.sources.tables import Sources

SAMPLE, SUMMARY = OUTPUTS = ("audit_history", "summary_history")

# New rows also record their run id and sampling metadata; these columns are null in imported rows.
_SCHEMAS = {
    SAMPLE: extend_schema(
        TABLE_SCHEMAS[SAMPLE],
        stage=TEXT,
        draw_no=INT,
        turn=INT,
        candidate_id=BIGINT,
        run_id=BIGINT,
    ),
    SUMMARY: extend_schema(TABLE_SCHEMAS[SUMMARY], run_id=BIGINT),
}
_DECIMAL_SAMPLE_SCHEMA = extend_schema(
    _SCHEMAS[SAMPLE], requested_amount=MONEY, amount_text=TEXT, verdict=TEXT
)


def with_total_cases(summaries: DataFrame) -> DataFrame:
    """Add ``total_cases``, the sum of the stage count columns; null if any of them is null."""
    return summaries.withColumn(
        "total_cases", total(s for s in STAGES if s in summaries.columns)
    )


@dataclass(frozen=True)
class CapCheckResult:
    """Result of the cap check over the stored and incoming sample rows combined."""

    new_rows: int
    largest_count: int
    groups_over_cap: int

    @property
    def outcome(self) -> str:
        """``'rejected'`` if any employee-month is over the cap, else ``'committed'``."""
        return REJECTED if self.groups_over_cap else COMMITTED


def compute_cap_usage(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the ``stored_rows`` and sum the incoming ``new_rows`` per employee-month.

    Employee keys are normalized, and a null period or employee is grouped like any other value.
    """
    keys = ["period", *normalize_columns("employee")]
    stored_rows = stored.select(*keys, lit(1).alias("stored_rows"))
    return sum_tables_by_key(
        [stored_rows, incoming.select(*keys, "new_rows")], ["period", "employee"]
    )


def check_cap(stored: DataFrame, sample: DataFrame, cap: int = CAP) -> CapCheckResult:
    """Check a new sample against the cap. A rerun passes too, if no employee-month exceeds it."""
    usage = compute_cap_usage(stored, sample.withColumn("new_rows", lit(1)))
    count = col("stored_rows") + col("new_rows")
    totals = usage.agg(F.sum("new_rows"), F.max(count), count_if(count > cap))
    return CapCheckResult(*(value or 0 for value in totals.first()))


@dataclass(frozen=True)
class _CommitMarker:
    """Records that both outputs of a commit are fully written to the ``staged`` directory."""

    number: int = 0
    staged: str = ""
    emptied: Mapping[str, list[int | None]] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)
    decimal_amounts: bool = False

    def file(self, extension: str) -> str:
        """Return the path of the marker (``json``) or of its completion flag (``done``)."""
        return f"_commits/{self.number:08d}.{extension}"


class Ledger:
    """Both audit outputs, committed together atomically, and the log of the runs that wrote them.

    The outputs are Parquet tables partitioned by period. A commit stages the affected partitions,
    writes a commit marker, and only then applies them to the tables. A failure before the marker
    leaves the tables unchanged; after the marker, the next write first completes the pending commit.

    Opening a path without a ledger is an error: an audit run against a mistyped path would find no
    history, and so bypass the cap check.
    """

    def __init__(self, spark: SparkSession, path: str | None, create: bool = False):
        self.store = Store(spark, path)
        self.log = RunLog(spark, f"{self.store.path}/run_events")
        if not self._marker().number:
            if not create:
                raise FileNotFoundError(f"there is no ledger at {path}")
            self._change(_CommitMarker())

    @classmethod
    def create(cls, spark: SparkSession, path: str | None = None) -> "Ledger":
        """Open a ledger, creating an empty one if missing. Without a path, create a scratch one."""
        return cls(spark, path, create=True)

    @classmethod
    def working_copy(cls, sources: Sources) -> "Ledger":
        """Return a scratch ledger holding a copy of the history tables, for trial runs."""
        ledger = cls.create(sources.spark)
        ledger.import_history(*sources.open(*OUTPUTS))
        return ledger

    def outputs(self) -> tuple[DataFrame, DataFrame]:
        """Return the sample and the summary. They go stale after a commit, so read them again."""
        marker = self._marker()
        return self._read(SAMPLE, marker), with_total_cases(self._read(SUMMARY, marker))

    def as_inputs(self) -> dict[str, DataFrame]:
        """Return the outputs and the run log as input tables for :class:`Sources`."""
        tables = {
            name: df.to(TABLE_SCHEMAS[name])
            for name, df in zip(OUTPUTS, self.outputs())
        }
        return {**tables, "run_events": self.log.events()}

    def row_counts(self, *keys: str) -> DataFrame:
        """Count ``sample_rows`` and ``summary_rows``, overall or by period and normalized employee."""
        indicator_dfs = [
            df.select("period", *normalize_columns("employee")).select(
                *keys, lit(1).alias(name)
            )
            for name, df in zip(("sample_rows", "summary_rows"), self.outputs())
        ]
        return sum_tables_by_key(indicator_dfs, keys)

    def periods(self) -> set[int]:
        """Return the periods that have rows in either output."""
        periods_df = (
            union_all(df.select("period") for df in self.outputs()).dropna().distinct()
        )
        return {period for (period,) in periods_df.collect()}

    def import_history(self, sample: DataFrame, summary: DataFrame) -> None:
        """Load earlier audit results into an empty ledger, preserving their ids and load times."""
        marker = self._finished()
        if any(
            name in self.store and not self._read(name, marker).isEmpty()
            for name in OUTPUTS
        ):
            raise ValueError(f"{self.store.path} already holds audits")
        self._change(_CommitMarker(marker.number), {SAMPLE: sample, SUMMARY: summary})

    def publish(
        self,
        sample: DataFrame,
        summary: DataFrame,
        cap: int = CAP,
        run_id: int | None = None,
        replace_periods: Collection[int] = (),
    ) -> CapCheckResult:
        """Append a sample and its summary, unless any employee-month would exceed the cap.

        Stored rows in ``replace_periods`` are deleted in the same commit, even if the cap check fails.
        If another job commits between the check and the write, this one fails and stores nothing.
        """
        marker = self._finished()
        table = self._table(SAMPLE, marker)

        def pin_and_check_sample() -> tuple[DataFrame, CapCheckResult]:
            df = pin(sample)
            return df, check_cap(
                table.read(table.partitions() - set(replace_periods)), df, cap
            )

        steps = (
            pin_and_check_sample,
            partial(pin, summary),
            partial(self._with_last_ids, marker),
        )
        results = map_concurrently(self.store.spark, lambda step: step(), steps)
        (sample, cap_check), summary, marker = results
        if cap_check.outcome == COMMITTED:
            self._append(
                marker, {SAMPLE: sample, SUMMARY: summary}, run_id, replace_periods
            )
        elif replace_periods:
            self._change(marker, dropped=replace_periods)
        return cap_check

    def reload(self, sample: DataFrame, summary: DataFrame) -> None:
        """Append archived rows with new ids and a new load time, skipping the cap check."""
        self._append(self._finished(), {SAMPLE: sample, SUMMARY: summary})

    def delete_period(self, period: int) -> None:
        """Delete one period from both outputs, without rewriting any other partition."""
        self._change(self._with_last_ids(self._finished()), dropped=[period])

    def reset(self) -> None:
        """Truncate both outputs and restart their ids at 1."""
        marker = self._finished()
        periods = set().union(
            *(self._table(name, marker).partitions() for name in OUTPUTS)
        )
        self._change(_CommitMarker(marker.number), dropped=periods)

    def convert_amounts(self, convert: Callable[[DataFrame], DataFrame]) -> None:
        """Migrate the sample to decimal amounts. Later audits write the migrated schema too."""
        marker = self._finished()
        table = self._table(SAMPLE, marker)
        converted = {SAMPLE: convert(table.read())}
        periods = table.partitions()
        self._change(
            replace(marker, decimal_amounts=True), converted, periods, [SAMPLE]
        )

    def _append(
        self,
        marker: _CommitMarker,
        incoming: Mapping[str, DataFrame],
        run_id: int | None = None,
        dropped: Collection[int] = (),
    ) -> None:
        last_ids = dict(self._with_last_ids(marker).last_ids)
        now = datetime.now(timezone.utc)

        def prepare_batch(name: str) -> DataFrame:
            df, count = number_rows(incoming[name], "id", last_ids[name] + 1)
            last_ids[name] += count
            return (
                with_load_time(df, now)
                .withColumn("run_id", lit(run_id))
                .drop("total_cases")
            )

        batches = dict(
            zip(OUTPUTS, map_concurrently(self.store.spark, prepare_batch, OUTPUTS))
        )
        self._change(replace(marker, last_ids=last_ids), batches, dropped)

    def _with_last_ids(self, marker: _CommitMarker) -> _CommitMarker:
        """Add the id high-water marks to the marker, so that ids of deleted rows are not reused."""
        if marker.last_ids:
            return marker
        max_ids = map_concurrently(self.store.spark, largest_id, self.outputs())
        return replace(marker, last_ids=dict(zip(OUTPUTS, max_ids)))

    def _change(
        self,
        base_marker: _CommitMarker,
        batches: Mapping[str, DataFrame] | None = None,
        dropped: Collection[int | None] = (),
        outputs: Collection[str] = OUTPUTS,
    ) -> None:
        """Atomically delete the stored rows of the ``dropped`` periods and append ``batches``."""
        with self.store.folder.workspace() as workspace:
            marker = replace(
                base_marker, number=base_marker.number + 1, staged=workspace
            )

            def stage_output(name: str) -> list[int | None]:
                table = self._table(name, marker)
                staged = self._staged(name, marker)
                table.claim()
                if batches:
                    self._stage(staged, batches[name])
                if periods_to_merge := (staged.partitions() & table.partitions()) - set(
                    dropped
                ):
                    staged.append(table.read(periods_to_merge))
                return list((table.partitions() & set(dropped)) - staged.partitions())

            periods_to_clear = map_concurrently(self.store.spark, stage_output, outputs)
            marker = replace(marker, emptied=dict(zip(outputs, periods_to_clear)))
            self.store.folder.create_text(
                marker.file("json"), json.dumps(asdict(marker))
            )
            self._finished()

    def _stage(self, staged: Table, df: DataFrame) -> None:
        staged.append(df)

    def _finished(self) -> _CommitMarker:
        """Apply the latest commit to the tables and return its marker. This is idempotent."""
        marker, folder = self._marker(), self.store.folder
        if folder.exists(marker.file("done")):
            return marker
        for name, periods_to_clear in marker.emptied.items():
            table = self._table(name, marker)
            staged = self._staged(name, marker)
            if periods_to_clear and table.partitions() <= set(periods_to_clear):
                table.reset()
            table.clear(periods_to_clear)
            for partition_dir in map(
                table.folder_of, staged.partitions() - table.partitions()
            ):
                folder.publish(f"{marker.staged}/{partition_dir}", partition_dir)
            if staged.partitions():
                table.overwrite_partitions(staged.read())
        folder.create_text(marker.file("done"), "")
        return marker

    def _read(self, name: str, marker: _CommitMarker) -> DataFrame:
        table = self._table(name, marker)
        if self.store.folder.exists(marker.file("done")):
            return table.read()
        staged = self._staged(name, marker)
        unchanged = (
            table.partitions() - staged.partitions() - set(marker.emptied.get(name, ()))
        )
        return table.read(unchanged).union(staged.read())

    def _marker(self) -> _CommitMarker:
        folder = self.store.folder
        if files := [
            name for name in folder.names("_commits") if name.endswith(".json")
        ]:
            return _CommitMarker(
                **json.loads(folder.read_text(f"_commits/{files[-1]}"))
            )
        return _CommitMarker()

    def _table(
        self, name: str, marker: _CommitMarker, store: Store | None = None
    ) -> Table:
        schema = (
            _DECIMAL_SAMPLE_SCHEMA
            if name == SAMPLE and marker.decimal_amounts
            else _SCHEMAS[name]
        )
        return (store or self.store).table(TableSpec(name, schema, "period"))

    def _staged(self, name: str, marker: _CommitMarker) -> Table:
        staging_store = Store(self.store.spark, f"{self.store.path}/{marker.staged}")
        return self._table(name, marker, staging_store)
