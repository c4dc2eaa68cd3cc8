"""Streaming jobs that maintain the workload cells and the job log.

Both use only min and max aggregates, so they tolerate out-of-order and duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.streaming import StreamingQuery

from auditframe.functions.text import is_valid_column_name
from auditframe.joblog.reports import to_partial_runs, merge_partial_runs
from auditframe.sources.loads import merge
from auditframe.sources.schemas import BIGINT, INT, TEXT, TIME, schema
from auditframe.sources.store import TableSpec, Store
from auditframe.streaming.runner import Blocks, start_foreach_batch
from auditframe.workload.feeds import consolidate, normalise_readings

_CELL_FIELDS = dict.fromkeys(("aspect", "category", "employee"), TEXT)
_TIME_FIELDS = dict.fromkeys(
    ("start_time", "middle_time", "end_time", "error_time"), TIME
)
_CELL_BLOCKS = 8

WORKLOAD_CELLS = TableSpec(
    "workload_cells",
    schema(**_CELL_FIELDS, volume=BIGINT, last_loaded_at=TIME, block=INT),
    "block",
)
RUNS = TableSpec(
    "runs",
    schema(run_id=BIGINT, job_name=TEXT, **_TIME_FIELDS, outcome=TEXT, block=INT),
    "block",
)


def track_workload(
    feeds: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the maximum volume and latest load time for each cell of the workload matrix."""
    block_col = pmod(F.hash("employee"), _CELL_BLOCKS).alias("block")
    readings = (
        normalise_readings(consolidate(feeds, "loaded_at"))
        .filter(is_valid_column_name("employee"))
        .select(
            *_CELL_FIELDS, "volume", col("loaded_at").alias("last_loaded_at"), block_col
        )
    )

    def aggregate_cells(cells: DataFrame) -> DataFrame:
        max_exprs = [F.max(name).alias(name) for name in ("volume", "last_loaded_at")]
        return cells.groupBy(*_CELL_FIELDS, "block").agg(*max_exprs)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge(store.table(WORKLOAD_CELLS), batch_df, aggregate_cells)

    return start_foreach_batch(
        readings, store, WORKLOAD_CELLS.name, process_batch, every
    )


def track_runs(
    events: DataFrame, store: Store, every: str | None = None, blocks: Blocks = Blocks()
) -> StreamingQuery:
    """Upsert each run's timestamps and current outcome, partitioned by run ID block."""
    blocks.settle(store, RUNS.name)

    def add_block_column(runs: DataFrame) -> DataFrame:
        return runs.withColumn("block", blocks.of("run_id"))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge(
            store.table(RUNS),
            batch_df,
            lambda runs: add_block_column(merge_partial_runs(runs)),
        )

    return start_foreach_batch(
        add_block_column(to_partial_runs(events)),
        store,
        RUNS.name,
        process_batch,
        every,
    )
