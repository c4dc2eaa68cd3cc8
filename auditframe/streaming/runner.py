"""Helpers for writing a stream to output tables in micro-batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, shiftright
from pyspark.sql.streaming import StreamingQuery

from auditframe.sources.store import Store


class Blocks(NamedTuple):
    """Partitioning scheme for tables that are looked up by ID rather than by month.

    ``2 ** bits`` consecutive IDs share a block, so a batch of recent IDs touches few partitions.
    Choose a block size close to the batch size. Block numbers wrap around at ``count``, which caps
    the number of partition directories.
    """

    bits: int = 12
    count: int = 1_024

    def of(self, id_column: str) -> Column:
        """Return the block number expression for an ID column."""
        return pmod(shiftright(id_column, self.bits), self.count).cast("int")

    def settle(self, store: Store, name: str) -> None:
        """Save a stream's partitioning on first start, and raise if it differs on restart."""
        config_path = f"_streams/{name}.blocks"
        if not store.folder.exists(config_path):
            store.folder.create_text(config_path, repr(self))
        if (stored_config := store.folder.read_text(config_path)) != repr(self):
            raise ValueError(f"{name} is stored in {stored_config}, not {self}")


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that caches each micro-batch and passes it, with its ID, to ``process_batch``.

    ``every`` is a trigger interval such as ``'10 minutes'``; without it, the query processes all
    available data and stops. It is checkpointed in the store under ``name`` and resumes on restart.
    Spark replays interrupted batches, so ``process_batch`` must be idempotent and complete any
    partial writes.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_cached_batch)
        .option("checkpointLocation", f"{store.path}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
