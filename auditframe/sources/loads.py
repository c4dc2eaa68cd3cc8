"""Append, upsert and compaction operations for stored tables."""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from auditframe.operators.joins import broadcast_if_small
from auditframe.operators.numbering import number_rows
from auditframe.sources.scratch import pin
from auditframe.sources.store import Partitions, Table

# A partition is compacted once it contains this many files smaller than 1 MB.
MAX_SMALL_FILES = 32
_SMALL_FILE_BYTES = 1 << 20


def with_load_time(rows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add a literal ``loaded_at`` timestamp (default: now) that is stable across retries."""
    return rows.withColumn("loaded_at", lit(loaded_at or datetime.now(timezone.utc)))


def append_by_position(table: Table, rows: DataFrame) -> None:
    """Append rows, matching columns to the table schema by position rather than by name."""
    table.append(rows.toDF(*table.schema.names))


def largest_id(rows: DataFrame) -> int:
    """Return the largest ``id``, or 0 if there is none."""
    return rows.agg(F.max("id")).first()[0] or 0


def append_with_ids(
    table: Table, rows: DataFrame, columns: Sequence[str], order_by: Sequence[str] = ()
) -> None:
    """Append rows, matched to ``columns`` by position, adding ``id`` and ``loaded_at``.

    IDs are consecutive, follow ``order_by`` and start after the largest existing ID.
    """
    numbered_df, _ = number_rows(
        rows.toDF(*columns), "id", largest_id(table.read()) + 1, order_by
    )
    table.append(with_load_time(numbered_df))


def list_affected_partitions(table: Table, rows: DataFrame) -> list[int | None]:
    """Return the distinct values of the table's partition column in ``rows``."""
    return [value for (value,) in rows.select(table.partition_by).distinct().collect()]


def append_new(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    existing_df: DataFrame | None = None,
    on_append: Callable[[DataFrame], object] | None = None,
    partitions: Partitions = None,
) -> list[int | None]:
    """Deduplicate ``rows`` and append those with new keys; return the input's partition values.

    Rows with the same key must be exact duplicates, and the first key column must be an ID.
    Existing keys are read only from the input's partitions and ID range, and only matching keys
    are shuffled.

    If the stored rows for these keys have already been read, pass them as ``existing_df`` to skip
    that scan. Passing ``partitions`` as well skips a pass over ``rows``. The optional ``on_append``
    callback receives the materialised rows to be appended.
    """
    if existing_df is None or partitions is None:
        stat_exprs = F.min(key[0]), F.max(key[0]), count("*")
        partition_stats = rows.groupBy(table.partition_by).agg(*stat_exprs).collect()
        partitions = [value for value, *_ in partition_stats]
    if not partitions:
        return []
    if to_compact := [
        value
        for value in partitions
        if _count_small_files(table, value) >= MAX_SMALL_FILES
    ]:
        compact(table, to_compact)
    if existing_df is None:
        _, min_ids, max_ids, counts = zip(*partition_stats)
        in_range_df = table.read(partitions).filter(
            col(key[0]).between(min(min_ids), max(max_ids))
        )
        keys_df = broadcast_if_small(rows.select(*key), sum(counts))
        existing_df = broadcast_if_small(
            in_range_df.join(keys_df, list(key), "left_semi"), sum(counts)
        )
    new_df = rows.distinct().join(existing_df, list(key), "left_anti")
    if on_append:
        on_append(new_df := pin(new_df))
    table.append(_rebalance_for_write(table, new_df))
    return list(partitions)


def merge(
    table: Table,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    partitions: Partitions = None,
) -> None:
    """Upsert ``rows``, using ``combine`` to reduce existing and incoming rows to the final result.

    Only the affected partitions are read and rewritten, so the partition column must be part of,
    or derived from, the key that ``combine`` groups by. Pass ``partitions``, if already known, to
    skip a pass over ``rows``.
    """
    if partitions := (
        list_affected_partitions(table, rows) if partitions is None else partitions
    ):
        union_df = table.read(partitions).unionByName(rows, allowMissingColumns=True)
        table.overwrite_partitions(_rebalance_for_write(table, combine(union_df)))


def compact(table: Table, partitions: Partitions = None) -> None:
    """Compact small files into evenly sized ones."""
    if table.partition_by:
        table.overwrite_partitions(_rebalance_for_write(table, table.read(partitions)))
    else:
        table.overwrite(table.read().hint("rebalance"))


def _count_small_files(table: Table, partition: int | None) -> int:
    sizes = table.store.folder.sizes(table.folder_of(partition))
    return sum(size < _SMALL_FILE_BYTES for size in sizes)


def _rebalance_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Coalesce small partitions and split large ones, so tasks don't write to every partition."""
    return rows.hint("rebalance", table.partition_by)
