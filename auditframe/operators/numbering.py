"""Consecutive row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from auditframe.functions.values import literal_array
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.sources.scratch import pin

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def number_rows(
    rows: DataFrame, name: str, start: int = 1, order_by: Sequence[Column | str] = ()
) -> tuple[DataFrame, int]:
    """Add consecutive bigint row numbers from ``start``; return the result and its row count.

    The rows are materialised, and each partition is offset by the size of the preceding ones, so
    only one count per partition is collected. Ties on ``order_by`` are broken by source partition
    ID, which lets the sort distribute even a single hot key.
    """
    if order_by:
        tagged_df = rows.withColumn("_origin", spark_partition_id())
        rows = tagged_df.orderBy(*order_by, "_origin").drop("_origin")
    rows = pin(rows)
    counts = dict(rows.groupBy(spark_partition_id()).count().collect())
    preceding_counts = (
        counts.get(partition, 0) for partition in range(max(counts, default=0))
    )
    offsets = literal_array(accumulate(preceding_counts, initial=start), "bigint")
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return rows.withColumn(name, offsets[spark_partition_id()] + position), sum(
        counts.values()
    )


def number_within(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, for groups too large for one task."""
    numbered_df, _ = number_rows(rows, name, order_by=[*group, *order_by])
    offsets_df = pin(
        numbered_df.groupBy(*group).agg((F.min(name) - 1).alias("_before"))
    )
    joined_df = lookup(
        numbered_df,
        broadcast_if_small(offsets_df, offsets_df.count()),
        group,
        null_is_key=True,
    )
    return joined_df.withColumn(name, col(name) - col("_before")).drop("_before")
