"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. Here, large groups are instead split into
slices by a distributed sort. Each slice is aggregated in its own window and merged with the
aggregates of the preceding slices. Those stay in a DataFrame, so nothing is collected.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from auditframe.operators.grouping import find_oversized_groups
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.sources.scratch import write_through

SLICE_ROWS = 100_000


class RunningAggregate(NamedTuple):
    """An ``aggregate`` of a ``value``, with a null-safe ``merge`` for two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_count() -> RunningAggregate:
    """Count the preceding rows, giving a 0-based index within the group."""
    return running_sum(lit(1))


def running_sum(value: Column | str) -> RunningAggregate:
    """Sum the preceding values; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_xor(value: Column | str) -> RunningAggregate:
    """Compute the bitwise XOR of the preceding values; 0 if there are none."""
    return RunningAggregate(
        value,
        bit_xor,
        lambda left, right: zeroifnull(left).bitwiseXOR(zeroifnull(right)),
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Compute the maximum of the preceding values; null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add the named running aggregates within each group, excluding the current row.

    A step may reference the results of earlier steps. Null is a valid group key and sorts first;
    the order of tied rows is undefined. Null values are ignored. ``rows`` is read more than once,
    so it should be a stored table or a cheap view of one.
    """
    large_keys_df = write_through(
        find_oversized_groups(rows, group, SLICE_ROWS, "_size").drop("_size")
    )
    if not (large_group_count := large_keys_df.count()):
        return _scan_by_windows(rows, group, order_by, steps)
    large_keys_df = broadcast_if_small(large_keys_df, large_group_count)
    small_groups_df, large_groups_df = (
        lookup(rows, large_keys_df, group, how, null_is_key=True)
        for how in ("left_anti", "left_semi")
    )
    return _scan_by_windows(small_groups_df, group, order_by, steps).unionByName(
        _scan_by_slices(large_groups_df, group, order_by, steps)
    )


def _preceding_rows_window(group: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _scan_by_windows(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[Mapping[str, RunningAggregate]],
    get_initial_value: Callable[[str], Column] = lambda name: lit(None),
) -> DataFrame:
    window = _preceding_rows_window(group, order_by)
    for step in steps:
        rows = rows.withColumns(
            {
                name: agg.merge(
                    get_initial_value(name), agg.aggregate(agg.value).over(window)
                )
                for name, agg in step.items()
            }
        )
    return rows


def _scan_by_slices(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[Mapping[str, RunningAggregate]],
) -> DataFrame:
    # Break ties by source partition ID so the sort can distribute rows with identical sort keys.
    sorted_df = rows.withColumn("_place", spark_partition_id()).orderBy(
        *group, *order_by, "_place"
    )
    indexed_df = write_through(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    rows = indexed_df.withColumn("_slice", expr(f"_place DIV {SLICE_ROWS}"))
    slice_keys = [*group, "_slice"]
    window = _preceding_rows_window(group, ["_slice"])
    for step in steps:
        slice_aggs = (
            agg.aggregate(agg.value).alias(name) for name, agg in step.items()
        )
        prefix_aggs = (
            agg.aggregate(name).over(window).alias(name) for name, agg in step.items()
        )
        prefix_df = (
            rows.groupBy(*slice_keys)
            .agg(*slice_aggs)
            .select(*slice_keys, struct(*prefix_aggs).alias("_carried"))
        )
        rows = lookup(rows, prefix_df, slice_keys, null_is_key=True)
        rows = _scan_by_windows(
            rows, slice_keys, ["_place"], [step], col("_carried").getField
        )
        rows = rows.drop("_carried")
    return rows.drop("_place", "_slice")
