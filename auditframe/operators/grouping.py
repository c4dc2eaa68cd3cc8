"""Counting, ranking and selecting rows within groups.

These operators reduce each input partition before the shuffle, so they handle groups of any size.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    row_number,
    zeroifnull,
)

Keys = Sequence[Column | str]


def count_by_group(rows: DataFrame, keys: Keys, name: str = "rows") -> DataFrame:
    """Count the rows in each group, treating null as a regular key value."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``."""
    return count_by_group(rows, rows.columns, "copies")


def find_oversized_groups(
    rows: DataFrame, keys: Keys, max_rows: int, name: str = "rows"
) -> DataFrame:
    """Return groups with more than ``max_rows`` rows. Pass 1 to find duplicate keys."""
    return count_by_group(rows, keys, name).filter(col(name) > max_rows)


def count_by_label(column: str, labels: Iterable[str]) -> list[Column]:
    """Return one conditional count expression per label, aliased to that label."""
    value = col(column)
    return [count_if(value == label).alias(label) for label in labels]


def sum_tables_by_key(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by key across several tables, treating missing values as 0.

    This replaces per-table aggregation and a full outer join with a single shuffle.
    """
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*sum_exprs)


def top_n(
    rows: DataFrame,
    partition_by: Keys,
    order_by: Keys,
    n: int,
    quota: Column | None = None,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank, or fewer where ``quota`` is lower.

    Spark applies a window group limit before the shuffle only for a constant limit (up to 1000 by
    default), so a per-group quota still requires its maximum value to be passed as ``n``.
    """
    ranked = rows.withColumn(name, rank_within(partition_by, order_by)).filter(
        col(name) <= n
    )
    return ranked if quota is None else ranked.filter(col(name) <= quota)


def rank_within(partition_by: Keys, order_by: Keys) -> Column:
    """Number each group's rows from 1. Without a rank filter, use only on bounded-size groups."""
    return row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, ranking nulls last."""
    sort_keys = [desc_nulls_last(name) for name in version]
    return top_n(rows, key, sort_keys, 1, name="_age").drop("_age")
