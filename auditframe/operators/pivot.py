"""Dynamic pivots that support arbitrary characters in column names."""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline_outer

from auditframe.functions.text import MAX_NAME_LENGTH
from auditframe.functions.values import literal_array

# Each pivoted column stores its pivot key in its metadata, which is preserved in Parquet.
_KEY = "pivot_key"


class TooManyColumnsError(ValueError):
    """Raised when the number of distinct pivot keys exceeds the column limit."""


def dynamic_pivot(
    df: DataFrame,
    group: Sequence[str],
    key: str,
    agg_expr: Column,
    key_filter: Column | None = None,
) -> DataFrame:
    """Pivot an aggregate into one column per distinct value of ``key``, in code point order.

    Null keys and keys that fail ``key_filter`` get no column, but their groups still get a row.
    Only the distinct keys are collected, and ``spark.sql.pivotMaxValues`` limits their number.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    keys_df = (
        (df if key_filter is None else df.filter(key_filter))
        .select(key)
        .dropna()
        .distinct()
    )
    keys = sorted(value for (value,) in keys_df.take(limit + 1))
    if len(keys) > limit:
        raise TooManyColumnsError(
            f"{key} has over {limit} values: keep the long form or raise spark.sql.pivotMaxValues"
        )
    return pivot(df, group, key, agg_expr, keys)


def pivot(
    df: DataFrame,
    group: Sequence[str],
    key: str,
    agg_expr: Column,
    keys: Sequence[str],
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot an aggregate on the given ``keys``, naming the columns after ``labels`` or the keys."""
    if not keys:
        return df.select(*group).distinct()
    names = _disambiguate_names(
        [*group, *(labels or map(_fallback_column_name, keys))]
    )[len(group) :]
    temp_names = [f"_{position}" for position in range(len(keys))]
    pivoted_df = (
        df.groupBy(*group)
        .pivot(key, list(keys))
        .agg(agg_expr)
        .toDF(*group, *temp_names)
    )
    value_columns = (
        col(temp_name).alias(name, metadata={_KEY: pivot_key})
        for temp_name, name, pivot_key in zip(temp_names, names, keys)
    )
    return pivoted_df.select(*group, *value_columns)


def _fallback_column_name(key: str) -> str:
    """Return ``key`` as a column name, truncated if too long or as a placeholder if empty."""
    return (
        f"{key[: MAX_NAME_LENGTH // 2]}…"
        if len(key) > MAX_NAME_LENGTH
        else key or "(blank)"
    )


def _disambiguate_names(labels: Sequence[str]) -> list[str]:
    """Add a numeric suffix to duplicate labels, comparing case-insensitively as Spark does."""
    names, seen = [], set()
    for label in labels:
        variants = chain([label], (f"{label} ({suffix})" for suffix in count(2)))
        name = next(
            variant for variant in variants if _normalise_case(variant) not in seen
        )
        names.append(name)
        seen.add(_normalise_case(name))
    return names


def _normalise_case(name: str) -> str:
    return "".join(char.upper()[0].lower()[0] for char in name)


def pack(pivoted_df: DataFrame, keys_column: str, values_column: str) -> DataFrame:
    """Pack pivoted columns into a fixed schema: an array of keys and an array of values."""
    group = [field.name for field in pivoted_df.schema if _KEY not in field.metadata]
    pivot_keys = [
        field.metadata[_KEY] for field in pivoted_df.schema if _KEY in field.metadata
    ]
    temp_names = [f"_{position}" for position in range(len(pivot_keys))]
    return pivoted_df.toDF(*group, *temp_names).select(
        *group,
        literal_array(pivot_keys, "string").alias(keys_column),
        expr(f"array({', '.join(temp_names)})").alias(values_column),
    )


def unpivot(pivoted_df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Unpivot to one row per value, including nulls. With no pivoted columns, the key is null."""
    packed_df = pack(pivoted_df, key, value_column)
    return packed_df.select(
        *packed_df.columns[:-2], inline_outer(arrays_zip(key, value_column))
    )
