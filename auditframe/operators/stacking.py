"""Helpers for conforming DataFrames to a common schema and unioning them."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select the columns of ``schema`` by name, filling missing ones with a default or null."""
    missing = [name for name in schema.names if name not in df.columns]
    return df.withColumns(
        {name: lit((defaults or {}).get(name)) for name in missing}
    ).to(schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by position, keeping duplicates; column names come from the first."""
    return reduce(DataFrame.union, dfs)


def union_with_schema(schema: StructType, dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by position, applying the names, types and collations of ``schema``."""
    return union_all(df.toDF(*schema.names).to(schema) for df in dfs)
