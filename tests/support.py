"""Helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditframe.sources.schemas import TABLE_SCHEMAS


def create_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string such as ``'a int, b string'``."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table as Parquet; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a folder; omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, nulls first."""
    return sort_rows(
        map(tuple, (result.select(*columns) if columns else result).collect())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples that may contain nulls and lists."""
    return sorted(rows, key=_sort_key)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return True, [_sort_key(item) for item in value]
    return (False, 0) if value is None else (True, value)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every table in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that column names, types and rows match a DuckDB query, ignoring row order."""
    actual = result.toArrow()
    expected = pa.table(connect_duckdb(folder).sql(sql))
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_arrow_rows(actual), _sorted_arrow_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def _normalize_schema(table: pa.Table) -> list[tuple]:
    def normalize_type(dtype: pa.DataType):
        if pa.types.is_struct(dtype):
            return [(field.name, normalize_type(field.type)) for field in dtype]
        return [normalize_type(dtype.value_type)] if pa.types.is_list(dtype) else dtype

    return normalize_type(pa.struct(table.schema))


def _sorted_arrow_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_executed_plan(result: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def measure_shuffle_bytes(result: DataFrame) -> float:
    """Run a query and return its total uncompressed shuffle size in bytes."""
    result.collect()
    plan = result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    sizes = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) ([KMG]?)", plan)
    return sum(float(size) * 1024 ** " KMG".index(unit) for size, unit in sizes)
