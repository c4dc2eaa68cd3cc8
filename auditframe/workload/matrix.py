"""The workload matrix: readings pivoted to one column per employee."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from auditframe.functions.text import is_valid_column_name, quote_name
from auditframe.operators.pivot import dynamic_pivot, pack, pivot, unpivot
from auditframe.sources.scratch import pin
from auditframe.sources.store import Store
from auditframe.workload.feeds import normalise_readings, union_feeds

CONSOLIDATED_TABLE = "workload_consolidated"
MATRIX_ROW_KEYS = ("aspect", "category")


def build_matrix(
    readings: DataFrame,
    row_keys: Sequence[str] = MATRIX_ROW_KEYS,
    agg_func: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Pivot readings to one column per normalized employee name; ``agg_func`` is max, min or sum.

    Readings are scanned once and pre-aggregated; both pivot value discovery and the pivot reuse
    that result. Readings whose employee is not a valid column name still produce a row.
    """
    cells = pin(
        _aggregate_normalised_cells(readings, [*row_keys, "employee"], agg_func)
    )
    return dynamic_pivot(
        cells,
        row_keys,
        "employee",
        agg_func("volume"),
        is_valid_column_name("employee"),
    )


def store_matrix(store: Store, readings: DataFrame) -> DataFrame:
    """Save the maximum-volume matrix. ``category`` is dropped, so aspects may be repeated."""
    return store.save("workload_matrix", build_matrix(readings).drop("category"))


def store_matrix_of_feeds(store: Store, feeds: Iterable[DataFrame]) -> DataFrame:
    """Union separate feed tables by position, and save both the readings and their matrix."""
    return store_matrix(store, store.save(CONSOLIDATED_TABLE, union_feeds(feeds)))


def matrix_to_arrays(matrix: DataFrame) -> DataFrame:
    """Convert a matrix to a fixed schema with parallel ``employees`` and ``volumes`` arrays."""
    packed = pack(matrix, "employees", "volumes")
    return packed.withColumn("volumes", col("volumes").cast("array<bigint>"))


def refresh_matrix(store: Store, table_name: str, readings: DataFrame) -> DataFrame:
    """Merge new readings into a stored maximum-volume matrix, creating it if it does not exist.

    The stored cells already aggregate all earlier readings, and the merge is idempotent.
    A failed refresh leaves the stored matrix unchanged.
    """
    if table_name in store:
        existing_cells = unpivot(store.read(table_name), "employee", "volume")
        readings = readings.select(*existing_cells.columns).union(existing_cells)
    return store.save(table_name, build_matrix(readings))


def unpivot_matrix(matrix: DataFrame, value_column: str = "volume") -> DataFrame:
    """Unpivot a matrix to one row per non-null cell, with an ``employee`` column."""
    cells = unpivot(matrix, "employee", value_column).dropna(subset=[value_column])
    return cells.withColumn(value_column, col(value_column).cast("bigint"))


def build_aspect_report(readings: DataFrame, aspects: Sequence[str]) -> DataFrame:
    """Return the maximum volume per employee and category, with one column per given aspect."""
    pivot_values = [aspect.rstrip(" ").upper() for aspect in aspects]
    aliases = [f"max_{aspect}" for aspect in aspects]
    group_keys = ["employee", "category"]
    cells = _aggregate_normalised_cells(readings, [*group_keys, "aspect"], F.max)
    return pivot(cells, group_keys, "aspect", F.max("volume"), pivot_values, aliases)


def list_pivot_employees(readings: DataFrame) -> DataFrame:
    """Return distinct normalized employees that are valid column names (1 to 128 characters)."""
    employees = normalise_readings(readings.select("employee").distinct())
    return employees.filter(is_valid_column_name("employee")).distinct()


def column_list(readings: DataFrame) -> DataFrame:
    """Return the matrix's employee columns as a bracket-quoted list for use in SQL reports."""
    employees = list_pivot_employees(readings)
    return employees.withColumn("quoted", quote_name("employee")).selectExpr(
        "listagg(quoted, ',') WITHIN GROUP (ORDER BY employee) AS column_list",
        "count(*) AS column_count",
    )


def _aggregate_normalised_cells(
    readings: DataFrame, group_keys: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    """Aggregate readings first, so the expensive text normalization runs on far fewer rows."""
    return normalise_readings(
        readings.groupBy(*group_keys).agg(agg_func("volume").alias("volume"))
    )
