"""Read input tables from files or a catalog and validate their schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from auditframe.functions.values import literal_array
from auditframe.session import map_concurrently
from auditframe.sources.schemas import TABLE_SCHEMAS

# Types that source systems may use interchangeably. They are cast to the declared type.
_COMPATIBLE_TYPES = (
    (IntegralType,),
    (DecimalType,),
    (StringType, VarcharType, CharType),
    (DateType, TimestampType, TimestampNTZType),
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the schema of input table ``name``, or raise listing every mismatch.

    Reading with the declared schema is not enough: a missing column would be read as nulls, and
    an audit would silently find no candidates.
    """
    expected_schema = TABLE_SCHEMAS[name]
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df if df.schema == expected_schema else df.to(expected_schema)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _COMPATIBLE_TYPES
    )


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of input table ``name`` as they arrive in ``input_dir``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def inline_table(
    spark: SparkSession, rows: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame from a few literal rows, so the optimizer knows it is small."""
    values = literal_array(rows, f"struct<{schema_ddl}>")
    return spark.range(1, numPartitions=1).select(inline(values))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame of nullable columns that the optimizer knows is empty."""
    return spark.range(0).limit(0).select().to(schema)


class Sources:
    """A job's input tables, each loaded and validated on first access.

    Tables are read from ``folder`` unless overridden by keyword with a DataFrame or catalog name::

        Sources(spark, "s3a://bucket/claims", payments="warehouse.reports.payments")
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame | str
    ):
        if unknown_tables := sorted(tables.keys() - TABLE_SCHEMAS.keys()):
            raise ValueError(f"not input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._folder = folder
        self._given = tables
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.open(name)[0]

    def open(self, *names: str) -> list[DataFrame]:
        """Return the named tables, listing their files and reading their schemas concurrently."""
        to_load = [name for name in names if name not in self._opened]
        self._opened.update(
            zip(to_load, map_concurrently(self.spark, self._read, to_load))
        )
        return [self._opened[name] for name in names]

    def _read(self, name: str) -> DataFrame:
        if name in self._given:
            source = self._given[name]
            return check_schema(
                name, self.spark.table(source) if isinstance(source, str) else source
            )
        if self._folder is None:
            raise LookupError(f"no folder or table was given for {name}")
        return check_schema(
            name, self.spark.read.parquet(f"{self._folder}/{name}.parquet")
        )


# Inputs of a built-in query: a directory of ``<name>.parquet`` tables, or a Sources instance.
Inputs = str | Sources


def as_sources(spark: SparkSession, inputs: Inputs, *names: str) -> Sources:
    """Return ``inputs`` as a :class:`Sources`, with the named tables preloaded."""
    sources = inputs if isinstance(inputs, Sources) else Sources(spark, inputs)
    sources.open(*names)
    return sources


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read a single input table and validate its schema."""
    return as_sources(spark, inputs)[name]
