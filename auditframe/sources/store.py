"""Output tables stored as plain Parquet directories and managed through Spark's writer.

Any Parquet reader can open them. Use one writer per table at a time, and re-read after each write.
"""

import time
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DataType, StructType

from auditframe.sources.files import Folder
from auditframe.sources.schemas import extend_schema
from auditframe.sources.scratch import new_scratch_path
from auditframe.sources.tables import empty_table

# Partition column values; ``None`` instead of a collection selects the whole table.
Partitions = Collection[int | None] | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableSpec(NamedTuple):
    """A table's name, schema and optional integer partition column."""

    name: str
    schema: StructType
    partition_by: str | None = None


class Table:
    """A Parquet table in a store. Reads return an empty DataFrame until the first write."""

    def __init__(self, store: "Store", spec: TableSpec):
        if not spec.name.isidentifier() or spec.name.startswith("_"):
            raise ValueError(f"{spec.name!r} cannot name a table")
        self.store = store
        self.name = spec.name
        self.partition_by = spec.partition_by
        self.schema = spec.schema.toNullable()
        self.path = f"{store.path}/{spec.name}"

    def folder_of(self, partition: int | None) -> str:
        """Return a partition's directory, relative to the store root."""
        value = _NULL_PARTITION if partition is None else partition
        return f"{self.name}/{self.partition_by}={value}"

    def partitions(self) -> set[int | None]:
        """Return the partition values that have a directory, including truncated partitions."""
        entries = self.store.folder.names(self.name)
        values = (entry.partition("=")[2] for entry in entries if "=" in entry)
        return {None if value == _NULL_PARTITION else int(value) for value in values}

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read with the declared schema, listing files only in the requested partitions."""
        if partitions is None:
            folders = [self.name] if self.name in self.store else []
        else:
            folders = [
                self.folder_of(value) for value in self.partitions() & set(partitions)
            ]
        if not folders:
            return self._nothing()
        reader = self.store.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.store.path}/{folder}" for folder in folders))
        return df.to(self.schema) if self.partition_by else df

    def append(self, df: DataFrame) -> None:
        """Append ``df`` by column name. Missing columns are null; extra columns raise an error."""
        self._writer(df).parquet(self.path, "append", self.partition_by)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from this table.

        Data is written to a staging directory and published by rename, so a failed write leaves
        the table unchanged. The previous version is archived under the store's ``_replaced``.
        """
        writer = self._writer(df)
        folder = self.store.folder
        with folder.workspace() as staging_dir:
            writer.parquet(
                f"{folder.path}/{staging_dir}", partitionBy=self.partition_by
            )
            self.store.replace(self.name, staging_dir)

    def reset(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._writer(self._nothing()).parquet(self.path, "overwrite", self.partition_by)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which may be derived from this table."""
        self._writer(df, "dynamic").parquet(self.path, "overwrite", self.partition_by)

    def clear(self, partitions: Collection[int | None]) -> None:
        """Truncate the given partitions if they exist. A dynamic overwrite cannot do this."""
        for value in self.partitions() & set(partitions):
            self.claim()
            empty_df = self._nothing().drop(self.partition_by)
            empty_df.write.parquet(
                f"{self.store.path}/{self.folder_of(value)}", "overwrite"
            )

    def with_columns(self, **columns: DataType) -> "Table":
        """Extend the schema without rewriting files. New columns are null for existing rows."""
        added = {
            name: dtype
            for name, dtype in columns.items()
            if name not in self.schema.names
        }
        return Table(
            self.store,
            TableSpec(
                self.name, extend_schema(self.schema, **added), self.partition_by
            ),
        )

    def claim(self) -> None:
        """Write an ownership marker; reject unmanaged directories so a bad path loses no data."""
        if not self.store.folder.exists(marker_path := f"_own/{self.name}"):
            if self.name in self.store:
                raise FileExistsError(f"{self.path} holds something else")
            self.store.folder.create_text(marker_path, "")

    def _nothing(self) -> DataFrame:
        return empty_table(self.store.spark, self.schema)

    def _writer(self, df: DataFrame, overwrite_mode: str = "static") -> DataFrameWriter:
        if unknown_columns := sorted(set(df.columns) - set(self.schema.names)):
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")
        self.claim()
        return df.to(self.schema).write.option("partitionOverwriteMode", overwrite_mode)


class Store:
    """A collection of output tables under one root path, by default a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "store"))
        self.path = self.folder.path

    def __contains__(self, name: str) -> bool:
        self._fill_vacancy(name)
        return self.folder.exists(name)

    def replace(self, name: str, staging_dir: str) -> None:
        """Publish a fully written ``staging_dir`` as table ``name``, archiving the old version."""
        for source, target in ((staging_dir, f"_next/{name}"), (f"_next/{name}", name)):
            if self.folder.exists(target):
                self.folder.publish(target, f"_replaced/{name}/{time.time_ns()}")
            self._move(source, target)

    def _fill_vacancy(self, name: str) -> None:
        """Complete a swap interrupted between archiving the old table and publishing the new."""
        if not self.folder.exists(name) and self.folder.exists(f"_next/{name}"):
            self._move(f"_next/{name}", name)

    def _move(self, source: str, target: str) -> None:
        """Rename a directory, tolerating a concurrent job having already done the same rename."""
        try:
            self.folder.publish(source, target)
        except FileExistsError:
            if self.folder.exists(source):
                raise

    def table(self, spec: TableSpec | str) -> Table:
        """Open a table from its spec, or by name with schema and partitioning inferred."""
        self._fill_vacancy(spec if isinstance(spec, str) else spec.name)
        if isinstance(spec, str):
            df = self.spark.read.parquet(f"{self.path}/{spec}", mergeSchema=True)
            keys = (
                entry.partition("=")[0]
                for entry in self.folder.names(spec)
                if "=" in entry
            )
            spec = TableSpec(spec, df.schema, next(keys, None))
        return Table(self, spec)

    def read(self, spec: TableSpec | str) -> DataFrame:
        """Read a whole table."""
        return self.table(spec).read()

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite table ``name`` with ``df`` and return the stored data."""
        table = self.table(TableSpec(name, df.schema, partition_by))
        table.overwrite(df)
        return table.read()
