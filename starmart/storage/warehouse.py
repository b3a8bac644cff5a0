"""A file-based warehouse with four layers, each backed by a database in the Spark catalog."""

from __future__ import annotations

import atexit
from collections.abc import Iterator, Mapping
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import quoted_name, sql_literal
from starmart.runtime.folders import Folder
from starmart.runtime.scratch import create_scratch_folder
from starmart.sources.frames import create_empty_dataframe
from starmart.storage import catalog
from starmart.storage.tables import StoredTable


class Layer(Mapping[str, DataFrame]):
    """A namespace of tables and views, exposed as a mapping from name to DataFrame.

    If the layer's database does not exist, opening the layer creates it and registers any tables
    already in the folder, so sessions without a persistent metastore can also find them.
    """

    def __init__(self, spark: SparkSession, database: str, path: str):
        self.spark = spark
        self.database = quoted_name(database)
        self._folder = Folder(spark, path)
        self.path = self._folder.address
        if not spark.catalog.databaseExists(self.database):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_literal(self.path)}"
            )
            self._register_stored_tables()
        elif (
            location := spark.catalog.getDatabase(self.database).locationUri
        ) != self.path:
            raise ValueError(
                f"The database {database} belongs to {location}; use another prefix"
            )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view in this layer."""
        return f"{self.database}.{quoted_name(name)}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, self.qualified(name), f"{self.path}/{name}")

    def create_table(
        self, name: str, schema: str, *, replace: bool = False
    ) -> StoredTable:
        """Create an empty table. An existing table is kept unless `replace` is set."""
        table = self.table(name)
        if replace or not table.exists():
            table.replace(create_empty_dataframe(self.spark, schema))
        return table

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a non-materialized view."""
        catalog.register_view(self.spark, self.qualified(name), query)

    def unused_folders(self) -> list[str]:
        """Return the data folders in this layer that no current table version references."""
        tables = map(self.table, self._folder.names())
        return [
            folder for table in tables for folder in table.versions.unused_folders()
        ]

    def __contains__(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return self.spark.table(self.qualified(name))

    def __iter__(self) -> Iterator[str]:
        entries = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        names = (entry.tableName for entry in entries if not entry.isTemporary)
        return (name for name in names if catalog.HELPER_SEPARATOR not in name)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _register_stored_tables(self) -> None:
        for name in self._folder.names():
            table = self.table(name)
            if version := table.versions.current():
                table.register(version)


class Warehouse:
    """The layers under one root path. `prefix` lets multiple warehouses share a catalog."""

    def __init__(self, spark: SparkSession, path: str, prefix: str = ""):
        self.spark = spark
        self.path = Folder(spark, path).address
        self.prefix = prefix

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage for tables that need not persist."""
        warehouse = cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid4().hex[:12]}_",
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._drop_scratch_databases)
        return warehouse

    @cached_property
    def raw(self) -> Layer:
        """Unmodified source tables."""
        return self.layer("raw")

    @cached_property
    def staging(self) -> Layer:
        """Views that rename, cast and derive columns, one per raw table."""
        return self.layer("staging")

    @cached_property
    def marts(self) -> Layer:
        """Facts, dimensions and other analytics tables."""
        return self.layer("marts")

    @cached_property
    def audit(self) -> Layer:
        """Data quality check results, failing rows and rejected input."""
        return self.layer("audit")

    def layer(self, name: str) -> Layer:
        """Open a layer, creating it if absent."""
        return Layer(self.spark, f"{self.prefix}{name}", f"{self.path}/{name}")

    def open_layers(self) -> list[Layer]:
        """Open every layer under the warehouse path, making its stored tables visible to SQL."""
        names = Folder(self.spark, self.path).names()
        return [
            self.layer(name) for name in names if name.isidentifier() and name[0] != "_"
        ]

    def _drop_scratch_databases(self) -> None:
        """Drop the temporary databases so they do not accumulate in a persistent metastore."""
        if SparkSession.getActiveSession():
            for database in self.spark.catalog.listDatabases(f"{self.prefix}*"):
                self.spark.sql(f"DROP DATABASE {quoted_name(database.name)} CASCADE")
