"""Versioned Parquet tables with atomic writes, registered in the Spark catalog."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.text import quoted_name, quote_identifiers
from starmart.runtime.folders import Folder
from starmart.runtime.scratch import materialize
from starmart.runtime.sizes import has_known_size
from starmart.storage import catalog
from starmart.storage.catalog import DEFAULT_LAYOUT, Layout
from starmart.storage.versions import Version, Versions

MAX_BATCHES = 16
# Batches are compacted into the base if their total size exceeds this fraction of its size.
MAX_BATCH_SHARE = 0.25


class StoredTable:
    """A merge-on-read table: a base folder plus one folder per appended or upserted batch.

    Parquet files are immutable, and changes to old orders touch nearly every file. Each batch is
    therefore written alongside the base, so write cost scales with the batch rather than the
    table, and a view merges them at read time. Compaction runs after `MAX_BATCHES` batches.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.versions = Versions(spark, path)
        self._base_name = catalog.helper_name(name, "base")

    def exists(self) -> bool:
        """Return whether the table has a current published version."""
        return self.versions.current() is not None

    def notes(self) -> dict:
        """Return the custom metadata stored with the current version."""
        version = self.versions.current()
        return version.notes if version else {}

    def read(self) -> DataFrame:
        """Read the current version, updating the catalog entry if it is stale."""
        version = self.versions.require_current()
        self.register(version)
        return self.spark.table(self.name).to(version.schema)

    def batches(self) -> list[DataFrame]:
        """Return the base and each subsequent batch, unmerged and oldest first."""
        version = self.versions.require_current()
        return [self._scan(version, folder) for folder in version.folders]

    def write_draft(
        self, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT, **notes
    ) -> Version:
        """Write a new version without publishing it, so that it can be validated first."""
        if layout.bucket_by and not layout.buckets:
            rows = rows if has_known_size(rows) else materialize(rows)
            layout = layout.sized_for(rows)
        folder = self.versions.new_folder()
        catalog.write_files(rows, self.name, self.versions.path_of(folder), layout)
        return Version([folder], rows.schema.toNullable(), layout, notes=notes)

    def read_draft(self, draft: Version) -> DataFrame:
        """Read a draft version."""
        return self._scan(draft, draft.folders[0])

    def publish(self, draft: Version) -> None:
        """Commit a draft as the current version and register it in the catalog."""
        self.versions.publish(draft)
        self.register(draft)

    def register(self, version: Version) -> None:
        """Point the catalog entry at a version."""
        base, *batches = version.folders
        name = self._base_name if batches else self.name
        path = self.versions.path_of(base)
        catalog.register_table(self.spark, name, path, version.schema, version.layout)
        if batches:
            catalog.register_view(
                self.spark, self.name, self._combined(version, name, batches)
            )
        else:
            catalog.unregister(self.spark, self._base_name)

    def replace(
        self, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT, **notes
    ) -> DataFrame:
        """Overwrite the table and return the stored data. `rows` may read from this table."""
        draft = self.write_draft(rows, layout, **notes)
        self.publish(draft)
        return self.read_draft(draft)

    def attach(self, path: str, schema: StructType) -> None:
        """Publish external Parquet files as the current version. They are never modified."""
        self.publish(Version([Folder(self.spark, path).address], schema))

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply any chain of updates, deletes and column changes in one pass over the table."""
        version = self.versions.require_current()
        return self.replace(
            transform(self.read()), version.layout.unsized(), **version.notes
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name. Creates the table if absent."""
        self._add_batch(rows, None, DEFAULT_LAYOUT)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        newest: Sequence[str] = (),
        buckets: int = 0,
    ) -> None:
        """Upsert `rows`, replacing all existing rows for each key. Creates the table if absent.

        `newest` lists optional sequence columns: an existing row is kept if it sorts higher on
        them, with nulls lowest. The operation is idempotent. A table created here is bucketed by
        the key, so reads shuffle only the batches. Null keys are rejected because the read-time
        join cannot match them. If `buckets` is not set, it is derived from the data size.
        """
        has_key = F.expr(
            " AND ".join(f"{quoted_name(name)} IS NOT NULL" for name in key)
        )
        rows = rows.where(
            F.assert_true(has_key, f"A row for {self.name} has a null key").isNull()
        )
        rule = {"key": list(key), "newest": list(newest)}
        self._add_batch(rows, rule, Layout(bucket_by=key, buckets=buckets))

    def compact(self) -> None:
        """Merge all batches into the base, so that reads are plain scans again."""
        self.rewrite(lambda rows: rows)

    def truncate(self) -> None:
        """Remove all rows and notes but keep the schema. Invalidates the streaming checkpoint."""
        layout = self.versions.require_current().layout.unsized()
        empty_version = self.write_draft(self.read().limit(0), layout)
        self.versions.publish(empty_version, starts_over=True)
        self.register(empty_version)

    def drop(self) -> None:
        """Drop the table if it exists, leaving its files. Invalidates the streaming checkpoint."""
        if self.exists():
            self.versions.publish(None)
        catalog.unregister(self.spark, self.name)
        catalog.unregister(self.spark, self._base_name)

    def _add_batch(
        self, rows: DataFrame, upsert_rule: dict | None, initial_layout: Layout
    ) -> None:
        version = self.versions.current()
        if version is None:
            self.replace(rows, initial_layout)
            return
        if len(version.folders) > 1 and version.upsert_rule != upsert_rule:
            raise ValueError(
                f"{self.name} has batches under another rule; compact it first"
            )
        observation = Observation()
        observed_df = rows.to(version.schema).observe(
            observation, F.count("*").alias("rows")
        )
        folders = [*version.folders, *self.write_draft(observed_df).folders]
        if observation.get["rows"]:
            new_version = dataclasses.replace(
                version, folders=folders, upsert_rule=upsert_rule
            )
            self.publish(new_version)
            if len(folders) > MAX_BATCHES:
                self._fold(new_version)

    def _fold(self, version: Version) -> None:
        """Compact the batches into one folder, rewriting the base only if they are large."""
        base, *batches = version.folders
        if sum(map(self._size, batches)) > MAX_BATCH_SHARE * self._size(base):
            self.compact()
            return
        merged_df = self.spark.sql(
            self._combined(version, self._files(batches[:1]), batches[1:])
        )
        folders = [base, *self.write_draft(merged_df).folders]
        self.publish(dataclasses.replace(version, folders=folders))

    def _combined(self, version: Version, base: str, batches: Sequence[str]) -> str:
        """Build the query that merges the folders in `batches` with the `base` relation."""
        columns = quote_identifiers(version.schema.names)
        files = self._files(batches)
        if version.upsert_rule:
            return _build_upsert_query(columns, base, files, **version.upsert_rule)
        return f"SELECT {columns} FROM {base} UNION ALL SELECT {columns} FROM {files}"

    def _files(self, folders: Sequence[str]) -> str:
        return "parquet." + quoted_name(
            self.versions.path_of("{" + ",".join(folders) + "}")
        )

    def _scan(self, version: Version, folder: str) -> DataFrame:
        df = self.spark.read.schema(version.schema).parquet(
            self.versions.path_of(folder)
        )
        # Restore the column order, since Spark moves partition columns to the end.
        return df.to(version.schema)

    def _size(self, folder: str) -> int:
        return Folder(self.spark, self.versions.path_of(folder)).size()


def _build_upsert_query(
    columns: str, base: str, batches: str, key: Sequence[str], newest: Sequence[str]
) -> str:
    """Build a query for the unmatched base rows plus the latest rows for each batch key."""
    keys = quote_identifiers(key)
    candidates = f"SELECT {columns}, _folder FROM batches"
    if newest:
        candidates += f" UNION ALL SELECT {columns}, '' FROM {base} SEMI JOIN batches USING ({keys})"
    order_by = ", ".join(f"{quoted_name(name)} DESC" for name in (*newest, "_folder"))
    return f"""
        WITH batches AS (
            SELECT *, split_part(_metadata.file_path, '/', -2) AS _folder FROM {batches}
        ), ranked AS (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS _rank
            FROM ({candidates})
        )
        SELECT {columns} FROM {base} ANTI JOIN batches USING ({keys})
        UNION ALL
        SELECT {columns} FROM ranked WHERE _rank = 1"""
