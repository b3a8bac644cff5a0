"""Replace table data atomically: write a new folder, then commit it as the current version.

An in-place overwrite loses the old data if the job fails, and cannot read the data it replaces.
With versioning, readers see the previous version until the new one is complete. Files are never
deleted; `Versions.unused_folders` lists the folders that a retention job may remove.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmart.runtime.folders import Folder
from starmart.storage.catalog import DEFAULT_LAYOUT, Layout

_DATA_PREFIX = "data-"


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folder names, oldest first, and the metadata to read them.

    The first folder may instead be the full URI of external files that are read in place.
    `notes` holds custom metadata committed with the data, such as the writer's progress.
    """

    folders: Sequence[str]
    schema: StructType
    layout: Layout = DEFAULT_LAYOUT
    upsert_rule: dict | None = None
    notes: dict = field(default_factory=dict)

    def to_record(self) -> dict:
        """Serialize the version to a JSON-compatible dict."""
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "layout": vars(self.layout),
        }

    @classmethod
    def from_record(cls, record: dict) -> Version:
        """Deserialize a version from the output of `to_record`."""
        schema = StructType.fromJson(record["schema"])
        layout = Layout(**record["layout"])
        return cls(**{**record, "schema": schema, "layout": layout})


class Versions:
    """A log of numbered versions under one path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)
        self.path = self._root.address
        self._records = Folder(spark, f"{self.path}/_versions")

    def new_folder(self) -> str:
        """Generate a unique folder name that sorts after all published folders."""
        return f"{_DATA_PREFIX}{self._last_number() + 1:08d}-{uuid4().hex[:12]}"

    def path_of(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self.path}/{folder}" if "/" not in folder else folder

    def current(self) -> Version | None:
        """Return the latest version, or None if none was published or the table was dropped."""
        record = self._last_record()
        record.pop("generation", None)
        return Version.from_record(record) if record else None

    def generation(self) -> int:
        """Return the number of drops and truncations. Each invalidates external checkpoints."""
        return self._last_record().get("generation", 0)

    def require_current(self) -> Version:
        """Return the current version, raising FileNotFoundError if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"Nothing is published at {self.path}")
        return version

    def publish(self, version: Version | None, *, starts_over: bool = False) -> None:
        """Commit `version` as the current version, or pass None to mark the table as dropped."""
        generation = self.generation() + (starts_over or version is None)
        record = {**(version.to_record() if version else {}), "generation": generation}
        self._records.create_text(
            _version_file_name(self._last_number() + 1), json.dumps(record)
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced folders from old versions and unpublished writes."""
        version = self.current()
        unused = set(self._root.names()).difference(version.folders if version else ())
        return [
            self.path_of(name)
            for name in sorted(unused)
            if name.startswith(_DATA_PREFIX)
        ]

    def _last_record(self) -> dict:
        number = self._last_number()
        return (
            number and json.loads(self._records.read_text(_version_file_name(number)))
        ) or {}

    def _last_number(self) -> int:
        file_name = self._records.last_name("*.json")
        return int(file_name.removesuffix(".json")) if file_name else 0


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"
