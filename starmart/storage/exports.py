"""Export CSV, JSON or Parquet files for downstream systems. A rerun replaces the export.

The latest export is always at `<path>/current`. A new export is staged in a hidden folder and
renamed only once it is complete. The previous export is retained in a hidden `.replaced-*` folder
that readers ignore. Nothing else under the path is modified.
"""

from __future__ import annotations

import json
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.runtime.folders import Folder
from starmart.sources import files

# Maps each format to its (writer, reader) pair.
FORMATS = {
    "csv": (files.write_csv, partial(files.read_csv, line_end="\n")),
    "json": (files.write_json_lines, files.read_json),
    "json_array": (files.write_json_arrays, partial(files.read_json, array=True)),
    "parquet": (files.write_parquet, files.read_parquet),
}
CURRENT = "current"

_MANIFEST = ".export"


def export(rows: DataFrame, path: str, file_format: str, **options: str) -> str:
    """Replace the export under `path` and return its location. CSV accepts a `separator` option."""
    spark, (write, _) = rows.sparkSession, FORMATS[file_format]
    root = Folder(spark, path)
    current = Folder(spark, f"{root.address}/{CURRENT}")
    current_exists = CURRENT in root.names()
    if current_exists and _MANIFEST not in current.names():
        raise FileExistsError(
            f"{current.address} is not an export, so it is not replaced"
        )

    pending_dir, backup_dir = (
        f".{state}-{uuid4().hex}" for state in ("pending", "replaced")
    )
    write(rows, f"{root.address}/{pending_dir}", **options)
    manifest = {
        "format": file_format,
        "options": options,
        "schema": rows.schema.jsonValue(),
    }
    root.create_text(f"{pending_dir}/{_MANIFEST}", json.dumps(manifest))
    if current_exists:
        root.rename(CURRENT, backup_dir)
    try:
        root.rename(pending_dir, CURRENT)
    except OSError:
        if current_exists:
            root.rename(backup_dir, CURRENT)
        raise
    return current.address


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export under `path` using the schema recorded in its manifest."""
    current = Folder(spark, f"{path}/{CURRENT}")
    manifest = json.loads(current.read_text(_MANIFEST))
    _, read = FORMATS[manifest["format"]]
    schema = StructType.fromJson(manifest["schema"])
    return read(spark, current.address, schema, **manifest["options"])
