"""Convert schemaless JSON files to delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.reshape import flatten
from starmart.sources.files import read_json
from starmart.sources.frames import create_dataframe
from starmart.storage.exports import export, read_export


def convert_json_feed(
    spark: SparkSession,
    pattern: str,
    folder: str,
    separator: str,
    expected_schema: str | None = None,
) -> DataFrame:
    """Flatten JSON Lines files, export them to `<folder>/rows` and read the export back.

    The schema is inferred from all records and exported to `<folder>/fields`. Integers become
    bigint and other numbers double; strings are never coerced. `expected_schema` is a DDL string
    of the columns that downstream consumers require. Missing columns are added as nulls.
    """
    flattened = flatten(read_json(spark, pattern))
    export(
        create_dataframe(spark, flattened.dtypes, "field string, type string"),
        f"{folder}/fields",
        "csv",
    )
    expected_fields = StructType.fromDDL(expected_schema) if expected_schema else ()
    missing = [
        field for field in expected_fields if field.name not in flattened.columns
    ]
    output_df = flattened.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )
    export(output_df, f"{folder}/rows", "csv", separator=separator)
    return read_export(spark, f"{folder}/rows")
