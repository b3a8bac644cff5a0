"""Create DataFrames from small in-memory datasets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(spark: SparkSession, data: Any, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema from rows or a pandas, Polars or Arrow frame.

    Columns are matched by position for rows and by name for frames. The data is passed as Arrow,
    so Spark knows its size and can scan it without a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    if isinstance(data, DataFrame):
        return data.to(spark_schema)
    arrow_schema = to_arrow_schema(spark_schema)
    if isinstance(data, Sequence):
        records = [dict(zip(spark_schema.names, row, strict=True)) for row in data]
        table = pa.Table.from_pylist(records, arrow_schema)
    else:
        table = pa.table(data).select(spark_schema.names).cast(arrow_schema)
    return spark.createDataFrame(table, spark_schema)


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells Spark it is empty without running a task."""
    return spark.createDataFrame([], schema).limit(0)
