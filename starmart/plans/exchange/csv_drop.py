"""Profile and validate incoming CSV files before loading them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.csv_text import infer_types, parse_folder, rejected_lines
from starmart.sources.schemas import CSV_FOLDER_SCHEMAS
from starmart.sources.tables import Source, read_table


def csv_type_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the column types of each incoming CSV file, without sampling."""
    return infer_types(read_table(spark, source, "csv_lines"))


def csv_rejected_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the CSV lines that fail validation against their folder's schema, with the reason."""
    parsed_dfs = (parse_folder(spark, source, folder) for folder in CSV_FOLDER_SCHEMAS)
    return reduce(DataFrame.unionByName, map(rejected_lines, parsed_dfs))
