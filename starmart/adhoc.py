"""Ad-hoc Spark SQL over the source tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import TABLE_SCHEMAS
from starmart.sources.tables import Source, read_table


def run_sql(
    spark: SparkSession,
    source: Source,
    query: str,
    args: Sequence[Any] | Mapping[str, Any] = (),
) -> DataFrame:
    """Run a query against the source tables, binding `args` to its `?` or `:name` parameters.

    Tables named in the query are registered as temporary views in the session.
    """
    query_tokens = set(re.findall(r"\w+", query.lower()))
    for name in query_tokens.intersection(
        source if isinstance(source, Mapping) else TABLE_SCHEMAS
    ):
        read_table(spark, source, name).createOrReplaceTempView(name)
    return spark.sql(query, dict(args) if isinstance(args, Mapping) else list(args))
