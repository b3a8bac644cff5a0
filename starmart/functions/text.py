"""String predicates and helpers for quoting SQL identifiers and literals."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column


def contains_ignore_case(text: ColumnOrName, term: str) -> Column:
    """Check whether `text` contains `term`, ignoring ASCII case only. Return false for null."""
    return F.coalesce(as_column(text).rlike(f"(?i){re.escape(term)}"), F.lit(False))


def quoted_name(name: str) -> str:
    """Quote a column name, table name or path as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted_name, names))


def sql_literal(value: str | float) -> str:
    """Format a string or number as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
