"""The lending library's staging models and marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import mean, zero_if_null
from starmart.operators.joins import lookup
from starmart.plans.warehouse.staging import StagingModel
from starmart.runtime.scratch import materialize

# Each model is named after its CSV folder and retains each record's source file and line number.
_LINEAGE_COLUMNS = ("file_name", "line_no")
LENDING_MODELS = {
    "books": StagingModel(
        "raw_books",
        (*_LINEAGE_COLUMNS, "book_id", "title", "author", "genre", "published_year"),
    ),
    "members": StagingModel(
        "raw_members",
        (*_LINEAGE_COLUMNS, "member_id", "full_name", "membership_tier", "joined_at"),
    ),
    "loans": StagingModel(
        "raw_loans",
        (
            *_LINEAGE_COLUMNS,
            "loan_id",
            "book_id",
            "member_id",
            "loaned_at",
            "returned_at",
            "datediff(returned_at, loaned_at) AS days_borrowed",
            "isnull(returned_at) AS is_open",
        ),
    ),
}


def book_popularity(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return one row per book record, with loan counts, distinct borrowers and days borrowed."""
    aggregations = {
        "loan_count": F.count("*"),
        "unique_borrowers": F.count_distinct("member_id"),
        "open_loans": F.count_if("is_open"),
        "total_days_borrowed": F.sum("days_borrowed"),
    }
    return _with_loan_metrics(books, loans, "book_id", aggregations)


def member_activity(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Return one row per member record, with loan count, open loans and average loan duration."""
    aggregations = {"loan_count": F.count("*"), "open_loans": F.count_if("is_open")}
    return _with_loan_metrics(members, loans, "member_id", aggregations)


def _with_loan_metrics(
    df: DataFrame, loans: DataFrame, key: str, aggregations: dict[str, Column]
) -> DataFrame:
    """Add `aggregations`, the average loan duration and the latest loan date for each key.

    For rows with no loans, `aggregations` default to 0 and the other two metrics are null.
    """
    loan_metrics = loans.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregations.items()),
        mean("days_borrowed").alias("avg_days_borrowed"),
        F.max("loaned_at").alias("last_loaned_at"),
    )
    # Materialize the metrics so the lookup knows their size and the loans are scanned only once.
    joined = lookup(df.drop(*_LINEAGE_COLUMNS), materialize(loan_metrics), key)
    return joined.withColumns({name: zero_if_null(name) for name in aggregations})
