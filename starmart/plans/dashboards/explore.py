"""Ad hoc queries on the stored star schema, with drill-through from result cells to order lines.

An attribute is named `table.column`, where the table is `fact` or one of the dimensions `date`,
`customer`, `product`, `sales_person` and `territory`. Queries and cells are plain mappings, so
they can be loaded from JSON. If the warehouse has no star schema, it is first built from the
source.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.reshape import union_with_label
from starmart.operators.star import Star
from starmart.plans.dashboards.stars import FIRST_DAY, LAST_DAY, read_stored_star
from starmart.plans.warehouse.build import get_or_build_warehouse
from starmart.sources.schemas import LINE_KEY
from starmart.sources.tables import Source
from starmart.storage.warehouse import Warehouse

FACT = "fact"
MEASURES = {
    "line_count": "count(*)",
    "order_count": "count(DISTINCT sales_order_id)",
    "units": "sum(order_qty)",
    "gross_amount": "CAST(sum(gross_amount) AS decimal(38,4))",
    "discount_amount": "sum(discount_amount)",
    "net_amount": "sum(net_amount)",
}
DEFAULT_QUERIES = {
    "discounts": {
        "by": ["date.year", "product.subcategory_name", "product.color"],
        "where": {"fact.is_online": "= false"},
        "first_day": "2012-01-01",
        "last_day": "2013-12-31",
    },
    "promotion": {
        "by": ["customer.email_promotion", "date.day_name"],
        "where": {"territory.region_group": "IN ('Europe', 'Pacific')"},
    },
    "reps": {
        "by": ["territory.country_region_code"],
        "where": {"sales_person.sales_quota": "IS NOT NULL"},
    },
    "total": {},
}
DEFAULT_CELLS = {
    "month": {"date.year_month": "2013-03"},
    "region_category": {
        "territory.region_group": "Europe",
        "product.category_name": None,
    },
    "customer_type": {"customer.customer_type": "store"},
}

_MEASURE_INPUT_COLUMNS = (
    "sales_order_id",
    "order_qty",
    "gross_amount",
    "discount_amount",
    "net_amount",
)
_CUSTOMER_COLUMNS = ("customer_id", "customer_type", "store_id", "customer_name")


def star_question(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    queries: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Run named queries, each given as `query_star` arguments. Defaults to `DEFAULT_QUERIES`."""
    star = read_stored_star(get_or_build_warehouse(spark, source, warehouse))
    named_queries = (queries or DEFAULT_QUERIES).items()
    return union_with_label(
        {name: query_star(star, **query) for name, query in named_queries}, "question"
    )


def query_star(
    star: Star,
    by: Sequence[str] = (),
    where: Mapping[str, str] | None = None,
    measures: Sequence[str] = tuple(MEASURES),
    first_day: date | str | None = None,
    last_day: date | str | None = None,
) -> DataFrame:
    """Aggregate `measures`, grouping on the `by` attributes aliased as `label_1`, `label_2`, etc.

    `where` maps attributes to SQL predicate fragments, such as "> 100". Fact rows with no match
    in a dimension are grouped under null and excluded by any filter on that dimension.
    """
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; there are {list(MEASURES)}"
        )
    if first_day or last_day:
        star = _filter_by_date_range(star, first_day or date.min, last_day or date.max)
    for attribute, predicate in (where or {}).items():
        table, column = _resolve_attribute(star, attribute)
        condition = F.expr(f"{column} {predicate}")
        if table == FACT:
            star = replace(star, fact=star.fact.where(condition))
        else:
            star = star.where(table, condition)

    labels = [f"label_{i}" for i in range(1, len(by) + 1)]
    cols_by_table = defaultdict(list)
    for attribute, label in zip(by, labels, strict=True):
        table, column = _resolve_attribute(star, attribute)
        cols_by_table[table].append(F.col(column).cast("string").alias(label))
    facts = star.labelled(
        [*_MEASURE_INPUT_COLUMNS, *cols_by_table.pop(FACT, ())], cols_by_table
    )
    return facts.groupBy(labels).agg(
        *(F.expr(MEASURES[name]).alias(name) for name in measures)
    )


def star_cell_drill_through(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cells: Mapping[str, Mapping[str, Any]] | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    whole_rows: Sequence[str] = (),
) -> DataFrame:
    """Return the order lines for each named dashboard cell. Defaults to `DEFAULT_CELLS`.

    A cell maps attributes to values, which may be null. Its order lines sum to the dashboard
    value for the same date range. Each dimension in `whole_rows` adds a struct column containing
    the full matching dimension row.
    """
    star = _filter_by_date_range(
        read_stored_star(get_or_build_warehouse(spark, source, warehouse)),
        first_day,
        last_day,
    )
    attributes = defaultdict(
        list,
        date=[F.col("date_actual").alias("order_date")],
        product=["product_name"],
        customer=list(_CUSTOMER_COLUMNS),
    )
    for name in whole_rows:
        attributes[name].append(F.struct("*").alias(name))
    lines_by_cell = {
        name: filter_by_cell(star, cell).details([*LINE_KEY, "net_amount"], attributes)
        for name, cell in (cells or DEFAULT_CELLS).items()
    }
    return union_with_label(lines_by_cell, "cell").select(
        "cell",
        *LINE_KEY,
        "order_date",
        "product_name",
        "net_amount",
        *_CUSTOMER_COLUMNS,
        *whole_rows,
    )


def filter_by_cell(star: Star, cell: Mapping[str, Any]) -> Star:
    """Filter the star to the fact rows that match the cell's attribute values."""
    filters_by_table = defaultdict(dict)
    for attribute, value in cell.items():
        table, column = _resolve_attribute(star, attribute)
        filters_by_table[table][column] = value
    for column, value in filters_by_table.pop(FACT, {}).items():
        star = replace(star, fact=star.fact.where(F.col(column).eqNullSafe(value)))
    for dimension, filters in filters_by_table.items():
        star = star.where_labelled(dimension, filters)
    return star


def _filter_by_date_range(
    star: Star, first_day: date | str, last_day: date | str
) -> Star:
    return star.where(
        "date", F.col("date_actual").between(str(first_day), str(last_day))
    )


def _resolve_attribute(star: Star, attribute: str) -> tuple[str, str]:
    table, _, column = attribute.partition(".")
    df = star.fact if table == FACT else star.dimensions.get(table)
    if df is None or column not in df.columns:
        raise ValueError(f"The star has no attribute {attribute!r}")
    return table, column
