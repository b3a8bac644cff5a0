"""Maintain a stored copy of the order lines: alter, update, delete and append with constraints."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import mutations
from starmart.operators.ranking import first_per_key
from starmart.runtime.scratch import materialize
from starmart.sources.schemas import LINE_KEY
from starmart.sources.tables import Source, read_table
from starmart.storage.warehouse import Warehouse

NO_SPECIAL_OFFER = 1


def order_line_maintenance(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    bulk_quantity: int = 5,
    bulk_price_factor: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Copy the order lines, then apply schema changes, updates and deletes to the copy.

    Bulk lines are discounted, zero-quantity lines are deactivated, and lines with a negative
    quantity or total are deleted. All changes are committed atomically in a single rewrite.
    """
    table = (warehouse or Warehouse.temporary(spark)).marts.table(
        "order_lines_maintained"
    )
    table.drop()
    table.replace(read_table(spark, source, "raw_order_detail"))
    quantity = F.col("order_qty")
    bulk_price = F.col("unit_price") * bulk_price_factor

    def apply_mutations(lines: DataFrame) -> DataFrame:
        lines = mutations.add_column(lines, "is_active", True)
        lines = mutations.rename_column(
            lines, "carrier_tracking_number", "tracking_number"
        )
        lines = mutations.update_where(
            lines, quantity >= bulk_quantity, {"unit_price": bulk_price}
        )
        lines = mutations.update_where(lines, quantity == 0, {"is_active": False})
        return mutations.delete_where(lines, (quantity < 0) | (F.col("line_total") < 0))

    return table.rewrite(apply_mutations).select(
        *LINE_KEY,
        "tracking_number",
        "order_qty",
        "product_id",
        "unit_price",
        "line_total",
        "is_active",
    )


def constrained_line_append(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append incoming lines that satisfy the table's constraints and return each line's outcome.

    Parquet does not enforce constraints, so they are validated before writing. Lines already
    written by a previous or interrupted run are rejected as duplicate keys.
    """
    table = (warehouse or Warehouse.temporary(spark)).marts.table(
        "order_lines_constrained"
    )
    if not table.exists():
        null_literal = F.lit(None)
        audit_columns = {
            "loaded_at": null_literal.cast("timestamp"),
            "row_uuid": null_literal.cast("string"),
        }
        table.replace(
            read_table(spark, source, "raw_order_detail").withColumns(audit_columns)
        )
    existing = table.read()
    constraints = {
        "not_null": F.col("product_id").isNotNull(),
        "check": F.col("order_qty") > 0,
    }
    defaults = {
        "special_offer_id": NO_SPECIAL_OFFER,
        "loaded_at": F.current_timestamp(),
        "row_uuid": F.uuid(),
    }

    incoming = read_table(spark, source, "order_detail_updates").drop(
        "special_offer_id"
    )
    deduplicated = first_per_key(incoming, ["update_id"], [F.col("extract_no")])
    validated = mutations.validate_inserts(
        deduplicated, existing, LINE_KEY, "update_id", constraints
    )
    # Materialize first so that the report and the table get the same timestamps and UUIDs.
    outcomes = materialize(
        mutations.with_defaults(validated, existing.schema, defaults)
    )
    is_inserted = F.col("outcome") == mutations.INSERTED
    table.append(outcomes.where(is_inserted))
    return outcomes.select(
        "update_id",
        *LINE_KEY,
        "outcome",
        *(F.when(is_inserted, F.col(name)).alias(name) for name in defaults),
    )
