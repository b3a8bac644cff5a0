"""Customer register with unique constraints on `customer_id` and `person_id`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators import mutations
from starmart.runtime.scratch import materialize
from starmart.sources.frames import create_empty_dataframe
from starmart.sources.tables import Source, read_table
from starmart.storage.warehouse import Warehouse

TABLE = "customer_register"

_REGISTER_SCHEMA = "customer_id bigint, person_id bigint, account_number string"
_OUTCOME_SCHEMA = (
    "customer_id bigint, extracted_at timestamp_ntz, person_id bigint, outcome string"
)


def customer_register_reload(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Truncate the customer register, reload each extract in order and return per-row outcomes.

    `customer_id` is the primary key, and `person_id` must be non-null and unique. Within an
    extract, the lower customer ID takes precedence. Rejected rows do not block later inserts.
    """
    register = (warehouse or Warehouse.temporary(spark)).marts.create_table(
        TABLE, _REGISTER_SCHEMA
    )
    register.truncate()
    extracts = read_table(spark, source, "customer_extracts")
    extracts = extracts.select(*register.read().columns, "extracted_at")
    checks = {"not_null": F.col("person_id").isNotNull()}

    outcomes = [create_empty_dataframe(spark, _OUTCOME_SCHEMA)]
    for (batch_ts,) in sorted(extracts.select("extracted_at").distinct().collect()):
        batch = extracts.where(
            F.col("extracted_at") == timestamp_ntz_literal(batch_ts)
        ).distinct()
        target = register.read()
        checked = mutations.validate_inserts(
            batch, target, ["customer_id"], "customer_id", checks
        )
        result = materialize(
            mutations.enforce_unique(checked, target, ["person_id"], "customer_id")
        )
        register.append(result.where(F.col("outcome") == mutations.INSERTED))
        outcomes.append(result.select(outcomes[0].columns))
    return reduce(DataFrame.union, outcomes)
