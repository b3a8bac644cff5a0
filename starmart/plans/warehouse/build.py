"""Build the full star schema from the raw tables, optionally gated by data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import zero_if_null
from starmart.operators.checks import CheckRun, Suite
from starmart.operators.reshape import union_with_label
from starmart.plans.quality import suites
from starmart.plans.quality.reconciliation import order_totals
from starmart.plans.warehouse.marts import DIMENSION_KEYS, DIMENSIONS, STAR_MARTS
from starmart.plans.warehouse.staging import publish_staging
from starmart.runtime.threads import for_each_table
from starmart.sources.frames import create_dataframe
from starmart.sources.tables import Source
from starmart.storage.versions import Version
from starmart.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


def warehouse_build(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish staging, write all six marts and report each mart's coverage of the fact table."""
    return _compute_reconciliation_metrics(
        write_star(warehouse or Warehouse.temporary(spark), source)
    )


def write_star(warehouse: Warehouse, source: Source) -> dict[str, DataFrame]:
    """Publish staging and write the fact and dimension tables without data quality checks.

    The marts are independent, so they are written in parallel and published after all writes finish.
    """
    publish_staging(warehouse, source)
    return _publish_drafts(warehouse, _write_drafts(warehouse, list(STAR_MARTS)))


def get_or_build_warehouse(
    spark: SparkSession, source: Source, warehouse: Warehouse | None
) -> Warehouse:
    """Return `warehouse` or a temporary one, building the star schema if any mart is missing."""
    warehouse = warehouse or Warehouse.temporary(spark)
    if not all(name in warehouse.marts for name in STAR_MARTS):
        write_star(warehouse, source)
    return warehouse


def warehouse_gated_build(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the star schema, publishing a mart only if its own and its upstream checks pass.

    An unpublished mart keeps its previous version. Failed checks are logged, and the
    results of all checks that ran are written to `audit.build_checks`.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    publish_staging(warehouse, source)
    return build_checked_marts(warehouse)


def build_checked_marts(warehouse: Warehouse) -> DataFrame:
    """Build and check marts from the existing staging views and return their publish status."""
    spark = warehouse.spark
    build = _WriteAuditPublish(warehouse)
    build.check_staging()
    build.build_dimensions()
    build.build_fact()
    warehouse.audit.table("build_checks").replace(
        reduce(DataFrame.unionByName, build.reports)
    )

    status_columns = [F.lit(True).alias("published"), F.count("*").alias("row_count")]
    published = union_with_label(
        {name: df.agg(*status_columns) for name, df in build.published.items()}, "mart"
    )
    unpublished = [
        (name, False, None) for name in STAR_MARTS if name not in build.published
    ]
    schema = "mart string, published boolean, row_count bigint"
    return published.unionByName(create_dataframe(spark, unpublished, schema))


class _WriteAuditPublish:
    """Write each mart as a draft, validate it, and publish it only if its checks pass."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.staging = {name: warehouse.staging[name] for name in suites.STAGING_CHECKS}
        self.failed_models: set[str] = set()
        self.reports: list[DataFrame] = []
        self.published: dict[str, DataFrame] = {}

    def check_staging(self) -> None:
        totals = order_totals(
            self.staging["order_header"], self.staging["order_detail"]
        )
        self._check(
            {**self.staging, "staged_totals": totals},
            {**suites.STAGING_CHECKS, "staged_totals": suites.ORDER_TOTAL_CHECKS},
        )

    def build_dimensions(self) -> None:
        ready_dimensions = [
            name for name, mart in DIMENSIONS.items() if self._passed(*mart.inputs)
        ]
        drafts = _write_drafts(self.warehouse, ready_dimensions)
        self._check(
            _read_drafts(self.warehouse, drafts),
            {name: suites.MART_CHECKS[name] for name in drafts},
        )
        valid_drafts = {
            name: draft for name, draft in drafts.items() if self._passed(name)
        }
        self.published |= _publish_drafts(self.warehouse, valid_drafts)

    def build_fact(self) -> None:
        has_dimensions = self.published.keys() >= DIMENSIONS.keys()
        if not (
            has_dimensions
            and self._passed(*STAR_MARTS["fact_sales"].inputs, "staged_totals")
        ):
            return
        drafts = _write_drafts(self.warehouse, ["fact_sales"])
        tables = {**self.published, **_read_drafts(self.warehouse, drafts)}
        totals = order_totals(
            self.staging["order_header"], tables["fact_sales"], "net_amount"
        )
        suite = {
            "fact_sales": suites.MART_CHECKS["fact_sales"],
            "fact_totals": suites.ORDER_TOTAL_CHECKS,
        }
        self._check({**tables, "fact_totals": totals}, suite)
        if self._passed(*suite):
            self.published |= _publish_drafts(self.warehouse, drafts)

    def _check(self, tables: Mapping[str, DataFrame], suite: Suite) -> None:
        run = CheckRun(tables, suite)
        self.reports.append(run.report())
        for model, check in run.failed:
            _log.warning(
                "Check failed: %s of %s.%s", check.check_type, model, check.column_name
            )
            self.failed_models.add(model)

    def _passed(self, *models: str) -> bool:
        return self.failed_models.isdisjoint(models)


def _write_drafts(warehouse: Warehouse, names: Sequence[str]) -> dict[str, Version]:
    spark = warehouse.spark
    staging = warehouse.staging
    marts = warehouse.marts

    def write_draft(name: str) -> Version:
        mart = STAR_MARTS[name]
        return marts.table(name).write_draft(mart.rows(spark, staging), mart.layout)

    return for_each_table(spark, names, write_draft)


def _read_drafts(
    warehouse: Warehouse, drafts: Mapping[str, Version]
) -> dict[str, DataFrame]:
    return {
        name: warehouse.marts.table(name).read_draft(draft)
        for name, draft in drafts.items()
    }


def _publish_drafts(
    warehouse: Warehouse, drafts: Mapping[str, Version]
) -> dict[str, DataFrame]:
    for name, draft in drafts.items():
        warehouse.marts.table(name).publish(draft)
    return _read_drafts(warehouse, drafts)


def _compute_reconciliation_metrics(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count and the count and net amount of its matching fact lines.

    The fact table is aggregated by each foreign key in a single pass. Dimension keys are
    unioned into the same aggregation, which avoids joins and a second scan.
    """
    keys = {**DIMENSION_KEYS, "fact_sales": F.lit("")}
    key_by_mart = F.map_from_arrays(F.lit(list(keys)), F.array(*keys.values()))
    fact_references = marts["fact_sales"].select(
        F.explode(key_by_mart).alias("mart", "key"),
        F.lit(1).alias("lines"),
        "net_amount",
    )
    dimension_members = union_with_label(
        {
            name: marts[name].select(F.col(key).alias("key"))
            for name, key in DIMENSION_KEYS.items()
        },
        "mart",
    )
    is_mart_row = F.col("lines").isNull() | (F.col("mart") == "fact_sales")
    is_matched = F.col("rows") > 0
    key_totals = (
        fact_references.unionByName(dimension_members, allowMissingColumns=True)
        .groupBy("mart", "key")
        .agg(
            F.count_if(is_mart_row).alias("rows"),
            F.sum("lines").alias("lines"),
            F.sum("net_amount").alias("net_amount"),
        )
    )
    mart_names = create_dataframe(
        fact_references.sparkSession, [(name,) for name in marts], "mart string"
    )
    return (
        key_totals.unionByName(mart_names, allowMissingColumns=True)
        .groupBy("mart")
        .agg(
            zero_if_null(F.sum("rows")).alias("row_count"),
            zero_if_null(F.sum(F.when(is_matched, F.col("lines")))).alias("fact_lines"),
            zero_if_null(F.sum(F.when(is_matched, F.col("net_amount")))).alias(
                "net_amount"
            ),
        )
    )
