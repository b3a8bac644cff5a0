"""Tests for warehouse loads and builds across multiple runs."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starmart.jobs import all_jobs
from starmart.plans.dashboards.explore import star_cell_drill_through, star_question
from starmart.plans.dashboards.sales import sales_dashboard, top_rep_drill_through
from starmart.plans.lending.jobs import CHECKS as LENDING_CHECKS
from starmart.plans.lending.jobs import library_load
from starmart.plans.quality import suites
from starmart.plans.quality.audits import raw_key_checks
from starmart.plans.quality.profiles import source_freshness
from starmart.plans.quality.quarantine import quarantine_and_publish
from starmart.plans.quality.reconciliation import (
    reconcile_order_totals,
    reconcile_product_revenue,
)
from starmart.plans.revenue.trends import calendar_daily_revenue
from starmart.plans.warehouse import facts
from starmart.plans.warehouse.build import (
    write_star,
    warehouse_build,
    warehouse_gated_build,
)
from starmart.plans.warehouse.currency import fact_sales_currency
from starmart.plans.warehouse.dimensions import date_dimension
from starmart.plans.warehouse.ingest import PrimaryKeyError, raw_full_reload
from starmart.plans.warehouse.marts import STAR_MARTS, fact_sales
from starmart.plans.warehouse.register import customer_register_reload
from starmart.plans.warehouse.staging import SALES_MODELS, staging_build
from starmart.sources.schemas import SALES_TABLE_KEYS
from starmart.sources.tables import read_table
from starmart.specs import load_spec_sql
from starmart.storage.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import make_clean_tables, write_source


def test_staging_views_reflect_each_reload(spark, warehouse, tmp_path, messy_source):
    raw_full_reload(spark, write_source(tmp_path, make_clean_tables()), warehouse)
    staging_build(spark, warehouse.raw, warehouse)
    assert warehouse.staging["order_header"].count() == 1
    raw_full_reload(spark, messy_source, warehouse)
    for name, model in SALES_MODELS.items():
        view_df = warehouse.staging[name]
        assert (
            view_df.count() == read_table(spark, messy_source, model.raw_table).count()
        )
        assert view_df.columns[-1] == "source_modified_at"
        assert (
            spark.catalog.getTable(warehouse.staging.qualified(name)).tableType
            == "VIEW"
        )


@pytest.mark.parametrize("bad_id", [1, None])
def test_primary_key_violation_fails_only_affected_table(
    spark, warehouse, tmp_path, bad_id
):
    tables = make_clean_tables()
    raw_full_reload(spark, write_source(tmp_path / "good", tables), warehouse)
    tables["raw_customer"].append({"customer_id": bad_id})
    tables["raw_category"].append({"product_category_id": 2})
    with pytest.raises(PrimaryKeyError, match="raw_customer"):
        raw_full_reload(spark, write_source(tmp_path / "bad", tables), warehouse)
    assert warehouse.raw["raw_customer"].count() == 1
    assert warehouse.raw["raw_category"].count() == 2


def test_reload_raises_on_missing_column(spark, messy_source):
    tables = {name: read_table(spark, messy_source, name) for name in SALES_TABLE_KEYS}
    with pytest.raises(AnalysisException, match="color"):
        raw_full_reload(
            spark, {**tables, "raw_product": tables["raw_product"].drop("color")}
        )


def test_rebuild_overwrites_previous_build(spark, warehouse, tmp_path, messy_source):
    warehouse_build(spark, write_source(tmp_path, make_clean_tables()), warehouse)
    rebuilt_df = warehouse_build(spark, messy_source, warehouse)
    assert_matches_sql(rebuilt_df, load_spec_sql("warehouse_build"), messy_source)
    assert sorted(warehouse.marts) == sorted(STAR_MARTS)


def test_raw_layer_is_consistent_across_jobs_and_instances(
    spark, warehouse, tmp_path, messy_source
):
    raw_full_reload(spark, messy_source, warehouse)
    staging_build(spark, write_source(tmp_path, make_clean_tables()), warehouse)
    assert warehouse.raw.table("raw_order_header").read().count() == 1
    assert warehouse.staging["order_header"].count() == 1
    reopened_warehouse = Warehouse(spark, warehouse.path, f"fresh_{warehouse.prefix}")
    assert sorted(reopened_warehouse.raw) == sorted(SALES_TABLE_KEYS)
    assert reopened_warehouse.raw["raw_order_detail"].count() == 2


def test_quarantine_publishes_valid_rows_and_releases_corrected_rows(
    spark, warehouse, tmp_path
):
    tables = make_clean_tables()
    tables["raw_product"].append({"product_id": 2})
    tables["raw_order_detail"][1]["product_id"] = 2
    tables["raw_order_header"].append(
        {**tables["raw_order_header"][0], "sales_order_id": 2}
    )
    quarantined_rows = [
        ("raw_product", 2, None, "own"),
        ("raw_order_header", 1, None, "inherited"),
        *(("raw_order_detail", 1, line_id, "inherited") for line_id in (1, 2)),
    ]
    for run, (expected, rules) in enumerate(
        [(quarantined_rows, [(["name not_null"],)]), ([], [])]
    ):
        source = write_source(tmp_path / str(run), tables)
        assert_same_rows(quarantine_and_publish(spark, source, warehouse), expected)
        assert_same_rows(
            warehouse.layer("quarantine")["raw_product"].select("broken_rules"), rules
        )
        assert get_unpublished_marts(warehouse.audit["published_marts"]) == set()
        assert warehouse.marts["fact_sales"].count() == 2 * run
        for name, *counts in warehouse.audit["quarantine_counts"].collect():
            num_quarantined = sum(row[0] == name for row in expected)
            assert counts == [
                len(tables[name]),
                len(tables[name]) - num_quarantined,
                num_quarantined,
            ]
        tables["raw_product"][1]["name"] = "Sail"


def test_register_reload_overwrites_table_with_inserted_rows(
    spark, warehouse, tmp_path
):
    early = datetime(2012, 1, 1)
    late = datetime(2013, 1, 1)
    expected = [
        (1, early, None, "not_null"),
        (2, early, 7, "inserted"),
        (3, early, 7, "not_unique"),
        (1, late, 7, "not_unique"),
        (2, late, 8, "duplicate_key"),
        (3, late, 8, "inserted"),
    ]
    rows = [
        dict(zip(("customer_id", "extracted_at", "person_id"), row)) for row in expected
    ]
    source = write_source(tmp_path, {"customer_extracts": rows * 2})
    for _ in range(2):
        assert_same_rows(customer_register_reload(spark, source, warehouse), expected)
        assert_same_rows(
            warehouse.marts["customer_register"], [(2, 7, None), (3, 8, None)]
        )


def get_unpublished_marts(status_df):
    return {row.mart for row in status_df.collect() if not row.published}


@pytest.mark.parametrize(
    ("table", "fault", "failed_check", "held_back"),
    [
        (
            "raw_territory",
            {"group_name": "europe"},
            "group_name",
            {"dim_sales_territory"},
        ),
        (
            "raw_person",
            {"person_type": None},
            "person_type",
            {"dim_customer", "dim_sales_person"},
        ),
        (
            "raw_order_header",
            {"sub_total": Decimal("20.0101")},
            "subtotal_amount",
            set(),
        ),
    ],
)
def test_failed_check_blocks_downstream_marts(
    spark, warehouse, tmp_path, table, fault, failed_check, held_back
):
    tables = make_clean_tables()
    tables[table][0].update(fault)
    status_df = warehouse_gated_build(spark, write_source(tmp_path, tables), warehouse)
    assert (
        get_unpublished_marts(status_df)
        == {"fact_sales", *held_back}
        == set(STAR_MARTS) - set(warehouse.marts)
    )
    failed_checks_df = warehouse.audit["build_checks"].where("failures > 0")
    assert_same_rows(failed_checks_df.select("column_name"), [(failed_check,)])


def test_fact_keeps_previous_version_when_its_checks_fail(spark, warehouse, tmp_path):
    tables = make_clean_tables()
    for run, (year, blocked_marts, stored_year) in enumerate(
        [(2012, set(), 2012), (2009, {"fact_sales"}, 2012), (2013, set(), 2013)]
    ):
        tables["raw_order_header"][0]["order_date"] = datetime(year, 5, 1)
        source = write_source(tmp_path / str(run), tables)
        assert (
            get_unpublished_marts(warehouse_gated_build(spark, source, warehouse))
            == blocked_marts
        )
        assert warehouse.marts["fact_sales"].first().order_month.year == stored_year


@pytest.fixture(scope="module")
def built_warehouse(spark, messy_source):
    warehouse = Warehouse.temporary(spark)
    write_star(warehouse, messy_source)
    return warehouse


@pytest.mark.parametrize(
    "name",
    [
        "sales_dashboard",
        "sales_by_region_category",
        "revenue_by_customer_type",
        "sales_by_quarter_region",
        "reconcile_order_totals",
        "reconcile_product_revenue",
    ],
)
def test_queries_on_stored_star_schema_match_sql_spec(
    spark, messy_source, built_warehouse, name
):
    result_df = all_jobs()[name](spark, built_warehouse.raw, built_warehouse)
    assert any("/marts/" in path for path in result_df.inputFiles())
    assert_matches_sql(result_df, load_spec_sql(name), messy_source)


def test_drill_through_totals_match_dashboard_cells(
    spark, messy_source, built_warehouse
):
    date_range = {"first_day": date(2012, 2, 29), "last_day": date(2013, 12, 31)}
    card_attributes = {
        "month": ["date.year_month"],
        "top_products": ["product.product_name"],
        "region_category": ["territory.region_group", "product.category_name"],
        "leaderboard": ["sales_person.sales_person_name"],
    }
    dashboard_df = sales_dashboard(spark, messy_source, built_warehouse, **date_range)
    rows = dashboard_df.orderBy("net_amount").collect()
    # Keep the row with the highest net amount for each card and combination of null labels.
    top_rows = {
        f"{row.card} {row.label is None} {row.sublabel is None}": row for row in rows
    }
    assert "region_category True True" in top_rows
    cells = {
        name: dict(zip(card_attributes[row.card], row[1:3]))
        for name, row in top_rows.items()
    }
    lines_df = star_cell_drill_through(
        spark,
        messy_source,
        built_warehouse,
        cells,
        whole_rows=["product"],
        **date_range,
    )
    all_products_match = F.expr("every(product.product_name <=> product_name)")
    aggregations = [F.sum("net_amount"), F.count("*"), all_products_match]
    expected = [
        (name, row.net_amount, row.line_count, True) for name, row in top_rows.items()
    ]
    assert_same_rows(lines_df.groupBy("cell").agg(*aggregations), expected)
    orders_df = top_rep_drill_through(spark, messy_source, **date_range)
    assert (
        orders_df.agg(F.sum("net_amount")).first()[0]
        == top_rows["leaderboard False True"].net_amount
    )


def test_custom_star_query_matches_sql(spark, messy_source, built_warehouse):
    query = {"by": ["fact.is_online"], "measures": ["units"], "first_day": "2014-01-01"}
    expected_sql = """
        SELECT 'mine' AS question, online_order_flag::VARCHAR AS label_1,
               sum(order_qty)::BIGINT AS units
        FROM raw_order_detail JOIN raw_order_header USING (sales_order_id)
        WHERE year(order_date) BETWEEN 2014 AND 2030 GROUP BY 2"""
    result_df = star_question(spark, messy_source, built_warehouse, {"mine": query})
    assert_matches_sql(result_df, expected_sql, messy_source)


@pytest.mark.parametrize(
    "question",
    [{"by": ["product.smell"]}, {"where": {"shop.name": "= 1"}}, {"measures": ["joy"]}],
)
def test_rejects_unknown_attributes_and_measures(spark, built_warehouse, question):
    with pytest.raises(ValueError, match="smell|shop|joy"):
        star_question(spark, built_warehouse.raw, built_warehouse, {"mine": question})


def test_reconciliation_flags_only_fact_layer_for_broken_fact_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        facts, "line_amounts", lambda: [F.expr("2 * line_total AS net_amount")]
    )
    source = write_source(tmp_path, make_clean_tables())
    assert [row.layer for row in reconcile_order_totals(spark, source).collect()] == [
        "fact"
    ]
    assert_same_rows(reconcile_product_revenue(spark, source), [("Oar", 20, 40)])


def test_detects_null_and_duplicate_raw_keys(spark, warehouse, tmp_path):
    tables = {
        "raw_customer": [{"customer_id": key} for key in (1, 1, 1, 2, 2, 3, None)],
        "raw_person": [{"business_entity_id": key} for key in (1, None, None, None)],
    }
    report_df = raw_key_checks(spark, write_source(tmp_path, tables), warehouse)
    expected = [
        ("raw_customer", "unique", 2),
        ("raw_customer", "not_null", 1),
        ("raw_person", "not_null", 3),
    ]
    assert_same_rows(report_df.where("failures > 0").drop("column_name"), expected)
    assert warehouse.audit["raw_failures"].count() == 9


@pytest.mark.parametrize("name", ["master_data", "order", "mart"])
def test_audit_table_contains_all_failing_rows(
    spark, built_warehouse, messy_source, name
):
    is_row_level_check = "check_type <> 'unique'"
    report_df = all_jobs()[f"{name}_checks"](spark, messy_source, built_warehouse)
    report_df = report_df.where(is_row_level_check).where("failures > 0")
    failures_df = built_warehouse.audit[f"{name}_failures"].where(is_row_level_check)
    assert_same_rows(
        failures_df.groupBy("model", "column_name", "check_type").count(), report_df
    )


def test_suites_declare_expected_number_of_checks():
    check_suites = (
        suites.RAW_CHECKS,
        suites.STAGING_CHECKS,
        suites.MART_CHECKS,
        LENDING_CHECKS,
    )
    assert [sum(map(len, suite.values())) for suite in check_suites] == [4, 52, 35, 14]


def test_each_library_line_is_loaded_or_rejected_exactly_once(
    spark, warehouse, messy_source
):
    for _ in range(2):
        library_load(spark, messy_source, warehouse)
    lines_df = read_table(spark, messy_source, "csv_lines").where(
        "line_no > 1 AND folder <> 'rates'"
    )
    num_loaded = sum(
        warehouse.staging[name].count() for name in ("books", "members", "loans")
    )
    assert (
        num_loaded + warehouse.audit["library_rejected_lines"].count()
        == lines_df.count()
    )


def test_all_currency_keys_exist_in_dimension(spark, warehouse, messy_source):
    keys_df = (
        fact_sales_currency(spark, messy_source, warehouse)
        .select("currency_key")
        .dropna()
    )
    assert keys_df.join(
        warehouse.marts["dim_currency"], "currency_key", "anti"
    ).isEmpty()


@pytest.mark.parametrize("rate", ["0.3333", "-123456789012.3333"])
def test_discount_amount_preserves_eight_decimal_places(spark, tmp_path, rate):
    tables = make_clean_tables()
    price = Decimal("10.0001")
    for line in tables["raw_order_detail"]:
        line.update(order_qty=3, unit_price=price, unit_price_discount=Decimal(rate))
    fact_df = fact_sales(spark, write_source(tmp_path, tables))
    assert fact_df.first().discount_amount == price * 3 * Decimal(rate)


def test_date_dimension_excludes_end_date(spark):
    dates_df = date_dimension(spark, date(2020, 12, 31), date(2021, 1, 2))
    actual_df = dates_df.select(
        "day_name", "iso_week", "is_quarter_start", "is_month_end"
    )
    assert_same_rows(
        actual_df, [("Thursday", 53, False, True), ("Friday", 53, True, False)]
    )
    assert date_dimension(spark, date(2021, 1, 2), date(2021, 1, 1)).isEmpty()


def test_revenue_calendar_covers_all_order_dates(spark, tmp_path):
    order_dates = [
        datetime(2009, 12, 29, 8),
        datetime(2012, 5, 1),
        datetime(2031, 1, 2, 23),
        None,
    ]
    orders = [
        {"sales_order_id": n, "order_date": day, "total_due": 5}
        for n, day in enumerate(order_dates)
    ]
    calendar_df = calendar_daily_revenue(
        spark, write_source(tmp_path, {"raw_order_header": orders})
    )
    totals_df = calendar_df.agg(F.count("*"), F.sum("order_count"), F.sum("revenue"))
    assert_same_rows(totals_df, [((order_dates[2] - order_dates[0]).days + 1, 3, 15)])


def test_freshness_thresholds_are_inclusive(spark, tmp_path):
    tables = make_clean_tables()
    expected = {
        "raw_person": (datetime(2015, 1, 3), "pass"),
        "raw_product": (datetime(2015, 1, 2, 23, 59, 59, 999_999), "warn"),
        "raw_customer": (datetime(2015, 1, 1), "warn"),
        "raw_category": (datetime(2014, 12, 31, 23, 59, 59, 999_999), "error"),
    }
    for name, (modified_at, _) in expected.items():
        tables[name][0]["modified_date"] = modified_at
    report_df = source_freshness(
        spark, write_source(tmp_path, tables), now=datetime(2015, 1, 4)
    )
    actual_df = report_df.dropna().select("table_name", "newest_modified", "status")
    assert_same_rows(
        actual_df, [(name, *freshness) for name, freshness in expected.items()]
    )
