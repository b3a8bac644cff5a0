"""Test the CLI and ad hoc SQL queries."""

import json
from decimal import Decimal

import pytest

from starmart.adhoc import run_sql
from starmart.cli import main
from starmart.jobs import all_jobs
from starmart.sources.files import read_csv
from starmart.storage.exports import read_export
from tests.comparing import assert_matches_sql

PORTABLE_QUERIES = {
    "right join": """
        SELECT c.customer_id, sales_order_id
        FROM raw_order_header h RIGHT JOIN raw_customer c ON h.customer_id = c.customer_id""",
    "in and exists": """
        SELECT customer_id FROM raw_customer c
        WHERE territory_id IN (SELECT territory_id FROM raw_territory)
          AND EXISTS (SELECT 1 FROM raw_order_header h WHERE h.customer_id = c.customer_id)""",
    "scalar and correlated subqueries": """
        SELECT product_id, (SELECT count(*) FROM raw_category) AS categories FROM raw_product p
        WHERE list_price = (SELECT max(list_price) FROM raw_product WHERE color = p.color)""",
    "chained steps and having": """
        WITH paid AS (SELECT * FROM raw_order_header WHERE total_due > 0),
        busy AS (SELECT status, count(*) AS n FROM paid GROUP BY 1 HAVING n > 25)
        SELECT DISTINCT n FROM busy UNION SELECT 0""",
    "generated and literal rows": """
        SELECT n, word FROM range(3) AS r (n) JOIN (VALUES (1, 'one')) AS v (m, word) ON n <= m""",
}


@pytest.mark.parametrize("name", PORTABLE_QUERIES)
def test_standard_sql_runs_on_source_tables(spark, messy_source, name):
    query = PORTABLE_QUERIES[name]
    assert_matches_sql(run_sql(spark, messy_source, query), query, messy_source)


def test_parameter_binding_prevents_sql_injection(spark, messy_source):
    query = "SELECT product_id FROM raw_product WHERE list_price > {} OR name = {}"
    actual = run_sql(
        spark, messy_source, query.format("?", "?"), [Decimal(500), "' OR ''='"]
    )
    assert_matches_sql(actual, query.format(500, "NULL"), messy_source)


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(all_jobs())


def test_run_accepts_typed_settings_and_exports_result(spark, messy_source, tmp_path):
    settings = [
        "statuses=[3]",
        "first_day=2011-01-01",
        "least_total=-5",
        "purchase_order_like=%",
    ]
    command = [
        "run",
        "order_search",
        "--source",
        messy_source,
        "--export",
        str(tmp_path),
    ]
    assert (
        main(
            [*command, "--format", "csv", *(f"--set={setting}" for setting in settings)]
        )
        == 0
    )
    assert {row.status for row in read_export(spark, str(tmp_path)).collect()} == {3}


def test_fail_if_condition_sets_exit_code(spark, messy_source):
    command = ["run", "price_bands", "--source", messy_source, "--fail-if"]
    assert [main([*command, f"transactions {operator} 0"]) for operator in "<>"] == [
        0,
        1,
    ]


def test_loaded_files_can_be_queried(spark, tmp_path, capsys):
    (tmp_path / "seed.csv").write_text("id,word\n1,alpha\n2,beta\n")
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", "cli_"]
    for _ in range(2):
        main(["load", str(tmp_path / "seed.csv"), "words", *warehouse_args])
    main(
        [
            "sql",
            "SELECT upper(word) FROM cli_raw.words WHERE id = ?",
            "--arg",
            "2",
            *warehouse_args,
        ]
    )
    assert "BETA" in capsys.readouterr().out
    main(["unused", *warehouse_args])
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_landing_files_can_be_loaded_as_lines(spark, tmp_path, capsys):
    (tmp_path / "drop" / "loans").mkdir(parents=True)
    (tmp_path / "drop" / "loans" / "a.csv").write_text("book_id,loan_id\n1,2\nn/a,3\n")
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", "drop_"]
    main(
        [
            "load",
            f"{tmp_path}/drop/**/*.csv",
            "csv_lines",
            "--format",
            "lines",
            *warehouse_args,
        ]
    )
    main(["run", "csv_rejected_lines", *warehouse_args])
    assert "bad book_id" in capsys.readouterr().out


def test_staging_views_can_be_queried_in_a_fresh_catalog(
    spark, messy_source, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path), "--prefix"]
    main(
        [
            "run",
            "raw_full_reload",
            "--source",
            messy_source,
            *warehouse_args,
            "loading_",
        ]
    )
    main(
        [
            "sql",
            "SELECT DISTINCT customer_type FROM later_staging.customer",
            *warehouse_args,
            "later_",
        ]
    )
    assert "individual" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing"],
        ["order_page", "--set", "colour=red"],
        ["order_page", "--set", "size=many"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments, "--source", "unused"])
