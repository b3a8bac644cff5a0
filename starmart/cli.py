"""Run the warehouse's jobs, query its tables and load files into it."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
import typing
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import UnionType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmart.adhoc import run_sql
from starmart.jobs import Job, all_jobs
from starmart.plans.lending.models import LENDING_MODELS
from starmart.plans.warehouse.staging import SALES_MODELS
from starmart.runtime.scratch import materialize
from starmart.runtime.session import build_session
from starmart.sources import files
from starmart.sources.csv_text import read_lines
from starmart.sources.external import csv_source, database_source
from starmart.sources.jdbc import Database, DatabaseTable
from starmart.sources.tables import Source
from starmart.storage.exports import FORMATS, export
from starmart.storage.warehouse import Warehouse

_SOURCE_TYPES = ("parquet", "csv", "database")
_READERS = {
    "csv": files.read_csv,
    "json": files.read_json,
    "json_array": lambda spark, pattern: files.read_json(spark, pattern, array=True),
    "lines": read_lines,
    "parquet": files.read_parquet,
}
# Parsers for `--set` values by parameter type. Other types are parsed as JSON.
_VALUE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Decimal: Decimal,
    float: float,
    int: int,
    str: str,
}


class UsageError(Exception):
    """Raised when the command-line arguments are invalid."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        return options.command(options) or 0
    except UsageError as error:
        parser.error(str(error))


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs with their parameters."""
    entries = []
    for name, job in all_jobs().items():
        settings = [
            f"{param.name}={param.default}"
            for param in _get_job_parameters(job).values()
        ]
        entries.append(
            f"{' '.join([name, *settings])}\n    {job.__doc__.splitlines()[0]}\n"
        )
    sys.stdout.write("".join(entries))


def _run_job(options: argparse.Namespace) -> int:
    """Run a job. Without --source it reads the warehouse's raw layer."""
    job = all_jobs().get(options.job)
    if job is None:
        raise UsageError(
            f"there is no job {options.job!r}; `starmart list` shows all jobs"
        )
    if not (options.source or options.warehouse):
        raise UsageError("name a --source, a --warehouse or both")
    job_kwargs = dict(_parse_setting(job, setting) for setting in options.set)
    spark, warehouse = _connect(options)
    if "warehouse" in inspect.signature(job).parameters:
        job_kwargs["warehouse"] = warehouse
    source = _open_source(spark, options) if options.source else warehouse.raw
    return _output_result(job(spark, source, **job_kwargs), options)


def _run_query(options: argparse.Namespace) -> int:
    """Run Spark SQL over the source's tables and the warehouse's layers."""
    spark, warehouse = _connect(options)
    if warehouse:
        warehouse.open_layers()
        _restore_staging_views(warehouse)
    source = _open_source(spark, options) if options.source else {}
    return _output_result(run_sql(spark, source, options.query, options.arg), options)


def _load_files(options: argparse.Namespace) -> None:
    """Overwrite a raw table with data from files, inferring the schema."""
    spark, warehouse = _connect(options)
    table = warehouse.raw.table(options.table)
    loaded_df = table.replace(_READERS[options.format](spark, options.pattern))
    print(f"{table.name}: {loaded_df.count()} rows, {loaded_df.schema.simpleString()}")


def _list_unused(options: argparse.Namespace) -> None:
    """List the folders of superseded table versions. Run it while no job is writing."""
    _, warehouse = _connect(options)
    for layer in warehouse.open_layers():
        for folder in layer.unused_folders():
            print(folder)


def _restore_staging_views(warehouse: Warehouse) -> None:
    """Recreate missing staging views, since the catalog starts empty without a metastore."""
    for name, model in {**SALES_MODELS, **LENDING_MODELS}.items():
        if model.raw_table in warehouse.raw and name not in warehouse.staging:
            model.publish(warehouse, name)


def _connect(options: argparse.Namespace) -> tuple[SparkSession, Warehouse | None]:
    spark = SparkSession.getActiveSession() or build_session(options.master)
    return spark, (
        Warehouse(spark, options.warehouse, options.prefix)
        if options.warehouse
        else None
    )


def _open_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    aliases = dict(alias.split("=", 1) for alias in options.alias)
    if options.source_type == "csv":
        multiline = not options.one_line_records
        return csv_source(spark, options.source, aliases, records_span_lines=multiline)
    if options.source_type == "database":
        config = json.loads(Path(options.source).read_text(encoding="utf-8"))
        table_refs = config.pop("tables")
        database = Database(**config)
        tables = {
            name: DatabaseTable(database, *ref.split(".", 1))
            for name, ref in table_refs.items()
        }
        return database_source(spark, tables, aliases)
    return options.source


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.fail_if:
        result = materialize(result)
    if options.export:
        csv_options = (
            {"separator": options.separator} if options.format == "csv" else {}
        )
        print(export(result, options.export, options.format, **csv_options))
    else:
        result.show(options.rows, truncate=60)
    if options.fail_if and (failed_count := result.where(options.fail_if).count()):
        print(f"{failed_count} rows have {options.fail_if}", file=sys.stderr)
        return 1
    return 0


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    params = inspect.signature(job).parameters.items()
    return {
        name: param
        for name, param in params
        if name not in ("spark", "source", "warehouse")
    }


def _parse_setting(job: Job, setting: str) -> tuple[str, Any]:
    name, _, raw_value = setting.partition("=")
    if name not in _get_job_parameters(job):
        raise UsageError(
            f"{job.__name__} has no parameter {name!r}, only {list(_get_job_parameters(job))}"
        )
    param_type = typing.get_type_hints(job)[name]
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    try:
        return name, _VALUE_PARSERS.get(param_type, json.loads)(raw_value)
    except (ValueError, ArithmeticError) as error:
        raise UsageError(f"{raw_value!r} is not a value for {name}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)
    run = add_command("run", _run_job)
    query = add_command("sql", _run_query)
    load = add_command("load", _load_files)
    unused = add_command("unused", _list_unused)

    run.add_argument("job")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    query.add_argument("query")
    query.add_argument(
        "--arg", action="append", default=[], help="value for the next ? marker"
    )
    load.add_argument("pattern", help="path of the files; * and /**/ are wildcards")
    load.add_argument("table")
    load.add_argument("--format", choices=_READERS, default="csv")
    for cmd in (run, query):
        cmd.add_argument(
            "--source", help="folder of tables, or JSON file describing a database"
        )
        cmd.add_argument("--source-type", choices=_SOURCE_TYPES, default="parquet")
        cmd.add_argument(
            "--one-line-records",
            action="store_true",
            help="no CSV field spans lines: split files",
        )
        cmd.add_argument(
            "--alias", action="append", default=[], metavar="COLUMN=SOURCE_NAME"
        )
        cmd.add_argument("--rows", type=int, default=50, help="number of rows to show")
        cmd.add_argument(
            "--export", metavar="PATH", help="write the whole result here instead"
        )
        cmd.add_argument("--format", choices=FORMATS, default="parquet")
        cmd.add_argument(
            "--separator", default=",", help="between the fields of a CSV export"
        )
        cmd.add_argument(
            "--fail-if", metavar="CONDITION", help="exit with 1 if any row meets it"
        )
    for cmd in (run, query, load, unused):
        cmd.add_argument(
            "--warehouse", required=cmd in (load, unused), help="warehouse folder"
        )
        cmd.add_argument(
            "--prefix", default="", help="prefix of the layers' database names"
        )
        cmd.add_argument("--master", help="Spark master, unless spark-submit names one")
    return parser
