"""Tests for file, raw CSV, database and in-memory sources. All edge-case strings are synthetic."""

import csv
import json
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.sources import csv_text, files
from starmart.sources.frames import create_dataframe
from starmart.storage.exports import FORMATS, export, read_export
from tests.comparing import assert_same_rows
from tests.tables import EDGE_CASE_STRINGS, EDGE_CASE_TIMESTAMPS


@pytest.fixture(scope="module")
def awkward_rows(spark):
    rng = random.Random(2)
    fuzz_strings = [
        "".join(rng.choices('a ,"\\\r\n\t\0\ufeff\u2028', k=n % 7)) for n in range(400)
    ]
    strings = [None, *EDGE_CASE_STRINGS, *fuzz_strings]
    timestamps = [None, *EDGE_CASE_TIMESTAMPS]
    amounts = [None, Decimal("0.00000001"), Decimal("-123456789012345678.12345678")]
    records = [
        (text, row_id, rng.choice(timestamps), rng.choice(amounts), rng.choice(strings))
        for row_id, text in enumerate(strings)
    ]
    schema = (
        "first string, id bigint, at timestamp_ntz, amount decimal(30,8), last string"
    )
    return create_dataframe(spark, records, schema)


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_overwrites_previous_and_round_trips(
    spark, tmp_path, awkward_rows, file_format
):
    for df in (awkward_rows.limit(3), awkward_rows.limit(0), awkward_rows):
        export(df, str(tmp_path), file_format)
        assert_same_rows(read_export(spark, str(tmp_path)), df)


@pytest.mark.parametrize("file_format", FORMATS)
def test_spark_reader_returns_only_latest_successful_export(
    spark, tmp_path, file_format
):
    export(spark.range(5), str(tmp_path), file_format)
    export(spark.range(7, 9), str(tmp_path), file_format)
    with pytest.raises(PySparkException):
        export(
            spark.range(8).where("assert_true(id < 7) IS NULL"),
            str(tmp_path),
            file_format,
        )
    reader = spark.read.format(file_format.removesuffix("_array")).schema("id long")
    reader = reader.options(header=True, multiLine=file_format == "json_array")
    assert_same_rows(reader.load(str(tmp_path), recursiveFileLookup=True), [(7,), (8,)])


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "current").mkdir()
    (tmp_path / "current" / "mine.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        export(spark.range(1), str(tmp_path), "csv")
    assert (tmp_path / "current" / "mine.txt").read_text() == "kept"


def test_csv_output_is_readable_by_standard_parser(tmp_path, awkward_rows):
    files.write_csv(awkward_rows, str(tmp_path / "out"))
    actual = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            actual += [
                (int(row["id"]), row["last"]) for row in csv.DictReader(csv_file)
            ]
    assert_same_rows(actual, awkward_rows.select("id", "last").fillna(""))


def test_write_json_arrays_preserves_order_across_files(spark, tmp_path, as_if_large):
    df = spark.range(90).orderBy(F.desc("id"))
    files.write_json_arrays(df, str(tmp_path / "out"), rows_per_file=25)
    arrays = [
        json.loads(path.read_text())
        for path in sorted((tmp_path / "out").glob("part-*"))
    ]
    assert list(map(len, arrays)) == [25, 25, 25, 15]
    assert [row["id"] for array in arrays for row in array] == list(reversed(range(90)))


def test_read_csv_infers_schema_with_recursive_glob(spark, tmp_path):
    path = tmp_path / "a" / "b" / "countries.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes(b"code,rank,since\r\nNA,1,2008-04-30\r\nDE,,\r\n")
    (tmp_path / "notes.txt").write_text("not a table")
    actual_df = files.with_source_file(files.read_csv(spark, f"{tmp_path}/**/*.csv"))
    expected = [
        ("NA", 1, date(2008, 4, 30), f"file:{path}"),
        ("DE", None, None, f"file:{path}"),
    ]
    assert_same_rows(actual_df, expected)


@pytest.fixture
def drop_folder(spark, tmp_path) -> Path:
    """Create two CSV files with different column orders; the first spans many input splits."""
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "long +1.csv").write_text(
        "id,name\n" + "".join(f"{n},n{n}\n" for n in range(2, 500))
    )
    (folder / "short.csv").write_bytes(
        b'name,id\r\n"a, ""b""",7\r\n\r\nx,n/a\r\n"open,1\r\n'
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 512)
    yield folder
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_parse_lines_maps_columns_by_per_file_header(spark, drop_folder):
    lines_df = csv_text.read_lines(spark, f"{drop_folder}/*.csv")
    parsed_df = csv_text.parse_lines(lines_df, "id int, name string")
    expected = [("long +1.csv", n, n, f"n{n}") for n in range(2, 500)]
    assert_same_rows(
        csv_text.valid_records(parsed_df), [*expected, ("short.csv", 2, 7, 'a, "b"')]
    )
    assert_same_rows(
        csv_text.rejected_lines(parsed_df).select("folder", "line_no", "problem"),
        [
            ("drop", 3, "empty line"),
            ("drop", 4, "bad id"),
            ("drop", 5, "broken quoting"),
        ],
    )


def test_csv_with_single_line_records_is_split_across_partitions(spark, drop_folder):
    pattern = f"{drop_folder}/long*"
    df = files.read_csv(spark, pattern, "id int, name string", records_span_lines=False)
    assert df.select(F.spark_partition_id()).distinct().count() > 5
    assert_same_rows(df, [(n, f"n{n}") for n in range(2, 500)])


def test_rows_are_counted_per_file(spark, drop_folder):
    counts_df = csv_text.count_file_rows(spark, f"{drop_folder.parent}/**/*.csv").drop(
        "file_path"
    )
    expected = [
        ("drop", "long +1.csv", "id,name", 498),
        ("drop", "short.csv", "name,id", 3),
    ]
    assert_same_rows(counts_df, expected)


def test_long_quoted_field_is_parsed_without_truncation(spark):
    lines = [("f", "a.csv", 1, "text"), ("f", "a.csv", 2, '"' + 'a"",' * 200_000 + '"')]
    schema = "folder string, file_name string, line_no bigint, line_text string"
    parsed_df = csv_text.parse_lines(
        create_dataframe(spark, lines, schema), "text string"
    )
    assert csv_text.valid_records(parsed_df).first().text == 'a",' * 200_000


@pytest.mark.parametrize("frame", [pd.DataFrame, pa.table])
def test_create_dataframe_matches_columns_by_name(spark, frame):
    actual_df = create_dataframe(
        spark, frame({"b": ["x", None], "a": [1, 2]}), "a int, b string"
    )
    assert_same_rows(actual_df, [(1, "x"), (2, None)])
