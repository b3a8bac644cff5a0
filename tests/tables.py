"""Small source tables for tests. All names, text and malformed CSV lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.schemas import CSV_FOLDER_SCHEMAS, TABLE_SCHEMAS

Tables = dict[str, list[dict]]

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "  padded  ",
    "\ttab",
    "no-break\u00a0",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines\r",
    "#hash",
    "Straße 🚤 箱",
    "see ref-2041 and REF-12",
    "long " * 500,
]
EDGE_CASE_TIMESTAMPS = [
    datetime(2009, 12, 31, 23, 59, 59),
    datetime(2011, 7, 1),
    datetime(2012, 2, 29),
    datetime(2013, 3, 10, 2, 30),
    datetime(2013, 11, 3, 1, 30, 0, 1),
    datetime(2013, 12, 31, 23, 59, 59, 999_999),
    datetime(2014, 1, 1),
    datetime(2014, 6, 30, 23, 59, 59),
    datetime(2031, 1, 1),
]
_AMOUNTS = [
    "0",
    "0.005",
    "-0.005",
    "49.9999",
    "50",
    "100",
    "200",
    "500",
    "1000",
    "5000",
    "-12.345",
]
_BUYER_CODES = [
    *(
        "PO-15",
        "PO-5",
        "PO-🚤5",
        "PO-\n5",
        "po_ß5",
        "2.7",
        "-2.5",
        " +007 ",
        "1e3",
        "1,000",
        "5.",
    ),
    *(
        "2147483647.5",
        "-2147483648.4",
        "99999999.995",
        "0." + "4" * 60,
        "0" * 50 + "12",
        "9" * 45,
    ),
    *("2012-02-29", "2013-02-29", " 2012-01-05 ", "2012-1-5", "12\n", "\t12", "١٢", ""),
]
_CSV_VALUES = {
    "bigint": ([*"1111223456", "007", "-3"], ["n/a", " 4", "+4", "4.0", "9" * 19]),
    "int": (["1999", "2004"], ["3000000000", "1e3"]),
    "double": (["1.25", "4", "-0.5", "31.465917"], [".5", "1e3", "NaN"]),
    "date": (["2012-02-29", "2012-03-10", "2011-12-31"], ["2013-02-29", "2012-3-1"]),
    "string": (
        ["VRK", "VRK", "VRK", "vrk", "NA", " a, b ", 'the "one"', '"', "é\\"],
        [],
    ),
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema; omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_source(source_dir: Path, tables: Tables) -> str:
    """Write a complete source folder, in which the tables that are not given are empty."""
    for name in TABLE_SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def make_clean_tables() -> Tables:
    """Build a minimal sales dataset that passes every data quality check."""
    order_line = {
        "sales_order_id": 1,
        "product_id": 1,
        "order_qty": 1,
        "line_total": 10,
    }
    return {
        "raw_category": [{"product_category_id": 1, "name": "Boats"}],
        "raw_subcategory": [{"product_subcategory_id": 1, "product_category_id": 1}],
        "raw_product": [{"product_id": 1, "name": "Oar", "product_subcategory_id": 1}],
        "raw_territory": [{"territory_id": 1, "name": "North", "group_name": "Europe"}],
        "raw_person": [
            {"business_entity_id": 1, "person_type": "IN", "first_name": "Ila"}
        ],
        "raw_sales_person": [
            {"business_entity_id": 1, "territory_id": 1, "commission_pct": 1}
        ],
        "raw_customer": [{"customer_id": 1, "person_id": 1}],
        "raw_order_header": [
            {
                "sales_order_id": 1,
                "order_date": datetime(2012, 5, 1),
                "customer_id": 1,
                "sub_total": Decimal("20.01"),
            }
        ],
        "raw_order_detail": [
            {**order_line, "sales_order_detail_id": i} for i in (1, 2)
        ],
    }


def make_messy_tables(seed: int) -> Tables:
    """Generate random tables with nulls, ties, hot keys, boundary values and orphaned rows."""
    rng = _RandomDataGenerator(seed)
    names = [
        "Oar",
        "oar",
        "Oar ",
        "Sail",
        "Rope",
        "Äxe",
        "\uffee",
        "🚤",
        "",
        "NA",
        *"ABCDEFGH",
    ]
    name_parts = ["Ila", " Bo ", "", " ", "\tKe", "\u00a0"]
    regions = ["North America", "Europe", "Pacific", "europe", ""]
    line_choices = {"order_qty": [-1, 0, 1, 2, 5, 120], "product_id": rng.ids(44)}
    updates = [
        {
            **row,
            "extract_no": rng.randint(1, 3),
            "sales_order_id": rng.choice([1, 1, 2, 999]),
            "sales_order_detail_id": rng.randint(1, 40),
        }
        for row in rng.rows("order_detail_updates", 120, **line_choices)
    ]
    for row in updates[::2]:
        row["modified_date"] = datetime(
            2032, 1, 2 * row["extract_no"] + rng.randint(0, 3)
        )
    extracts = [
        {**row, "extracted_at": extracted_at}
        for extracted_at in EDGE_CASE_TIMESTAMPS[1:7]
        for row in rng.sample(
            rng.rows("customer_extracts", 50, territory_id=[1, 1, 2]), 40
        )
    ]
    return {
        "raw_category": rng.rows(
            "raw_category", 6, name=["Boats", "Gear", "gear", "Maps", None]
        ),
        "raw_subcategory": rng.rows(
            "raw_subcategory", 16, product_category_id=range(1, 8)
        ),
        "raw_product": rng.rows(
            "raw_product", 40, name=names, product_subcategory_id=range(18)
        ),
        "raw_territory": rng.rows(
            "raw_territory", 12, name=[*names, None], group_name=regions
        ),
        "raw_sales_person": rng.rows("raw_sales_person", 6, territory_id=rng.ids(14)),
        "raw_person": rng.rows(
            "raw_person",
            60,
            person_type=["IN", "SC", "GC", "EM", "in"],
            parent_id=rng.ids(64),
            **dict.fromkeys(["first_name", "middle_name", "last_name"], name_parts),
        ),
        "raw_customer": rng.rows(
            "raw_customer", 50, person_id=rng.ids(64), store_id=[None, 3]
        ),
        "raw_order_header": rng.rows(
            "raw_order_header",
            320,
            status=range(8),
            customer_id=rng.ids(55),
            sales_person_id=[None, None, *range(1, 8)],
            territory_id=rng.ids(14),
            currency_rate_id=[None, None, *range(1, 10)],
            purchase_order_number=_BUYER_CODES,
            account_number=["77-310-1", "77", "-", "a--b", ""],
        ),
        "raw_order_detail": [
            {**row, "sales_order_id": order_id, "sales_order_detail_id": detail_id}
            for (order_id, detail_id), row in zip(
                sorted(
                    {
                        (rng.choice(rng.ids(330)), rng.randint(1, 600))
                        for _ in range(1000)
                    }
                ),
                rng.rows("raw_order_detail", 1000, **line_choices),
                strict=False,
            )
        ],
        "order_detail_updates": updates + updates[::7],
        "customer_extracts": extracts + extracts[::9],
        "csv_lines": [
            line for folder in CSV_FOLDER_SCHEMAS for line in rng.csv_lines(folder)
        ],
        "documents": rng.rows(
            "documents",
            30,
            text=["", "Big DATA", "dat a", "🚤 metadata"],
            source=["SRC7x", "ſrc7"],
        ),
        "labels": rng.rows("labels", 40, quality=[0, 1, None])[5:],
    }


class _RandomDataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        """Return a skewed pool of IDs to sample from, with 1 as the hot key."""
        return [*range(1, count + 1), *[1] * (count // 2)]

    def rows(self, table: str, count: int, **choices) -> list[dict]:
        """Generate rows with a sequential first column; null out other values at a 1/12 rate."""
        key_field, *fields = StructType.fromDDL(TABLE_SCHEMAS[table])

        def generate_value(field):
            if self.randrange(12) == 0:
                return None
            if field.name in choices:
                return self.choice(choices[field.name])
            return self._of_type(field.dataType)

        return [
            {
                key_field.name: row_id,
                **{field.name: generate_value(field) for field in fields},
            }
            for row_id in range(1, count + 1)
        ]

    def csv_lines(self, folder: str) -> list[dict]:
        """Generate line records for a folder of CSV files.

        Covers reordered, missing and extra columns, plus headerless and header-only files.
        """
        schema = StructType.fromDDL(CSV_FOLDER_SCHEMAS[folder])
        columns = [(field.name, field.dataType.simpleString()) for field in schema]
        files = {
            "plain.csv": self._csv_file(columns, 40),
            "Shuffled 100%.csv": self._csv_file(self.sample(columns, len(columns)), 40),
            "other=columns.csv": self._csv_file(
                [("note", "string"), *columns[:-1]], 15
            ),
            "headless.csv": self._csv_file(columns, 3)[1:],
            "header_only.csv": self._csv_file(columns, 0),
        }
        return [
            {"folder": folder, "file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in files.items()
            for line_no, text in lines
        ]

    def _csv_file(
        self, columns: list[tuple[str, str]], count: int
    ) -> list[tuple[int, str]]:
        def generate_cell(name: str, type_name: str) -> str:
            valid_values, invalid_values = _CSV_VALUES[type_name]
            if name == "timestamp":
                valid_values = [
                    str(1_309_478_400 + 86_400 * days) for days in (0, 243, 244, 915)
                ]
            return self.choice(
                valid_values if self.randrange(10) else ["", "", *invalid_values]
            )

        def format_line(cells: list[str]) -> str:
            quote_flags = [
                bool(set(text) & set('",')) or not self.randrange(4) for text in cells
            ]
            return ",".join(
                '"' + text.replace('"', '""') + '"' if should_quote else text
                for text, should_quote in zip(cells, quote_flags, strict=True)
            )

        lines = [format_line([name for name, _ in columns])]
        for _ in range(count):
            text = format_line([generate_cell(*column) for column in columns])
            bad_lines = [
                "",
                "  ",
                "junk",
                text + ",x",
                '"' + text,
                text + 'a"b',
                lines[-1],
            ]
            lines.append(text if self.randrange(6) else self.choice(bad_lines))
        return list(enumerate(lines, start=1))

    def _of_type(self, data_type):
        type_name = data_type.typeName()
        if type_name == "decimal":
            random_value = Decimal(self.randint(-(10**8), 3 * 10**9)).scaleb(-6)
            return round(
                self.choice([random_value, Decimal(self.choice(_AMOUNTS))]),
                data_type.scale,
            )
        if type_name == "timestamp_ntz":
            random_value = datetime(2011, 1, 1) + timedelta(
                hours=self.randrange(4 * 365 * 24)
            )
            return self.choice(
                [random_value, random_value, self.choice(EDGE_CASE_TIMESTAMPS)]
            )
        return self.choice(
            {"string": EDGE_CASE_STRINGS, "boolean": [True, False]}.get(
                type_name, [1, 2, 3]
            )
        )
