"""Test strict CSV ingestion against a character-by-character reference parser."""

import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DateType, DecimalType

from tests.builders import collect_by_key, collect_values
from tillbook.operators.csv_lines import LEDGER_CSV, SELLER_CSV, parse_lines
from tillbook.plans.csv_load import load_delivery
from tillbook.queries import tables as table_queries
from tillbook.sources import schemas
from tillbook.sources.keyed import read_published
from tillbook.sources.publishing import OutputFolder


def reference_split_record(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def reference_cast_field(text, data_type):
    if isinstance(data_type, DateType):
        try:
            is_iso = re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            return date.fromisoformat(text) if is_iso else None
        except ValueError:
            return None
    if isinstance(data_type, DecimalType):
        if not re.fullmatch(r"-?\d+(\.\d+)?", text, re.A):
            return None
        unscaled = Fraction(Decimal(text)) * 10**data_type.scale
        return (
            Decimal(text)
            if unscaled.denominator == 1 and abs(unscaled) < 10**data_type.precision
            else None
        )
    return text


def reference_parse_line(line, layout):
    """Return the line as a tuple of typed values, or the rejection reason if it is invalid."""
    fields = reference_split_record(line)
    if fields is None:
        return "quoting"
    if len(fields) != len(layout.schema):
        return "field_count"
    cells = [
        (column, text, reference_cast_field(text, column.dataType) if text else None)
        for column, text in zip(layout.schema, fields)
    ]
    if any(column.name in layout.required and not text for column, text, _ in cells):
        return "missing_value"
    for data_type, reason in ((DateType, "bad_date"), (DecimalType, "bad_number")):
        if any(
            isinstance(c.dataType, data_type) and text and value is None
            for c, text, value in cells
        ):
            return reason
    return tuple(value for _, _, value in cells)


def generate_corrupted_lines(count):
    """Yield synthetic ledger lines with up to two corrupted fields each."""
    valid_fields = "T1,S1,2023-02-28,2023-02,1299.0,0.1,129.9,40,0.0,-3.50,1125.6,Processed,UPI".split(
        ","
    )
    fuzz_values = [
        *(
            "",
            '""',
            '"a,b"',
            '"a""b"',
            '""""',
            '"open',
            'in"side',
            '"x"y',
            ' "x"',
            "a,b",
            "\\",
        ),
        *(
            "2023-02-29",
            "2024-02-29",
            "2023-2-1",
            "0000-01-01",
            "1582-10-10",
            "28/02/2023",
        ),
        *("2023-02-28 ", "2023-02-28\n", '"2023-01-31"', "2023-02-28T00", "२०२३-02-28"),
        *(
            "1.",
            ".5",
            "+1",
            "1e2",
            "NaN",
            " 1",
            "1\n",
            "-0",
            "007.100",
            "1.005",
            "0.12340",
            "10",
        ),
        *(
            "9" * 16 + ".99",
            "1" + "0" * 16,
            "0" * 50 + "1." + "0" * 50,
            "१२",
            '"1,000"',
            "--1",
        ),
        *(
            "1e999999999",
            "1e-999999999",
            "1e-99999999",
            "9" * 5_000,
            "5881581-01-01",
            "-",
            "0.0.0",
        ),
        '"' + 'long ""text"", ' * 5_000 + '"',
    ]
    rng = random.Random(4)
    for _ in range(count):
        fields = list(valid_fields)
        for _ in range(rng.choice([1, 1, 2])):
            fields[rng.randrange(13)] = rng.choice(fuzz_values)
        yield ",".join(fields)


def make_raw_line_rows(lines, first_id=1):
    numbered_lines = enumerate(lines, first_id)
    return [
        {"line_id": n, "file_name": "day.csv", "raw_line": text}
        for n, text in numbered_lines
    ]


def test_parsing_corrupted_lines_matches_reference(tables):
    lines = list(generate_corrupted_lines(2_500))
    parsed_rows = parse_lines(
        tables.frame(schemas.CSV_LINES, make_raw_line_rows(lines)), LEDGER_CSV
    ).collect()
    assert len(parsed_rows) == len(lines)
    for row in parsed_rows:
        actual = row.reason or tuple(row[name] for name in schemas.LEDGER.names)
        assert actual == reference_parse_line(row.raw_line, LEDGER_CSV), row.raw_line
    assert len({row.reason for row in parsed_rows}) == 6


@pytest.mark.parametrize(
    ("table", "layout", "load", "rejects"),
    [
        (
            "ledger",
            LEDGER_CSV,
            table_queries.ledger_csv_load,
            table_queries.ledger_csv_rejects,
        ),
        (
            "seller",
            SELLER_CSV,
            table_queries.seller_csv_load,
            table_queries.seller_csv_rejects,
        ),
    ],
)
def test_loading_sample_deliveries_matches_reference(
    spark, sample_data, table, layout, load, rejects
):
    data_dir = sample_data / "sf0.01"
    lines = (
        pq.read_table(data_dir / f"{table}_csv_lines.parquet")
        .sort_by("line_id")
        .to_pylist()
    )
    expected_rows, expected_rejects = {}, {}
    for line in lines:
        if line["raw_line"] not in ("", ",".join(layout.schema.names)):
            result = reference_parse_line(line["raw_line"], layout)
            if isinstance(result, str):
                expected_rejects[line["line_id"]] = (line["file_name"], result)
            else:
                expected_rows[result[0]] = result
    assert sorted(map(tuple, load(spark, str(data_dir)).collect())) == sorted(
        expected_rows.values()
    )
    assert (
        collect_by_key(rejects(spark, str(data_dir)), "line_id", "file_name", "reason")
        == expected_rejects
    )


def test_upsert_keeps_latest_line_regardless_of_load_order(spark, tables, out):
    header = ",".join(schemas.SELLERS.names)
    older_delivery = make_raw_line_rows(
        [header, "A,Ash,Toys,Gold,East,2025-01-01", "", "B,Bay,,,,", 'C,"Cob,,,,']
    )
    newer_delivery = make_raw_line_rows(
        [header, 'A,"Ash, Ltd",Toys,,East,'], first_id=10
    )
    for delivery in (older_delivery, newer_delivery, older_delivery):
        loaded_df = load_delivery(
            spark, tables.store(schemas.CSV_LINES, delivery), SELLER_CSV, out
        )
    assert collect_by_key(loaded_df, "seller_id", "seller_name", "tier") == {
        "A": ("Ash, Ltd", None),
        "B": ("Bay", None),
    }
    rejected_df = read_published(OutputFolder(spark, out).current(), "rejected_lines")
    assert collect_values(rejected_df) == [(5, "day.csv", 'C,"Cob,,,,', "quoting")]
