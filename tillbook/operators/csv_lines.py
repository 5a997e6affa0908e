"""Parse raw CSV lines into typed rows, recording a rejection reason for each invalid line."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructType

from tillbook.functions.csv_text import are_plain_numbers, is_iso_date, split_record
from tillbook.sources import schemas
from tillbook.sources.tables import LEDGER_TABLE, SELLERS_TABLE


@dataclass(frozen=True)
class CsvTableSpec:
    """The target table for a CSV file, with its ordered schema, key and required columns."""

    table: str
    schema: StructType
    key: str
    required: tuple[str, ...]


LEDGER_CSV = CsvTableSpec(
    LEDGER_TABLE,
    schemas.LEDGER,
    key="transaction_id",
    required=("transaction_id", "transaction_date", "gmv"),
)
SELLER_CSV = CsvTableSpec(
    SELLERS_TABLE, schemas.SELLERS, key="seller_id", required=("seller_id",)
)


def parse_lines(lines: DataFrame, spec: CsvTableSpec) -> DataFrame:
    """Parse each line into typed columns, or set its rejection ``reason``.

    Headers and empty lines are skipped. Values are not trimmed, and empty fields become null. The
    reason is the first of ``quoting``, ``field_count``, ``missing_value``, ``bad_date`` and
    ``bad_number`` that applies.
    """
    line = F.col("raw_line")
    # Use a generator so the split is evaluated once; a filter would otherwise repeat it per column.
    fields = F.explode(F.array(split_record(line)))
    raw_columns = {
        name: F.get("fields", index) for index, name in enumerate(spec.schema.names)
    }
    typed_columns = {
        field.name: _cast_field(raw_columns[field.name], field.dataType)
        for field in spec.schema
    }
    return (
        lines.filter(~line.isin("", ",".join(spec.schema.names)))
        .withColumn("fields", fields)
        .withColumn("reason", _rejection_reason(raw_columns, spec))
        # Cast only validated fields: rescaling a number like 1e-99999999 would hang.
        .withColumn("fields", F.when(F.isnull("reason"), F.col("fields")))
        .withColumns(typed_columns)
        .drop("fields")
    )


def _cast_field(raw: Column, data_type: DataType) -> Column:
    return (
        F.nullif(raw, F.lit(""))
        if isinstance(data_type, StringType)
        else raw.try_cast(data_type)
    )


def _rejection_reason(raw_columns: dict[str, Column], spec: CsvTableSpec) -> Column:
    def get_columns_of_type(type_class: type) -> list[tuple[Column, DataType]]:
        return [
            (raw_columns[c.name], c.dataType)
            for c in spec.schema
            if isinstance(c.dataType, type_class)
        ]

    missing_checks = [raw_columns[name] == "" for name in spec.required]
    bad_date_checks = [
        (raw != "") & ~is_iso_date(raw) for raw, _ in get_columns_of_type(DateType)
    ]
    return (
        F.when(F.isnull("fields"), "quoting")
        .when(F.size("fields") != len(raw_columns), "field_count")
        .when(reduce(or_, missing_checks, F.lit(False)), "missing_value")
        .when(reduce(or_, bad_date_checks, F.lit(False)), "bad_date")
        .when(~are_plain_numbers(get_columns_of_type(DecimalType)), "bad_number")
    )


def filter_valid_lines(parsed: DataFrame, spec: CsvTableSpec) -> DataFrame:
    """Return the typed columns and ``line_id`` of each valid line."""
    return parsed.filter("reason IS NULL").select(*spec.schema.names, "line_id")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with the details the sender needs to correct them."""
    return parsed.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "raw_line", "reason"
    )
