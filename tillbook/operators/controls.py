"""Data quality checks that validate a job's input and verify its output."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField

from tillbook.functions.money import total


class DuplicateSellerError(ValueError):
    """The sellers table has a duplicate id, which would duplicate that seller's sales in joins."""


def require_unique_sellers(sellers: DataFrame) -> None:
    """Raise ``DuplicateSellerError`` if a seller id occurs more than once."""
    duplicates = sellers.groupBy("seller_id").count().filter("count > 1").take(5)
    if duplicates:
        raise DuplicateSellerError(
            f"repeated seller ids, such as {[row[0] for row in duplicates]}"
        )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def row_counts(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with its name in ``label_column`` and its ``row_count``."""
    return _union_all(
        df.agg(F.lit(name).alias(label_column), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def compute_control_totals(
    label_column: str, tables: Mapping[str | int, tuple[DataFrame, str]]
) -> DataFrame:
    """Like ``row_counts``, with a ``control_total`` that sums each table's given amount column."""
    return _union_all(
        df.agg(
            F.lit(name).alias(label_column),
            F.count("*").alias("row_count"),
            total(amount_column).alias("control_total"),
        )
        for name, (df, amount_column) in tables.items()
    )


def compute_column_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, blank count and checksum, to compare a table with a copy.

    Nulls and empty strings both count as blank because CSV does not distinguish them. The checksum
    sums string lengths, numeric values, or days since the Unix epoch. Each table is scanned once.
    """

    def build_stats_sql(field: StructField) -> str:
        value_sql = {
            StringType(): f"nullif(length({field.name}), 0)",
            DateType(): f"unix_date({field.name})",
        }.get(field.dataType, field.name)
        return f"""struct(
            '{field.name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({value_sql}) AS blank_count,
            cast(coalesce(sum({value_sql}), 0) AS decimal(32,4)) AS checksum)"""

    def compute_table_checksums(name: str, df: DataFrame) -> DataFrame:
        column_stats = df.selectExpr(
            f"array({', '.join(map(build_stats_sql, df.schema))}) AS columns"
        )
        return column_stats.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return _union_all(compute_table_checksums(name, df) for name, df in tables.items())
