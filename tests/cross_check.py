"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import re
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from tillbook.sources import schemas


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in schemas.SCHEMAS_BY_TABLE:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return conn


def _normalize_rows(rows) -> list[tuple]:
    return [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    assert_rows_match_sql(df.columns, df.collect(), sql, data_dir)


def assert_rows_match_sql(columns: list[str], rows: list, sql: str, data_dir) -> None:
    """Assert that columns and rows match the query, including row order if it ends in ORDER BY."""
    cursor = connect(data_dir).execute(sql)
    assert columns == [column[0] for column in cursor.description]
    actual = _normalize_rows(rows)
    expected = _normalize_rows(cursor.fetchall())
    assert Counter(actual) == Counter(expected)
    if re.search(r"\nORDER BY .*\n\Z", sql):
        assert actual == expected
