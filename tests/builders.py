"""Test data builders. Rows are dicts with defaults, so tests override only the relevant fields."""

import itertools
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from tillbook.sources import schemas


def seller(seller_id, **values):
    profile = {"seller_name": f"Shop {seller_id}", "category": "Books", "tier": "Gold"}
    return {"seller_id": seller_id, **profile, "region": "North", **values}


def sale(transaction_id, seller_id="A", day="2024-10-01", **values):
    return {
        "transaction_id": transaction_id,
        "seller_id": seller_id,
        "transaction_date": day,
        "month": str(day)[:7],
        "gmv": 100,
        "commission_rate": "0.10",
        "commission_amount": 10,
        "shipping_fee": 0,
        "refund_amount": 0,
        "discrepancy_amount": 0,
        "net_payout": 90,
        "status": "Processed",
        "payment_method": "UPI",
        **values,
    }


def raw_sale(transaction_id, seller_id="A", day="2025-01-10", **values):
    defaults = {
        "is_flagged": False,
        "is_pending": False,
        "revision": 1,
        "sent_at": "2025-01-11",
    }
    return sale(transaction_id, seller_id, day, **{**defaults, **values})


def payment(
    payment_id, transaction_id=None, amount=90, at="2024-10-05 10:00", **values
):
    return {
        "payment_id": payment_id,
        "transaction_id": transaction_id,
        "seller_id": "A",
        "paid_at": at,
        "paid_amount": amount,
        "outcome": "Paid",
        **values,
    }


def update(update_id, seller_id, at, change_type="upsert", **values):
    profile = (
        seller(seller_id, **values)
        if change_type == "upsert"
        else {"seller_id": seller_id}
    )
    return {
        "update_id": update_id,
        "changed_at": at,
        "change_type": change_type,
        **profile,
    }


def _coerce_value(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType):
        return date.fromisoformat(str(value))
    if isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(str(value))
    return value


def arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        {c.name: _coerce_value(row.get(c.name), c.dataType) for c in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


class TableFactory:
    """Build DataFrames or Parquet files from rows."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self._numbers = itertools.count()

    def frame(self, schema: StructType, rows) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.store(schema, rows))

    def store(self, schema: StructType, rows, into: str | None = None) -> str:
        """Write a Parquet file to a table directory (new by default) and return the directory."""
        file_id = next(self._numbers)
        table_dir = Path(into) if into else self.folder / f"table-{file_id}"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(arrow_table(schema, rows), table_dir / f"part-{file_id}.parquet")
        return str(table_dir)

    def sellers(self, *rows) -> DataFrame:
        return self.frame(schemas.SELLERS, rows)

    def ledger(self, *rows) -> DataFrame:
        return self.frame(schemas.LEDGER, rows)

    def feed(self, *rows) -> DataFrame:
        return self.frame(schemas.FEED, rows)

    def payments(self, *rows) -> DataFrame:
        return self.frame(schemas.PAYMENTS, rows)

    def updates(self, *rows) -> DataFrame:
        return self.frame(schemas.SELLER_UPDATES, rows)


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order, converting decimals, dates and timestamps to strings.

    Returns scalars instead of tuples if exactly one column is requested.
    """
    rows = [
        tuple(str(v) if isinstance(v, Decimal | date) else v for v in row)
        for row in df.select(*(columns or df.columns)).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``columns`` into a dict indexed by ``key``, asserting that the keys are unique."""
    rows = collect_values(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-insensitive comparison."""
    return Counter(collect_values(df))
