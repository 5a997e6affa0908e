"""Explicit schemas for all tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_MONEY = DecimalType(18, 2)
_RATE = DecimalType(5, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Seller master data: one row per seller_id.
SELLERS = _build_schema(
    seller_id=_TEXT,
    seller_name=_TEXT,
    category=_TEXT,
    tier=_TEXT,
    region=_TEXT,
    onboarding_date=DateType(),
)

# Ledger of settled sales: one row per transaction_id.
LEDGER = _build_schema(
    transaction_id=_TEXT,
    seller_id=_TEXT,
    transaction_date=DateType(),
    month=_TEXT,
    gmv=_MONEY,
    commission_rate=_RATE,
    commission_amount=_MONEY,
    shipping_fee=_MONEY,
    refund_amount=_MONEY,
    discrepancy_amount=_MONEY,
    net_payout=_MONEY,
    status=_TEXT,
    payment_method=_TEXT,
)

# Raw feed of sales to settle. A higher revision replaces the whole record; duplicates may occur.
FEED = _build_schema(
    transaction_id=_TEXT,
    seller_id=_TEXT,
    transaction_date=DateType(),
    gmv=_MONEY,
    shipping_fee=_MONEY,
    refund_amount=_MONEY,
    discrepancy_amount=_MONEY,
    payment_method=_TEXT,
    is_flagged=BooleanType(),
    is_pending=BooleanType(),
    revision=IntegerType(),
    sent_at=TimestampNTZType(),
)

# Bank records of payout attempts. Rows with the same payment_id are duplicates.
PAYMENTS = _build_schema(
    payment_id=LongType(),
    transaction_id=_TEXT,
    seller_id=_TEXT,
    account_ref=_TEXT,
    paid_at=TimestampNTZType(),
    paid_amount=_MONEY,
    payment_method=_TEXT,
    outcome=_TEXT,
    retry_of=LongType(),
    narration=_TEXT,
)

# Seller CDC events: an upsert carries the full profile, a delete only the seller ID.
SELLER_UPDATES = StructType(
    _build_schema(
        update_id=LongType(), changed_at=TimestampNTZType(), change_type=_TEXT
    ).fields
    + SELLERS.fields
)

# Raw lines of delivered CSV files; line_id increases in delivery order.
CSV_LINES = _build_schema(line_id=LongType(), file_name=_TEXT, raw_line=_TEXT)

# Proposed commission rates: one row per card and tier.
RATE_CARDS = _build_schema(card_name=_TEXT, tier=_TEXT, commission_rate=_RATE)

SCHEMAS_BY_TABLE = {
    "sellers": SELLERS,
    "payout_ledger": LEDGER,
    "raw_transactions": FEED,
    "bank_payments": PAYMENTS,
    "seller_updates": SELLER_UPDATES,
    "ledger_csv_lines": CSV_LINES,
    "seller_csv_lines": CSV_LINES,
    "rate_cards": RATE_CARDS,
}


def select_fields(schema: StructType, *columns: str) -> StructType:
    """Return a schema containing only the given columns."""
    return StructType([schema[name] for name in columns])


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def require_columns(
    actual_schema: StructType, expected_schema: StructType, location: str
) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{location}: {'; '.join(mismatches)}")
