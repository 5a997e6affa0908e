"""Strict CSV parsing and validation.

Spark's CSV reader is lenient: it accepts stray quotes, drops thousands separators and rounds excess
decimals. Malformed monetary values must be rejected instead, so deliveries use these expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# One RFC 4180 field. Possessive quantifiers keep matching linear on lines of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_record(line: Column) -> Column:
    """Split a CSV record into unquoted fields; null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def is_iso_date(text: Column) -> Column:
    """Return whether the text is a valid date in ``yyyy-MM-dd`` format."""
    return text.rlike(_ISO_DATE_PATTERN) & text.try_cast("date").isNotNull()


def are_plain_numbers(fields: Sequence[tuple[Column, DecimalType]]) -> Column:
    """Return whether every field is empty or a plain decimal that fits its type without rounding.

    A single regex validates all fields, which is several times faster than one check per field.
    """
    pattern = ",".join(
        f"(?:{_plain_number_pattern(decimal_type)})?" for _, decimal_type in fields
    )
    return F.concat_ws(",", *(text for text, _ in fields)).rlike(rf"\A{pattern}\z")


def _plain_number_pattern(decimal_type: DecimalType) -> str:
    """Build a regex for the type. Leading and trailing zeros do not count towards its precision."""
    integer_part = (
        f"(?=[0-9])0*+[0-9]{{0,{decimal_type.precision - decimal_type.scale}}}+"
    )
    fractional_part = rf"\.(?=[0-9])[0-9]{{0,{decimal_type.scale}}}+0*+"
    return f"-?{integer_part}(?:{fractional_part})?"
