"""Safe casts from strings that return null on invalid input.

Spark's built-in casts accept exponents, padding and partial dates, so each cast validates the
format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
)

_INTEGER = r"\A-?[0-9]++\z"
_FRACTION = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_SIGNED_NUMERAL = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_strict(text: Column, target_type: DataType) -> Column:
    """Cast a string to `target_type`, returning null if it is malformed or out of range.

    Integers must be digits with an optional minus sign, other numbers may add a fractional part,
    and dates must be valid yyyy-MM-dd dates. Other types fall back to Spark's `try_cast`.
    """
    for type_class, pattern in (
        (IntegralType, _INTEGER),
        (FractionalType, _FRACTION),
        (DateType, _ISO_DATE),
    ):
        if isinstance(target_type, type_class):
            return F.when(text.rlike(pattern), text.try_cast(target_type))
    return text.try_cast(target_type)


def parse_numeral(text: Column, target_type: IntegralType | DecimalType) -> Column:
    """Parse a signed number, rounding to `target_type` ('2.7' to integer 3); null if invalid."""
    rounding_type = (
        DecimalType(38, 0) if isinstance(target_type, IntegralType) else target_type
    )
    return F.when(
        text.rlike(_SIGNED_NUMERAL), text.try_cast(rounding_type).try_cast(target_type)
    )
