"""Strict text parsers. Invalid input returns null instead of raising or being coerced."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_validate_utf8, when

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal, optionally space-padded. A plain cast accepts ``NaN`` and ``1d``."""
    number = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def whole_number(text: Column, max_digits: int = 18) -> Column:
    """Parse an unsigned integer of up to ``max_digits`` ASCII digits, optionally space-padded."""
    return when(
        text.rlike(rf"\A *[0-9]{{1,{max_digits}}} *\z"), text.try_cast("bigint")
    )


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))
