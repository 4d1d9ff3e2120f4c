"""Lenient parsing of numbers from manual entry and spreadsheet exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, when

from stockloom.functions.base import column_function
from stockloom.functions.text import WHITE_SPACE

# A cast alone would also accept "NaN", "inf", "12d" and "7f".
_DECIMAL_PATTERN = (
    r"(?U)^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
# Fast path: digit-only values are the common case and much cheaper to match.
_DIGITS_PATTERN = r"^[0-9]{1,15}\z"
# Values of this magnitude or more are barcodes in the wrong column, not amounts.
MAX_MAGNITUDE = 1e15


def _parse_decimal(text: Column) -> Column:
    number = btrim(text, lit(WHITE_SPACE)).try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < MAX_MAGNITUDE), number)


def _or_default(value: Column, default: float | None) -> Column:
    return value if default is None else coalesce(value, lit(default))


@column_function
def to_number(text: Column, default: float | None = None) -> Column:
    """Parse text as a double. Null and invalid values become ``default``."""
    return _or_default(_parse_decimal(text), default)


@column_function
def to_quantity(text: Column, default: int | None = None) -> Column:
    """Parse text as an integer, truncating toward zero. Invalid values become ``default``."""
    fast_path = when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))
    return _or_default(
        fast_path.otherwise(_parse_decimal(text).try_cast("bigint")), default
    )
