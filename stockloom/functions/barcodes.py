"""Cleaning and validation of EAN-13 unit barcodes and EAN-14 case barcodes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    regexp_replace,
    sequence,
    substring,
    when,
)

from stockloom.functions.base import column_function
from stockloom.functions.text import squeeze


@column_function
def clean_barcode(text: Column) -> Column:
    """Remove spaces and the ``.0`` suffix that spreadsheets add. Null becomes an empty string."""
    return coalesce(regexp_replace(squeeze(text), r"\.0\z", ""), lit(""))


def barcode_status(barcode: Column, expected_length: Column) -> Column:
    """Validate a cleaned barcode that should have ``expected_length`` digits.

    Return ``malformed``, ``bad_check_digit`` or ``ok``. Uses the GS1 checksum: digits weighted
    1, 3, 1, 3, ... from the right must sum to a multiple of ten.
    """
    weighted_sum = aggregate(
        sequence(lit(1), expected_length),
        lit(0),
        lambda acc, pos: acc
        + substring(barcode, -pos, 1).try_cast("int") * (3 - pos % 2 * 2),
    )
    is_well_formed = (length(barcode) == expected_length) & barcode.rlike(r"^[0-9]+\z")
    return (
        when(~is_well_formed, "malformed")
        .when(weighted_sum % 10 != 0, "bad_check_digit")
        .otherwise("ok")
    )


@column_function
def identifies_article(barcode: Column) -> Column:
    """Check that a cleaned barcode has 13 or 14 digits and is not an all-zero placeholder."""
    return barcode.rlike(r"^(?!0+\z)[0-9]{13,14}\z")
