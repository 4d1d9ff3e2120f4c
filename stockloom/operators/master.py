"""Clean and deduplicate the product master. The first row for a SKU defines the *product*."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockloom.functions.barcodes import clean_barcode
from stockloom.functions.numbers import to_number
from stockloom.functions.text import clean_code, strip
from stockloom.operators.columns import ensure_columns, require_columns, with_clean_key
from stockloom.operators.dedupe import first_per_key

REQUIRED_FIELDS = ("sku", "name", "line")
OPTIONAL_FIELDS = ("ean", "ean_14", "price", "unit_kg")
PRODUCT_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS
FLAG_FIELDS = ("inactive", "discontinued")


def clean_master(raw_df: DataFrame, junk: float | None = 0.0) -> DataFrame:
    """Cast master columns and drop rows without a SKU. Keeps duplicate SKUs and extra columns."""
    df = ensure_columns(
        require_columns(raw_df, REQUIRED_FIELDS, "The master"), OPTIONAL_FIELDS
    )
    return with_clean_key(df, "sku", clean_code("sku")).withColumns(
        {
            "line": strip("line"),
            "ean": clean_barcode("ean"),
            "ean_14": clean_barcode("ean_14"),
            "price": to_number("price", junk),
            "unit_kg": to_number("unit_kg", junk),
        }
    )


def deduplicate_products(master: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the first row per SKU of a cleaned master, including inactive and discontinued ones."""
    return first_per_key(master, [*scope, "sku"])
