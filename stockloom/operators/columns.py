"""Validate DataFrame columns and conform them to a schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit
from pyspark.sql.types import DataType, FractionalType, StringType, StructType

from stockloom.errors import MissingInputError
from stockloom.functions.base import quote_identifier


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    """Return ``df`` unchanged, or raise if a required column is missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingInputError(
            f"{table} lacks the required columns: {', '.join(missing)}"
        )
    return df


def ensure_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any missing ``names`` as null string columns, which cleaning later sets to defaults."""
    missing = {
        name: lit(None).cast("string") for name in names if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def with_clean_key(df: DataFrame, key_col: str, clean_expr: Column) -> DataFrame:
    """Replace a key column with ``clean_expr`` and drop rows where the result is null.

    Spark would push a plain filter below the projection, re-evaluating the expression for this
    filter and for each later join on the key. Wrapping it in a generator ensures it is evaluated
    once. Filters on other columns are still pushed down to the scan, and run first.
    """
    exploded_df = df.withColumn(key_col, explode(array(clean_expr)))
    return exploded_df.filter(f"{quote_identifier(key_col)} IS NOT NULL")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add missing columns and cast types to match ``schema``. Extra columns pass through."""
    df = ensure_columns(df, schema.names)
    dtypes = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: expr(
            _cast_sql(quote_identifier(field.name), dtypes[field.name], field.dataType)
        )
        for field in schema
        if dtypes[field.name] != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _cast_sql(column: str, source_type: DataType, target_type: DataType) -> str:
    if isinstance(source_type, FractionalType) and isinstance(target_type, StringType):
        # Avoid scientific notation (e.g. 7.750000000017E12) for SKUs or barcodes stored as floats.
        as_decimal = f"try_cast({column} AS decimal(20, 0))"
        return f"if({as_decimal} = {column}, string({as_decimal}), string({column}))"
    return f"CAST({column} AS {target_type.simpleString()})"


def disambiguate_labels(labels: Sequence[str]) -> list[str]:
    """Add numeric suffixes to duplicate labels, ignoring case as Spark and spreadsheets do."""
    seen: dict[str, str] = {}
    for label in labels:
        candidate, suffix = label, 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{label}~{suffix}"
        seen[candidate.casefold()] = candidate
    return list(seen.values())
