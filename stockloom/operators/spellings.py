"""Value counts and spelling variant detection for key columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, regexp_replace, translate

from stockloom.functions.base import aliased_exprs


def value_counts(**tables: DataFrame) -> DataFrame:
    """Count rows per value for each ``column=DataFrame``, as ``field``, ``value`` and ``row_count``.

    Nulls are excluded. Map-side partial aggregation keeps hot values from causing skew.
    """
    value_dfs = [
        df.select(*aliased_exprs(field=f"'{name}'", value=name))
        for name, df in tables.items()
    ]
    all_values = reduce(DataFrame.union, value_dfs).dropna()
    return all_values.groupBy("field", "value").agg(
        *aliased_exprs(row_count="count(1)")
    )


def skeleton(value: Column) -> Column:
    """Normalize a value: lowercase it and strip Spanish accents, separators and leading zeros."""
    unaccented = translate(lower(value), "áéíóúüñ", "aeiouun")
    return regexp_replace(regexp_replace(unaccented, r"[\p{Mn} ._-]", ""), "^0+", "")


def find_spelling_variants(counts: DataFrame) -> DataFrame:
    """Return non-canonical spellings, each with its canonical spelling in ``usual``.

    Among values with the same normalized form, the most frequent is canonical. Ties go to the value
    that sorts first.
    """
    canonical = "min(struct(-row_count AS fewest, value)) OVER (PARTITION BY field, skeleton) AS usual"
    return (
        counts.withColumn("skeleton", skeleton(col("value")))
        .filter("skeleton != ''")
        .selectExpr("*", canonical)
        .filter("value != usual.value")
        .selectExpr(
            *counts.columns, "usual.value AS usual", "-usual.fewest AS usual_row_count"
        )
    )
