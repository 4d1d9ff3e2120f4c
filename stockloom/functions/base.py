"""Shared helpers for column functions."""

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a column function to also accept a column name, caching expressions built by name.

    Every expression node costs several JVM calls, and nearly all jobs clean the same few columns.
    """

    @functools.cache
    def build_cached(name: str, *args, **kwargs) -> Column:
        return build(col(name), *args, **kwargs)

    @functools.wraps(build)
    def wrapper(column: Column | str, *args, **kwargs) -> Column:
        return (build_cached if isinstance(column, str) else build)(
            column, *args, **kwargs
        )

    return wrapper


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
