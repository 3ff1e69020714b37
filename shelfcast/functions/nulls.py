"""Helpers for filtering and filling null values."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(and_, map(isnotnull, columns))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
