"""Row filters and projections.

Written as Column predicates so Catalyst pushes them into the Parquet scan
(``PushedFilters``) and prunes unread columns (``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and blanks count; null never matches)."""
    return df.where(F.col(f"`{column}`") == F.lit(value))


def filter_above(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``threshold``; nulls are excluded."""
    return df.where(F.col(f"`{column}`") > F.lit(threshold))


def select_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Exactly ``columns``, in that order, values unchanged."""
    return df.select(*[F.col(f"`{c}`") for c in columns])
