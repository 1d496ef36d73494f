"""Row filters of the purge. All are plain predicates that reach the Parquet scan."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tenant_predicate(col: str, value) -> Column:
    """Rows of one tenant; a NULL tenant never matches."""
    return F.col(col) == F.lit(value)


def window_predicate(df: DataFrame, col: str, after, before) -> Column:
    """Strictly inside ``(after, before)``; both bounds exclusive, NULL drops.

    Date-only bounds mean midnight. Bounds are cast to the column's own type so
    that a timestamp without zone is compared as written, with no session-zone
    shift.
    """
    dtype = df.schema[col].dataType
    lo = F.lit(_literal(after)).cast(dtype)
    hi = F.lit(_literal(before)).cast(dtype)
    return (F.col(col) > lo) & (F.col(col) < hi)


def _literal(value):
    if isinstance(value, (date, datetime)):
        return value.isoformat(sep=" ") if isinstance(value, datetime) else value.isoformat()
    return str(value)


def filter_tenant(df: DataFrame, col: str, value) -> DataFrame:
    """Keep one tenant's rows."""
    return df.where(tenant_predicate(col, value))


def filter_time_window(df: DataFrame, col: str, after, before) -> DataFrame:
    """Keep rows strictly inside a time window (not ``between``, which is inclusive)."""
    return df.where(window_predicate(df, col, after, before))


def filter_flag(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose boolean is true; false and NULL drop."""
    return df.where(F.col(col) == F.lit(True))


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Drop rows with a NULL key."""
    return df.where(F.col(col).isNotNull())
