"""Integer keys held as text, such as a file's blob id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-10 integer text: an optional minus and ASCII digits, nothing else.
BIGINT_TEXT_PATTERN = r"^-?[0-9]+$"


def parse_bigint_text(text: Column) -> Column:
    """The value of a base-10 BIGINT text, or NULL when the text is not one.

    Stricter than a plain cast, which would also accept surrounding spaces and a
    plus sign. Out-of-range digits give NULL too. Never raises.
    """
    return F.when(text.rlike(BIGINT_TEXT_PATTERN), text.try_cast("bigint"))


def is_malformed_bigint_text(text: Column) -> Column:
    """True for a non-NULL text that is not a valid BIGINT (the empty text included)."""
    return text.isNotNull() & parse_bigint_text(text).isNull()


class MalformedKeyError(ValueError):
    """A key that must be an integer is held as text that is not one."""


def cast_key(df: DataFrame, col: str, out: str | None = None, id_col: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) a text key with its BIGINT value, failing on bad text.

    NULL stays NULL. Validation runs now, on ``df`` only: callers pass the rows in
    scope (already narrowed by a semi join), so malformed text elsewhere in the
    table never fails the job. The check is one distributed existence test.
    """
    bad = df.where(is_malformed_bigint_text(F.col(col)))
    if not bad.isEmpty():
        sample_cols = [c for c in (id_col, col) if c]
        sample = [tuple(r) for r in bad.select(*sample_cols).take(3)]
        raise MalformedKeyError(f"column {col!r} holds text that is not a 64-bit integer, e.g. {sample}")
    return df.withColumn(out or col, parse_bigint_text(F.col(col)))
