"""Updates expressed as transformations: a changed copy of the table, same row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purgeflow.operators.keysets import KeySet, as_keyset


def worklist_defaults(df: DataFrame, schema: T.StructType,
                      defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Shape rows to a declared work table, in the declared column order.

    Columns present in ``df`` are cast to the declared type; missing ones take
    their default, or NULL, as a typed literal.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class AmbiguousLookupError(ValueError):
    """Several source rows match one target key and ``on_multiple='error'``."""


def update_from_lookup(target: DataFrame, source: DataFrame, on: tuple[str, str],
                       assign: Mapping[str, str], where: Column | None = None,
                       on_multiple: str = "error", order_by: str | None = None) -> DataFrame:
    """Copy source columns into matching target rows (``UPDATE ... FROM``).

    ``on`` is ``(target_col, source_col)``; ``assign`` maps target columns to
    source columns. A matched row takes the source values, NULLs included; an
    unmatched row keeps its own. The row count never changes.

    When several filtered source rows share a key, ``on_multiple='error'``
    raises, and ``'first'`` takes the whole row with the smallest ``order_by``.
    The source is reduced to one row per key with a grouped aggregate (partial
    aggregation before the shuffle), so a key repeated millions of times costs
    no more than one repeated twice.
    """
    tcol, scol = on
    src = source.where(where) if where is not None else source
    payload = list(dict.fromkeys(assign.values()))
    if on_multiple == "error":
        dupes = src.where(F.col(scol).isNotNull()).groupBy(scol).count().where(F.col("count") > 1)
        if not dupes.isEmpty():
            raise AmbiguousLookupError(
                f"several source rows share a {scol!r} value, e.g. {dupes.first()[0]!r}")
        reduced = src.select(F.col(scol).alias("__lk"),
                             *[F.col(c).alias(f"__src_{c}") for c in payload])
    elif on_multiple == "first":
        if not order_by:
            raise ValueError("on_multiple='first' needs order_by")
        fields = [order_by] + [c for c in payload if c != order_by]
        best = F.min(F.struct(*[F.col(c).alias(c) for c in fields])).alias("__best")
        reduced = (src.where(F.col(scol).isNotNull()).groupBy(F.col(scol).alias("__lk")).agg(best)
                   .select("__lk", *[F.col(f"__best.{c}").alias(f"__src_{c}") for c in payload]))
    else:
        raise ValueError(f"unknown on_multiple {on_multiple!r}")
    reduced = reduced.withColumn("__hit", F.lit(True))
    joined = target.join(reduced, F.col(tcol) == F.col("__lk"), "left")
    out = []
    for c in target.columns:
        if c in assign:
            out.append(F.when(F.col("__hit"), F.col(f"__src_{assign[c]}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_flag_from_join(target: DataFrame, source: DataFrame, on: tuple[str, str],
                          flag: str, where: Column | None = None) -> DataFrame:
    """Set ``flag`` to true where a qualifying source row exists; never clear it.

    The qualifying keys are deduplicated first, so the join cannot multiply rows.
    """
    tcol, scol = on
    src = source.where(where) if where is not None else source
    keys = (src.select(F.col(scol).alias("__fk")).where(F.col("__fk").isNotNull()).distinct()
            .withColumn("__hit", F.lit(True)))
    joined = target.join(keys, F.col(tcol) == F.col("__fk"), "left")
    return joined.select(*[
        (F.when(F.col("__hit"), F.lit(True)).otherwise(F.col(c)).alias(c) if c == flag else F.col(c))
        for c in target.columns])


def detach_set_null(df: DataFrame, id_col: str, keys: DataFrame | KeySet, ref_col: str,
                    key_col: str | None = None) -> DataFrame:
    """Null ``ref_col`` on rows whose ``id_col`` is in the key set, so its target can go."""
    ks = as_keyset(keys, key_col)
    marks = ks.side().where(F.col("k").isNotNull()).distinct().select(
        F.col("k").alias("__dk"), F.lit(True).alias("__hit"))
    dtype = df.schema[ref_col].dataType
    joined = df.join(marks, F.col(id_col) == F.col("__dk"), "left")
    return joined.select(*[
        (F.when(F.col("__hit"), F.lit(None).cast(dtype)).otherwise(F.col(c)).alias(c) if c == ref_col
         else F.col(c))
        for c in df.columns])


def mark_matches(df: DataFrame, paths: Sequence[tuple[str, DataFrame | KeySet, str]]) -> DataFrame:
    """Add one boolean column per ``(col, keys, marker)``: true where ``col`` is in ``keys``.

    Each set is deduplicated and left-joined, so rows are never multiplied;
    unmatched rows get NULL in the marker.
    """
    out = df
    for i, (col, keys, marker) in enumerate(paths):
        alias = f"__mk{i}"
        ks = as_keyset(keys)
        side = ks.side()
        if ks.rows is None:
            side = side.where(F.col("k").isNotNull()).distinct()
        side = side.select(F.col("k").alias(alias), F.lit(True).alias(marker))
        out = out.join(side, F.col(col) == F.col(alias), "left").drop(alias)
    return out
