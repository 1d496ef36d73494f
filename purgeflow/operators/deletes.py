"""Deletes expressed as transformations: each returns the table as it stands afterwards.

Rows whose key column is NULL always survive, and surviving rows keep every
column. Nothing here deduplicates survivors (no ``subtract``), so repeated
rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purgeflow.functions.keys import cast_key
from purgeflow.operators.keysets import Hop, KeySet, anti_join, carry_keys


def delete_by_keys(df: DataFrame, col: str, keys: DataFrame | KeySet, key_col: str | None = None) -> DataFrame:
    """Remove rows whose ``col`` is in the key set."""
    return anti_join(df, col, keys, key_col)


def delete_via_chain(df: DataFrame, col: str, keys: DataFrame | KeySet, hops: Sequence[Hop],
                     key_col: str | None = None) -> DataFrame:
    """Remove descendants reached through intermediate tables (``hops``)."""
    return anti_join(df, col, carry_keys(keys, hops, key_col), "k")


def owned_keys(parents: DataFrame, ref_cols: Sequence[str]) -> DataFrame:
    """The distinct non-NULL ids that ``parents`` point to through any of ``ref_cols``."""
    return (parents.select(F.explode(F.array(*[F.col(c) for c in ref_cols])).alias("k"))
            .where(F.col("k").isNotNull()).distinct())


def delete_owned(df: DataFrame, id_col: str, parents: DataFrame, ref_cols: Sequence[str]) -> DataFrame:
    """Remove rows that purged parents point to, e.g. a vendor's two addresses.

    An id reached through several columns or parents is removed once.
    """
    return anti_join(df, id_col, owned_keys(parents, ref_cols), "k")


def delete_any_path(df: DataFrame, paths: Sequence[tuple[str, DataFrame | KeySet]]) -> DataFrame:
    """Remove a row if any of its references is in that reference's key set.

    One equi anti join per path over a single scan: an ``a = k OR b = k``
    condition would force a nested-loop join.
    """
    out = df
    for col, keys in paths:
        out = anti_join(out, col, keys)
    return out


def flagged_keys(worklist: DataFrame, key_col: str, flag_col: str) -> DataFrame:
    """Keys of worklist rows whose flag is true."""
    return worklist.where(F.col(flag_col) == F.lit(True)).select(F.col(key_col).alias("k"))


def delete_flagged(df: DataFrame, col: str, worklist: DataFrame, key_col: str, flag_col: str) -> DataFrame:
    """Cascade only from worklist rows that passed a guard (flag true)."""
    return anti_join(df, col, flagged_keys(worklist, key_col, flag_col), "k")


def delete_by_cast_key(df: DataFrame, col: str, source: DataFrame, text_col: str,
                       id_col: str | None = None) -> DataFrame:
    """Remove rows whose numeric id another table holds as text.

    ``source`` must already be narrowed to the rows in scope: their text is
    validated (and the job fails on a malformed one) before any row is removed.
    """
    keys = cast_key(source.select(*([id_col] if id_col else []), text_col), text_col, "k", id_col)
    return anti_join(df, col, keys.select("k"), "k")


def keep_where(df: DataFrame, removed: Column) -> DataFrame:
    """Rows for which ``removed`` is not true (NULL counts as kept)."""
    return df.where(~F.coalesce(removed, F.lit(False)))
