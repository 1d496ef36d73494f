"""Key sets: one-column DataFrames of ids, and the joins that carry them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "k"

# Broadcast a materialised key set to every task only when its counted size is
# at most this many keys (8 bytes each, plus hash-table overhead). Larger sets
# are shuffle-joined; adaptive execution may still broadcast them if the
# measured size turns out small. Override with the session setting
# ``purgeflow.broadcastKeyRows``.
DEFAULT_BROADCAST_KEY_ROWS = 2_000_000


@dataclass
class KeySet:
    """A one-column key DataFrame plus its size, once it has been counted.

    ``rows`` is known only for materialised sets; only those may be broadcast
    on our initiative, because only their size is proven.
    """

    df: DataFrame
    rows: int | None = None
    column: str = KEY

    def side(self) -> DataFrame:
        """The set as the build side of a join: broadcast when proven small."""
        keys = self.df.select(F.col(self.column).alias(KEY))
        if self.rows is not None and self.rows <= broadcast_key_limit(self.df):
            return F.broadcast(keys)
        return keys


def broadcast_key_limit(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(spark.conf.get("purgeflow.broadcastKeyRows", str(DEFAULT_BROADCAST_KEY_ROWS)))


def as_keyset(keys: DataFrame | KeySet, key_col: str | None = None) -> KeySet:
    if isinstance(keys, KeySet):
        return keys
    return KeySet(keys, None, key_col or keys.columns[0])


def _keys_side(keys: DataFrame | KeySet, key_col: str | None, alias: str) -> DataFrame:
    return as_keyset(keys, key_col).side().select(F.col(KEY).alias(alias))


def semi_join(df: DataFrame, col: str, keys: DataFrame | KeySet, key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` is in the key set.

    Never multiplies rows, however often a key repeats; NULL never matches.
    """
    side = _keys_side(keys, key_col, "__semi_k")
    return df.join(side, F.col(col) == F.col("__semi_k"), "left_semi")


def anti_join(df: DataFrame, col: str, keys: DataFrame | KeySet, key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` is not in the key set; NULL keys on either side never match."""
    side = _keys_side(keys, key_col, "__anti_k")
    return df.join(side, F.col(col) == F.col("__anti_k"), "left_anti")


@dataclass(frozen=True)
class Hop:
    """One step of a reference chain: rows of ``table`` whose ``match_col`` is a
    current key give the next keys from ``emit_col``."""

    table: DataFrame
    match_col: str
    emit_col: str


def carry_keys(keys: DataFrame | KeySet, hops: Sequence[Hop], key_col: str | None = None) -> DataFrame:
    """Carry a key set through several tables, in either direction of a reference.

    Returns the keys emitted by the last hop as column ``k`` (not deduplicated;
    a later semi join does not need it).
    """
    current: DataFrame | KeySet = keys
    col = key_col
    for hop in hops:
        reached = semi_join(hop.table, hop.match_col, current, col)
        current = reached.select(F.col(hop.emit_col).alias(KEY))
        col = KEY
    return current if isinstance(current, DataFrame) else current.df


def semi_join_chain(keys: DataFrame | KeySet, hops: Sequence[Hop], table: DataFrame,
                    match_col: str, key_col: str | None = None) -> DataFrame:
    """Rows of ``table`` reached from ``keys`` through ``hops``; each row at most once."""
    return semi_join(table, match_col, carry_keys(keys, hops, key_col), KEY)


def distinct_keys(df: DataFrame, col: str, alias: str | None = None, drop_null: bool = True) -> DataFrame:
    """Deduplicate a projected key (a partial then a final hash aggregate)."""
    out = df.select(F.col(col).alias(alias or col))
    if drop_null:
        out = out.where(F.col(alias or col).isNotNull())
    return out.distinct()


def ordered_keyset(keys: DataFrame, col: str | None = None, descending: bool = True) -> DataFrame:
    """Sort a key set; descending puts a NULL key first, ascending last."""
    col = col or keys.columns[0]
    order = F.desc_nulls_first(col) if descending else F.asc_nulls_last(col)
    return keys.orderBy(order)


def union_keysets(*keysets: DataFrame) -> DataFrame:
    """Merge key sets reached by different paths, by position, and deduplicate.

    The result takes the first set's column name. One NULL may remain.
    """
    if not keysets:
        raise ValueError("union_keysets needs at least one key set")
    name = keysets[0].columns[0]
    merged = keysets[0].select(F.col(keysets[0].columns[0]).alias(name))
    for other in keysets[1:]:
        merged = merged.union(other.select(F.col(other.columns[0]).alias(name)))
    return merged.distinct()


def keyset_append(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT ... SELECT`` semantics: append by position, keep repeats."""
    return target.union(rows)


def store_keyset_append(rows: DataFrame, path: str) -> None:
    """Append rows to a stored key set; existing rows and repeats stay."""
    rows.write.mode("append").parquet(path)
