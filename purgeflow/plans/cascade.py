"""Applying the delete steps to a whole snapshot.

Snapshot evaluation (the default) evaluates every key set on the input, so the
steps are independent and each table is rewritten once, with one scan and one
left join per distinct (column, key set) pair of its steps. Script-order
evaluation (``sequential``) lets every lookup see the deletes before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purgeflow.operators.keysets import anti_join
from purgeflow.operators.updates import mark_matches
from purgeflow.plans.scope import PurgeScope
from purgeflow.plans.spec import PURGE_STEPS, ROW_ID, SNAPSHOT_TABLES, STORED_KEYSETS, Step

STEP_COL = "__purge_step"


def steps_of(steps: Sequence[Step], table: str) -> list[Step]:
    return sorted((s for s in steps if s.table == table), key=lambda s: s.number)


def annotate_steps(df: DataFrame, table: str, scope: PurgeScope,
                   steps: Sequence[Step] = PURGE_STEPS) -> DataFrame:
    """Add ``__purge_step``: the lowest-numbered step that removes the row, NULL if kept.

    Steps sharing a (column, key set) pair share one join; the key sets are
    distinct, so the left joins never multiply rows.
    """
    mine = steps_of(steps, table)
    if not mine:
        return df.withColumn(STEP_COL, F.lit(None).cast(T.IntegerType()))
    markers: dict[tuple[str, str], str] = {}
    paths = []
    for s in mine:
        key = (s.column, s.keyset)
        if key not in markers:
            markers[key] = f"__hit{len(markers)}"
            paths.append((s.column, scope.keyset(s.keyset), markers[key]))
    marked = mark_matches(df, paths)
    first: Column = F.coalesce(*[F.when(F.col(markers[(s.column, s.keyset)]), F.lit(s.number))
                                 for s in mine]).cast(T.IntegerType())
    return marked.select(*[F.col(c) for c in df.columns], first.alias(STEP_COL))


def survivors(df: DataFrame, table: str, scope: PurgeScope, steps: Sequence[Step] = PURGE_STEPS) -> DataFrame:
    """Rows of one table that no step removes, all columns unchanged.

    A chain of anti joins, one per distinct (column, key set) pair.
    """
    out = df
    seen = set()
    for s in steps_of(steps, table):
        if (s.column, s.keyset) in seen:
            continue
        seen.add((s.column, s.keyset))
        out = anti_join(out, s.column, scope.keyset(s.keyset))
    return out


def cascade_purge(tables: Mapping[str, DataFrame], scope: PurgeScope,
                  steps: Sequence[Step] = PURGE_STEPS,
                  names: Iterable[str] = SNAPSHOT_TABLES, sequential: bool = False) -> dict[str, DataFrame]:
    """Every table as it stands after the purge, each key set evaluated on the input.

    Tables without steps (such as vendor_owner) come back unchanged.
    ``sequential=True`` runs the steps in order instead (see ``sequential_purge``).
    """
    if sequential:
        return sequential_purge(tables, scope, steps, names)
    return {t: survivors(tables[t], t, scope, steps) for t in names}


def sequential_purge(tables: Mapping[str, DataFrame], scope: PurgeScope,
                     steps: Sequence[Step] = PURGE_STEPS,
                     names: Iterable[str] = SNAPSHOT_TABLES) -> dict[str, DataFrame]:
    """Every table after running the steps one by one in step order.

    Stored key sets stay fixed; every other lookup reads the tables as changed by
    the earlier steps. With the standard steps this differs from
    ``cascade_purge`` in one place only: blob contents are looked up through
    response files that step 2 already removed, so none are removed.
    """
    current = dict(tables)
    for s in sorted(steps, key=lambda s: s.number):
        now = scope.rebased(current)
        current[s.table] = anti_join(current[s.table], s.column, now.keyset(s.keyset))
    return {t: current[t] for t in names}


def order_differences(tables: Mapping[str, DataFrame], scope: PurgeScope,
                      steps: Sequence[Step] = PURGE_STEPS) -> DataFrame:
    """(tbl, row_id, kept_by): rows that script order and snapshot evaluation treat differently.

    The orders can differ only where a step looks its keys up again, so only tables with
    such a step are read. Each row is marked with what either order removes; survivors of
    both are dropped where they are read.
    """
    current, later = dict(tables), {}
    for s in sorted(steps, key=lambda s: s.number):
        later[s] = scope.rebased(current).keyset(s.keyset)
        current[s.table] = anti_join(current[s.table], s.column, later[s])
    parts = []
    for t in sorted({s.table for s in steps if s.keyset not in STORED_KEYSETS}):
        mine = steps_of(steps, t)
        paths = [(s.column, scope.keyset(s.keyset), f"__snapshot{s.number}") for s in mine]
        paths += [(s.column, later[s], f"__script{s.number}") for s in mine]
        marked = mark_matches(tables[t], paths)
        by_snapshot, by_script = (F.coalesce(*[F.col(f"{order}{s.number}") for s in mine], F.lit(False))
                                  for order in ("__snapshot", "__script"))
        parts.append(marked.where(by_snapshot != by_script).select(
            F.lit(t).alias("tbl"), F.col(ROW_ID[t]).cast("bigint").alias("row_id"),
            F.when(by_snapshot, F.lit("sequential")).otherwise(F.lit("snapshot")).alias("kept_by")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def row_ids(tables: Mapping[str, DataFrame], names: Iterable[str] = SNAPSHOT_TABLES) -> DataFrame:
    """Stack tables as (tbl, row_id), row_id being each table's identity column."""
    parts = [tables[t].select(F.lit(t).alias("tbl"), F.col(ROW_ID[t]).cast("bigint").alias("row_id"))
             for t in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def removed_rows(tables: Mapping[str, DataFrame], scope: PurgeScope,
                 steps: Sequence[Step] = PURGE_STEPS) -> DataFrame:
    """(tbl, row_id, step) for every removed row, with the first step that removes it."""
    parts = []
    for t in sorted({s.table for s in steps}):
        ann = annotate_steps(tables[t], t, scope, steps)
        parts.append(ann.where(F.col(STEP_COL).isNotNull()).select(
            F.lit(t).alias("tbl"), F.col(ROW_ID[t]).cast("bigint").alias("row_id"),
            F.col(STEP_COL).alias("step")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def steps_frame(spark: SparkSession, steps: Sequence[Step]) -> DataFrame:
    """The step list itself as a small DataFrame (step, tbl)."""
    return spark.createDataFrame([(s.number, s.table) for s in steps], "step int, tbl string")


def step_counts(tables: Mapping[str, DataFrame], scope: PurgeScope,
                steps: Sequence[Step] = PURGE_STEPS) -> DataFrame:
    """(step, tbl, n): rows each step removes that no earlier step on the table removed.

    Zero rows included. One scan per table; counting is a partial then final
    aggregate, so a hot key never lands whole in one task.
    """
    spark = next(iter(tables.values())).sparkSession
    counted = (removed_rows(tables, scope, steps).groupBy("step").agg(F.count(F.lit(1)).alias("n")))
    return (steps_frame(spark, steps).join(counted, "step", "left")
            .select("step", "tbl", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
