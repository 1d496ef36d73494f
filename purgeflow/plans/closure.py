"""Following references past the purge: the orphan sweep and the dependency closure.

Both repeat a round of distributed joins until nothing changes. Each round's
result is written to the run folder and read back, which cuts the lineage (the
plan does not grow with the number of rounds) and lets a lost executor
recompute one round instead of all of them. The driver only sees one count per
round.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.operators.keysets import semi_join
from purgeflow.plans.audit import REFERENCES, find_orphans, reference_values
from purgeflow.plans.cascade import STEP_COL, annotate_steps, cascade_purge
from purgeflow.plans.cascade_jobs import frozen_purge
from purgeflow.plans.spec import ROW_ID, SNAPSHOT_TABLES
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import write_and_read
from purgeflow.sources.tables import join_path

# Tables the sweep and the closure never remove rows from.
NEVER_REMOVED = ("vendor_owner",)


def orphan_sweep(spark: SparkSession, tables: Mapping[str, DataFrame], work_dir: str) -> DataFrame:
    """Remove rows with a broken reference, round after round, until none is left.

    Returns (tbl, row_id, round) for every removed row; repeated rows each time. Only the
    first round checks all references: a later one can only break those to rows that the
    round before removed, so these are followed.
    """
    orphans = find_orphans(tables).where(~F.col("tbl").isin(*NEVER_REMOVED)).select("tbl", "row_id").distinct()
    first = write_and_read(orphans, join_path(work_dir, "first"))
    later = reference_closure(spark, tables, first, join_path(work_dir, "later"))
    removed = _each_copy(tables, first.withColumn("depth", F.lit(0))).unionByName(later)
    return removed.select("tbl", "row_id", (F.col("depth") + 1).alias("round"))


def reference_closure(spark: SparkSession, tables: Mapping[str, DataFrame], seeds: DataFrame,
                      work_dir: str, references=REFERENCES) -> DataFrame:
    """Rows that depend, directly or through other rows, on a seed row.

    ``seeds`` are (tbl, row_id) removed rows at depth 0. A kept row joins at
    depth d + 1 when one of its references equals the key of a row that joined
    at depth d; breadth-first order gives every row its smallest depth.
    References to keys that are not in the input are never followed, since only
    removed rows (which existed) are followed. Returns (tbl, row_id, depth) of
    the joined rows, depth >= 1, repeated rows each time.
    """
    removed_path = join_path(work_dir, "depth=0")
    frontier = write_and_read(seeds.select("tbl", "row_id").distinct(), removed_path)
    removed = frontier
    out = []
    for depth in count(1):   # every round adds a row, so this ends
        reached = {r["tbl"] for r in frontier.select("tbl").distinct().collect()}
        joined = []
        for ref in references:
            if ref.table in NEVER_REMOVED or ref.table not in tables or ref.target not in reached:
                continue
            src = tables[ref.table]
            keys = frontier.where(F.col("tbl") == ref.target).select(F.col("row_id").alias("k"))
            vals = semi_join(reference_values(src, ref), "ref_id", keys, "k").select("row_id")
            joined.append(vals.select(F.lit(ref.table).alias("tbl"), "row_id"))
        if not joined:
            break
        new = anti_join_pair(_union(joined).distinct(), removed)
        path = join_path(work_dir, f"depth={depth}")
        new = write_and_read(new, path)
        if new.isEmpty():
            break
        out.append(new.withColumn("depth", F.lit(depth)))
        removed = removed.unionByName(new)
        frontier = new
    if not out:
        return spark.createDataFrame([], "tbl string, row_id bigint, depth int")
    return _each_copy(tables, _union(out))


def _each_copy(tables: Mapping[str, DataFrame], ids: DataFrame) -> DataFrame:
    """(tbl, row_id, depth) once per row of the tables: copies that share a row id each appear."""
    parts = []
    for t in SNAPSHOT_TABLES:
        if t in NEVER_REMOVED:
            continue
        mine = ids.where(F.col("tbl") == t).select(F.col("row_id").alias("__rid"), "depth")
        rid = ROW_ID[t]
        parts.append(tables[t].select(F.col(rid).cast("bigint").alias("row_id"))
                     .join(mine, F.col("row_id") == F.col("__rid"))
                     .select(F.lit(t).alias("tbl"), "row_id", F.col("depth").cast("int")))
    return _union(parts)


def reference_columns(table: str) -> list[str]:
    """The columns a sweep needs of a table: its row id, its references, and what others refer to."""
    own = {r.column.split(".")[0] for r in REFERENCES if r.table == table}
    return sorted({ROW_ID[table]} | own | {r.target_col for r in REFERENCES if r.target == table})


def anti_join_pair(df: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of (tbl, row_id) not present in ``other``; one equi-join on both columns."""
    return df.join(other.select("tbl", "row_id"), ["tbl", "row_id"], "left_anti")


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs over a folder of input tables ---------------------------------------------


def sweep_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, row_id, round) of rows the orphan sweep removes from the purge's survivors."""
    p = frozen_purge(spark, tables_dir, "sweep")
    run = new_run_dir(spark, "sweep")
    start = {}
    for t, df in cascade_purge(p.tables, p.scope).items():
        path = join_path(run, "start", t)
        start[t] = write_and_read(df.select(*reference_columns(t)), path)
    return orphan_sweep(spark, start, join_path(run, "rounds"))


def closure_of_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, row_id, depth) of kept rows that depend on a purged row, directly or not."""
    p = frozen_purge(spark, tables_dir, "closure")
    seeds = []
    for t in SNAPSHOT_TABLES:
        ann = annotate_steps(p.tables[t], t, p.scope)
        seeds.append(ann.where(F.col(STEP_COL).isNotNull()).select(
            F.lit(t).alias("tbl"), F.col(ROW_ID[t]).cast("bigint").alias("row_id")))
    run = new_run_dir(spark, "closure")
    return reference_closure(spark, p.tables, _union(seeds), run)
