"""Undoing part of a finished purge, from its archive and its snapshot alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.plans.cascade import STEP_COL, annotate_steps, row_ids
from purgeflow.plans.run import read_archive, run_vendor_purge, snapshot_paths, stored_scope
from purgeflow.plans.scope import PurgeScope
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import refuse_overlap, write_together
from purgeflow.sources.tables import folder_paths

# Key sets that unflagged vendors take part in; all others come from flagged vendors only.
FROM_ALL_VENDORS = ("vendors", "mailing", "designated")


def withdraw_vendors(spark: SparkSession, run_dir: str, dest: str, still_purged: Column) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Bring back what a purge removed only for worklist rows that aren't ``still_purged``.

    The rows must all have an unflagged group: flagged vendors also lose services, requests and
    files, which later purges may have followed. Returns the restored rows as (tbl, row_id) and
    every table as restored. Tables that get rows back are written to ``dest``, a new folder; the
    others stay where the purge wrote them. A row that a remaining vendor also removes stays removed.
    """
    frozen = stored_scope(spark, run_dir)
    withdrawn = frozen.worklist.where(~F.coalesce(still_purged, F.lit(False)))
    if not withdrawn.where("covgtodelete").isEmpty():
        raise ValueError("only vendors whose group was not flagged can be withdrawn from a purge")
    kept = {n: frozen.keyset(n) for n in frozen.counted() if n not in FROM_ALL_VENDORS}
    scope = PurgeScope({}, frozen.worklist.where(still_purged), fixed=kept)
    paths = snapshot_paths(spark, run_dir)
    refuse_overlap(spark, dest, paths.values())
    tables = {t: spark.read.parquet(path) for t, path in paths.items()}
    back = write_together({t: annotate_steps(rows, t, scope).where(F.col(STEP_COL).isNull()).drop(STEP_COL)
                           for t, rows in read_archive(spark, run_dir).items()}, dest + "/returned")
    back = {t: rows for t, rows in back.items() if not rows.isEmpty()}
    tables |= write_together({t: tables[t].unionByName(rows) for t, rows in back.items()}, dest + "/snapshot")
    returned = row_ids(back, back) if back else spark.createDataFrame([], "tbl string, row_id bigint")
    return returned, tables


def restore_unflagged_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, row_id) of the rows that come back when listed vendors with an unflagged group are withdrawn from the purge."""
    run = new_run_dir(spark, "archived-purge")
    run_vendor_purge(spark, folder_paths(tables_dir), run, archive_rows=True)
    return withdraw_vendors(spark, run, new_run_dir(spark, "restored"), F.col("covgtodelete"))[0]
