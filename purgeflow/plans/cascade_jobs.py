"""Jobs over a folder of input tables that apply the whole purge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.plans.cascade import cascade_purge, order_differences, row_ids, step_counts
from purgeflow.plans.context import open_purge
from purgeflow.plans.run import owner_purge_steps, read_erasure_log, run_vendor_purge
from purgeflow.session import new_run_dir
from purgeflow.sources.tables import PURGE_TABLES, folder_paths, join_path


def frozen_purge(spark: SparkSession, tables_dir: str, label: str):
    """The purge with every key set written once under a fresh run folder."""
    p = open_purge(spark, tables_dir, PURGE_TABLES, store=join_path(new_run_dir(spark, label), "scope"))
    p.scope.freeze_all()
    return p


def purge_survivor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, row_id) of every row that survives the purge, in all eleven tables."""
    p = frozen_purge(spark, tables_dir, "cascade")
    return row_ids(cascade_purge(p.tables, p.scope))


def purge_dry_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(step, tbl, n): rows each delete step would remove. Nothing is written."""
    p = open_purge(spark, tables_dir, PURGE_TABLES)
    return step_counts(p.tables, p.scope)


def expected_zero_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purge's expected-zero checks: collections, step 6 and step 11.

    Each row says whether the observed count matched; a failed check is
    reported, never raised.
    """
    from purgeflow.plans.audit import check_expected_counts
    p = frozen_purge(spark, tables_dir, "checks")
    counts = step_counts(p.tables, p.scope)
    n_coll = p.scope.frame("collections").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("collections").alias("check_name"), "n")
    steps = counts.where(F.col("step").isin(6, 11)).select(
        F.concat(F.lit("step_"), F.col("step").cast("string")).alias("check_name"), "n")
    return check_expected_counts(n_coll.unionByName(steps), {"collections": 0, "step_6": 0, "step_11": 0})


def purge_erasure_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, row_id, step) of every removed row, written by the purge beside its snapshot."""
    run = new_run_dir(spark, "erasure-log")
    run_vendor_purge(spark, folder_paths(tables_dir), run, log_rows=True)
    return read_erasure_log(spark, run)


def sequential_purge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purge in statement order, each lookup seeing earlier deletes; per-table report."""
    run = new_run_dir(spark, "sequential")
    return run_vendor_purge(spark, folder_paths(tables_dir), run, sequential=True)


def owner_purge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opt-in purge that also removes the collections' owners; per-table report."""
    run = new_run_dir(spark, "with-owners")
    return run_vendor_purge(spark, folder_paths(tables_dir), run, steps=owner_purge_steps())


def sequential_vs_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, row_id, kept_by): rows kept by one evaluation order and removed by the other."""
    p = frozen_purge(spark, tables_dir, "order-diff")
    return order_differences(p.tables, p.scope)
