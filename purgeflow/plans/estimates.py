"""Quick figures for planning a purge over a large snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purgeflow.operators.keysets import semi_join
from purgeflow.plans.cascade import STEP_COL, annotate_steps
from purgeflow.plans.context import open_purge
from purgeflow.plans.spec import PURGE_STEPS, SNAPSHOT_TABLES
from purgeflow.sources.tables import PURGE_TABLES


def removed_counts(tables, scope) -> dict[str, int]:
    """Rows the purge removes from each table; tables without steps lose none.

    One pass over the columns that the steps read, with counts summed before any
    shuffle. Sampling rows would read the same files and save nothing.
    """
    parts = []
    for t in sorted({s.table for s in PURGE_STEPS}):
        ann = annotate_steps(tables[t], t, scope)
        parts.append(ann.agg(F.count(F.col(STEP_COL)).alias("n")).select(F.lit(t).alias("tbl"), "n"))
    return dict.fromkeys(SNAPSHOT_TABLES, 0) | {r["tbl"]: r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}


def purge_impact_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tbl, est_removed) for every table of the purge's snapshot; nothing is written."""
    p = open_purge(spark, tables_dir, PURGE_TABLES)
    est = removed_counts(p.tables, p.scope)
    return spark.createDataFrame([(t, float(est[t])) for t in SNAPSHOT_TABLES], "tbl string, est_removed double")


def heaviest_purged_services(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The purged services with the most monitoring records (rank, msid, n_records).

    Records are counted per service with partial aggregation, so the one hot
    service is summed map-side; only the top rows are ranked.
    """
    p = open_purge(spark, tables_dir, ["vendor_group", "vendor_owner", "monitor_subject", "monitor_service",
                                       "monitor_record"])
    services = p.scope.frame("services").select(F.col("k").alias("msid"))
    recs = semi_join(p.tables["monitor_record"], "monitorservice_id", p.scope.keyset("services"))
    counts = recs.groupBy(F.col("monitorservice_id").alias("__sid")).agg(F.count(F.lit(1)).alias("__n"))
    per_service = services.join(counts, F.col("msid") == F.col("__sid"), "left").select(
        "msid", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_records"))
    best = per_service.orderBy(F.desc("n_records"), F.asc("msid")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_records"), F.asc("msid"))))
    return ranked.select(F.col("rank").cast("int"), "msid", "n_records")
