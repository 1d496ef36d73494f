"""Snapshot-level jobs: verify a written snapshot, write by tenant, rewrite only affected files."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from purgeflow.plans.cascade import STEP_COL, annotate_steps, row_ids, survivors
from purgeflow.plans.cascade_jobs import frozen_purge
from purgeflow.plans.context import open_purge
from purgeflow.plans.spec import PURGE_STEPS, SNAPSHOT_TABLES
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import input_files, refuse_overlap
from purgeflow.sources.tables import join_path


def _comparable(field: T.StructField) -> Column:
    """A column to group rows by. Long text and binary stand as their SHA-256, which keeps NULL apart."""
    col = F.col(field.name)
    if isinstance(field.dataType, T.BinaryType):
        return F.sha2(col, 256).alias(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.when(F.length(col) > 200, F.sha2(col, 256)).otherwise(col).alias(field.name)
    return col


def bag_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: n_input, n_output, n_removed (input rows without output counterpart), n_added.

    Both sides are grouped by their columns themselves, where NULL equals NULL and nothing else.
    """
    def side(df: DataFrame, a: int, b: int) -> DataFrame:
        return df.select(*(_comparable(f) for f in df.schema), F.lit(a).alias("__a"), F.lit(b).alias("__b"))

    both = side(before, 1, 0).unionByName(side(after, 0, 1)).groupBy(*before.columns) \
        .agg(F.sum("__a").alias("__a"), F.sum("__b").alias("__b"))
    a, b = F.col("__a"), F.col("__b")
    return both.agg(
        F.sum(a).cast("bigint").alias("n_input"), F.sum(b).cast("bigint").alias("n_output"),
        F.sum(F.greatest(a - b, F.lit(0))).cast("bigint").alias("n_removed"),
        F.sum(F.greatest(b - a, F.lit(0))).cast("bigint").alias("n_added"))


def snapshot_diff(spark: SparkSession, inputs: Mapping[str, str], outputs: Mapping[str, str]) -> DataFrame:
    """Per table: rows only removed, none added or altered, between an input and its snapshot."""
    parts = []
    for t in outputs:
        d = bag_difference(spark.read.parquet(inputs[t]), spark.read.parquet(outputs[t]))
        parts.append(d.select(F.lit(t).alias("tbl"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ok = (F.col("n_added") == 0) & (F.col("n_input") == F.col("n_output") + F.col("n_removed"))
    return out.select("tbl", F.coalesce("n_input", F.lit(0)).alias("n_input"),
                      F.coalesce("n_output", F.lit(0)).alias("n_output"),
                      F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                      F.coalesce("n_added", F.lit(0)).alias("n_added")).withColumn("ok", ok)


def tenant_partitioned_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purged vendors and groups written partitioned by tenant; rows per (table, tenant) read back.

    Each table goes to a new folder, so a fully purged tenant simply has no
    partition; nothing is overwritten in place.
    """
    p = open_purge(spark, tables_dir, ["client_vendor", "vendor_group"])
    run = new_run_dir(spark, "by-tenant")
    parts = []
    for t in ("client_vendor", "vendor_group"):
        kept = survivors(p.tables[t], t, p.scope)
        path = join_path(run, t)
        refuse_overlap(spark, path, input_files(p.tables[t]))
        # Cluster by tenant so that its rows land in few files; a large tenant may be split.
        kept.hint("rebalance", "client_id").write.mode("errorifexists").partitionBy("client_id").parquet(path)
        back = spark.read.schema(kept.schema).parquet(path)
        parts.append(back.groupBy("client_id").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(t).alias("tbl"), F.col("client_id").cast("bigint"),
                             F.col("rows").cast("bigint")))
    return parts[0].unionByName(parts[1])


FILE_LIST_SCHEMA = T.StructType([T.StructField("tbl", T.StringType()), T.StructField("path", T.StringType()),
                                 T.StructField("rewritten", T.BooleanType())])


def _location(file: str) -> str:
    """A listed data file's path in one form, however the scheme is written."""
    return unquote(urlsplit(file).path)


def rewrite_affected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge by rewriting only the data files that hold removed rows (copy-on-write).

    For each table: find the files holding a removed row from the hidden
    ``_metadata.file_path`` column, rewrite just those without the removed
    rows, and carry every other file over as it is (by reference, byte for
    byte). The new snapshot is its file list, written last. Returns the
    survivors read through that file list, as (tbl, row_id).
    """
    p = frozen_purge(spark, tables_dir, "affected-files")
    run = new_run_dir(spark, "affected-files")
    entries = []
    for t in SNAPSHOT_TABLES:
        table = p.tables[t]
        ann = annotate_steps(table.select("*", F.col("_metadata.file_path").alias("__file")), t, p.scope, PURGE_STEPS)
        hit = {_location(r["__file"]) for r in ann.where(F.col(STEP_COL).isNotNull()).select("__file").distinct().collect()}
        files = table.inputFiles()   # also those without rows
        touched = [unquote(f) for f in files if _location(f) in hit]
        entries += [(t, unquote(f), False) for f in files if _location(f) not in hit]
        if touched:
            dest = join_path(run, "data", t)
            refuse_overlap(spark, dest, input_files(table))
            survivors(spark.read.schema(table.schema).parquet(*touched), t, p.scope).write.mode("errorifexists").parquet(dest)
            entries += [(t, f, True) for f in input_files(spark.read.parquet(dest))]
    file_list = join_path(run, "file_list")
    spark.createDataFrame(entries, FILE_LIST_SCHEMA).coalesce(1).write.mode("errorifexists").json(file_list)
    tables = read_file_list(spark, file_list)
    return row_ids(tables, [t for t in SNAPSHOT_TABLES if t in tables])


def read_file_list(spark: SparkSession, file_list: str) -> dict[str, DataFrame]:
    """Tables of a snapshot described by a file list (tbl, path)."""
    rows = spark.read.schema(FILE_LIST_SCHEMA).json(file_list).collect()
    by_table: dict[str, list[str]] = {}
    for r in rows:
        by_table.setdefault(r["tbl"], []).append(r["path"])
    return {t: spark.read.parquet(*paths) for t, paths in by_table.items()}
