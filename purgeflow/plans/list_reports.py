"""Checks of the received list, to send back to whoever wrote it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.operators.keysets import anti_join
from purgeflow.operators.near_keys import one_edit_apart
from purgeflow.plans.spec import DEFAULT_SPEC
from purgeflow.plans.worklist import (build_worklist, eligible_vendor_predicate, initial_worklist,
                                      resolve_worklist)
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import snapshot_write
from purgeflow.sources.tables import join_path, read_folder


def _stripped(col):
    """Surrounding white space removed, then leading zeros."""
    return F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"^0+", "")


def unresolved_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List lines that resolve to no eligible vendor, with the first reason that applies.

    Reasons: 'null' (empty line), 'ineligible' (the number exists, but in
    another tenant or outside the window), 'near_match' (without surrounding
    spaces and leading zeros it equals an eligible number without leading
    zeros), else 'unknown'. Written as a quarantine table and read back.
    """
    t = read_folder(spark, tables_dir, ["purge_list", "client_vendor"])
    cv = t["client_vendor"]
    wl = resolve_worklist(initial_worklist(t["purge_list"]), cv, DEFAULT_SPEC)
    missing = wl.where(F.col("covid").isNull()).select("line_no", "vendornumber")
    known = cv.where(F.col("vendornumber").isNotNull()).select(
        F.col("vendornumber").alias("__known")).distinct().withColumn("__is_known", F.lit(True))
    near = (cv.where(eligible_vendor_predicate(cv, DEFAULT_SPEC))
            .select(F.regexp_replace("vendornumber", r"^0+", "").alias("__near")).where(F.col("__near").isNotNull())
            .distinct().withColumn("__is_near", F.lit(True)))
    joined = (missing.join(known, F.col("vendornumber") == F.col("__known"), "left")
              .join(near, _stripped(F.col("vendornumber")) == F.col("__near"), "left"))
    reason = (F.when(F.col("vendornumber").isNull(), "null")
              .when(F.col("__is_known"), "ineligible")
              .when(F.col("__is_near"), "near_match")
              .otherwise("unknown"))
    out = joined.select("line_no", "vendornumber", reason.alias("reason"))
    return snapshot_write(out, join_path(new_run_dir(spark, "quarantine"), "unresolved_list_lines"))


def duplicate_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers the list names on two or more lines (exact text), with the first line."""
    pl = read_folder(spark, tables_dir, ["purge_list"])["purge_list"]
    return (pl.where(F.col("vendornumber").isNotNull()).groupBy("vendornumber")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line"))
            .where(F.col("lines") >= 2)
            .select("vendornumber", F.col("lines").cast("bigint"), F.col("first_line").cast("bigint")))


def ambiguous_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed numbers matching several eligible vendors: the id used and the ids left."""
    t = read_folder(spark, tables_dir, ["purge_list", "client_vendor"])
    cv = t["client_vendor"]
    listed = t["purge_list"].where(F.col("vendornumber").isNotNull()).select(
        F.col("vendornumber").alias("__v")).distinct()
    eligible = cv.where(eligible_vendor_predicate(cv, DEFAULT_SPEC)).select("vendornumber", "id")
    shared = (eligible.join(listed, F.col("vendornumber") == F.col("__v"), "left_semi")
              .groupBy("vendornumber").agg(F.array_sort(F.collect_set("id")).alias("__ids"))
              .where(F.size("__ids") >= 2))
    return shared.select("vendornumber", F.size("__ids").cast("bigint").alias("n_vendors"),
                         F.element_at("__ids", 1).alias("chosen_id"),
                         F.slice("__ids", 2, F.size("__ids") - 1).alias("other_ids"))


def group_flag_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each resolved list line, why its vendor's group is or is not purged with it."""
    spec = DEFAULT_SPEC
    t = read_folder(spark, tables_dir, ["purge_list", "client_vendor", "vendor_group"])
    vg = t["vendor_group"]
    wl = build_worklist(t["purge_list"], t, spec).where(F.col("covid").isNotNull())
    groups = vg.select(F.col("id").alias("__gid"), F.col("client_id").alias("__client"),
                       F.col("createtime").alias("__created"), F.col("trashed").alias("__trashed"))
    lo = F.lit(spec.after).cast(vg.schema["createtime"].dataType)
    hi = F.lit(spec.before).cast(vg.schema["createtime"].dataType)
    in_window = (F.col("__created") > lo) & (F.col("__created") < hi)
    reason = (F.when(F.col("covgtodelete"), "flagged")
              .when(F.col("covgid").isNull(), "no_group")
              .when(F.col("__gid").isNull(), "missing")
              .when(~F.coalesce(F.col("__client") == F.lit(spec.tenant), F.lit(False)), "other_tenant")
              .when(~F.coalesce(in_window, F.lit(False)), "outside_window")
              .when(F.col("__trashed").isNull(), "trashed_null")
              .otherwise("not_trashed"))
    return (wl.join(groups, F.col("covgid") == F.col("__gid"), "left")
            .select("line_no", "covid", "covgid", reason.alias("reason")))


def approx_distinct_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL numbers of a list (HyperLogLog++, 0.5% relative error)."""
    pl = read_folder(spark, tables_dir, ["purge_list"])["purge_list"]
    return pl.agg(F.approx_count_distinct("vendornumber", rsd=0.005).cast("double").alias("est_distinct"))


def suggested_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, vendornumber, suggestion): eligible numbers one typing error away from a list line that resolves to none.

    Numbers are compared as they are: case, spaces and leading zeros count. Repeated lines
    each get their suggestions; only distinct numbers are compared.
    """
    t = read_folder(spark, tables_dir, ["purge_list", "client_vendor"])
    cv = t["client_vendor"]
    eligible = cv.where(eligible_vendor_predicate(cv, DEFAULT_SPEC)).select("vendornumber")
    missing = anti_join(t["purge_list"].where(F.col("vendornumber").isNotNull()), "vendornumber", eligible)
    near = one_edit_apart(missing.select("vendornumber"), eligible)
    return (missing.join(near, F.col("vendornumber") == F.col("a"))
            .select("line_no", "vendornumber", F.col("b").alias("suggestion")))
