"""How far very large key lists overlap, answered from a small stored summary of each list.

A summary is a Theta sketch: it keeps the lowest hashes of a list's distinct values, at most
``2 ** LOG_ENTRIES`` times two of them (256 KB), however long the list is. Sketches of two
lists give their union and intersection without reading either list again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.session import new_run_dir
from purgeflow.sources.tables import read_folder

# 16,384 hashes: the standard error of an estimate is 0.8 % of the number of values in either list.
LOG_ENTRIES = 14


def add_summaries(lists: DataFrame, store: str) -> DataFrame:
    """Add the summaries of some lists to ``store`` and return all that it holds.

    ``lists`` has two columns: the list's name, and a value. Rows with NULL in either belong to no
    list. A list may arrive in parts, and adding a part twice changes nothing.
    """
    name, value = lists.columns
    rows = lists.select(F.col(name).alias("list"), F.col(value).alias("value")).dropna()
    rows.groupBy("list").agg(F.theta_sketch_agg("value", LOG_ENTRIES).alias("summary")).write.mode("append").parquet(store)
    return lists.sparkSession.read.parquet(store)


def estimate_overlaps(summaries: DataFrame) -> DataFrame:
    """(list_a, list_b, in_both, in_either) for each pair of lists, the lower name first.

    Estimated numbers of distinct values. Both are within 5 % of the exact ``in_either`` but
    for one pair in many millions (six standard errors).
    """
    whole = summaries.groupBy("list").agg(F.theta_union_agg("summary", LOG_ENTRIES).alias("summary"))
    a, b = (whole.select(F.col("list").alias(f"list_{x}"), F.col("summary").alias(x)) for x in "ab")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, F.col("list_a") < F.col("list_b")).select(
        "list_a", "list_b", size(F.theta_intersection("a", "b")).alias("in_both"),
        size(F.theta_union("a", "b", LOG_ENTRIES)).alias("in_either"))


def monthly_service_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(month_a, month_b, in_both, in_either): services with monitoring records in two months, for every pair of months."""
    records = read_folder(spark, tables_dir, ["monitor_record"])["monitor_record"]
    months = records.select(F.trunc("recorded_at", "month").alias("month"), "monitorservice_id")
    stored = add_summaries(months, new_run_dir(spark, "list-summaries"))
    return estimate_overlaps(stored).withColumnsRenamed({"list_a": "month_a", "list_b": "month_b"})
