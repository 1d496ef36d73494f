"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node u to the smallest node among them and u: the larger ones, or else the smaller."""
    if keep_larger:
        around = links.union(links.select("v", "u"))
    else:
        around = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = around.join(least, "u")
    if keep_larger:
        near = near.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        near = near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return near.filter("u <> v").distinct()


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """node and root (the smallest node it is linked to, directly or not) for linked nodes other than roots.

    ``links`` has two long columns. Star steps for larger and smaller neighbours alternate
    until nothing changes; each round is written under ``work_dir`` (a new folder), so plans
    stay short and a lost executor costs one round at most.
    """
    spark = links.sparkSession
    a, b = links.columns
    now, before, step = links.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v").distinct(), None, 0
    while True:
        path = f"{work_dir}/links-{step}"
        now.write.parquet(path)
        now = spark.read.parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head()
        if not state[0] or state == before:
            return now.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root"))
        before, step = state, step + 1
        now = _stars(_stars(now, True), False)
