"""Personal data of purged vendors that kept rows still hold.

Purged names, tax numbers and e-mail addresses are brought into one form and joined with the
values of kept rows. Free text is cut into words first. Only words as long as some purged
value go on to the join, so most text never leaves the task that reads it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.operators.keysets import semi_join
from purgeflow.plans.cascade import cascade_purge
from purgeflow.plans.cascade_jobs import frozen_purge
from purgeflow.plans.scope import PurgeScope
from purgeflow.session import new_run_dir
from purgeflow.sources.snapshot import write_and_read

NAME, TAX, EMAIL = "legal_name", "tax_id", "contact_email"

# Column of a kept row, and the kinds of value it may hold as a whole.
WHOLE_VALUES = (
    ("client_vendor", "legal_name", NAME), ("client_vendor", "tax_id", TAX), ("client_vendor", "contact_email", EMAIL),
    ("vendor_owner", "name", NAME), ("vendor_group", "w9.tin", TAX))
TAX_PREFIX = "tin:"   # of a monitored identifier that is a tax number


def plain(value: Column, kind: str) -> Column:
    """Lower case, without white space around it; a tax number also without hyphens."""
    text = F.regexp_replace(F.lower(value), r"^\s+|\s+$", "")
    return F.replace(text, F.lit("-"), F.lit("")) if kind == TAX else text


def purged_values(vendors: DataFrame) -> DataFrame:
    """(kind, value, vendor_id) of every name, tax number and e-mail address of the given vendors."""
    rows = [vendors.select(F.lit(kind).alias("kind"), plain(F.col(kind), kind).alias("value"), F.col("id").alias("vendor_id"))
            for kind in (NAME, TAX, EMAIL)]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).where("value <> ''").distinct()


def _words(text: Column, lengths: Mapping[str, list[int]]) -> Column:
    """(kind, value) of each word that is as long as a purged value of that kind."""
    words = F.split(text, r"\s+")
    of = lambda kind: F.filter(F.transform(words, lambda w: F.struct(F.lit(kind).alias("kind"), plain(w, kind).alias("value"))),
                               lambda x: F.char_length(x["value"]).isin(lengths[kind]))
    return F.concat(of(TAX), of(EMAIL))


def leftover_values(kept: Mapping[str, DataFrame], values: DataFrame) -> DataFrame:
    """(tbl, row_id, col, n_vendors): kept rows that hold a purged value, and of how many vendors.

    ``values`` is a stored table of purged_values. Case and white space around a value don't
    matter, nor do hyphens in tax numbers; NULL and empty values match nothing. Repeated rows
    appear each time.
    """
    # As many numbers as there are different lengths; words are e-mail addresses and tax numbers only.
    lengths: dict[str, list[int]] = {TAX: [], EMAIL: []}
    for r in values.where(F.col("kind") != NAME).select("kind", F.char_length("value").alias("n")).distinct().collect():
        lengths[r["kind"]].append(r["n"])

    def cells(table: str, col: str, found: Column) -> DataFrame:
        rows = kept[table].select(F.lit(table).alias("tbl"), F.col("id").alias("row_id"), F.lit(col).alias("col"),
                                  F.monotonically_increasing_id().alias("copy"), found.alias("found"))
        return rows.select("tbl", "row_id", "col", "copy", F.explode(F.array_distinct("found")).alias("f")) \
            .select("tbl", "row_id", "col", "copy", "f.kind", "f.value")

    one = lambda col, kind: F.array(F.struct(F.lit(kind).alias("kind"), plain(F.col(col), kind).alias("value")))
    parts = [cells(t, col, one(col, kind)) for t, col, kind in WHOLE_VALUES]
    numbers = F.filter(F.transform("objects", lambda x: plain(x, NAME)), lambda x: x.startswith(TAX_PREFIX))
    parts.append(cells("monitor_subject", "objects", F.transform(numbers, lambda x: F.struct(
        F.lit(TAX).alias("kind"), plain(F.substring(x, F.lit(len(TAX_PREFIX) + 1), F.char_length(x)), TAX).alias("value")))))
    parts.append(cells("monitor_record", "detail", _words(F.col("detail"), lengths)))
    parts.append(cells("monitor_record", "notes", F.flatten(F.transform(F.filter("notes", lambda n: n.isNotNull()),
                                                                        lambda n: _words(n, lengths)))))
    searched = parts[0]
    for p in parts[1:]:
        searched = searched.unionByName(p)

    # A cell with one purged value takes that value's number of vendors. Only for the few with several
    # are the vendors themselves looked at, so a value that very many vendors share isn't multiplied.
    cell = ["tbl", "row_id", "col", "copy"]
    hits = searched.join(values.groupBy("kind", "value").agg(F.count("*").alias("n")), ["kind", "value"])
    per_cell = hits.groupBy(*cell).agg(F.count("*").alias("n_values"), F.max("n").alias("n_vendors"),
                                       F.collect_list(F.struct("kind", "value")).alias("found"))
    several = per_cell.where("n_values > 1").select(*cell, F.explode("found").alias("f")).select(*cell, "f.kind", "f.value") \
        .join(values, ["kind", "value"]).groupBy(*cell).agg(F.count_distinct("vendor_id").alias("n_vendors"))
    return per_cell.where("n_values = 1").select(*cell, "n_vendors").unionByName(several).drop("copy")


def search_after_purge(tables: Mapping[str, DataFrame], scope: PurgeScope, work_dir: str) -> DataFrame:
    """``leftover_values`` of the vendors that a purge removes, in the rows that it keeps."""
    vendors = semi_join(tables["client_vendor"], "id", scope.keyset("vendors"))
    return leftover_values(cascade_purge(tables, scope), write_and_read(purged_values(vendors), work_dir + "/values"))


def leftover_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows that still name a purged vendor, its tax number or its e-mail address."""
    p = frozen_purge(spark, tables_dir, "leftovers")
    return search_after_purge(p.tables, p.scope, new_run_dir(spark, "leftovers"))

