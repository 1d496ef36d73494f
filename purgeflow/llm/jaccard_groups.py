"""Groups of near-duplicate texts: an exact Jaccard join on word shingles by a token-group matrix.

1. Texts with equal shingle sets form one class, known by a hash of the set.
2. A class can only be linked if enough of its shingles occur in other classes. Shingles in a
   quarter of the hash range already rule out most texts; only the rest have all theirs compared.
3. Of each remaining class, only its rarest shingles are indexed: two classes similar enough
   share one of them. Similar classes are first put into groups through one central member.
4. The matrix holds, for each such shingle, the groups whose union has it. The sizes and
   number of shingles found elsewhere bound the overlap of two groups' members; only groups
   that can reach the threshold are opened, and their members compared on the whole sets.

Links of classes in one group need no further comparison, so large groups of near copies cost
as much as their number of members, not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.llm.batches import slices, texts_of
from purgeflow.llm.shingles import mix, shingle_sets
from purgeflow.operators.components import connected_components
from purgeflow.session import new_run_dir

BLOCK_SHINGLES = 50_000
SHINGLED_BYTES = 1_000_000   # text cut into shingles in one go; it bounds the memory a task takes
BROADCAST_ROWS = 2_000_000   # a table of ids up to this counted size is sent to every executor


def _with_sets(docs: DataFrame, width: int, everything: bool) -> DataFrame:
    """doc_id, hash (of the text), n (shingles), class (hash of the set) and shingles: all, or those in the first quarter of the range."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=SHINGLED_BYTES):
            value, n = shingle_sets(part.column("text"), width)
            place = np.arange(len(value)) - np.repeat(np.cumsum(n) - n, n)
            ends = np.cumsum(n)
            total = np.zeros(len(value) + 1, np.uint64)
            np.cumsum(mix(value + mix(place.astype(np.uint64) + np.uint64(1))), out=total[1:])
            key = mix(total[ends] - total[ends - n] + n.astype(np.uint64))
            if not everything:
                low = value < np.uint64(1 << 62)
                ends = np.concatenate([[0], np.cumsum(low)])[ends]
                value = value[low]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(value.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("hash"), pa.array(n.astype(np.int64)),
                                              pa.array(key.view(np.int64)), lists], ["doc_id", "hash", "n", "class", "shingles"])

    return texts_of(docs).withColumn("hash", F.xxhash64("text")) \
        .mapInArrow(build, "doc_id long, hash long, n long, class long, shingles array<long>")


def _needed(n: Column | str, percent: int) -> Column:
    """Shingles that a text of n shares at least with any text it is linked to."""
    return F.ceil(F.col(n) * percent / 100) if isinstance(n, str) else F.ceil(n * percent / 100)


def _can_link(n1: Column, shared1: Column, n2: Column, shared2: Column, percent: int) -> Column:
    """Whether overlap up to ``shared`` (shingles found elsewhere) can reach the threshold for these sizes."""
    return F.least(shared1, shared2) * (100 + percent) >= (n1 + n2) * percent


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of pairs (a, b) of classes, those similar enough, compared on their whole sets."""
    of = lambda side: sets.select(F.col("class").alias(side), F.col("n").alias(f"n_{side}"), F.col("shingles").alias(f"s_{side}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b") \
        .filter(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _links_between(opened: DataFrame, member: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """A link (a, b) from each class of the smaller group to each block of the larger one that holds any.

    One is enough, since the classes of a group are linked already. The larger group's sets
    are read in blocks of about BLOCK_SHINGLES, so rows grow with the members, not with the pairs.
    """
    size = member.groupBy("grp").agg(F.count("*").alias("classes"), F.sum("n").alias("total"))
    of = lambda side: size.select(F.col("grp").alias(side), F.struct("classes", "total", "grp").alias(f"size_{side}"))
    sides = opened.join(of("g"), "g").join(of("h"), "h") \
        .select(F.greatest("size_g", "size_h").alias("large"), F.least("size_g", "size_h")["grp"].alias("small")) \
        .select("small", F.col("large.grp").alias("large"))
    full = member.join(sets.select("class", "shingles"), "class")
    block = F.pmod(F.col("class"), F.ceil(F.col("total") / BLOCK_SHINGLES)).alias("block")
    blocks = full.join(size, "grp").join(sides.select(F.col("large").alias("grp")).distinct(), "grp", "left_semi") \
        .groupBy(F.col("grp").alias("large"), block).agg(F.collect_list(F.struct("class", "n", "shared", "shingles")).alias("members"))

    def similar(m: Column) -> Column:
        both = F.size(F.array_intersect(m["shingles"], F.col("shingles")))
        return _can_link(m["n"], m["shared"], F.col("n"), F.col("shared"), percent) & \
            (100 * both >= percent * (m["n"] + F.col("n") - both))

    return sides.join(full.withColumnRenamed("grp", "small"), "small").join(blocks, "large") \
        .select(F.col("class").alias("a"), F.get(F.filter("members", similar), F.lit(0))["class"].alias("b")).filter("b is not null")


def _linked_classes(docs: DataFrame, work_dir: str, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The texts with their classes, and class and root (the same for all classes of a component) of linked classes."""
    spark = docs.sparkSession

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    texts = saved(_with_sets(docs, width, everything=False), "texts")
    classes = texts.groupBy("class", "n").agg(F.min("doc_id").alias("doc"))

    # Shingles of one class only can't be shared; too many of them rule the class out.
    own = texts.filter("n > 0").select("class", F.explode("shingles").alias("shingle")) \
        .groupBy("shingle").agg(F.min("class").alias("class"), F.max("class").alias("other")) \
        .filter("class = other").groupBy("class").agg(F.count("*").alias("own"))
    open_ = saved(classes.filter("n > 0").join(own, "class", "left")
                  .filter(F.coalesce("own", F.lit(0)) <= F.col("n") - _needed("n", percent)).select("class", "doc"), "open")
    ids, wanted = open_.select("doc"), open_.select("class")
    if open_.count() <= BROADCAST_ROWS:
        ids, wanted = F.broadcast(ids), F.broadcast(wanted)
    chosen = docs.select("doc_id", "text").join(ids, F.col("doc_id").cast("long").eqNullSafe(F.col("doc")), "left_semi")
    sets = saved(_with_sets(chosen, width, everything=True).join(wanted, "class", "left_semi")
                 .dropDuplicates(["class"]).select("class", "n", "shingles"), "sets")

    # The rarest shingles of each class among those that other open classes have too.
    each = sets.select("class", "n", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("classes")).filter("classes > 1")
    ranked = each.join(common, "shingle").groupBy("class", "n") \
        .agg(F.sort_array(F.collect_list(F.struct("classes", "shingle"))).alias("common")) \
        .withColumn("shared", F.size("common").cast("long")).filter(F.col("shared") >= _needed("n", percent))
    rare = saved(ranked.select("class", "n", "shared", F.explode(F.slice(
        "common", F.lit(1), (F.col("shared") - _needed("n", percent) + 1).cast("int"))).alias("x"))
        .select("class", "n", "shared", "x.shingle"), "rare")

    # Group each class with the most central one (fewest shingles of its own) that it meets and resembles.
    central = rare.groupBy("shingle").agg(F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "class", "n", "shared")).alias("c"))
    met = rare.join(central, "shingle").filter(F.col("class") != F.col("c.class")) \
        .filter(_can_link(F.col("n"), F.col("shared"), F.col("c.n"), F.col("c.shared"), percent)) \
        .groupBy("class").agg(F.min("c").alias("c")).select(F.col("class").alias("a"), F.col("c.class").alias("b"))
    first = saved(_linked(met, sets, percent), "first-links")
    groups = connected_components(first, f"{work_dir}/first")

    # The token-group matrix, and the groups that two by two can hold a link.
    member = rare.join(groups.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("grp", F.coalesce("root", "class")).drop("root")
    member = saved(member, "members")
    matrix = member.groupBy("shingle", "grp").agg(F.min("n").alias("n"), F.max("shared").alias("shared"))
    x, y = matrix.alias("x"), matrix.alias("y")
    opened = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.grp") < F.col("y.grp")) &
                    _can_link(F.col("x.n"), F.col("x.shared"), F.col("y.n"), F.col("y.shared"), percent)) \
        .select(F.col("x.grp").alias("g"), F.col("y.grp").alias("h")).distinct()
    links = first.union(_links_between(opened, member.select("grp", "class", "n", "shared").distinct(), sets, percent))
    roots = connected_components(links, f"{work_dir}/all")
    return texts, roots.select(F.col("node").alias("class"), "root").union(roots.select(F.col("root").alias("class"), "root").distinct())


def near_duplicate_groups(docs: DataFrame, work_dir: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id it is linked to, directly or not).

    Two texts are linked if ``percent`` of the union of their shingle sets (``width`` words
    each, A-Z as a-z) lies in both. NULL texts and texts without words have no shingles and
    are linked with nothing; a NULL doc_id counts as the largest. Repeated rows each give a
    row. Intermediate tables are written under ``work_dir``, a new folder.
    """
    texts, roots = _linked_classes(docs, work_dir, width, percent)
    classes = texts.groupBy("class", "n").agg(F.min("doc_id").alias("doc"))

    # The smallest document of each component, for its classes; all other classes stand alone.
    linked = classes.join(roots, "class")
    least = linked.groupBy("root").agg(F.min("doc").alias("component"))
    linked.select("class", "root").join(least, "root").select("class", "component").write.parquet(f"{work_dir}/components")
    component = docs.sparkSession.read.parquet(f"{work_dir}/components")
    named = classes.filter("n > 0").join(component, "class", "left").select("class", F.coalesce("component", "doc").alias("component"))
    return texts.select("doc_id", "n", "class").join(named, "class", "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, work_dir: str, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each group stays.

    It is the one with the smallest doc_id, NULL being the largest. Texts without words are
    in no group; of those, only rows with equal doc_id and text are merged.
    """
    texts, roots = _linked_classes(docs, work_dir, width, percent)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "hash").alias("row")
    first = texts.filter("n > 0").groupBy("class").agg(F.min(row).alias("row"))
    stay = first.join(roots, "class", "left").groupBy(F.coalesce("root", "class")).agg(F.min("row").alias("row")).select("row.*") \
        .union(texts.filter("n = 0").select(row).distinct().select("row.*"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), F.col("text").isNull().alias("no_text"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return rows.join(stay, (F.col("text_hash") == stay["hash"]) & F.col("id").eqNullSafe(stay["doc_id"]), "left_semi") \
        .dropDuplicates(["id", "no_text", "text_hash"]).select("doc.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 85 % in common."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs, new_run_dir(spark, "near-duplicates"), width=4, percent=85)
