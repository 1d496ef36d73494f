"""Shards of equal row counts along a Hilbert curve over the documents' metadata.

Language, source and length are quantised to a small grid. The Hilbert curve visits its
cells so that neighbours on the curve are neighbours in every dimension. Documents are
written in curve order, so each file spans few languages, sources and lengths, and a
filter on any of them skips most files. A shard is a run of that order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from purgeflow.session import new_run_dir

BITS = 5


def hilbert_index(coordinates: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of grid points; each coordinate lies in 0 to 2**bits - 1."""
    x = [np.array(c, np.int64) for c in coordinates]
    # From the coarsest bit down, undo the turns and reflections of the sub-cubes.
    for b in range(bits - 1, 0, -1):
        high, below = 1 << b, (1 << b) - 1
        for i in range(len(x)):
            flip = (x[i] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(flip, x[0] ^ below, x[0]) ^ swap
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            out = out << 1 | ((c ^ turn) >> b & 1)
    return out


@F.pandas_udf(LongType())
def _curve(lang: pd.Series, source: pd.Series, length: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index([lang, source, length]))


def write_in_curve_order(docs: DataFrame, dest: str) -> None:
    """Write documents along the curve: their columns and, as the last one, a struct of size, curve, part and row.

    ``part`` and ``row`` are the place in the order. The struct is named ``place``, with a
    leading underscore for as long as ``docs`` has a column of that name.
    """
    own = "place"
    while own in map(str.lower, docs.columns):
        own = f"_{own}"
    cells = F.lit(1 << BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    level = F.least(F.floor(F.log2(size) * 1.5), cells - 1)
    curve = _curve(F.pmod(F.xxhash64("lang"), cells), F.pmod(F.xxhash64("source"), cells), level)
    order = [F.col(own)["curve"], F.col("doc_id"), F.col(own)["size"]]
    at = F.monotonically_increasing_id()
    docs.withColumn(own, F.struct(size.alias("size"), curve.alias("curve"))) \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn(own, F.struct(f"{own}.*", F.shiftright(at, 33).alias("part"), at.bitwiseAND((1 << 33) - 1).alias("row"))) \
        .write.parquet(dest)


def read_shards(spark: SparkSession, src: str, shards: int) -> DataFrame:
    """The documents in ``src``, the last column being a struct of size, shard and slot.

    Shards differ by one row at most, the first being larger.
    """
    docs = spark.read.parquet(src)
    own = docs.columns[-1]
    place = docs[own]
    parts = docs.groupBy(place["part"].alias("part")).agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per written part, so the window and the broadcast are small.
    starts = parts.select("part", before.alias("before"))
    total = parts.agg(F.sum("rows")).head()[0] or 0
    small, larger = max(total // shards, 1), total % shards if total >= shards else 0
    rank, edge = starts["before"] + place["row"], larger * (small + 1)
    first = F.when(rank < edge, F.floor(rank / (small + 1))).otherwise(larger + F.floor((rank - edge) / small))
    slot = F.when(rank < edge, rank % (small + 1)).otherwise((rank - edge) % small)
    placed = F.struct(place["size"].alias("size"), first.cast("int").alias("shard"), slot.cast("long").alias("slot"))
    return docs.join(F.broadcast(starts), place["part"] == starts["part"]).withColumn(own, placed).drop(starts["part"], starts["before"])


def shard_documents(docs: DataFrame, dest: str, shards: int = 8) -> DataFrame:
    """Write ``docs``, with all their columns, in curve order to the new folder ``dest`` and return them with their places.

    The last column, ``place``, is a struct of size, shard and slot (``_place`` if ``docs`` has a ``place``).

    NULL in a metadata column is a value of its own, a NULL text has size 1, repeated rows
    are kept and count as rows, an empty table gives no rows.
    """
    write_in_curve_order(docs, dest)
    return read_shards(docs.sparkSession, dest, shards)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of all documents, with size and checksum of what was written."""
    docs = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "shards"))
    return docs.select("doc_id", "place.size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                       F.lit("rows").alias("law"), "place.shard", "place.slot", F.lit(None).cast("int").alias("grown_shard"))
