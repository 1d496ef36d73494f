"""The best documents for each query text, by summed term weights in whole numbers.

Documents are cut into blocks, and each block keeps postings of the query terms only.
The terms are dealt to successive owners, rarest first. A bundle of queries visits the
owners in turn with its accumulators, the scores that documents of a block have reached
so far; every owner adds what its own terms contribute and passes the bundle on. On the
way, documents are left behind that can no longer reach the block's best, whatever the
owners to come may add, so the result is exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purgeflow.llm.batches import slices, texts_of
from purgeflow.session import new_run_dir

# Queries that travel together. A task holds one score per query and document of a block (at most 10,000).
BUNDLE_ITEMS = 500
OWNERS = 4
# No term contributes more than its weight times this, however often a document has it.
FULL_SHARE = 1_000_000

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_DIRECTORY = -1   # in place of a term's number: the row that lists a block's documents and their lengths
_POSTINGS = "block long, term int, docs array<long>, counts array<int>"
_SCORES = "block long, item int, docs array<long>, scores array<long>"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z as a-z."""
    return _TERM.findall((text or "").encode().lower())


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per block and query term: the places of the documents that hold it, and how often; one directory row per block."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, part = shared.value, TaskContext.get().partitionId()
        for seq, rows in enumerate(slices(batches)):
            lengths, found = [], {}
            for place, text in enumerate(rows.column("text").to_pylist()):
                own = terms(text)
                lengths.append(len(own))
                for term, times in Counter(own).items():
                    if term in number:
                        places, counts = found.setdefault(number[term], ([], []))
                        places.append(place)
                        counts.append(times)
            listed = [rows.column("doc_id").to_pylist(), *(places for places, _ in found.values())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part << 32 | seq] * len(listed), pa.int64()), pa.array([_DIRECTORY, *found], pa.int32()),
                 pa.array(listed, pa.list_(pa.int64())), pa.array([lengths, *(c for _, c in found.values())], pa.list_(pa.int32()))],
                ["block", "term", "docs", "counts"])

    return texts_of(docs).mapInArrow(collect, _POSTINGS)


def _best_first(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores above 0; equal ones by ascending id."""
    places = np.flatnonzero(scores)
    return places[np.lexsort((ids[places], -scores[places]))[:top]]


def _owner(weights: dict[int, int], uses: dict[int, tuple[np.ndarray, np.ndarray]], to_come: np.ndarray, last: bool,
           n_docs: int, n_terms: int, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What one term owner does with a bundle's accumulators for a block.

    ``uses`` names for each term the queries with it and how often they repeat it; ``to_come``
    is the most that later owners can add to each query's scores.
    """

    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        rows = {t: (d, c) for t, d, c in zip(postings["term"].to_pylist(), postings["docs"].combine_chunks(), postings["counts"].combine_chunks())}
        doc_ids, lengths = rows.pop(_DIRECTORY)
        scores = np.zeros((len(to_come), len(lengths)), np.int64)
        for item, docs, reached in zip(bundle["item"].to_pylist(), bundle["docs"].combine_chunks(), bundle["scores"].combine_chunks()):
            scores[item, docs.values.to_numpy()] = reached.values.to_numpy()
        size = 75 + 25 * lengths.values.to_numpy().astype(np.int64) * n_docs // max(n_terms, 1)
        for term, (docs, counts) in rows.items():
            at, times = docs.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            share = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * size[at]))
            items, repeats = uses[term]
            scores[items[:, None], at] += repeats[:, None] * share
        if last:
            ids = doc_ids.values.fill_null(np.iinfo(np.int64).max).to_numpy()
            kept = [_best_first(own, ids, top) for own in scores]
        else:
            kth = np.partition(scores, -top, axis=1)[:, -top] if scores.shape[1] >= top else np.zeros(len(scores), np.int64)
            kept = [np.flatnonzero((own > 0) & (own >= least)) for own, least in zip(scores, kth - to_come)]
        items = [i for i, places in enumerate(kept) if len(places)]
        return pa.table({
            "block": pa.array([postings["block"][0].as_py()] * len(items), pa.int64()), "item": pa.array(items, pa.int32()),
            "docs": pa.array([doc_ids.values.take(pa.array(kept[i])) if last else kept[i] for i in items], pa.list_(pa.int64())),
            "scores": pa.array([scores[i, kept[i]] for i in items], pa.list_(pa.int64()))})

    return visit


def _search_bundle(docs: DataFrame, queries: list[list[bytes]], work_dir: str, top: int, owners: int) -> DataFrame:
    """item (a query's place in the list), doc_id and score of the best documents of each block."""
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(dict.fromkeys(t for own in queries for t in own))}
    _postings(docs, numbers).write.parquet(work_dir + "/postings")
    postings = spark.read.schema(_POSTINGS).parquet(work_dir + "/postings")

    n_docs, n_terms = postings.filter(F.col("term") == _DIRECTORY).select(
        F.size(F.filter("counts", lambda n: n > 0)).alias("docs"),
        F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n).alias("terms"),
    ).agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).head()
    found = dict(postings.filter(F.col("term") != _DIRECTORY).groupBy("term").agg(F.sum(F.size("docs"))).collect())
    weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in found.items()}

    uses: dict[int, tuple[list[int], list[int]]] = {t: ([], []) for t in weights}
    for item, own in enumerate(queries):
        for term, times in Counter(own).items():
            if numbers[term] in uses:
                uses[numbers[term]][0].append(item)
                uses[numbers[term]][1].append(times)
    of_terms = {t: (np.array(items), np.array(times, np.int64)) for t, (items, times) in uses.items()}

    rarest_first = sorted(weights, key=lambda t: (-weights[t], t))
    to_come = np.zeros(len(queries), np.int64)
    for t in rarest_first:
        to_come[of_terms[t][0]] += of_terms[t][1] * weights[t] * FULL_SHARE
    bundle = spark.createDataFrame([], _SCORES)
    for k in range(owners):
        own = rarest_first[len(rarest_first) * k // owners:len(rarest_first) * (k + 1) // owners]
        for t in own:
            to_come[of_terms[t][0]] -= of_terms[t][1] * weights[t] * FULL_SHARE
        listed = F.broadcast(spark.createDataFrame([(t,) for t in [_DIRECTORY, *own]], "term int"))   # the bundle's own terms only
        visit = _owner({t: weights[t] for t in own}, {t: of_terms[t] for t in own}, to_come.copy(), k == owners - 1, n_docs, n_terms, top)
        bundle = bundle.groupBy("block").cogroup(postings.join(listed, "term").groupBy("block")).applyInArrow(visit, _SCORES)
    return bundle.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("d")) \
        .select("item", F.col("d.docs").alias("doc_id"), F.col("d.scores").alias("score"))


def rank_documents(docs: DataFrame, items: DataFrame, work_dir: str, top: int = 20, owners: int = OWNERS,
                   bundle_items: int = BUNDLE_ITEMS) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each row of ``items`` (item_id, text).

    A term's weight falls with the documents that hold it, its share grows with its
    occurrences and falls with the document's length, and a term that the query repeats
    counts each time. Returns item_id, rank (from 1), doc_id and score; equal scores by
    ascending doc_id (NULL last). Texts without terms, NULL ones included, find nothing and
    are never found. Repeated rows of documents are ranked each; so are repeated items, each
    with ranks of its own. Other columns don't matter. ``work_dir`` must be a new folder.

    Queries pass through the driver ``bundle_items`` at a time; each bundle reads the documents once.
    """
    spark, results = docs.sparkSession, []
    rows = items.select("item_id", "text").toLocalIterator()
    while bundle := list(islice(rows, bundle_items)):
        place = f"{work_dir}/{len(results)}"
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(bundle)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _search_bundle(docs, [terms(r["text"]) for r in bundle], place, top, owners)
        found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top) \
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score").write.parquet(place + "/best")
        results.append(place + "/best")
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    return spark.read.schema(schema).parquet(*results) if results else spark.createDataFrame([], schema)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, to find passages that leaked into the corpus."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
                          new_run_dir(spark, "ranked-search"))
