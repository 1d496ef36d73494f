"""Nearest vectors by one-bit codes of randomly rotated vectors.

Each unit vector is rotated at random and stored as the signs of its components, with one
correction scalar: how well the signs match the vector. From these, the inner product with
a query is estimated together with an error bound. Only vectors whose upper bound reaches
the k-th best so far are compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purgeflow.session import new_run_dir

ERROR_WIDTH = 3.0      # standard deviations of the estimate that the bounds allow for
QUERY_BLOCK = 4_096    # queries sent to the tasks at once
PAIRS_AT_ONCE = 4_000_000


def random_rotation(dim: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of rows with an id and a finite, non-zero vector without NULLs."""
    v = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector")) \
        .filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(-1, dim)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def write_codes(vectors: DataFrame, dest: str) -> None:
    """Index every vector, in one folder ``dim=`` per length: vec_id, code (packed signs), fit (correction scalar), vector."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column("vector")))
            for dim in np.unique(sizes).tolist():
                b = batch.filter(pa.array(sizes == dim))
                if dim not in rotations:
                    rotations[dim] = random_rotation(dim)
                turned = _unit(_matrix(b.column("vector"), dim)) @ rotations[dim]
                bits = np.packbits(turned > 0, axis=1)
                fit = np.abs(turned).sum(axis=1) / np.sqrt(dim)
                yield pa.RecordBatch.from_arrays(
                    [b.column("vec_id"), pa.array([r.tobytes() for r in bits], pa.binary()), pa.array(fit), b.column("vector"),
                     pa.array(np.full(len(fit), dim, np.int32))], ["vec_id", "code", "fit", "vector", "dim"])

    vectors.mapInArrow(code, "vec_id long, code binary, fit double, vector array<double>, dim int") \
        .write.partitionBy("dim").parquet(dest)


def _cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _best(q: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best pairs, ties to the smaller id."""
    order = np.lexsort((ids, -scores, q))
    first = np.searchsorted(q[order], q[order], "left")
    return order[np.arange(len(order)) - first < k]


def search_block(index: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Each task's k nearest to every query of the block: query, query_id, vec_id, score."""
    dim = queries.shape[1]
    shared = index.sparkSession.sparkContext.broadcast((ids, queries, (_unit(queries) @ random_rotation(dim)).astype("f4")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, exact, turned = shared.value
        best_q, best_id, best_score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        least = np.full(len(query_ids), -np.inf)      # each query's k-th best so far
        rows = max(1, PAIRS_AT_ONCE // len(query_ids))
        for b in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
            vec_ids, vectors = np.asarray(b.column("vec_id")), _matrix(b.column("vector"), dim)
            packed = np.frombuffer(b"".join(b.column("code").to_pylist()), np.uint8).reshape(len(vec_ids), -1)
            signs = np.unpackbits(packed, axis=1, count=dim).astype("f4") * 2 - 1
            fit = np.asarray(b.column("fit")).astype("f4")[:, None]
            guess = signs @ turned.T / (np.float32(np.sqrt(dim)) * fit)
            error = ERROR_WIDTH * np.sqrt(np.maximum(1 - fit * fit, 0)) / (fit * np.sqrt(max(dim - 1, 1))) + 1e-5
            own = vec_ids[:, None] == query_ids[None, :]
            guess[own] = -np.inf
            if len(vec_ids) > k:
                least = np.maximum(least, np.partition(guess - error, -k, axis=0)[-k])
            v, q = np.nonzero((guess + error >= least) & ~own)
            for i in range(0, len(v), PAIRS_AT_ONCE // 8):
                vi, qi = v[i:i + PAIRS_AT_ONCE // 8], q[i:i + PAIRS_AT_ONCE // 8]
                best_q, best_id = np.concatenate([best_q, qi]), np.concatenate([best_id, vec_ids[vi]])
                best_score = np.concatenate([best_score, _cosines(exact[qi], vectors[vi])])
                keep = _best(best_q, best_id, best_score, k)
                best_q, best_id, best_score = best_q[keep], best_id[keep], best_score[keep]
            full = np.bincount(best_q, minlength=len(query_ids)) >= k
            worst = np.full(len(query_ids), np.inf)
            np.minimum.at(worst, best_q, best_score)
            least = np.where(full, np.maximum(least, worst - 1e-9), least)
        yield pa.RecordBatch.from_arrays([pa.array(best_q), pa.array(query_ids[best_q]), pa.array(best_id), pa.array(best_score)],
                                         ["query", "query_id", "vec_id", "score"])

    return index.mapInArrow(search, "query long, query_id long, vec_id long, score double")


def nearest_vectors(table: DataFrame, is_query: Column, work_dir: str, k: int = 5) -> DataFrame:
    """The k nearest rows by cosine for each row where ``is_query`` holds: query_id, rank, vec_id, score.

    ``table`` has vec_id and embedding; other columns are left out. Rows without an id,
    and vectors that are NULL, zero, or hold NULL or non-finite values, take no part.
    Vectors are compared with those of their own length. A row is never compared with
    rows of its own vec_id. A repeated row counts each time, as a query and as a neighbour.
    Queries go to the tasks in blocks of QUERY_BLOCK, each block's result written under
    ``work_dir`` (a new folder), so neither the driver nor a task holds all of them.
    """
    spark = table.sparkSession
    write_codes(usable_vectors(table), f"{work_dir}/codes")
    lengths = spark.read.schema("vec_id long, dim int").parquet(f"{work_dir}/codes").select("dim").distinct().orderBy("dim").collect()
    empty = "query_id long, rank int, vec_id long, score double"
    ids, rows, written = [], [], []

    def search(index: DataFrame) -> None:
        found = search_block(index, np.array(ids, np.int64), np.array(rows, np.float64), k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
            .select("query_id", "rank", "vec_id", "score").write.parquet(f"{work_dir}/found-{len(written)}")
        written.append(f"{work_dir}/found-{len(written)}")
        ids.clear()
        rows.clear()

    for length in lengths:
        index = spark.read.parquet(f"{work_dir}/codes/dim={length['dim']}")
        for r in index.filter(is_query).select("vec_id", "vector").toLocalIterator():
            ids.append(r["vec_id"])
            rows.append(r["vector"])
            if len(ids) == QUERY_BLOCK:
                search(index)
        if ids:
            search(index)
    return spark.read.schema(empty).parquet(*written) if written else spark.createDataFrame([], empty)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth one."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(table, F.col("vec_id") % 50 == 0, new_run_dir(spark, "vector-search"))
