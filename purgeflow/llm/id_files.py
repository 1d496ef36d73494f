"""Corpus files of token ids in document order, and reading them back.

A file set is a Parquet folder of segments. A segment holds the ids of some whole
documents, coded in checksummed blocks (see ``id_codec``), with the documents' ids and
lengths. Segments are ordered by ``part`` and ``seq``; Spark's writer commits them, so a
lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purgeflow.llm.batches import slices, texts_of
from purgeflow.llm.id_codec import BLOCK_IDS, decode_blocks, encode_blocks
from purgeflow.llm.piece_encoder import library_encoder, tokenizer_path
from purgeflow.session import new_run_dir

SEGMENT_BYTES = 10_000_000
# Pieces a worker remembers; more than usual, as it holds little else.
MAX_PIECES = 1_000_000

SEGMENT = pa.schema([
    ("part", pa.int32()), ("seq", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ("block_words", pa.list_(pa.int64())), ("block_sums", pa.list_(pa.int64())), ("payload", pa.binary())])
SEGMENT_DDL = ("part int, seq int, ids_before long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
               "block_words array<long>, block_sums array<long>, payload binary")


def write_id_files(docs: DataFrame, path: str, dest: str, end_id: int) -> None:
    """Encode every text with the tokenizer file ``path``, end it with ``end_id``, and write segments to ``dest``.

    Documents are written in ascending doc_id order (NULL first; rows with the same
    doc_id in any order, each kept). NULL and empty texts hold the end id alone. An
    empty table makes an empty file set. ``ids_before`` counts the ids of earlier
    segments of the same part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = library_encoder(path, MAX_PIECES), TaskContext.get().partitionId(), 0
        for seq, rows in enumerate(slices(batches, size=SEGMENT_BYTES)):
            ids, lengths = encoder.encode_flat(rows.column("text").to_pylist())
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            payload, words, sums = encode_blocks(ids)
            row = [part, seq, before, len(ids), rows.column("doc_id").to_pylist(), lengths, words, sums, payload]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT)], schema=SEGMENT)
            before += len(ids)

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT_DDL).write.parquet(dest)


def _documents(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each segment with its decoded ids and the end of each document in them."""
    for batch in rows:
        for i in range(batch.num_rows):
            seg = batch.slice(i, 1).to_pylist()[0]
            n = len(seg["block_words"])
            counts = np.full(n, BLOCK_IDS, np.int64)
            counts[-1] = seg["n_ids"] - (n - 1) * BLOCK_IDS
            ids = decode_blocks(seg["payload"], np.array(seg["block_words"]), np.array(seg["block_sums"]), counts)
            yield seg, ids, np.cumsum(seg["doc_lengths"])


def _with_start(spark: SparkSession, src: str) -> DataFrame:
    """Segments with ``start``: the ids of all segments before. One row per part is summed, not one per document."""
    seg = spark.read.parquet(src)
    parts = seg.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.coalesce(F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return seg.join(F.broadcast(parts.select("part", before.alias("part_start"))), "part") \
        .withColumn("start", F.col("part_start") + F.col("ids_before"))


def read_id_files(spark: SparkSession, src: str) -> DataFrame:
    """Decode a file set: doc_id, start, n_tokens, ids (little-endian unsigned 32-bit)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seg, ids, ends in _documents(batches):
            lengths = np.array(seg["doc_lengths"])
            data = ids.astype("<u4").tobytes()
            own = [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seg["doc_ids"], pa.int64()), pa.array(seg["start"] + ends - lengths), pa.array(lengths),
                 pa.array(own, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return _with_start(spark, src).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def id_file_checksums(spark: SparkSession, src: str) -> DataFrame:
    """Decode a file set, keeping per document only the checksum: doc_id, start, n_tokens, ids_crc32."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seg, ids, ends in _documents(batches):
            lengths = np.array(seg["doc_lengths"])
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seg["doc_ids"], pa.int64()), pa.array(seg["start"] + ends - lengths), pa.array(lengths),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _with_start(spark, src).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as id files under the shared work folder, then report what they hold."""
    dest = new_run_dir(spark, "token-ids")
    write_id_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"), dest, end_id=2)
    return id_file_checksums(spark, dest)
