"""Pack documents into fixed windows of tokens by the sum-of-squares rule.

Documents come one by one. A level array counts the open windows at each fill level, and
a document goes to the level that makes the sum of squared counts smallest, which keeps
many different levels open and so finds full fits. Parts as long as a window fill one
alone. At the end of a task the few windows still open are merged by cutting their pieces,
so each task leaves one padded window at most.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from purgeflow.llm.batches import SLICE_BYTES, slices, texts_of
from purgeflow.llm.piece_encoder import library_encoder, tokenizer_path

WINDOW = 4096

# A piece: its place in the task's list of documents, first id, number of ids.
Piece = tuple[int, int, int]


class SumOfSquaresPacker:
    """Places pieces into windows; ``add`` and ``close`` return the windows that are finished."""

    def __init__(self, size: int = WINDOW):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)        # open windows at each fill level; a full one isn't open
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size)]

    def add(self, doc: int, length: int) -> list[list[Piece]]:
        """Place a document's ids; returns the windows that became full."""
        done = [[(doc, at, self.size)] for at in range(0, length - self.size + 1, self.size)]
        rest = length % self.size
        if not rest:
            return done
        # Placing into level h changes the sum of squares by 2 * (count[h + rest] - count[h]) + 2,
        # by 1 less if that fills the window; a new window changes it by 2 * count[rest] + 1.
        open_at = self.count[1:self.size - rest + 1]
        change = 2 * (self.count[rest + 1:] - open_at) + 2
        change[-1] = 1 - 2 * open_at[-1]
        change[open_at == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        level = best + 1 if change[best] <= 2 * self.count[rest] + 1 else 0
        window = self.windows[level].pop() if level else []
        self.count[level] -= bool(level)
        window.append((doc, length - rest, rest))
        if level + rest == self.size:
            return [*done, window]
        self.count[level + rest] += 1
        self.windows[level + rest].append(window)
        return done

    def close(self) -> list[list[Piece]]:
        """Finish the open windows: pieces of the emptiest ones, cut where needed, fill up the fullest."""
        left = [w for level in self.windows for w in level]
        self.__init__(self.size)
        done, loose = [], []
        while left:
            window = left.pop()
            room = self.size - sum(p[2] for p in window)
            while room and (loose or left):
                if not loose:
                    loose = left.pop(0)
                doc, at, n = loose.pop()
                window.append((doc, at, min(n, room)))
                if n > room:
                    loose.append((doc, at + room, n - room))
                room -= min(n, room)
            done.append(window)
        if loose:
            done.append(loose)
        return done


PIECES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
PIECES_DDL = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, path: str, end_id: int, size: int = WINDOW, checksum: bool = False,
                   slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Encode every text with the tokenizer file ``path``, add ``end_id``, and pack all ids into windows.

    One row per piece: doc_id, start (the document's ids before it), length, doc_tokens,
    sequence_id, offset (in the sequence), and ids (binary) or, with ``checksum``, their
    crc32 as ids_crc32. A NULL or empty text is its end id alone; repeated rows are
    packed as often as they come; an empty table gives no rows. Sequence ids are unique,
    not gapless. Each task packs its own documents in the order it reads them. It encodes
    about ``slice_bytes`` of text at once; fewer take less memory and more time.
    """
    end = np.array([end_id], "<u4").tobytes()
    last = ("ids_crc32", pa.int64(), "long") if checksum else ("ids", pa.binary(), "binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = library_encoder(path), SumOfSquaresPacker(size)
        sequence = TaskContext.get().partitionId() << 33
        held: dict[int, tuple[int | None, bytes, int]] = {}   # documents with ids not yet in a finished window

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out, values = [], []
            for window in windows:
                offset = 0
                for doc, at, n in window:
                    doc_id, ids, first = held[doc]
                    ids, total = ids[4 * (at - first):4 * (at - first + n)], first + len(ids) // 4
                    out.append((doc_id, at, n, total, sequence, offset))
                    values.append(zlib.crc32(ids) if checksum else ids)
                    offset += n
                sequence += 1
            columns = list(zip(*out)) or [()] * len(PIECES)
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(values, last[1])],
                                              [*PIECES, last[0]])

        number = 0
        for part in slices(batches, size=slice_bytes):
            done = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                held[number] = doc_id, ids + end, 0
                done += packer.add(number, len(ids) // 4 + 1)
                number += 1
            yield rows(done)
            kept = {}
            for doc, at, _ in (p for level in packer.windows for w in level for p in w):
                doc_id, ids, first = held[doc]
                kept[doc] = doc_id, ids[4 * (at - first):], at
            held = kept
        yield rows(packer.close())

    return texts_of(docs).mapInArrow(pack, f"{PIECES_DDL}, {last[0]} {last[2]}")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in windows of 4,096 word-level ids, as pieces with checksums."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2, checksum=True)
