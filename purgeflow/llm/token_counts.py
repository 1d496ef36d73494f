"""Token counts of whole documents, huge ones included, by overlapping chunks.

A long text is encoded in chunks that overlap. Two neighbouring chunks are spliced
at a place inside their overlap that both encodings must cut: a space before a word.
If the overlap has no such place (text without spaces), it is widened until one is
found or the text ends. The spliced ids are those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from purgeflow.llm.batches import slices, texts_of
from purgeflow.llm.piece_encoder import PieceEncoder, library_encoder, tokenizer_path

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256

_STABLE = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")


def chunk_spans(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[tuple[int, int, int, int]]:
    """Overlapping chunks of a text and what each contributes.

    Each entry is (start, end, from, to): characters start..end are encoded, and
    the ids of from..to are kept. The kept parts join without gap or overlap.
    """
    spans, start, kept = [], 0, 0
    while True:
        end = min(start + chunk, len(text))
        wide, place = overlap, None
        while end < len(text):
            place = _STABLE.search(text, max(kept + 1, end - wide), end)
            if place:
                break
            end, wide = min(end + wide, len(text)), 2 * wide
        if end == len(text):
            spans.append((start, end, kept, end))
            return spans
        cut = place.start()
        spans.append((start, end, kept, cut))
        start, kept = max(cut - overlap // 2, 0), cut


def splice(text: str, spans: list[tuple[int, int, int, int]], ids: list[bytes], byte_length: np.ndarray) -> bytes:
    """Join the chunks' ids at their common boundaries, found through the tokens' byte offsets."""
    out = []
    for (start, end, a, b), data in zip(spans, ids):
        chunk_ids = np.frombuffer(data, "<u4")
        ends = np.cumsum(byte_length[chunk_ids])
        first, last = len(text[start:a].encode()), len(text[start:b].encode())
        i = int(np.searchsorted(ends, first, "right")) if first else 0
        j = int(np.searchsorted(ends, last, "left")) + 1 if last else 0
        if (first and ends[i - 1] != first) or (last and ends[j - 1] != last):
            raise ValueError("two chunks have no common token boundary where the text has one")
        out.append(data[4 * i:4 * j])
    return b"".join(out)


def token_byte_lengths(path: str) -> np.ndarray:
    """Bytes of text behind each id of a byte-level tokenizer file (one character of a token is one byte)."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        lengths[i] = len(token)
    return lengths


def encode_long(encoder: PieceEncoder, texts: list[str], byte_length: np.ndarray,
                chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[bytes]:
    """Ids of each text; texts longer than a chunk by overlapping chunks."""
    spans = [chunk_spans(t, chunk, overlap) if len(t) > chunk else [(0, len(t), 0, len(t))] for t in texts]
    ids = iter(encoder.encode([t[s[0]:s[1]] for t, own in zip(texts, spans) for s in own]))
    out = []
    for t, own in zip(texts, spans):
        parts = [next(ids) for _ in own]
        out.append(parts[0] if len(own) == 1 else splice(t, own, parts, byte_length))
    return out


def count_tokens(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    ``path`` names a byte-level tokenizer file that every executor can read. A NULL
    text counts as empty (0 tokens); repeated rows each give a row; other columns of
    the table are left out. Strings of special tokens inside a text count as the
    library takes them by default: as that one token.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = library_encoder(path), token_byte_lengths(path)
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            n = np.array([len(x) // 4 for x in encode_long(encoder, texts, lengths)], np.int64)
            size = np.array([len(t.encode()) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), pa.array(n), pa.array(n > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return texts_of(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document under the byte-level vocabulary of 50,257 ids."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
