"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can be the last one of its encoding.
An automaton over the vocabulary lists the tokens that end at each position, longest
first, by following suffix links. A token is the last one if the prefix before it is
empty or if its own last token and this one stay apart when both are merged by the
rules. The ids of the whole word follow from the stored last tokens, back to front.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from purgeflow.llm.batches import slices, texts_of
from purgeflow.llm.piece_encoder import PieceEncoder, byte_characters, tokenizer_path

# How the byte-level vocabulary splits text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_WORDS = 300_000
MAX_PAIRS = 1_000_000


class BytePairCodec:
    """A byte-level tokenizer file as merge rules; tokens are numbered by merge order inside."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        chars = byte_characters()
        raw = {token: bytes(chars[c] for c in token) for token in spec["model"]["vocab"]}
        vocab = {raw[token]: i for token, i in spec["model"]["vocab"].items()}
        self.parts: list[tuple[int, int]] = [(b, b) for b in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        number = {bytes([b]): b for b in range(256)}
        for merge in spec["model"]["merges"]:
            left, right = (raw[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            if left + right in number:
                raise ValueError("a token has two merge rules")
            pair = number[left], number[right]
            number[left + right] = self.merged[pair] = len(self.parts)
            self.parts.append(pair)
        self.id_of = np.zeros(len(self.parts), "<u4")
        self.matcher = ahocorasick.Automaton()
        for token, n in number.items():
            self.id_of[n] = vocab[token]
            self.matcher.add_word(token.decode("latin-1"), (n, len(token)))
        self.matcher.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: token for token, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._words = regex.compile(WORDS)
        self._known: dict[str, bytes] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._tables()

    def _tables(self) -> None:
        size = max(self.bytes_of) + 1
        self._length = np.array([len(self.bytes_of.get(i, b"")) for i in range(size)], np.int64)
        self._start = np.concatenate([[0], np.cumsum(self._length)[:-1]])
        self._blob = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(size)), np.uint8)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens remain two tokens when their text is merged from scratch.

        The later merge of the two is undone step by step; at each step, the tokens
        that then touch must not have a rule that would have come before.
        """
        key, limit = (left, right), len(self.parts)
        known = self._apart.get(key)
        if known is not None:
            return known
        while True:
            if self.merged.get((left, right), limit) < limit:
                apart = False
                break
            if left > right:
                limit, left = left, self.parts[left][1]
                if left != limit:
                    continue
                limit, right = right + 1, self.parts[right][0]
                if right + 1 != limit:
                    continue
            else:
                limit, right = right + 1, self.parts[right][0]
                if right + 1 != limit:
                    continue
                limit, left = left, self.parts[left][1]
                if left != limit:
                    continue
            apart = True
            break
        if len(self._apart) >= MAX_PAIRS:
            self._apart.clear()
        self._apart[key] = apart
        return apart

    def encode_word(self, word: bytes) -> bytes:
        """Ids of one word, as little-endian unsigned 32-bit integers."""
        n = len(word)
        last, size = [-1] * (n + 1), [0] * (n + 1)
        for end, (token, length) in _longest_first(self.matcher, word.decode("latin-1")):
            if last[end] < 0:
                start = end - length
                if not start or (last[start] >= 0 and self.stay_apart(last[start], token)):
                    last[end], size[end] = token, length
        out = []
        while n:
            out.append(last[n])
            n -= size[n]
        return self.id_of[out[::-1]].tobytes()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of text pieces: special strings first, then words, each word merged once and remembered."""
        out = []
        for piece in pieces:
            ids = []
            for part in self._split_special.split(piece) if self._split_special and "<" in piece else (piece,):
                if part in self.special:
                    ids.append(np.array([self.special[part]], "<u4").tobytes())
                    continue
                for word in self._words.findall(part):
                    known = self._known.get(word)
                    if known is None:
                        if len(self._known) >= MAX_WORDS:
                            self._known.clear()
                        known = self._known[word] = self.encode_word(word.encode())
                    ids.append(known)
            out.append(b"".join(ids))
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes behind a run of ids."""
        lengths = self._length[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(self._start[ids] - (ends - lengths), lengths) + np.arange(total)
        return self._blob[at].tobytes()


def _longest_first(matcher: ahocorasick.Automaton, word: str) -> Iterator[tuple[int, tuple[int, int]]]:
    """(end, token) for every vocabulary token in the word, by end position, the longest first."""
    for end, token in matcher.iter(word):
        yield end + 1, token


_CODECS: dict[str, tuple[BytePairCodec, PieceEncoder]] = {}


def worker_codec(path: str) -> tuple[BytePairCodec, PieceEncoder]:
    """This worker's codec for a tokenizer file; it stays between tasks."""
    if path not in _CODECS:
        codec = BytePairCodec(path)
        _CODECS[path] = codec, PieceEncoder(codec.encode_pieces)
    return _CODECS[path]


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Ids and decoded text of every document: doc_id, ids (binary, little-endian unsigned 32-bit), decoded.

    A NULL or empty text has no ids and decodes to the empty text. Repeated rows each
    give a row; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, decoded in _encoded(path, batches):
            texts = [d.decode("utf-8", "replace") for d in decoded]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "decoded"])

    return texts_of(docs).mapInArrow(encode, "doc_id long, ids binary, decoded string")


def _encoded(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[bytes]]]:
    codec, pieces = worker_codec(path)
    for part in slices(batches):
        ids = pieces.encode(part.column("text").to_pylist())
        yield part, ids, [codec.decode(np.frombuffer(x, "<u4")) for x in ids]


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Digests of ids and decoded text, taken in the task that makes them, so neither is moved.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256. Rules as for ``encode_documents``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, decoded in _encoded(path, batches):
            texts = (d.decode("utf-8", "replace").encode() for d in decoded)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts_of(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-pair ids and their decoding for every document, as digests."""
    return encoding_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
