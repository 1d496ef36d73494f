"""Which tokens of two tokenizers cover the same bytes, and how often two ids stand for each other.

Every token is an interval of bytes. All intervals of both tokenizers are sorted by
start; a group ends where the next start reaches the furthest end so far, so a group is
the smallest run of text that both tokenizers cut out whole. Inside it the overlapping
tokens are paired up, and a pair that ends together is a link.

Both tokenizers cut a text before a space between two other characters. Pieces between
these places repeat far more often than texts, so each worker aligns a piece once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.llm.batches import slices, texts_of
from purgeflow.llm.bpe_codec import WORDS, byte_characters
from purgeflow.llm.piece_encoder import tokenizer_path
from purgeflow.session import new_run_dir

# Pieces a worker remembers (about 400 bytes each), those it met last.
MAX_PIECES = 200_000
# Distinct id pairs whose counts may go to every task (16 bytes each). More are joined instead.
MAX_SHARED_PAIRS = 4_000_000
SLICE_BYTES = 2_000_000   # text aligned at once; what is built for it takes several times as much
SCORED_ROWS = 500   # documents whose links are looked up at once

# Where a text is cut: at a space between two characters that are not white space. The next two patterns
# find a text that has other spaces, and a piece that both tokenizers cut off from any such piece beside it.
_WORD_START = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")
_OTHER_SPACE = re.compile(r" (?:(?=[\s\u180e]|$)|(?<=^ )|(?<=[\s\u180e] ))")
_PLAIN = re.compile(r"[^\s\u180e▁]+")
_ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, groups string, "
            "link_a array<int>, link_b array<int>")


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval: groups are runs of intervals that no common boundary divides."""
    order = np.lexsort((starts,))
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(starts[order][1:] >= reach[:-1])
    return group


def overlapping_pairs(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, given both sides' ends over the same bytes, and whether the two end together."""
    cuts = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")   # both are in order, so this merges them
    cuts = cuts[np.append(np.diff(cuts) > 0, True)[:len(cuts)]]
    a, b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
    return a, b, ends_a[a] == ends_b[b]


class Piece(NamedTuple):
    """An aligned piece of text: its groups in writing, its links as pairs of 32-bit ids, and its numbers of tokens."""

    groups: bytes
    links: bytes
    n_a: int
    n_b: int


_UNSPELT = Piece(b"", b"", -1, 0)


class Aligner:
    """Aligned texts for one pair of tokenizer files."""

    def __init__(self, path_a: str, path_b: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(path_a, encoding="utf-8") as f:
            spec = json.load(f)
        of_character, ids = byte_characters(), spec["model"]["vocab"]
        merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path_a}: its ids don't ascend in the order of its merges")
        special = {t["id"] for t in spec["added_tokens"]}
        spelt = {bytes(of_character[c] for c in token): i for token, i in ids.items() if i not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=spelt, special_tokens={})
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in spelt.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.sizes = [np.array([len(x) for x in own], np.int64) for own in (self.bytes_a, self.bytes_b)]
        # Every id in writing with the sign after it: before a token of the same side, of the other side, of a new group.
        self.written = [b"%d%c" % (i, sign) for sign in b",|;" for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        # Closing marks that neither tokenizer ever joins to the letter before them: a word is aligned once, with and without.
        joined = {y for i in range(self.b.get_piece_size()) for x, y in pairwise(self.b.id_to_piece(i)) if x.isalpha()}
        self.marks = {}
        for mark in set(".,;:!?") - joined:
            a, b = spelt[mark.encode()], self.b.piece_to_id(mark)
            if self.bytes_b[b] == mark.encode():
                self.marks[mark] = Piece(b"%d|%d;" % (a, b), np.array([a, b], "<i4").tobytes(), 1, 1)
        self.known: dict[str, Piece] = {}
        self.earlier: dict[str, Piece] = {}

    def _learn(self, runs: list[list[str]]) -> None:
        """Align new pieces, each known by its text after a space; those of a run are encoded as one text.

        A run that the tokens don't spell out is tried piece by piece.
        """
        texts = [" ".join(run) for run in runs]
        ids_a = [self.a.encode_ordinary(" " + t) for t in texts]
        ids_b = self.b.encode(texts, num_threads=1)
        good, again = [], []
        for i, (run, text) in enumerate(zip(runs, texts)):
            want = (" " + text).encode()
            if b"".join([self.bytes_a[x] for x in ids_a[i]]) == want == b"".join([self.bytes_b[x] for x in ids_b[i]]):
                good.append(i)
            elif len(run) > 1:
                again += [[p] for p in run]
            else:
                self.known[run[0]] = _UNSPELT
        if again:
            self._learn(again)
        if not good:
            return
        # All pieces lie behind one another on one line of bytes, so their groups never mix.
        pieces = [p for i in good for p in runs[i]]
        flat_a, flat_b = (np.fromiter(chain.from_iterable([ids[i] for i in good]), np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.sizes[0][flat_a]), np.cumsum(self.sizes[1][flat_b])
        group = coalesce_intervals(np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]]), np.concatenate([ends_a, ends_b]))
        over_a, over_b, together = overlapping_pairs(ends_a, ends_b)
        links = np.stack([flat_a[over_a[together]], flat_b[over_b[together]]], 1).astype("<i4").tobytes()

        place = 2 * group + np.repeat([0, 1], [len(flat_a), len(flat_b)])   # groups in order, A's tokens before B's
        order = np.argsort(place, kind="stable")
        step = np.diff(place[order], append=-1)
        sign = np.where(step == 0, 0, np.where((step == 1) & (place[order] % 2 == 0), 1, 2))
        codes = np.concatenate([flat_a, flat_b])[order] + sign * (len(self.written) // 3)
        written = [self.written[x] for x in codes.tolist()]

        stops = np.cumsum([len(p.encode()) + 1 for p in pieces])
        stops_a, stops_b = np.searchsorted(ends_a, stops) + 1, np.searchsorted(ends_b, stops) + 1
        stops_g = group[stops_a - 1] + 1
        a = b = g = 0
        for piece, to_a, to_b, to_g in zip(pieces, stops_a.tolist(), stops_b.tolist(), stops_g.tolist()):
            self.known[piece] = Piece(b"".join(written[a + b:to_a + to_b]), links[8 * g:8 * to_g], to_a - a, to_b - b)
            a, b, g = to_a, to_b, to_g

    def _unknown(self, keys: Iterable[str]) -> set[str]:
        new = set(keys).difference(self.known)
        again = new.intersection(self.earlier)
        self.known.update((k, self.earlier[k]) for k in again)
        return new - again

    def _pieces(self, keys: list[str]) -> list[Piece]:
        if len(self.known) > MAX_PIECES // 2:
            self.earlier, self.known = self.known, {}
        new = self._unknown(keys)
        marked = [k for k in new if k[-1:] in self.marks and k[:-1].isalpha()]
        new = sorted(self._unknown(new.difference(marked).union(k[:-1] for k in marked)))
        other = [k for k in new if not _PLAIN.fullmatch(k)]
        plain = sorted(set(new).difference(other)) if other else new
        runs = [plain[i:i + 500] for i in range(0, len(plain), 500)] + [[k] for k in other]
        for i in range(0, len(runs), 100):
            self._learn(runs[i:i + 100])
        for k in marked:
            word, mark = self.known[k[:-1]], self.marks[k[-1]]
            self.known[k] = word if word is _UNSPELT else Piece(
                word.groups + mark.groups, word.links + mark.links, word.n_a + mark.n_a, word.n_b + mark.n_b)
        return [self.known[k] for k in keys]

    def align(self, texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The groups of each text, all links in a row, and for each text its numbers of links, A tokens and B tokens."""
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        other = [i for i, t in enumerate(texts) if _OTHER_SPACE.search(t)]
        if other:
            order = np.arange(len(texts))
            order[other] = len(texts) + np.arange(len(other))
            split = pa.concat_arrays([split, pa.array([_WORD_START.split(texts[i]) for i in other], split.type)]).take(pa.array(order))
        coded, at = split.flatten().dictionary_encode(), np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        found, which = self._pieces(coded.dictionary.to_pylist()), coded.indices.to_numpy()

        def of_texts(values: list[int]) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(np.array(values, np.int64)[which])])[at])

        spelt = (of_texts([p.n_a < 0 for p in found]) == 0) & np.array([t != "" for t in texts])
        n_a, n_b = (of_texts(n) * spelt for n in ([p.n_a for p in found], [p.n_b for p in found]))
        size = np.array([len(p.links) // 8 for p in found], np.int64)
        start, n_links = np.cumsum(size) - size, of_texts(size)
        used = which[np.repeat(spelt, np.diff(at))]
        ends = np.cumsum(size[used])
        links = np.frombuffer(b"".join([p.links for p in found]), "<i4").reshape(-1, 2)[
            np.repeat(start[used] - ends + size[used], size[used]) + np.arange(ends[-1] if len(ends) else 0)]
        written, index, at = [p.groups for p in found], which.tolist(), at.tolist()
        groups = [b"".join([written[i] for i in index[a:b]])[:-1] if ok else b"" for ok, a, b in zip(spelt.tolist(), at, at[1:])]
        return groups, links, n_links * spelt, n_a, n_b


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def align_documents(docs: DataFrame, path_a: str, path_b: str, digest: bool = False) -> DataFrame:
    """Token groups and links of every text under a byte-level (A) and a sentencepiece (B) tokenizer file.

    Returns one row per row of ``docs``: row (a number of its own), doc_id, n_a and n_b
    (tokens), n_groups, groups, and the linked ids as ``link_a`` and ``link_b``. ``groups``
    reads ``a1,a2|b1;a3|b2,b3``; with ``digest`` it is the SHA-256 of that in hexadecimal.
    A text that is NULL, empty, or not spelt out by both tokenizers has no tokens: counts 0,
    ``groups`` empty. Strings of special tokens count as plain text; B's tokens start with
    the space it puts before a text. Other columns of the table are left out.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (path_a, path_b) not in _ALIGNERS:
            _ALIGNERS[path_a, path_b] = Aligner(path_a, path_b)
        aligner = _ALIGNERS[path_a, path_b]
        for part in slices(batches, size=SLICE_BYTES):
            groups, links, n_links, n_a, n_b = aligner.align(part.column("text").to_pylist())
            written = [hashlib.sha256(g).hexdigest() if g else "" for g in groups] if digest else [g.decode() for g in groups]
            ends = pa.array(np.cumsum([0, *n_links]), pa.int32())
            sides = [pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(links[:, k]))) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), *map(pa.array, (n_a, n_b, n_links)), pa.array(written, pa.string()), *sides],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "link_a", "link_b"])

    return texts_of(docs).withColumn("row", F.monotonically_increasing_id()).mapInArrow(align, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids: a, b, n, and whether n is the highest of its b."""
    pairs = aligned.select(F.explode(F.arrays_zip("link_a", "link_b")).alias("l")) \
        .groupBy(F.col("l.link_a").alias("a"), F.col("l.link_b").alias("b")).agg(F.count("*").alias("n"))
    highest = pairs.groupBy("b").agg(F.max("n").alias("top"))
    return pairs.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("top")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, max_shared: int = MAX_SHARED_PAIRS) -> DataFrame:
    """Add n_links, n_best (links whose pair is its B id's most frequent) and count_sum (of the links' counts).

    ``aligned`` and ``counts`` are stored tables. The counts go to every task if there are at
    most ``max_shared`` pairs; otherwise each row's distinct pairs are joined with them.
    """
    kept = [c for c in aligned.columns if c not in ("row", "link_a", "link_b")]
    if counts.count() > max_shared:
        own = aligned.select("row", F.explode(F.arrays_zip("link_a", "link_b")).alias("l")) \
            .groupBy("row", F.col("l.link_a").alias("a"), F.col("l.link_b").alias("b")).agg(F.count("*").alias("times"))
        sums = own.join(counts, ["a", "b"]).groupBy("row").agg(
            F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum"))
        return aligned.join(sums, "row", "left").select(
            *kept, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")))

    table = counts.select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "n", "best").toArrow()
    order = np.argsort(table["pair"].to_numpy())
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy()[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in (rows.slice(i, SCORED_ROWS) for rows in batches for i in range(0, rows.num_rows, SCORED_ROWS)):
            a, b = batch.column("link_a"), batch.column("link_b")
            links = a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy().astype(np.int64)
            at, ends = np.searchsorted(pairs, links), np.cumsum(a.value_lengths().to_numpy())
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])]) for x in (best[at].astype(np.int64), n[at])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(ends, prepend=0).astype(np.int64)), *map(pa.array, sums)],
                [*kept, "n_links", "n_best", "count_sum"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    return aligned.mapInArrow(score, types + ", n_links long, n_best long, count_sum long")


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the byte-level and the sentencepiece vocabulary cut each document, and how usual its links are."""
    work = new_run_dir(spark, "alignment")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    align_documents(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"), digest=True) \
        .write.parquet(work + "/aligned")
    aligned = spark.read.parquet(work + "/aligned")
    pair_counts(aligned).write.parquet(work + "/counts")
    return score_links(aligned, spark.read.parquet(work + "/counts")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
