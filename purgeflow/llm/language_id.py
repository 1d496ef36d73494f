"""Language of whole texts by cross-parsing against labelled text.

For each language, a suffix automaton holds a bounded amount of labelled text. A new text
is parsed into phrases, each the longest match found there from its start on. Text of the
same language needs few, long phrases. Each costs the bits to name a place in the labelled
text, and a byte that this text lacks is spelled out, so that a language known from a few
words isn't cheap for every text. The bits per byte estimate the cross entropy; the lowest wins.

The automata are stored as full transition tables in which a missing transition starts the
next phrase at once, so many texts are parsed in step by numpy lookups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purgeflow.llm.batches import slices, texts_of

SAMPLE_DOCS = 32     # labelled documents per language that are learned from
SAMPLE_CHARS = 1_000  # characters taken from each of them
SEGMENT = 256        # bytes parsed in one go; longer texts are parsed in such segments
PARSED_BYTES = 1_000_000  # text parsed in step; it bounds the memory a task takes
SPELLED_BITS = 8     # cost of a byte that a language's labelled text lacks, beside its phrase
_NEW = np.int32(1 << 30)


class LanguageModel(NamedTuple):
    """Languages in ascending order with their automata; ``symbol`` maps bytes to columns of the tables.

    ``lacks`` says which columns a language's labelled text doesn't have (languages x columns),
    ``bits`` is the cost of one of its phrases.
    """

    names: list[str]
    symbol: np.ndarray
    tables: list[np.ndarray]
    lacks: np.ndarray
    bits: list[float]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] != length[p] + 1:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = q = copy
            link[new] = q
        last = new
    return steps


def _plain_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case UTF-8 of all texts in a row with other ASCII than letters as single spaces; and each text's length."""
    lower = pc.utf8_lower(texts).to_pylist()
    data = np.frombuffer("\n".join(lower).encode() if lower else b"", np.uint8)
    lengths = np.array([len(t) if t.isascii() else len(t.encode()) for t in lower], np.int64)
    other = (data < 97) | ((data > 122) & (data < 128))
    keep = np.ones(len(data), bool)
    keep[1:] = ~(other[1:] & other[:-1])
    ends = np.cumsum(lengths + 1) - 1
    kept = np.concatenate([[0], np.cumsum(keep)])
    plain = np.where(other, np.uint8(32), data)[keep]
    return plain, np.diff(np.concatenate([[0], kept[np.minimum(ends, len(data))]]))


def learn(samples: dict[str, list[str]]) -> LanguageModel:
    """Build the model from some texts of each language."""
    names = sorted(samples)
    plain = [_plain_bytes(pa.array([" ".join(samples[n])]))[0] for n in names]
    used = sorted(set().union(*(set(p.tolist()) for p in plain))) if plain else []
    symbol = np.zeros(256, np.int64)
    symbol[used] = np.arange(1, len(used) + 1)
    width, tables = len(used) + 1, []
    lacks = np.ones((len(names), width), bool)
    for i, p in enumerate(plain):
        lacks[i, symbol[p]] = False
        steps = suffix_automaton(p.tobytes())
        start = np.full(width, _NEW, np.int32)
        for c, to in steps[0].items():
            start[symbol[c]] = to * width | _NEW
        table = np.tile(start, (len(steps), 1))
        for state, own in enumerate(steps):
            for c, to in own.items():
                table[state, symbol[c]] = to * width
        tables.append(table.reshape(-1))
    return LanguageModel(names, symbol, tables, lacks, [math.log2(len(p) + 2) for p in plain])


def coded_bits(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each text costs in each language (texts x languages), and the texts' plain lengths."""
    plain, lengths = _plain_bytes(texts)
    data = model.symbol[plain]
    count = -(-lengths // SEGMENT)
    owner = np.repeat(np.arange(len(lengths)), count)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(np.cumsum(lengths) - lengths, count) + part * SEGMENT
    size = np.minimum(lengths[owner] - part * SEGMENT, SEGMENT)
    order = np.argsort(-size, kind="stable")
    start, owner, size = start[order], owner[order], size[order]
    alive = np.searchsorted(-size, -np.arange(SEGMENT), "left")
    state = [np.zeros(len(start), np.int32) for _ in model.names]
    found = [np.ones(len(start), np.int32) for _ in model.names]
    for step in range(SEGMENT):
        n = alive[step]
        if not n:
            break
        now = data[start[:n] + step]
        for table, at, total in zip(model.tables, state, found):
            to = table[at[:n] + now]
            total[:n] += to >> 30
            at[:n] = to & (_NEW - 1)
    spelled = np.flatnonzero(model.lacks.any(axis=0)[data])
    text, byte = np.searchsorted(np.cumsum(lengths), spelled, "right"), data[spelled]
    out = np.zeros((len(lengths), len(model.names)))
    for i, total in enumerate(found):
        out[:, i] = np.bincount(owner, total, len(lengths)) * model.bits[i] \
            + np.bincount(text[model.lacks[i][byte]], minlength=len(lengths)) * SPELLED_BITS
    return out, lengths


def sample_texts(docs: DataFrame, usable: Column) -> dict[str, list[str]]:
    """Up to SAMPLE_DOCS excerpts per language from labelled rows with letters for which ``usable`` holds.

    One document is drawn from each of SAMPLE_DOCS hash classes of a language, so the
    sample is the same at every size of the table and no language is sorted as a whole.
    """
    key = F.xxhash64("doc_id")
    labelled = docs.filter(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    drawn = labelled.groupBy("lang", F.pmod(key, F.lit(SAMPLE_DOCS)).alias("class")).agg(F.min(key).alias("key"))
    keys = [r["key"] for r in drawn.select("key").collect()]
    rows = labelled.filter(key.isin(keys)) \
        .select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text")).distinct().collect() if keys else []
    out: dict[str, list[str]] = {}
    for r in sorted(rows):
        out.setdefault(r["lang"], []).append(r["text"])
    return out


def predict_texts(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text, as ``identify_languages`` defines them."""
    names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
    if model.names:
        bits, lengths = coded_bits(model, texts)
        entropy = bits / np.maximum(lengths, 1)[:, None]
        ranked = np.sort(entropy, axis=1)
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        names[letters] = np.array(model.names, object)[entropy.argmin(axis=1)][letters]
        gap = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(model.names) > 1 else np.ones(len(texts))
        scores[letters] = gap[letters]
    return names, scores


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language of every text: doc_id, lang_pred, score.

    ``und`` with score 0 stands for texts that are NULL or hold no letter, and for all
    texts if nothing was learned. The score is how far the best language's entropy lies
    below the next one's (0: a tie, which the first name wins; 1: a single language).
    Repeated rows each give a row. Only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=PARSED_BYTES):
            names, scores = predict_texts(shared.value, part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return texts_of(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with that language in the column ``lang``.

    If nothing was learned, every text with a letter has one that isn't known: its ``lang`` stays as it is.
    """
    if not model.names:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=PARSED_BYTES):
            names, _ = predict_texts(shared.value, pc.fill_null(part.column("text"), ""))
            at = part.schema.get_field_index("lang")
            yield part.set_column(at, part.schema.field(at), pa.array(names, part.schema.field(at).type)) \
                .filter(pa.array(names != "und"))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn(sample_texts(docs, ~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
