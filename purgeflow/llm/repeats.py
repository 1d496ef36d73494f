"""Remove byte strings that occurred earlier in the corpus, by prefix-free parsing.

A rolling hash picks a trigger in every string of ``length`` bytes: its smallest substring of
TRIGGER bytes. The starts of strings with the same trigger form a run; the text under a run is
a phrase, and it depends on nothing but its own bytes. So

1. equal phrases are found as a whole: all but the first one are repeats throughout;
2. the distinct phrases are the dictionary. Only those that share a trigger with another one
   can still share strings, and only strings around a margin of the trigger that they share too;
   these suffixes, cut to ``length`` bytes, are put in order by fingerprint, equal ones next to
   each other, and all but the first of the corpus are repeats.

A phrase that stands for thousands of copies is compared once, and each task keeps one of its
own equal phrases or suffixes only, so no key gathers more rows than there are tasks' slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from purgeflow.llm.batches import slices
from purgeflow.llm.shingles import mix
from purgeflow.session import new_run_dir

TRIGGER = 40
CHUNK_BYTES = 1_000_000      # longer texts are hashed in overlapping chunks of this size

_BYTE = mix(np.arange(1_001, 1_257, dtype=np.uint64))
_BASE, _ONE = 0x9E3779B97F4A7C15, np.uint64(1)

# A place is packed in one number: position (31 bits), strings from there on (12), fingerprint of the text (20).
PLACE_BITS, MARK_BITS = 32, 20
MOST_STRINGS = (1 << PLACE_BITS - MARK_BITS) - 1

# So are a phrase's margins: fingerprints of the trigger with the bytes after it and before it (20 bits each), and how many
# of the phrase's strings hold the margin before (12); all others hold the one after.
MARGIN_BITS = 20


class Hashes:
    """Hashes of any substring of some bytes, from sums of weighted bytes."""

    _power = _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._power) <= len(data):
            n = 1 << int(len(data)).bit_length()
            for name, base in (("_power", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(Hashes, name, np.multiply.accumulate(powers))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self._power[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self._inverse[start])

    def all_of(self, size: int) -> np.ndarray:
        """Hashes of the substrings of ``size`` bytes at every position."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self._inverse[:n])


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in every window of ``width``, from running minima of blocks."""
    n = len(values)
    blocks = -(-n // width)
    packed = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    low = np.uint64((1 << 24) - 1)
    packed[:n] = (values & ~low) | np.arange(n, dtype=np.uint64)
    table = packed.reshape(blocks, width)
    ahead = np.minimum.accumulate(table, axis=1).reshape(-1)
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return (np.minimum(behind[:n - width + 1], ahead[width - 1:n]) & low).astype(np.int64)


def _chunks(texts: list[bytes], length: int, size: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in a row, as bytes; with each part's text, its first byte there and its position in the text."""
    size = size or CHUNK_BYTES
    parts, total = [], 0
    for i, t in enumerate(texts):
        for base in range(0, max(len(t) - length + 1, 0), size):
            piece = t[base:base + size + length - 1]
            if parts and total + len(piece) > size + length:
                yield _joined(parts)
                parts, total = [], 0
            parts.append((i, base, piece))
            total += len(piece)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p[2]) for p in parts])
    return (np.frombuffer(b"".join(p[2] for p in parts), np.uint8), np.array([p[0] for p in parts]),
            np.append(np.cumsum(sizes) - sizes, sizes.sum()), np.array([p[1] for p in parts]))


def _first_of_each(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows have no earlier row with their key; a repeated row of the table isn't earlier than itself."""
    order = np.lexsort((place, doc, key))
    run = np.append(True, key[order[1:]] != key[order[:-1]])
    start = order[np.maximum.accumulate(np.where(run, np.arange(len(key)), 0))]
    first = np.empty(len(key), bool)
    first[order] = (doc[order] == doc[start]) & (place[order] == place[start])
    return first


def _margins(hashes: Hashes, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, phrase: np.ndarray, length: int) -> np.ndarray:
    """The margins of the trigger ``at`` in each phrase, packed; equal strings hold the same one, with equal bytes."""
    reach = (length - TRIGGER + 1) // 2
    count = np.clip(at - reach + 1 - starts, 0, ends - starts)
    before = np.where(count > 0, hashes.of(np.maximum(at - reach, starts), at + TRIGGER), phrase)
    after = np.where(count < ends - starts, hashes.of(at, np.minimum(at + length - reach + 1, ends + length - 1)), phrase)
    low, bits = np.uint64((1 << MARGIN_BITS) - 1), np.uint64(PLACE_BITS - MARK_BITS)
    return (((after & low) << np.uint64(MARGIN_BITS) | before & low) << bits).astype(np.int64) | count


_ROWS = ["trigger", "phrase", "doc", "place", "margins", "known"]


def _phrases(texts: DataFrame, length: int) -> DataFrame:
    """Each phrase's trigger and hash, document, place and margins; ``known``: repeats a phrase of the same slice.

    Known repeats get a trigger of their own, so that they don't gather with the others.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, size=CHUNK_BYTES):
            doc, mark = np.asarray(rows.column("doc")), np.asarray(rows.column("mark"))
            for data, text, first, base in _chunks(rows.column("text").cast(pa.binary()).to_pylist(), length):
                hashes = Hashes(data)
                at = smallest_in_windows(hashes.all_of(TRIGGER), length - TRIGGER + 1)
                # A run ends where the trigger changes or the text does; the last starts of a text have no full string.
                cut = np.flatnonzero(np.diff(at)) + 1
                starts = np.union1d(cut, first[:-1])
                part = np.searchsorted(first, starts, "right") - 1
                ends = np.minimum(np.append(starts[1:], len(at)), first[part + 1] - length + 1)
                keep = ends > starts
                starts, ends, part = starts[keep], ends[keep], part[keep]
                trigger = hashes.of(at[starts], at[starts] + TRIGGER)
                phrase = mix(hashes.of(starts, ends + length - 1) + (ends - starts).astype(np.uint64))
                owner = text[part]
                place = (starts - first[part] + base[part]) << PLACE_BITS | (ends - starts) << MARK_BITS | mark[owner]
                fresh = _first_of_each(phrase, doc[owner], place)
                trigger = np.where(fresh, trigger, mix(phrase ^ mix(place.astype(np.uint64) + doc[owner].astype(np.uint64))))
                margins = _margins(hashes, at[starts], starts, ends, phrase, length)
                yield pa.RecordBatch.from_arrays([pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)), pa.array(doc[owner]),
                                                  pa.array(place), pa.array(margins), pa.array(~fresh)], _ROWS)

    return texts.select("doc", "mark", "text") \
        .mapInArrow(parse, "trigger long, phrase long, doc long, place long, margins long, known boolean")


def _narrowed(phrases: DataFrame) -> DataFrame:
    """Whole repeats as they are; of each other phrase, only the strings around a margin that another phrase has too."""
    bits = PLACE_BITS - MARK_BITS
    before = F.shiftright("margins", bits).bitwiseAND((1 << MARGIN_BITS) - 1)
    after = F.shiftright("margins", bits + MARGIN_BITS)
    border, count = F.col("margins").bitwiseAND(MOST_STRINGS), F.shiftright("place", MARK_BITS).bitwiseAND(MOST_STRINGS)
    return phrases.withColumns({"before": before, "after": after}) \
        .withColumn("first", F.when(_differ("trigger", "before"), F.lit(0)).otherwise(border)) \
        .withColumn("end", F.when(_differ("trigger", "after"), count).otherwise(border)) \
        .filter("repeat or first < end") \
        .withColumn("place", F.when(F.col("repeat"), F.col("place")).otherwise(
            F.col("place") + F.col("first") * (1 << PLACE_BITS) + (F.col("end") - F.col("first") - count) * (1 << MARK_BITS)))


def _differ(*key: str) -> Column:
    """Whether the rows with the same ``key`` hold different phrases."""
    rows = Window.partitionBy(*key)
    return F.min("phrase").over(rows) != F.max("phrase").over(rows)


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """The strings that start in the listed ``places`` of each text: hash, document, place; ``known`` as for phrases."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, size=CHUNK_BYTES):
            docs, marks, places = rows.column("doc").to_pylist(), rows.column("mark").to_pylist(), rows.column("places")
            found = []
            for doc, mark, text, own in zip(docs, marks, rows.column("text").cast(pa.binary()).to_pylist(), places):
                own = np.asarray(own.values)
                own = own[np.argsort(own)]
                for base in range(0, len(text), CHUNK_BYTES):
                    here = own[(own >> PLACE_BITS) // CHUNK_BYTES == base // CHUNK_BYTES]
                    if not len(here):
                        continue
                    count = here >> MARK_BITS & MOST_STRINGS
                    start = np.repeat((here >> PLACE_BITS) - np.cumsum(count) + count, count) + np.arange(count.sum())
                    hashes = Hashes(np.frombuffer(text[base:base + CHUNK_BYTES + 2 * length], np.uint8))
                    found.append((hashes.of(start - base, start - base + length), np.full(len(start), doc),
                                  start << PLACE_BITS | 1 << MARK_BITS | mark))
            if found:
                key, doc, place = (np.concatenate(x) for x in zip(*found))
                fresh = _first_of_each(key, doc, place)
                key = np.where(fresh, key, mix(key ^ mix(place.astype(np.uint64) + doc.astype(np.uint64))))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc), pa.array(place), pa.array(~fresh)],
                                                 ["string", "doc", "place", "known"])

    return texts.select("doc", "mark", "text", "places").mapInArrow(spell, "string long, doc long, place long, known boolean")


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (doc_id, NULL as the smallest number) and ``mark``, which tells texts of the same doc_id apart."""
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))),
                             "mark": F.coalesce(F.crc32("text"), F.lit(0)).bitwiseAND((1 << MARK_BITS) - 1)})


def _write_step(rows: DataFrame, path: str) -> None:
    """Write an intermediate table and free the disk that its shuffles took.

    Else Spark keeps shuffle files until the driver happens to collect its garbage, and those of all steps can pile up.
    """
    conf, key = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(key, before)


def repeated_strings(docs: DataFrame, work_dir: str, length: int = 100) -> DataFrame:
    """Where strings of ``length`` bytes start that also start earlier in the corpus: doc, mark, places (packed).

    ``length`` must be from TRIGGER to TRIGGER + MOST_STRINGS - 1 (40 to 4,134).
    """
    if not TRIGGER <= length < TRIGGER + MOST_STRINGS:
        raise ValueError(f"strings of {length} bytes: the length must be from {TRIGGER} to {TRIGGER + MOST_STRINGS - 1}")
    spark = docs.sparkSession
    texts = _keyed(docs.select("doc_id", "text")).filter(F.octet_length("text") >= length).select("doc", "mark", "text")
    own = F.struct("doc", "place")
    phrases = _phrases(texts, length) \
        .withColumn("mixed", _differ("trigger")) \
        .withColumn("repeat", F.col("known") | (F.min(own).over(Window.partitionBy("trigger", "phrase")) < own)) \
        .filter("mixed or repeat")
    _write_step(_narrowed(phrases).select("doc", "place", "repeat"), f"{work_dir}/phrases")
    phrases = spark.read.parquet(f"{work_dir}/phrases")
    mark = F.col("place").bitwiseAND((1 << MARK_BITS) - 1).alias("mark")

    def by_text(places: DataFrame) -> DataFrame:
        return places.groupBy("doc", mark).agg(F.collect_list("place").alias("places"))

    strings = _suffixes(texts.join(by_text(phrases.filter("not repeat")), ["doc", "mark"]), length) \
        .withColumn("repeat", F.col("known") | (F.min(own).over(Window.partitionBy("string")) < own))
    _write_step(strings.filter("repeat").select("doc", "place"), f"{work_dir}/strings")
    return by_text(phrases.filter("repeat").select("doc", "place").union(spark.read.parquet(f"{work_dir}/strings")))


def _cutter(length: int, whole_characters: bool) -> Column:
    kind = StructType([StructField("kept", BinaryType()), StructField("spans", IntegerType())])

    @F.pandas_udf(kind)
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        kept, spans = [], []
        for text, own in zip(texts, places):
            data, n = text.encode(), 0
            if own is not None and len(own):
                own = np.sort(np.asarray(own))
                start = own >> PLACE_BITS
                end = np.maximum.accumulate(start + (own >> MARK_BITS & MOST_STRINGS) + length - 1)
                new = np.append(True, start[1:] > end[:-1])
                a, b = start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
                n = len(a)
                data = b"".join(data[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(data)]))
            kept.append(data.decode("utf-8", "ignore").encode() if whole_characters else data)
            spans.append(n)
        return pd.DataFrame({"kept": kept, "spans": spans})

    # Else a filter on the result is moved below it and cuts every text a second time, in a second worker.
    return cut.asNondeterministic()


def remove_repeats(docs: DataFrame, work_dir: str, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Add ``cut`` (``_cut`` if ``docs`` has a ``cut``) to each row: ``kept``, the bytes left of its text, and ``spans``, the number of runs removed.

    A byte is removed if a string of ``length`` bytes over it also starts earlier: in a
    document with a smaller doc_id, or before in the same one. NULL texts count as empty and
    a NULL doc_id as the smallest. Repeated rows with the same doc_id and text count as one
    document and get the same result. With ``whole_characters``, what is left of a character
    cut in two goes as well, so that ``kept`` is valid text. Intermediate tables go to ``work_dir``, a new folder.
    """
    places = repeated_strings(docs, work_dir, length)
    keyed = _keyed(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    return keyed.join(places, ["doc", "mark"], "left") \
        .select("row.*", _cutter(length, whole_characters)(F.coalesce("text", F.lit("")), "places").alias("_cut" if "cut" in docs.columns else "cut"))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without the 100-byte strings that occurred before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs, new_run_dir(spark, "repeats")) \
        .select("doc_id", size.alias("n_bytes"), (size - F.octet_length("cut.kept")).alias("n_removed"),
                F.col("cut.spans").cast("long").alias("n_spans"), F.sha2("cut.kept", 256).alias("kept_sha256"))
