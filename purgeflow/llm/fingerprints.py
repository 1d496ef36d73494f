"""Document fingerprints that can be merged and compared between texts of very unequal length.

A fingerprint keeps every shingle hash of a text below a fixed fraction of all hashes, so
two fingerprints always cover the same part of the hash range: the shared hashes estimate
how much of one text lies in the other, whatever their lengths, and the union of two
fingerprints is the fingerprint of both texts together. A text with few such hashes keeps
its smallest ones besides, so that short texts can be compared, too.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5              # words in a shingle
FRACTION = 1 / 16      # of all hashes; a fingerprint has about this share of a text's shingles
LEAST = 16             # hashes that a text keeps in any case, if it has as many

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _limit(fraction: float) -> int:
    """Hashes are signed; the lowest ``fraction`` of them lies below this."""
    return int(fraction * 2**64) - 2**63


def shingle_hashes(text: Column, width: int = WIDTH) -> Column:
    """A hash for each run of ``width`` words, case ignored; a text with fewer words has one for all of them."""

    def windows(words: Column) -> Column:
        one = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])
        return F.when(F.size(words) == 0, F.array().cast("array<bigint>")) \
            .otherwise(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))), one))

    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACE), lambda w: w != "")
    return _let(words, windows)


def _kept(hashes: Column, fraction: float, least: int) -> Column:
    low = lambda h: F.sort_array(F.array_distinct(F.filter(h, lambda x: x < _limit(fraction))))
    return _let(hashes, lambda h: _let(low(h), lambda few: F.when(F.size(few) >= least, few)
                                       .otherwise(F.slice(F.sort_array(F.array_distinct(h)), 1, least))))


def fingerprint(text: Column, width: int = WIDTH, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """The fingerprint of a text as an ascending array of hashes; empty if the text is NULL or has no words."""
    return _kept(shingle_hashes(text, width), fraction, least)


def merge(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """The fingerprint of two texts' shingles together."""
    return _kept(F.concat(a, b), fraction, least)


def compare(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """A struct: ``likeness``, shared shingles among those of both texts, and ``contained``, among those of the first.

    Both are estimates from 0 to 1. Two texts without words are alike; one without words is
    like no other and contained in all.
    """
    everything = F.lit(2**63 - 1)
    # A fingerprint is complete up to here: its text has no further hash below.
    reach = lambda x: F.when(F.size(x) < least, everything).otherwise(F.greatest(F.lit(_limit(fraction)), F.element_at(x, -1)))

    def within(up_to: Column) -> Column:
        cut = lambda x: F.filter(x, lambda h: h <= up_to)
        return F.struct(F.size(F.array_intersect(cut(a), cut(b))).alias("both"), F.size(cut(a)).alias("a"), F.size(cut(b)).alias("b"))

    share = lambda part, whole: F.when(whole == 0, F.lit(1.0)).otherwise(part / whole)
    return _let(_let(F.least(reach(a), reach(b)), within), lambda n: F.struct(
        share(n["both"], n["a"] + n["b"] - n["both"]).alias("likeness"), share(n["both"], n["a"]).alias("contained")))


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_fingerprints(docs: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column under ``name``; all rows and other columns stay.

    NULL, empty and blank texts have an empty fingerprint. Equal texts have equal ones.
    A column called ``name`` is replaced.
    """
    return docs.withColumn(name, fingerprint(F.col(column)))
