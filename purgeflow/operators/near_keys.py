"""Pairs of texts that a single typing error sets apart, found by equal keys instead of comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a key stands for where it isn't the place of a replaced character.
LEFT_HAS_MORE, RIGHT_HAS_MORE = 0, -1


def _shortened(text: str, place: str) -> str:
    """SQL for an array of ``text`` with each of its characters left out in turn, beside ``place``."""
    return (f"transform(filter(sequence(0, length({text})), i -> i > 0), "
            f"i -> struct({place} AS place, concat(left({text}, i - 1), substr({text}, i + 1)) AS rest))")


def _keys(text: str, whole: int, shorter: int) -> Column:
    return F.explode(F.expr(f"concat({_shortened(text, 'i')}, {_shortened(text, str(shorter))}, "
                            f"array(struct({whole} AS place, {text} AS rest)))"))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """(a, b): each text of ``left`` with each text of ``right`` exactly one edit away, once.

    An edit adds, leaves out or replaces one character (code point); two swapped characters are
    two edits. Both inputs have one text column; NULLs match nothing, repeated texts count once.
    Texts differ by a replaced character exactly if they are equal without the character at that
    place, and by an added one if one of them without a character is the other. Every match of
    keys is therefore a result, and no distance is computed.
    """
    sides = []
    for df, name, whole, shorter in ((left, "a", RIGHT_HAS_MORE, LEFT_HAS_MORE), (right, "b", LEFT_HAS_MORE, RIGHT_HAS_MORE)):
        texts = df.select(F.col(df.columns[0]).alias(name)).where(F.col(name).isNotNull()).distinct()
        sides.append(texts.select(name, _keys(name, whole, shorter).alias("key")).select(name, "key.place", "key.rest"))
    return sides[0].join(sides[1], ["place", "rest"]).where("a <> b").select("a", "b").distinct()
