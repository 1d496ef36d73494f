"""Quality rules learned as a decision list and applied as Spark conditions.

The statistics of a text are built-in expressions. From labelled documents, sequential
covering grows one rule after another: a conjunction of thresholds that holds for many bad
documents and hardly any good one, pruned on held-back rows. The list becomes one ordered
``CASE WHEN`` expression, readable in the query plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_ROWS = 20_000   # labelled documents learned from, drawn by hash
CUTS = 24                # thresholds tried per statistic, from each side's quantiles
MAX_CONDITIONS = 4
MIN_COVERED = 5
MIN_PRECISION = 0.97     # of a rule, on the rows it was grown on and on those held back

SPACE = r"[\x20\x09-\x0D]+"
FEATURES = ["symbols_per_word", "marks_per_word", "capitals", "repeated_lines", "repeated_words"]


class Condition(NamedTuple):
    """``feature`` at least (``above``) or at most the threshold."""

    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the same text."""

    def of_hashes(hashes: Column) -> Column:
        def of_sorted(s: Column) -> Column:
            def same(k: Column) -> Column:
                return F.coalesce(F.get(s, k)["hash"], F.lit(None).cast("long"))

            twice = F.transform(s, lambda x, k: F.when((x["hash"] == same(k - 1)) | (x["hash"] == same(k + 1)), x["at"]))
            return _let(F.sort_array(F.filter(twice, lambda at: at.isNotNull())), lambda at: F.aggregate(
                F.transform(at, lambda x, k: F.least(F.lit(width), F.get(at, k + 1) - x)), F.lit(0), lambda a, b: a + b))

        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)) \
            .otherwise(_let(F.sort_array(pairs), of_sorted))

    def of_words(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - width),
                              lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        return F.when(F.size(w) <= width, F.lit(0)).otherwise(_let(windows, of_hashes))

    return _let(words, of_words)


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """The counts that the rules use, beside the ``carried`` columns (doc_id if none are named).

    A NULL text counts as empty; repeated rows each give a row.
    """
    carried = carried or ("doc_id",)
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).cast("long").alias("n_repeat_words")))
    line_counts = _let(lines, lambda s: F.struct(F.size(s).cast("long").alias("n_lines"),
                                                 (F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines")))
    return docs.select(
        *carried, counts.alias("w"), line_counts.alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[!?]")).cast("long").alias("n_marks"),
    ).select(*carried, "w.*", "l.*", "n_symbols", "n_capitals", "n_marks")


def with_features(stats: DataFrame) -> DataFrame:
    """Add the ratios that thresholds are set on."""
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return stats.withColumns({
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / lines, "repeated_words": F.col("n_repeat_words") / words,
        "capitals": F.col("n_capitals") / chars, "marks_per_word": F.col("n_marks") / words})


def learn_rules(rows: list[tuple]) -> list[Rule]:
    """Rules for bad documents from rows of (features in the order of FEATURES, bad, held back).

    Sets of rows are bit sets, so counting what a condition covers is one ``and``.
    """
    def mask(test: Callable[[tuple], bool]) -> int:
        return int("".join("1" if test(r) else "0" for r in rows) or "0", 2)

    bad, back = mask(lambda r: r[-2]), mask(lambda r: r[-1])
    everything = mask(lambda r: True)
    conditions = {}
    for i, name in enumerate(FEATURES):
        cuts = set()
        for side in (True, False):   # quantiles of the bad and of the good documents
            values = sorted(r[i] for r in rows if bool(r[-2]) == side)
            cuts.update(values[k * (len(values) - 1) // CUTS] for k in range(CUTS + 1) if values)
        for cut in sorted(cuts):
            conditions[Condition(name, True, cut)] = mask(lambda r, i=i, cut=cut: r[i] >= cut)
            conditions[Condition(name, False, cut)] = mask(lambda r, i=i, cut=cut: r[i] <= cut)

    def precision(covered: int) -> float:
        return (covered & bad).bit_count() / max(covered.bit_count(), 1)

    def covers(rule: Rule, among: int) -> int:
        for c in rule:
            among &= conditions[c]
        return among

    rules, left = [], everything
    while True:
        rule: Rule = ()
        covered = left & ~back
        while len(rule) < MAX_CONDITIONS and precision(covered) < 1:
            def gain(c: Condition, covered: int = covered) -> tuple:
                some = covered & conditions[c]
                hits = (some & bad).bit_count()
                return (hits * (math.log2(precision(some)) - math.log2(precision(covered))) if hits else 0.0, c)
            best = max(map(gain, conditions), default=(0.0, None))
            if best[0] <= 1e-9:
                break
            rule, covered = (*rule, best[1]), covered & conditions[best[1]]
        # Drop closing conditions as long as the held-back rows are told apart at least as well.
        while len(rule) > 1 and precision(covers(rule[:-1], left & back)) >= max(precision(covers(rule, left & back)), MIN_PRECISION):
            rule = rule[:-1]
        grown, held = covers(rule, left & ~back), covers(rule, left & back)
        if not rule or (grown & bad).bit_count() < MIN_COVERED or precision(grown) < MIN_PRECISION \
                or (held and precision(held) < MIN_PRECISION):
            return rules
        rules.append(rule)
        left &= ~(grown | held)


def verdict(rules: list[Rule]) -> Column:
    """The list as an ordered condition: false for documents that a rule covers, else true."""
    out = F.lit(True)
    for rule in reversed(rules):
        holds = F.lit(True)
        for c in rule:
            holds &= F.col(c.feature) >= c.threshold if c.above else F.col(c.feature) <= c.threshold
        out = F.when(holds, F.lit(False)).otherwise(out)
    return out


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from up to LABELLED_ROWS labelled documents: quality 0 is bad, 1 good, NULL not used.

    Without labelled documents, or if no rule is precise enough, the list is empty and keeps all.
    """
    key = F.xxhash64("doc_id")
    drawn = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")) \
        .orderBy(key, "doc_id").limit(LABELLED_ROWS)
    rows = with_features(text_statistics(docs.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi"))) \
        .join(F.broadcast(drawn), "doc_id").select(*FEATURES, F.col("quality") == 0, F.pmod(key, F.lit(3)) == 0)
    return learn_rules(sorted(tuple(r) for r in rows.collect()))


def judge_quality(docs: DataFrame, rules: list[Rule], *carried: str) -> DataFrame:
    """Statistics and verdict of every document: the carried columns (or doc_id), the counts, base_failed, kept.

    ``base_failed`` marks texts under 10 words or with over 20 % of their words in repeated
    five-word windows; they are not kept, nor are those that a rule covers.
    """
    stats = with_features(text_statistics(docs, *carried))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return stats.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def keep_good_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs``, with all their columns, that no rule covers.

    The base checks don't count here: a short or repetitive text can be a clean one, and
    the rules know from the labels how much repetition marks a bad one.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    return with_features(text_statistics(rows, "row")).filter(verdict(rules)).select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict on each document by rules learned from the labels table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = learn_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept")
