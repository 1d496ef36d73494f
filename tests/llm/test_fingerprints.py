"""Fingerprints against plain sets of shingles, on made-up texts."""

import pytest
from pyspark.sql import functions as F

from purgeflow.llm import fingerprints as fp

EARLY, LATE = (" ".join(f"w{i}" for i in r) for r in (range(4_000), range(3_800, 24_000)))
TEXTS = {"early": EARLY, "late": LATE, "part": " ".join(f"w{i}" for i in range(1_000, 1_400)), "both": EARLY + " \n" + LATE,
         "few": "Three short words", "FEW": " three  SHORT\twords\n", "other": "three other words", "blank": " \n", "empty": "", "none": None,
         "six": "a b c d e f", "seven": "a b c d e f g"}


@pytest.fixture(scope="module")
def prints(spark):
    docs = spark.createDataFrame([(k, t, "kept") for k, t in TEXTS.items()], "name string, text string, h string").repartition(3)
    return fp.with_fingerprints(docs)


@pytest.fixture(scope="module")
def compared(prints):
    a, b = (prints.select(F.col("name").alias(n), F.col("fingerprint").alias("f" + n)) for n in "ab")
    return {(r["a"], r["b"]): (r["c"]["likeness"], r["c"]["contained"])
            for r in a.join(b, F.col("a") != "").select("a", "b", fp.compare(F.col("fa"), F.col("fb")).alias("c")).collect()}


def test_every_low_hash_is_kept(prints):
    rows = {r["name"]: (r["all"], r["fingerprint"]) for r in prints.withColumn("all", fp.shingle_hashes(F.col("text"))).collect()}
    assert {k: len(h) for k, (h, _) in rows.items()} == {
        k: 0 if not (t or "").split() else max(1, len(t.split()) - 4) for k, t in TEXTS.items()}
    for hashes, kept in rows.values():
        low = sorted({h for h in hashes if h < 2**60 - 2**63})
        assert kept == (low if len(low) >= 16 else sorted(set(hashes))[:16])
    assert rows["few"][1] == rows["FEW"][1] != rows["other"][1]


def test_estimates_are_near_the_exact_shares(compared):
    words = {k: TEXTS[k].split() for k in ("early", "late", "part", "both")}
    exact = {k: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for k, w in words.items()}
    for a, x in exact.items():
        for b, y in exact.items():
            likeness, contained = compared[a, b]
            assert abs(likeness - len(x & y) / len(x | y)) < 0.1
            assert abs(contained - len(x & y) / len(x)) < 0.1
    assert compared["part", "both"][1] == 1.0   # a small text lies whole in one 60 times as long
    assert compared["six", "seven"] == (2 / 3, 1.0)


def test_texts_without_words(compared):
    for x in ("blank", "empty", "none"):
        assert compared[x, "none"] == (1.0, 1.0) and compared[x, "few"] == (0.0, 1.0) and compared["few", x] == (0.0, 0.0)
    assert all(compared[x, x] == (1.0, 1.0) for x in TEXTS)


def test_merging_gives_the_fingerprint_of_all_shingles(spark):
    row = spark.createDataFrame([("a b c d e f g " * 3, "h i j k l m n o " * 3, EARLY, LATE)], "a string, b string, c string, d string")
    for x, y in ("ab", "cd", "ac"):
        union = fp._kept(F.concat(fp.shingle_hashes(F.col(x)), fp.shingle_hashes(F.col(y))), fp.FRACTION, fp.LEAST)
        got = row.select(fp.merge(fp.fingerprint(F.col(x)), fp.fingerprint(F.col(y))).alias("merged"), union.alias("union")).head()
        assert got["merged"] == got["union"]


def test_rows_columns_and_empty_tables_stay(prints):
    assert prints.columns == ["name", "text", "h", "fingerprint"] and prints.count() == len(TEXTS)
    assert fp.with_fingerprints(prints.limit(0)).columns == prints.columns   # a column of that name is replaced
    assert fp.with_fingerprints(prints.limit(0)).count() == 0
