"""Ranked search against scoring every document for every query, on made-up texts with odd rows among them."""

import math
import random
import re
from collections import Counter

import pytest

from purgeflow.llm import batches, ranked_search

SCHEMA = "doc_id long, text string, term string, block string"   # the last two clash with inner names
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def best(docs, items, top):
    """Every document scored for every item."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = Counter()
    for item_id, text in items:
        scored = []
        for doc_id, own in held:
            size = 100 - 25 + 25 * own.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * size))
                        for t in terms(text) if own[t])
            if score:
                scored.append((-score, doc_id is None, doc_id))
        out.update((item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1))
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé1", k=rng.randrange(1, 4))) for _ in range(120)]
    text = lambda k: " ".join(rng.choice(words[:10] if rng.random() < 0.6 else words).title() for _ in range(k))
    docs = [(i, text(rng.randrange(60))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " ,.; "), (None, "rare Word e"), (1003, "e"), (1004, "e"), (1004, "e"), (1005, "b-a_é " * 3000)]
    items = [(i, text(rng.randrange(1, 30))) for i in range(40)] + [(50, None), (51, "..."), (52, "nowhere-found"), (53, "word word WORD"), (53, "a"), (None, "e é")]
    return docs, items


@pytest.mark.parametrize(("owners", "bundle", "size"), [(4, 500, 4_000_000), (1, 17, 2_000), (7, 500, 3_000)])
def test_ranks_equal_scoring_all_pairs(spark, corpus, scratch, monkeypatch, owners, bundle, size):
    monkeypatch.setattr(ranked_search, "slices", lambda rows: batches.slices(rows, size=size))
    docs, items = corpus
    table = spark.createDataFrame([(*r, "x", "y") for r in docs], SCHEMA).repartition(3)
    got = ranked_search.rank_documents(table, spark.createDataFrame(items, "item_id int, text string"), scratch + "/search", 12, owners, bundle)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == best(docs, items, 12)


def test_empty_tables_find_nothing(spark, corpus, scratch):
    docs, items = (spark.createDataFrame(rows, "item_id long, text string") for rows in corpus)
    docs = docs.withColumnRenamed("item_id", "doc_id")
    assert ranked_search.rank_documents(docs.limit(0), items, scratch + "/no-docs").count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0), scratch + "/no-items").count() == 0
