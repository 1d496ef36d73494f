"""Alignment of two tokenizers against a plain comparison of token ends, on made-up texts with odd ones among them."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from purgeflow.llm import token_alignment as ta
from purgeflow.llm.bpe_codec import byte_characters
from purgeflow.llm.piece_encoder import tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, row string, groups string"   # the last two clash with a result's columns


def odd_texts(n=250):
    rng = random.Random(9)
    signs = [" ", " ", " ", "\n", "\t", ".", "'s", "é", "ß", "中", "1", "a", "The", "word", "unusually", "<|endoftext|>", "</s>", "́", " "]
    return ["", " ", "  ", "a  b", "▁", "a ▁b", "<0x0A>", "x" * 2000, "\x00", "plain words here", "Words, with marks: here. And é! why? so; on,, ß.",
            *("".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(n))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None), (7_000, None, None, None), *2 * [(7_001, "twice", None, None)]], SCHEMA)


def plainly(texts):
    """Per text: numbers of tokens, groups as text and links, by comparing the ends of all tokens of the whole text."""
    a, b = Tokenizer.from_file(tokenizer_path(A)), SentencePieceProcessor(model_file=tokenizer_path(B))
    a.encode_special_tokens = True
    of = byte_characters()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        spelt_a = [bytes(of[c] for c in a.id_to_token(i)) for i in ids_a]
        spelt_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
            yield 0, 0, [], []
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in s]).tolist() for s in (spelt_a, spelt_b))
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((ids_a[i:x], ids_b[j:y]))
            i, j = x, y
        yield len(ids_a), len(ids_b), groups, [(ids_a[k], ids_b[m]) for k, e in enumerate(ends_a) for m, f in enumerate(ends_b) if e == f]


@pytest.mark.parametrize("max_shared", [0, ta.MAX_SHARED_PAIRS])
def test_alignment_equals_a_comparison_of_all_ends(spark, docs, scratch, max_shared):
    rows = docs.select("doc_id", "text").collect()
    plain = list(plainly([r["text"] or "" for r in rows]))
    count = Counter(link for *_, links in plain for link in links)
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    want = Counter()
    for r, (n_a, n_b, groups, links) in zip(rows, plain):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want[r["doc_id"], n_a, n_b, len(groups), len(links), sum(count[x] == highest[x[1]] for x in links),
             sum(count[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else ""] += 1

    ta.align_documents(docs, tokenizer_path(A), tokenizer_path(B), digest=True).write.parquet(scratch + "/aligned")
    aligned = spark.read.parquet(scratch + "/aligned")
    ta.pair_counts(aligned).write.parquet(scratch + "/counts")
    got = ta.score_links(aligned, spark.read.parquet(scratch + "/counts"), max_shared)
    got = got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert Counter(map(tuple, got.collect())) == want


def test_groups_are_readable_and_an_empty_table_stays_empty(spark, docs):
    paths = tokenizer_path(A), tokenizer_path(B)
    row = ta.align_documents(docs.filter(F.col("text") == "plain words here"), *paths).head()
    assert row["groups"].count(";") == row["n_groups"] - 1 and row["groups"].count("|") == row["n_groups"]
    none = ta.align_documents(docs.limit(0), *paths)
    assert none.count() == 0 and ta.pair_counts(none).count() == 0
    assert ta.score_links(none, ta.pair_counts(none)).count() == 0


def test_intervals_and_overlaps():
    group = ta.coalesce_intervals(np.array([0, 2, 5, 0, 3, 5]), np.array([2, 5, 6, 3, 5, 6]))
    assert group.tolist() == [0, 0, 1, 0, 0, 1]
    a, b, together = ta.overlapping_pairs(np.array([2, 5, 6]), np.array([3, 5, 6]))
    assert list(zip(a.tolist(), b.tolist(), together.tolist())) == [(0, 0, False), (1, 0, False), (1, 1, True), (2, 2, True)]


def test_few_remembered_pieces_give_the_same(docs, monkeypatch):
    aligner = ta.Aligner(tokenizer_path(A), tokenizer_path(B))
    texts = odd_texts()
    whole = aligner.align(texts)[0]
    monkeypatch.setattr(ta, "MAX_PIECES", 5)
    assert [aligner.align([t])[0][0] for t in texts] == whole
