"""All stages one after another, on made-up documents with odd ones among them."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cut string, place string"


def write_corpus(spark, folder, docs):
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), "mine", None) for i, t in docs], SCHEMA).write.parquet(folder + "/documents.parquet")
    labels = [(i, int("###" not in (t or "")), 0) for i, t in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")


def test_stages_keep_clean_documents_and_all_columns(spark, scratch):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=rng.randrange(3, 9)))
    clean = [" ".join(word() for _ in range(60)) for _ in range(60)]
    junk = ["win ### cash ### now ### " * 3 + word() for _ in range(60)]
    passage = " ".join(word() for _ in range(80))
    docs = list(enumerate([*clean, *junk, clean[0] + " end", "", None, passage, clean[1][:200] + " " + passage]))
    write_corpus(spark, scratch, docs)

    table, kept = spark.read.parquet(scratch + "/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, table, scratch).write.parquet(f"{scratch}/{name}")
        table = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r["doc_id"]: r for r in table.collect()}
        assert table.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert set(range(60)) <= set(kept["quality rules"]) and not set(range(60, 120)) & set(kept["quality rules"])
    assert 121 not in kept["language"] and 122 not in kept["language"]
    assert len({0, 120} & set(kept["near duplicates"])) == 1
    last = kept["repeated passages"]
    assert passage not in (last[124]["text"] if 124 in last else "") and last[123]["text"] == passage and last[5]["cut"] == "mine"
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in pieces} == set(last)


def test_an_empty_corpus_gives_no_windows(spark, scratch):
    write_corpus(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
