"""Document and vector operators against brute force, on made-up rows with odd ones among them."""

import glob
import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from purgeflow.llm import hilbert_shards, jaccard_groups, language_id, quality_rules, repeats, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, class string"   # class clashes with an inner name
WORD = re.compile("[^\x20\x09-\x0D]+")


def near_copies():
    """Made-up texts: groups of copies with a few words changed, a passage that many share, and odd ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(4000)]
    passage = " ".join(rng.choices(words, k=40))
    out = [None, "", " \n", "a", "A", "a b c", "same words " * 60, "é" * 150]
    for _ in range(25):
        base = rng.choices(words, k=rng.randrange(5, 250))
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy) + (" " + passage if rng.random() < 0.3 else ""))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", f"s{i % 5}", None, None) for i, t in enumerate(near_copies())]
    return spark.createDataFrame([*rows, rows[20], (None, "no id at all", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(docs, scratch, width, percent):
    rows = docs.collect()
    sets = [shingles(r["text"], width) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, r in enumerate(rows):
        least[find(i)].append(r["doc_id"])
    want = Counter((r["doc_id"], len(sets[i]), min((d for d in least[find(i)] if d is not None), default=None)) for i, r in enumerate(rows))
    got = jaccard_groups.near_duplicate_groups(docs, scratch + "/groups", width, percent)
    assert Counter(map(tuple, got.collect())) == want


def test_one_row_of_each_group_stays_whatever_the_ids(spark, scratch):
    first, second, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(None, first), (None, first + " end"), (None, first.upper()), (None, second), (None, second + " end"),
            (7, third), (7, third + " end"), (8, third), (7, "another text under the same id"), (None, None), (None, ""), (9, None)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in jaccard_groups.keep_one_of_each_group(docs, scratch + "/stay").collect()]
    assert Counter((i, t and t[0].lower()) for i, t in kept) == Counter(
        [(None, "a"), (None, "b"), (7, "c"), (7, "a"), (None, None), (None, ""), (9, None)])


@pytest.mark.parametrize("length", [40, 100, 300])
def test_repeats_equal_a_scan_of_all_strings(docs, scratch, length):
    seen, want = set(), {}
    for doc_id, text in sorted({(-1 if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in docs.collect()}):
        data = text.encode()
        covered = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                covered[i:i + length] = True
            seen.add(data[i:i + length])
        kept = bytes(b for b, c in zip(data, covered) if not c)
        want[doc_id] = kept, int((np.diff(covered.astype(int), prepend=0) == 1).sum())
    rows = repeats.remove_repeats(docs, scratch + "/repeats", length).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (bytes(r["cut"]["kept"]), r["cut"]["spans"]) == want[-1 if r["doc_id"] is None else r["doc_id"]]


def test_repeats_over_the_border_of_two_chunks(spark, scratch):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh ", k=500))
    long = "".join(rng.choices("abcdefgh ", k=repeats.CHUNK_BYTES - 250))
    docs = spark.createDataFrame([(1, passage), (2, long + passage + long[:300])], "doc_id long, text string")
    cut = {r["doc_id"]: r["cut"] for r in repeats.remove_repeats(docs, scratch + "/border").collect()}
    assert bytes(cut[1]["kept"]).decode() == passage and cut[1]["spans"] == 0
    assert bytes(cut[2]["kept"]).decode() == long and cut[2]["spans"] == 1   # both repeats lie side by side


def test_finished_steps_leave_no_shuffle_files(spark, docs, scratch):
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())

    def shuffled():
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = shuffled()
    repeats.repeated_strings(docs, scratch + "/steps")
    until = time.time() + 10
    while shuffled() - before and time.time() < until:   # they go in the background
        time.sleep(0.1)
    assert not shuffled() - before


def test_strings_around_a_short_common_passage_are_not_compared(spark, scratch):
    rng = random.Random(5)
    passage, *rest = ("".join(rng.choices("abcdefgh ", k=k)) for k in [65] + [300] * 40)
    docs = spark.createDataFrame([(i, a + passage + b) for i, (a, b) in enumerate(zip(rest[::2], rest[1::2]))], "doc_id long, text string")
    assert not repeats.repeated_strings(docs, scratch + "/short").count()
    assert not spark.read.parquet(scratch + "/short/phrases").count()


def test_a_filter_on_what_is_left_cuts_no_text_twice(docs, scratch):
    cut = repeats.remove_repeats(docs, scratch + "/once")
    left = cut.withColumn("text", F.col(f"{cut.columns[-1]}.kept").cast("string")).filter("char_length(text) > 0")
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_lengths_that_places_cannot_hold_are_refused(docs, scratch):
    for length in (39, 5_000):
        with pytest.raises(ValueError, match="length must be"):
            repeats.remove_repeats(docs, scratch + "/refused", length)


def test_languages_with_few_texts_among_their_labels_are_learned(spark):
    finnish = "Hyvää päivää, mitä kuuluu tänään? Ilma on kaunis ja järvi tyyni. " * 3
    rows = [(i, finnish if i % 50 == 0 else (None, "", " 12 ")[i % 3], "fi") for i in range(400)]
    rows += [(i, f"The weather is fine today and the lake is calm, number {i}.", "en") for i in range(400, 800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(language_id.sample_texts(docs, F.lit(True))) == {"en", "fi"}


def test_statistics_and_learned_rules(spark, none):
    clean = ["the quick brown fox number %d jumps over a lazy dog near the river bank" % i for i in range(60)]
    shouted = ["buy $$$ now %d ### win ### cash $$$ now ### click ### here $$$ please" % i for i in range(60)]
    odd = [None, "", "x\nx\nx y\n\n", "a b c d e f a b c d e g", "ab " * 40]
    texts = clean + shouted + odd
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(3, None)], "doc_id long, quality int")
    rules = quality_rules.learn_from_labels(docs, labels)
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(docs, rules).collect()}
    assert all(got[i]["kept"] == (i < 60) for i in range(120))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k:k + 5])].append(k)
        repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == \
            (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    assert quality_rules.learn_from_labels(none, labels) == []
    assert quality_rules.judge_quality(none, []).count() == 0


def test_clean_documents_stay_though_short_or_repetitive(spark):
    clean = ["Closed on Monday.", "la la la la la dee la la la la la dum and then the long verse goes on"]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate([*clean, "win ### cash ### now"])], SCHEMA)
    rules = [(quality_rules.Condition("symbols_per_word", True, 0.5),)]
    assert [r["base_failed"] for r in quality_rules.judge_quality(docs, rules).orderBy("doc_id").collect()] == [True] * 3
    assert {r["text"] for r in quality_rules.keep_good_documents(docs, rules).collect()} == set(clean)


def test_languages_of_held_out_texts(spark, none):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ster", "ung", "ich", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang, None, None, None)
            for i, lang in enumerate(rng.choices(["aa", "bb"], k=200))]
    docs = spark.createDataFrame([*rows, (900, None, "aa", None, None, None), (901, "12 ...", "bb", None, None, None)], SCHEMA)
    model = language_id.learn(language_id.sample_texts(docs, ~language_id.held_out()))
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert all(got[i]["lang_pred"] == lang and 0 <= got[i]["score"] <= 1 for i, _, lang, *_ in rows)
    assert {got[900]["lang_pred"], got[901]["lang_pred"]} == {"und"}
    nothing = language_id.learn(language_id.sample_texts(none, F.lit(True)))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_without_labels_every_text_with_letters_stays_as_it_is(spark):
    rows = [(1, "ein Text", None, None, None, None), (2, "12 ...", None, None, None, None), (3, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.learn(language_id.sample_texts(docs, F.lit(True)))
    assert [tuple(r) for r in language_id.keep_known_languages(docs, model).collect()] == rows[:1]


def test_a_language_with_one_short_document_takes_no_others_but_keeps_its_own():
    rng = random.Random(4)
    say = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(n))
    aa, bb, cc = "aeioulmnktsr", "aeiubdgrsthc", "aeoyzpkvwjdx"
    samples = {"aa": [say(aa, 150) for _ in range(32)], "bb": [say(bb, 90) for _ in range(32)], "cc": [say(cc, 8)]}
    texts = [say(parts, 30) for parts in (aa, bb, cc) for _ in range(20)]
    want = ["aa"] * 20 + ["bb"] * 20 + ["cc"] * 20
    for word in ("Von.", "Tu."):
        model = language_id.learn(samples | {"zz": [word]})
        assert language_id.predict_texts(model, pa.array(texts))[0].tolist() == want


def test_suffix_automaton_accepts_all_substrings():
    text = b"abcbcabbacab"
    steps = language_id.suffix_automaton(text)

    def accepted(s):
        state = 0
        for c in s:
            if c not in steps[state]:
                return False
            state = steps[state][c]
        return True

    assert all(accepted(text[i:j]) for i in range(len(text)) for j in range(i, len(text) + 1))
    assert not accepted(b"aa") and not accepted(b"cc")


def test_nearest_vectors_reach_the_true_ones(spark, scratch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 32))
    vectors = centres[rng.integers(0, 12, 800)] + 0.4 * rng.standard_normal((800, 32))
    vectors[100:104] = vectors[50]
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    odd = [(1000, None, None), (1050, [0.0] * 32, None), (1100, [float("nan")] * 32, None), (1150, [None] * 32, None),
           (1200, [1.0], None), (None, [1.0] * 32, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    got = defaultdict(list)
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0, scratch + "/nearest").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    exact = vectors.astype("f4").astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    found = 0
    for q in range(0, 800, 50):
        cos = exact @ exact[q]
        cos[q] = -2
        best = np.lexsort((np.arange(800), -np.round(cos, 12)))[:5]
        own = sorted(got[q])
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(cos[i] - s) < 1e-9 for _, i, s in own)
        found += len(set(best) & {i for _, i, _ in own})
    assert set(got) == set(range(0, 800, 50))
    assert found >= 0.9 * 5 * 16
    assert [i for _, i, _ in sorted(got[50])][:4] == [100, 101, 102, 103]
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True), scratch + "/no-vectors").count() == 0


def test_vectors_of_every_length_are_searched(spark, scratch):
    rng = np.random.default_rng(5)
    rows = [(i, rng.standard_normal(8 if i % 4 else 5).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vector_search.nearest_vectors(table, F.col("vec_id") < 8, scratch + "/lengths", k=3).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    cos = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    assert got == {q: sorted((i for i, v in rows if i != q and len(v) == len(x)), key=lambda i: -cos(x, rows[i][1]))[:3] for q, x in rows[:8]}


def test_hilbert_curve_visits_neighbours():
    side = np.arange(8)
    x, y, z = (a.ravel() for a in np.meshgrid(side, side, side))
    place = hilbert_shards.hilbert_index([x, y, z], bits=3)
    assert sorted(place) == list(range(512))
    path = np.stack([x, y, z])[:, np.argsort(place)]
    assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()


def test_shards_hold_every_row_once(docs, none, scratch):
    rows = hilbert_shards.shard_documents(docs, scratch + "/shards", 8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["place"]["shard"]].append(r["place"]["slot"])
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    digest = lambda r: (r["doc_id"], zlib.crc32((r["text"] or "").encode()), hashlib.md5((r["text"] or "").encode()).hexdigest())
    assert Counter(map(digest, rows)) == Counter(map(digest, docs.collect()))
    assert hilbert_shards.shard_documents(none, scratch + "/none", 8).count() == 0


def test_shards_keep_all_columns_whatever_their_names(spark, scratch):
    names = ["n_chars", "part", "row", "size", "curve", "before", "shard", "slot", "place"]
    rows = [(i, f"text {i}", "xx", "web", *range(i, i + len(names))) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    got = hilbert_shards.shard_documents(docs, scratch + "/wide", 4)
    assert got.columns == [*docs.columns, "_place"]
    assert sorted(tuple(r)[:-1] for r in got.collect()) == rows
    assert sorted(spark.read.parquet(scratch + "/wide").select(docs.columns).collect()) == rows
    assert Counter(r["_place"]["shard"] for r in got.collect()) == dict.fromkeys(range(4), 5)
