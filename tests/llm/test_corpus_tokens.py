"""Token operators against the tokenizers library, on made-up texts with odd rows among them."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from purgeflow.llm import bpe_codec, id_codec, id_files, packing, token_counts
from purgeflow.llm.piece_encoder import library_encoder, tokenizer_path

SCHEMA = "doc_id long, text string, n_tokens string"   # n_tokens clashes with a result's column


def odd_texts(n=300):
    """Made-up strings of spaces, marks, special strings and letters of several scripts."""
    rng = random.Random(5)
    signs = [" ", " ", "\n", "\t", ".", "'s", "é", "ß", "Σ", "中", "1", "a", "The", "word", "<|endoftext|>", "<", "́"]
    return ["", " ", "a  b", " \n a ", "x" * 3000, "no_spaces," * 400,
            *("".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(n))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None), (7_000, None, None), (7_001, "twice", None), (7_001, "twice", None)], SCHEMA)


def library_ids(docs, name, end=()):
    rows = docs.select("doc_id", "text").collect()
    encoded = Tokenizer.from_file(tokenizer_path(name)).encode_batch([r["text"] or "" for r in rows], add_special_tokens=False)
    return [(r["doc_id"], r["text"] or "", np.array([*e.ids, *end], "<u4")) for r, e in zip(rows, encoded)]


def test_counts_equal_the_library(docs):
    got = Counter(map(tuple, token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), limit=20).collect()))
    assert got == Counter((i, len(t.encode()), len(x), len(x) > 20) for i, t, x in library_ids(docs, "byte_bpe_50k.json"))


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 8), (64, 33), (500, 2)])
def test_chunks_are_spliced_to_the_ids_of_the_whole_text(chunk, overlap):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [" ".join(odd_texts(40)), "x" * 700, *odd_texts(100)]
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    got = token_counts.encode_long(library_encoder(path), texts, token_counts.token_byte_lengths(path), chunk, overlap)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [e.ids for e in whole]


def test_own_encoding_and_decoding_equal_the_library(docs):
    sha = lambda b: hashlib.sha256(b).hexdigest()
    got = Counter(map(tuple, bpe_codec.encoding_digests(docs, tokenizer_path("byte_bpe_50k.json")).collect()))
    assert got == Counter((i, len(x), sha(x.tobytes()), sha(t.encode())) for i, t, x in library_ids(docs, "byte_bpe_50k.json"))


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 1000])
@pytest.mark.parametrize("highest", [1, 300, 65_536])
def test_coded_blocks_round_trip(n, highest):
    ids = np.random.default_rng(n).integers(0, highest, n).astype(np.uint32)
    payload, words, sums = id_codec.encode_blocks(ids, 64)
    counts = np.array([min(64, n - i) for i in range(0, n, 64)], np.int64)
    assert id_codec.decode_blocks(payload, words, sums, counts).tolist() == ids.tolist()
    if n:
        with pytest.raises(ValueError, match="checksum"):
            id_codec.decode_blocks(payload, words, sums + 1, counts)


def test_coded_ids_take_less_room_than_deflated_ones():
    rng = np.random.default_rng(3)
    phrases = [rng.zipf(1.3, rng.integers(1, 6)) % 50_000 for _ in range(20_000)]
    ids = np.concatenate([phrases[i] for i in rng.zipf(1.2, 100_000) % len(phrases)]).astype(np.uint32)
    payload, words, sums = id_codec.encode_blocks(ids)
    assert id_codec.decode_blocks(payload, words, sums, np.array([len(ids)])).tolist() == ids.tolist()
    assert len(payload) < len(zlib.compress(ids.astype("<u2").tobytes()))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_all_letters_equal_the_library(name):
    """Python and the library may know different letters."""
    letters = [c for c in map(chr, range(0x32000)) if c.isalpha()]
    texts = [" ".join(f"a{c}{c}e" for c in letters[i::40]) for i in range(40)]
    got = library_encoder(tokenizer_path(name)).encode(texts)
    whole = Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [e.ids for e in whole]


def test_id_files_hold_all_documents_in_order(spark, docs, scratch):
    id_files.write_id_files(docs, tokenizer_path("byte_bpe_50k.json"), scratch + "/ids", end_id=2)
    rows = sorted(id_files.read_id_files(spark, scratch + "/ids").collect(), key=lambda r: r["start"])
    want = library_ids(docs, "byte_bpe_50k.json", end=[2])
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in rows) == Counter((i, x.tobytes()) for i, _, x in want)
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert order == sorted(order)
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]


def test_windows_hold_every_id_once(docs):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, end_id=2, size=64).collect()
    windows, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        windows[r["sequence_id"]].append(r)
        pieces[r["doc_id"]].append(r)
    for window in windows.values():
        window.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in window] == [0, *np.cumsum([r["length"] for r in window])[:-1].tolist()]
        assert sum(r["length"] for r in window) <= 64
    short = sum(sum(r["length"] for r in w) < 64 for w in windows.values())
    assert short <= docs.rdd.getNumPartitions()   # at most one padded window a task
    for i, _, ids in library_ids(docs, "word_bpe_49k.json", end=[2]):
        own = sorted(pieces[i], key=lambda r: r["start"])
        if i != 7_001:
            assert b"".join(r["ids"] for r in own) == ids.tobytes()
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    sums = packing.pack_documents(docs, path, end_id=2, size=64, checksum=True).collect()
    assert Counter(r["ids_crc32"] for r in sums) == Counter(zlib.crc32(r["ids"]) for r in rows)


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    path = tokenizer_path("byte_bpe_50k.json")
    assert token_counts.count_tokens(none, path).count() == 0
    assert bpe_codec.encode_documents(none, path).count() == 0
    assert packing.pack_documents(none, path, end_id=2).count() == 0
    id_files.write_id_files(none, path, scratch + "/none", end_id=2)
    assert id_files.read_id_files(spark, scratch + "/none").count() == 0


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_path("x.json") == os.path.join(os.environ["TOKENIZER_DIR"], "x.json")
    assert tokenizer_path("x.json", "/a") == "/a/x.json"
