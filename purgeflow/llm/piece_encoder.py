"""Token ids of whole texts, from the ids of their space-separated pieces.

A space before a non-space character always starts a new word for the byte-level
and the word-level tokenizers, so a text's ids are those of its pieces in a row.
Pieces repeat far more often than texts: Arrow numbers the distinct ones of a batch,
each worker keeps the ids of those it has met, and only new ones go to the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Pieces a worker remembers (about 200 bytes each), those it met last.
MAX_PIECES = 500_000

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")   # Spark's tasks fill the cores

# For Arrow, which doesn't count all white space as \s.
_RUN_OF_SPACES = " (?:[\t-\r\x1c-\x20\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|$)"
_WORD_START = re.compile(r" (?=[^\s\u180e])")
_MARKS = ".,;:!?*$%&#|"


class PieceEncoder:
    """Encode texts piece by piece; ``encode_new`` gives the ids of pieces not met before.

    Ids are little-endian unsigned 32-bit integers. A piece after a space is known by
    its text without that space, so it never begins with one; a piece that no space
    comes before, such as a text's first, is known by its text behind a space.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], fold_ascii: bool = False, most: int = MAX_PIECES):
        self.encode_new = encode_new
        self.fold_ascii = fold_ascii
        self.most = most
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _parts(self, piece: str) -> list[str]:
        """Cut a piece at line ends and before closing marks, so that a word is encoded once with and without them."""
        lead, word = (" ", piece[1:]) if piece[:1] == " " else ("", piece)
        lines = word.split("\n")
        if len(lines) > 1 and (word.split() != lines or "\u180e" in word):
            return [piece]
        if len(lines) == 1 and word.isalpha():
            return [lead + word.lower() if self.fold_ascii and word.isascii() else piece]
        out = []
        for line in lines:
            if out:
                out.append(" \n")
                lead = " "
            if self.fold_ascii and line.isascii() and "<" not in line:
                line = line.lower()
            stem = line.rstrip(_MARKS)
            if stem and len(stem) < len(line) and stem[-1].isalpha():
                out += [lead + stem, " " + line[len(stem):]]
            else:
                out.append(lead + line)
        return out

    def _learn(self, new: list[str]) -> None:
        known, cut, needed = self.known, {}, set()
        marked, stems, ends = [], [], []
        for p in new:
            if p.isalpha() and not self.fold_ascii:
                needed.add(p)
                continue
            word = p.rstrip(_MARKS)
            if not word.isalpha():
                cut[p] = self._parts(p)
                continue
            # Most new pieces are plain words, some with closing marks.
            marks = p[len(word):]
            if self.fold_ascii and word.isascii():
                word = word.lower()
            if word not in known:
                needed.add(word)
            if marks or word != p:
                marked.append(p)
                stems.append(word)
                ends.append(" " + marks)
        known[" "] = b""
        needed.update(set(ends) - known.keys())
        needed.update(p for own in cut.values() for p in own if p not in known)
        plain = list(needed)
        known.update(zip(plain, self.encode_new([p[1:] if p[:1] == " " else " " + p for p in plain])))
        for p, word, marks in zip(marked, stems, ends):
            known[p] = known[word] + known[marks]
        for p, own in cut.items():
            if p not in needed:
                known[p] = b"".join([known[x] for x in own])

    def encode_flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if not texts:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        rows = pa.array(texts, pa.string())
        spaced = np.flatnonzero(pc.match_substring_regex(rows, _RUN_OF_SPACES))
        split = pc.split_pattern(rows, " ")
        if len(spaced):
            order = np.arange(len(texts))
            order[spaced] = len(texts) + np.arange(len(spaced))
            split = pa.concat_arrays([split, pa.array([_WORD_START.split(texts[i]) for i in spaced], split.type)]).take(pa.array(order))
        pieces, at = split.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        coded = pieces.dictionary_encode()
        keys = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        which = coded.indices.to_numpy().astype(np.int64)
        which[at[:-1]] = len(keys) + np.arange(len(texts))
        keys += [" " + first for first in pieces.take(pa.array(at[:-1])).to_pylist()]

        if len(self.known) > self.most // 2:
            self.earlier, self.known = self.known, {}
        ids = list(map(self.known.get, keys))
        missing = [i for i, x in enumerate(ids) if x is None]
        new = []
        for k in [keys[i] for i in missing]:
            if k in self.earlier:
                self.known[k] = self.earlier[k]
            else:
                new.append(k)
        if new:
            self._learn(new)
        for i in missing:
            ids[i] = self.known[keys[i]]
        # Arrow puts the ids of all pieces in a row.
        _, ends, data = pa.array(ids, pa.large_binary()).take(pa.array(which)).buffers()
        ends = np.frombuffer(ends, np.int64)[at] // 4
        return np.frombuffer(data or b"", "<u4", int(ends[-1])), np.diff(ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        ids, lengths = self.encode_flat(texts)
        data, ends = ids.tobytes(), 4 * np.cumsum(lengths)
        return [data[a:b] for a, b in zip((ends - 4 * lengths).tolist(), ends.tolist())]


def _cut(data: np.ndarray, ends: np.ndarray, skip: int) -> list[bytes]:
    """The runs of ids that stop before ``ends``, each followed by ``skip`` ids that belong to none."""
    raw, starts = data.tobytes(), [0, *(4 * (ends[:-1] + skip)).tolist()]
    return [raw[a:b] for a, b in zip(starts, (4 * ends).tolist())]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves; the others, in order, for the characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _word_tokenizer(tokenizer: Tokenizer, spec: dict) -> Tokenizer | None:
    """The same model for plain words in byte-level spelling, one a line: it needn't look for words.

    None if the tokenizer may change or cut words.
    """
    before = spec.get("pre_tokenizer") or {}
    if before.get("type") != "ByteLevel" or before["add_prefix_space"] or spec.get("normalizer") or \
            any(t["content"].strip().isalpha() for t in spec["added_tokens"]):
        return None
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
    return plain


def _library_encoder(path: str, spec: dict) -> Callable[[list[str]], list[bytes]]:
    """New pieces by the tokenizers library, many to a call.

    Plain words are told apart by the ends of words in their ids or, in a vocabulary
    without these, by the space that each begins with; all other pieces by a special token.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    mark = next(t for t in tokenizer.get_added_tokens_decoder().values() if t.special and not (t.lstrip or t.rstrip))
    mark_id = tokenizer.token_to_id(mark.content)
    suffix = tokenizer.model.end_of_word_suffix
    edge = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        edge[i] = token.endswith(suffix) if suffix else token[:1] == "\u0120"   # a space in byte-level spelling
    of_words = None if suffix else _word_tokenizer(tokenizer, spec)
    spelling = {b: c for c, b in byte_characters().items() if b != ord("\n")}
    letters: dict[str, bool] = {}   # whether the library, too, holds a character to be a letter

    def joined(by: str, pieces: list[str], where: list[int], cut: Callable[[np.ndarray], list[bytes]], out: list,
               using: Tokenizer = tokenizer) -> list[int]:
        """Encode pieces in groups; returns those of groups that did not come apart into as many."""
        groups, failed = [where[i:i + 400] for i in range(0, len(where), 400)], []
        texts = [by.join([pieces[i] for i in g]) for g in groups]
        if using is not tokenizer:
            texts = [t.encode().decode("latin-1").translate(spelling) for t in texts]
        for g, e in zip(groups, using.encode_batch_fast(texts, add_special_tokens=False)):
            found = cut(np.array(e.ids, "<u4"))
            if len(found) != len(g):
                failed += g
                continue
            for i, ids in zip(g, found):
                out[i] = ids
        return failed

    def at_suffixes(ids: np.ndarray) -> list[bytes]:
        return _cut(ids, np.flatnonzero(edge[ids]) + 1, 0)

    def at_spaces(ids: np.ndarray) -> list[bytes]:
        return _cut(ids, np.append(np.flatnonzero(edge[ids])[1:], len(ids)), 0)

    def at_marks(ids: np.ndarray) -> list[bytes]:
        return _cut(ids, np.append(np.flatnonzero(ids == mark_id), len(ids)), 1)

    def odd_letters(words: list[str]) -> set[str]:
        used = set("".join(words)) - {" "}
        for c in used - letters.keys():
            letters[c] = len(tokenizer.pre_tokenizer.pre_tokenize_str(f"a{c}a")) == 1
        return {c for c in used if not letters[c]}

    def encode(pieces: list[str]) -> list[bytes]:
        out: list = [None] * len(pieces)
        words, alone, rest = [], [], []
        for i, p in enumerate(pieces):
            (words if p[1:].isalpha() and p[0] == " " or suffix and p.isalpha() else alone if "<" in p else rest).append(i)
        if suffix:
            rest += joined(" ", pieces, words, at_suffixes, out)
        elif of_words:
            odd = odd_letters([pieces[i] for i in words])
            if odd:
                rest += [i for i in words if not odd.isdisjoint(pieces[i])]
                words = [i for i in words if odd.isdisjoint(pieces[i])]
            rest += joined("\n", pieces, words, at_spaces, out, of_words)
        else:
            rest += words
        alone += joined(mark.content, pieces, rest, at_marks, out)
        for i, e in zip(alone, tokenizer.encode_batch([pieces[i] for i in alone], add_special_tokens=False)):
            out[i] = np.array(e.ids, "<u4").tobytes()
        return out

    return encode


_ENCODERS: dict[tuple[str, int], PieceEncoder] = {}


def library_encoder(path: str, most: int = MAX_PIECES) -> PieceEncoder:
    """This worker's encoder for a tokenizer file, remembering ``most`` pieces; it stays between tasks."""
    if (path, most) not in _ENCODERS:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        lower = any(n["type"] == "Lowercase" for n in (spec.get("normalizer") or {}).get("normalizers", []))
        _ENCODERS[path, most] = PieceEncoder(_library_encoder(path, spec), fold_ascii=lower, most=most)
    return _ENCODERS[path, most]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file by name, in ``folder`` or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
