"""Byte-level BPE tokenisation that looks up whole pre-tokens.

Byte-level BPE first splits a text into pre-tokens (words with their leading
space, numbers, punctuation, white space) and merges bytes only inside them.
Texts repeat few pre-tokens very often, so a bounded lookup table answers most
of them and the tokenizer library merges only the rest. Results equal the
library's own encoding of the whole text.
"""

from __future__ import annotations

import functools
import json
import sys
from collections.abc import Callable
from itertools import chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from geomarts.llm.words import SpanHasher

_OTHER, _LETTER, _NUMBER, _SPACE = 0, 1, 2, 3
_TABLE_BITS = 20
_POOL_LIMIT = 1 << 23
_COUNT_BITS = 24
_COUNT_MASK = (1 << _COUNT_BITS) - 1


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every Unicode code point: letter, number, white space or other."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for code, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            table[np.frombuffer(run[0].encode("utf-32-le"), dtype=np.uint32)] = code
    return table


def pretoken_starts(points: np.ndarray) -> np.ndarray:
    """Offsets at which the pre-tokens of a text begin; ``points`` holds its code points.

    White space before a word gives its last character away: a plain space joins
    the word, any other character stands alone. An apostrophe ending such as
    's or 'll directly after a word is a pre-token of its own.
    """
    n = len(points)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    kind = character_classes()[points]
    space = kind == _SPACE
    start = np.ones(n, dtype=bool)
    start[1:] = (kind[1:] != kind[:-1]) & ~((points[:-1] == 0x20) & ~space[1:])
    start[:-1] |= space[:-1] & ~space[1:]
    marks = np.flatnonzero(points[:-1] == 0x27)
    if len(marks):
        before = np.where(marks > 0, marks - 1, 0)
        free = (marks == 0) | ((kind[before] != _OTHER) & (points[before] != 0x20))
        marks = marks[free & (kind[marks + 1] == _LETTER)]
        one = points[marks + 1]
        two = np.where(marks + 2 < n, points[np.minimum(marks + 2, n - 1)], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(marks), dtype=bool)
        for first, second in ("re", "ve", "ll"):
            long |= (one == ord(first)) & (two == ord(second))
        for found, length in ((marks[short], 2), (marks[long], 3)):
            start[found + 1] = False
            after = found + length
            after = after[after < n]
            start[after[kind[after] == _LETTER]] = True
    return np.flatnonzero(start)


def whole_tokens(tokenizer: Tokenizer) -> list[tuple[str, int]]:
    """Vocabulary strings proved to encode alone as exactly their own single token."""
    special = tokenizer.get_added_tokens_decoder()
    ids = [i for i in tokenizer.get_vocab().values() if i not in special]
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    codes = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [(text, i) for text, i, code in zip(texts, ids, codes) if code.ids == [i]]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def token_bytes(token: str) -> bytes:
    """The bytes that a byte-level vocabulary string stands for.

    Printable Latin-1 characters stand for their own byte; the other bytes, in order,
    are written as the characters from U+0100 on.
    """
    return bytes(_BYTE_OF[c] for c in token)


_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


def merger(path: str, library: Tokenizer) -> Callable[[str], list[int]]:
    """A function from one pre-token to its ids.

    Where the file numbers its tokens in the order of their merges, ids alone say which
    pair merges first, and the faster rank-based library gives the same ids.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged) or merged[:1] != [256]:
        return lambda pretoken: library.encode(pretoken, add_special_tokens=False).ids
    special = library.get_added_tokens_decoder()
    ranks = {token_bytes(token): i for token, i in vocabulary.items() if i not in special}
    return tiktoken.Encoding("pretoken", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class PretokenEncoder:
    """Token ids and counts of texts through a table of known pre-tokens.

    The table starts with the vocabulary strings that are one token by proof. Other
    pre-tokens are merged when they are met and kept until another one needs their slot
    or the pool of ids is full, so memory is bounded.
    """

    def __init__(self, path: str) -> None:
        library = Tokenizer.from_file(path)
        self._merge = merger(path, library)
        self._special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self._split = regex.compile("|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) or r"(?!)")
        proved = whole_tokens(library)
        ends = np.cumsum([len(text) for text, _ in proved])
        starts = np.append(0, ends[:-1])
        self._proved_keys = SpanHasher(code_points("".join(text for text, _ in proved)))(starts, ends)
        self._proved_ids = np.array([i for _, i in proved], dtype=np.uint32)
        self._reset()

    def _reset(self) -> None:
        self._keys = np.zeros(1 << _TABLE_BITS, dtype=np.uint64)
        # Where the ids of a key begin in the pool, and in the low bits how many they are.
        self._place = np.zeros(1 << _TABLE_BITS, dtype=np.int64)
        self._pool = np.zeros(_POOL_LIMIT, dtype=np.uint32)
        self._used = 0
        self._store(self._proved_keys, self._proved_ids, np.ones(len(self._proved_ids), dtype=np.int64))

    def _store(self, keys: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        if self._used + len(ids) <= _POOL_LIMIT:
            first = self._used + np.cumsum(count) - count
            slot = keys >> np.uint64(64 - _TABLE_BITS)
            self._keys[slot] = keys
            self._place[slot] = (first << _COUNT_BITS) | count
            self._pool[self._used : self._used + len(ids)] = ids
            self._used += len(ids)

    def _plain(self, text: str, want_ids: bool) -> tuple[int, list[np.ndarray]]:
        points = code_points(text)
        starts = pretoken_starts(points)
        if not len(starts):
            return 0, []
        ends = np.append(starts[1:], len(points))
        keys = SpanHasher(points)(starts, ends)
        slot = keys >> np.uint64(64 - _TABLE_BITS)
        place = self._place[slot]
        count = place & _COUNT_MASK
        known = self._keys[slot] == keys
        missing = np.flatnonzero(~known)
        merge = self._merge
        codes = [merge(text[a:b]) for a, b in zip(starts[missing].tolist(), ends[missing].tolist())]
        count[missing] = new_count = np.fromiter(map(len, codes), dtype=np.int64, count=len(codes))
        ids = np.fromiter(chain.from_iterable(codes), dtype=np.uint32, count=int(new_count.sum()))
        total = int(count.sum())
        result = []
        if want_ids:
            old_count = count[known]
            shift = np.repeat((place[known] >> _COUNT_BITS) - (np.cumsum(old_count) - old_count), old_count)
            found = self._pool[shift + np.arange(len(shift))]
            if len(missing):
                looked_up = np.repeat(known, count)
                result = [np.empty(total, dtype=np.uint32)]
                result[0][looked_up], result[0][~looked_up] = found, ids
            else:
                result = [found]
        if len(missing):
            if self._used + len(ids) > _POOL_LIMIT:
                self._reset()
            self._store(keys[missing], ids, new_count)
        return total, result

    def _parts(self, text: str, want_ids: bool) -> tuple[int, list[np.ndarray]]:
        total, found, at = 0, [], 0
        for mark in self._split.finditer(text):
            n, ids = self._plain(text[at : mark.start()], want_ids)
            total, at = total + n + 1, mark.end()
            found += [*ids, np.array([self._special[mark[0]]], dtype=np.uint32)]
        n, ids = self._plain(text[at:] if at else text, want_ids)
        return total + n, found + ids

    def count(self, text: str) -> int:
        """Number of tokens of a text."""
        return self._parts(text, False)[0]

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit integers."""
        parts = self._parts(text, True)[1]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PretokenEncoder:
    """The encoder of a tokenizer file, kept by each Python worker."""
    return PretokenEncoder(path)
