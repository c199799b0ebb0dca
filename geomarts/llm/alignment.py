"""Alignment of two tokenisations of the same texts.

Token ids of one model can be carried over to another only where both cut a text at the
same byte. Texts are mostly long stretches in which one token of the first tokenizer meets
one of the second, so the lists of token ends agree at a constant index shift. These
stretches are jumped in growing steps; only where the lists part are tokens compared one by
one, which gives the shift of the next stretch.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geomarts.llm.components import stored
from geomarts.llm.pretokens import PretokenEncoder, token_bytes
from geomarts.llm.words import map_arrays, map_rows

_CHUNK = 1 << 20
_STRETCH = 1 << 16


class PlainTextEncoder(PretokenEncoder):
    """Byte-level BPE for which the strings of special tokens are ordinary text."""

    def ids(self, text: str) -> np.ndarray:
        parts = self._plain(text, True)[1]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)


def byte_level_bytes(path: str) -> list[bytes]:
    """The bytes of every token id of a byte-level vocabulary."""
    library = Tokenizer.from_file(path)
    special = library.get_added_tokens_decoder()
    tokens = map(library.id_to_token, range(library.get_vocab_size()))
    return [token.encode() if i in special else token_bytes(token) for i, token in enumerate(tokens)]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece id; pieces write a space as U+2581 and a lone byte as ``<0xHH>``."""
    return [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]


def shared_ends(a: Sequence[int], b: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes at which two rising lists hold the same value; both lists end with the same one."""
    runs, i, j, n = [], 0, 0, len(a)
    while i < n:
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        first, shift, step = i, j - i, 1
        i += 1
        while i < n and a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
            step *= 2
        while step > 1:
            step //= 2
            if a[i : i + step] == b[i + shift : i + shift + step]:
                i += step
        i = min(i, n)
        j = i + shift
        runs.append((first, shift, i - first))
    first, shift, length = np.array(runs, dtype=np.int64).reshape(-1, 3).T
    in_a = np.arange(int(length.sum())) + np.repeat(first - (np.cumsum(length) - length), length)
    return in_a, in_a + np.repeat(shift, length)


class TokenPair:
    """A byte-level BPE tokenizer (A) and a sentence piece model (B) with the bytes of their tokens."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self._a = PlainTextEncoder(path_a)
        self._b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self._bytes = byte_level_bytes(path_a), piece_bytes(self._b)
        self._lengths = [np.array([len(t) for t in side], dtype=np.int64) for side in self._bytes]
        self.size_a, self.size_b = map(len, self._bytes)
        # Every id with the sign that follows it inside a group and at the end of its side of the group.
        ids_a, ids_b = range(self.size_a), range(self.size_b)
        self._written = np.array(
            [b"%d," % i for i in ids_a] + [b"%d|" % i for i in ids_a] + [b"%d," % i for i in ids_b] + [b"%d;" % i for i in ids_b]
        )

    def align(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids by A and by B, and the index of the last token of each group on either side.

        A text that one of the tokenizers does not keep byte by byte has no tokens.
        """
        none = np.zeros(0, dtype=np.int64)
        if not text:
            return none, none, none, none
        ids = self._a.ids(f" {text}").astype(np.int64), np.array(self._b.encode(text), dtype=np.int64)
        wanted = f" {text}".encode()
        ends = [np.cumsum(lengths[own]) for lengths, own in zip(self._lengths, ids)]
        if not all(self._writes(wanted, *side) for side in zip(self._bytes, ids, ends)):
            return none, none, none, none
        return *ids, *shared_ends(*(array("q", e.tobytes()) for e in ends))

    def _writes(self, wanted: bytes, tokens: list[bytes], ids: np.ndarray, ends: np.ndarray) -> bool:
        """Whether the bytes of the tokens are those of the text, compared in stretches to save memory."""
        if ends[-1] != len(wanted):
            return False
        done = 0
        for first in range(0, len(ids), _STRETCH):
            part = b"".join(map(tokens.__getitem__, ids[first : first + _STRETCH].tolist()))
            if wanted[done : done + len(part)] != part:
                return False
            done += len(part)
        return True

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
        """Groups as text, such as ``5,6|7;8|9,10``: ids by A, a bar, ids by B."""
        if not len(last_a):
            return b""
        code_a, code_b = a.copy(), b + 2 * self.size_a
        code_a[last_a] += self.size_a
        code_b[last_b] += self.size_b
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)] = code_a
        order[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = code_b
        return self._written[order].tobytes().translate(None, b"\0")[:-1]


@functools.lru_cache(maxsize=2)
def token_pair(path_a: str, path_b: str) -> TokenPair:
    """Both tokenizers, kept by each Python worker."""
    return TokenPair(path_a, path_b)


def align_tokens(docs: DataFrame, path_a: str, path_b: str, keep_groups: bool = False) -> DataFrame:
    """Aligned groups of every whole text under two tokenizers, one row for each row of ``docs``.

    Returns ``doc_id, n_a, n_b, n_groups, groups_sha256, links`` and, with ``keep_groups``, the
    ``groups`` themselves as written by ``TokenPair.groups``. ``links`` holds, for each pair of
    tokens that end at the same byte, id by A times the size of B plus id by B, as
    little-endian unsigned 64-bit integers. Null and empty texts, and texts that a tokenizer
    changes, have no tokens. Null ids and repeated rows stay; other columns are ignored.
    """

    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        pair = token_pair(path_a, path_b)
        for doc_id, text in documents:
            a, b, last_a, last_b = pair.align(text)
            groups = pair.groups(a, b, last_a, last_b)
            links = (a[last_a] * pair.size_b + b[last_b]).astype("<u8")
            digest = hashlib.sha256(groups).hexdigest() if groups else ""
            yield doc_id, len(a), len(b), len(last_a), digest, links.tobytes(), *([groups.decode()] if keep_groups else [])

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        rows,
        "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary" + (", groups string" if keep_groups else ""),
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``link, n``."""

    def rows(texts: Iterable[tuple]) -> Iterator[list[np.ndarray]]:
        links, counts, size = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, place = np.unique(np.concatenate(links), return_inverse=True)
            return found, np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)

        for (own,) in texts:
            links.append(np.frombuffer(own, dtype="<u8").astype(np.int64))
            counts.append(np.ones(len(links[-1]), dtype=np.int64))
            size += len(links[-1])
            if size >= _CHUNK:
                links, counts = [[side] for side in merged()]
                size = 0
        if links:
            yield list(merged())

    return map_arrays(aligned.select("links"), rows, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def score_links(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Groups of every text, and how well their links agree with those of all texts.

    Adds to the columns of ``align_tokens``, which are stored once: ``n_links``; ``n_best``, the
    links whose id by A is the one most often linked with their id by B, ties included; and
    ``count_sum``, the sum over the links of how often their pair of ids is linked anywhere.
    Of two tokens that end at the same byte, the shorter is the end of the longer. So there
    are fewer pairs than twice the bytes of both vocabularies, however many texts there are,
    and their counts can go to every executor.
    """
    aligned = stored(align_tokens(docs, path_a, path_b), "aligned")
    size_b = token_pair(path_a, path_b).size_b
    found = count_links(aligned).toPandas().sort_values("link")
    links, counts = found["link"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    highest = np.zeros(size_b, dtype=np.int64)
    np.maximum.at(highest, links % size_b, counts)
    shared = docs.sparkSession.sparkContext.broadcast((links, counts, counts == highest[links % size_b]))

    def rows(texts: Iterable[tuple]) -> Iterator[tuple]:
        links, counts, best = shared.value
        for *kept, own in texts:
            place = np.searchsorted(links, np.frombuffer(own, dtype="<u8").astype(np.int64))
            yield *kept, len(place), int(best[place].sum()), int(counts[place].sum())

    return map_rows(
        aligned.select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"),
        rows,
        "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long",
    )
