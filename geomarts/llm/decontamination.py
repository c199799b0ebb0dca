"""Benchmark items that leaked into training documents.

Test items form a BM25 inverted index with the largest impact of every term in each block
of items. Every passage of every document is a query against it. A block is scored only
where its upper bound reaches the threshold, so ordinary prose is dismissed by a few
additions. Retrieved items are verified by the overlap of their question and their answer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.components import stored
from geomarts.llm.words import NOT_ALPHANUMERIC, HashTable, map_rows, shingle_hashes, word_hashes

_LANES = 16
_SHINGLE = 3
_NONE = np.zeros(0, dtype=np.uint64)


@dataclass
class ItemIndex:
    """Impacts are scaled so that an item scores 1 against itself."""

    terms: HashTable
    block_max: np.ndarray
    rows: list[np.ndarray]
    impacts: list[np.ndarray]
    ids: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]
    span: int


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower().encode(), NOT_ALPHANUMERIC)


def question_and_answer(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word shingles of an item's question and of its answer, which is its last sentence or line.

    Shingles across the border count for the answer, so that short answers have some.
    """
    ends = [m.end() for m in regex.finditer(r"[.?!:]\s+|\n", text.rstrip())]
    border = max(len(_words(text[: ends[-1]])) - _SHINGLE + 1, 0) if ends else 0
    shingles = shingle_hashes(_words(text), _SHINGLE)
    return np.unique(shingles[:border]), np.unique(shingles[border:])


@dataclass
class ItemStatistics:
    """How many items there are, their mean length in words, and in how many of them each of some terms occurs."""

    items: int
    mean_length: float
    terms: np.ndarray
    frequency: np.ndarray


def index_items(items: list[tuple[int, str]], known: ItemStatistics, k1: float = 1.2, b: float = 0.75) -> ItemIndex:
    """Index some of the items by the statistics of all, so that scores don't depend on how items are divided."""
    words = [_words(text) for _, text in items]
    items, words = [i for i, w in zip(items, words) if len(w) >= _SHINGLE], [w for w in words if len(w) >= _SHINGLE]
    # Items that share their commonest word, mostly of one language, share a block: its bounds stay low.
    terms, term, uses = np.unique(np.concatenate([*words, _NONE]), return_inverse=True, return_counts=True)
    commonest = [int(own[np.argmax(uses[own])]) for own in np.split(term, np.cumsum([len(w) for w in words])[:-1]) if len(own)]
    order = sorted(range(len(items)), key=lambda i: (commonest[i], len(words[i]), i))
    items, words = [items[i] for i in order], [words[i] for i in order]
    terms, term = np.unique(np.concatenate([*words, _NONE]), return_inverse=True)
    owner = np.repeat(np.arange(len(items)), [len(w) for w in words])
    pair, tf = np.unique(owner * len(terms) + term, return_counts=True)
    owner, term = pair // max(len(terms), 1), pair % max(len(terms), 1)
    length = np.array([len(w) for w in words], dtype=float)
    df = known.frequency[np.searchsorted(known.terms, terms)]
    idf = np.log(1 + (known.items - df + 0.5) / (df + 0.5))
    impact = idf[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length[owner] / max(known.mean_length, 1.0)))
    impact /= np.maximum(np.bincount(owner, weights=impact, minlength=len(items))[owner], 1e-12)
    blocks = -(-len(items) // _LANES)
    block_max = np.zeros((len(terms), blocks), dtype=np.float32)
    np.maximum.at(block_max, (term, owner // _LANES), impact)
    rows, impacts = [], []
    for block in range(blocks):
        own = owner // _LANES == block
        present = np.unique(term[own])
        weights = np.zeros((len(present) + 1, _LANES), dtype=np.float32)
        weights[np.searchsorted(present, term[own]), owner[own] % _LANES] = impact[own]
        row = np.full(len(terms), len(present), dtype=np.int32)  # the last row has no impact
        row[present] = np.arange(len(present))
        rows.append(row)
        impacts.append(weights)
    parts = [question_and_answer(text) for _, text in items]
    return ItemIndex(HashTable(terms), block_max, rows, impacts, np.array([i for i, _ in items]), parts, int(max(length, default=1)))


def _share(part: np.ndarray, passage: np.ndarray) -> float:
    return float(np.isin(part, passage).mean()) if len(part) else 1.0


def leaks(index: ItemIndex, text: str, threshold: float, overlap: float) -> list[tuple[int, float, float, float, int]]:
    """Verified items of one text: id, best BM25 score, question and answer overlap, first word of the passage."""
    words = _words(text)
    term = index.terms.find(words)
    at = np.flatnonzero(term >= 0)
    if not len(at):
        return []
    # Passages overlap by half and are twice as long as the longest item, so each item lies whole in one.
    segment = at // index.span
    n = len(index.block_max)
    key = np.sort(np.concatenate([segment * n, np.maximum(segment - 1, 0) * n]) + np.tile(term[at], 2))
    key = key[np.append(True, key[1:] != key[:-1])]
    passage, term = key // n, key % n
    starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    bound = np.add.reduceat(index.block_max[term], starts, axis=0)
    ends = np.append(starts[1:], len(term))
    found: dict[int, tuple[float, float, float, int]] = {}
    for i, block in np.argwhere(bound >= threshold).tolist():
        place = index.rows[block][term[starts[i] : ends[i]]]
        score = index.impacts[block][place].sum(axis=0)
        if score.max() < threshold:
            continue
        first = int(passage[starts[i]]) * index.span
        for lane in np.flatnonzero(score >= threshold):
            item = block * _LANES + int(lane)
            shingles = shingle_hashes(words[first : first + 2 * index.span], _SHINGLE)
            shares = [_share(part, shingles) for part in index.parts[item]]
            if min(shares) >= overlap:
                found[item] = max(found.get(item, (0.0,)), (float(score[lane]), *shares, first))
    return [(int(index.ids[i]), *v) for i, v in sorted(found.items())]


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.5, items_per_index: int = 2_000) -> DataFrame:
    """Every benchmark item found in a document, one row for each pair.

    Returns ``doc_id, item_id, score, question_overlap, answer_overlap, first_word``. All
    passages whose BM25 score reaches ``threshold`` of the item's score against itself are
    retrieved, and kept if ``overlap`` of the three-word shingles of both the question and
    the answer occur. Items are indexed in parts of about ``items_per_index``, so the index
    an executor holds is bounded for any benchmark; word frequencies are those of all items. Items and documents that are null,
    empty or under three words match nothing; repeated documents each get their rows, and
    further columns are ignored.
    """
    slim = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL").distinct()
    parts = max(1, -(-slim.count() // items_per_index))
    slim = slim.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def counted(rows):
        for part, text in rows:
            words = _words(text)
            if len(words) >= _SHINGLE:
                yield part, len(words), np.unique(words).view(np.int64).tolist()

    terms = stored(map_rows(slim.select("part", "text"), counted, "part long, words long, terms array<long>"), "item-terms")
    total = terms.agg(F.count("*").alias("items"), F.avg("words").alias("mean")).first()
    each = terms.select("part", F.explode("terms").alias("term"))
    frequency = each.groupBy("term").agg(F.count("*").alias("n"))

    def against(part: int) -> DataFrame:
        own = slim.where(F.col("part") == part).select("item_id", "text").orderBy("item_id", "text").collect()
        found = each.where(F.col("part") == part).select("term").distinct().join(frequency, "term").toPandas()
        hashes = found["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        known = ItemStatistics(total["items"], total["mean"] or 1.0, hashes[order], found["n"].to_numpy(np.int64)[order])
        shared = docs.sparkSession.sparkContext.broadcast(index_items([tuple(r) for r in own], known))

        def rows(documents):
            index = shared.value
            for doc_id, text in documents:
                for leak in leaks(index, text or "", threshold, overlap) if len(index.ids) else ():
                    yield doc_id, *leak

        return map_rows(texts, rows, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long")

    return reduce(DataFrame.unionByName, map(against, range(parts)))
