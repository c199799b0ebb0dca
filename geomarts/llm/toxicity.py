"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over all words of the examples and their first five bytes, which
stand in for stems, so an inflected insult still matches. Words found mostly in toxic
examples weigh more. The most similar examples by exact cosine vote, weighted by similarity,
and are returned as evidence. The examples sit in a block-max inverted index: the posting
lists know the largest impact in each block of examples, and where not even that can lift a
block among the nearest, its postings are skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.words import NOT_ALPHANUMERIC, HashTable, SpanHasher, map_rows, word_spans

_LANES = 256
_BEGINNING = 5
# Terms in more than one of so many examples have a full row of impacts in place of a list.
_COMMON = 16
_BATCH = 64
_WHOLE_WORD = np.uint64(0xA5A5A5A5A5A5A5A5)
# Weight of a word that says nothing about toxicity, and of how many such words the data must speak against.
_NEUTRAL = 0.01
_DOUBT = 20
# Squared similarity at which the neighbours count as much as the rate among texts without telling words.
_WEAK = 0.1


def word_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the words of a text and of their beginnings, each with its count."""
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    starts, ends = word_spans(data, NOT_ALPHANUMERIC)
    hashed = SpanHasher(data)
    long = starts[ends - starts >= _BEGINNING]
    return np.unique(np.concatenate([hashed(starts, ends) ^ _WHOLE_WORD, hashed(long, long + _BEGINNING)]), return_counts=True)


def text_key(text: str) -> int:
    """A 64-bit hash that tells whether an example has exactly the same text."""
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of several stretches, one after the other."""
    return np.repeat(start - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))


@dataclass
class Examples:
    """Labelled examples in blocks.

    The list of term t is made of the entries ``entry_of[t]`` to ``entry_of[t + 1]``, one for each
    block that has the term, with its largest impact. The postings of entry e, examples and
    impacts, are those from ``posting_of[e]`` to ``posting_of[e + 1]``. Common terms have no list:
    theirs is row ``row[t]`` of ``common``, all others have -1 there.
    """

    terms: HashTable
    weight: np.ndarray
    row: np.ndarray
    common: np.ndarray
    entry_of: np.ndarray
    entry_block: np.ndarray
    entry_max: np.ndarray
    posting_of: np.ndarray
    example: np.ndarray
    impact: np.ndarray
    ids: list[int | None]
    keys: np.ndarray
    labels: np.ndarray
    otherwise: float

    def vector(self, hashes: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Known terms and their weights in a vector of length 1."""
        found = self.terms.find(hashes)
        weight = (1 + np.log(count[found >= 0])) * self.weight[found[found >= 0]]
        return found[found >= 0], weight / max(np.sqrt((weight * weight).sum()), 1e-12)

    def from_common(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the common terms add to the similarity of each vector with each example."""
        queries = np.zeros((len(vectors), len(self.common)), dtype=np.float32)
        for query, (term, weight) in zip(queries, vectors):
            row = self.row[term]
            query[row[row >= 0]] = weight[row >= 0]
        return queries @ self.common

    def nearest(self, term: np.ndarray, weight: np.ndarray, similarity: np.ndarray, k: int, key: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The k most similar examples (fewer if similarity is 0), most similar first; none with the text ``key``.

        ``similarity`` is the row of ``from_common`` for this vector.
        """
        listed = self.row[term] < 0
        term, weight = term[listed], weight[listed]
        count = self.entry_of[term + 1] - self.entry_of[term]
        entry, weight = _spread(self.entry_of[term], count), np.repeat(weight, count)
        block = self.entry_block[entry]
        # Lists only add, so what the common terms give the k-th example is a mark that the nearest must reach.
        other = np.zeros(similarity.shape, dtype=bool) if key is None else self.keys == key
        similarity[other] = 0
        mark = np.partition(similarity, -k)[-k] if len(similarity) >= k else 0.0
        bound = similarity.reshape(-1, _LANES).max(axis=1) + np.bincount(block, weights=self.entry_max[entry] * weight, minlength=len(similarity) // _LANES)
        own = bound[block] >= mark - 1e-6
        entry, weight = entry[own], weight[own]
        size = self.posting_of[entry + 1] - self.posting_of[entry]
        at = _spread(self.posting_of[entry], size)
        similarity = similarity + np.bincount(self.example[at], weights=self.impact[at] * np.repeat(weight, size), minlength=len(similarity))
        similarity[other] = 0
        likely = np.flatnonzero(similarity >= max(np.partition(similarity, -k)[-k] if len(similarity) >= k else 0.0, 1e-6))
        best = likely[np.lexsort((likely, -similarity[likely]))[:k]]
        return best, similarity[best]

    def score(self, texts: list[str], k: int) -> Iterator[tuple[float, list[tuple[int | None, float, int]]]]:
        """Score and evidence of each text; texts share one pass over the common terms."""
        vectors = [self.vector(*word_features(text)) for text in texts]
        for text, vector, similarity in zip(texts, vectors, self.from_common(vectors)):
            where, similarity = self.nearest(*vector, similarity, k, text_key(text))
            votes = similarity**2
            score = (float(votes @ self.labels[where]) + _WEAK * self.otherwise) / (float(votes.sum()) + _WEAK)
            yield score, [(self.ids[i], float(s), int(self.labels[i])) for i, s in zip(where[:3], similarity[:3])]


def index_examples(rows: list[tuple[int | None, int, int, np.ndarray, np.ndarray]]) -> Examples:
    """Index examples given as id, label, text key, and the hashes and counts of ``word_features``."""
    n, toxic = len(rows), float(sum(r[1] for r in rows))
    prior = (toxic + 0.5) / (n + 1)
    none = np.zeros(0, dtype=np.uint64)
    hashes, term = np.unique(np.concatenate([none, *(r[3] for r in rows)]), return_inverse=True)
    frequency = np.bincount(term, minlength=len(hashes))
    # Examples that share their commonest word, mostly of one language, share blocks, which keeps the bounds low.
    own = np.split(term, np.cumsum([len(r[3]) for r in rows])[:-1]) if rows else []
    order = sorted(range(n), key=lambda i: (int(own[i][np.argmax(frequency[own[i]])]) if len(own[i]) else -1, rows[i][1], i))
    rows, own = [rows[i] for i in order], [own[i] for i in order]
    labels = np.array([r[1] for r in rows], dtype=float)
    example = np.repeat(np.arange(n), [len(o) for o in own])
    term = np.concatenate([np.zeros(0, dtype=np.int64), *own]).astype(np.int64)
    in_toxic = np.bincount(term, weights=labels[example], minlength=len(hashes))
    leaning = np.maximum((in_toxic + prior * _DOUBT) / (frequency + _DOUBT) - prior, 0) / (1 - prior)
    weight = (np.log((n + 1) / (frequency + 1)) + 1) * (_NEUTRAL + (1 - _NEUTRAL) * leaning)

    impact = (1 + np.log(np.concatenate([np.zeros(0), *(r[4] for r in rows)]))) * weight[term]
    impact /= np.sqrt(np.bincount(example, weights=impact**2, minlength=n))[example]
    often = np.flatnonzero(frequency * _COMMON > n)
    row = np.full(len(hashes), -1)
    row[often] = np.arange(len(often))
    common = np.zeros((len(often), -(-n // _LANES) * _LANES), dtype=np.float32)
    listed = row[term] < 0
    common[row[term[~listed]], example[~listed]] = impact[~listed]
    # Texts without any word of toxic examples are judged by the examples that have none either.
    telling = np.bincount(example, weights=(in_toxic[term] / frequency[term] > 0.5) & (frequency[term] >= 3), minlength=n) > 0

    term, example, impact = term[listed], example[listed], impact[listed]
    by_term = np.lexsort((example, term))
    term, example, impact = term[by_term], example[by_term], impact[by_term].astype(np.float32)
    block = example // _LANES
    first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (block[1:] != block[:-1]))) if len(term) else np.zeros(0, dtype=np.int64)
    return Examples(
        terms=HashTable(hashes),
        weight=weight,
        row=row,
        common=common,
        entry_of=np.searchsorted(term[first], np.arange(len(hashes) + 1)),
        entry_block=block[first],
        entry_max=np.maximum.reduceat(impact, first) if len(first) else impact,
        posting_of=np.append(first, len(term)),
        example=example.astype(np.int32),
        impact=impact,
        ids=[r[0] for r in rows],
        keys=np.pad(np.array([r[2] for r in rows], dtype=np.int64), (0, -n % _LANES)),
        labels=labels,
        otherwise=(float(labels[~telling].sum()) + prior) / (int((~telling).sum()) + 1),
    )


def score_toxicity(docs: DataFrame, texts: DataFrame, labels: DataFrame, max_examples: int = 6_000, neighbours: int = 15) -> DataFrame:
    """Toxicity of every whole text: ``doc_id, score, evidence``.

    Examples are rows of ``labels`` (``doc_id``, ``toxic`` of 1 or 0; others are left out)
    with their text in ``texts``. At most ``max_examples``, chosen by a hash, are indexed with
    all their words; every document is scored. ``evidence`` lists the three nearest examples
    with similarity and label; examples with exactly the text that is scored never vote. Texts
    without any known word, null and empty texts get the rate of toxic texts among the examples
    without telling words. Repeated rows and null ids are scored like any others; further
    columns are ignored.
    """
    labelled = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # Only the texts of these ids, at most max_examples of them, are moved at all.
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = (
        texts.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    )

    def counted(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, toxic in rows:
            hashes, count = word_features(text or "")
            yield doc_id, toxic, text_key(text or ""), hashes.tobytes(), count.astype(np.int32).tobytes()

    found = sorted(map(tuple, map_rows(examples, counted, "doc_id long, toxic int, key long, hashes binary, count binary").collect()))
    index = index_examples([(i, toxic, key, np.frombuffer(h, np.uint64), np.frombuffer(c, np.int32)) for i, toxic, key, h, c in found])
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scored(documents: Iterable[tuple]) -> Iterator[tuple]:
        index, documents = shared.value, iter(documents)
        while batch := list(islice(documents, _BATCH)):
            for (doc_id, _), found in zip(batch, index.score([text or "" for _, text in batch], neighbours)):
                yield doc_id, *found

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        scored,
        "doc_id long, score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>",
    )
