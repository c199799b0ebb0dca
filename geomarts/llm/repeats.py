"""Removal of passages that documents repeat from one another.

Texts are cut into sentences and lines. Each unit is normalised and hashed, digests are
grouped over the whole corpus, and the earliest document keeps the passage. Other
documents lose every repeated line, and sentences inside a line where enough neighbouring
words are repeated to rule out chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.components import stored
from geomarts.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, SpanHasher, map_arrays, map_rows, word_spans

_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[list(b".!?")] = True
_WHOLE_LINE = np.uint64(0xA5A5A5A5A5A5A5A5)


def units_and_lines(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Units of a text as in ``units``, then the first unit of every line, with the end, and the digests of whole lines."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    lowered = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint8)
    ends = data == 0x0A
    ends[:-1] |= _SENTENCE_END[data[:-1]] & WHITE_SPACE[data[1:]]
    borders = np.flatnonzero(ends) + 1
    borders = np.concatenate([[0], borders[borders < len(data)], [len(data)]])
    starts, stops = word_spans(lowered, NOT_ALPHANUMERIC)
    at = np.searchsorted(starts, borders)
    hashed = SpanHasher(SpanHasher(lowered)(starts, stops))
    lines = np.concatenate([[0], np.flatnonzero(data[borders[1:-1] - 1] == 0x0A) + 1, [len(borders) - 1]])
    whole = hashed(at[lines[:-1]], at[lines[1:]]) ^ _WHOLE_LINE
    return borders, hashed(at[:-1], at[1:]).view(np.int64), np.diff(at), lines, whole.view(np.int64)


def units(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders of the sentences and lines of a text in UTF-8 bytes, their digests and their numbers of words.

    Units cover the text without gaps. Digests ignore case, punctuation and white space.
    """
    return units_and_lines(text)[:3]


def repeated_runs(repeated: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """Units to remove: runs of repeated units with at least ``min_words`` words. Units without words join runs."""
    joined = repeated | (words == 0)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
    remove = np.zeros(len(words), dtype=bool)
    for start, end in edges.reshape(-1, 2):
        if repeated[start:end].any() and words[start:end].sum() >= min_words:
            remove[start:end] = True
    return remove


def remove_repeats(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Documents without the passages that an earlier document has: ``doc_id, text, removed``.

    The occurrence with the smallest ``doc_id``, and in it the first, stays. Later ones go
    if they are whole lines of any length, or if at least ``min_words`` neighbouring words
    repeat. ``removed`` lists the removed spans as character offsets (start, end) in the
    original text. A copy of a whole document becomes an empty text. Lines and texts without
    words are not compared. Null texts stay null, rows without an id stay as they
    are, rows that repeat both id and text are treated alike, and further columns are
    ignored.
    """
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def hashed(documents):
        for doc_id, text in documents:
            _, digests, words, lines, whole = units_and_lines(text)
            place = np.flatnonzero(words)
            # Longer lines are found by their sentences.
            of_line = np.add.reduceat(words, lines[:-1])
            short = (of_line > 0) & (of_line < min_words)
            place, digests = np.append(place, lines[:-1][short]), np.append(digests[place], whole[short])
            yield [digests, np.full(len(place), doc_id), place]

    found = map_arrays(slim.where("doc_id IS NOT NULL AND text > ''"), hashed, "digest long, doc_id long, place int")
    first = stored(
        found.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    )
    # Units that make up over a thousandth of all repeats are fewer than a thousand: their
    # first places go to every task, and their rows are spread instead of meeting under one key.
    repeats = first.agg(F.sum("times")).first()[0] or 0
    common = F.col("times") * 1000 > repeats
    everywhere = first.where(common).select("digest", F.col("first").alias("common_first"))
    elsewhere = first.where(~common).select(F.col("digest").alias("key"), "first")
    place = F.struct("doc_id", "place")
    spread = found.join(F.broadcast(everywhere), "digest", "left").withColumn(
        "key", F.when(F.col("common_first").isNull(), F.col("digest")).otherwise(F.xxhash64("doc_id", "place"))
    )
    repeated = (
        spread.join(elsewhere, "key", "left")
        .where(place > F.coalesce("common_first", "first"))
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"), F.collect_list("digest").alias("digests"))
    )

    def cleaned(documents):
        for doc_id, text, places, digests in documents:
            removed = []
            if places:
                borders, own, words, lines, whole = units_and_lines(text)
                places, digests = np.array(places), np.array(digests)
                valid = places < len(own)
                same = np.zeros(len(own), dtype=bool)
                same[places[valid][own[places[valid]] == digests[valid]]] = True
                line_digest = np.zeros(len(own), dtype=np.int64)
                line_digest[lines[:-1]] = whole
                same_line = np.zeros(len(own), dtype=bool)
                same_line[places[valid][line_digest[places[valid]] == digests[valid]]] = True
                remove = repeated_runs(same, words, min_words) | np.repeat(same_line[lines[:-1]], np.diff(lines))
                remove |= remove.any() and remove[words > 0].all()
                if remove.any():
                    data = text.encode()
                    edges = borders[np.flatnonzero(np.diff(np.concatenate([[False], remove, [False]]).astype(np.int8)))]
                    kept = np.concatenate([[0], edges, [len(data)]]).reshape(-1, 2)
                    characters = np.append(0, np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80))
                    removed = characters[edges].reshape(-1, 2).tolist()
                    text = b"".join(data[a:b] for a, b in kept).decode()
            yield doc_id, text, [{"start": a, "end": b} for a, b in removed]

    return map_rows(slim.join(repeated, "doc_id", "left"), cleaned, "doc_id long, text string, removed array<struct<start: long, end: long>>")
