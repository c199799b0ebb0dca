"""Near-duplicate documents: an exact Jaccard join over word shingles.

MinHash signatures in many bands find the candidates: texts that agree in all hashes of any
band. The length of the bands is the longest at which texts at the wanted similarity meet in
some band with the target probability; it is calculated before any text is read.
Candidates are grouped, and within a group
all pairs are compared exactly, in blocks of bounded size that return counts and a few
edges, not pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.components import components, stored
from geomarts.llm.words import SpanHasher, map_rows, mix, shingle_hashes, utf8, word_hashes


def matching_depth(tries: int, depth: int, similarity: float, recall: float) -> int:
    """The longest prefix whose matches find pairs of the given similarity with the target recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** tries < recall:
        depth -= 1
    return depth


def prefix_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One hash for each trie: the minimum hashes on the path to the matched prefix."""
    tries, depth = multipliers.shape
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(tries * depth, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(lowest, np.multiply.outer(multipliers.ravel(), short[i : i + 2048]).min(axis=1), out=lowest)
    total = np.zeros(tries, dtype=np.uint64)
    for level in lowest.reshape(tries, depth).T:
        total = mix(total + level)
    return total.view(np.int64)


def compare_all(sets: list[np.ndarray], blocks: np.ndarray, same_block: bool, similarity: float) -> np.ndarray:
    """Which pairs of shingle sets are at least ``similarity`` alike, as a boolean matrix.

    Only pairs of two different blocks count, or all pairs if ``same_block``.
    """
    n, size = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), size)
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    own, column = owner[shared[shingle]], number[shingle[shared[shingle]]]
    order = np.argsort(column, kind="stable")
    own, column = own[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        present = np.zeros((n, 4096), dtype=np.float32)
        present[own[a:b], column[a:b] - first] = 1
        common += present @ present.T
    alike = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(alike, False)
    return alike if same_block else alike & (blocks[:, None] != blocks[None, :])


def in_blocks(member: DataFrame, block_shingles: int, block_texts: int) -> DataFrame:
    """``member`` with the number of blocks of its candidate group and its own ``block``, chosen by a hash.

    Comparing blocks takes memory for the square of their texts, so short texts are limited by number.
    """
    needed = F.greatest(F.ceil(F.sum("size") / block_shingles), F.ceil(F.count(F.lit(1)) / block_texts)).cast("int")
    blocks = member.groupBy("candidate_group").agg(needed.alias("blocks"))
    return member.join(blocks, "candidate_group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    tries: int = 32,
    depth: int = 10,
    recall: float = 0.999,
    block_shingles: int = 1_000_000,
    block_texts: int = 2_000,
) -> DataFrame:
    """Group of every document and its number of links: ``doc_id, class_id, n_links``.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``
    neighbouring words is at least ``similarity``; a shorter text is one shingle. Linked
    documents, also by way of others, share ``class_id``, the smallest id among them.
    Copies count as links without being compared. Candidates are compared in blocks of
    about ``block_shingles`` shingles or ``block_texts`` texts; larger groups are
    split into pairs of blocks. Null, empty and blank texts have no links and are their own class, as are rows without an id
    (with a null class). Rows repeating an id and text are copies; other columns are ignored.
    """
    depth = matching_depth(tries, depth, similarity, recall)
    multipliers = np.random.default_rng(7).integers(1, 1 << 31, (tries, depth), dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def signed(documents):
        for doc_id, text in documents:
            words = word_hashes(text)
            if doc_id is None or not len(words):
                yield doc_id, None, 0, []
                continue
            shingles = np.unique(shingle_hashes(words, shingle_words))
            whole = SpanHasher(words)(np.array([0]), np.array([len(words)]))[0]
            key = np.array([whole, mix(words + whole).sum()]).tobytes()
            yield doc_id, key, len(shingles), prefix_hashes(shingles, multipliers).tolist()

    slim = docs.select(F.col("doc_id").cast("long"), utf8())
    signatures = stored(map_rows(slim, signed, "doc_id long, key binary, size long, prefixes array<long>"))
    texts = stored(
        signatures.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("prefixes").alias("prefixes"))
    )

    # Texts that share a prefix all point to the first of them, so hot prefixes stay linear.
    places = texts.select("id", F.posexplode("prefixes").alias("trie", "prefix"))
    centres = places.groupBy("trie", "prefix").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    candidates = places.join(centres, ["trie", "prefix"]).where("id <> centre").select(F.col("id").alias("src"), F.col("centre").alias("dst")).distinct()
    groups = components(candidates).select(F.col("node").alias("id"), F.col("label").alias("candidate_group"))

    member = stored(texts.drop("prefixes", "key").join(groups, "id"))
    placed = in_blocks(member, block_shingles, block_texts).drop("size")

    def shingled(documents):
        for text, *rest in documents:
            yield *rest, np.unique(shingle_hashes(word_hashes(text), shingle_words)).tobytes()

    # An id that is repeated with another text is compared by one of its texts. The number of
    # candidates has no bound, so they are never broadcast.
    with_sets = map_rows(
        slim.withColumnRenamed("doc_id", "id").join(placed.hint("merge"), "id").select("text", "id", "copies", "candidate_group", "blocks", "block"),
        shingled,
        "id long, copies long, candidate_group long, blocks int, block int, shingles binary",
    )
    pairs = with_sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "copies", "candidate_group", "block", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def verified(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values("id")
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        alike = compare_all(sets, group["block"].to_numpy(), group["low"].iloc[0] == group["high"].iloc[0], similarity)
        centre = np.arange(len(sets))
        while True:
            lower = np.minimum(centre, np.where(alike, centre[None, :], len(sets)).min(axis=1, initial=len(sets)))
            if (lower == centre).all():
                break
            centre = lower
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids, "links": alike @ group["copies"].to_numpy(), "centre": ids[centre]})

    compared = stored(
        pairs.groupBy("candidate_group", "low", "high").applyInPandas(verified, "id long, links long, centre long").where("links > 0")
    )
    classes = components(compared.select(F.col("id").alias("src"), F.col("centre").alias("dst")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        texts.select("key", "id", "copies")
        .join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("key", F.coalesce("label", "id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return signatures.select("doc_id", "key").join(known, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
