"""Groups and link counts against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomarts.llm import near_duplicates


def corpus(seed):
    """Made-up texts: groups of edited copies, exact copies and unrelated ones."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abcdefgé"), 4))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(int(rng.integers(3, 150)))]
        for _ in range(int(rng.integers(1, 14))):
            text = list(base)
            for _ in range(int(rng.integers(0, 4))):
                text[int(rng.integers(len(text)))] = word()
            rows.append(" ".join(text))
    rows += [rows[0]] * 5 + ["", None, "  ", "", "one", "one", "two"]
    order = rng.permutation(len(rows))
    return [(int(i), rows[j]) for i, j in enumerate(order)]


def brute_force(rows, similarity=0.8):
    sets = {}
    for i, text in rows:
        words = (text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links, label = {i: 0 for i in sets}, {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (label[i], links[i]) for i in sets}


@pytest.mark.parametrize("block_shingles", [1_000_000, 300])
def test_equals_all_pairs(spark, block_shingles):
    rows = corpus(block_shingles)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int")
    out = near_duplicates.near_duplicates(docs, block_shingles=block_shingles, recall=0.999999).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in out} == brute_force(rows)


def test_large_group_of_short_texts(spark):
    """Made-up copies of one text of 30 words, each with another last word."""
    base = " ".join(f"w{i}" for i in range(29))
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit(base + " x"), F.col("id").cast("string")).alias("text"))
    out = near_duplicates.near_duplicates(docs)
    assert out.where("class_id = 0 AND n_links = 4999").count() == 5000
    member = docs.select(F.col("doc_id").alias("id"), F.lit(26).alias("size"), F.lit(0).alias("candidate_group"))
    sizes = near_duplicates.in_blocks(member, 1_000_000, 2_000).groupBy("block").count().collect()
    assert len(sizes) == 3 and max(r["count"] for r in sizes) <= 2_000


def test_prefix_shortens_until_the_recall_is_reached():
    assert near_duplicates.matching_depth(32, 10, 0.8, 0.5) == 10
    k = near_duplicates.matching_depth(32, 10, 0.8, 0.999)
    assert 1 - (1 - 0.8**k) ** 32 >= 0.999 > 1 - (1 - 0.8 ** (k + 1)) ** 32


def test_hardly_any_pair_at_the_limit_is_missed(spark):
    """Made-up pairs of texts that share 80 of their 100 shingles, or just over: the hardest ones to find."""
    rng, rows = np.random.default_rng(11), []
    for pair in range(2000):
        words = [f"p{pair}w{i}" for i in range(94)]
        changed = list(words)
        at = int(rng.integers(10, 70))
        changed[at : at + 6] = [f"p{pair}x{i}" for i in range(6)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(changed))]
    shingles = lambda t: {tuple(t.split()[i : i + 5]) for i in range(90)}
    a, b = shingles(rows[0][1]), shingles(rows[1][1])
    assert 0.8 <= len(a & b) / len(a | b) < 0.81
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("n_links = 1").count()
    assert found >= 0.998 * len(rows)


def test_rows_without_id_and_repeated_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, "x"), (None, None)], "doc_id long, text string")
    out = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()), key=str)
    assert out == sorted([(None, None, 0), (None, None, 0), (3, 3, 1), (3, 3, 1), (4, 4, 0)], key=str)


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
