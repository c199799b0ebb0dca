"""Leaked items are found wherever they stand; the index scores like plain BM25."""

import re
from collections import Counter

import numpy as np

from geomarts.llm import decontamination


def prose(rng, n):
    common = ["the", "of", "and", "to", "in"]
    rare = lambda: "".join(rng.choice(list("bcdfglmnprst"), 3)) + "".join(rng.choice(list("aeiou"), 2))
    return " ".join(rng.choice(common) if rng.random() < 0.4 else rare() for _ in range(n))


def test_every_planted_item_is_found(spark):
    rng = np.random.default_rng(0)
    items = [(i, f"{prose(rng, int(rng.integers(6, 50)))}? {prose(rng, int(rng.integers(1, 9)))}.") for i in range(120)]
    docs, planted = [], set()
    for i in range(200):
        text = prose(rng, int(rng.integers(0, 700)))
        if i % 3 == 0:
            item, leaked = items[int(rng.integers(len(items)))]
            words = text.split()
            at = int(rng.integers(len(words) + 1))
            text = " ".join([*words[:at], leaked.upper(), *words[at:]])
            planted.add((i, item))
        docs.append((i, text, "x"))
    docs += [(None, items[0][1], "x"), (500, None, "x"), (501, "", "x")]
    benchmark = spark.createDataFrame([*items, (900, None), (901, ""), (902, "of"), (None, "the of and")], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string, score string")
    found = [decontamination.find_leaks(table, benchmark, items_per_index=size).collect() for size in (2000, 30)]
    for rows in found:
        assert {(r["doc_id"], r["item_id"]) for r in rows} == planted | {(None, 0)}
    rounded = [sorted((str(r["doc_id"]), r["item_id"], round(r["score"], 5)) for r in rows) for rows in found]
    assert rounded[0] == rounded[1]


def test_scores_equal_plain_bm25(spark):
    """Altered items: each score is that of the whole short text against the item, over the item's score against itself."""
    rng = np.random.default_rng(3)
    items = [(i, f"{prose(rng, int(rng.integers(9, 40)))}? {prose(rng, 6)}.") for i in range(60)]
    docs = []
    for i, text in items:
        words = text.split()
        docs.append((i, " ".join(w for at, w in enumerate(words) if at % 11 != 3)))
    words = {i: re.findall(r"[a-z]+", text) for i, text in items}
    mean = np.mean([len(w) for w in words.values()])
    idf = {w: np.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for w, n in Counter(w for own in words.values() for w in set(own)).items()}

    def bm25(query, item):
        count = Counter(words[item])
        return sum(idf[w] * count[w] * 2.2 / (count[w] + 1.2 * (0.25 + 0.75 * len(words[item]) / mean)) for w in query if w in count)

    columns = "id long, text string"
    table = spark.createDataFrame(docs, columns).withColumnRenamed("id", "doc_id")
    benchmark = spark.createDataFrame(items, columns).withColumnRenamed("id", "item_id")
    found = decontamination.find_leaks(table, benchmark, threshold=0.5, overlap=0.0, items_per_index=20).collect()
    scores = {(r["doc_id"], r["item_id"]): r["score"] for r in found}
    wanted = {(d, i): bm25(set(re.findall(r"[a-z]+", text)), i) / bm25(set(words[i]), i) for d, text in docs for i in words}
    assert {k for k, v in wanted.items() if v >= 0.5 + 1e-4} <= set(scores) <= {k for k, v in wanted.items() if v >= 0.5 - 1e-4}
    assert all(abs(scores[k] - wanted[k]) < 1e-4 for k in scores)


def test_question_without_its_answer_is_no_leak(spark):
    rng = np.random.default_rng(1)
    question, answer = prose(rng, 30), prose(rng, 12)
    docs = spark.createDataFrame([(1, f"{question}? {prose(rng, 12)}"), (2, f"{question}? {answer}")], "doc_id long, text string")
    items = spark.createDataFrame([(7, f"{question}? {answer}")], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_leaks(docs, items, threshold=0.5).collect()] == [2]


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    assert decontamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
