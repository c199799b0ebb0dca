"""Text statistics against a plain count, and learned rules on held-out rows."""

import re
from collections import Counter

import numpy as np

from geomarts.llm import quality, token_counts


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_count(spark):
    rng = np.random.default_rng(0)
    texts = [None, "", " \n\t", "a", "a b c a b c", "é ñ x y # < é", "same\nsame\n same\n\n\nsame", "a a a a a a", "z" * 100_000]
    texts += ["".join(rng.choice(list("ab é\n\t#"), rng.integers(200))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in quality.text_statistics(docs).collect():
        assert tuple(r)[1:] == plain(texts[r["doc_id"]]), texts[r["doc_id"]][:100]


def labelled(spark, n, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words, symbols, repeats = int(rng.integers(1, 500)), int(rng.integers(0, 100)), int(rng.integers(0, 100))
        bad = symbols > 0.2 * words or (repeats > 0.6 * words and words > 60)
        rows.append((i, words, words * 5, symbols, 0, repeats, int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{s} long" for s in quality.STATISTICS) + ", quality int")


def test_rules_find_the_bad_rows(spark):
    rules = quality.learn_rules(labelled(spark, 3000, 1))
    rows = labelled(spark, 2000, 2).withColumn("kept", quality.verdict(rules)).collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in rows]) > 0.95


def test_no_labels_keep_everything(spark):
    rows = labelled(spark, 50, 1)
    assert quality.learn_rules(rows.where("false")) == []
    assert rows.where(quality.verdict([])).count() == 50


def test_token_counts_of_odd_rows(spark):
    import os

    docs = spark.createDataFrame([(1, None), (None, "a b"), (2, ""), (2, "")], "doc_id long, text string")
    out = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in out) == [("1", 0, 0), ("2", 0, 0), ("2", 0, 0), ("None", 3, 2)]
