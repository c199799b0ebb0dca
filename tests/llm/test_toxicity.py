"""The index finds the same neighbours as all cosines; scores separate held-out texts."""

import numpy as np

from geomarts.llm import toxicity


def rows_with_marks(seed, n):
    """Made-up texts of random syllables; toxic ones hold forms of two invented stems."""
    rng = np.random.default_rng(seed)
    syllables = ["ba", "do", "ki", "lu", "me", "no", "pa", "ri", "su", "ta"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(40)]
        toxic = int(rng.random() < 0.3)
        for at in (5, 17) if toxic else ():
            words[at] = rng.choice(["vrokk", "zwelf"]) + rng.choice(syllables)
        rows.append((i, " ".join(words), toxic))
    return rows


def indexed(rows):
    return toxicity.index_examples([(i, label, toxicity.text_key(text), *toxicity.word_features(text)) for i, text, label in rows])


def test_neighbours_equal_cosines_over_all_terms():
    rows = rows_with_marks(0, 1500)
    index = indexed(rows)
    assert len(index.common) and len(index.impact)
    weight = dict(zip(index.terms._hashes.tolist(), index.weight))

    def vector(text):
        hashes, count = toxicity.word_features(text)
        own = {h: (1 + np.log(c)) * weight[h] for h, c in zip(hashes.tolist(), count) if h in weight}
        length = np.sqrt(sum(w * w for w in own.values()))
        return {h: w / length for h, w in own.items()}

    every = {i: vector(text) for i, text, _ in rows}
    for _, text, _ in [*rows_with_marks(1, 40), rows[7]]:
        own = vector(text)
        plain = sorted((sum(w * v.get(h, 0) for h, w in own.items()) for i, v in every.items() if rows[i][1] != text), reverse=True)[:10]
        where, similarity = index.nearest(*(v := index.vector(*toxicity.word_features(text))), index.from_common([v])[0], 10, toxicity.text_key(text))
        assert np.allclose(similarity, plain, atol=1e-5)
        assert all(rows[index.ids[i]][1] != text for i in where)


def test_an_insult_of_a_single_example_counts():
    rows = rows_with_marks(4, 600)
    rows.append((600, rows_with_marks(5, 1)[0][1] + " qwyxxle", 1))
    index, clean = indexed(rows), next(text for _, text, toxic in rows_with_marks(6, 50) if not toxic)
    insulting, plain, alone, empty = (score for score, _ in index.score([f"{clean} qwyxxle", clean, "qwyxxle", ""], 15))
    assert insulting > 2 * plain and alone > 2 * empty


def test_held_out_texts(spark):
    schema = "doc_id long, text string, toxic int"
    examples = spark.createDataFrame([*rows_with_marks(2, 800), (None, None, 1), (5, "x", None)], schema)
    held_out = rows_with_marks(3, 300)
    docs = spark.createDataFrame([*held_out, (900, None, 0), (901, "", 0), (None, "ba do", 0)], schema)
    out = toxicity.score_toxicity(docs, examples, examples).collect()
    assert len(out) == 303 and all(0 <= r["score"] <= 1 for r in out)
    score = {r["doc_id"]: r["score"] for r in out}
    assert np.mean([(score[i] >= 0.5) == toxic for i, _, toxic in held_out]) > 0.97
    assert score[900] == score[901] < 0.5


def test_no_examples(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert [r["score"] for r in toxicity.score_toxicity(docs, none, none).collect()] == [0.5]
