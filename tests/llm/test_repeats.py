"""Repeated passages go from all documents but the first; everything else stays."""

import numpy as np

from geomarts.llm import repeats


def prose(rng, sentences):
    words = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzéß"), rng.integers(2, 9)))
    return " ".join(" ".join(words() for _ in range(rng.integers(5, 12))).capitalize() + "." for _ in range(sentences))


def test_units_cover_the_text():
    text = "One two.  Three!\n\nfour é. "
    borders, digests, words = repeats.units(text)
    data = text.encode()
    assert b"".join(data[a:b] for a, b in zip(borders, borders[1:])) == data
    assert words.tolist() == [2, 1, 0, 0, 2, 0]
    assert repeats.units("A b, c.")[1][0] == repeats.units("a  b c")[1][0]


def test_passages_stay_in_the_first_document(spark):
    rng = np.random.default_rng(0)
    passage = prose(rng, 9)
    own = [prose(rng, 6) for _ in range(8)]
    rows = [(i, f"{t}\n{passage} {prose(rng, 2)}" if i in (2, 5, 7) else t) for i, t in enumerate(own)]
    rows += [(20, own[0]), (21, None), (22, ""), (None, own[1]), (23, "Short. Words."), (24, "Short. Words."), (30, rows[3][1]), (30, rows[3][1])]
    out = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, place string")
    got = {}
    for r in repeats.remove_repeats(out).collect():
        got.setdefault(r["doc_id"], []).append(r)
    original = dict(rows)
    for i in (0, 1, 2, 3, 4, 6, 21, 22, 23, None):
        assert got[i][0]["text"] == original[i] and got[i][0]["removed"] == []
    for i in (5, 7):
        assert passage not in got[i][0]["text"] and own[i] in got[i][0]["text"]
        (start, end), = got[i][0]["removed"]
        assert original[i][start:end].strip() == passage and original[i][:start] + original[i][end:] == got[i][0]["text"]
    assert got[20][0]["text"] == got[24][0]["text"] == "" and [r["text"] for r in got[30]] == ["", ""]


def test_short_lines_and_short_copies_go(spark):
    rows = [
        (1, "All rights reserved.\nBirds sing."),
        (2, "Fish swim. Birds sing.\nALL rights reserved\nThe end."),
        (3, "All rights reserved.\n\n--\nBirds sing."),
        (4, "Fish swim. Cows eat.\n---"),
        (5, "---"),
    ]
    out = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: rows[0][1], 2: "Fish swim. Birds sing.\nThe end.", 3: "", 4: rows[3][1], 5: "---"}


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_lines_equal_brute_force(spark):
    """Made-up lines: one in every document, and thousands that two or three documents share."""
    rng = np.random.default_rng(3)
    lines = [f"line {i} says {i * 7} things" for i in range(4000)]
    rows = [(i, ["the same words everywhere", *(lines[j] for j in rng.integers(0, 4000, 12))]) for i in range(900)]
    out = repeats.remove_repeats(spark.createDataFrame([(i, "\n".join(own) + "\n") for i, own in rows], "doc_id long, text string").repartition(7))
    seen, wanted = set(), {}
    for i, own in rows:
        wanted[i] = "".join(f"{line}\n" for line in own if not (line in seen or seen.add(line)))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == wanted
