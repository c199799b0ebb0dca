"""Packing uses every piece once and leaves little room unused."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from geomarts.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_combinations_fill_the_window():
    found = packing.combinations(6, 3)
    assert sorted(map(tuple, found)) == [(2, 2, 2), (3, 2, 1), (3, 3, 0), (4, 1, 1), (4, 2, 0), (5, 1, 0), (6, 0, 0)]


def test_least_squares_meets_the_optimality_conditions():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = rng.random((8, 15)), rng.random(8) * 5
        x = packing.non_negative_least_squares(a, b)
        slope = a.T @ (b - a @ x)
        assert (x >= 0).all() and slope.max() < 1e-5 and np.abs(slope[x > 1e-9]).max(initial=0) < 1e-5


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(0, rng.integers(0, 50, 32) * rng.integers(0, 2, 32))
    used = np.zeros_like(histogram)
    for times, chosen in packing.plan_windows(histogram, 3):
        assert sum(chosen) <= 32 and times > 0
        np.add.at(used, chosen, times)
    assert (used == histogram).all()


def test_pieces_restore_the_ids(spark):
    texts = ["a few words", "", None, "long text " * 700, "a few words", "x " * 90]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    rows = packing.pack_documents(docs, PATH, window=256, keep_ids=True).collect()
    library = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in pieces), dtype="<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p["doc_tokens"] == len(ids) for p in pieces)
    for s in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, PATH).count() == 0
