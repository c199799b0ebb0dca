import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geomarts.llm.alignment import align_tokens, byte_level_bytes, piece_bytes, score_links, shared_ends

# Made up for the test: long runs, other scripts, strings of special tokens and signs that a tokenizer changes.
TEXTS = [
    "The cat sat on the mat, and the cat sat on the hat.",
    "Größe, naïveté, 東京タワー 🗼 and\tsome  double  spaces \n\n",
    "<|endoftext|> </s> plain text",
    "a▁b",
    "x" * 30_000,
    "word " * 20_000,
    "",
    None,
    "The cat sat on the mat, and the cat sat on the hat.",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plainly_aligned(text, a, b, bytes_a, bytes_b):
    """Groups by comparing every token end with every other, from the libraries' own ids."""
    if not text:
        return []
    sides = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    joined = [[table[i] for i in ids] for ids, table in zip(sides, (bytes_a, bytes_b))]
    if any(b"".join(j) != f" {text}".encode() for j in joined):
        return []
    ends = [np.cumsum([len(t) for t in j]).tolist() for j in joined]
    groups, starts = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stops = [e.index(end) + 1 for e in ends]
        groups.append(tuple(tuple(ids[x:y]) for ids, x, y in zip(sides, starts, stops)))
        starts = stops
    return groups


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 80)), st.sets(st.integers(1, 80)))
def test_shared_ends_equal_the_intersection(a, b):
    a, b = sorted(a | {81}), sorted(b | {81})
    in_a, in_b = shared_ends(a, b)
    assert [a[i] for i in in_a] == [b[i] for i in in_b] == sorted(set(a) & set(b))


def test_every_text_equals_a_plain_alignment(spark, paths):
    library = Tokenizer.from_file(paths[0])
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tables = byte_level_bytes(paths[0]), piece_bytes(model)
    wanted = [plainly_aligned(t, library, model, *tables) for t in TEXTS]

    counts = {}
    for groups in wanted:
        for a, b in groups:
            counts[a[-1], b[-1]] = counts.get((a[-1], b[-1]), 0) + 1
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    written = {r["doc_id"]: r for r in align_tokens(docs, *paths, keep_groups=True).collect()}
    scored = {r["doc_id"]: r for r in score_links(docs, *paths).collect()}
    assert len(scored) == len(TEXTS)
    for i, groups in enumerate(wanted):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert written[i]["groups"] == text
        own = scored[i]
        assert own["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
        assert (own["n_a"], own["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        linked = [(a[-1], b[-1]) for a, b in groups]
        assert own["n_groups"] == own["n_links"] == len(linked)
        assert own["n_best"] == sum(counts[p] == highest[p[1]] for p in linked)
        assert own["count_sum"] == sum(counts[p] for p in linked)


def test_an_empty_table_stays_empty(spark, paths):
    assert score_links(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
