import hashlib
from collections import defaultdict

import pytest

from geomarts.llm import prefix_trie as module
from geomarts.llm.prefix_trie import number_turns, prefix_trie, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows, every=()):
    """The same nodes by listing the members of every beginning."""
    conversations = defaultdict(list, {c: [] for c in every})
    for conv, turn, role, text in rows:
        if conv is not None:
            conversations[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    turns = {c: tuple((role, text) for _, role, text in sorted(own)) for c, own in conversations.items()}
    for conv, own in turns.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return {
        (min(own), len(node)): (
            min(members[node[:-1]]) if node else None,
            len(own),
            len(children[node]),
            *totals[node],
            hashlib.sha256(",".join(str(c) for c in sorted(own) if len(turns[c]) == len(node)).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


def trie(spark, rows, every=None):
    conversations = None if every is None else spark.createDataFrame([(c,) for c in every], "conv_id long")
    found = prefix_trie(number_turns(spark.createDataFrame(rows, SCHEMA)), conversations).collect()
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found}


def test_equals_plain_trie_on_odd_conversations(spark):
    # Made-up turns: nulls, repeated rows, equal numbers, an endless conversation and copies of one conversation.
    rows = [
        (1, None, "user", "b"), (1, 0, None, "hello"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "lost"),
        (2, 5, "user", "b"), (2, 9, None, "hello"), (3, 1, "user", "b"), (3, 2, "user", "b" * 70 + "2"), (3, 2, "user", "b" * 70),
        (-7, 1, "user", "b"), (-7, 2, "bot", ""),
    ]
    rows += [(10, t, "user", f"turn {t}") for t in range(30)]
    rows += [(c, t, "user", f"turn {t}") for c in range(4090, 4110) for t in range(3)]
    found, wanted = trie(spark, rows, every=[*range(1, 5), -7, 10, *range(4090, 4110)]), plain_trie(rows, every=[4])
    tied = {key for key in wanted if key[0] == 3}  # two texts alike in their first 64 characters may swap
    assert {k: v for k, v in found.items() if k not in tied} == {k: v for k, v in wanted.items() if k not in tied}
    assert {k: v[:3] for k, v in found.items()} == {k: v[:3] for k, v in wanted.items()}


def test_no_conversation_has_no_nodes(spark):
    assert trie(spark, []) == {}
    assert list(trie(spark, [], every=[8, 5])) == [(5, 0)]


@pytest.mark.parametrize("block", [1, 3])
def test_turns_in_many_blocks_make_the_same_nodes(spark, monkeypatch, block):
    monkeypatch.setattr(module, "_BLOCK", block)
    rows = [(c, t, "user", "ab"[(c >> t) & 1]) for c in range(16) for t in range(4)]
    assert trie(spark, rows) == plain_trie(rows)


def test_places_are_gapless_over_several_parts(spark):
    rows = [(c, t if t % 5 else None, "user", str(t)) for c in (1, 2) for t in range(500)]
    placed = number_turns(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    for c in (1, 2):
        own = sorted((r["position"], r["text"]) for r in placed if r["conv_id"] == c)
        assert [p for p, _ in own] == list(range(1, 501))
        assert [t for _, t in own] == [str(t) for t in sorted(range(500), key=lambda t: (t % 5 > 0, t if t % 5 else str(t)))]


def test_totals_of_a_long_chain_with_twigs(spark):
    # Node n hangs below n - 1; every tenth node has a twig of its own.
    parents = {n: n - 1 if n else None for n in range(150)} | {1000 + n: n for n in range(0, 150, 10)}
    nodes = spark.createDataFrame([(n, p, n) for n, p in parents.items()], "id long, parent long, amount long")
    wanted = {}
    for n in sorted(range(150), reverse=True):
        below = [wanted[c] for c in parents if parents[c] == n and c < 1000] + [(0, 1, 1000 + n)] * (n % 10 == 0)
        wanted[n] = (len(below), sum(b[1] for b in below) or 1, n + sum(b[2] for b in below))
    found = {r["id"]: tuple(r)[1:] for r in subtree_totals(nodes).collect() if r["id"] < 1000}
    assert found == wanted
