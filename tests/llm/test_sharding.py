"""Shards have exact sizes and every row is equally likely everywhere."""

import numpy as np

from geomarts.llm import sharding


def test_draws_have_the_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    colours = np.array([500, 300, 200])
    draws = np.array([sharding.draw_without_replacement(colours, 400, rng) for _ in range(4000)])
    share = colours / 1000
    assert (draws.sum(1) == 400).all() and (draws <= colours).all()
    assert np.allclose(draws.mean(0), 400 * share, atol=0.6)
    assert np.allclose(draws.var(0), 400 * share * (1 - share) * 600 / 999, rtol=0.1)


def test_draws_beyond_a_billion():
    taken = sharding.draw_without_replacement(np.array([6 * 10**11, 4 * 10**11]), 10**11, np.random.default_rng(0))
    assert taken.sum() == 10**11 and abs(taken[0] - 6 * 10**10) < 10**7


def test_matrix_sums():
    sent = np.array([5, 0, 17, 8])
    m = np.array([sharding.dealt_by(p, sent, np.array([10, 10, 10]), [3]) for p in range(4)])
    assert (m >= 0).all()
    assert m.sum(1).tolist() == [5, 0, 17, 8] and m.sum(0).tolist() == [10, 10, 10]


def test_shards_are_exact_and_keep_every_row(spark):
    # Nulls, repeated rows and columns with the names of the results.
    rows = [(None if i % 7 == 0 else i % 50, None if i % 5 == 0 else "t", "old") for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    out = sharding.shuffle_into_shards(df, 10, seed=4, block_rows=30).collect()
    slots = {}
    for r in out:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [100] * 7 + [101] * 3
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    key = lambda r: (str(r[0]), str(r[1]))
    assert sorted(key(r) for r in out) == sorted(key(r) for r in rows)


def test_every_row_reaches_every_shard_equally(spark):
    df = spark.range(40, numPartitions=3)
    hits = np.zeros((40, 4))
    for seed in range(30):
        for r in sharding.shuffle_into_shards(df, 4, seed=seed).collect():
            hits[r["id"], r["shard"]] += 1
    chi = ((hits - 7.5) ** 2 / 7.5).sum()
    assert 60 < chi < 190  # 120 degrees of freedom


def test_columns_named_like_the_helpers_stay(spark):
    df = spark.range(20).selectExpr("id AS _row", "id * 2 AS _draw", "'x' AS _start", "id AS c1")
    out = sharding.shuffle_into_shards(df, 3)
    assert out.columns == ["_row", "_draw", "_start", "c1", "shard", "slot"]
    assert {tuple(r)[:4] for r in out.collect()} == {(i, 2 * i, "x", i) for i in range(20)}


def test_empty_table(spark):
    assert sharding.shuffle_into_shards(spark.createDataFrame([], "doc_id long"), 4).count() == 0
