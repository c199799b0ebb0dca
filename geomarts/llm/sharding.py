"""Uniform shuffle of a table into shards of exact size.

Shuffling by a random key gives shards of random size. Here the number of rows that
each partition sends to each shard is drawn first, from the distribution a perfect
shuffle has (a communication matrix with fixed row and column sums). Each partition
then deals its rows by a local permutation, rows are exchanged, and a second
permutation orders every block. The result is a uniform random order of all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.words import append_columns
from geomarts.session import checkpointed


def draw_without_replacement(colours: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``n`` balls have each colour (multivariate hypergeometric, any size).

    Every ball is taken or returned by independent coins until exactly ``n`` are out.
    Whatever the coins say, all sets of the same size stay equally likely.
    """
    taken = np.zeros_like(colours)
    while (short := n - int(taken.sum())) != 0:
        pool = colours - taken if short > 0 else taken
        total = int(pool.sum())
        if abs(short) > 32:
            step = rng.binomial(pool, abs(short) / total)
        else:
            step = np.bincount([np.searchsorted(np.cumsum(pool), rng.integers(total), side="right")], minlength=len(pool))
        taken = taken + step if short > 0 else taken - step
    return taken


def dealt_by(sender: int, sent: np.ndarray, received: np.ndarray, seed: list[int]) -> np.ndarray:
    """Rows that one sender deals to each receiver: its row of a matrix with the row sums ``sent`` and column sums ``received``.

    The senders are halved again and again, and each time it is drawn what the first half
    deals. A sender follows only its own half, so nobody holds the matrix, and all agree on it
    because a draw depends on its half alone.
    """
    first, last = 0, len(sent)
    while last - first > 1:
        middle = (first + last) // 2
        half = draw_without_replacement(received, int(sent[first:middle].sum()), np.random.default_rng([*seed, first, last]))
        if sender < middle:
            last, received = middle, half
        else:
            first, received = middle, received - half
    return received


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, block_rows: int = 100_000) -> DataFrame:
    """Deal all rows of ``df`` to shards whose row counts differ by at most one.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, gapless from
    0); columns of these names are replaced. Rows need no key: nulls and repeated rows are
    dealt like any other, and an empty table stays empty. Shards are built in blocks of
    about ``block_rows`` rows, so no task holds a whole shard. The input is checkpointed
    in the shared folder first, which fixes its partitions: a lost executor repeats the
    same draws. Pass only the columns that are needed.
    """
    names = [c for c in df.columns if c not in ("shard", "slot")]
    fixed = checkpointed(df.select(names).toDF(*(f"c{i}" for i in range(len(names)))))
    counts = {r["p"]: r["count"] for r in fixed.groupBy(F.spark_partition_id().alias("p")).count().collect()}
    partitions = fixed.rdd.getNumPartitions()
    sent = np.array([counts.get(p, 0) for p in range(partitions)], dtype=np.int64)
    total = int(sent.sum())
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    blocks = np.array(
        [(s, size * b // n, size * (b + 1) // n) for s, size in enumerate(sizes) for n in [max(1, -(-size // block_rows))] for b in range(n)]
    )

    # 8 bytes for each partition and 24 for each block: some megabytes for 10 billion rows.
    shared = df.sparkSession.sparkContext.broadcast((sent, blocks))

    def deal():
        sent, blocks = shared.value
        p = TaskContext.get().partitionId()
        row = dealt_by(p, sent, blocks[:, 2] - blocks[:, 1], [seed, 1])
        rng = np.random.default_rng([seed, 2, p])
        targets, at = rng.permutation(np.repeat(np.arange(len(row), dtype=np.int32), row)), 0

        def columns(n: int) -> list[np.ndarray]:
            nonlocal at
            to, rows = blocks[targets[at : at + n]], np.arange(at, at + n) + (p << 33)
            at += n
            return [to[:, 0], to[:, 1], rng.integers(1 << 62, size=n), rows]

        return columns

    dealt = append_columns(fixed, deal, "shard int, _start long, _draw long, _row long")
    order = Window.partitionBy("shard", "_start").orderBy("_draw", "_row")
    return dealt.select(*(F.col(f"c{i}").alias(name) for i, name in enumerate(names)), "shard", (F.col("_start") + F.row_number().over(order) - 1).alias("slot"))
