"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into full windows and one tail each. Which tails share a window is
not decided row by row: their lengths form a histogram, all combinations of a few
lengths that fill a window are enumerated, and non-negative least squares finds how
often to repeat each combination so that the histogram is used up. Rounded counts are
applied as they are; what they leave over is packed greedily, largest first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.pretokens import encoder
from geomarts.llm.words import map_rows
from geomarts.session import checkpointed


def cut_documents(docs: DataFrame, tokenizer_path: str, window: int, end_token: int) -> DataFrame:
    """Token ids of every document with its end token, cut into pieces of at most ``window``.

    Returns ``doc_id, start, length, doc_tokens, ids``; ``ids`` holds little-endian unsigned
    32-bit integers. Null and empty texts give one piece with the end token alone.
    """

    def rows(documents):
        own = encoder(tokenizer_path)
        for doc_id, text in documents:
            ids = np.append(own.ids(text or ""), np.uint32(end_token)).astype("<u4")
            for start in range(0, len(ids), window):
                piece = ids[start : start + window]
                yield doc_id, start, len(piece), len(ids), piece.tobytes()

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        rows,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def combinations(units: int, depth: int) -> np.ndarray:
    """Every non-increasing choice of up to ``depth`` positive lengths with the sum ``units``.

    One row each, padded with zeros.
    """
    found: list[list[int]] = []

    def extend(chosen: list[int], left: int, largest: int) -> None:
        if left == 0:
            found.append(chosen + [0] * (depth - len(chosen)))
        elif len(chosen) < depth:
            slots = depth - len(chosen)
            for part in range(min(left, largest), -(-left // slots) - 1, -1):
                extend([*chosen, part], left - part, part)

    extend([], units, units)
    return np.array(found, dtype=np.int64)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the smallest |a x - b|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0.0))) * a.shape[0]
    for _ in range(3 * a.shape[0]):
        slope = np.where(active, -np.inf, a.T @ (b - a @ x))
        j = int(np.argmax(slope))
        if slope[j] <= tolerance:
            break
        active[j] = True
        while True:
            trial = np.zeros_like(x)
            own = a[:, active]
            trial[active] = np.linalg.solve(own.T @ own + 1e-9 * np.eye(own.shape[1]), own.T @ b)
            negative = active & (trial <= 1e-12)
            if not negative.any():
                break
            ratio = x[negative] / np.maximum(x[negative] - trial[negative], 1e-300)
            x = x + min(1.0, float(ratio.min())) * (trial - x)
            active &= x > 1e-12
            x[~active] = 0.0
        x = trial
    return x


def plan_windows(histogram: np.ndarray, depth: int) -> list[tuple[int, list[int]]]:
    """How often to use which combination of lengths: ``(repeats, lengths)``.

    ``histogram[c]`` counts pieces of length class ``c``; the last class fills a window.
    Every piece is used exactly once and no window is overfull.
    """
    units, left, plan = len(histogram) - 1, histogram.astype(np.int64).copy(), []
    choices = combinations(units, depth)
    matrix = np.zeros((units + 1, len(choices)))
    for k in range(depth):
        np.add.at(matrix, (choices[:, k], np.arange(len(choices))), choices[:, k] > 0)
    wanted = np.floor(non_negative_least_squares(matrix, left.astype(float)) + 0.5).astype(np.int64)
    for j in np.argsort(-wanted, kind="stable"):
        uses = matrix[:, j].astype(np.int64)
        need = uses > 0
        times = min(int(wanted[j]), int((left[need] // uses[need]).min()))
        if times > 0:
            plan.append((times, [int(c) for c in choices[j] if c]))
            left -= times * uses
    while (present := np.flatnonzero(left)).size:
        chosen, room, uses = [], units, np.zeros_like(left)
        for c in present[::-1]:
            k = min(room // int(c), int(left[c]))
            chosen += [int(c)] * k
            uses[c], room = k, room - k * int(c)
        need = uses > 0
        times = int((left[need] // uses[need]).min())
        plan.append((times, chosen))
        left -= times * uses
    return plan


def pack_pieces(pieces: DataFrame, window: int, grain: int = 8, depth: int = 3, group_rows: int = 10_000) -> DataFrame:
    """Place pieces of 1 to ``window`` tokens (column ``length``) into sequences.

    Adds ``sequence_id`` and ``offset``; pieces of a sequence are gapless from 0 and no
    sequence is longer than ``window``, a multiple of ``grain``. Lengths are planned in
    classes of ``grain`` tokens and combinations of up to ``depth`` pieces. Only the
    histogram of classes reaches the driver. Pieces of one class are numbered in groups of
    about ``group_rows``, so a frequent length is spread over many tasks. ``pieces`` is read
    twice and must not change between reads: pass a checkpoint or a stored table with a
    unique (doc_id, start), or repeated rows that are alike in all columns. An empty table
    stays empty.
    """
    size_class = F.ceil(F.col("length") / grain).cast("int")
    total = pieces.groupBy(size_class.alias("class")).count().collect()
    histogram = np.zeros(window // grain + 1, dtype=np.int64)
    for row in total:
        histogram[row["class"]] = row["count"]
    plan = plan_windows(histogram, depth)

    # Pieces of a class are used in the order of their number: each step of the plan takes the next ones.
    used, first_sequence, steps = np.zeros_like(histogram), 0, []
    for times, chosen in plan:
        for c in sorted(set(chosen)):
            each = chosen.count(c)
            steps.append((c, int(used[c]), each, first_sequence))
            used[c] += times * each
        first_sequence += times
    spark = pieces.sparkSession
    step_table = spark.createDataFrame(steps, "class int, first long, each long, sequence long")
    by_class = step_table.groupBy("class").agg(F.sort_array(F.collect_list(F.struct("first", "each", "sequence"))).alias("steps"))

    groups = int(max(1, -(-int(histogram.sum()) // group_rows)))
    keyed = pieces.withColumn("_class", size_class).withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    sizes = keyed.groupBy("_class", "_group").count()
    before = Window.partitionBy("_class").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_class", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_class", "_group").orderBy("doc_id", "start")
    numbered = (
        keyed.withColumn("_number", F.row_number().over(within) - 1)
        .join(starts, ["_class", "_group"])
        .withColumn("_number", F.col("_number") + F.col("_before"))
        .join(F.broadcast(by_class.withColumnRenamed("class", "_class")), "_class")
    )
    step = F.element_at(F.filter("steps", lambda s: s["first"] <= F.col("_number")), -1)
    placed = numbered.withColumn("_step", step).withColumn(
        "sequence_id", F.col("_step.sequence") + F.floor((F.col("_number") - F.col("_step.first")) / F.col("_step.each"))
    )
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_class", "_number").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_token: int = 1, keep_ids: bool = False) -> DataFrame:
    """Cut, tokenise and pack documents: one row for each piece and its place.

    Returns ``doc_id, start, length, doc_tokens, ids_crc32, sequence_id, offset`` and, with
    ``keep_ids``, the token ids themselves. ``ids_crc32`` lets readers check ids that they
    cut again from the text. Null ids and repeated rows are packed like any others.
    """
    pieces = cut_documents(docs, tokenizer_path, window, end_token).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(checkpointed(pieces if keep_ids else pieces.drop("ids")), window)
