"""Quality rules for documents: an ordered list of threshold rules learned from labels.

Text statistics are computed for every document. Sequential covering learns rules
from labelled ones: a rule grows by the threshold that gains most information, is
pruned on held-back rows, and takes the rows it covers out of the next search. The
list becomes one Spark conditional expression that people can read and edit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.words import WHITE_SPACE, SpanHasher, map_rows, shingle_hashes, utf8, word_spans

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# What the rules test, as Spark SQL over the statistics.
FEATURES = {
    "n_words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_words_share": "n_repeat_words / greatest(n_words, 1)",
}


def _statistics(text: bytes) -> tuple[int, ...]:
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_spans(data, WHITE_SPACE)
    n = len(starts)
    characters = np.count_nonzero((data & 0xC0) != 0x80) - np.count_nonzero(WHITE_SPACE[data])
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if n >= 3:
        windows = shingle_hashes(SpanHasher(data)(starts, ends), 3)
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            twice = np.zeros(len(windows), dtype=bool)
            twice[order[1:][same]] = True
            twice[order[:-1][same]] = True
            covered = np.zeros(n, dtype=bool)
            for i in range(3):
                covered[i : i + len(twice)] |= twice
            repeated = np.count_nonzero(covered)
    return n, int(characters), int(np.count_nonzero(_SYMBOL[data])), len(lines) - len(set(lines)), int(repeated)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word and repetition statistics of every document, one row each.

    Words are runs of anything but ASCII white space. ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words inside
    any three-word window that occurs more than once in the text. Null and empty
    texts have zeros; null ids, repeated rows and other columns do no harm.
    """

    def rows(documents):
        for doc_id, text in documents:
            yield doc_id, *_statistics(text)

    return map_rows(docs.select(F.col("doc_id").cast("long"), utf8()), rows, "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS))


@dataclass(frozen=True)
class Rule:
    """Documents meeting every (feature, is_at_least, threshold) condition are dropped."""

    conditions: tuple[tuple[str, bool, float], ...]
    precision: float

    def sql(self) -> str:
        return " AND ".join(f"{FEATURES[f]} {'>=' if up else '<'} {t!r}D" for f, up, t in self.conditions)


def _covered(x: np.ndarray, conditions: list[tuple[int, bool, float]]) -> np.ndarray:
    hit = np.ones(len(x), dtype=bool)
    for f, up, t in conditions:
        hit &= (x[:, f] >= t) == up
    return hit


def _grow(x: np.ndarray, bad: np.ndarray, most: int) -> list[tuple[int, bool, float]]:
    """Add the threshold with the largest information gain until no good row is covered."""
    conditions: list[tuple[int, bool, float]] = []
    hit = np.ones(len(x), dtype=bool)
    while len(conditions) < most and (hit & ~bad).any():
        p, n = np.count_nonzero(hit & bad), np.count_nonzero(hit & ~bad)
        best = (1e-9, None)
        for f in range(x.shape[1]):
            values = np.unique(x[hit, f])
            cuts = (values[1:] + values[:-1]) / 2
            if not len(cuts):
                continue
            cuts = np.unique(np.concatenate([np.quantile(cuts, np.linspace(0, 1, 65)), cuts[[0, -1]]]))
            good_sorted, bad_sorted = np.sort(x[hit & ~bad, f]), np.sort(x[hit & bad, f])
            for up in (True, False):
                pp = np.searchsorted(bad_sorted, cuts)
                nn = np.searchsorted(good_sorted, cuts)
                if up:
                    pp, nn = p - pp, n - nn
                gain = np.where(pp > 0, pp * (np.log2(np.maximum(pp, 1) / np.maximum(pp + nn, 1)) - np.log2(p / (p + n))), 0)
                i = int(np.argmax(gain))
                if gain[i] > best[0]:
                    best = (float(gain[i]), (f, up, float(cuts[i])))
        if best[1] is None:
            break
        conditions.append(best[1])
        hit = _covered(x, conditions)
    return conditions


def _prune(x: np.ndarray, bad: np.ndarray, conditions: list) -> tuple[list, float]:
    """The shortest beginning of a rule with the best worth on held-back rows; its precision there."""
    best = (-1.0, 0.0, conditions)
    for k in range(1, len(conditions) + 1):
        hit = _covered(x, conditions[:k])
        p, n = np.count_nonzero(hit & bad), np.count_nonzero(hit & ~bad)
        worth = (p - n) / (p + n) if p + n else -1.0
        if worth > best[0]:
            best = (worth, (p + 1) / (p + n + 2), conditions[:k])
    return best[2], best[1]


def learn_rules(
    labelled: DataFrame, max_examples: int = 50_000, min_precision: float = 0.9, max_conditions: int = 4, max_rules: int = 20
) -> list[Rule]:
    """Learn the rule list from text statistics with a ``quality`` column (1 keep, 0 drop).

    Rules are fitted on at most ``max_examples`` labelled documents, chosen by a hash of
    their id. Rows without a label or without words are left out. A rule is taken while
    its precision on held-back rows reaches ``min_precision``; with no labels the list is
    empty and every document is kept.
    """
    chosen = (
        labelled.where("quality IS NOT NULL AND n_words > 0")
        .select("quality", *(F.expr(sql).alias(f"feature_{name}") for name, sql in FEATURES.items()), F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "quality", *(f"feature_{name}" for name in FEATURES))
        .limit(max_examples)
        .collect()
    )
    table = np.array([tuple(r)[:-1] for r in chosen], dtype=float).reshape(-1, 1 + len(FEATURES))
    x, bad, held = table[:, 1:], table[:, 0] == 0, np.arange(len(table)) % 3 == 2
    names, rules = list(FEATURES), []
    while len(rules) < max_rules and (bad & ~held).any():
        conditions = _grow(x[~held], bad[~held], max_conditions)
        if not conditions:
            break
        conditions, precision = _prune(x[held], bad[held], conditions)
        if precision < min_precision:
            break
        rules.append(Rule(tuple((names[f], up, t) for f, up, t in conditions), precision))
        rest = ~_covered(x, conditions)
        x, bad, held = x[rest], bad[rest], held[rest]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The rule list as one conditional expression over the statistics: keep or drop."""
    keep = F
    for rule in rules:
        keep = keep.when(F.expr(rule.sql()), F.lit(False))
    return keep.otherwise(F.lit(True)) if rules else F.lit(True)
