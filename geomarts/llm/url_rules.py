"""Which URLs to crawl or keep, by hand-written rules and by rules mined from their verdicts.

Hand-written rules name a host and a path. Every URL that fits one is also a labelled
example: frequent combinations of its words that nearly always go with one verdict become
further rules, which judge the URLs that no hand-written rule covers. Everything is a
DataFrame expression or Spark's own FP-growth.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.components import stored

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the hand-written ``rules`` (host, start of the path, verdict) that fits, as ``rule, verdict``; else null.

    A rule fits its host and all subdomains. Of equally long rules the one with the longer
    host wins, then one that blocks.
    """
    found = [
        F.when(
            ((host == own) | host.endswith(f".{own}")) & path.startswith(start),
            F.struct(F.lit(len(own + start)).alias("length"), F.lit(len(own)).alias("host"), F.lit(verdict).alias("verdict"), F.lit(own + start).alias("rule")),
        )
        for own, start, verdict in rules
    ]
    best = F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<verdict: string, rule: string>")
    return F.when(best.isNotNull(), F.struct(best["rule"].alias("rule"), best["verdict"].alias("verdict")))


def url_words(host: Column, path: Column) -> Column:
    """Distinct words of a URL: labels of the host as ``@label``, words of the path as ``/word``."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda w: w != ""), lambda w: F.concat(F.lit("@"), w))
    words = F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.concat(labels, F.transform(words, lambda w: F.concat(F.lit("/"), w))))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.9, width: int = 12, min_rows: int = 10) -> DataFrame:
    """Word combinations that go with one verdict: ``words, verdict, confidence, support``.

    ``labelled`` has ``words`` (an array) and ``verdict``. A combination must occur, with the
    verdict, in ``min_support`` of all rows and in ``min_rows`` at least, and ``min_confidence`` of
    the rows that hold it must have the verdict. Combinations are sought among the ``width`` words of each URL that say
    most about the verdict, so a URL adds at most 2 to the power of ``width`` of them. Frequent
    words, at most the words per URL over ``min_support``, are few enough to be sent to every
    executor. Rows without a verdict are left out; an empty table gives no rules.
    """
    rows = labelled.where("verdict IS NOT NULL").select(F.monotonically_increasing_id().alias("_row"), "words", "verdict")
    total = rows.agg(F.count("*").alias("n"), F.avg((F.col("verdict") == BLOCK).cast("int")).alias("blocked")).first()
    support = min(1.0, max(min_support, min_rows / max(total["n"], 1)))
    blocked = F.avg((F.col("verdict") == BLOCK).cast("int"))
    frequent = (
        rows.select(F.explode("words").alias("word"), "verdict")
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.abs(blocked - F.lit(total["blocked"] or 0.0)).alias("leaning"))
        .where(F.col("n") >= support * total["n"])
        .select("word", (F.col("leaning") * F.sqrt("n")).alias("weight"))
    )
    telling = F.slice(F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False), 1, width)["word"]
    baskets = (
        rows.select("_row", "verdict", F.explode("words").alias("word"))
        .join(F.broadcast(frequent), "word")
        .groupBy("_row", "verdict")
        .agg(telling.alias("words"))
        .select(F.concat("words", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    )
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets).associationRules
    verdict = F.col("consequent")[0]
    return found.where(verdict.startswith("=")).select(
        F.sort_array("antecedent").alias("words"), F.substring(verdict, 2, 100).alias("verdict"), "confidence", "support"
    )


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]], otherwise: str = ALLOW, column: str = "url", **mining: float) -> DataFrame:
    """``urls`` with the columns ``host, path, rule, verdict``, one row for each of its rows.

    The longest fitting rule of ``rules`` decides. Other URLs get the verdict of the mined rule
    with the highest confidence, then support, then of blocking, whose words they all have, and
    ``otherwise`` where there is none; their ``rule`` is null. Each mined rule is listed under
    one of its words, and a URL is held only against the lists of its own words. Null URLs and
    those without ``://`` have an empty host and path. Columns of ``urls`` with these four names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    parts = urls.select(F.struct(*kept).alias("_given"), url_host(F.col(column)).alias("host"), url_path(F.col(column)).alias("path"))
    fitted = parts.withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    worded = fitted.withColumn("_words", url_words(F.col("host"), F.col("path")))
    mined = mine_rules(worded.select(F.col("_words").alias("words"), F.col("_fit.verdict").alias("verdict")), **mining)
    # Words of paths sort before the labels of hosts, which more URLs share, and so make the shorter lists.
    lists = stored(
        mined.groupBy(F.col("words")[0].alias("_word")).agg(F.collect_list(F.struct("confidence", "support", "verdict", "words")).alias("_rules")), "url-rules"
    )
    held = F.filter("_rules", lambda r: F.size(F.array_except(r["words"], F.col("_words"))) == 0)
    best = F.array_max(F.transform(held, lambda r: F.struct(r["confidence"], r["support"], r["verdict"].alias("verdict"))))
    # A URL is repeated for each of its words, but only its first copy carries its columns.
    carried = ["_given", "host", "path", "_fit"]
    each = worded.select("*", F.monotonically_increasing_id().alias("_row")).select(
        *carried, "_words", "_row", F.posexplode_outer(F.when(F.col("_fit").isNull(), F.col("_words"))).alias("_at", "_word")
    )
    return (
        each.select("_row", "_words", "_word", *(F.when(F.coalesce("_at", F.lit(0)) == 0, F.col(c)).alias(c) for c in carried))
        .join(lists, "_word", "left")
        .groupBy("_row")
        .agg(*(F.first(c, ignorenulls=True).alias(c) for c in carried), F.max(best).alias("_best"))
        .select("_given.*", "host", "path", F.col("_fit.rule").alias("rule"), F.coalesce("_fit.verdict", "_best.verdict", F.lit(otherwise)).alias("verdict"))
    )
