"""From raw documents to packed training sequences.

Every stage takes the documents that the one before kept and is stored before the next one
starts, so a stop costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import decontamination, near_duplicates, packing, pseudonyms, toxicity
from geomarts.llm.components import stored
from geomarts.llm.queries import pseudonym_key, table, tokenizer_path


ROW = "_row"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row, stored so that it stays the same; ids may be null or repeated."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def by_row(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` with the number of the row as their id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose number is not a ``doc_id`` of ``rejected``. These have no bound, so they are never broadcast."""
    return docs.join(rejected.select(F.col("doc_id").alias(ROW)).distinct().hint("merge"), ROW, "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    docs = keyed(docs)
    scores = toxicity.score_toxicity(by_row(docs), docs, table(spark, sf_dir, "labels"))
    return without(docs, scores.where("score >= 0.5"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies; blank texts all stay."""
    docs = keyed(docs)
    classes = near_duplicates.near_duplicates(by_row(docs)).select(F.col("doc_id").alias(ROW), "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW)
    first = docs.select("doc_id", ROW).join(classes.hint("merge"), ROW).groupBy("class_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{ROW}").hint("merge"), ROW, "left_semi").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    docs = keyed(docs)
    return without(docs, decontamination.find_leaks(by_row(docs), table(spark, sf_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    hidden = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, placed in sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
