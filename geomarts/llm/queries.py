"""The corpus jobs with production settings, over the tables of a data folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import alignment, decontamination, near_duplicates, packing, pseudonyms, quality, repeats, sharding, token_counts, toxicity, url_rules
from geomarts.session import checkpointed

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
SHARDS = 40
KEY_SETTING = "spark.corpus.pseudonymKey"

# Hand-written rules for URLs: host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 40 shards with equal row counts.

    Each document comes with its size (UTF-8 bytes and 16 for the record) and a checksum
    of its text, so that written shards can be verified.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(slim, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, one row for each piece."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_path(), SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep, by base limits and rules learned from the quality labels.

    Documents under 50 words, or with more than half of their words in repeated
    three-word windows, fail outright; the learned rule list decides on the others.
    """
    statistics = checkpointed(quality.text_statistics(table(spark, folder, "documents")))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.round(F.avg("quality")).alias("quality"))
    rules = quality.learn_rules(statistics.join(labels, "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select(
        "doc_id", *quality.STATISTICS, failed.alias("base_failed"), (~failed & quality.verdict(rules)).alias("kept")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids never serve as examples and measure the result."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score_toxicity(docs, docs, table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose question and answer it contains."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents after the removal of passages that an earlier document has."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies and number of links of every document (five-word shingles, Jaccard 0.8)."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format.
    """
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the session setting ``spark.corpus.pseudonymKey``.

    Set it to link values between runs. Without it, every session draws a random key and keeps it
    in that setting, so nobody can undo the pseudonyms afterwards.
    """
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, to carry embeddings or labels from one to the other."""
    scored = alignment.score_links(table(spark, folder, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URL: hand-written rules, and rules mined from their verdicts for the rest."""
    judged = url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
