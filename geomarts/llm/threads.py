"""Conversations rebuilt from the quotations in messages.

Mail and forum messages repeat what they answer, behind ``>`` signs. Each quoted passage is
normalised, hashed with the passages it quotes in turn, and joined to the message that first
wrote it. These links give every
message its parent, the conversation it belongs to and its depth, and the quotations can
be dropped. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.components import stored


def _lines(text: Column) -> Column:
    """Quote level and content of every line; levels may be written ``>>`` or ``> >``."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), r"\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, r"^[ \t>]*>", 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, r"^[ \t>]*>[ \t]?", "").alias("line"),
        ),
    )


def _without_gaps(lines: Column) -> Column:
    """The same lines with their levels numbered 0, 1, 2, ... in place of the signs in front; 0 stays with unquoted lines."""
    levels = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0)), lines["level"])))
    return F.transform(lines, lambda x: F.struct((F.array_position(levels, x["level"]) - 1).cast("int").alias("level"), x["line"].alias("line")))


def _normalised(lines: Column) -> Column:
    """Letters and digits of some lines in lower case, words one space apart."""
    return F.trim(F.regexp_replace(F.lower(F.array_join(lines["line"], " ")), r"[^\p{L}\p{N}]+", " "))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Reply structure of messages: ``message_id, conversation_id, parent_id, depth, text``.

    ``messages`` has ``message_id`` (rising with time) and ``text``. The passage quoted at the
    first level, or one of its lines of at least four words, names the parent, always an
    earlier message. Of several that wrote it, the parent is the one that quotes most of the
    deeper passages itself, then one whose whole text is quoted before a line, then the earliest.
    A shorter line says so little that it names a parent only if a single earlier message has it.
    If nobody wrote the first level, the nearest deeper level names an ancestor instead.
    ``text`` is the message without quotations. Order by ``conversation_id, depth, message_id`` to
    read replies after what they answer. Messages that quote nothing known start a
    conversation, as do null and blank texts; rows without an id have no conversation. Rows
    that repeat an id and text get the same links; other columns are ignored.
    """
    digest = lambda words: F.when(words != "", F.sha2(words, 256)).otherwise("")
    passage = lambda level: digest(_normalised(F.filter("lines", lambda x: x["level"] == level)))
    single = F.transform("lines", lambda x: F.struct(x["level"].alias("level"), _normalised(F.array(x)).alias("words")))
    digested = lambda lines: F.transform(lines, lambda x: F.struct(x["level"].alias("level"), digest(x["words"]).alias("digest")))
    parsed = stored(
        messages.select(F.col("message_id").cast("long"), _lines(F.col("text").cast("string")).alias("lines"), "text")
        .withColumn("lines", _without_gaps(F.col("lines")))
        .select(
            "message_id",
            F.when(F.col("text").isNotNull(), F.trim(F.array_join(F.filter("lines", lambda x: x["level"] == 0)["line"], "\n"), F.lit("\n \t"))).alias("text"),
            F.transform(F.sequence(F.lit(0), F.array_max("lines.level")), passage).alias("passages"),
            digested(F.filter(single, lambda x: F.size(F.split(x["words"], " ")) >= 4)).alias("longer"),
            digested(F.filter(single, lambda x: (x["words"] != "") & (F.size(F.split(x["words"], " ")) < 4))).alias("shorter"),
        )
    )

    def digests(levels: str) -> DataFrame:
        """Digests of the passages of some levels and of their longer lines, each alone and with 1, 2, ... deeper passages."""
        whole = F.transform("passages", lambda x, i: F.struct(i.alias("level"), x.alias("digest"), F.lit(0).alias("part")))
        lines = F.transform("longer", lambda x: F.struct(x["level"].alias("level"), x["digest"].alias("digest"), F.lit(1).alias("part")))
        other = F.filter(lines, lambda x: x["digest"] != F.element_at("passages", x["level"] + 1))
        # A level takes as many signs on its lines, so there are fewer digests than characters.
        deeper = F.slice("passages", F.col("unit.level") + 2, F.col("context"))
        return (
            parsed.where("message_id IS NOT NULL")
            .select("message_id", "passages", F.explode(F.concat(whole, other)).alias("unit"))
            .where(f"unit.digest <> '' AND unit.level {levels}")
            .select("message_id", "passages", "unit", F.explode(F.expr("sequence(0, size(passages) - 1 - unit.level)")).alias("context"))
            .where("context = 0 OR passages[unit.level + context] <> ''")
            .select(
                "message_id",
                "unit.level",
                "unit.part",
                "context",
                F.when(F.col("context") == 0, F.col("unit.digest")).otherwise(F.sha2(F.concat_ws("|", "unit.digest", deeper), 256)).alias("digest"),
            )
        )

    first = digests("= 0").groupBy("digest").agg(F.min("message_id").alias("parent_id"))
    candidates = digests("> 0").join(first, "digest").select("message_id", "level", "context", "part", "parent_id")

    # The first two messages with each short line show whether a later one could mean another.
    short = parsed.where("message_id IS NOT NULL").select("message_id", F.explode("shorter").alias("line")).select("message_id", "line.*")
    place = Window.partitionBy("digest").orderBy("message_id")
    two = short.where("level = 0").select("digest", "message_id").distinct().withColumn("place", F.row_number().over(place)).where("place <= 2")
    writers = two.groupBy("digest").agg(F.min("message_id").alias("parent_id"), F.max(F.when(F.col("place") == 2, F.col("message_id"))).alias("second"))
    named = short.where("level > 0").join(writers, "digest").where("second IS NULL OR second >= message_id")
    parents = (
        candidates.unionByName(named.select("message_id", "level", F.lit(0).alias("context"), F.lit(2).alias("part"), "parent_id"))
        .where("parent_id < message_id")
        .groupBy("message_id")
        .agg(F.min(F.struct("level", -F.col("context"), "part", -F.col("parent_id"), "parent_id")).alias("best"))
        .select("message_id", "best.parent_id")
    )
    # Parents are always earlier, so links form trees. Jumping to the ancestor's ancestor halves what is left.
    ids = parsed.where("message_id IS NOT NULL").select("message_id").distinct()
    links = stored(ids.join(parents, "message_id", "left"))
    reached = links.select("message_id", F.coalesce("parent_id", "message_id").alias("root"), F.col("parent_id").isNotNull().cast("long").alias("depth"))
    # Only messages that have not met a root yet are joined again.
    known, open_links = None, stored(reached)
    while not open_links.isEmpty():
        every = open_links if known is None else known.unionByName(open_links)
        further = every.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        jumped = stored(open_links.join(further, "root").select("message_id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "more"))
        met = jumped.where("more = 0").drop("more")
        known, open_links = met if known is None else known.unionByName(met), jumped.where("more > 0").drop("more")
    reached = open_links if known is None else known
    placed = reached.join(links, "message_id").select("message_id", F.col("root").alias("conversation_id"), "parent_id", "depth")
    return parsed.select("message_id", "text").join(placed, "message_id", "left").select("message_id", "conversation_id", "parent_id", "depth", "text")
