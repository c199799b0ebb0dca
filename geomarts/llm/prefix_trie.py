"""Which beginnings conversations share, and what caching or packing them once would save.

Conversations that start with the same turns run through the same nodes of a prefix trie.
Totals of whole subtrees come from parallel tree contraction: leaves are raked into their
parents and half of the single-child chains are spliced out, round after round, until only
the root is left; then the spliced nodes get their totals back in reverse order. So a
conversation of a thousand turns takes some more rounds, not a thousand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.components import stored
from geomarts.llm.words import map_rows

_BLOCK = 1_000
_TIE_CHARACTERS = 64


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation: ``conv_id, position, role, text``.

    ``turns`` has ``conv_id, turn, role, text``. Places run without gaps from 1 in the order of
    ``turn``, nulls first; turns with the same number are ordered by role, then by the first 64
    characters of the text, then by a hash of it. Null roles and texts become empty, rows
    without a ``conv_id`` are left out, and repeated rows are turns of their own. Rows are
    sorted over all tasks at once, so one endless conversation is spread like any other.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    slim = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role").alias("role"), text("text").alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "_start", "_hash", "_copy"]
    keyed = slim.select(
        "*", F.substring("text", 1, _TIE_CHARACTERS).alias("_start"), F.xxhash64("text").alias("_hash"), F.monotonically_increasing_id().alias("_copy")
    )
    sorted_rows = stored(keyed.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "turns")
    sizes = sorted_rows.groupBy("conv_id", "_part").count()
    before = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one conversation crosses the border between two parts, so there are fewer rows than parts.
    skipped = sizes.withColumn("_skipped", F.sum("count").over(before)).where("_skipped IS NOT NULL").select("conv_id", "_part", "_skipped")
    within = Window.partitionBy("conv_id", "_part").orderBy(*order[1:])
    return (
        sorted_rows.withColumn("_place", F.row_number().over(within))
        .join(F.broadcast(skipped), ["conv_id", "_part"], "left")
        .select("conv_id", (F.col("_place") + F.coalesce("_skipped", F.lit(0))).alias("position"), "role", "text")
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: 120 bits that stand for all turns up to it, and for all before it.

    The bits of single turns depend on their position and are combined by exclusive or,
    first inside blocks of turns and then over the blocks.
    """
    digest = F.sha2(F.concat_ws("|", "position", F.length("role"), "role", "text"), 256)
    part = lambda first: F.conv(F.substring(F.col("_digest"), first, 15), 16, 10).cast("long")
    own = (
        turns.select("conv_id", "position", F.length("text").cast("long").alias("size"), digest.alias("_digest"))
        .select("conv_id", "position", "size", part(1).alias("_x"), part(16).alias("_y"))
        .withColumn("_block", F.floor(F.col("position") / _BLOCK))
    )
    blocks = own.groupBy("conv_id", "_block").agg(F.bit_xor("_x").alias("_bx"), F.bit_xor("_y").alias("_by"))
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.select("conv_id", "_block", F.bit_xor("_bx").over(before).alias("_bx"), F.bit_xor("_by").over(before).alias("_by")).where("_block > 0")
    upto = Window.partitionBy("conv_id", "_block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    x, y = (F.bit_xor(own).over(upto).bitwiseXOR(F.coalesce(block, F.lit(0))) for own, block in (("_x", "_bx"), ("_y", "_by")))
    return (
        own.join(earlier, ["conv_id", "_block"], "left")
        .select("conv_id", "position", "size", "_x", "_y", x.alias("x"), y.alias("y"))
        .select("conv_id", F.col("position").alias("depth"), "size", "x", "y", F.col("x").bitwiseXOR(F.col("_x")).alias("px"), F.col("y").bitwiseXOR(F.col("_y")).alias("py"))
    )


def _passed(nodes: DataFrame, *messages: Column) -> DataFrame:
    """Let every node send ``messages`` (structs of some of the fields below, or null) and add up what each one gets."""
    fields = "id", "parent", "leaves", "total", "edge_leaves", "edge_total", "kids", "kid", "new_parent", "new_kid", "spliced", "less_leaves", "less_total"
    sent = nodes.select(F.explode(F.array_compact(F.array(*messages))).alias("m")).select("m.*")
    summed = [F.sum(c).alias(c) for c in ("leaves", "total", "edge_leaves", "edge_total", "kids")]
    return sent.groupBy("id").agg(
        F.coalesce(F.max("new_parent"), F.max("parent")).alias("parent"),
        *summed,
        F.coalesce(F.max("new_kid"), F.max("kid")).alias("kid"),
        *(F.max(c).alias(c) for c in fields[-3:]),
    )


def _message(to: str | Column, **columns: str | Column | int) -> Column:
    """One message to the node ``to``; what it does not name adds nothing."""
    sums = dict.fromkeys(("leaves", "total", "edge_leaves", "edge_total", "kids"), 0)
    others = dict.fromkeys(("parent", "kid", "new_parent", "new_kid", "spliced", "less_leaves", "less_total"))
    value = lambda v: F.col(v) if isinstance(v, str) else v if isinstance(v, Column) else F.lit(v)
    return F.struct(*(value(v).cast("long").alias(k) for k, v in ({"id": to} | sums | others | columns).items()))


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sums over all subtrees of a tree by contraction: ``id, children, leaves, total``.

    ``nodes`` has ``id`` (unique), ``parent`` (null for the root) and ``amount``. ``leaves`` counts
    the childless nodes of the subtree, ``total`` adds up ``amount``; both include its top.
    """
    inner, below_root = F.col("kids") > 0, F.col("parent").isNotNull()
    # Edges carry what was spliced out between a node and its parent.
    itself = {c: c for c in ("parent", "leaves", "total", "edge_leaves", "edge_total")}
    report = F.when(below_root, _message("parent", kids=1, kid="id"))
    tree = stored(_passed(nodes, _message("id", parent="parent", total="amount"), report), "trie")
    rounds = [tree]
    while not tree.where(below_root).isEmpty():
        # Rake: leaves add their totals to their parents and go.
        leaves = F.greatest("leaves", F.lit(1)) + F.col("edge_leaves")
        given = F.when(~inner & below_root, _message("parent", leaves=leaves, total=F.col("total") + F.col("edge_total")))
        raked = _passed(tree, F.when(inner, _message("id", **itself)), F.when(inner, report), given)
        # Compress: nodes with one child go if their coin shows heads and that of the child tails, so no two neighbours do.
        heads = lambda node: F.pmod(F.xxhash64(node, F.lit(len(rounds))), F.lit(2)) == 0
        out = (F.col("kids") == 1) & below_root & heads("id") & ~heads("kid")
        more = {"edge_leaves": F.col("leaves") + F.col("edge_leaves"), "edge_total": F.col("total") + F.col("edge_total")}
        less = {"less_leaves": "edge_leaves", "less_total": "edge_total"}
        stay = F.when(~F.coalesce(out, F.lit(False)), _message("id", **itself, kids="kids", kid="kid"))
        tree = stored(_passed(raked, stay, F.when(out, _message("kid", new_parent="parent", spliced="id", **more, **less)), F.when(out, _message("parent", new_kid="kid"))), "trie")
        rounds.append(tree)
    # Leaves of any round know their totals; a spliced node has those of its child and what lay between.
    known = reduce(DataFrame.unionByName, (t.where(~inner).select("id", F.greatest("leaves", F.lit(1)).alias("leaves"), "total") for t in rounds))
    for tree in reversed(rounds[1:]):
        between = tree.where("spliced IS NOT NULL").select(
            "id", "spliced", (F.col("edge_leaves") - F.col("less_leaves")).alias("more_leaves"), (F.col("edge_total") - F.col("less_total")).alias("more_total")
        )
        again = between.join(known, "id").select(F.col("spliced").alias("id"), (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("total") + F.col("more_total")).alias("total"))
        known = known.unionByName(stored(again, "trie"))
    return known.join(rounds[0].select("id", F.col("kids").alias("children")), "id").select("id", "children", "leaves", "total")


def _ends(last: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are joined in ranges of 4,096 first. A hash has to read its input in order, so one
    task reads the few joined ranges of a node, one at a time.
    """
    node = ["depth", "x", "y"]
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    ranges = last.groupBy(*node, F.floor(F.col("conv_id") / 4096).alias("range")).agg(joined.alias("ids"))

    def hashed(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, own in groupby(rows, key=lambda row: row[:3]):
            digest = hashlib.sha256()
            for i, row in enumerate(own):
                digest.update((("," if i else "") + row[3]).encode())
            yield *key, digest.hexdigest()

    return map_rows(ranges.repartition(*node).sortWithinPartitions(*node, "range").select(*node, "ids"), hashed, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, with what its subtree holds.

    ``turns`` is as returned by ``number_turns``; ``conversations`` has a ``conv_id`` for each
    conversation and is needed only if some have no turns. A node is a sequence of turns
    (role and text) from the first on; the root, at depth 0, has none. Returns ``conv_id``
    (the smallest of the conversations through the node), ``depth, parent_conv_id`` (the
    parent's ``conv_id``; null for the root), ``n_convs, n_children, n_leaves`` (childless nodes
    of the subtree), ``saved_tokens`` (characters of the last turn times all conversations
    but one, over the subtree) and ``ends_sha256`` (of the ids of the conversations that end
    here, ascending, joined by commas; an empty text if there are none). Without any
    conversation there are no nodes.
    """
    prefixes = stored(_prefixes(turns), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "x", "y")).alias("end"))
    ids = turns.select("conv_id") if conversations is None else conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
    zero = F.lit(0).cast("long")
    last = stored(ids.distinct().join(last, "conv_id", "left").select("conv_id", *(F.coalesce(F.col(f"end.{c}"), zero).alias(c) for c in ("depth", "x", "y"))), "ends")
    nodes = prefixes.groupBy("depth", "x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("px", "py", "size"))
    )
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*(zero.alias(c) for c in ("depth", "x", "y")), "conv_id", "n_convs", *(zero.alias(c) for c in ("px", "py", "size")))
    nodes = stored(nodes.unionByName(root).withColumn("id", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = stored(nodes.join(parents, ["depth", "px", "py"], "left"), "linked")
    totals = subtree_totals(linked.select("id", "parent", ((F.col("n_convs") - 1) * F.col("size")).alias("amount")))
    nobody = hashlib.sha256(b"").hexdigest()
    return (
        linked.join(totals, "id")
        .join(_ends(last), ["depth", "x", "y"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.col("children").alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("total").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
        )
    )
