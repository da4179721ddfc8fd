"""Counts what conversations share, as a trie of their beginnings.

A node is a distinct sequence of first turns.  Each conversation's turns are
cut at half their depth, and the halves again, down to pieces that one row
holds.  All pieces are named at once by what they say; then, from the smallest
halves to the whole, a lower half's name takes that of the upper half before
it, so equal beginnings get equal names wherever they lie.

Totals go the other way.  Each node is counted at the smallest conversation in
it, summed over the later turns of its piece, and the sums of lower halves are
grafted onto the upper ones.  A node's total is then the sum over the
conversations in it.

No step needs a whole conversation or all conversations of a node in one
place, so either may hold most of the turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm import tables

# Turns of one piece, and the values of a turn number that are ordered together.
PIECE = 256
SPAN = 4096
# Ids that are written out together for the digest of a node's last turns.
ID_SPAN = 4096


def number_turns(conversations: DataFrame) -> DataFrame:
    """Add position, from 1 within each conv_id, and n_turns, the conversation's number of turns.

    Ordered by turn, a null first, then role and text.  Rows without a conv_id
    belong to no conversation and are left out.
    """
    span = F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62))).alias("_span")
    rows = conversations.where("conv_id is not null").select("*", span)
    before = Window.partitionBy("conv_id").orderBy("_span")
    whole = Window.partitionBy("conv_id")
    spans = rows.groupBy("conv_id", "_span").count().select(
        "conv_id", "_span",
        (F.sum("count").over(before) - F.col("count")).alias("_before"),
        F.sum("count").over(whole).alias("n_turns"),
    )
    within = Window.partitionBy("conv_id", "_span").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (
        rows.join(spans, ["conv_id", "_span"])
        .withColumn("position", F.col("_before") + F.row_number().over(within))
        .drop("_span", "_before")
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of a table of turns: conv_id, turn, role and text; see ``prefix_trie``."""
    turns = number_turns(conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )).drop("turn")
    starts = turns.select("conv_id", "n_turns").distinct().select(
        "conv_id", "n_turns", F.lit(0).cast("long").alias("position"), F.lit("").alias("role"), F.lit("").alias("text")
    )
    return prefix_trie(turns.unionByName(starts))


def prefix_trie(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """One row per node of the trie of conversations.

    ``turns`` has conv_id, position, n_turns, role and text.  The positions of a
    conversation go from 1 to n_turns, and each has one more row with position
    0 for its start, also if it has no turns.  A null role or text is an empty
    one; no rows give no nodes.

    Columns: conv_id (the smallest conversation in the node), depth,
    parent_conv_id, n_convs, n_children, n_leaves (nodes without children in
    its subtree), saved_tokens (bytes of text that need no second storing, over
    its subtree) and ends_sha256 (digest of the ids that end there).
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    said = _short(F.concat(F.length(role), F.lit(" "), role, text))
    items = turns.select(
        "conv_id", "n_turns",
        F.floor(F.col("position") / piece).alias("piece"),
        F.struct(
            F.col("position").alias("depth"),
            F.when(F.col("position") > 0, said).otherwise("").alias("key"),
            F.octet_length(text).cast("long").alias("size"),
        ).alias("item"),
    )
    pieces = tables.kept(
        items.groupBy("conv_id", "piece", "n_turns").agg(F.array_sort(F.collect_list("item")).alias("items")),
        "conversation-pieces",
    )
    n_pieces = (pieces.agg(F.max("piece")).first()[0] or 0) + 1
    rows = tables.kept(_named(pieces, n_pieces), "conversation-turns")
    ends_here = F.col("depth") == F.col("n_turns")
    nodes = tables.kept(
        rows.groupBy("depth", "name").agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.min("above").alias("above"),
            ((F.count(F.lit(1)) - 1) * F.max("size")).alias("saved"),
            # Where no conversation goes on there are no children.
            F.min(ends_here).cast("long").alias("leaf"),
        ),
        "conversation-nodes",
    )
    totals = _subtree_sums(rows, nodes, piece, n_pieces)
    children = nodes.where("depth > 0").groupBy(F.col("above").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = _digests(rows.where(ends_here).select("name", "conv_id"))
    parents = nodes.select(F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "name").join(children, "name", "left").join(ends, "name", "left").join(parents, "above", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )


def _short(value: Column) -> Column:
    """128 bits of a digest, as text: enough for no two beginnings ever to meet by chance."""
    return F.substring(F.sha2(value, 256), 1, 32)


def _named(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """One row per turn: the name of the conversation up to it, and of that up to the turn before."""
    upto = lambda x, i: F.struct(
        x["depth"].alias("depth"), x["size"].alias("size"),
        _short(F.array_join(F.transform(F.slice("items", 1, i + 1), lambda y: y["key"]), "")).alias("name"),
    )
    named = pieces.select("conv_id", "piece", "n_turns", F.transform("items", upto).alias("items"))
    if n_pieces > 1:
        named = tables.kept(named, "conversation-pieces")
        named = named.join(_names_above(named, n_pieces), ["conv_id", "piece"])
        whole = lambda x: F.struct(
            x["depth"].alias("depth"), x["size"].alias("size"), F.aggregate("uppers", x["name"], _below).alias("name")
        )
        named = named.withColumn("items", F.transform("items", whole))
    else:
        named = named.withColumn("before", F.lit(None).cast("string"))
    above = lambda x, i: F.struct(
        x.alias("turn"), F.when(i > 0, F.get("items", i - 1)["name"]).otherwise(F.col("before")).alias("above")
    )
    one = named.select("conv_id", "piece", "n_turns", F.explode(F.transform("items", above)).alias("t"))
    return one.select("conv_id", "piece", "n_turns", "t.turn.depth", "t.turn.size", "t.turn.name", "t.above")


def _below(name: Column, upper: Column) -> Column:
    """The name of a beginning of a lower half, told by what the upper half says."""
    return _short(F.concat(upper, name))


def _names_above(named: DataFrame, n_pieces: int) -> DataFrame:
    """Per piece the names of the upper halves above it, smallest half first, and of all before it."""
    cut = named.select(
        "conv_id", "piece", F.array().cast("array<string>").alias("uppers"), F.element_at("items", -1)["name"].alias("whole")
    )
    half = 1
    while half < n_pieces:
        below = F.sequence(F.col("piece") + 1, F.col("piece") + half)
        upper = cut.where(F.col("piece") % (2 * half) == half - 1).select(
            "conv_id", F.explode(below).alias("piece"), F.col("whole").alias("upper")
        )
        is_lower = F.col("upper").isNotNull()
        cut = tables.kept(
            cut.join(upper, ["conv_id", "piece"], "left").select(
                "conv_id", "piece",
                F.when(is_lower, F.array_append("uppers", F.col("upper"))).otherwise(F.col("uppers")).alias("uppers"),
                F.when(is_lower, _below(F.col("whole"), F.col("upper"))).otherwise(F.col("whole")).alias("whole"),
            ),
            "conversation-cuts",
        )
        half *= 2
    before = cut.select("conv_id", (F.col("piece") + 1).alias("piece"), F.col("whole").alias("before"))
    return cut.drop("whole").join(before, ["conv_id", "piece"], "left")


def _subtree_sums(rows: DataFrame, nodes: DataFrame, piece: int, n_pieces: int) -> DataFrame:
    """Per node's name the leaves and the saved bytes of its subtree."""
    own = nodes.select("conv_id", "depth", "saved", "leaf")
    later = Window.partitionBy("conv_id", "piece").orderBy(F.desc("depth"))
    sums = rows.join(own, ["conv_id", "depth"], "left").select(
        "conv_id", "piece", "name", F.sum("saved").over(later).alias("saved"), F.sum("leaf").over(later).alias("leaf")
    )
    if n_pieces > 1:
        sums = sums.join(_sums_after(own, piece, n_pieces), ["conv_id", "piece"], "left").select(
            "name",
            (F.coalesce("saved", F.lit(0)) + F.coalesce("saved_after", F.lit(0))).alias("saved"),
            (F.coalesce("leaf", F.lit(0)) + F.coalesce("leaf_after", F.lit(0))).alias("leaf"),
        )
    return sums.groupBy("name").agg(
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens")
    )


def _sums_after(own: DataFrame, piece: int, n_pieces: int) -> DataFrame:
    """Per piece the sums of all later pieces of its conversation, gathered half by half."""
    at = F.floor(F.col("depth") / piece).alias("piece")
    each = tables.kept(own.groupBy("conv_id", at).agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")), "piece-sums")
    grafts, half = None, 1
    while half < n_pieces:
        block = F.floor(F.col("piece") / (2 * half)) * (2 * half)
        lower = each.where(F.col("piece") % (2 * half) >= half).groupBy("conv_id", block.alias("first")).agg(
            F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")
        )
        upper = F.sequence(F.col("first"), F.col("first") + half - 1)
        graft = lower.select("conv_id", F.explode(upper).alias("piece"), "saved", "leaf")
        grafts = graft if grafts is None else grafts.unionByName(graft)
        half *= 2
    return grafts.groupBy("conv_id", "piece").agg(F.sum("saved").alias("saved_after"), F.sum("leaf").alias("leaf_after"))


def _digests(ends: DataFrame) -> DataFrame:
    """Per name the SHA-256 of its ids in ascending order, joined by commas.

    The ids are written out in spans and hashed one span after the other, so
    memory stays bounded however many end at one node.
    """
    spans = ends.groupBy("name", F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, digest = None, hashlib.sha256()
        for frame in frames:
            done = []
            for own, ids in zip(frame["name"], frame["ids"]):
                if own == name:
                    digest.update(b",")
                else:
                    if name is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = own, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if name is not None:
            yield pd.DataFrame({"name": [name], "ends_sha256": [digest.hexdigest()]})

    ordered = spans.repartition("name").sortWithinPartitions("name", "span").select("name", "ids")
    return ordered.mapInPandas(hashed, "name string, ends_sha256 string")
