"""The trie of conversations against one built from dictionaries."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from faultline.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(str(c))
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        rows.append((
            own[0], len(node), members[node[:-1]][0] if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(ends[node]).encode()).hexdigest(),
        ))
    return sorted(rows)


# Made-up chats that share their first turns, some of them long.
def talks() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(2)
    long = [("user" if i % 2 == 0 else "assistant", rng.choice(["yes", "nö", "", "go on"])) for i in range(45)]
    out = {c: long[: rng.randint(1, 45)] + [("user", str(rng.randint(0, 2)))] * rng.randint(0, 2) for c in range(10, 60)}
    return out | {c: long[:3] for c in range(100, 140)} | {7: [("", "")], 8: [("", ""), ("", "")], 10**12: [("us", "er")], 9: [("use", "r")]}


@pytest.mark.parametrize("piece, span", [(256, 4096), (4, 10), (1, 3), (7, 4096)])
def test_trie_equals_a_plain_one(spark, monkeypatch, piece, span):
    monkeypatch.setattr(conversation_trie, "SPAN", span)
    monkeypatch.setattr(conversation_trie, "ID_SPAN", span)
    chats = talks()
    rows = [(c, t, r or None, x or None, None) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    numbered = conversation_trie.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(5)).drop("depth", "turn")
    starts = numbered.where("position = 1").withColumns({"position": F.lit(0).cast("long"), "role": F.lit(None), "text": F.lit(None)})
    got = conversation_trie.prefix_trie(numbered.unionByName(starts), piece).select(COLUMNS).collect()
    assert sorted(map(tuple, got)) == plain_trie(chats)


def test_turns_are_ordered_with_null_first_and_ties_by_what_is_said(spark):
    rows = [(1, 5, "b", "x"), (1, 5, "a", "z"), (1, 5, "a", None), (1, None, "q", "q"), (1, 5, "b", "x"), (1, -3, "c", "c"), (None, 1, "a", "a")]
    chats = {1: [("q", "q"), ("c", "c"), ("a", ""), ("a", "z"), ("b", "x"), ("b", "x")]}
    got = conversation_trie.conversation_trie(spark.createDataFrame([(*r, None) for r in rows], SCHEMA))
    assert sorted(map(tuple, got.select(COLUMNS).collect())) == plain_trie(chats)
    assert conversation_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
