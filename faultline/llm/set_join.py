"""Groups texts whose sets of word sequences are nearly equal, by Jaccard similarity.

Two sets that are similar enough differ in few elements, and how few follows
from their size.  That makes a join without all pairs:

* Small sets list all their subsets of the sizes that a similar set must share
  with them; two similar ones have a subset in common.
* Large sets would have too many.  They are cut into ranges of hashes, more
  than there can be differences, so that two similar ones have a whole range
  in common; those that are equal in a range are on one list.

The boundary is the size from which subsets cost more rows than
``MOST_SUBSETS``.  Sets on one list are candidates, which are settled in steps:

1. Each set is compared with the two candidates that stand for most of its
   lists.  That connects nearly all copies of a text at a cost that grows with
   their number only.
2. On lists that still hold unconnected sets, short sketches rule out pairs
   that share a passage but not much else.
3. What is left is compared exactly, in blocks of bounded size.

Texts with equal sets are one set throughout, and of the links found only as
many are passed on as connect the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb, exp, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm import tables
from faultline.llm.graph import components
from faultline.llm.hashing import Shingles, mixed

MOST_SUBSETS = 200
# Sets and elements that one comparison holds.
BLOCK_SETS = 400
BLOCK_ELEMENTS = 1_000_000
# Sketches that one comparison holds.
BLOCK_SKETCHES = 2000
SEEDS = 4


class Signatures:
    """What similar sets have in common, for a similarity in percent."""

    def __init__(self, percent: int):
        self._percent = percent
        self.most_small = 0
        while self._n_subsets(self.most_small + 1) <= MOST_SUBSETS:
            self.most_small += 1
        # Smallest sizes of the classes of large sets; each has its own number of ranges.
        self._classes = [self.most_small + 1]
        self._empty: dict[int, int] = {}

    def differences(self, size: int) -> int:
        """The most elements that are in one of two similar sets only, if the smaller has this size."""
        return size * (100 - self._percent) // self._percent

    def _n_subsets(self, size: int) -> int:
        largest = size * 100 // self._percent
        return sum(comb(largest, left_out) for left_out in range(self.differences(size) + 1))

    def _class_end(self, at: int) -> int:
        while len(self._classes) <= at + 1:
            self._classes.append(self._classes[-1] * 140 // 100 + 1)
        return self._classes[at + 1] - 1

    def _may_be_empty(self, at: int) -> int:
        """As many ranges as the smallest sets of a class leave empty by chance, and two standard deviations more.

        More ranges leave more of them empty, so the number is raised until it
        holds.  Where similar sets may differ in nearly all elements it never
        does; then it is left at a few ranges for each element.
        """
        if at not in self._empty:
            size, least, found = self._classes[at], self.differences(self._class_end(at)) + 1, -1
            needed = 2
            while found < needed and least + needed <= 4 * size:
                found, n = needed, least + needed
                empty = exp(-size / n)
                needed = max(found, ceil(n * empty + 2 * sqrt(n * empty * (1 - (1 + size / n) * empty))))
            self._empty[at] = max(found, 2)
        return self._empty[at]

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Signatures of a sorted set of hashes; those of two similar sets have one in common."""
        size, found = len(elements), []
        smallest = -(-size * self._percent // 100)
        if smallest <= self.most_small:
            found.append(self._subsets(elements, self.differences(min(size, self.most_small))))
        at = 0
        while self._classes[at] <= size:
            if self._class_end(at) >= smallest:
                found.append(self._ranges(elements, at))
            at += 1
            self._class_end(at)
        return np.concatenate(found)

    @staticmethod
    def _subsets(elements: np.ndarray, left_out: int) -> np.ndarray:
        values = mixed(elements)
        total = values.sum(dtype=np.uint64)
        sums = [np.array([total])]
        for n in range(1, min(left_out, len(values) - 1) + 1):
            places = np.array(list(combinations(range(len(values)), n)))
            sums.append(total - values[places].sum(axis=1, dtype=np.uint64))
        return mixed(np.concatenate(sums))

    def _ranges(self, elements: np.ndarray, at: int) -> np.ndarray:
        """Hashes of the ranges that hold elements.

        Two similar sets agree in more ranges than may be empty, so they agree
        in one with elements.  A set with more empty ranges is cut in other
        ways as well, and has one signature for all such sets if none will do.
        """
        differences = self.differences(self._class_end(at))
        may_be_empty = self._may_be_empty(at)
        n = differences + 1 + may_be_empty
        found = []
        for seed in range(SEEDS):
            order = np.sort(mixed(elements + np.uint64(seed))) if seed else elements
            place = ((order >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(order), dtype=np.uint64)])
            edges = np.searchsorted(place, np.arange(n + 1, dtype=np.uint64))
            full = np.flatnonzero(edges[1:] > edges[:-1])
            names = np.uint64((at << 8) + seed + 1 << 32) + full.astype(np.uint64)
            found.append(mixed(sums[edges[full + 1]] - sums[edges[full]] + mixed(names)))
            if n - len(full) <= may_be_empty:
                return np.concatenate(found)
        return np.concatenate([*found, mixed(np.array([at + 1], np.uint64))])


def _name(elements: np.ndarray) -> int:
    """A number for a set that only equal sets share."""
    return int(mixed(mixed(elements)).sum(dtype=np.uint64).astype(np.int64))


def _links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect whatever is linked among the sets, one fewer than there are sets at most."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[element] > 1
    owner, element = owner[shared], (np.cumsum(times > 1) - 1)[element[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    for first in range(0, int((times > 1).sum()), 8192):
        a, b = np.searchsorted(element, [first, first + 8192])
        has = np.zeros((len(sets), 8192), np.float32)
        has[owner[a:b], element[a:b] - first] = 1
        common += has @ has.T
    yield from _forest(100 * common >= percent * (sizes[:, None] + sizes - common))


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that connect all that a symmetric matrix links, as few as will do."""
    open_ = np.ones(len(linked), bool)
    for start in range(len(linked)):
        frontier = [start] if open_[start] else []
        open_[start] = False
        while frontier:
            new = np.flatnonzero(linked[frontier.pop()] & open_)
            open_[new] = False
            frontier.extend(new.tolist())
            yield from ((start, other) for other in new.tolist())


class Sketches:
    """Short summaries that tell most pairs of sets apart that are not similar.

    A sketch has the parity of the number of elements at each of 1024 places,
    so two sketches differ in no more places than the sets in elements.  Sets
    of over 512 elements are thinned by halves until they fit, by the hashes of
    the elements; then a similar pair is ruled out with a probability below
    2**-63, as rare as two hashes that are equal by chance.  Each set has a
    second sketch, thinned once more, for pairs with a set of the next level.
    """

    _PLACES, _FULL, _RARE = 1024, 512, 44.0

    def __init__(self, percent: int):
        self._percent = percent

    def _level(self, sizes: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2(np.maximum(sizes, self._FULL) / self._FULL)).astype(int)

    def of(self, elements: np.ndarray) -> bytes:
        values = mixed(elements ^ np.uint64(0x5851F42D4C957F2D))
        level, found = int(self._level(np.array(len(elements)))), []
        for thinned in (level, level + 1):
            rest = values[values & np.uint64((1 << thinned) - 1) == 0]
            places = np.bincount((rest >> np.uint64(54)).astype(np.int64), minlength=self._PLACES)
            found.append(np.packbits((places & 1).astype(np.uint8)))
        return np.concatenate(found).tobytes()

    def may_be_similar(self, sketches: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """A symmetric matrix that is false only for pairs that are not similar."""
        both = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sizes), 2, -1)
        own, thinner = (np.unpackbits(both[:, i], axis=1).astype(np.float32) for i in (0, 1))
        level = self._level(sizes)
        differing = np.full((len(sizes), len(sizes)), np.inf, np.float32)
        for bits, other, of in ((own, own, 0), (thinner, own, 1)):
            apart = bits.sum(axis=1)[:, None] + other.sum(axis=1) - 2 * bits @ other.T
            fits = level[:, None] + of == level
            differing[fits] = apart[fits]
        differing = np.minimum(differing, differing.T)
        highest = np.maximum(level[:, None], level)
        mean = (sizes[:, None] + sizes) * (100 - self._percent) / (100 + self._percent) / 2.0**highest
        slack = self._RARE / 3 + np.sqrt(self._RARE**2 / 9 + 2 * self._RARE * mean)
        near = 100 * np.minimum(sizes[:, None], sizes) >= self._percent * np.maximum(sizes[:, None], sizes)
        return near & (differing <= mean + np.where(highest > 0, slack, 1e-3))


def group_similar(
    docs: DataFrame,
    percent: int = 80,
    words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: id, ``n_shingles`` and ``component_id``.

    Texts are linked if their sets of sequences of ``words`` words have a
    Jaccard similarity of ``percent`` or more; the component's id is the
    smallest id that links lead to.  A text with fewer words has one element,
    its whole sequence.  Null texts and those without words have none and are
    linked with nothing, not even each other.  Rows may repeat; one with a
    null id has its component's id only if others are in it.
    """
    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = text.schema["id"].dataType.simpleString()

    def summed_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, signatures, sketches = Shingles(words), Signatures(percent), Sketches(percent)
        listed: set[int] = set()

        def signatures_once(name: int, elements: np.ndarray) -> np.ndarray | None:
            """Copies of a set would only make its lists longer, so a task lists each set once."""
            if not len(elements) or name in listed:
                return None
            listed.add(name)
            return signatures.of(elements).view(np.int64)

        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                sets = [shingles.of(t) for t in part["text"]]
                names = [_name(s) for s in sets]
                yield pd.DataFrame({
                    "id": part["id"].array,
                    "n_shingles": [len(s) for s in sets],
                    "set": np.array(names, np.int64),
                    "sketch": [sketches.of(s) if len(s) else None for s in sets],
                    "signatures": list(map(signatures_once, names, sets)),
                })

    def confirmed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One text is often compared with many others in a row.
        shingles_of = lru_cache(maxsize=4)(Shingles(words).of)
        for frame in frames:
            rows = []
            for a, b, *texts in frame[["a", "b", "text_a", "text_b"]].itertuples(index=False):
                one, other = map(shingles_of, texts)
                if (_name(one), _name(other)) == (a, b):
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    if 100 * common >= percent * (len(one) + len(other) - common):
                        rows.append((a, b))
            yield pd.DataFrame(rows, columns=["a", "b"], dtype=np.int64)

    def sifted(frame: pd.DataFrame) -> pd.DataFrame:
        sketches, rows = Sketches(percent), []
        for _, one in frame.groupby("family"):
            names, group = one["set"].to_numpy(), one["group"].to_numpy()
            open_ = sketches.may_be_similar(list(one["sketch"]), one["n"].to_numpy())
            rows += [(names[a], names[b]) for a, b in _forest(open_ & (group[:, None] != group))]
        return pd.DataFrame(rows, columns=["a", "b"], dtype=np.int64)

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        shingles, rows = Shingles(words), []
        for _, family in frame.groupby("family"):
            sets = [shingles.of(t) for t in family["text"]]
            # Another row with the same id may have another text.
            own = [(n, s) for n, s in zip(family["set"], sets) if len(s) and _name(s) == n]
            if len(own) > 1:
                rows += [(own[a][0], own[b][0]) for a, b in _links([s for _, s in own], percent)]
        return pd.DataFrame(rows, columns=["a", "b"])

    members = tables.kept(
        text.mapInPandas(
            summed_up, f"id {id_type}, n_shingles long, set long, sketch binary, signatures array<long>"
        ),
        "sets",
    )
    one_each = tables.kept(
        members.where("n_shingles > 0").groupBy("set")
        .agg(F.min("id").alias("id"), F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch")),
        "distinct-sets",
    )
    lists = tables.kept(_lists(members), "lists")

    listed = one_each.join(lists, "set", "left_semi").select("set", "id")
    texts = tables.kept(listed.join(text, "id").select("set", "text"), "texts")

    hooks = (
        _hooks(lists, "least").union(_hooks(lists, "greatest"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    for end in ("a", "b"):
        hooks = hooks.join(texts.select(F.col("set").alias(end), F.col("text").alias(f"text_{end}")), end)
    near = tables.kept(hooks.mapInPandas(confirmed, "a long, b long"), "links")

    groups = components(near)
    by_list = Window.partitionBy("family")
    unsettled = (
        lists.join(groups, lists["set"] == groups["node"], "left")
        .select("family", "set", F.coalesce("root", "set").alias("group"))
        .withColumns({"first": F.min("group").over(by_list), "last": F.max("group").over(by_list)})
        .where("first != last")
        .join(one_each, "set")
        .select("family", "set", "group", "n", "sketch")
    )
    sifting = _blocks(tables.kept(unsettled, "unsettled"), BLOCK_SKETCHES, None)
    families = components(sifting.groupBy("block").applyInPandas(sifted, "a long, b long"))
    chosen = tables.kept(
        families.join(one_each, families["node"] == one_each["set"]).select("set", "n", F.col("root").alias("family")),
        "families",
    )
    blocks = _blocks(chosen, BLOCK_SETS, BLOCK_ELEMENTS)
    links = near.union(blocks.join(texts, "set").groupBy("block").applyInPandas(compared, "a long, b long"))
    roots = components(links)
    grouped = members.join(roots, members["set"] == roots["node"], "left").withColumn("group", F.coalesce("root", "set"))
    firsts = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    return (
        grouped.join(firsts, "group", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        )
    )


def _lists(members: DataFrame) -> DataFrame:
    """Sets that have a signature in common: (family, set, least, greatest, times).

    Copies of a text share many signatures, so lists with the same sets are
    one family, and ``times`` tells how many they were.
    """
    by_signature = Window.partitionBy("signature")
    return (
        members.select(F.explode("signatures").alias("signature"), "set")
        .select(
            "set",
            F.min("set").over(by_signature).alias("least"),
            F.max("set").over(by_signature).alias("greatest"),
            F.sum(F.xxhash64("set").bitwiseAND(0x7FFFFFFF)).over(by_signature).alias("all"),
        )
        .where("least != greatest")
        .groupBy(F.xxhash64("least", "greatest", "all").alias("family"), "set", "least", "greatest")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def _hooks(lists: DataFrame, end: str) -> DataFrame:
    """For each set (a) the one (b) that is at this end of most of its lists."""
    return (
        lists.where(F.col("set") != F.col(end))
        .groupBy(F.col("set").alias("a"), F.col(end).alias("b")).agg(F.sum("times").alias("times"))
        .groupBy("a").agg(F.max_by("b", F.struct("times", "b")).alias("b"))
    )


def _blocks(chosen: DataFrame, most_rows: int, most_elements: int | None) -> DataFrame:
    """Deals sets to comparisons: small families whole, large ones so that any two sets meet.

    A family too large for one comparison is cut into parts, and each two
    parts are compared, wherever there is room.
    """
    def fill(rows: Column, elements: Column) -> Column:
        return F.greatest(rows / most_rows, elements / most_elements) if most_elements else rows / most_rows

    rows, elements = F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))
    sizes = chosen.groupBy("family").agg(F.ceil(fill(rows, elements)).cast("int").alias("parts"))
    dealt = chosen.join(sizes, "family").withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts")).cast("int"))
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    ))
    n_packs = F.lit(1 + int(chosen.agg(fill(rows, elements).alias("packs")).first().packs))
    return dealt.withColumn("other", other).withColumn(
        "block",
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("family"), n_packs))
        .otherwise(F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other"))),
    ).drop("parts", "part", "other")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by sets of four words that are similar to 85 percent or more."""
    return group_similar(tables.read(spark, data_dir, "documents"), percent=85, words=4)
