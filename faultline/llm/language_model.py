"""Scores texts by an n-gram language model of the corpus, as a weighted backoff automaton.

The model counts all n-grams of the texts it learns from.  Its states are the
words that came before; an arc reads a word that has followed them, and a
failure arc leads to the state without the oldest word.  A failure arc weighs
log(BACKOFF).  An arc weighs the logarithm of the word's share of all that
followed the state, times 1 - BACKOFF, plus its probability in the next lower
state, times BACKOFF.  So the probabilities of all words add up to one in each
state.  The lowest state knows single words and leaves a share for those never
seen.

The model grows with the corpus, and no task holds all of it.  Texts are packed
into blocks.  A block sends its distinct n-grams to the buckets that count
them, gets back how often each was learned, builds the part of the automaton
that its texts can reach, and reads them from left to right.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import tables
from faultline.llm.hashing import Slices, mixed

# Words of the longest n-grams.
ORDER = 2
# What the next lower state counts for in a word's probability.
BACKOFF = 0.5
# Added to the count of each single word, and of one never seen.
ADDED = 0.1
# Text of a block, and n-grams of a bucket at most.
BLOCK_BYTES = 8 << 20
BUCKET_KEYS = 4_000_000

SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
ONE = np.uint64(1)
# The end of a text.  Keys of single tokens are even, those of longer n-grams odd.
END = np.uint64(0x2545F4914F6CDD1C)


class Grams:
    """The distinct n-grams of texts, per length, and which of them ends at each token."""

    def __init__(self, texts: list[bytes], order: int):
        slices = Slices()
        words = [self._words(text, slices) for text in texts]
        self.sizes = np.array([len(w) for w in words])
        word = np.concatenate(words)
        place = np.arange(len(word)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.keys, self.first, self.at = [], [], []
        key = word
        for n in range(1, order + 1):
            if n > 1:
                key = np.append(ONE, (mixed(key[:-1]) * np.uint64(31) + word[1:]) | ONE)
            there = np.flatnonzero(place >= n - 1)
            keys, first, number = np.unique(key[there], return_index=True, return_inverse=True)
            at = np.zeros(len(word), np.int64)
            at[there] = number
            self.keys.append(keys)
            self.first.append(there[first])
            self.at.append(at)

    @staticmethod
    def _words(text: bytes, slices: Slices) -> np.ndarray:
        """A hash of each word, with A to Z in lower case, then the end."""
        in_word = np.concatenate([[False], ~SPACES[np.frombuffer(text, np.uint8)], [False]])
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        hashed = slices.of(slices.sums(np.frombuffer(text.lower(), np.uint8)), edges[::2], edges[1::2])
        return np.append(hashed & ~ONE, END)

    def learned(self, from_text: np.ndarray) -> np.ndarray:
        """How often each n-gram, shorter ones first, comes in the texts to learn from."""
        token = np.repeat(from_text, self.sizes)
        place = np.arange(len(token)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        return np.concatenate([
            np.bincount(at[token & (place >= n)], minlength=len(keys)) for n, (keys, at) in enumerate(zip(self.keys, self.at))
        ])


class Automaton:
    """The states and arcs that the n-grams of some texts can reach.

    ``counts`` says how often each n-gram was learned, shorter ones first;
    ``tokens`` and ``distinct`` are all tokens learned and how many differ.
    """

    def __init__(self, grams: Grams, counts: np.ndarray, tokens: int, distinct: int, backoff: float):
        self._grams = grams
        count = np.split(counts, np.cumsum([len(keys) for keys in grams.keys])[:-1])
        self.known = count[0] > 0
        chance = (count[0] + ADDED) / (tokens + ADDED * (distinct + 1))
        self.word_weight = np.log10(chance)
        # State 0 has no words before it; each learned n-gram that words follow, but the longest, is one.
        self._n_words = len(count[0])
        n_states, state = 1, []
        for n, first in zip(count[:-1], grams.first):
            is_state = (n > 0) & (grams.keys[0][grams.at[0][first]] != END)
            state.append(np.where(is_state, n_states + np.cumsum(is_state) - 1, 0))
            n_states += int(is_state.sum())
        self._fail, self._fail_weight = np.zeros(n_states, np.int64), math.log10(backoff)
        self._after_word = (state[0] if state else np.zeros(self._n_words, np.int64)).tolist()
        arcs, weights, targets = [], [], []
        for n in range(1, len(count)):
            last = grams.first[n]
            before, suffix = grams.at[n - 1][last - 1], grams.at[n - 1][last]
            total = count[n - 1][before]
            lower = chance[suffix]
            chance = np.where(total > 0, (1 - backoff) * count[n] / np.maximum(total, 1) + backoff * lower, lower)
            seen = count[n] > 0
            arcs.append((state[n - 1][before] * self._n_words + grams.at[0][last])[seen])
            weights.append(np.log10(chance[seen]))
            targets.append((state[n] if n < len(state) else state[n - 1][suffix])[seen])
            if n > 1:
                self._fail[state[n - 1]] = state[n - 2][grams.at[n - 2][grams.first[n - 1]]]
        self._weights = np.concatenate(weights or [[]]).tolist()
        self._targets = np.concatenate(targets or [[]]).tolist()
        self._arcs = dict(zip(np.concatenate(arcs or [[]]).tolist(), range(len(self._weights))))

    def read(self) -> Iterator[float]:
        """The log10 probability of each text."""
        arcs, weights, targets, n_words = self._arcs, self._weights, self._targets, self._n_words
        fail, fail_weight = self._fail.tolist(), self._fail_weight
        word_weight, after_word = self.word_weight.tolist(), self._after_word
        for words in np.split(self._grams.at[0], np.cumsum(self._grams.sizes)[:-1]):
            state, total = 0, 0.0
            for word in words.tolist():
                while state and (arc := arcs.get(state * n_words + word)) is None:
                    total += fail_weight
                    state = fail[state]
                if state:
                    total += weights[arc]
                    state = targets[arc]
                else:
                    total += word_weight[word]
                    state = after_word[word]
            yield total


def _bucketed(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys, and where each of the 2**bits buckets begins in it."""
    order = np.argsort(keys)
    edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    return order, np.append(np.searchsorted(keys[order], edges), len(keys))


def _texts(row: dict) -> list[bytes]:
    data, ends = zlib.decompress(row["texts"]), np.cumsum(row["sizes"]).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _blocks(docs: DataFrame, id_col: str, text_col: str, learn: Column, block_bytes: int) -> DataFrame:
    """Texts in a row as one row each ``block_bytes``, packed, with their ids."""
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    id_type = texts.schema["id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, texts, learn, held = [], [], [], 0

        def one() -> pa.RecordBatch:
            return pa.record_batch({
                "block": [block], "ids": _listed(ids), "learn": [learn],
                "sizes": [list(map(len, texts))], "texts": [zlib.compress(b"".join(texts), 1)],
            })

        for batch in batches:
            for at in range(batch.num_rows):
                ids.append(batch.column(0).slice(at, 1))
                texts.append(batch.column(1)[at].as_py())
                learn.append(batch.column(2)[at].as_py())
                held += len(texts[-1])
                if held >= block_bytes or len(ids) >= block_bytes // 100:
                    yield one()
                    ids, texts, learn, held, block = [], [], [], 0, block + 1
        if ids:
            yield one()

    schema = f"block long, ids array<{id_type}>, learn array<boolean>, sizes array<long>, texts binary"
    return tables.kept(texts.mapInArrow(packed, schema), "text-blocks")


def _listed(arrays: list[pa.Array]) -> pa.Array:
    """Arrays in a row as one list."""
    values = pa.concat_arrays(arrays)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def score_texts(
    docs: DataFrame,
    learn: Column,
    order: int = ORDER,
    backoff: float = BACKOFF,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per input row, scored by a model of the rows where ``learn`` holds.

    Columns: the id, learned, n_tokens (words and the end of the text), n_known
    (those the model has seen), train_tokens (all it has seen), base_score and
    score: the log10 probability of the text by single words and by the model.
    A null or empty text has its end alone; with nothing to learn from, every
    token is an unknown one.  Repeated rows and null ids are kept, other columns
    left out.
    """
    blocks = _blocks(docs, id_col, text_col, learn, block_bytes)
    n_bytes = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, n_bytes * order / 5 / BUCKET_KEYS))))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams = Grams(_texts(row), order)
                keys, learned = np.concatenate(grams.keys), grams.learned(np.array(row["learn"]))
                by_key, edges = _bucketed(keys, bits)
                keys, learned = keys[by_key], learned[by_key]
                parts = [(b, x, y) for b, (x, y) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if y > x]
                yield pa.record_batch({
                    "bucket": pa.array([b for b, _, _ in parts], pa.int64()),
                    "block": pa.array([row["block"]] * len(parts), pa.int64()),
                    "keys": pa.array([keys[x:y].tobytes() for _, x, y in parts], pa.binary()),
                    "counts": pa.array([_shrunk(learned[x:y]) for _, x, y in parts], pa.binary()),
                })

    def counted(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([_grown(c) for c in table.column("counts").to_pylist()])
        distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(number, counts).astype(np.int64)
        single = (distinct & ONE == 0) & (total > 0)
        once = np.arange(len(keys)) == 0
        return pa.table({
            "block": table.column("block"),
            "bucket": table.column("bucket"),
            "counts": pa.array([_shrunk(c) for c in np.split(total[number], np.cumsum([len(k) for k in keys])[:-1])], pa.binary()),
            "tokens": np.where(once, total[single].sum(), 0),
            "words": np.where(once, single.sum(), 0),
        })

    counts = tables.kept(
        blocks.select("block", "learn", "sizes", "texts")
        .mapInArrow(sent, "bucket long, block long, keys binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(counted, "block long, bucket long, counts binary, tokens long, words long"),
        "learned-counts",
    )
    tokens, words = (n or 0 for n in counts.agg(F.sum("tokens"), F.sum("words")).first())

    def scored(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.select(["sizes", "texts"]).to_pylist()[0]
        grams = Grams(_texts(row), order)
        by_key, _ = _bucketed(np.concatenate(grams.keys), bits)
        learned = np.zeros(len(by_key), np.int64)
        learned[by_key] = np.concatenate([_grown(c) for c in found.sort_by("bucket").column("counts").to_pylist()])
        model = Automaton(grams, learned, tokens, words, backoff)
        text = np.repeat(np.arange(len(grams.sizes)), grams.sizes)
        return pa.table({
            "id": block.column("ids").combine_chunks().flatten(),
            "learned": block.column("learn").combine_chunks().flatten(),
            "n_tokens": grams.sizes,
            "n_known": np.bincount(text, model.known[grams.at[0]]).astype(np.int64),
            "train_tokens": np.full(len(grams.sizes), tokens),
            "base_score": np.bincount(text, model.word_weight[grams.at[0]]),
            "score": np.fromiter(model.read(), float, len(grams.sizes)),
        })

    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    schema = (
        f"id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return (
        blocks.groupBy("block").cogroup(counts.select("block", "bucket", "counts").groupBy("block"))
        .applyInArrow(scored, schema)
        .withColumnRenamed("id", id_col)
    )


def _shrunk(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.astype("<i8").tobytes(), 1)


def _grown(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "<i8")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability by a model of nine tenths of them; the others are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(tables.read(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
