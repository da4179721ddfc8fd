"""Draws documents that resemble a target collection, by importance resampling.

A text's features are its words and pairs of neighbouring words, hashed into a
fixed number of buckets.  A bucket's gain says how much more common it is in
the target than in the corpus; a document's weight is the mean gain of its
features, and a noise fixed by its id turns the highest weights into a random
draw without replacement.

The corpus is counted by lines: many of them come again and again, so the
features of each distinct line are worked out once and multiplied by its
occurrences.  Pairs of words with a line break between them are in no line and
are counted apart.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm import tables

BUCKETS = 10_000
SEED = 7
# Percentage drawn of the documents that have enough words.
PERCENT = 25
LEAST_WORDS = 20

# Turns A to Z into lower case and what separates words into blanks.
WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
# The same, but line breaks stay.
LINES = WORDS[:10] + b"\n" + WORDS[11:]


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of each word of a text, then of each two words in a row."""
    words = text.translate(WORDS).split()
    single = list(map(crc32, words))
    pairs = list(map(crc32, words[1:], map(crc32, repeat(b" "), single)))
    return np.array(single + pairs, np.int64) % buckets


def _pairs_across_lines(text: bytes, buckets: int) -> np.ndarray:
    lines = [line for line in map(bytes.strip, text.translate(LINES).split(b"\n")) if line]
    pairs = [
        crc32(after.split(b" ", 1)[0], crc32(before.rsplit(b" ", 1)[-1] + b" "))
        for before, after in zip(lines, lines[1:])
    ]
    return np.array(pairs, np.int64) % buckets


def feature_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; null texts have none."""
    text = texts.select(F.col(text_col).alias("text")).where("text is not null")
    lines = text.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''").groupBy("line").count()

    def of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((line.as_py(), n) for batch in batches for line, n in zip(batch.column(0), batch.column(1).to_pylist()))
        yield _summed(((feature_buckets(line, buckets), n) for line, n in rows), buckets)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _summed(((_pairs_across_lines(t.as_py(), buckets), 1) for batch in batches for t in batch.column(0)), buckets)

    schema = "bucket int, n long"
    parts = lines.select(F.col("line").cast("binary"), "count").mapInArrow(of_lines, schema).unionAll(
        text.where(F.contains("text", F.lit("\n"))).select(F.col("text").cast("binary")).mapInArrow(across, schema)
    )
    out = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        out[bucket] = n
    return out


def _summed(found: Iterator[tuple[np.ndarray, int]], buckets: int) -> pa.RecordBatch:
    """The counts of all buckets from the features of one text after another and how often it comes."""
    total, held, times, n_held = np.zeros(buckets, np.int64), [], [], 0

    def add() -> None:
        weights = np.repeat(times, [len(f) for f in held])
        total[:] += np.bincount(np.concatenate(held), weights, buckets).astype(np.int64)

    for features, n in found:
        if len(features):
            held.append(features)
            times.append(n)
            n_held += len(features)
        if n_held > 1_000_000:
            add()
            held, times, n_held = [], [], 0
    if held:
        add()
    there = np.flatnonzero(total)
    return pa.record_batch({"bucket": there.astype(np.int32), "n": total[there]})


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its share in the target over that in the corpus, one added to each count."""
    n, of_corpus, of_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (of_corpus + n) / ((s + 1) * (of_target + n))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ])


def noise(doc_id: str, seed: int = SEED) -> int:
    """A draw from the standard Gumbel distribution, in thousandths, that an id always gets again."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(
    docs: DataFrame, gain: np.ndarray, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row its id, n_words, n_features, weight and score (weight and noise)."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            rows = []
            for text, name in zip(batch.column(2), batch.column(1).to_pylist()):
                found = feature_buckets(text.as_py(), len(gain))
                weight = int(gain[found].sum()) // len(found) if len(found) else 0
                rows.append(((len(found) + 1) // 2, len(found), weight, weight + noise(name, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch(
                [batch.column(0), *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight", "score"]
            )

    return docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary"),
    ).mapInArrow(weighed, f"id {id_type}, n_words long, n_features long, weight long, score long")


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: id, n_words, n_features, weight, score and rank in the draw.

    ``percent`` of the rows with at least ``least_words`` words are drawn, the
    highest scores first and the smaller id of equal ones; the rank of others
    is null.  Null texts are empty ones: no features, weight 0.  Repeated rows
    are ranked one after the other.  Null ids share one noise and come last
    among equal scores.  ``target`` needs a column named like the texts'; other
    columns of both are left out.
    """
    gain = gains(feature_counts(docs, text_col), feature_counts(target, text_col))
    scored = tables.kept(weigh(docs, gain, seed, id_col, text_col), "weighed-documents")
    long = F.col("n_words") >= least_words
    # Scores are whole numbers: a logarithm of counts and noise from -3101 to 22180.  So there are
    # some ten thousand of them however many documents there are, and one task can add them up.
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = scored.where(long).groupBy("score").count().select(
        "score",
        F.coalesce(F.sum("count").over(above), F.lit(0)).alias("above"),
        F.floor(F.sum("count").over(every) * percent / 100).alias("drawn"),
    )
    ranked = scored.join(places.where("above < drawn"), "score", "left").withColumn("long", long)
    place = F.row_number().over(Window.partitionBy("score", "long").orderBy(F.col("id").asc_nulls_last()))
    rank = F.when(F.col("long"), F.col("above") + place)
    return ranked.select(
        F.col("id").alias(id_col), "n_words", "n_features", "weight", "score",
        F.when(rank <= F.col("drawn"), rank).cast("long").alias("rank"),
    )


def draw_documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    drawn = draw_like(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
