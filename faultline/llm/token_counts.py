"""Number of tokens of every document, counting each distinct pre-token once.

Texts are cut where the tokenizer splits them first.  Per block of documents
the pre-tokens become an inverted list: pre-token, documents, frequencies.
The lists are dealt out by pre-token, so each distinct pre-token of the corpus
is encoded in one place, once; its number of tokens times its frequency is
added up per document there, and the sums of all places meet per block.
Neither ids nor texts are moved or kept.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import tables, tokens

LIMIT = 2048
# Documents of one inverted list; their places in it take two bytes.
BLOCK = 10_000
# Frequencies that a task gathers before it adds them up and passes them on.
MOST_HELD = 4_000_000


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = LIMIT,
) -> DataFrame:
    """One row per input row: id, bytes, tokens, and whether these exceed the limit.

    A null or empty text has no bytes and no tokens.  Repeated rows and null
    ids are counted and returned like any other row; other columns are left
    out.  The input has to give the same rows in the same order when a lost
    task reads it again, as files do.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokens.load(tokenizer))
    schema = docs.select(F.col(id_col)).schema
    id_type = schema[0].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).cast("string").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(*shared.value)
        task, serial = TaskContext.get().partitionId(), count()
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                yield from _inverted(part, encoder, (task << 32) + next(serial))

    def sums(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _weighted(frames, tokens.encoder(*shared.value))

    lists = texts.mapInArrow(
        postings, "block long, piece string, docs binary, times binary, ids array<string>"
    )
    # Dealt out and sorted by a number that isn't moved along; heads, without a piece, by their block.
    number = F.xxhash64("piece", F.when(F.col("piece").isNull(), F.col("block")))
    added = (
        lists.repartition(number)
        .sortWithinPartitions(number)
        .mapInArrow(sums, "block long, docs binary, times binary, ids array<string>")
    )
    totals = added.groupBy("block").applyInPandas(_totals, "id string, n_bytes long, n_tokens long")
    return totals.select(
        F.col("id").cast(id_type).alias(id_col),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


LISTS = pa.schema([
    ("block", pa.int64()), ("piece", pa.string()),
    ("docs", pa.binary()), ("times", pa.binary()), ("ids", pa.list_(pa.string())),
])
SUMS = pa.schema([LISTS.field(name) for name in ("block", "docs", "times", "ids")])


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slices of an array of numbers as binary values."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1,
        [None, pa.py_buffer((offsets * values.itemsize).astype(np.int32)), pa.py_buffer(values)],
    )


def _inverted(batch: pa.RecordBatch, encoder: tokens.Encoder, block: int) -> Iterator[pa.RecordBatch]:
    """A block's pre-tokens with places and frequencies, then one row with its ids and bytes."""
    texts = batch.column("text").to_pylist()
    codes: dict[str, int] = defaultdict(count().__next__)
    per_doc = []
    for text in texts:
        pieces = encoder.pieces(text)
        seen, times = np.unique(
            np.fromiter(map(codes.__getitem__, pieces), np.int32, len(pieces)), return_counts=True
        )
        per_doc.append((seen, times))
    n_bytes = np.array([len(text.encode("utf-8")) for text in texts], "<i8")
    if codes:
        seen = np.concatenate([s for s, _ in per_doc])
        docs = np.repeat(np.arange(len(texts), dtype=np.uint16), [len(s) for s, _ in per_doc])
        times = np.concatenate([t for _, t in per_doc])
        order = np.argsort(seen, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(np.bincount(seen, minlength=len(codes)))])
        yield pa.record_batch([
            pa.array(np.full(len(codes), block)),
            pa.array(codes.keys(), pa.string()),
            _packed(docs[order], offsets),
            _packed(times[order].astype("<u4"), offsets),
            pa.nulls(len(codes), pa.list_(pa.string())),
        ], schema=LISTS)
    yield pa.record_batch(
        [[block], [None], [None], [n_bytes.tobytes()], [batch.column("id").to_pylist()]], schema=LISTS
    )


def _weighted(batches: Iterator[pa.RecordBatch], encoder: tokens.Encoder) -> Iterator[pa.RecordBatch]:
    """Tokens per document from the pre-tokens of this partition; the lists of one follow each other."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    last, last_size, n_held = None, 0, 0
    for batch in batches:
        heads = batch.filter(pc.is_null(batch.column("piece")))
        if heads.num_rows:
            yield heads.select(SUMS.names)
        lists = batch.filter(pc.is_valid(batch.column("piece")))
        if not lists.num_rows:
            continue
        coded = lists.column("piece").dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        known = [last_size] if distinct[0] == last else []
        sizes = np.array(known + [len(ids) for ids in encoder.encode(distinct[len(known):])], np.int64)
        last, last_size = distinct[-1], int(sizes[-1])
        n_docs = pc.binary_length(lists.column("docs")).to_numpy() // 2
        docs = np.frombuffer(b"".join(lists.column("docs").to_pylist()), "<u2")
        times = np.frombuffer(b"".join(lists.column("times").to_pylist()), "<u4")
        held.append((
            np.repeat(lists.column("block").to_numpy(), n_docs),
            docs,
            np.repeat(sizes[coded.indices.to_numpy()], n_docs) * times,
        ))
        n_held += len(docs)
        if n_held > MOST_HELD:
            yield from _added(held)
            held, n_held = [], 0
    if held:
        yield from _added(held)


def _added(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row per block with the sums of its documents."""
    block, docs, sizes = map(np.concatenate, zip(*held))
    blocks, place = np.unique(block, return_inverse=True)
    key, place = np.unique((place << 16) + docs, return_inverse=True)
    total = np.bincount(place, sizes).astype("<i8")
    offsets = np.searchsorted(key, np.arange(len(blocks) + 1) << 16)
    yield pa.record_batch([
        pa.array(blocks),
        _packed((key & 0xFFFF).astype("<u2"), offsets),
        _packed(total, offsets),
        pa.nulls(len(blocks), pa.list_(pa.string())),
    ], schema=SUMS)


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    """A block's documents with the sums that all partitions hold for it."""
    heads = rows["ids"].notna()
    head = rows[heads].iloc[0]
    total = np.zeros(len(head["ids"]), np.int64)
    for docs, sizes in rows.loc[~heads, ["docs", "times"]].itertuples(index=False):
        total[np.frombuffer(docs, "<u2")] += np.frombuffer(sizes, "<i8")
    return pd.DataFrame({"id": head["ids"], "n_bytes": np.frombuffer(head["times"], "<i8"), "n_tokens": total})


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document by the lower-casing word tokenizer of the tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(tables.read(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
