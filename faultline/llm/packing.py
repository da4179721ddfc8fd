"""Packing token sequences for training by vector bin packing.

A sequence is a bin with three limits: tokens, segments, and tokens that bear
loss.  Of the segments at hand, the one whose needs point most in the
direction of what the sequence has left goes in next (the largest dot product
of the two, each in shares of its limit).  Where no whole segment fits, one is
cut to fill the rest, so a sequence is short only when its segments run out.

Every task packs the documents it reads: nothing is shuffled, and a lost task
gives the same sequences when it runs again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import tables, tokens

END_ID = 1
# Segments among which a task chooses.
AT_HAND = 512


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most.

    By default the segments are as many as the tokens, so only these count;
    fewer suit instruction data, where each segment has a cost of its own.
    """

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


@dataclass
class Segment:
    """Tokens of one document still to be placed; loss starts at ``loss_from``."""

    doc: int
    start: int
    end: int
    loss_from: int

    def needs(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(0, self.end - max(self.start, self.loss_from))


def pack(segments: list[Segment], limits: Limits, last: bool) -> Iterator[list[Segment]]:
    """Take sequences from the segments, which are cut and removed as they go in.

    Unless these are the last, it stops while too few are left to fill a
    sequence.  The last ones fill sequences whose length is a power of two,
    which need no padding.
    """
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    needs = np.array([s.needs() for s in segments], float).reshape(-1, 3)
    open_ = np.ones(len(segments), bool)
    waiting = needs[:, 0].sum()
    while waiting >= (1 if last else 2 * limits.tokens):
        size = limits.tokens if waiting >= limits.tokens else 1 << (int(waiting).bit_length() - 1)
        left = np.array([size, limits.segments, limits.loss_tokens], float)
        sequence: list[Segment] = []
        while left[0] > 0 and left[1] > 0 and open_.any():
            fits = open_ & (needs <= left).all(axis=1)
            # A last place goes to a segment that fills the rest, if there is one.
            if fits.any() and not (left[1] == 1 and (needs[open_, 0] > left[0]).any()):
                at = int(np.argmax(np.where(fits, (needs / most) @ (left / most), -1)))
                taken = int(needs[at, 0])
            else:
                at = int(np.argmax(np.where(open_, needs[:, 0], -1)))
                piece = segments[at]
                free = max(0, min(piece.end, piece.loss_from) - piece.start)
                taken = int(min(left[0], needs[at, 0], free + left[2]))
                if taken == 0:
                    break
            piece = segments[at]
            part = Segment(piece.doc, piece.start, piece.start + taken, piece.loss_from)
            sequence.append(part)
            left -= part.needs()
            waiting -= taken
            piece.start += taken
            needs[at] = piece.needs()
            open_[at] = piece.start < piece.end
        yield sequence
    segments[:] = [s for s, still in zip(segments, open_) if still]


def pack_texts(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    limits: Limits = Limits(),
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in a packed sequence.

    A document's ids are those of its prompt, if a column has one, then those
    of its text and ``end_id``; the prompt bears no loss.  A null text or
    prompt is an empty one, so such a document has one id.  Repeated rows are
    packed as often as they come, null ids are kept, and other columns are
    left out.  ``with_ids`` adds the ids themselves.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("each limit of a sequence has to be 1 or more")
    shared = docs.sparkSession.sparkContext.broadcast(tokens.load(tokenizer))
    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.col(prompt_col) if prompt_col else F.lit(""), F.lit("")).alias("prompt"),
    )
    schema = (
        f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
        + ", ids array<int>" * with_ids
    )

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tokens.encoder(*shared.value)
        serial = TaskContext.get().partitionId() << 32
        ids: dict[int, tuple[object, np.ndarray]] = {}
        segments: list[Segment] = []
        n_docs = 0
        rows: list[tuple] = []

        def place(last: bool) -> None:
            nonlocal serial
            for sequence in pack(segments, limits, last):
                offset = 0
                for s in sequence:
                    doc_id, all_ids = ids[s.doc]
                    part = all_ids[s.start : s.end]
                    rows.append((
                        doc_id, s.start, len(part), zlib.crc32(part.tobytes()), len(all_ids), serial, offset,
                        *([part.astype(np.int32)] if with_ids else []),
                    ))
                    offset += len(part)
                serial += 1
            for doc in ids.keys() - {s.doc for s in segments}:
                del ids[doc]

        columns = [field.split()[0] for field in schema.split(", ")]
        for frame in frames:
            for at in range(0, len(frame), AT_HAND):
                part = frame.iloc[at : at + AT_HAND]
                texts_ids = encoder.ids(part["text"].tolist())
                prompts = encoder.ids(part["prompt"].tolist()) if prompt_col else [texts_ids[0][:0]] * len(part)
                for doc_id, prompt, text in zip(part["doc_id"].tolist(), prompts, texts_ids):
                    own = np.concatenate([prompt, text, [end_id]]).astype("<u4")
                    ids[n_docs] = doc_id, own
                    segments.append(Segment(n_docs, 0, len(own), len(prompt)))
                    n_docs += 1
                place(last=False)
                yield pd.DataFrame(rows, columns=columns)
                rows.clear()
        place(last=True)
        yield pd.DataFrame(rows, columns=columns)

    return texts.mapInPandas(packed, schema).withColumnRenamed("doc_id", id_col)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, by the word tokenizer of the tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_texts(tables.read(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
