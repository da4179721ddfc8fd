"""Removes text that occurs more than once anywhere, byte for byte.

A string of ``length`` bytes that starts at two places or more is a repeat.
Sorting all places of a corpus by what follows them, as a suffix array does,
moves each byte hundreds of times.  Here buckets of places are refined instead:

1. Every place belongs to the anchor of its string, the 32 bytes in it with the
   smallest hash.  Equal strings have the same anchor at the same offset, so a
   run of 128 places around an anchor is handled as one.
2. Runs are bucketed by the bytes that all their strings share.  Runs alone in
   their bucket hold no repeat.
3. Buckets are sorted on the identifier of the whole run, earlier and later
   bytes included.  Runs that agree in it are repeats from end to end.
4. Only where runs of a bucket differ are places told apart: by the identifier
   of the bytes before the shared ones and after them, for each place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm import tables
from faultline.llm.hashing import Slices, mixed

LENGTH = 400
GRAM = 32
RUN = 128
# Bytes of a text whose hashes are held at a time.
SEGMENT = 1 << 20
PLACE_BITS = np.uint64(24)
PLACE_MASK = np.uint64((1 << 24) - 1)


def _window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])


class Runs:
    """Cuts texts into runs of places whose strings have an anchor in common."""

    def __init__(self, length: int):
        if length < GRAM + RUN:
            raise ValueError(f"repeats have to be {GRAM + RUN} bytes or longer")
        self._length, self._slices = length, Slices()

    def of(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per run: shared bytes, whole run (both hashed), first place that strings start from, first and last in the text."""
        n = len(data)
        parts = []
        for start in range(0, max(0, n - self._length + 1), SEGMENT):
            first = max(0, start - 2 * self._length)
            last = min(n, start + SEGMENT + 3 * self._length)
            end = min(start + SEGMENT, n - self._length + 1)
            parts.append(self._segment(data[first:last], start - first, end - first, first))
        return tuple(map(np.concatenate, zip(*parts))) if parts else tuple(np.zeros(0, np.int64) for _ in range(5))

    def _segment(self, data: np.ndarray, start: int, end: int, moved: int) -> tuple[np.ndarray, ...]:
        n, length = len(data), self._length
        sums = self._slices.sums(data)
        place = np.arange(n - GRAM + 1)
        grams = self._slices.of(sums, place, place + GRAM)
        key = (grams >> PLACE_BITS << PLACE_BITS) | place.astype(np.uint64)
        # A run that began before this segment is the earlier one's, so the place before it is looked at too.
        begin = max(0, start - 1)
        anchor = (_window_minima(key, length - GRAM + 1)[begin:end] & PLACE_MASK).astype(np.int64)
        # Places by anchor and by how far before it they are.
        offset = (anchor - np.arange(begin, end)) // RUN
        new = np.flatnonzero(np.concatenate([[start == 0], (anchor[1:] != anchor[:-1]) | (offset[1:] != offset[:-1])]))
        anchor, offset = anchor[new], offset[new]
        high = anchor - offset * RUN
        low = high - RUN + 1
        shared = self._slices.of(sums, high, low + length)
        first, last = np.maximum(low, 0), np.minimum(high, n - length)
        whole = self._slices.of(sums, first, last + length)
        cut = ((first - low) * RUN + (high - last)).astype(np.uint64)
        whole = mixed(whole + mixed(cut) + offset.astype(np.uint64))
        shared = mixed(shared + offset.astype(np.uint64))
        return shared.view(np.int64), whole.view(np.int64), low + moved, first + moved, last + moved


def _apart(frame: pd.DataFrame, length: int, slices: Slices) -> pd.DataFrame:
    """The repeated places of runs that differ, as (row, first, last); runs of a bucket come together."""
    data = np.frombuffer(b"".join(frame["piece"]), np.uint8)
    sizes = frame["piece"].str.len().to_numpy()
    begin = np.cumsum(sizes) - sizes
    sums = slices.sums(data)
    n = sizes - length + 1
    run = np.repeat(np.arange(len(frame)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    place = begin[run] + at
    # Strings are equal only at the same place of the run, seen from its anchor.
    nominal = (at + (frame["first"] - frame["low"]).to_numpy()[run]).astype(np.uint64)
    key = slices.of(sums, place, place + length) + mixed(frame["shared"].to_numpy().view(np.uint64)[run] + nominal)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(len(key), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edge = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
    breaks = np.concatenate([[True], run[1:] != run[:-1], [True]])
    starts = np.flatnonzero((edge == 1) | (breaks & np.concatenate([repeated, [False]])))
    ends = np.flatnonzero((edge == -1) | (breaks & np.concatenate([[False], repeated]))) - 1
    first = frame["first"].to_numpy()
    return pd.DataFrame({
        "row": frame["row"].to_numpy()[run[starts]], "first": first[run[starts]] + at[starts], "last": first[run[ends]] + at[ends],
    })


def _rest(data: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[bytes, int]:
    """What is left without the strings that start in ranges of places, and how many runs were taken out."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(last[order] + length)
    new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
    first, end = first[new], end[np.append(new[1:], len(end)) - 1]
    return b"".join(data[a:b] for a, b in zip([0, *end], [*first, len(data)])), len(first)


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart unless they are equal in id and text, and so in their repeats."""
    return F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True
) -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the bytes that are left.

    A byte goes if it is covered by a string of ``length`` bytes that starts
    at another place as well, in the same text or another one.  All is judged
    on the input, so nothing of a repeat stays anywhere; a repeated row is a
    repeat.  A null text is an empty one.  Other columns are left out.
    """
    text = docs.select(
        _row_key(id_col, text_col).alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"),
    )

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut = Runs(length)
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                found = [cut.of(np.frombuffer(data, np.uint8)) for data in part["data"]]
                columns = dict(zip(("shared", "whole", "low", "first", "last"), map(np.concatenate, zip(*found))))
                yield pd.DataFrame({"row": np.repeat(part["row"].to_numpy(), [len(f[0]) for f in found]), **columns})

    bucket = Window.partitionBy("shared")
    ordered = bucket.orderBy("whole")
    sorted_runs = (
        text.select("row", "data").where(F.length("data") >= length)
        .mapInPandas(runs, "row long, shared long, whole long, low int, first int, last int")
        .withColumn("before", F.lag("whole").over(ordered))
        .withColumn("after", F.lead("whole").over(ordered))
        .withColumn("differ", F.min("whole").over(bucket) != F.max("whole").over(bucket))
        .where("before is not null or after is not null")
        .withColumn("twin", F.coalesce(F.col("before") == F.col("whole"), F.lit(False)) | F.coalesce(F.col("after") == F.col("whole"), F.lit(False)))
        # One of equal runs stands for all of them where the others of the bucket differ.
        .withColumn("open", F.col("differ") & ~F.coalesce(F.col("before") == F.col("whole"), F.lit(False)))
        .where("twin or open")
        .drop("before", "after", "differ", "whole")
    )
    met = tables.kept(sorted_runs, "runs")

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, data, of_row in frame.itertuples(index=False):
                yield pd.DataFrame(
                    [(x["shared"], row, x["low"], x["first"], bytes(data[x["first"] : x["last"] + length])) for x in of_row],
                    columns=["shared", "row", "low", "first", "piece"],
                )

    def apart(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices, held = Slices(1), None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            # The last bucket may go on in the next frame.
            done = int(np.searchsorted(held["shared"].to_numpy(), held["shared"].iloc[-1]))
            if done:
                yield _apart(held.iloc[:done], length, slices)
                held = held.iloc[done:].reset_index(drop=True)
        if held is not None and len(held):
            yield _apart(held, length, slices)

    open_runs = met.where("open").groupBy("row").agg(F.collect_list(F.struct("shared", "low", "first", "last")).alias("runs"))
    told_apart = (
        text.select("row", "data").dropDuplicates(["row"]).join(open_runs, "row")
        .mapInPandas(pieces, "shared long, row long, low int, first int, piece binary")
        .repartition("shared").sortWithinPartitions("shared")
        .mapInPandas(apart, "row long, first int, last int")
    )
    repeats = (
        met.where("twin").select("row", "first", "last").union(told_apart)
        .groupBy("row").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    )

    def rest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for id_, data, first, last in frame[["id", "data", "first", "last"]].itertuples(index=False):
                left, spans = (data, 0) if first is None else _rest(data, np.asarray(first), np.asarray(last), length)
                rows.append((
                    id_, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), *([left] if with_text else [])
                ))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + with_text])

    id_type = text.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return text.join(repeats, "row", "left").mapInPandas(rest, schema).withColumnRenamed("id", id_col)


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that start anywhere else as well."""
    return remove_repeats(tables.read(spark, data_dir, "documents"), with_text=False)
