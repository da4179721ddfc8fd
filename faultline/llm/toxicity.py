"""Toxicity of texts by a linear-chain conditional random field over their words.

The field has two states, clean and toxic.  A word speaks for a state by
itself, its beginnings and its endings, and neighbouring words by their states.
Forward and backward sums give each word's probability of being toxic; a
document's score follows from those of its words, and its offending places are
the runs of words that are toxic rather than clean.

Labels are given for documents, not words.  The words to learn from are those
whose spelling explains the labels: beginnings found in toxic documents and
hardly ever in clean ones, taken greedily until no toxic document is left that
one more would explain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import tables
from faultline.llm.language import labelled_sample

# Labelled documents that the field is fitted on, and their letters in all.
SAMPLE = 4_000
SAMPLE_LETTERS = 40_000_000
# Hashed spellings with a weight of their own.
DIMENSIONS = 1 << 18
# Words that are worked on side by side, and in all at once while fitting.
PIECE = 64
AT_ONCE = 500_000
CACHE_SIZE = 500_000

WORD = re.compile(r"\S+")
EDGES = "".join(c for c in map(chr, range(0x250)) if not c.isalnum()) + "‘’“”„…–—¿¡"


def spellings(word: str) -> list[str]:
    """What a word is known by: itself, its beginnings and its ending."""
    word = word.strip(EDGES).lower()
    return ["=" + word, *("<" + word[:n] for n in range(3, 9) if len(word) >= n), ">" + word[-4:]]


def hashed(word: str) -> list[int]:
    return [zlib.crc32(s.encode("utf-8", "replace")) % DIMENSIONS for s in spellings(word)]


class Pieces:
    """Words of documents in a row, cut into pieces that are worked on side by side."""

    def __init__(self, sizes: np.ndarray):
        sizes = np.asarray(sizes, np.int64)
        per_doc = -(-sizes // PIECE)
        self.first = np.cumsum(per_doc) - per_doc
        self.serial = np.arange(per_doc.sum()) - np.repeat(self.first, per_doc)
        start = np.repeat(np.cumsum(sizes) - sizes, per_doc) + self.serial * PIECE
        place = start[:, None] + np.arange(PIECE)
        self.there = place < np.repeat(np.cumsum(sizes), per_doc)[:, None]
        self.place = np.where(self.there, place, 0)
        self._per_doc = per_doc

    def in_turn(self) -> list[np.ndarray]:
        """The first pieces of all documents, then their second ones, and so on."""
        order = np.argsort(-self._per_doc, kind="stable")
        longer = np.searchsorted(-self._per_doc[order], -np.arange(self._per_doc.max(initial=0)), "left")
        return [self.first[order[:n]] + k for k, n in enumerate(longer)]


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class Field:
    """Weights of spellings, of a toxic state, and of staying in or leaving a state."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(DIMENSIONS, np.float32))
    bias: float = -3.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    # Offset and weights of a document's expected toxic words and of its surest one.
    score: np.ndarray = field(default_factory=lambda: np.array([-4.0, 2.0, 4.0]))

    def marginals(self, emission: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word the chance of being toxic, and the expected number of neighbours in each two states.

        All pieces of the documents are first summed up side by side, as what
        they make of any state before them.  These sums are then passed on from
        piece to piece, forward and backward, so the pieces leave no trace.
        """
        pieces = Pieces(sizes)
        there, n = pieces.there, len(pieces.there)
        speaks = np.where(there, np.exp(np.clip(emission[pieces.place], -30, 30)), 1.0) if n else np.ones((0, PIECE))
        move = np.exp(self.steps)
        begins = pieces.serial == 0
        # A document's first word is not moved to; words that aren't there change nothing.
        moves = np.where((there & ~(begins[:, None] & (np.arange(PIECE) == 0)))[:, :, None, None], move, np.eye(2))
        whole = np.broadcast_to(np.eye(2), (n, 2, 2)).copy()
        for t in range(PIECE):
            whole = whole @ moves[:, t]
            whole[:, :, 1] *= speaks[:, t, None]
            whole /= whole.sum(axis=(1, 2), keepdims=True)
        before, after = np.full((n, 2), 0.5), np.full((n, 2), 0.5)
        turns = pieces.in_turn()
        for now in turns[1:]:
            before[now] = _scaled(np.einsum("ni,nij->nj", before[now - 1], whole[now - 1]))
        for now in turns[:0:-1]:
            after[now - 1] = _scaled(np.einsum("nij,nj->ni", whole[now], after[now]))
        forward, backward = np.empty((PIECE + 1, n, 2)), np.empty((PIECE + 1, n, 2))
        forward[0], backward[PIECE] = before, after
        for t in range(PIECE):
            now = np.einsum("ni,nij->nj", forward[t], moves[:, t])
            now[:, 1] *= speaks[:, t]
            forward[t + 1] = _scaled(now)
        for t in range(PIECE - 1, -1, -1):
            now = backward[t + 1].copy()
            now[:, 1] *= speaks[:, t]
            backward[t] = _scaled(np.einsum("nij,nj->ni", moves[:, t], now))
        both = forward[1:] * backward[1:]
        toxic = np.zeros(len(emission))
        toxic[pieces.place[there]] = (both[..., 1] / both.sum(axis=2)).T[there]
        ahead = backward[1:].copy()
        ahead[..., 1] *= speaks.T
        pairs = forward[:-1, :, :, None] * move * ahead[:, :, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        moved = there.copy()
        moved[begins, 0] = False
        return toxic, pairs.transpose(1, 0, 2, 3)[moved].sum(axis=0)

    def document_scores(self, chances: np.ndarray, sizes: list[int]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self._evidence(chances, sizes) @ self.score)))

    @staticmethod
    def _evidence(chances: np.ndarray, sizes: list[int]) -> np.ndarray:
        doc = np.repeat(np.arange(len(sizes)), sizes)
        sure = np.where(chances > 0.2, chances, 0)
        most = np.zeros(len(sizes))
        np.maximum.at(most, doc, sure)
        return np.stack([np.ones(len(sizes)), np.log1p(np.bincount(doc, sure, minlength=len(sizes))), most], axis=1)


def toxic_spellings(docs: list[np.ndarray], toxic: np.ndarray, least: int = 3) -> np.ndarray:
    """Spellings that explain toxic documents: each in ``least`` of those left, and next to no clean one.

    A document is the array of its distinct spellings.
    """
    in_clean, in_toxic = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    for found, is_toxic in zip(docs, toxic):
        (in_toxic if is_toxic else in_clean)[found] += 1
    rows = [found for found, is_toxic in zip(docs, toxic) if is_toxic]
    # The share of clean documents that hold it has to be a seventh of that of toxic ones at most.
    scarce = (in_clean + 0.5) / max(1, (~toxic).sum()) < in_toxic / 7 / max(1, toxic.sum())
    chosen = np.zeros(DIMENSIONS, bool)
    while rows:
        gain = np.bincount(np.concatenate(rows), minlength=DIMENSIONS) * scarce
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen[best] = True
        rows = [r for r in rows if best not in r]
    # Others as telling as these, which the same documents made superfluous.
    return chosen | (scarce & (in_clean == 0) & (in_toxic >= max(least, 0.1 * toxic.sum())))


def fit(labelled: Iterable[tuple[str, bool]], epochs: int = 25, penalty: float = 1e-4) -> Field:
    """A field fitted by gradient steps on texts and whether they are toxic.

    Of the texts only the numbers of their words are kept, and the spellings of
    each distinct word once.
    """
    known: dict[str, int] = {}
    docs, labels = [], []
    for text, is_toxic in labelled:
        words = WORD.findall(text)
        docs.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)))
        labels.append(is_toxic)
    toxic = np.array(labels, bool)
    model = Field()
    if toxic.all() or not toxic.any():
        return model
    # One more spelling, of weight 0, fills the rows.
    features = np.full((len(known), 8), DIMENSIONS, np.int32)
    for at, word in enumerate(known):
        own = hashed(word)
        features[at, : len(own)] = own
    del known
    marks = toxic_spellings([np.setdiff1d(features[d], DIMENSIONS) for d in docs], toxic)
    if not marks.any():
        return model
    marked = np.append(marks, False)[features].any(axis=1)
    slices, held = [[]], 0
    for i, doc in enumerate(docs):
        if held + len(doc) > AT_ONCE and slices[-1]:
            slices.append([])
            held = 0
        slices[-1].append(i)
        held += len(doc)
    parts = []
    for own in slices:
        sizes = np.array([len(docs[i]) for i in own])
        words = np.concatenate([docs[i] for i in own])
        parts.append((words, sizes, marked[words] & np.repeat(toxic[own], sizes)))
    docs.clear()
    seen_pairs = sum((_neighbours(truth, sizes) for _, sizes, truth in parts), np.zeros((2, 2)))
    squares, other_squares = np.full(DIMENSIONS, 1e-6), np.full(5, 1e-6)
    for _ in range(epochs):
        error, pairs = np.zeros(len(features)), np.zeros((2, 2))
        weight = np.append(model.weights, 0)[features].sum(axis=1) + model.bias
        for words, sizes, truth in parts:
            chance, own_pairs = model.marginals(weight[words], sizes)
            error += np.bincount(words, truth - chance, len(features))
            pairs += own_pairs
        slope = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), DIMENSIONS + 1)[:-1]
        slope -= penalty * len(toxic) * model.weights
        squares += slope**2
        model.weights += (0.5 * slope / np.sqrt(squares)).astype(np.float32)
        others = np.concatenate([[error.sum()], (seen_pairs - pairs).ravel() - model.steps.ravel()])
        other_squares += others**2
        change = 0.3 * others / np.sqrt(other_squares)
        model.bias += float(change[0])
        model.steps = model.steps + change[1:].reshape(2, 2)
    weight = np.append(model.weights, 0)[features].sum(axis=1) + model.bias
    evidence = np.concatenate([Field._evidence(model.marginals(weight[words], sizes)[0], sizes) for words, sizes, _ in parts])
    for _ in range(200):
        chance = 1 / (1 + np.exp(-(evidence @ model.score)))
        curve = (evidence.T * (chance * (1 - chance))) @ evidence + np.eye(3)
        prior = Field().score
        model.score = model.score + 0.5 * np.linalg.solve(curve, evidence.T @ (toxic - chance) - (model.score - prior))
    return model


def _neighbours(state: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many neighbours within documents are in each two states."""
    same = np.ones(len(state), bool)
    same[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    return np.bincount(2 * state[:-1][same[1:]] + state[1:][same[1:]], minlength=4).reshape(2, 2)


class Scorer:
    """Applies a field to texts; what a word speaks for is worked out once per distinct word."""

    def __init__(self, model: Field):
        self._model, self._known = model, {}

    def score(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
        """Per text its score and the (start, end) of its toxic runs of words, in characters."""
        words = [text.split() for text in texts]
        if len(self._known) > CACHE_SIZE:
            self._known.clear()
        for word in set().union(*words).difference(self._known):
            self._known[word] = float(self._model.weights[hashed(word)].sum()) + self._model.bias
        sizes = [len(w) for w in words]
        emission = np.concatenate([np.fromiter(map(self._known.__getitem__, w), np.float32, len(w)) for w in words])
        chances = self._model.marginals(emission, sizes)[0]
        spans, at = [], 0
        for text, size in zip(texts, sizes):
            own = chances[at : at + size] > 0.5
            spans.append(_runs(text, own) if own.any() else [])
            at += size
        return self._model.document_scores(chances, sizes), spans


def _runs(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    runs: list[dict[str, int]] = []
    before = False
    for word, is_toxic in zip(WORD.finditer(text), toxic):
        if is_toxic and before:
            runs[-1]["end"] = word.end()
        elif is_toxic:
            runs.append({"start": word.start(), "end": word.end()})
        before = is_toxic
    return runs


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "toxic", size: int = SAMPLE) -> Field:
    """Fit on about ``size`` labelled documents, as many toxic as clean ones if there are enough.

    Documents with a null text or label are left out, and so are the last
    ones beyond ``SAMPLE_LETTERS`` in all.  Without a toxic document, or
    without a clean one, every text will score low.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label")).distinct()
    # Chosen before texts are read, so what is broadcast has about ``size`` rows, however many labels there are.
    chosen = labelled_sample(known, "label", "doc_id", size)
    sample = tables.kept(
        docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"), "labelled-texts"
    )

    def labelled() -> Iterator[tuple[str, bool]]:
        letters = 0
        for row in sample.select("text", "label").toLocalIterator():
            letters += len(row.text)
            if letters > SAMPLE_LETTERS:
                break
            yield row.text, row.label == 1

    return fit(labelled())


def score_toxicity(docs: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, score from 0 to 1, and the toxic places as (start, end) in characters.

    A null or empty text has no toxic place and the score of a text without
    evidence.  Other columns are left out, repeated rows and null ids kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                scores, spans = scorer.score(part["text"].tolist())
                yield pd.DataFrame({"id": part["id"].values, "score": scores, "spans": spans})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {id_type}, score double, spans array<struct<start:int,end:int>>"
    return texts.mapInPandas(scored, schema).withColumnRenamed("id", id_col)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that aren't held out."""
    docs = tables.read(spark, data_dir, "documents")
    labels = tables.read(spark, data_dir, "labels").where(~tables.is_held_out())
    return score_toxicity(docs, fit_on_labels(docs, labels)).select(
        "doc_id",
        tables.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )
