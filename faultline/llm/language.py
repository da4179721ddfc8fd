"""Language of a text: its family first, then the closest languages within it.

A text is described by the shares of its letter trigrams, hashed to a fixed
number of columns.  Linear support vector machines, one against one, first
tell families apart and then the languages of one family.  They are fitted on
a bounded sample of the labelled documents; every whole text is then scored in
the task that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import tables

UNKNOWN = "und"

# Language codes by family.  A language not listed here is in a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "semitic": ("ar", "he", "mt", "am"),
    "indo-aryan": ("hi", "bn", "ur", "mr", "pa", "gu"),
    "uralic": ("fi", "hu", "et"),
    "turkic": ("tr", "az", "kk", "uz"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

# Columns for trigrams, and labelled documents that the machines are fitted on.
DIMENSIONS = 4096
SAMPLE = 3_000
# Texts of fewer letters share too little with others to be fitted on.
LEAST_LETTERS = 20


def _letters() -> np.ndarray:
    """For each code point its number as a letter, or 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


class Trigrams:
    """Shares of hashed letter trigrams; whatever is no letter counts as one blank."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self._letter, self._dimensions = _letters(), dimensions

    def shares(self, text: str | None) -> np.ndarray | None:
        """Null where the text has no letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
        codes = self._letter[codes]
        is_letter = codes > 0
        if not is_letter.any():
            return None
        keep = is_letter.copy()
        keep[1:] |= is_letter[:-1]
        codes = np.concatenate([[0], codes[keep], [0]]).astype(np.uint32)
        mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
        mixed = (mixed ^ (mixed >> np.uint32(15))) % np.uint32(self._dimensions)
        counts = np.bincount(mixed[codes[1:-1] > 0], minlength=self._dimensions)
        return np.sqrt(counts / counts.sum()).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights, offset last, of a linear machine with squared hinge loss for y of -1 and 1."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    y = y.astype(np.float32)
    rate = np.float32(1 / (2 * (x**2).sum(axis=1).max() + penalty))
    penalty = np.float32(penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * ((weight * y * slack) @ x))
        w, ahead = new, new + np.float32(step / (step + 3)) * (new - w)
    return w


class Machines:
    """One-against-one machines over named classes; each is asked for its side."""

    def __init__(self, x: np.ndarray, names: np.ndarray):
        self.classes = sorted(set(names))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        fitted = []
        for a, b in self.pairs:
            of_a, of_b = names == self.classes[a], names == self.classes[b]
            rows = of_a | of_b
            fitted.append(fit_svm(x[rows], np.where(of_a[rows], 1.0, -1.0)))
        self.weights = np.array(fitted, np.float32).reshape(len(fitted), x.shape[1] + 1)

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the number of its class and how sure that is, from 0 to 1."""
        sure = 1 / (1 + np.exp(-3 * (x @ self.weights[:, :-1].T + self.weights[:, -1])))
        if not self.pairs:
            return np.zeros(len(x), int), np.ones(len(x))
        votes = np.zeros((len(x), len(self.classes)))
        for (a, b), p in zip(self.pairs, sure.T):
            votes[:, a] += p
            votes[:, b] += 1 - p
        best = votes.argmax(axis=1)
        return best, votes[np.arange(len(x)), best] / (len(self.classes) - 1)


class Hierarchy:
    """Machines for families, and for the languages of each family."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        families = np.array([FAMILY_OF.get(lang, lang) for lang in langs], object)
        self.families = Machines(x, families)
        self.languages = [Machines(x[families == f], langs[families == f]) for f in self.families.classes]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.decide(x)
        langs = np.full(len(x), UNKNOWN, object)
        for at, machines in enumerate(self.languages):
            rows = np.flatnonzero(family == at)
            if len(rows):
                best, within = machines.decide(x[rows])
                langs[rows] = np.array(machines.classes, object)[best]
                sure[rows] *= within
        return langs, sure


def labelled_sample(labelled: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows, alike for each label as far as it has them, chosen by a hash of the key."""
    counts = dict(labelled.groupBy(label).count().collect())
    if not counts:
        return labelled
    share = F.create_map(*[
        F.lit(x) for name, n in counts.items() for x in (name, min(1.0, size / len(counts) / n))
    ])
    chance = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) / 1e6
    return labelled.where(chance < share[F.col(label)])


def fit(labelled: DataFrame, lang_col: str, text_col: str, id_col: str, size: int = SAMPLE) -> Hierarchy | None:
    """Fit on a sample of about ``size`` of the labelled documents; null if there are none."""

    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trigrams = Trigrams()
        for frame in frames:
            shares = [trigrams.shares(text) for text in frame["text"]]
            used = [s is not None and len(text) >= LEAST_LETTERS for s, text in zip(shares, frame["text"])]
            yield pd.DataFrame({
                "lang": frame["lang"][used],
                "shares": [s.astype(np.float16).tobytes() for s, u in zip(shares, used) if u],
            })

    sample = labelled_sample(labelled, lang_col, id_col, size)
    rows = (
        sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .mapInPandas(described, "lang string, shares binary")
        .collect()
    )
    if not rows:
        return None
    x = np.array([np.frombuffer(row.shares, np.float16) for row in rows], np.float32)
    return Hierarchy(x, np.array([row.lang for row in rows], object))


def identify_languages(
    docs: DataFrame, model: Hierarchy | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, predicted language, and how sure that is from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model.  Other columns are left out, repeated rows and null
    ids kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def predicted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trigrams = Trigrams()
        for frame in frames:
            langs, scores = np.full(len(frame), UNKNOWN, object), np.zeros(len(frame))
            for at in range(0, len(frame) if shared.value else 0, 500):
                shares = [trigrams.shares(text) for text in frame["text"].iloc[at : at + 500]]
                rows = [i for i, s in enumerate(shares) if s is not None]
                if rows:
                    known = shared.value.predict(np.array([shares[i] for i in rows]))
                    langs[np.add(rows, at)], scores[np.add(rows, at)] = known
            yield pd.DataFrame({"id": frame["id"], "lang_pred": langs, "score": scores})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(predicted, f"id {id_type}, lang_pred string, score double").withColumnRenamed(
        "id", id_col
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    docs = tables.read(spark, data_dir, "documents")
    model = fit(docs.where(~tables.is_held_out() & F.col("lang").isNotNull()), "lang", "text", "doc_id")
    return identify_languages(docs, model).select(
        "doc_id", tables.is_held_out().alias("held_out"), "lang_pred", "score"
    )
