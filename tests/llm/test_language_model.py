"""The language model against a plain one that keeps all n-grams in dictionaries."""

from __future__ import annotations

import collections
import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from faultline.llm import language_model

# Made-up texts: odd ones, copies with changes, and repeated rows.
RNG = random.Random(4)
PASSAGE = [RNG.choice("abcdefgh") * RNG.randint(1, 3) for _ in range(60)]
TEXTS = [None, "", " \n\t", "One", "one ONE one", "É é x É"] + [
    " ".join(w if RNG.random() > 0.1 else w.upper() + "x" for w in PASSAGE[i % 20 :]) for i in range(40)
] + ["ha " * 3000] * 2


def plain_scores(order: int, backoff: float) -> list[tuple]:
    split = [[bytes(w) for w in (t or "").encode().lower().split()] + [None] for t in TEXTS]
    counts: collections.Counter = collections.Counter()
    for i, words in enumerate(split):
        if i % 3:
            counts.update(tuple(words[k : k + n]) for n in range(1, order + 1) for k in range(len(words) - n + 1))
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    distinct = sum(len(gram) == 1 for gram in counts)

    def chance(gram: tuple) -> float:
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (distinct + 1))
        lower, before = chance(gram[1:]), counts[gram[:-1]]
        return (1 - backoff) * counts[gram] / before + backoff * lower if before else lower

    return [
        (
            i, i % 3 > 0, len(words), sum(counts[w,] > 0 for w in words), total,
            pytest.approx(sum(math.log10(chance((w,))) for w in words)),
            pytest.approx(sum(math.log10(chance(tuple(words[max(0, k - order + 1) : k + 1]))) for k in range(len(words)))),
        )
        for i, words in enumerate(split)
    ]


@pytest.mark.parametrize("order, block_bytes", [(1, 1 << 20), (2, 300), (3, 1 << 20), (3, 300)])
def test_scores_equal_a_plain_model(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(language_model, "BUCKET_KEYS", 500)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("score", F.lit("x"))
    rows = language_model.score_texts(docs, F.col("doc_id") % 3 > 0, order, 0.3, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == plain_scores(order, 0.3)


def test_probabilities_after_a_word_add_up_to_one(spark):
    words = ["a", "b", "c", "unseen"]
    rows = [(None, "a b a c a b", True), (None, "b a", True), ("", None, None)]
    rows += [(w, w, None) for w in words] + [(f"a {w}", f"a {w}", None) for w in words]
    docs = spark.createDataFrame(rows, "doc_id string, text string, learn boolean")
    pairs, single = (
        {r.doc_id: 10**r.score for r in language_model.score_texts(docs, F.col("learn"), order).collect()} for order in (2, 1)
    )
    chance = {w: single[w] / single[""] for w in words}
    after_a = [pairs[f"a {w}"] / chance["a"] * chance[w] / pairs[w] for w in words] + [pairs["a"] / chance["a"]]
    assert sum(after_a) == pytest.approx(1) and min(after_a) > 0
    assert language_model.score_texts(docs.limit(0), F.col("learn")).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, None)], "doc_id long, text string")
    rows = sorted(map(tuple, language_model.score_texts(docs, F.lit(False)).collect()))
    assert rows == [(1, False, 1, 0, 0, 0.0, 0.0), (1, False, 3, 0, 0, 0.0, 0.0)]


def test_registered_columns(spark, tmp_path):
    spark.createDataFrame([(i, "a b c") for i in range(30)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = language_model.score_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows if r.held_out} == {i for i in range(30) if zlib.crc32(str(i).encode()) % 10 == 0}
    assert all(r.n_tokens == r.n_known == 4 and r.score > r.base_score for r in rows)
