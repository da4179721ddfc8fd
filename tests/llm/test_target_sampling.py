"""The draw of documents like a target against its definition in plain Python."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np

from faultline.llm import target_sampling

# Made-up texts with repeated lines, odd white space and other scripts.
RNG = random.Random(8)
LINES = [" ".join(RNG.choices(["Alpha", "beta", "ÉTÉ", "x1", "don't", "--", "日本"], k=RNG.randint(0, 9))) for _ in range(30)]
TEXTS = [(1, None), (2, ""), (3, "\n \r\n"), (4, "one"), (5, "one\n\n\ntwo\x0bthree")] + [
    (i, "\n".join(RNG.choices(LINES, k=RNG.randint(1, 12)))) for i in range(10, 90)
] + [(90, "ha " * 5000), (91, "ha " * 5000)]
TARGET = [None, "beta x1 beta", "Alpha\nx1"]


def features(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_draw_equals_its_definition(spark):
    s = collections.Counter(b for _, t in TEXTS for b in features(t))
    t = collections.Counter(b for text in TARGET for b in features(text))
    ratio = lambda b: (t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))
    want = {}
    for i, text in TEXTS:
        found = features(text)
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((i for i, row in want.items() if row[0] >= 39), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(long[: 25 * len(long) // 100], 1):
        want[i][3] = rank
    docs = spark.createDataFrame([(i, x, "x") for i, x in TEXTS], "doc_id long, text string, score string").repartition(4)
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    rows = target_sampling.draw_like(docs, target).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in rows} == want and len(rows) == len(TEXTS)


def test_repeated_rows_and_null_ids_are_ranked_one_by_one(spark):
    text = "word " * 20
    docs = spark.createDataFrame([(None, text)] * 5 + [(1, text)] * 5 + [(2, "word")] * 9, "doc_id long, text string")
    rows = target_sampling.draw_like(docs, docs.limit(0), percent=100).collect()
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, 11)) and len(rows) == 19
    assert target_sampling.draw_like(docs.limit(0), docs).count() == 0


def test_lines_counted_once_give_the_counts_of_whole_texts(spark):
    texts = spark.createDataFrame(TEXTS, "doc_id long, text string")
    whole = np.bincount([b for _, t in TEXTS for b in features(t)], minlength=10_000)
    assert (target_sampling.feature_counts(texts) == whole).all()
