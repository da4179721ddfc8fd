"""Stages of the corpus pipeline on rows whose ids repeat or are null."""

from __future__ import annotations

import collections
import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def made_up(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def rows_of(df) -> collections.Counter:
    return collections.Counter(map(tuple, df.collect()))


def test_one_row_of_similar_documents_stays(spark):
    a, b, c, d = map(made_up, range(4))
    rows = [(1, a), (1, a), (1, b), (1, b + " x"), (2, a + " x"), (None, a), (None, c), (None, c), (None, c + " x"), (None, d), (3, d)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], SCHEMA).repartition(3)
    left = rows_of(corpus_pipeline.keep_one_of_similar(spark, docs, ""))
    assert sum(left.values()) == 4
    assert left[1, a, "en"] == left[3, d, "en"] == 1
    assert left[1, b, "en"] + left[1, b + " x", "en"] == 1
    assert left[None, c, "en"] + left[None, c + " x", "en"] == 1


def test_rejected_rows_go_though_another_with_their_id_stays(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    good, short = made_up(5), "too short"
    rows = [(None, good, None), (None, short, None), (7, good, "en"), (7, short, "en"), (7, good, "en"), (8, None, "en")]
    left = rows_of(corpus_pipeline.reject_low_quality(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)))
    assert left == {(None, good, None): 1, (7, good, "en"): 2}


def test_whole_pipeline_keeps_clean_documents_and_packs_them(spark, tmp_path):
    # made-up corpus: each faulty document has one fault, and all others are clean
    clean = {i: made_up(i, 80) for i in range(1, 21)}
    item = made_up(99, 30)
    passage = "\n".join(made_up(200 + i, 8) for i in range(4))
    shared = {31: f"{made_up(31)}\n{passage}", 32: f"{passage}\n{made_up(32)}"}
    faulty = {41: "too short", 42: clean[5] + " more", 43: f"{made_up(43)} {item} {made_up(44)}", 44: None}
    rows = [(i, t, "en", "web") for i, t in (clean | shared | faulty).items()]
    spark.createDataFrame(rows, SCHEMA + ", source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = collections.defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id].append((r.start, r.ids))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = clean | {31: shared[31], 32: made_up(32)}
    assert pieces.keys() == want.keys()
    for i, text in want.items():
        ids = [x for _, part in sorted(pieces[i]) for x in part]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], i
