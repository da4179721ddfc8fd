"""Repeated passages of lines against a plain search for them."""

from __future__ import annotations

import random

from faultline.llm import line_dedup


def plain_removed(texts: dict[int, str | None]) -> dict[int, list[int]]:
    """Per document the lines in windows of three that came before."""
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        full = [at for at, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")]
        own = set()
        for window in zip(full, full[1:], full[2:]):
            content = tuple(lines[at] for at in window)
            if content in seen:
                own.update(window)
            seen.add(content)
        removed[doc_id] = sorted(own)
    return removed


def test_removed_lines_equal_a_plain_search(spark):
    rng = random.Random(4)
    # made-up lines from a small stock, so that windows repeat within and between documents
    stock = [f"line {i}" for i in range(6)] + ["", " \t", "\r", "LINE 1", "line 1 "]
    texts = {i: "\n".join(rng.choices(stock, k=rng.randint(0, 25))) for i in range(120)}
    texts |= {200: None, 201: "", 202: "\n\n\n", 203: texts[3], 204: "same\n" * 5000, 205: "\n".join(f"only {i}" for i in range(5000))}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, id int").repartition(5)
    want = plain_removed(texts)
    rows = line_dedup.remove_repeated_lines(docs).collect()
    assert len(rows) == len(texts) and sum(map(bool, want.values())) > 50
    for r in rows:
        text = texts[r.doc_id]
        assert r.removed_lines == want[r.doc_id], r.doc_id
        assert r.n_lines == (0 if text is None else len(text.split("\n")))
        gone = set(r.removed_lines)
        assert r.text == (None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if at not in gone))
