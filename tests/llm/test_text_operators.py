"""Each text operator against a plain version of what it promises, on small made-up rows.

All tables have odd rows: null and empty texts, repeated rows, ties, and a
column named like one that the operators add.
"""

from __future__ import annotations

import collections
import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from faultline.llm import (
    decontamination,
    language,
    line_dedup,
    packing,
    quality_rules,
    repeats,
    set_join,
    token_counts,
    toxicity,
    warc,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, row string, n_words string, lang string"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies with and without changes, shared passages, long and odd ones."""
    rng = random.Random(3)
    base, passage = words(rng, 300), words(rng, 80)
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, "one")]
    for i in range(10, 40):
        changed = base.split()
        for _ in range(i % 10):
            changed[rng.randrange(len(changed))] = words(rng, 1)
        rows.append((i, " ".join(changed)))
    for i in range(40, 60):
        rows.append((i, f"{words(rng, 50)}\n{passage}\n{words(rng, 5)} É'x <|endoftext|>\x1c 12#$\n\n{words(rng, 9)}"))
    small = words(rng, 12).split()
    rows += [(60 + i, " ".join(small[:i] + small[i + 1 :] if i else small)) for i in range(6)]
    rows += [(70, "Ha " * 500), (71, words(rng, 20_000)), (72, "a\nb\nc\nd\na\nb\nc\ne"), (73, "a\nb\nc\nd"), (73, "a\nb\nc\nd")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, None) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(docs, texts, nothing):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in texts]
    got = [tuple(r)[:3] for r in token_counts.token_counts(docs, TOKENIZER).collect()]
    assert sorted(got) == sorted(want)
    assert token_counts.token_counts(nothing, TOKENIZER).count() == 0


def test_packing_places_each_token_once(docs, texts, nothing):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    limits = packing.Limits(tokens=128, segments=3)
    rows = packing.pack_texts(docs, TOKENIZER, limits=limits, with_ids=True).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts:
        if i != 73:  # this row comes twice
            ids = [x for _, part in sorted(pieces[i]) for x in part]
            assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID]
    for places in sequences.values():
        places.sort()
        assert len(places) <= 3 and sum(n for _, n in places) <= 128
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
    assert packing.pack_texts(nothing, TOKENIZER).count() == 0


def test_packing_keeps_the_limit_on_loss():
    segments = [packing.Segment(i, 0, 60, 40) for i in range(20)]
    limits = packing.Limits(tokens=100, segments=10, loss_tokens=25)
    for sequence in packing.pack(segments, limits, last=True):
        assert sum(s.needs()[2] for s in sequence) <= 25
    assert not segments


def test_short_documents_are_packed_tightly(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "repeat('the ', 9) text").repartition(1)
    rows = packing.pack_texts(docs, TOKENIZER).collect()
    sizes = collections.Counter()
    for r in rows:
        sizes[r.sequence_id] += r.length
    places = sum(n if n & (n - 1) == 0 else 2048 for n in sizes.values())
    assert sum(sizes.values()) == 20_000 and places < 1.02 * 20_000


def test_repeated_strings_equal_brute_force(docs, texts, nothing):
    length, starts = 400, collections.Counter()
    data = [(i, (t or "").encode()) for i, t in texts]
    for _, d in data:
        starts.update(d[k : k + length] for k in range(len(d) - length + 1))
    want = []
    for i, d in data:
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if starts[d[k : k + length]] > 1:
                gone[k : k + length] = True
        left = bytes(np.frombuffer(d, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int), [0]])) == 1).sum())
        want.append((i, len(d), int(gone.sum()), spans, hashlib.sha256(left).hexdigest(), left))
    got = [tuple(r)[:5] + (bytes(r.kept),) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeated_strings_of_a_very_long_text_equal_brute_force(spark):
    length, text = 400, random.Random(9).randbytes(1_100_000).hex()
    edge = 1 << 20  # a passage around it comes again at the end
    text += text[edge - 300 : edge + 300]
    strings = [hash(text[k : k + length]) for k in range(len(text) - length + 1)]
    starts, gone = collections.Counter(strings), np.zeros(len(text), bool)
    for k, string in enumerate(strings):
        if starts[string] > 1:
            gone[k : k + length] = True
    left = np.frombuffer(text.encode(), np.uint8)[~gone].tobytes()
    row = repeats.remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string"), with_text=False).first()
    assert tuple(row) == (1, len(text), 1200, 2, hashlib.sha256(left).hexdigest()) and gone.sum() == 1200


@pytest.mark.parametrize("percent, n", [(80, 5), (85, 4), (60, 2)])
def test_similar_groups_equal_brute_force(docs, texts, percent, n):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = frozenset(tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and root[a] != root[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.group_similar(docs, percent, n).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_large_families_are_compared_in_parts(docs, monkeypatch):
    want = sorted(map(tuple, set_join.group_similar(docs).collect()))
    monkeypatch.setattr(set_join, "BLOCK_SETS", 4)
    assert sorted(map(tuple, set_join.group_similar(docs).collect())) == want


def test_sketches_never_rule_out_similar_sets():
    rng, sketches = np.random.default_rng(5), set_join.Sketches(85)
    for size in (1, 7, 100, 512, 530, 1100, 5000):
        base = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        shorter = base[: -(-size * 85 // 100)]
        other = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        sets = [base, shorter, other]
        found = sketches.may_be_similar([sketches.of(s) for s in sets], np.array([len(s) for s in sets]))
        assert found[0, 1] and found[1, 0]
        if size >= 100:
            assert not found[0, 2] and not found[2, 0]


@pytest.mark.parametrize("percent", [80, 85])
def test_only_similar_sets_are_listed_together(percent):
    rng, signatures = np.random.default_rng(6), set_join.Signatures(percent)
    size = signatures.most_small + 1
    while size < 15_000:  # the smallest size of each class
        for _ in range(5):
            base, other = (np.unique(rng.integers(0, 2**64, size, dtype=np.uint64)) for _ in range(2))
            more = rng.integers(0, 2**64, size * 100 // percent - size, dtype=np.uint64)
            assert np.isin(signatures.of(base), signatures.of(np.unique(np.concatenate([base, more])))).any()
            assert not np.isin(signatures.of(base), signatures.of(other)).any()
        size = size * 140 // 100 + 1


def test_similar_groups_of_nothing(nothing):
    assert set_join.group_similar(nothing).count() == 0


def test_repeated_lines_stay_where_they_came_first(docs, texts, nothing):
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert rows[72].text == "a\nb\nc\nd\ne" and rows[72].removed_lines == [4, 5, 6]
    assert rows[73].text == "" and rows[1].text is None and rows[2].text == "" and rows[70].text == "Ha " * 500
    assert set(docs.columns) < set(rows[1].asDict()) and len(rows) == len({i for i, _ in texts})
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_benchmark_items_are_found_exactly(spark, docs, texts, nothing):
    passage = texts[-12][1].split("\n")[1].split()
    items = [(1, " ".join(passage[:15]).upper()), (2, ", ".join(passage[5:30])), (3, "ha  ha"), (4, None), (5, "!"), (6, "zz yy"), (None, "one")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = {r.doc_id: r for r in decontamination.find_items(docs.drop("n_words"), frame).collect()}
    for i, t in texts:
        w, hit, ids = split(t), set(), set()
        for item, text in items:
            x = split(text)
            for k in range(max(0, len(x) - 10) + 1 if x else 0):
                part = x[k : k + 10]
                for at in range(len(w) - len(part) + 1):
                    if w[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        ids |= {str(item)} if item else set()
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(w), len(hit), sorted(ids)), i
    assert decontamination.find_items(nothing.drop("n_words"), frame).count() == 0


def test_changed_passages_are_found_near(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, passage.replace("gamma", "x gamma")), (2, "alpha beta"), (3, passage)], "doc_id long, text string")
    items = spark.createDataFrame([(9, passage)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_items(docs, items, slack=2).collect()}
    assert found[1].near_item_ids == ["9"] and not found[1].contaminated
    assert found[2].near_item_ids == [] and found[3].contaminated


def test_passages_with_unknown_words_are_found_near(spark):
    # made-up passages: in the first document two words of ten are other ones, in the second four
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    two = passage.replace("gamma", "x").replace("theta", "y")
    rows = [(1, f"so {two} then"), (2, two.replace("beta", "z").replace("iota", "z")), (3, None)]
    items = spark.createDataFrame([(9, passage)], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.near_item_ids for r in decontamination.find_items(docs, items, slack=2).collect()}
    assert found == {1: ["9"], 2: [], 3: []}


def test_registered_columns_of_benchmark_items(spark, tmp_path):
    rng = random.Random(8)
    item = words(rng, 12)
    spark.createDataFrame([(1, f"a {item} b", "x"), (2, None, "x")], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(10, item), (9, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: tuple(r)[1:] for r in decontamination.find_benchmark_items(spark, str(tmp_path)).collect()}
    digest = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert rows == {1: (14, 12, 2, digest("10,9"), True, ["10", "9"]), 2: (0, 0, 0, digest(""), False, [])}


def test_quality_counts_equal_plain_python(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.measures(docs).collect()}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (t or "").split("\n") if line.split()]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i])[1:6] == want, i


def test_cutoffs_need_evidence_and_keep_their_promise(spark):
    good = [(i, words(random.Random(i), 30), "en") for i in range(1500)]
    bad = [(5000 + i, text.replace(" ", "### "), "en") for i, text, _ in good[:200]]
    few = [(9000 + i, text.replace(" ", "### "), "fr") for i, text, _ in good[:20]]
    docs = spark.createDataFrame(good + bad + few, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 5000)) for i, _, _ in good + bad + few], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert sum(not rows[i].kept for i, _, _ in good) <= 0.01 * len(good)
    assert not any(rows[i].kept for i, _, _ in bad)
    assert all(rows[i].kept for i, _, _ in few)  # 20 labels prove nothing
    assert quality_rules.apply_quality_rules(docs.limit(0), labels).count() == 0


def test_repeated_labels_are_no_further_evidence(spark):
    rows = [(i, words(random.Random(i), 30) if i < 20 else words(random.Random(i), 30).replace(" ", "### "), "fr") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 20)) for i, _, _ in rows] * 50, "doc_id long, quality int")
    assert all(r.kept for r in quality_rules.apply_quality_rules(docs, labels).collect())


def test_binomial_tail_is_exact(spark):
    from math import comb

    from pyspark.sql import functions as F

    cases = [(k, n) for n in (1, 10, 400) for k in (0, 1, 3, 8) if k <= n]
    rows = spark.createDataFrame(cases, "k long, n long").withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02))
    for k, n, p in rows.collect():
        want = sum(comb(n, j) * 0.02**j * 0.98 ** (n - j) for j in range(k + 1))
        assert p is None if k > n * 0.02 else abs(p - want) < 1e-9


def test_archives_round_trip_in_any_ranges(spark, tmp_path):
    long = os.urandom(12_000_000).hex()  # over 16 MB
    pages = [(1, "http://a/ü x", "<p>" * 50), (3, None, "<p>" * 50), (2, "b", "<p>" * 50), (4, "c", None), (5, "c", "x"), (6, "c", "x"), (7, "d", long)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder)
    for size in (10_000, 1 << 30):
        records = warc.read_archives(spark, folder, size)
        n_bytes = [os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder) if name.endswith(".txt")]
        assert records.rdd.getNumPartitions() == sum(-(-n // size) for n in n_bytes)
        rows = {r.record_id: r for r in records.collect()}
        assert len(rows) == 7
        for i, _, html in pages:
            row = rows[f"<urn:page:{i}>"]
            revisit = i in (2, 3)
            assert row.type == ("revisit" if revisit else "response") and row.size == len(html or "")
            assert row.refers_to == ("<urn:page:1>" if revisit else None)
            assert bytes(row.payload).decode() == ("" if revisit else html or "")
    for name in os.listdir(folder):
        if name.endswith(".txt"):
            assert gzip.open(os.path.join(folder, name)).read().startswith(b"WARC/1.1")


def test_pages_without_an_id_are_archived(spark, tmp_path):
    html = "<p>" * 50
    pages = [(None, "a", html), (None, "a", html), (None, None, None), (1, "b", html), (2, "c", html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = warc.archive_pages(spark, str(tmp_path)).collect()
    found = collections.Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows)
    assert found == {
        (None, 150, "response", None): 2, (None, 0, "response", None): 1,
        (1, 150, "response", None): 1, (2, 150, "revisit", 1): 1,
    }
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    assert len({r.record_id for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}) == len(pages)


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"en": "abcdeth", "de": "abcdesü", "fr": "vwxyzéo", "es": "vwxyzñl"}
    rows = [(i, words(rng, 60, letters[lang]), lang) for i in range(400) for lang in [list(letters)[i % 4]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 300"), "lang", "text", "doc_id")
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None)], docs.schema)
    found = {r.doc_id: r for r in language.identify_languages(docs.union(odd), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows if i >= 300) >= 98
    assert found[900].lang_pred == found[901].lang_pred == language.UNKNOWN
    assert language.fit(docs.limit(0), "lang", "text", "doc_id") is None


def test_toxic_words_are_found_in_held_out_texts(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        w = words(rng, 60).split()
        if i % 4 == 0:  # made-up insults: a stem with any ending
            for k in (5, 6, 30):
                w[k] = "grumpf" + words(rng, 1)
        rows.append((i, " ".join(w), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None)], docs.schema)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs.union(odd), model).collect()}
    assert all((found[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 400)
    text = rows[400][1]
    assert [text[s.start : s.end].count("grumpf") for s in found[400].spans] == [2, 1]
    assert found[900].score < 0.5 and found[901].score < 0.5 and found[900].spans == []
