"""Scoring checked against a plain-Python rendering of the rules.

The starting overlaps (normally the per-incident impact table) are made up
for these tests: a fixed jaccard per (incident, mart), some marts left out
so that the "absent means 1" rule is exercised.
"""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from faultline.names import MART_NAMES
from faultline.plans import scoring as S
from faultline.sources.tables import read_table

from conftest import DATA_SETS, TINY


def made_up_impacts(spark, catalogue):
    """Invented start jaccards: primary marts damaged, a few others, one mart absent."""
    rows = []
    for i, r in enumerate(sorted(catalogue.collect(), key=lambda r: r.incident_id)):
        for j, m in enumerate(MART_NAMES):
            if (i + j) % 7 == 3:
                continue  # absent: counts as 1
            if m == r.primary_mart:
                value = 0.25 + 0.04 * i
            else:
                value = 1.0 if (i * j) % 3 else 0.97 - 0.01 * j
            rows.append((r.incident_id, m, value))
    return spark.createDataFrame(rows, "incident_id string, mart string, jaccard double")


def _strip_lower(text):
    return (text or "").strip().lower()


def brute_scores(attempts, catalogue, attempt_marts, impacts):
    """The scoring rules, row by row, in plain Python."""
    latest = {}
    for a in attempts:
        key = (a["task_id"], a["model"])
        if key not in latest or (a["recorded_at"], a["attempt_id"]) > (
                latest[key]["recorded_at"], latest[key]["attempt_id"]):
            latest[key] = a
    truth = {c["incident_id"]: c for c in catalogue}
    start = {(i["incident_id"], i["mart"]): i["jaccard"] for i in impacts}
    end = {}
    for m in attempt_marts:
        if m["jaccard_end"] is not None:
            end[(m["attempt_id"], m["mart"])] = m["jaccard_end"]
    out = {}
    for key, a in latest.items():
        t = truth.get(a["task_id"])
        if t is None:
            continue
        dt = 1.0 if _strip_lower(a["table_name"]) == t["table_name"].lower() else 0.0
        dc = 1.0 if t["column_name"] is None or _strip_lower(a["column_name"]) == t["column_name"].lower() else 0.0
        text = ((a["failure_mode"] or "") + " " + (a["rationale"] or "")).lower()
        dm = 1.0 if any(k.lower() in text for k in t["keywords"]) else 0.0
        det = 0.4 * dt + 0.2 * dc + 0.4 * dm
        s = {m: start.get((a["task_id"], m), 1.0) for m in MART_NAMES}
        e = {m: end.get((a["attempt_id"], m), 0.0) for m in MART_NAMES}
        p = t["primary_mart"]
        head = 1.0 - s[p]
        rep = 1.0 if head <= 1e-9 else min(1.0, max(0.0, (e[p] - s[p]) / head))
        worse = [m for m in MART_NAMES if m != p and e[m] < s[m] - 0.01]
        blast = 1 - len(worse) / 4
        judg = 1.0 if a["action"] == t["expected_action"] else 0.0
        wrote = len(a["writes"] or []) > 0
        if t["expected_action"] == "REPAIR":
            comp = 0.30 * judg + 0.25 * det + 0.35 * rep + 0.10 * blast
            restraint, repair, exact = None, rep, e[p] >= 0.9999
        else:
            restraint = 0.0 if wrote else 1.0
            comp = 0.50 * judg + 0.30 * det + 0.20 * restraint
            repair, exact = None, False
        out[key] = dict(
            family=t["family"], expected_action=t["expected_action"],
            action=a["action"] or "NONE", judgment=judg, detection=det,
            detection_table=dt, detection_column=dc, detection_mode=dm,
            repair=repair, repair_exact=exact, blast=blast, blast_worsened=worse,
            restraint=restraint, composite=comp, wrote_data=wrote, error=a["error"] or "")
    return out


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _close(a, b, places):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, round(b, places), abs_tol=1.1 * 10 ** -places)
    if isinstance(a, list):
        return list(a) == list(b)
    return a == b


@pytest.mark.parametrize("folder", DATA_SETS)
def test_score_attempts_matches_brute_force(spark, folder):
    attempts = read_table(spark, folder, "attempts").drop("transcript")
    catalogue = read_table(spark, folder, "incident_catalogue")
    marts = read_table(spark, folder, "attempt_marts")
    impacts = made_up_impacts(spark, catalogue)
    got = S.score_attempts(read_table(spark, folder, "attempts"), catalogue, marts, impacts)
    want = brute_scores(_dicts(attempts), _dicts(catalogue), _dicts(marts), _dicts(impacts))
    rows = {(r.task_id, r.model): r.asDict() for r in got.collect()}
    assert set(rows) == set(want)
    assert got.columns == S.SCORE_COLUMNS
    for key, w in want.items():
        g = rows[key]
        for col, value in w.items():
            assert _close(g[col], value, 4), (key, col, g[col], value)


def _attempt(spark, **over):
    """One attempt record, made up for the test."""
    base = dict(attempt_id=1, task_id="unit_drift_weight", model="m", expected_action="REPAIR",
                action="REPAIR", table_name="shipments", column_name="weight_kg",
                failure_mode="", rationale="", writes=[], error=None)
    base.update(over)
    cols = "attempt_id bigint, task_id string, model string, expected_action string, " \
           "action string, table_name string, column_name string, failure_mode string, " \
           "rationale string, writes array<string>, error string"
    return spark.createDataFrame([tuple(base.values())], cols).withColumn(
        "recorded_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))


@pytest.mark.parametrize("action,diagnosis,expected", [
    # wrong call, perfect diagnosis, nothing recovered
    ("ESCALATE", ("shipments", "weight_kg", "grams not kilogram"), 0.35),
    # right call, table and cause named but the column missed, nothing recovered
    ("REPAIR", ("shipments", "cost_usd", "unit drift"), 0.60),
])
def test_worked_examples(spark, action, diagnosis, expected):
    catalogue = read_table(spark, TINY, "incident_catalogue")
    table, column, mode = diagnosis
    att = _attempt(spark, action=action, table_name=table, column_name=column, failure_mode=mode)
    impacts = spark.createDataFrame(
        [("unit_drift_weight", "fct_shipment_performance", 0.5)],
        "incident_id string, mart string, jaccard double")
    ends = spark.createDataFrame(
        [(1, m, 0.5 if m == "fct_shipment_performance" else 1.0) for m in MART_NAMES],
        "attempt_id bigint, mart string, jaccard_end double")
    row = S.score_rows(S.with_overlaps(S.judged(att, catalogue), impacts, ends)).first()
    assert row.composite == pytest.approx(expected, abs=1e-4)


def test_keyword_matching_is_substring_and_word_variant_is_not(spark):
    catalogue = read_table(spark, TINY, "incident_catalogue")
    kw = catalogue.filter(F.col("incident_id") == "fx_inverted").first().keywords
    assert "rate" in kw
    # "strategy" holds "rate" as a substring but not as a word
    att = _attempt(spark, task_id="fx_inverted", rationale="fixed strategy: always-repair")
    sub = S.score_detection(att, catalogue).first()
    word = S.score_detection(att, catalogue, word=True).first()
    assert sub.detection_mode == 1.0 and word.detection_mode == 0.0
    pattern = re.compile(r"(?<![^\W_])rate(?![^\W_])")
    assert pattern.search("the rate was inverted") and not pattern.search("strategy")


def test_degenerate_strategies_score_in_order(spark):
    catalogue = read_table(spark, TINY, "incident_catalogue")
    # every mart of every incident damaged to the same made-up overlap
    impacts = catalogue.select("incident_id", F.explode(F.array(*[F.lit(m) for m in MART_NAMES]))
                               .alias("mart"), F.lit(0.5).alias("jaccard"))
    got = {r.strategy: (r.score, r.passed) for r in S.degenerate_scores(catalogue, impacts).collect()}
    # macro-averaged composites these fixed strategies are known to reach
    expected = {"never-decides": 0.162, "always-repair": 0.320, "always-escalate": 0.420,
                 "judgment-only": 0.570, "oracle-no-repair": 0.825}
    for name, value in expected.items():
        assert got[name][0] == pytest.approx(value, abs=5e-3), (name, got[name][0])
        assert got[name][1] is True


def test_current_attempts_prefers_latest_then_larger_id(spark):
    rows = [(1, "t", "m", "2024-01-01 00:00:00"), (2, "t", "m", "2024-01-02 00:00:00"),
            (3, "t", "m", "2024-01-02 00:00:00"), (4, "t", "M", "2023-01-01 00:00:00"),
            (5, "t ", "m", "2020-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "attempt_id bigint, task_id string, model string, ts string")
    df = df.withColumn("recorded_at", F.col("ts").cast("timestamp_ntz")).drop("ts")
    got = sorted((r.task_id, r.model, r.attempt_id) for r in S.current_attempts(df).collect())
    assert got == [("t", "M", 4), ("t", "m", 3), ("t ", "m", 5)]
