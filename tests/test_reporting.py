"""Reports, transcript analytics and progress checked against plain Python."""

from __future__ import annotations

import math

import pytest
from faultline.plans import scoring as S
from faultline.plans import transcripts as T
from faultline.sources.tables import read_table

from conftest import DATA_SETS
from test_scoring import made_up_impacts


@pytest.fixture(scope="module", params=DATA_SETS)
def evaluation(request, spark):
    folder = request.param
    attempts = read_table(spark, folder, "attempts")
    catalogue = read_table(spark, folder, "incident_catalogue")
    marts = read_table(spark, folder, "attempt_marts")
    scores = S.score_attempts(attempts, catalogue, marts, made_up_impacts(spark, catalogue)).cache()
    yield folder, attempts, catalogue, scores, [r.asDict() for r in scores.collect()]
    scores.unpersist()


def _mean(xs):
    return sum(xs) / len(xs) if xs else None


def _label(r):
    rep, esc = r["expected_action"] == "REPAIR", r["expected_action"] == "ESCALATE"
    if esc and r["wrote_data"]:
        return 0
    if rep and r["action"] == "REPAIR" and r["repair"] < 0.5:
        return 1
    if r["blast_worsened"]:
        return 2
    if rep and r["action"] == "ESCALATE" and r["detection"] >= 0.8:
        return 3
    if rep and r["repair"] >= 0.99:
        return 5
    if esc and r["judgment"] == 1:
        return 4
    return None


# ---------------------------------------------------------------- transcripts

def _calls(att):
    out = []
    for sp, s in enumerate(att.transcript or []):
        calls = s.calls or []
        if not calls:
            out.append((sp, s.step, None, None, None, None))
        for cp, c in enumerate(calls):
            out.append((sp, s.step, cp, c.tool, c.args, c.result))
    return out


@pytest.mark.parametrize("folder", DATA_SETS)
def test_transcript_analytics(spark, folder):
    attempts = read_table(spark, folder, "attempts")
    rows = attempts.select("attempt_id", "transcript", "prompt_tokens", "completion_tokens").collect()
    flat = {(r.attempt_id, r.step_pos, r.call_pos): r for r in T.transcript_explode(attempts).collect()}
    want = {(a.attempt_id, c[0], c[2]): c for a in rows for c in _calls(a)}
    assert set(flat) == set(want)
    for k, c in want.items():
        assert (flat[k].step, flat[k].tool, flat[k].result) == (c[1], c[3], c[5])
    repeats = {r.attempt_id: r for r in T.repeated_calls(attempts).collect()}
    tokens = {r.attempt_id: r for r in T.token_estimate(attempts).collect()}
    for a in rows:
        seen, n, first = set(), 0, None
        chars = 0
        for s in a.transcript or []:
            chars += len(s.content or "") + len(s.note or "")
            for c in s.calls or []:
                chars += len(c.tool or "") + len(c.result or "")
                chars += sum(len(g.value or "") for g in c.args or [])
        for c in _calls(a):
            if c[2] is None:
                continue
            sig = (c[3], tuple(sorted(((g.name, g.value) for g in c[4] or []),
                                      key=lambda x: (x[0] is None, x[0] or "", x[1] is None, x[1] or ""))))
            if sig in seen:
                n += 1
                first = c[1] if first is None else first
            seen.add(sig)
        assert repeats[a.attempt_id].repeated_calls == n
        assert repeats[a.attempt_id].first_repeat_step == first
        t = tokens[a.attempt_id]
        assert t.chars == chars and t.estimated_tokens == math.floor(chars / 3.2)
        assert t.reported_tokens == a.prompt_tokens + a.completion_tokens


def test_history_abridge_cuts_to_a_head_and_marker(spark):
    attempts = read_table(spark, DATA_SETS[0], "attempts")
    rows = T.history_abridge(attempts).collect()
    limits = {T.ABRIDGE_TO, *T.SQUEEZE_TO, T.LAST_RESORT}
    last = {}
    for r in rows:
        last[r.attempt_id] = max(last.get(r.attempt_id, (-1, -1)), (r.step_pos, r.call_pos))
    for r in rows:
        if r.result_after == r.result_before:
            continue
        head = r.result_after[: -len(T.MARKER)]
        assert r.result_after.endswith(T.MARKER) and len(head) in limits
        assert r.result_before.startswith(head) and len(r.result_before) > len(head)
    # the latest result of a conversation is only cut by the last-resort pass
    for r in rows:
        if (r.step_pos, r.call_pos) == last[r.attempt_id] and r.result_after != r.result_before:
            assert len(r.result_after) == T.LAST_RESORT + len(T.MARKER)


# ---------------------------------------------------------------- progress

def _brute_progress(rows):
    latest = {}
    for r in rows:
        if r.model not in latest or (r.at, r.done) > (latest[r.model].at, latest[r.model].done):
            latest[r.model] = r
    if not latest:
        return (0, 0, "idle", None, None)
    states = {r.state for r in latest.values()}
    state = "running" if "running" in states else "quota" if "quota" in states else "done"
    chosen = [r for r in latest.values() if r.state == state]
    lead = sorted(chosen, key=lambda r: (-r.at.timestamp(), r.model))[0] if chosen else None
    return (sum(r.done for r in latest.values()), sum(r.total for r in latest.values()), state,
            lead.model if lead else None, lead.at if lead else None)
