"""Shortened transcripts against plain Python, and transcripts beside the truth of their tasks."""

from __future__ import annotations

import random

from faultline.plans import transcripts as T
from faultline.sources.schemas import TRANSCRIPT_STEP


def cut(text: str | None, limit: int) -> str | None:
    return text if text is None or len(text) <= limit else text[:limit] + T.MARKER


def plain_abridged(steps: list[dict], budget: int) -> tuple[list[tuple], int]:
    """The result and the argument of each call after all passes, and the tokens that are left."""
    calls = [(at, c["result"], c["args"][0]["value"]) for at, s in enumerate(steps) for c in s["calls"]]
    results, args = [c[1] for c in calls], [c[2] for c in calls]
    fixed = sum(len(s["content"] or "") + sum(len(c["tool"]) for c in s["calls"]) for s in steps)
    tokens = lambda: int((fixed + sum(len(x or "") for x in results + args)) / T.CHARS_PER_TOKEN)
    n = len(calls)
    results[: max(n - 3, 0)] = [cut(c[1], 180) for c in calls[: max(n - 3, 0)]]
    for limit in (120, 60):
        if tokens() > budget:
            results[: max(n - 2, 0)] = [cut(c[1], limit) for c in calls[: max(n - 2, 0)]]
    recent = sorted({at for at, _, _ in calls})[-3:]
    for limit in (200, 90):
        if tokens() > budget:
            args = [a if at in recent else cut(whole, limit) for a, (at, _, whole) in zip(args, calls)]
    if tokens() > budget:
        results = [cut(r, 400) for r in results]
    return list(zip(results, args)), tokens()


def test_shortened_transcripts_equal_plain_python(spark):
    rng = random.Random(6)
    # made-up tool calls of very different lengths
    text = lambda most: "".join(rng.choices("abc ", k=rng.randint(0, most)))

    def step(at: int) -> dict:
        calls = [{"tool": "run", "args": [{"name": "sql", "value": text(900)}], "result": rng.choice([None, text(200), text(2500)])}
                 for _ in range(rng.randint(0, 2))]
        return {"step": at, "content": text(300), "note": None, "calls": calls}

    logs = {i: [step(at) for at in range(rng.randint(0, 14))] for i in range(60)}
    frame = spark.createDataFrame(list(logs.items()), "attempt_id long, transcript " + f"array<{TRANSCRIPT_STEP.simpleString()}>")
    seen: dict[int, list] = {}
    for r in T.history_abridge(frame, budget=1500).orderBy("attempt_id", "step_pos", "call_pos").collect():
        seen.setdefault(r.attempt_id, []).append(((r.result_after, r.args_after[0].value), r.tokens_after))
    changed_args = 0
    for i, steps in logs.items():
        want, left = plain_abridged(steps, 1500)
        assert seen.get(i, []) == [(call, left) for call in want], i
        changed_args += any(a and a.endswith(T.MARKER) for _, a in want)
    assert changed_args > 5


def test_attempts_stand_beside_the_truth_of_their_task(spark):
    attempts = spark.createDataFrame(
        [(1, "a", "REPAIR", "orders"), (2, "gone", None, None)], "attempt_id long, task_id string, action string, table_name string")
    catalogue = spark.createDataFrame(
        [("a", "ESCALATE", "lines", "sku", ["x"])],
        "incident_id string, expected_action string, table_name string, column_name string, keywords array<string>")
    rows = sorted(map(tuple, T.transcript_truth(attempts, catalogue).collect()))
    assert rows == [(1, "REPAIR", "orders", "ESCALATE", "lines", "sku", ["x"]), (2, None, None, None, None, None, None)]
