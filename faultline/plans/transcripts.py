"""Analytics over attempt transcripts (steps of text and tool calls).

A transcript is a nested array inside one attempt row and is bounded by the
attempt's step budget, so per-attempt work stays inside one row: sizes are
summed with higher-order functions, and only the flattening queries explode
the arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


CHARS_PER_TOKEN = 3.2
# Shortening policy for older tool results: keep the last few whole, cut the
# rest to a head, then cut harder while the conversation is over budget.
KEEP_FULL_RESULTS = 3
ABRIDGE_TO = 180
SQUEEZE_TO = (120, 60)
SQUEEZE_KEEP = 2
LAST_RESORT = 400
# Arguments of older calls follow once shorter results don't suffice.
KEEP_FULL_STEPS = 3
ARGUMENTS_TO = (200, 90)
TOKEN_BUDGET = 2600
MARKER = "\n... [abridged]"


def transcript_truth(attempts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every attempt beside the catalogue truth of its task (nulls when unknown)."""
    truth = catalogue.select(
        F.col("incident_id").alias("task_id"),
        F.col("expected_action").alias("truth_action"),
        F.col("table_name").alias("truth_table"),
        F.col("column_name").alias("truth_column"),
        F.col("keywords").alias("truth_keywords"))
    j = attempts.join(truth, on="task_id", how="left")
    return j.select("attempt_id", "action", "table_name", "truth_action", "truth_table",
                    "truth_column", "truth_keywords")


def transcript_explode(attempts: DataFrame) -> DataFrame:
    """One row per tool call (or per step without calls), in transcript order."""
    steps = attempts.select("attempt_id", F.posexplode("transcript").alias("step_pos", "s"))
    calls = steps.select("attempt_id", "step_pos", F.col("s.step").alias("step"),
                         F.posexplode_outer("s.calls").alias("call_pos", "c"))
    return calls.select("attempt_id", F.col("step_pos").cast("int"), "step",
                        F.col("call_pos").cast("int"),
                        F.col("c.tool").alias("tool"), F.col("c.args").alias("args"),
                        F.col("c.result").alias("result"))


def repeated_calls(attempts: DataFrame) -> DataFrame:
    """Per attempt: calls repeating an earlier call's tool and sorted arguments.

    Each (attempt, signature) group is one window partition, bounded by the
    attempt's calls; the second and later calls of a group are repeats.
    """
    calls = transcript_explode(attempts).filter(F.col("call_pos").isNotNull())
    sig = F.struct(F.col("tool"), F.array_sort(F.coalesce(F.col("args"), F.array())))
    w = Window.partitionBy("attempt_id", "_sig").orderBy("step_pos", "call_pos")
    ranked = calls.withColumn("_sig", sig).withColumn("_n", F.row_number().over(w))
    repeats = ranked.filter(F.col("_n") > 1).groupBy("attempt_id").agg(
        F.count(F.lit(1)).alias("repeated_calls"),
        F.min(F.struct("step_pos", "call_pos", "step")).alias("_first"))
    j = attempts.select("attempt_id").join(repeats, on="attempt_id", how="left")
    return j.select("attempt_id",
                    F.coalesce(F.col("repeated_calls"), F.lit(0)).cast("bigint").alias("repeated_calls"),
                    F.col("_first.step").cast("int").alias("first_repeat_step"))


def _len(c: Column) -> Column:
    return F.coalesce(F.char_length(c), F.lit(0)).cast("bigint")


def transcript_chars(transcript: Column) -> Column:
    """Characters of all contents, notes, tool names, argument values and results."""
    def call_chars(acc, c):
        args = F.aggregate(F.coalesce(c["args"], F.array()), F.lit(0).cast("bigint"),
                           lambda a, g: a + _len(g["value"]))
        return acc + _len(c["tool"]) + _len(c["result"]) + args

    def step_chars(acc, s):
        calls = F.aggregate(F.coalesce(s["calls"], F.array()), F.lit(0).cast("bigint"), call_chars)
        return acc + _len(s["content"]) + _len(s["note"]) + calls

    return F.aggregate(F.coalesce(transcript, F.array()), F.lit(0).cast("bigint"), step_chars)


def token_estimate(attempts: DataFrame) -> DataFrame:
    """Per attempt: transcript characters, floor(chars / 3.2), and reported tokens."""
    chars = transcript_chars(F.col("transcript"))
    return attempts.select(
        "attempt_id", chars.alias("chars"),
        F.floor(chars / F.lit(CHARS_PER_TOKEN)).cast("bigint").alias("estimated_tokens"),
        (F.col("prompt_tokens") + F.col("completion_tokens")).cast("bigint").alias("reported_tokens"))


def history_abridge(attempts: DataFrame, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Shorten older tool results and arguments of each transcript until it fits a token budget.

    Passes, in order: results older than the last three are cut to 180
    characters; while over budget, all but the last two are cut to 120, then
    60; while still over budget, arguments of calls before the last three steps
    with calls are cut to 200, then 90; at last, every result is cut to 400.  A
    cut keeps the head and appends a marker.  Returns one row per tool call with
    its result and arguments before and after, and per attempt the token
    estimate before and after.  Each attempt's calls are one window partition,
    bounded by its step budget.
    """
    whole = Window.partitionBy("attempt_id")
    latest_call = whole.orderBy(F.col("step_pos").desc(), F.col("call_pos").desc())
    latest_step = whole.orderBy(F.col("step_pos").desc())
    chars = attempts.select("attempt_id", transcript_chars(F.col("transcript")).alias("chars"))
    calls = (
        transcript_explode(attempts).where("call_pos is not null").join(chars, "attempt_id")
        .withColumns({"back": F.row_number().over(latest_call), "steps_back": F.dense_rank().over(latest_step)})
        .withColumns({"result_after": F.col("result"), "args_after": F.col("args")})
    )

    def size(result: str, args: str) -> Column:
        values = F.aggregate(F.coalesce(F.col(args), F.array()), F.lit(0).cast("bigint"), lambda n, a: n + _len(a["value"]))
        return _len(F.col(result)) + values

    saved = F.sum(size("result", "args") - size("result_after", "args_after")).over(whole)
    tokens = F.floor((F.col("chars") - saved) / F.lit(CHARS_PER_TOKEN)).cast("bigint")

    def cut(text: Column, limit: int) -> Column:
        return F.when(F.char_length(text) > limit, F.concat(F.substring(text, 1, limit), F.lit(MARKER))).otherwise(text)

    def shorter_args(limit: int) -> Column:
        return F.transform("args", lambda a: a.withField("value", cut(a["value"], limit)))

    older = F.col("back") > SQUEEZE_KEEP
    passes = [("result_after", older, cut(F.col("result"), limit)) for limit in SQUEEZE_TO]
    passes += [("args_after", F.col("steps_back") > KEEP_FULL_STEPS, shorter_args(limit)) for limit in ARGUMENTS_TO]
    passes += [("result_after", F.lit(True), cut(F.col("result_after"), LAST_RESORT))]
    calls = calls.withColumn(
        "result_after", F.when(F.col("back") > KEEP_FULL_RESULTS, cut(F.col("result"), ABRIDGE_TO)).otherwise(F.col("result")))
    for column, chosen, shorter in passes:
        calls = calls.withColumn("over", tokens > budget).withColumn(
            column, F.when(F.col("over") & chosen, shorter).otherwise(F.col(column)))
    return calls.select(
        "attempt_id", "step_pos", "call_pos", "tool",
        F.col("result").alias("result_before"), "result_after",
        F.floor(F.col("chars") / F.lit(CHARS_PER_TOKEN)).cast("bigint").alias("tokens_before"),
        tokens.alias("tokens_after"), F.col("args").alias("args_before"), "args_after")
