"""Streams end where the batch jobs are; a resumed scoring run appends only."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from faultline.plans import scoring as S
from faultline.sources.tables import read_table
from faultline.streaming import scoring

from conftest import TINY
from test_scoring import made_up_impacts


def _hashable(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_scoring_stream_equals_batch(spark):
    catalogue = read_table(spark, TINY, "incident_catalogue")
    impacts = made_up_impacts(spark, catalogue)
    got = scoring.scoring_stream(spark, TINY, impacts, os.path.join(_fresh(), "s"))
    want = S.score_attempts(read_table(spark, TINY, "attempts"), catalogue,
                            read_table(spark, TINY, "attempt_marts"), impacts)
    cols = ["task_id", "model", "composite", "judgment", "detection"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, want.select(*cols).collect()))


def test_repeated_rows_and_late_overlaps_end_at_the_batch_result(spark):
    catalogue = read_table(spark, TINY, "incident_catalogue")
    attempts, overlaps = (read_table(spark, TINY, name) for name in ("attempts", "attempt_marts"))
    impacts = made_up_impacts(spark, catalogue)
    data, folder = _fresh(), os.path.join(_fresh(), "s")
    catalogue.write.parquet(os.path.join(data, "incident_catalogue.parquet"))
    is_late = "mart <> 'fct_daily_revenue'"
    one = overlaps.where(is_late).join(attempts.select("attempt_id", "task_id"), "attempt_id").join(
        catalogue.select(F.col("incident_id").alias("task_id")), "task_id").agg(F.min("attempt_id")).first()[0]
    arrivals = [  # the second run brings news of one attempt alone
        {"attempts": attempts, "attempt_marts": overlaps.where(f"not ({is_late})")},
        {"attempt_marts": overlaps.where(is_late).where(F.col("attempt_id") == one)},
        {"attempts": attempts, "attempt_marts": overlaps},
    ]
    n_scored = [0]
    for tables in arrivals:
        for name, df in tables.items():
            df.coalesce(1).write.mode("append").parquet(os.path.join(data, f"{name}.parquet"))
        scoring.scoring_stream(spark, data, impacts, folder)
        n_scored.append(spark.read.parquet(os.path.join(folder, "scores.parquet")).count())
    assert n_scored[2] - n_scored[1] == 1
    got = scoring.latest_scores(spark, folder)
    want = S.score_attempts(attempts, catalogue, overlaps, impacts)
    assert sorted(map(repr, got.select(*S.SCORE_COLUMNS).collect())) == \
        sorted(map(repr, want.select(*S.SCORE_COLUMNS).collect()))


def test_a_repeated_batch_changes_no_score(spark):
    catalogue = read_table(spark, TINY, "incident_catalogue")
    attempts, overlaps = (read_table(spark, TINY, name) for name in ("attempts", "attempt_marts"))
    impacts = made_up_impacts(spark, catalogue)
    folder = os.path.join(_fresh(), "s")
    for _ in range(2):
        scoring.score_batch(scoring.known_attempts(scoring.events(attempts, overlaps)), catalogue, impacts, folder)
    want = S.score_attempts(attempts, catalogue, overlaps, impacts)
    assert sorted(map(repr, scoring.latest_scores(spark, folder).select(*S.SCORE_COLUMNS).collect())) == \
        sorted(map(repr, want.select(*S.SCORE_COLUMNS).collect()))


def test_scoring_run_resumes_without_rescoring(spark):
    attempts = read_table(spark, TINY, "attempts")
    catalogue = read_table(spark, TINY, "incident_catalogue")
    marts = read_table(spark, TINY, "attempt_marts")
    impacts = made_up_impacts(spark, catalogue)
    folder = os.path.join(_fresh(), "scores")
    models = sorted(r.model for r in attempts.select("model").distinct().collect())
    first_half = attempts.filter(F.col("model").isin(*models[: len(models) // 2]))
    first = {_hashable(r) for r in S.scoring_run(spark, first_half, catalogue, marts, impacts, folder).collect()}
    final = S.scoring_run(spark, attempts, catalogue, marts, impacts, folder)
    rows = [_hashable(r) for r in final.collect()]
    assert first <= set(rows)
    assert len(rows) == len({(r[0], r[1]) for r in rows})
    want = S.score_attempts(attempts, catalogue, marts, impacts)
    assert sorted((r[0], r[1]) for r in rows) == sorted((r.task_id, r.model) for r in want.collect())
    # a third run finds nothing left to score
    again = S.scoring_run(spark, attempts, catalogue, marts, impacts, folder)
    assert again.count() == len(rows)
