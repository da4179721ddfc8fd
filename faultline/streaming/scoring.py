"""Scoring attempts as they arrive, reruns superseding earlier attempts.

Attempts and the mart overlaps measured after them (``attempt_marts``) arrive
as one stream of events, in any order.  The stream's state keeps each attempt with
the overlaps received so far, so a micro-batch looks up the attempts that it says
something about and reads nothing else of what came before.  These attempts are
scored and their scores appended; an attempt is thus scored again when an
overlap comes in late.  A reader takes, per task and model, the latest attempt
with the most overlaps.

Nothing is replaced, and rows that come twice don't count twice, so a stopped
stream may repeat its last batch: the result is the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.plans.scoring import SCORE_COLUMNS, _truth, score_rows, with_overlaps
from faultline.sources.schemas import ATTEMPT_MARTS, ATTEMPTS
from faultline.sources.tables import read_stream, read_table

KEPT = T.StructType([ATTEMPTS[name] for name in (
    "attempt_id", "task_id", "model", "action", "table_name", "column_name",
    "failure_mode", "rationale", "writes", "error", "recorded_at")])
VERSION = ["recorded_at", "attempt_id", "n_overlaps"]


def events(attempts: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Attempts and overlaps as rows of one frame, each in a column of its own."""
    return attempts.select(F.struct(*KEPT.fieldNames()).alias("attempt")).unionByName(
        overlaps.select(F.struct(*ATTEMPT_MARTS.fieldNames()).alias("overlap")), allowMissingColumns=True)


def known_attempts(events: DataFrame) -> DataFrame:
    """Each attempt with its overlaps, five at most; of a stream, those that a batch changes."""
    return events.groupBy(F.coalesce("attempt.attempt_id", "overlap.attempt_id").alias("attempt_id")).agg(
        F.max("attempt").alias("attempt"), F.collect_set("overlap").alias("overlaps"))


def score_batch(batch: DataFrame, catalogue: DataFrame, impacts: DataFrame, folder: str) -> None:
    """Append the scores of known attempts; overlaps whose attempt has not come yet wait."""
    batch = batch.where("attempt is not null").persist()
    try:
        due = batch.select("attempt.*", F.size("overlaps").alias("n_overlaps")).join(_truth(catalogue), on="task_id")
        overlaps = batch.select(F.inline("overlaps"))
        score_rows(with_overlaps(due, impacts, overlaps), keep=VERSION).write.mode("append").parquet(
            os.path.join(folder, "scores.parquet"))
    finally:
        batch.unpersist()


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of the current attempt per task and model, from all that has arrived."""
    scores = spark.read.parquet(os.path.join(folder, "scores.parquet"))
    return scores.groupBy("task_id", "model").agg(
        F.max_by(F.struct(*SCORE_COLUMNS), F.struct(*VERSION)).alias("s")).select("s.*")


def scoring_stream(spark: SparkSession, data_dir: str, impacts: DataFrame, folder: str) -> DataFrame:
    """Take in what has arrived since the last run over the same folder; returns all current scores."""
    catalogue = read_table(spark, data_dir, "incident_catalogue")
    stream = events(read_stream(spark, data_dir, "attempts"), read_stream(spark, data_dir, "attempt_marts"))
    (known_attempts(stream).writeStream.outputMode("update").option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(lambda batch, _: score_batch(batch, catalogue, impacts, folder))
        .trigger(availableNow=True).start().awaitTermination())
    return latest_scores(spark, folder).select("task_id", "model", "composite", "judgment", "detection")
