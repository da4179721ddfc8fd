"""Evaluation progress maintained over heartbeats arriving as a stream.

The stream keeps, per model, its latest heartbeat (largest ``at``, ties to
the larger ``done``) in Spark's state store, so the per-model state survives
restarts through the query's checkpoint.  After every micro-batch the merged
status is computed from the per-model rows and appended, with the batch id,
to a status table; the current status is the row of the last batch.
Heartbeats may arrive in any order and late: the per-model maximum does not
depend on arrival order, and the state is bounded by the number of models.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from faultline.plans.reporting import merge_status
from faultline.sources.schemas import HEARTBEATS
from faultline.sources.tables import read_stream

STATUS = "status.parquet"


def latest_per_model(stream: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in ("model", "task", "done", "total", "state", "at")])
    return stream.groupBy("model").agg(F.max_by(row, F.struct("at", "done")).alias("_h")).select("_h.*")


def add_status(latest: DataFrame, batch_id: int, folder: str) -> None:
    """Append the status after a batch; a batch repeated after a stop adds an equal row, which does no harm."""
    merge_status(latest).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
        os.path.join(folder, STATUS))


def start(spark: SparkSession, data_dir: str, folder: str, files_per_batch: int | None = None):
    """Start (or resume) the progress stream; returns the StreamingQuery.

    By default a batch takes all files that have arrived, since each batch goes through the whole state.
    """
    stream = read_stream(spark, data_dir, "heartbeats", files_per_batch)

    return (latest_per_model(stream).writeStream.outputMode("complete")
            .option("checkpointLocation", os.path.join(folder, "checkpoint"))
            .foreachBatch(lambda batch, batch_id: add_status(batch, batch_id, folder)).trigger(availableNow=True).start())


def current_status(spark: SparkSession, folder: str) -> DataFrame:
    """The status of the last processed batch (idle when nothing arrived)."""
    try:
        hist = spark.read.parquet(os.path.join(folder, STATUS))
    except AnalysisException:
        return merge_status(spark.createDataFrame([], HEARTBEATS))
    status = F.struct("done", "total", "state", "lead_model", "lead_at")
    return hist.agg(F.max_by(status, "batch_id").alias("s")).select("s.*")


def progress_stream(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    query = start(spark, data_dir, folder)
    query.awaitTermination()
    return current_status(spark, folder)
