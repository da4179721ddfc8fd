"""Score and progress records kept as JSON, the form evaluation runs exchange.

Scores are written as JSON lines (one object per score row) into a folder
and read back with the declared score schema, so a missing field is a null,
never a guessed type.  A file holding one JSON array of score objects, as a
single evaluation run writes it, is read the same way with ``multiLine``.
Heartbeats (small JSON objects, one per model and update) are read likewise,
one object per line, or one pretty-printed object per file with
``whole_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.sources.schemas import HEARTBEATS, SCORES


def write_scores(scores: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write score rows as JSON lines into a new folder."""
    scores.select(*SCORES.fieldNames()).write.mode(mode).json(path)
    return path


def read_scores(spark: SparkSession, path: str, array_files: bool = False) -> DataFrame:
    """Score rows from JSON lines, or from files each holding one JSON array."""
    reader = spark.read.schema(SCORES)
    if array_files:
        reader = reader.option("multiLine", True)
    return reader.json(path)


def read_heartbeats(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Progress heartbeats from JSON objects, one per line (or one per file)."""
    reader = spark.read.schema(HEARTBEATS)
    if whole_files:
        reader = reader.option("multiLine", True)
    return reader.json(path)
