"""Reading input tables and keeping intermediate ones, for the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sources import storage
from faultline.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def kept(df: DataFrame, job: str) -> DataFrame:
    """Write a frame to a new folder of the shared checkpoint folder and read it back.

    It cuts the lineage: what is built on it is recomputed from files that
    every executor can reach, never from the plan that made them.
    """
    path = storage.run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often and wherever body uses it."""
    return F.transform(F.array(value), body)[0]
