"""Where jobs persist tables, and how.

Jobs write into the shared folder the session names in ``spark.checkpoint.dir``
(or a folder passed by the caller).  Every run takes a fresh sub-folder, and a
table is written with ``errorifexists`` so a snapshot is never overwritten.
Reading a written table back cuts the lineage: a lost executor then recomputes
from the files, not from the whole upstream plan.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faultline.sources.tables import check_schema

# Plans take up memory of Spark's driver while they run, however small their tables are.
WRITES_AT_ONCE = 2

# Damaged copies of large tables take up a third less than with Spark's default.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs need a shared folder to write to"
    )


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A new, unique folder for one run of a job."""
    root = base or os.path.join(shared_dir(spark), "faultline")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def lasting_dir(spark: SparkSession, job: str, *names: str) -> str:
    """The folder that a job finds again in later runs under the same names."""
    name = hashlib.sha256("\n".join(names).encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "faultline", f"{job}-{name}")


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> str:
    path = os.path.join(folder, f"{name}.parquet")
    df.write.mode(mode).parquet(path, compression=COMPRESSION)
    return path


def read_written(
    spark: SparkSession, folder: str, name: str, schema: T.StructType
) -> DataFrame:
    """Read a table written by write_table, checking it against its schema."""
    path = os.path.join(folder, f"{name}.parquet")
    df = spark.read.parquet(path)
    check_schema(name, df.schema, schema)
    return df.select(*schema.fieldNames())


def persist_tables(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the tables, several at a time, and return frames that read the written files."""
    def written(name: str) -> DataFrame:
        # With the schema given, Spark needs no job to find it in the files.
        return spark.read.schema(tables[name].schema).parquet(write_table(tables[name], folder, name))

    # Spark shares its cores between jobs, so a small one doesn't leave most of them idle.
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        return dict(zip(tables, pool.map(written, tables)))
