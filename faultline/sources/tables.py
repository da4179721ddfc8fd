"""Readers for the warehouse's source tables and the evaluation records.

Each table lives in ``<data_dir>/<name>.parquet``.  A reader first compares the
file's own schema (a footer read, no data scan) with the declared one and then
returns a frame restricted to the declared columns, so Catalyst can prune and
push filters into the Parquet scan as usual.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.names import RAW_TABLES
from faultline.sources.schemas import ALL_SCHEMAS


class SchemaError(ValueError):
    """A table's columns or types differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaError when a declared column is missing or typed differently."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    declared = ALL_SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(name, df.schema, declared)
    return df.select(*declared.fieldNames())


def read_raw(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """The warehouse's source tables as a name -> DataFrame mapping."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def tables_state(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A short text that changes when a file of the tables is added, removed or written anew."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(data_dir, name) for name in names])
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{state[0]}-{(state[1] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None):
    """A table of a data folder as a file stream with its declared schema.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder of files is streamed from that folder.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)
