"""Catalogue operations over a warehouse and the evaluation records.

* table_inventory: every relation with its kind and row count;
* describe_table: columns, types and a small ordered sample of a relation;
* run_sql: a read-only query over all relations, as temporary views;
* incident_catalogue_read: the catalogue, validated;
* attempts_ingest: attempts split into accepted and rejected, with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.names import MART_NAMES, RAW_TABLES, STAGING_NAMES
from faultline.plans.warehouse import build_marts, staging

Tables = dict[str, DataFrame]

KINDS = {"source": "source table", "staging": "view", "mart": "table"}


def relations_with_kind(raw: Tables) -> list[tuple[str, str, DataFrame]]:
    out = [(n, KINDS["source"], raw[n]) for n in RAW_TABLES if n in raw]
    stg = staging(raw)
    out += [(n, KINDS["staging"], stg[n]) for n in STAGING_NAMES]
    marts = build_marts(raw)
    out += [(n, KINDS["mart"], marts[n]) for n in MART_NAMES]
    return out


def table_inventory(raw: Tables) -> DataFrame:
    """One row per relation: name, kind and row count, all counted in one job."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
               .select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "n_rows")
             for name, kind, df in relations_with_kind(raw)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_table(df: DataFrame, sample_rows: int = 5) -> DataFrame:
    """Per column: 1-based position, name, Spark SQL type and the first sample values.

    The sample is the first rows ordered by all columns ascending, nulls
    first; a distributed top-k (``orderBy(...).limit``) keeps it off the
    driver until the handful of rows is final.
    """
    cols = df.columns
    order = [F.col(c).asc_nulls_first() for c in cols if _orderable(df, c)]
    top = df.orderBy(*order).limit(sample_rows) if order else df.limit(sample_rows)
    ranked = top.withColumn("_rn", F.row_number().over(Window.orderBy(*order) if order
                                                       else Window.orderBy(F.lit(1))))
    stacked = ranked.select("_rn", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                 F.col(c).cast("string").alias("value"))
        for i, c in enumerate(cols)])).alias("_c")).select("_rn", "_c.*")
    g = stacked.groupBy("position", "column", "type").agg(
        F.sort_array(F.collect_list(F.struct("_rn", "value"))).alias("_v"))
    schema_rows = df.sparkSession.createDataFrame(
        [(i + 1, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
        "position int, column string, type string")
    out = schema_rows.join(g.drop("column", "type"), on="position", how="left")
    return out.select(
        F.col("position").cast("int"), "column", "type",
        F.coalesce(F.transform(F.col("_v"), lambda x: x["value"]),
                   F.array().cast("array<string>")).alias("sample"))


def _orderable(df: DataFrame, col: str) -> bool:
    return "map" not in df.schema[col].dataType.simpleString()


def register_views(spark: SparkSession, raw: Tables) -> list[str]:
    """Register every relation as a temporary view; returns their names."""
    names = []
    for name, _, df in relations_with_kind(raw):
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def run_sql(spark: SparkSession, raw: Tables, query: str) -> DataFrame:
    """Run a query over temporary views of all relations.

    The text is run as a subquery, where only a query parses: a statement
    that writes, creates or drops anything is refused before it runs.
    """
    register_views(spark, raw)
    return spark.sql(f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)")


class CatalogueError(ValueError):
    """The incident catalogue breaks one of its rules."""


def incident_catalogue_read(catalogue: DataFrame) -> DataFrame:
    """The catalogue's rows, checked: unique ids, known actions and marts."""
    checks = catalogue.agg(
        (F.count(F.lit(1)) - F.count_distinct("incident_id")).alias("dup_ids"),
        F.count(F.when(F.col("incident_id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(~F.coalesce(F.col("expected_action").isin("REPAIR", "ESCALATE"), F.lit(False)), 1)).alias("bad_action"),
        F.count(F.when(~F.coalesce(F.col("primary_mart").isin(*MART_NAMES), F.lit(False)), 1)).alias("bad_mart"),
    ).first()
    problems = [f"{k}={v}" for k, v in checks.asDict().items() if v]
    if problems:
        raise CatalogueError("incident catalogue rejected: " + ", ".join(problems))
    return catalogue.select("incident_id", "family", "expected_action", "table_name",
                            "column_name", "keywords", "primary_mart")


ACTIONS = ("REPAIR", "ESCALATE", "")


def attempts_ingest(attempts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attempts with accepted flag and the first failed check as reason."""
    ids = catalogue.select(F.col("incident_id").alias("task_id"), F.lit(True).alias("_known")).distinct()
    j = attempts.join(ids, on="task_id", how="left")
    reason = (F.when(F.col("_known").isNull(), "unknown task")
               .when(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), "bad action")
               .when(F.coalesce(F.col("steps") < 0, F.lit(False)), "bad steps"))
    return j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
