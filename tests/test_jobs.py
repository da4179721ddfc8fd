"""Jobs notice changed tables, go on where they stopped, and read no more than they need."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from conftest import TINY
from pyspark.sql import functions as F

from faultline import jobs
from faultline.names import RAW_TABLES, STAGING_NAMES
from faultline.plans import impact
from faultline.sources.tables import read_raw


def copied(folder) -> str:
    for name in (*RAW_TABLES, "incident_catalogue", "attempts", "attempt_marts"):
        shutil.copy(os.path.join(TINY, f"{name}.parquet"), folder)
        os.chmod(folder / f"{name}.parquet", 0o644)
    return str(folder)


def test_scores_follow_changed_tables_and_runs_resume(spark, tmp_path):
    data = copied(tmp_path)
    before = {tuple(r) for r in jobs.impacts(spark, data).select("incident_id", "mart", "jaccard").collect()}
    first = jobs.scoring_run(spark, data)
    files, n = set(first.inputFiles()), first.count()
    again = jobs.scoring_run(spark, data)
    assert again.count() == n > 0 and files <= set(again.inputFiles())

    path = os.path.join(data, "order_lines.parquet")
    half = spark.read.parquet(path).where(F.col("item_id") % 2 == 0).toArrow()
    pq.write_table(half, path)
    spark.catalog.refreshByPath(path)
    after = {tuple(r) for r in jobs.impacts(spark, data).select("incident_id", "mart", "jaccard").collect()}
    assert after != before


def test_scoring_leaves_transcripts_in_the_files(spark):
    plan = jobs.score_judgment(spark, TINY)._jdf.queryExecution().executedPlan().toString()
    assert "transcript" not in plan


def test_warehouse_builds_keep_the_first_snapshot(spark, tmp_path):
    raw = read_raw(spark, TINY)
    snapshot = str(tmp_path / "snapshot")
    first = impact.warehouse_build(spark, raw, str(tmp_path / "a"), snapshot).collect()
    halved = {**raw, "order_headers": raw["order_headers"].where("order_id % 2 = 0")}
    second = {r.mart: r.row_count for r in impact.warehouse_build(spark, halved, str(tmp_path / "b"), snapshot).collect()}
    kept = impact.read_snapshot(spark, snapshot)
    assert {r.mart: r.row_count for r in first} == {name: df.count() for name, df in kept.items()}
    assert second["fct_order_revenue"] < kept["fct_order_revenue"].count()
    assert sorted(os.listdir(tmp_path / "b" / "staging")) == sorted(f"{name}.parquet" for name in STAGING_NAMES)
