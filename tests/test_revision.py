"""Revised marts against a full rebuild of every changed warehouse."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import TINY
from faultline.names import MART_NAMES
from faultline.plans import  revision
from faultline.sources import storage, tables


def test_an_equal_copy_changes_nothing(spark):
    raw = tables.read_raw(spark, TINY)
    copy = {"order_lines": raw["order_lines"].repartition(3), "products": raw["products"].select("*")}
    found = revision.revised_overlaps(spark, raw, {"copy": copy}, storage.run_dir(spark, "test")).collect()
    assert {(r.mart, r.jaccard, r.missing, r.extra) for r in found} == {(m, 1.0, 0, 0) for m in MART_NAMES}


def test_costs_follow_from_touched_months_and_changed_products(spark):
    whole = spark.createDataFrame(
        [("", sku, month, 5, 50) for sku in "ab" for month in (1, 2, 3)], "version string, sku string, month int, n long, wq long")
    parts = spark.createDataFrame(
        [("x", "x", after, sku, 1, 2, wq) for sku in "ab" for after, wq in ((0, 20), (1, 30))],
        "attempt_id string, task_id string, after int, sku string, month int, n long, wq long")
    changed = spark.createDataFrame([("x", "x", "b")] * 2, "attempt_id string, task_id string, sku string")
    found = revision._revised_months(parts, revision.Damaged({}, {}), whole, changed).collect()
    assert sorted((r.sku, r.month, r.after, r.n, r.wq) for r in found) == [
        ("a", 1, 0, 2, 20), ("a", 1, 1, 2, 30), ("b", 1, 0, 5, 50), ("b", 1, 1, 5, 60),
        *[("b", month, after, 5, 50) for month in (2, 3) for after in (0, 1)]]


def test_written_tables_are_compressed_well(spark):
    path = storage.write_table(spark.range(9), storage.run_dir(spark, "test"), "t")
    assert all(".zstd." in name for name in spark.read.parquet(path).inputFiles())
