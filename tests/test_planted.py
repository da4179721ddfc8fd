"""Incidents planted order by order against damaged copies of whole tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from conftest import ODD, TINY, rows_of_spark
from faultline.plans import impact, incidents, revision
from faultline.plans.planted import Planted
from faultline.sources import storage, tables


@pytest.mark.parametrize("folder", [f for f in (TINY, ODD) if os.path.isdir(f)])
def test_overlaps_and_lines_equal_those_of_damaged_copies(spark, folder):
    raw = tables.read_raw(spark, folder)
    planted = Planted(spark, raw, list(incidents.INJECTORS), storage.run_dir(spark, "test"))
    hurt = {name: inject(raw) for name, inject in incidents.INJECTORS.items()}
    want = revision.revised_overlaps(spark, raw, hurt, storage.run_dir(spark, "test"))
    assert rows_of_spark(planted.overlaps()) == rows_of_spark(want)
    for name in incidents.LINE_DAMAGE:
        assert rows_of_spark(planted.damaged_lines(name)) == rows_of_spark(hurt[name]["order_lines"]), name


def test_an_order_is_kept_once_for_all_incidents(spark):
    raw = tables.read_raw(spark, TINY)
    planted = Planted(spark, raw, list(incidents.INJECTORS), storage.run_dir(spark, "test"))
    ids = raw["order_headers"].select("order_id").union(raw["order_lines"].select("order_id")).distinct()
    assert planted.orders.count() == ids.count()


def test_each_rule_is_applied_to_the_tables_and_to_traced_rows_only(spark, monkeypatch):
    """Planning a damaged table anew for each of its uses fills the memory of Spark's driver."""
    used = Counter()
    counted = lambda name, inject: lambda raw: used.update([name]) or inject(raw)
    monkeypatch.setattr(incidents, "INJECTORS", {n: counted(n, inject) for n, inject in incidents.INJECTORS.items()})
    catalogue = tables.read_table(spark, TINY, "incident_catalogue")
    impact.task_build(spark, tables.read_raw(spark, TINY), catalogue, storage.run_dir(spark, "test"))
    assert used.keys() == incidents.INJECTORS.keys()
    assert max(used.values()) <= 2
