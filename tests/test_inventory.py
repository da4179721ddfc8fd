"""What the warehouse holds: its relations, their columns, and the incident catalogue."""

from __future__ import annotations

import pytest
from conftest import TINY, duck

from faultline.names import MART_NAMES, RAW_TABLES, STAGING_NAMES
from faultline.plans import impact, inventory
from faultline.sources.tables import read_raw, read_table


def test_every_relation_is_counted(spark):
    rows = {r.name: r.n_rows for r in inventory.table_inventory(read_raw(spark, TINY)).collect()}
    assert rows.keys() == {*RAW_TABLES, *STAGING_NAMES, *MART_NAMES}
    con = duck(TINY)
    for name in RAW_TABLES:
        assert rows[name] == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
    assert rows["stg_order_items"] == rows["order_lines"]
    assert rows["fct_shipment_performance"] == con.execute("SELECT count(DISTINCT carrier) FROM shipments").fetchone()[0]


def test_columns_are_described_with_their_first_values(spark):
    df = spark.createDataFrame([(3, "c"), (1, None), (2, "b")], "n int, name string")
    rows = sorted(map(tuple, inventory.describe_table(df, 2).collect()))
    assert [r[:3] for r in rows] == [(1, "n", "int"), (2, "name", "string")]
    assert [list(map(str, r[3])) for r in rows] == [["1", "2"], ["None", "b"]]


def test_faulty_catalogues_are_rejected(spark):
    catalogue = read_table(spark, TINY, "incident_catalogue")
    assert inventory.incident_catalogue_read(catalogue).count() == catalogue.count()
    with pytest.raises(inventory.CatalogueError, match="dup_ids"):
        inventory.incident_catalogue_read(catalogue.unionByName(catalogue.limit(1)))
    with pytest.raises(inventory.CatalogueError, match="bad_mart"):
        inventory.incident_catalogue_read(catalogue.replace("fct_daily_revenue", "elsewhere", ["primary_mart"]))


def test_snapshots_equal_a_fresh_build(spark, tmp_path):
    rows = impact.self_check(spark, read_raw(spark, TINY), str(tmp_path / "check")).collect()
    assert {(r.mart, r.jaccard, r.exact) for r in rows} == {(m, 1.0, True) for m in MART_NAMES}
