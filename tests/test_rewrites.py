"""Injectors and repairs agree with their reference SQL; repairs undo injectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faultline.names import MART_NAMES
from faultline.plans import impact as P
from faultline.plans import incidents as I
from faultline.plans import repairs as R
from faultline.sources.tables import read_raw

from conftest import DATA_SETS, TINY, assert_same_rows, duck

INJECT_SQL = {
    "unit_drift_weight": I.INJECT_UNIT_DRIFT_WEIGHT_SQL,
    "currency_mislabel": I.INJECT_CURRENCY_MISLABEL_SQL,
    "duplicate_items": I.INJECT_DUPLICATE_ITEMS_SQL,
    "fx_duplicate_rate": I.INJECT_FX_DUPLICATE_RATE_SQL,
    "discount_scale": I.INJECT_DISCOUNT_SCALE_SQL,
    "price_scale": I.INJECT_PRICE_SCALE_SQL,
    "timezone_shift": I.INJECT_TIMEZONE_SHIFT_SQL,
    "stale_partition": I.INJECT_STALE_PARTITION_SQL,
    "category_case": I.INJECT_CATEGORY_CASE_SQL,
    "fx_inverted": I.INJECT_FX_INVERTED_SQL,
    "shipment_dupes": I.INJECT_SHIPMENT_DUPES_SQL,
    "timestamp_swap": I.INJECT_TIMESTAMP_SWAP_SQL,
    "source_rows_deleted": I.INJECT_SOURCE_ROWS_DELETED_SQL,
    "currency_erased": I.INJECT_CURRENCY_ERASED_SQL,
    "cogs_contract_change": I.INJECT_COGS_CONTRACT_CHANGE_SQL,
    "ambiguous_backfill": I.INJECT_AMBIGUOUS_BACKFILL_SQL,
}

SIDE_SQL = {
    ("stale_partition", "order_lines"): I.INJECT_STALE_PARTITION_LINES_SQL,
    ("currency_erased", "shoppers"): I.INJECT_CURRENCY_ERASED_SHOPPERS_SQL,
}

REPAIR_SQL = {
    "unit_drift_weight": R.REPAIR_UNIT_DRIFT_WEIGHT_SQL,
    "currency_mislabel": R.REPAIR_CURRENCY_MISLABEL_SQL,
    "duplicate_items": R.REPAIR_DUPLICATE_ITEMS_SQL,
    "fx_duplicate_rate": R.REPAIR_FX_DUPLICATE_RATE_SQL,
    "discount_scale": R.REPAIR_DISCOUNT_SCALE_SQL,
    "price_scale": R.REPAIR_PRICE_SCALE_SQL,
    "timezone_shift": R.REPAIR_TIMEZONE_SHIFT_SQL,
    "stale_partition": R.REPAIR_STALE_PARTITION_SQL,
    "category_case": R.REPAIR_CATEGORY_CASE_SQL,
    "fx_inverted": R.REPAIR_FX_INVERTED_SQL,
    "shipment_dupes": R.REPAIR_SHIPMENT_DUPES_SQL,
    "timestamp_swap": R.REPAIR_TIMESTAMP_SWAP_SQL,
}


def test_every_incident_has_sql():
    assert set(INJECT_SQL) == set(I.INJECTORS)
    assert set(REPAIR_SQL) == set(R.REPAIRS)


@pytest.mark.parametrize("folder", DATA_SETS)
@pytest.mark.parametrize("incident", list(INJECT_SQL))
def test_injector_matches_sql(spark, folder, incident):
    raw = read_raw(spark, folder)
    assert_same_rows(I.injected_table(raw, incident), duck(folder), INJECT_SQL[incident])


@pytest.mark.parametrize("folder", DATA_SETS)
@pytest.mark.parametrize("incident,table", list(SIDE_SQL))
def test_injector_side_output(spark, folder, incident, table):
    raw = read_raw(spark, folder)
    out = I.INJECTORS[incident](raw)[table]
    assert_same_rows(out, duck(folder), SIDE_SQL[(incident, table)])


@pytest.mark.parametrize("folder", DATA_SETS)
@pytest.mark.parametrize("incident", list(REPAIR_SQL))
def test_repair_matches_sql(spark, folder, incident):
    raw = read_raw(spark, folder)
    assert_same_rows(R.repaired_table(raw, incident), duck(folder), REPAIR_SQL[incident])


@pytest.mark.parametrize("folder", DATA_SETS)
def test_quarantine_matches_sql(spark, folder):
    raw = read_raw(spark, folder)
    assert_same_rows(R.quarantine(raw), duck(folder), R.QUARANTINE_SQL)


def test_rewrites_keep_schema(spark):
    raw = read_raw(spark, TINY)
    for iid, fn in I.INJECTORS.items():
        for name, df in fn(raw).items():
            assert df.schema == raw[name].schema, (iid, name)
    for iid, fn in R.REPAIRS.items():
        for name, df in fn(raw).items():
            assert df.schema == raw[name].schema, (iid, name)


# Repairs that invert their injector exactly on any data.  The others (keep
# one of a group, take the currency from the country, canonical spellings)
# also rewrite the dirt that the clean tables carry, so they restore only
# where the clean data holds no such rows.
INVERTIBLE = {"unit_drift_weight", "discount_scale", "price_scale", "timezone_shift",
              "stale_partition", "timestamp_swap"}


def test_solvability_rows_and_exact_inverses(spark):
    raw = read_raw(spark, TINY)
    cat = spark.read.parquet(f"{TINY}/incident_catalogue.parquet")
    rows = P.solvability_check(spark, raw, cat).collect()
    assert {r.incident_id for r in rows} == set(R.REPAIRS)
    assert len(rows) == len(R.REPAIRS) * len(MART_NAMES)
    solved = {r.incident_id for r in rows if r.solved}
    assert INVERTIBLE <= solved, INVERTIBLE - solved
    for r in rows:
        assert r.solved == all(x.exact for x in rows if x.incident_id == r.incident_id)
        assert r.exact == (r.jaccard >= 0.9999 and r.error is None)
    if solved != set(R.REPAIRS):
        with pytest.raises(P.CheckFailed):
            P.solvability_check(spark, raw, cat, fail=True)


def test_injectors_damage_their_primary_mart(spark):
    raw = read_raw(spark, TINY)
    cat = spark.read.parquet(f"{TINY}/incident_catalogue.parquet")
    imp = P.with_inert(P.impact(spark, raw, cat))
    inert = imp.filter(F.col("is_primary") & F.col("inert")).select("incident_id").collect()
    assert not inert, inert


def test_guard_rejects_non_source_and_schema_change(spark):
    raw = read_raw(spark, TINY)
    with pytest.raises(R.GuardError):
        R.guard_source_only(raw, {"fct_daily_revenue": raw["products"]})
    with pytest.raises(R.GuardError):
        R.guard_source_only(raw, {"products": raw["products"].withColumn("cost_usd", F.lit("x"))})
    assert R.guard_source_only(raw, R.repair_discount_scale(raw))["order_lines"] is not None


def test_quarantine_split_partitions_the_tables(spark):
    raw = read_raw(spark, TINY)
    hurt = {**raw, **I.inject_ambiguous_backfill(raw)}
    hurt = {**hurt, **I.inject_currency_erased(hurt)}
    clean, q = R.quarantine_split(hurt)
    ids = {(r.table_name, r.row_id) for r in q.collect()}
    keys = {"order_headers": "order_id", "order_lines": "item_id", "products": "sku"}
    for table, key in keys.items():
        kept = {str(r[0]) for r in clean[table].select(key).collect()}
        held = {i for t, i in ids if t == table}
        every = {str(r[0]) for r in hurt[table].select(key).collect()}
        assert kept | held == every and not kept & held, table
    assert any(t == "order_lines" for t, _ in ids) and any(t == "order_headers" for t, _ in ids)


@pytest.mark.parametrize("incident", ["unit_drift_weight", "category_case", "stale_partition"])
def test_compare_all_marts_skips_only_untouched_marts(spark, incident):
    """Marts whose inputs an incident left alone are not rebuilt; the result
    equals a comparison that rebuilds every mart."""
    from faultline.plans import warehouse as W

    raw = read_raw(spark, TINY)
    cols = ["mart", "ok", "jaccard", "rows_current", "rows_reference", "missing", "extra", "error"]
    quick = P.compare_all_marts(spark, I.damage(raw, incident), raw).select(*cols)
    full = P.compare_scenarios(spark, W.build_marts(raw), {
        "current": P.Scenario(lambda: W.build_marts(I.damage(raw, incident)))}).select(*cols)
    assert sorted(map(tuple, quick.collect())) == sorted(map(tuple, full.collect()))
