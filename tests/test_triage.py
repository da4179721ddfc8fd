"""Triage rules agree with their reference SQL, on clean and on damaged tables,
and each fires more on its own incident than on the clean warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faultline.plans import incidents as I
from faultline.plans import triage as D
from faultline.sources import storage
from faultline.sources.tables import read_raw

from conftest import DATA_SETS, SMALL, TINY, assert_same_rows, duck, rows_of_spark

# rule -> (reference SQL, the incident it is meant to expose)
CASES = {
    "triage_weight_magnitude": (D.TRIAGE_WEIGHT_MAGNITUDE_SQL, "unit_drift_weight"),
    "triage_price_magnitude": (D.TRIAGE_PRICE_MAGNITUDE_SQL, "price_scale"),
    "triage_currency_consistency": (D.TRIAGE_CURRENCY_CONSISTENCY_SQL, "currency_mislabel"),
    "triage_exact_duplicates": (D.TRIAGE_EXACT_DUPLICATES_SQL, "duplicate_items"),
    "triage_shipment_duplicates": (D.TRIAGE_SHIPMENT_DUPLICATES_SQL, "shipment_dupes"),
    "triage_conflicting_duplicates": (D.TRIAGE_CONFLICTING_DUPLICATES_SQL, "ambiguous_backfill"),
    "triage_fx_grain": (D.TRIAGE_FX_GRAIN_SQL, "fx_duplicate_rate"),
    "triage_domain_discount": (D.TRIAGE_DOMAIN_DISCOUNT_SQL, "discount_scale"),
    "triage_dispatch_lag": (D.TRIAGE_DISPATCH_LAG_SQL, "timezone_shift"),
    "triage_day_replay": (D.TRIAGE_DAY_REPLAY_SQL, "stale_partition"),
    "triage_label_fracture": (D.TRIAGE_LABEL_FRACTURE_SQL, "category_case"),
    "triage_rate_direction": (D.TRIAGE_RATE_DIRECTION_SQL, "fx_inverted"),
    "triage_negative_transit": (D.TRIAGE_NEGATIVE_TRANSIT_SQL, "timestamp_swap"),
    "triage_missing_lines": (D.TRIAGE_MISSING_LINES_SQL, "source_rows_deleted"),
    "triage_unconvertible": (D.TRIAGE_UNCONVERTIBLE_SQL, "currency_erased"),
}


def test_every_rule_has_sql():
    assert set(CASES) == set(D.RULES)


@pytest.mark.parametrize("folder", DATA_SETS)
@pytest.mark.parametrize("rule", list(CASES))
def test_rule_matches_sql_on_given_tables(spark, folder, rule):
    raw = read_raw(spark, folder)
    fn, _ = D.RULES[rule]
    assert_same_rows(fn(raw), duck(folder), CASES[rule][0])


@pytest.mark.parametrize("rule", list(CASES))
def test_rule_matches_sql_on_its_incident(spark, rule):
    raw = read_raw(spark, SMALL)
    sql, incident = CASES[rule]
    changed = I.INJECTORS[incident](raw)
    fn, _ = D.RULES[rule]
    assert_same_rows(fn({**raw, **changed}), duck(SMALL, changed), sql)


@pytest.mark.parametrize("folder", DATA_SETS)
def test_uniform_step_matches_sql(spark, folder):
    raw = read_raw(spark, folder)
    changed = I.inject_cogs_contract_change(raw)
    got = D.triage_uniform_step({**raw, **changed}, raw["products"])
    con = duck(folder, {**changed, "prior_products": raw["products"]})
    assert_same_rows(got, con, D.TRIAGE_UNIFORM_STEP_SQL)


def test_each_rule_fires_more_on_its_incident(spark):
    raw = read_raw(spark, TINY)
    catalogue = spark.createDataFrame([(i,) for i in (*I.INJECTORS, "unknown")], "incident_id string")
    sweep = D.triage_sweep(raw, catalogue, I.INJECTORS, D.triage_all_rules(raw, raw["products"]))
    counts = {(r.incident_id, r.rule): r.fired_rows for r in sweep.collect()}
    assert {counts.pop(("unknown", rule)) for rule in D.RULE_INPUTS} == {None}
    targets = {rule: inc for rule, (_, inc) in CASES.items()}
    targets["triage_uniform_step"] = "cogs_contract_change"
    # this rule reports every channel-month; its evidence is the mismatch count
    del targets["triage_currency_consistency"]
    for rule, incident in targets.items():
        assert counts[(incident, rule)] > counts[("clean", rule)], (rule, incident)
    assert len(counts) == (len(I.INJECTORS) + 1) * len(D.RULE_INPUTS)
    hurt = {**raw, **I.inject_currency_mislabel(raw)}
    mismatched = [D.triage_currency_consistency(t).agg(F.sum("mismatched")).first()[0]
                  for t in (raw, hurt)]
    assert mismatched[1] > mismatched[0]


def test_sweep_writes_each_incident_and_reads_no_source_table_again(spark):
    raw = read_raw(spark, TINY)
    catalogue = spark.createDataFrame([(i,) for i in ("category_case", "fx_inverted", "unknown")], "incident_id string")
    folder = storage.run_dir(spark, "test")
    clean = storage.persist_tables(spark, {"clean": D.triage_all_rules(raw, raw["products"])}, folder)["clean"]
    sweep = D.triage_sweep(raw, catalogue, I.INJECTORS, clean, f"{folder}/incidents")
    assert {path.split("/")[-2] for path in sweep.inputFiles()} == {
        "clean.parquet", "category_case.parquet", "fx_inverted.parquet"}
    assert rows_of_spark(sweep) == rows_of_spark(D.triage_sweep(raw, catalogue, I.INJECTORS, clean))


def test_trap_exact_and_conflicting_duplicates_are_told_apart(spark):
    """Replayed lines are exact repeats; backfilled lines conflict on price."""
    raw = read_raw(spark, TINY)
    dup = {**raw, **I.inject_duplicate_items(raw)}
    back = {**raw, **I.inject_ambiguous_backfill(raw)}
    clean_conflicts = D.triage_conflicting_duplicates(raw).count()
    clean_exact = D.triage_exact_duplicates(raw).agg(F.sum("groups")).first()[0] or 0
    assert D.triage_conflicting_duplicates(dup).count() == clean_conflicts
    # a backfilled copy never repeats its original exactly; copies of a line
    # that was already repeated do repeat each other
    copies = back["order_lines"].filter(F.col("item_id") >= I.OFFSET)
    among_copies = D.triage_exact_duplicates({**raw, "order_lines": copies})
    extra = among_copies.agg(F.sum("groups")).first()[0] or 0
    got = D.triage_exact_duplicates(back).agg(F.sum("groups")).first()[0] or 0
    assert got == clean_exact + extra
