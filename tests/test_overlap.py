"""Row-set overlap on small tables built here, including awkward rows."""

from __future__ import annotations

import pytest

from faultline.operators.overlap import overlap_many
from faultline.plans.impact import compare_all_marts
from faultline.sources.tables import read_raw

from conftest import TINY

SCHEMA = "k string, v double, n bigint"


def _one(spark, cur_rows, ref_rows, cur_schema=SCHEMA, ref_schema=SCHEMA):
    cur = spark.createDataFrame(cur_rows, cur_schema)
    ref = spark.createDataFrame(ref_rows, ref_schema)
    return overlap_many(ref, [("c", cur)]).first()


def brute(cur_rows, ref_rows):
    def norm(rows):
        return {tuple(round(x, 2) if isinstance(x, float) else x for x in r) for r in rows}
    a, b = norm(cur_rows), norm(ref_rows)
    union = a | b
    return (len(a & b) / len(union) if union else 0.0), len(b - a), len(a - b)


CASES = [
    ([], []),
    ([("a", 1.0, 1)], []),
    ([], [("a", 1.0, 1)]),
    ([("a", 1.0, 1), ("a", 1.0, 1), ("b", None, None)], [("a", 1.0, 1), ("b", None, None)]),
    ([("a", 1.004, 1), ("c", 2.0, 2)], [("a", 1.0, 1), ("d", 2.0, 2)]),
    ([(None, None, None)], [(None, None, None), ("x", 0.5, 3)]),
    ([("a", -0.0, 0)], [("a", 0.0, 0)]),
]


@pytest.mark.parametrize("cur,ref", CASES)
def test_matches_set_arithmetic(spark, cur, ref):
    r = _one(spark, cur, ref)
    jac, missing, extra = brute(cur, ref)
    assert r.ok and r.error is None
    assert r.jaccard == pytest.approx(jac)
    assert (r.missing, r.extra) == (missing, extra)
    assert (r.rows_current, r.rows_reference) == (len(cur), len(ref))


def test_rounding_is_half_to_even(spark):
    # 0.125 rounds to 0.12 and 0.135 to 0.14 at 2 dp, half to even
    r = _one(spark, [("a", 0.125, 1), ("b", 0.375, 1)], [("a", 0.12, 1), ("b", 0.38, 1)])
    assert r.jaccard == 1.0


def test_column_order_mismatch_scores_zero(spark):
    rows = [("a", 1.0, 1), ("a", 1.0, 1), ("b", 2.0, 2)]
    cur = spark.createDataFrame([(r[2], r[0], r[1]) for r in rows], "n bigint, k string, v double")
    ref = spark.createDataFrame(rows, SCHEMA)
    r = overlap_many(ref, [("c", cur)]).first()
    assert r.jaccard == 0.0 and r.missing == 2 and r.extra == 2 and r.rows_current == 3


def test_many_currents_in_one_pass(spark):
    ref_rows = [("a", 1.0, 1), ("b", 2.0, 2)]
    ref = spark.createDataFrame(ref_rows, SCHEMA)
    curs = [("same", ref_rows), ("half", [("a", 1.0, 1)]), ("none", [("z", 9.0, 9)]), ("empty", [])]
    frames = [(k, spark.createDataFrame(rows, SCHEMA)) for k, rows in curs]
    got = {r.key: r for r in overlap_many(ref, frames, unchanged=["known"]).collect()}
    for k, rows in curs:
        assert got[k].jaccard == pytest.approx(brute(rows, ref_rows)[0]), k
    assert got["known"].jaccard == 1.0 and got["known"].rows_current == 2


def test_an_unreadable_reference_gives_a_row(spark):
    raw = read_raw(spark, TINY)
    broken = {name: table for name, table in raw.items() if name != "shipments"}
    rows = {r.mart: r for r in compare_all_marts(spark, raw, broken).collect()}
    bad = rows.pop("fct_shipment_performance")
    assert (bad.ok, bad.jaccard) == (False, 0.0) and bad.error
    assert all(r.exact for r in rows.values()) and len(rows) == 4


def test_compared_rows_are_moved_once(spark):
    df = spark.createDataFrame([("a", 1.0, 1)], SCHEMA)
    plan = overlap_many(df, [("c", df)])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(k#") == 1
