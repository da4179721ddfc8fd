"""Staging relations and marts agree with their reference SQL, row for row."""

from __future__ import annotations

import pytest

from faultline.plans import warehouse as W
from faultline.plans.repairs import quarantine
from faultline.sources.tables import read_raw

from conftest import DATA_SETS, TINY, assert_same_rows, duck

CASES = {
    "stg_orders": W.STG_ORDERS_SQL,
    "stg_order_items": W.STG_ORDER_ITEMS_SQL,
    "stg_products": W.STG_PRODUCTS_SQL,
    "stg_shipments": W.STG_SHIPMENTS_SQL,
    "stg_fx": W.STG_FX_SQL,
    "fct_order_revenue": W.FCT_ORDER_REVENUE_SQL,
    "fct_daily_revenue": W.FCT_DAILY_REVENUE_SQL,
    "dim_product_margin": W.DIM_PRODUCT_MARGIN_SQL,
    "fct_shipment_performance": W.FCT_SHIPMENT_PERFORMANCE_SQL,
    "mart_monthly_margin": W.MART_MONTHLY_MARGIN_SQL,
}

BUILDERS = {**{n: getattr(W, n) for n in CASES}}


@pytest.mark.parametrize("folder", DATA_SETS)
@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql(spark, folder, name):
    raw = read_raw(spark, folder)
    assert_same_rows(BUILDERS[name](raw), duck(folder), CASES[name])


@pytest.mark.parametrize("folder", DATA_SETS)
def test_line_amount_equals_wide_decimal_product(spark, folder):
    """The double-then-round line amount equals the exact decimal product,
    on the given lines and on lines damaged by scaling incidents."""
    from pyspark.sql import functions as F

    from faultline.functions import exact as X
    from faultline.plans import incidents as I

    def wide(q, p, d):
        disc = F.coalesce(X.dec(d, X.DISCOUNT), F.lit(0).cast(X.DISCOUNT))
        return (X.dec(q, X.QTY) * X.dec(p, X.PRICE) * (F.lit(1).cast(X.DISCOUNT) - disc)).cast(X.LINE)

    raw = read_raw(spark, folder)
    tables = [raw["order_lines"]] + [
        I.INJECTORS[i](raw)["order_lines"]
        for i in ("discount_scale", "price_scale", "ambiguous_backfill")]
    for lines in tables:
        fast = X.line_amount("quantity", "unit_price", "discount_pct")
        differ = lines.filter(~fast.eqNullSafe(wide("quantity", "unit_price", "discount_pct")))
        assert differ.count() == 0


@pytest.mark.parametrize("build", [quarantine])
def test_orders_are_dealt_to_all_partitions(spark, build):
    # Spark joins partitions by their bytes, and a task would get too many orders.
    plan = build(read_raw(spark, TINY))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("sums", [W.month_sums, W.sku_month_sums])
def test_monthly_sums_join_orders_once(spark, sums):
    # Each further join and grouping by order takes memory of its own in the same task.
    plan = sums(read_raw(spark, TINY))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2
