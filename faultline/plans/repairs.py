"""Repairs for the twelve recoverable incidents, a guard and a quarantine.

A repair reads only the damaged tables (never a clean copy) and returns the
tables it rewrites, with columns and types unchanged.  Rules that keep one row
of a group state their choice explicitly (smallest id, nearest the typical
rate) and use grouped aggregates, not windows or ``dropDuplicates`` (whose
survivor is undefined); partial aggregation also absorbs hot groups before
the shuffle.

The four incidents whose correct values are gone (lost lines, erased
currencies, a cost change that may be intended, conflicting backfills) get no
repair.  ``quarantine`` splits the rows they damaged out of the tables
instead, each with the reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import exact as X
from faultline.functions.domain import canonical_category, currency_of_country, in_dates
from faultline.names import RAW_TABLES
from faultline.operators.joins import salted_lookup, spread
from faultline.operators.rewrite import keep_first, rows_of_orders, set_where, set_where_orders, swap_where
from faultline.plans.incidents import OFFSET

Tables = dict[str, DataFrame]


def repair_unit_drift_weight(raw: Tables, carrier: str = "TIDEWAY") -> Tables:
    s = raw["shipments"]
    return {"shipments": set_where(s, F.col("carrier") == carrier,
                                   {"weight_kg": X.divided("weight_kg", "1000", X.WEIGHT)})}


def repair_currency_mislabel(raw: Tables) -> Tables:
    """Partner orders of June-July take the currency of the customer's country.

    Only the affected rows are joined to the customers, through a salted
    lookup because one customer holds a large share of the orders; the
    replicated side holds only the customers of affected orders.
    """
    h = raw["order_headers"]
    pred = (F.col("source_system") == "partner_api") & in_dates(
        F.col("order_ts"), "2024-06-01", "2024-08-01")
    hit = h.filter(pred)
    rest = h.filter(~pred)
    # only customers of affected orders are replicated for the salted join
    countries = raw["shoppers"].select("customer_id", "country").join(
        hit.select("customer_id").distinct(), on="customer_id", how="left_semi")
    looked = salted_lookup(hit, countries, "customer_id",
                           spread_by=["order_id", "order_ts"], how="left")
    fixed = looked.withColumn("currency", currency_of_country(F.col("country")))
    return {"order_headers": rest.unionByName(fixed.select(*h.columns))}


def repair_duplicate_items(raw: Tables) -> Tables:
    """One line per (order, sku, quantity, price, discount): the smallest item_id."""
    lines = raw["order_lines"]
    keys = ["order_id", "sku", "quantity", "unit_price", "discount_pct"]
    return {"order_lines": keep_first(lines, keys, [F.col("item_id")])}


def repair_fx_duplicate_rate(raw: Tables) -> Tables:
    """One rate per (currency, rate_date): nearest the currency's median rate.

    The fx table holds one row per currency and day (plus repeats), a size
    bounded by the calendar, so the exact per-currency median is cheap.
    """
    fx = raw["fx_rates"]
    med = fx.groupBy("currency").agg(F.median("rate_to_usd").alias("_m"))
    j = fx.join(med, on="currency", how="left")
    dist = F.abs(F.col("rate_to_usd") - F.col("_m"))
    kept = keep_first(j, ["currency", "rate_date"], [dist, F.col("rate_to_usd")])
    return {"fx_rates": kept.select(*fx.columns)}


def repair_discount_scale(raw: Tables) -> Tables:
    lines = raw["order_lines"]
    return {"order_lines": set_where(lines, F.col("discount_pct") > 1,
                                     {"discount_pct": X.divided("discount_pct", "100", X.DISCOUNT)})}


def repair_price_scale(raw: Tables) -> Tables:
    h = raw["order_headers"]
    pred = in_dates(F.col("order_ts"), "2024-09-01", None) & (F.col("source_system") == "mobile")
    ids = rows_of_orders(raw["order_lines"], h, pred)
    out = set_where_orders(raw["order_lines"], ids, None,
                           {"unit_price": X.divided("unit_price", "100", X.PRICE, 2)})
    return {"order_lines": out}


def repair_timezone_shift(raw: Tables) -> Tables:
    h = raw["order_headers"]
    back = F.col("order_ts") - F.expr("INTERVAL '05:30' HOUR TO MINUTE")
    return {"order_headers": set_where(h, F.col("source_system") == "partner_api", {"order_ts": back})}


def repair_stale_partition(raw: Tables, offset: int = OFFSET) -> Tables:
    h = raw["order_headers"].filter(F.col("order_id") < offset)
    lines = raw["order_lines"].filter(F.col("order_id") < offset)
    return {"order_headers": h, "order_lines": lines}


def repair_category_case(raw: Tables) -> Tables:
    p = raw["products"]
    return {"products": set_where(p, F.lit(True), {"category": canonical_category(F.col("category"))})}


def repair_fx_inverted(raw: Tables) -> Tables:
    fx = raw["fx_rates"]
    return {"fx_rates": set_where(fx, F.col("currency") == "INR",
                                  {"rate_to_usd": X.reciprocal("rate_to_usd", 6)})}


def repair_shipment_dupes(raw: Tables) -> Tables:
    """One shipment per business content: the smallest shipment_id."""
    s = raw["shipments"]
    keys = ["order_id", "carrier", "dispatch_ts", "delivery_ts", "weight_kg", "cost_usd"]
    return {"shipments": keep_first(s, keys, [F.col("shipment_id")])}


def repair_timestamp_swap(raw: Tables, carrier: str = "SKYLANE") -> Tables:
    s = raw["shipments"]
    return {"shipments": swap_where(s, F.col("carrier") == carrier, "dispatch_ts", "delivery_ts")}


REPAIRS: dict[str, Callable[[Tables], Tables]] = {
    "unit_drift_weight": repair_unit_drift_weight,
    "currency_mislabel": repair_currency_mislabel,
    "duplicate_items": repair_duplicate_items,
    "fx_duplicate_rate": repair_fx_duplicate_rate,
    "discount_scale": repair_discount_scale,
    "price_scale": repair_price_scale,
    "timezone_shift": repair_timezone_shift,
    "stale_partition": repair_stale_partition,
    "category_case": repair_category_case,
    "fx_inverted": repair_fx_inverted,
    "shipment_dupes": repair_shipment_dupes,
    "timestamp_swap": repair_timestamp_swap,
}

PRIMARY_OUTPUT = {"stale_partition": "order_headers"}


def repaired_table(raw: Tables, incident_id: str) -> DataFrame:
    changed = REPAIRS[incident_id](raw)
    name = PRIMARY_OUTPUT.get(incident_id, next(iter(changed)))
    return changed[name]


class GuardError(ValueError):
    """A repair wrote outside the source tables or changed a table's schema."""


def guard_source_only(raw: Tables, changed: Tables) -> Tables:
    """Accept a repair's output only when it rewrites source tables, schemas kept."""
    for name, df in changed.items():
        if name not in RAW_TABLES:
            raise GuardError(f"{name} is not a source table")
        if df.schema.simpleString() != raw[name].schema.simpleString():
            raise GuardError(f"{name}: schema changed")
    return {**raw, **changed}


def guard_report(raw: Tables, repairs: dict[str, Callable[[Tables], Tables]] = REPAIRS) -> list[tuple]:
    """(repair, table, is_source, schema_kept, accepted, reason) for each table a repair writes.

    Only schemas are compared, so the check runs on the driver without
    touching any data.
    """
    rows = []
    for rid, fn in repairs.items():
        for name, df in fn(raw).items():
            is_source = name in RAW_TABLES
            kept = is_source and df.schema.simpleString() == raw[name].schema.simpleString()
            reason = None if kept else ("not a source table" if not is_source else "schema changed")
            rows.append((rid, name, is_source, kept, kept, reason))
    return rows


# ---------------------------------------------------------------- quarantine

def quarantine(raw: Tables) -> DataFrame:
    """One row per source row damaged beyond honest repair: reason, table, row id."""
    h = raw["order_headers"]
    lines = raw["order_lines"]
    products = raw["products"]
    kept = F.col("status") != "cancelled"
    line_orders = spread(lines.select("order_id"), "order_id").distinct()
    lost = (h.filter(kept & in_dates(F.col("order_ts"), "2024-09-20", None))
             .join(line_orders, on="order_id", how="left_anti")
             .select(F.lit("source_rows_deleted").alias("reason"),
                     F.lit("order_headers").alias("table_name"),
                     F.col("order_id").cast("string").alias("row_id")))
    erased = (h.filter(kept & F.col("currency").isNull())
               .select(F.lit("currency_erased").alias("reason"),
                       F.lit("order_headers").alias("table_name"),
                       F.col("order_id").cast("string").alias("row_id")))
    keys = ["order_id", "sku", "quantity", "discount_pct"]
    conflicting = (lines.groupBy(*keys)
                        .agg(F.count_distinct("unit_price").alias("_p"))
                        .filter(F.col("_p") > 1).drop("_p"))
    backfill = (lines.join(conflicting, on=[lines[k].eqNullSafe(conflicting[k]) for k in keys],
                           how="left_semi")
                     .select(F.lit("ambiguous_backfill").alias("reason"),
                             F.lit("order_lines").alias("table_name"),
                             F.col("item_id").cast("string").alias("row_id")))
    cogs = (products.filter(F.col("category") == "Electronics")
                    .select(F.lit("cogs_contract_change").alias("reason"),
                            F.lit("products").alias("table_name"),
                            F.col("sku").alias("row_id")))
    return lost.unionByName(erased).unionByName(backfill).unionByName(cogs)


def quarantine_split(raw: Tables, q: DataFrame | None = None) -> tuple[Tables, DataFrame]:
    """The clean remainder of each table and the quarantine rows.

    ``q`` may be the quarantine already computed (and written), so the
    remainders read it instead of deriving it again for every table.
    """
    q = quarantine(raw) if q is None else q
    out = dict(raw)

    def ids(table: str) -> DataFrame:
        return q.filter(F.col("table_name") == table).select("row_id").distinct()

    h = raw["order_headers"]
    out["order_headers"] = h.join(
        ids("order_headers"), h.order_id.cast("string") == F.col("row_id"), "left_anti")
    lines = raw["order_lines"]
    out["order_lines"] = lines.join(
        ids("order_lines"), lines.item_id.cast("string") == F.col("row_id"), "left_anti")
    p = raw["products"]
    out["products"] = p.join(ids("products"), p.sku == F.col("row_id"), "left_anti")
    return out, q


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named like the source tables, stating what
# each repair returns; tests compare the DataFrame rewrites with them.
# Divisions by powers of ten are written as products so they stay decimal.

_DAY = "CAST(order_ts AS DATE)"

REPAIR_UNIT_DRIFT_WEIGHT_SQL = """
SELECT shipment_id, order_id, carrier, dispatch_ts, delivery_ts,
       CASE WHEN carrier = 'TIDEWAY'
            THEN CAST(CAST(weight_kg AS DECIMAL(18,6)) * 0.001 AS DOUBLE)
            ELSE weight_kg END AS weight_kg,
       cost_usd
FROM shipments
"""

REPAIR_CURRENCY_MISLABEL_SQL = f"""
SELECT h.order_id, h.customer_id, h.order_ts, h.status,
       CASE WHEN h.source_system = 'partner_api'
             AND CAST(h.order_ts AS DATE) >= DATE '2024-06-01'
             AND CAST(h.order_ts AS DATE) < DATE '2024-08-01'
            THEN CASE s.country WHEN 'US' THEN 'USD' WHEN 'GB' THEN 'GBP'
                                WHEN 'SG' THEN 'SGD' WHEN 'IN' THEN 'INR'
                                WHEN 'DE' THEN 'EUR' WHEN 'FR' THEN 'EUR'
                                WHEN 'NL' THEN 'EUR' END
            ELSE h.currency END AS currency,
       h.ship_country, h.source_system
FROM order_headers h LEFT JOIN shoppers s ON s.customer_id = h.customer_id
"""

REPAIR_DUPLICATE_ITEMS_SQL = """
SELECT item_id, order_id, sku, quantity, unit_price, discount_pct
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id, sku, quantity, unit_price, discount_pct ORDER BY item_id) AS rn
      FROM order_lines)
WHERE rn = 1
"""

REPAIR_FX_DUPLICATE_RATE_SQL = """
WITH m AS (SELECT currency, median(rate_to_usd) AS m FROM fx_rates GROUP BY currency)
SELECT currency, rate_date, rate_to_usd
FROM (SELECT f.*, row_number() OVER (
        PARTITION BY f.currency, f.rate_date
        ORDER BY abs(f.rate_to_usd - m.m), f.rate_to_usd) AS rn
      FROM fx_rates f JOIN m USING (currency))
WHERE rn = 1
"""

REPAIR_DISCOUNT_SCALE_SQL = """
SELECT item_id, order_id, sku, quantity, unit_price,
       CASE WHEN discount_pct > 1
            THEN CAST(CAST(discount_pct AS DECIMAL(12,6)) * 0.01 AS DOUBLE)
            ELSE discount_pct END AS discount_pct
FROM order_lines
"""

REPAIR_PRICE_SCALE_SQL = f"""
SELECT item_id, order_id, sku, quantity,
       CASE WHEN order_id IN (SELECT order_id FROM order_headers
                              WHERE source_system = 'mobile' AND {_DAY} >= DATE '2024-09-01')
            THEN CAST(round(CAST(unit_price AS DECIMAL(18,4)) * 0.01, 2) AS DOUBLE)
            ELSE unit_price END AS unit_price,
       discount_pct
FROM order_lines
"""

REPAIR_TIMEZONE_SHIFT_SQL = """
SELECT order_id, customer_id,
       CASE WHEN source_system = 'partner_api'
            THEN order_ts - INTERVAL 5 HOUR - INTERVAL 30 MINUTE
            ELSE order_ts END AS order_ts,
       status, currency, ship_country, source_system
FROM order_headers
"""

REPAIR_STALE_PARTITION_SQL = f"SELECT * FROM order_headers WHERE order_id < {OFFSET}"

REPAIR_STALE_PARTITION_LINES_SQL = f"SELECT * FROM order_lines WHERE order_id < {OFFSET}"

REPAIR_CATEGORY_CASE_SQL = """
SELECT sku,
       CASE upper(trim(category))
            WHEN 'APPAREL' THEN 'Apparel' WHEN 'HOME' THEN 'Home'
            WHEN 'ELECTRONICS' THEN 'Electronics' WHEN 'GROCERY' THEN 'Grocery'
            WHEN 'OUTDOOR' THEN 'Outdoor' WHEN 'BEAUTY' THEN 'Beauty'
            ELSE category END AS category,
       cost_usd, weight_kg
FROM products
"""

REPAIR_FX_INVERTED_SQL = """
SELECT currency, rate_date,
       CASE WHEN currency = 'INR'
            THEN CAST(round(1 / nullif(CAST(rate_to_usd AS DECIMAL(15,8)), 0), 6) AS DOUBLE)
            ELSE rate_to_usd END AS rate_to_usd
FROM fx_rates
"""

REPAIR_SHIPMENT_DUPES_SQL = """
SELECT shipment_id, order_id, carrier, dispatch_ts, delivery_ts, weight_kg, cost_usd
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id, carrier, dispatch_ts, delivery_ts, weight_kg, cost_usd
        ORDER BY shipment_id) AS rn
      FROM shipments)
WHERE rn = 1
"""

REPAIR_TIMESTAMP_SWAP_SQL = """
SELECT shipment_id, order_id, carrier,
       CASE WHEN carrier = 'SKYLANE' THEN delivery_ts ELSE dispatch_ts END AS dispatch_ts,
       CASE WHEN carrier = 'SKYLANE' THEN dispatch_ts ELSE delivery_ts END AS delivery_ts,
       weight_kg, cost_usd
FROM shipments
"""

QUARANTINE_SQL = f"""
SELECT 'source_rows_deleted' AS reason, 'order_headers' AS table_name,
       CAST(order_id AS VARCHAR) AS row_id
FROM order_headers h
WHERE status <> 'cancelled' AND {_DAY} >= DATE '2024-09-20'
  AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id)
UNION ALL
SELECT 'currency_erased', 'order_headers', CAST(order_id AS VARCHAR)
FROM order_headers WHERE currency IS NULL AND status <> 'cancelled'
UNION ALL
SELECT 'ambiguous_backfill', 'order_lines', CAST(l.item_id AS VARCHAR)
FROM order_lines l
JOIN (SELECT order_id, sku, quantity, discount_pct FROM order_lines
      GROUP BY ALL HAVING count(DISTINCT unit_price) > 1) g
  ON l.order_id = g.order_id AND l.sku = g.sku AND l.quantity = g.quantity
 AND l.discount_pct IS NOT DISTINCT FROM g.discount_pct
UNION ALL
SELECT 'cogs_contract_change', 'products', sku FROM products WHERE category = 'Electronics'
"""
