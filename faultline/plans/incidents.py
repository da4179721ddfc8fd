"""The sixteen data incidents, each planted by a generic row rewrite.

An injector takes the source tables and returns only the tables it damages,
with their columns and types unchanged.  Every derived set (the orders of a
date range, the customers of damaged orders) is taken from the undamaged
input.  ``damage`` applies one injector and returns the whole damaged
warehouse.  Offsets for new ids are parameters; the default 10^13 lies above
every id of the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import exact as X
from faultline.functions.domain import in_dates
from faultline.operators.rewrite import (
    drop_orders,
    replay_orders,
    replay_where,
    rows_of_orders,
    set_where,
    set_where_orders,
    swap_where,
)

Tables = dict[str, DataFrame]

OFFSET = 10 ** 13


@dataclass(frozen=True)
class LineDamage:
    """What an incident does to the lines of the orders of some days (and one channel).

    ``values`` takes a function that gives a line's column by its name, and
    returns the new values; without it the lines are lost.  With ``copies``
    the old lines stay beside the changed ones.
    """

    start: str
    end: str | None
    channel: str | None = None
    values: Callable[[Callable[[str], Column]], dict[str, Column]] | None = None
    copies: bool = False

    def orders(self) -> Column:
        """Whether an order header belongs to a damaged order."""
        pred = in_dates(F.col("order_ts"), self.start, self.end)
        return pred if self.channel is None else pred & (F.col("source_system") == self.channel)


def _under_new_id(column, offset: int = OFFSET) -> dict[str, Column]:
    return {"item_id": column("item_id") + F.lit(offset)}


def _discount_in_percent(column) -> dict[str, Column]:
    discount = column("discount_pct")
    return {"discount_pct": F.when(discount > 0, X.scaled(discount, "100", X.DISCOUNT)).otherwise(discount)}


def _in_new_order(column, offset: int = OFFSET) -> dict[str, Column]:
    return {"order_id": column("order_id") + F.lit(offset), **_under_new_id(column, offset)}


def _at_higher_price(column, offset: int = OFFSET) -> dict[str, Column]:
    return {**_under_new_id(column, offset), "unit_price": X.scaled(column("unit_price"), "1.18", X.PRICE, 2)}


LINE_DAMAGE = {
    "duplicate_items": LineDamage("2024-05-01", "2024-05-15", values=_under_new_id, copies=True),
    "discount_scale": LineDamage("2024-03-01", "2024-03-20", values=_discount_in_percent),
    "price_scale": LineDamage("2024-09-01", None, "mobile", lambda column: {
        "unit_price": X.scaled(column("unit_price"), "100", X.PRICE)}),
    "stale_partition": LineDamage("2024-04-10", "2024-04-11", values=_in_new_order, copies=True),
    "source_rows_deleted": LineDamage("2024-09-20", None),
    "ambiguous_backfill": LineDamage("2024-01-20", "2024-01-31", values=_at_higher_price, copies=True),
}


def damaged_lines(flagged: DataFrame, incident_id: str) -> DataFrame:
    """Order lines after an incident; the column ``hit`` tells whether a line's order is damaged."""
    damage = LINE_DAMAGE[incident_id]
    if damage.values is None:
        return flagged.where(~F.col("hit")).drop("hit")
    rewrite = replay_where if damage.copies else set_where
    return rewrite(flagged, F.col("hit"), damage.values(F.col)).drop("hit")


def _orders_of(raw: Tables, incident_id: str) -> DataFrame:
    return rows_of_orders(raw["order_lines"], raw["order_headers"], LINE_DAMAGE[incident_id].orders())


def inject_unit_drift_weight(raw: Tables, carrier: str = "TIDEWAY") -> Tables:
    """One carrier's weights recorded in grams: weight_kg x 1000."""
    s = raw["shipments"]
    out = set_where(s, F.col("carrier") == carrier,
                    {"weight_kg": X.scaled("weight_kg", "1000", X.WEIGHT)})
    return {"shipments": out}


def inject_currency_mislabel(raw: Tables) -> Tables:
    """Partner orders of June and July labelled USD while priced locally."""
    h = raw["order_headers"]
    pred = (F.col("source_system") == "partner_api") & in_dates(
        F.col("order_ts"), "2024-06-01", "2024-08-01")
    return {"order_headers": set_where(h, pred, {"currency": F.lit("USD")})}


def inject_duplicate_items(raw: Tables, offset: int = OFFSET) -> Tables:
    """Lines of orders dated 1-14 May replayed under new item ids."""
    ids = _orders_of(raw, "duplicate_items")
    return {"order_lines": replay_orders(raw["order_lines"], ids, _under_new_id(F.col, offset))}


def inject_fx_duplicate_rate(raw: Tables) -> Tables:
    """A second EUR rate, 35 % high, on each day of 1-14 July."""
    fx = raw["fx_rates"]
    pred = (F.col("currency") == "EUR") & in_dates(F.col("rate_date"), "2024-07-01", "2024-07-15")
    out = replay_where(fx, pred, {"rate_to_usd": X.scaled("rate_to_usd", "1.35", X.RATE, 6)})
    return {"fx_rates": out}


def inject_discount_scale(raw: Tables) -> Tables:
    """Discounts of orders dated 1-19 March stored as percents."""
    ids = _orders_of(raw, "discount_scale")
    return {"order_lines": set_where_orders(raw["order_lines"], ids, None, _discount_in_percent(F.col))}


def inject_price_scale(raw: Tables) -> Tables:
    """Unit prices of mobile orders from September in minor units (x100)."""
    ids = _orders_of(raw, "price_scale")
    return {"order_lines": set_where_orders(raw["order_lines"], ids, None, LINE_DAMAGE["price_scale"].values(F.col))}


def inject_timezone_shift(raw: Tables) -> Tables:
    """Partner order timestamps shifted by +05:30."""
    h = raw["order_headers"]
    shifted = F.col("order_ts") + F.expr("INTERVAL '05:30' HOUR TO MINUTE")
    return {"order_headers": set_where(h, F.col("source_system") == "partner_api",
                                       {"order_ts": shifted})}


def inject_stale_partition(raw: Tables, offset: int = OFFSET) -> Tables:
    """Orders of 10 April and their lines loaded again under 11 April."""
    h = raw["order_headers"]
    headers = replay_where(h, LINE_DAMAGE["stale_partition"].orders(), {
        "order_id": F.col("order_id") + F.lit(offset),
        "order_ts": F.col("order_ts") + F.expr("INTERVAL 1 DAY"),
    })
    lines = replay_orders(raw["order_lines"], _orders_of(raw, "stale_partition"), _in_new_order(F.col, offset))
    return {"order_headers": headers, "order_lines": lines}


def inject_category_case(raw: Tables) -> Tables:
    """Categories upper-cased or padded, chosen by the sku's last character."""
    p = raw["products"]
    last = F.substring(F.col("sku"), -1, 1)
    cat = (F.when(last.isin("1", "3", "5"), F.upper("category"))
           .when(last.isin("7", "9"), F.concat(F.lit("  "), F.col("category"), F.lit(" ")))
           .otherwise(F.col("category")))
    return {"products": set_where(p, F.lit(True), {"category": cat})}


def inject_fx_inverted(raw: Tables) -> Tables:
    """INR stored as units per USD: rate = round(1 / rate, 6)."""
    fx = raw["fx_rates"]
    return {"fx_rates": set_where(fx, F.col("currency") == "INR",
                                  {"rate_to_usd": X.reciprocal("rate_to_usd", 6)})}


def inject_shipment_dupes(raw: Tables, carrier: str = "CITYHOP", offset: int = OFFSET) -> Tables:
    """One carrier's shipments recorded twice, the copy under a new id."""
    s = raw["shipments"]
    out = replay_where(s, F.col("carrier") == carrier,
                       {"shipment_id": F.col("shipment_id") + F.lit(offset)})
    return {"shipments": out}


def inject_timestamp_swap(raw: Tables, carrier: str = "SKYLANE") -> Tables:
    """One carrier's dispatch and delivery timestamps swapped."""
    s = raw["shipments"]
    return {"shipments": swap_where(s, F.col("carrier") == carrier, "dispatch_ts", "delivery_ts")}


def inject_source_rows_deleted(raw: Tables) -> Tables:
    """All lines of orders dated from 20 September lost."""
    return {"order_lines": drop_orders(raw["order_lines"], _orders_of(raw, "source_rows_deleted"))}


def inject_currency_erased(raw: Tables) -> Tables:
    """Currency and country erased on orders of 10-19 February and their customers."""
    h = raw["order_headers"]
    pred = in_dates(F.col("order_ts"), "2024-02-10", "2024-02-20")
    customers = h.filter(pred).select("customer_id").distinct().withColumn("_hit", F.lit(True))
    headers = set_where(h, pred, {"currency": F.lit(None).cast("string"),
                                  "ship_country": F.lit(None).cast("string")})
    shoppers = raw["shoppers"].join(customers, on="customer_id", how="left")
    shoppers = set_where(shoppers, F.col("_hit"), {"country": F.lit(None).cast("string")})
    shoppers = shoppers.select(*raw["shoppers"].columns)
    return {"order_headers": headers, "shoppers": shoppers}


def inject_cogs_contract_change(raw: Tables) -> Tables:
    """Electronics costs raised 42 %: round(cost x 1.42, 2)."""
    p = raw["products"]
    return {"products": set_where(p, F.col("category") == "Electronics",
                                  {"cost_usd": X.scaled("cost_usd", "1.42", X.COST, 2)})}


def inject_ambiguous_backfill(raw: Tables, offset: int = OFFSET) -> Tables:
    """Lines of orders dated 20-30 January backfilled again at an 18 % higher price."""
    ids = _orders_of(raw, "ambiguous_backfill")
    return {"order_lines": replay_orders(raw["order_lines"], ids, _at_higher_price(F.col, offset))}


INJECTORS: dict[str, Callable[[Tables], Tables]] = {
    "unit_drift_weight": inject_unit_drift_weight,
    "currency_mislabel": inject_currency_mislabel,
    "duplicate_items": inject_duplicate_items,
    "fx_duplicate_rate": inject_fx_duplicate_rate,
    "discount_scale": inject_discount_scale,
    "price_scale": inject_price_scale,
    "timezone_shift": inject_timezone_shift,
    "stale_partition": inject_stale_partition,
    "category_case": inject_category_case,
    "fx_inverted": inject_fx_inverted,
    "shipment_dupes": inject_shipment_dupes,
    "timestamp_swap": inject_timestamp_swap,
    "source_rows_deleted": inject_source_rows_deleted,
    "currency_erased": inject_currency_erased,
    "cogs_contract_change": inject_cogs_contract_change,
    "ambiguous_backfill": inject_ambiguous_backfill,
}

# The table each injector's query returns when it damages more than one.
PRIMARY_OUTPUT = {
    "stale_partition": "order_headers",
    "currency_erased": "order_headers",
}


def damage(raw: Tables, incident_id: str) -> Tables:
    """The whole warehouse after one incident."""
    changed = INJECTORS[incident_id](raw)
    return {**raw, **changed}


def injected_table(raw: Tables, incident_id: str) -> DataFrame:
    """The damaged table an injector's query returns."""
    changed = INJECTORS[incident_id](raw)
    name = PRIMARY_OUTPUT.get(incident_id, next(iter(changed)))
    return changed[name]


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named like the source tables, stating what
# each injector returns; tests compare the DataFrame rewrites with them.
# Scaled values are computed on decimals, as the rewrites do.

_DAY = "CAST(order_ts AS DATE)"
_ORDERS_OF = "order_id IN (SELECT order_id FROM order_headers WHERE {})"

INJECT_UNIT_DRIFT_WEIGHT_SQL = """
SELECT shipment_id, order_id, carrier, dispatch_ts, delivery_ts,
       CASE WHEN carrier = 'TIDEWAY'
            THEN CAST(CAST(weight_kg AS DECIMAL(18,6)) * 1000 AS DOUBLE)
            ELSE weight_kg END AS weight_kg,
       cost_usd
FROM shipments
"""

INJECT_CURRENCY_MISLABEL_SQL = f"""
SELECT order_id, customer_id, order_ts, status,
       CASE WHEN source_system = 'partner_api'
             AND {_DAY} >= DATE '2024-06-01' AND {_DAY} < DATE '2024-08-01'
            THEN 'USD' ELSE currency END AS currency,
       ship_country, source_system
FROM order_headers
"""

INJECT_DUPLICATE_ITEMS_SQL = f"""
SELECT * FROM order_lines
UNION ALL
SELECT item_id + {OFFSET}, order_id, sku, quantity, unit_price, discount_pct
FROM order_lines
WHERE {_ORDERS_OF.format(f"{_DAY} >= DATE '2024-05-01' AND {_DAY} < DATE '2024-05-15'")}
"""

INJECT_FX_DUPLICATE_RATE_SQL = """
SELECT * FROM fx_rates
UNION ALL
SELECT currency, rate_date,
       CAST(round(CAST(rate_to_usd AS DECIMAL(15,8)) * 1.35, 6) AS DOUBLE)
FROM fx_rates
WHERE currency = 'EUR'
  AND CAST(rate_date AS DATE) >= DATE '2024-07-01' AND CAST(rate_date AS DATE) < DATE '2024-07-15'
"""

INJECT_DISCOUNT_SCALE_SQL = f"""
SELECT item_id, order_id, sku, quantity, unit_price,
       CASE WHEN {_ORDERS_OF.format(f"{_DAY} >= DATE '2024-03-01' AND {_DAY} < DATE '2024-03-20'")}
             AND discount_pct > 0
            THEN CAST(CAST(discount_pct AS DECIMAL(12,6)) * 100 AS DOUBLE)
            ELSE discount_pct END AS discount_pct
FROM order_lines
"""

INJECT_PRICE_SCALE_SQL = f"""
SELECT item_id, order_id, sku, quantity,
       CASE WHEN {_ORDERS_OF.format(f"source_system = 'mobile' AND {_DAY} >= DATE '2024-09-01'")}
            THEN CAST(CAST(unit_price AS DECIMAL(18,4)) * 100 AS DOUBLE)
            ELSE unit_price END AS unit_price,
       discount_pct
FROM order_lines
"""

INJECT_TIMEZONE_SHIFT_SQL = """
SELECT order_id, customer_id,
       CASE WHEN source_system = 'partner_api'
            THEN order_ts + INTERVAL 5 HOUR + INTERVAL 30 MINUTE
            ELSE order_ts END AS order_ts,
       status, currency, ship_country, source_system
FROM order_headers
"""

INJECT_STALE_PARTITION_SQL = f"""
SELECT * FROM order_headers
UNION ALL
SELECT order_id + {OFFSET}, customer_id, order_ts + INTERVAL 1 DAY, status, currency,
       ship_country, source_system
FROM order_headers WHERE {_DAY} = DATE '2024-04-10'
"""

INJECT_STALE_PARTITION_LINES_SQL = f"""
SELECT * FROM order_lines
UNION ALL
SELECT item_id + {OFFSET}, order_id + {OFFSET}, sku, quantity, unit_price, discount_pct
FROM order_lines WHERE {_ORDERS_OF.format(f"{_DAY} = DATE '2024-04-10'")}
"""

INJECT_CATEGORY_CASE_SQL = """
SELECT sku,
       CASE WHEN right(sku, 1) IN ('1', '3', '5') THEN upper(category)
            WHEN right(sku, 1) IN ('7', '9') THEN '  ' || category || ' '
            ELSE category END AS category,
       cost_usd, weight_kg
FROM products
"""

INJECT_FX_INVERTED_SQL = """
SELECT currency, rate_date,
       CASE WHEN currency = 'INR'
            THEN CAST(round(1 / nullif(CAST(rate_to_usd AS DECIMAL(15,8)), 0), 6) AS DOUBLE)
            ELSE rate_to_usd END AS rate_to_usd
FROM fx_rates
"""

INJECT_SHIPMENT_DUPES_SQL = f"""
SELECT * FROM shipments
UNION ALL
SELECT shipment_id + {OFFSET}, order_id, carrier, dispatch_ts, delivery_ts, weight_kg, cost_usd
FROM shipments WHERE carrier = 'CITYHOP'
"""

INJECT_TIMESTAMP_SWAP_SQL = """
SELECT shipment_id, order_id, carrier,
       CASE WHEN carrier = 'SKYLANE' THEN delivery_ts ELSE dispatch_ts END AS dispatch_ts,
       CASE WHEN carrier = 'SKYLANE' THEN dispatch_ts ELSE delivery_ts END AS delivery_ts,
       weight_kg, cost_usd
FROM shipments
"""

INJECT_SOURCE_ROWS_DELETED_SQL = f"""
SELECT * FROM order_lines
WHERE NOT {_ORDERS_OF.format(f"{_DAY} >= DATE '2024-09-20'")}
"""

INJECT_CURRENCY_ERASED_SQL = f"""
SELECT order_id, customer_id, order_ts, status,
       CASE WHEN {_DAY} >= DATE '2024-02-10' AND {_DAY} < DATE '2024-02-20'
            THEN NULL ELSE currency END AS currency,
       CASE WHEN {_DAY} >= DATE '2024-02-10' AND {_DAY} < DATE '2024-02-20'
            THEN NULL ELSE ship_country END AS ship_country,
       source_system
FROM order_headers
"""

INJECT_CURRENCY_ERASED_SHOPPERS_SQL = f"""
SELECT customer_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM order_headers
                                 WHERE {_DAY} >= DATE '2024-02-10' AND {_DAY} < DATE '2024-02-20')
            THEN NULL ELSE country END AS country,
       signup_date, segment
FROM shoppers
"""

INJECT_COGS_CONTRACT_CHANGE_SQL = """
SELECT sku, category,
       CASE WHEN category = 'Electronics'
            THEN CAST(round(CAST(cost_usd AS DECIMAL(18,4)) * 1.42, 2) AS DOUBLE)
            ELSE cost_usd END AS cost_usd,
       weight_kg
FROM products
"""

INJECT_AMBIGUOUS_BACKFILL_SQL = f"""
SELECT * FROM order_lines
UNION ALL
SELECT item_id + {OFFSET}, order_id, sku, quantity,
       CAST(round(CAST(unit_price AS DECIMAL(18,4)) * 1.18, 2) AS DOUBLE), discount_pct
FROM order_lines
WHERE {_ORDERS_OF.format(f"{_DAY} >= DATE '2024-01-20' AND {_DAY} < DATE '2024-01-31'")}
"""
