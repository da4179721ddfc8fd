"""Staging relations and marts of the warehouse.

The marts are built from the source tables through lazily evaluated staging
frames.  Plan shape, chosen for data far larger than one machine:

* order lines are summed per order before any join (map-side partial
  aggregation), so the order-grain join moves one row per order;
* the fx table holds one rate per currency and calendar day, a size fixed by
  the calendar, so Spark broadcasts it;
* joins on sku never see the raw lines: lines are aggregated per sku (or per
  sku and month) first, which removes the hot-sku skew, and the products
  table, which grows with the data, is joined after that aggregation without
  a broadcast hint so adaptive execution picks the strategy;
* all money arithmetic is decimal (see ``faultline.functions.exact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions import exact as X
from faultline.functions.domain import hour_boundaries
from faultline.names import MART_NAMES

Tables = dict[str, DataFrame]


# ---------------------------------------------------------------- staging
# Every builder takes ``by``: extra key columns present in every source
# table (a scenario tag when many variants of a warehouse are built in one
# plan).  They are carried through every join and grouping; with ``by``
# empty the builders produce the plain marts.

By = tuple[str, ...]


def _k(by: By, *cols) -> list:
    return [*by, *cols]


def stg_orders(raw: Tables, by: By = ()) -> DataFrame:
    """Order headers with the calendar date of order_ts."""
    h = raw["order_headers"]
    return h.select(
        *by, "order_id", "customer_id", "order_ts",
        F.to_date("order_ts").alias("order_date"),
        "status", "currency", "ship_country", "source_system",
    )


def _lines_exact(raw: Tables, by: By = ()) -> DataFrame:
    """Order lines with the decimal line amount (internal)."""
    lines = raw["order_lines"]
    return lines.select(
        *by, "item_id", "order_id", "sku", "quantity", "unit_price",
        F.coalesce(F.col("discount_pct"), F.lit(0.0)).alias("discount_pct"),
        X.line_amount("quantity", "unit_price", "discount_pct").alias("line_amount"),
    )


def stg_order_items(raw: Tables, by: By = ()) -> DataFrame:
    """Order lines, missing discounts as zero, with the unrounded line amount."""
    return _lines_exact(raw, by).select(
        *by, "item_id", "order_id", "sku", "quantity", "unit_price", "discount_pct",
        X.to_double(F.col("line_amount")).alias("line_amount_local"),
    )


def stg_products(raw: Tables, by: By = ()) -> DataFrame:
    return raw["products"].select(*by, "sku", "category", "cost_usd", "weight_kg")


def stg_shipments(raw: Tables, by: By = ()) -> DataFrame:
    """Shipments with transit_hours = clock-hour boundaries crossed."""
    s = raw["shipments"]
    return s.select(
        *by, "shipment_id", "order_id", "carrier", "dispatch_ts", "delivery_ts",
        hour_boundaries(F.col("dispatch_ts"), F.col("delivery_ts")).cast("bigint").alias("transit_hours"),
        "weight_kg", "cost_usd",
    )


def stg_fx(raw: Tables, by: By = ()) -> DataFrame:
    """One rate per (currency, calendar day): the largest loaded."""
    fx = raw["fx_rates"]
    return fx.groupBy(*by, "currency", F.to_date("rate_date").alias("rate_date")).agg(
        F.max("rate_to_usd").alias("rate_to_usd")
    )


def staging(raw: Tables) -> Tables:
    return {
        "stg_orders": stg_orders(raw),
        "stg_order_items": stg_order_items(raw),
        "stg_products": stg_products(raw),
        "stg_shipments": stg_shipments(raw),
        "stg_fx": stg_fx(raw),
    }


# ---------------------------------------------------------------- shared parts

def _fx_exact(raw: Tables, by: By = ()) -> DataFrame:
    """stg_fx with a decimal rate."""
    fx = stg_fx(raw, by).select(
        *by, F.col("currency").alias("_ccy"), F.col("rate_date").alias("_day"),
        X.dec("rate_to_usd", X.RATE).alias("rate")
    )
    return fx


# Headers with this status may have revenue.
COUNTS = "status is not null and status != 'cancelled'"


def _with_rates(h: DataFrame, raw: Tables, by: By, how: str) -> DataFrame:
    """Headers with the fx rate of their currency and day; ``_ccy`` is null where there is none."""
    fx = _fx_exact(raw, by)
    cond = [h[b] == fx[b] for b in by] + [h.currency == fx._ccy, h.order_date == fx._day]
    return h.join(fx, cond, how).select(*[h[c] for c in h.columns], fx._ccy, fx.rate)


def qualifying_orders(raw: Tables, by: By = ()) -> DataFrame:
    """Header rows kept by the revenue marts, with sign and fx rate.

    Status not null and not 'cancelled', and a rate for (currency, order
    date); a null currency never has one.  One row per header row.
    """
    h = stg_orders(raw, by).filter(COUNTS)
    joined = _with_rates(h, raw, by, "inner").drop("_ccy")
    sign = F.when(F.col("status") == "refunded", F.lit(-1)).otherwise(F.lit(1))
    return joined.withColumn("sign", sign)


def _order_line_sums(raw: Tables, by: By = ()) -> DataFrame:
    """Sum of line amounts per order, summed as long millionths (exact)."""
    lines = raw["order_lines"]
    micros = X.line_amount_micros("quantity", "unit_price", "discount_pct")
    return lines.groupBy(*by, "order_id").agg(
        X.from_micros(F.sum(micros), X.ORDER_SUM).alias("line_sum")
    )


def order_revenue_exact(raw: Tables, by: By = ()) -> DataFrame:
    """fct_order_revenue with decimal money columns; read if the tables hold it as ``order_revenue``."""
    if "order_revenue" in raw:
        return raw["order_revenue"]
    orders = qualifying_orders(raw, by)
    sums = _order_line_sums(raw, by)
    j = orders.join(sums, on=_k(by, "order_id"), how="inner")
    local = (F.col("line_sum") * F.col("sign")).cast(X.ORDER_SUM)
    usd = F.round(local * F.col("rate"), 2)
    return j.select(
        *by, "order_id", "order_date", "currency", "status", "ship_country",
        "source_system",
        local.alias("revenue_local"),
        usd.alias("revenue_usd"),
    )


# ---------------------------------------------------------------- marts

def fct_order_revenue(raw: Tables, by: By = ()) -> DataFrame:
    """Order-grain revenue; cancelled orders out, refunds negative."""
    r = order_revenue_exact(raw, by)
    return r.select(
        *by, "order_id", "order_date", "currency", "status", "ship_country",
        "source_system",
        X.to_double(F.col("revenue_local")).alias("revenue_local"),
        X.to_double(F.col("revenue_usd")).alias("revenue_usd"),
    )


# All marts but order revenue come in two steps: exact sums per group, which may
# be added and taken from one another, and the rows that follow from them.  Each
# sum comes with n, the rows it has added up; a group without any has no row.

DAY_REVENUE = T.DecimalType(28, 2)


def daily_sums(raw: Tables, by: By = ()) -> DataFrame:
    return order_revenue_exact(raw, by).groupBy(*by, "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_usd").cast(DAY_REVENUE).alias("rev")
    )


def daily_rows(sums: DataFrame, by: By = ()) -> DataFrame:
    return sums.select(
        *by, "order_date", F.col("n").alias("order_count"), X.to_double(F.round(F.col("rev"), 2)).alias("revenue_usd")
    )


def fct_daily_revenue(raw: Tables, by: By = ()) -> DataFrame:
    """Per order day: order rows and the sum of their rounded USD revenue."""
    return daily_rows(daily_sums(raw, by), by)


def sku_sums(raw: Tables, by: By = ()) -> DataFrame:
    """Units and USD revenue per sku."""
    orders = qualifying_orders(raw, by).select(*by, "order_id", "sign", "rate")
    lines = _lines_exact(raw, by).select(*by, "order_id", "sku", "quantity", "line_amount")
    pairs = lines.join(orders, on=_k(by, "order_id"), how="inner")
    line_rev = (F.col("line_amount") * F.col("sign")).cast(X.LINE) * F.col("rate")
    return pairs.groupBy(*by, "sku").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"), F.sum(line_rev).cast(X.REVENUE).alias("rev")
    )


def margin_rows(sums: DataFrame, raw: Tables, by: By = ()) -> DataFrame:
    products = stg_products(raw, by).select(*by, "sku", "category", X.dec("cost_usd", X.COST).alias("cost"))
    j = sums.join(products, on=_k(by, "sku"), how="inner")
    cogs = X.dec(F.col("units"), X.QTY) * F.col("cost")
    grouped = j.groupBy(*by, "sku", "category").agg(
        F.sum("units").alias("units_sold"),
        F.sum("rev").cast(X.REVENUE).alias("rev"),
        F.sum(cogs).cast(X.COGS).alias("cogs"),
    )
    margin = F.col("rev") - F.col("cogs")
    pct = X.rounded_ratio(margin, F.col("rev"), 2, scale=100)
    return grouped.select(
        *by, "sku", "category",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        X.to_double(F.round(F.col("rev"), 2)).alias("revenue_usd"),
        X.to_double(F.round(F.col("cogs"), 2)).alias("cogs_usd"),
        X.to_double(F.round(margin, 2)).alias("margin_usd"),
        pct.alias("margin_pct"),
    )


def dim_product_margin(raw: Tables, by: By = ()) -> DataFrame:
    """Units, USD revenue, cost of goods and margin per (sku, category)."""
    return margin_rows(sku_sums(raw, by), raw, by)


def carrier_sums(raw: Tables, by: By = ()) -> DataFrame:
    return stg_shipments(raw, by).groupBy(*by, "carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(X.dec("transit_hours", X.QTY)).alias("t_sum"),
        F.count("transit_hours").alias("t_n"),
        F.sum(X.dec("weight_kg", X.WEIGHT)).alias("w"),
        F.sum(X.dec("cost_usd", X.COST)).alias("c"),
    )


def carrier_rows(g: DataFrame, by: By = ()) -> DataFrame:
    mean = X.rounded_ratio(F.col("t_sum"), X.dec(F.col("t_n"), X.QTY), 2)
    return g.select(
        *by, "carrier",
        F.col("n").cast("bigint").alias("shipment_count"),
        mean.alias("avg_transit_hours"),
        X.to_double(F.round(F.col("w"), 2)).alias("total_weight_kg"),
        X.to_double(F.round(F.col("c"), 2)).alias("total_cost_usd"),
        X.rounded_ratio(F.col("c"), F.col("w"), 4).alias("cost_per_kg"),
    )


def fct_shipment_performance(raw: Tables, by: By = ()) -> DataFrame:
    """Per carrier: count, mean transit hours, weight, cost and cost per kg."""
    return carrier_rows(carrier_sums(raw, by), by)


# Each header row pairs with each revenue row of its order.  Headers keep a row
# each and get what their order adds up to from a window, so one sort by order
# does for a task where groupings and joins would each take memory of their own.

def month_sums(raw: Tables, by: By = ()) -> DataFrame:
    """USD revenue per month; each header row pairs with each revenue row of its order."""
    order = Window.partitionBy(*by, "order_id")
    headers = stg_orders(raw, by).select(
        *by, "order_id", F.trunc("order_date", "month").alias("month"), F.lit(True).alias("header"))
    revenue = order_revenue_exact(raw, by).select(*by, "order_id", "revenue_usd", F.lit(False).alias("header"))
    rows = headers.unionByName(revenue, allowMissingColumns=True).withColumns({
        "nr": F.count(F.when(~F.col("header"), 1)).over(order), "rsum": F.sum("revenue_usd").over(order)})
    return rows.where("header and nr > 0").groupBy(*by, "month").agg(
        F.sum("nr").alias("n"), F.sum("rsum").cast(DAY_REVENUE).alias("rev")
    )


def sku_month_sums(raw: Tables, by: By = ()) -> DataFrame:
    """Units per sku and month, counted once for each pair of a header and a revenue row.

    An order with lines has a revenue row for each header that qualifies, so its revenue isn't needed.
    """
    headers = _with_rates(stg_orders(raw, by), raw, by, "left").select(
        *by, "order_id", F.trunc("order_date", "month").alias("month"), F.when(F.expr(COUNTS) & F.col("_ccy").isNotNull(), 1).alias("one"))
    weights = headers.withColumn("w", F.count("one").over(Window.partitionBy(*by, "order_id"))).where("w > 0").drop("one")
    lines = raw["order_lines"].select(*by, "order_id", "sku", "quantity")
    return lines.join(weights, on=_k(by, "order_id"), how="inner").groupBy(*by, "sku", "month").agg(
        F.sum("w").alias("n"), F.sum(F.col("w") * F.col("quantity")).alias("wq")
    )


def month_cogs(sums: DataFrame, raw: Tables, by: By = ()) -> DataFrame:
    """Cost of goods per month from sku_month_sums."""
    products = stg_products(raw, by).select(*by, "sku", X.dec("cost_usd", X.COST).alias("cost"))
    return sums.join(products, on=_k(by, "sku"), how="inner").groupBy(*by, "month").agg(
        F.sum("n").alias("n"), F.sum(X.dec(F.col("wq"), X.QTY) * F.col("cost")).cast(X.COGS).alias("cogs")
    )


def month_rows(revenue: DataFrame, cogs: DataFrame, by: By = ()) -> DataFrame:
    m = revenue.drop("n").join(cogs.drop("n"), on=_k(by, "month"), how="left")
    pct = X.rounded_ratio(F.col("rev") - F.col("cogs"), F.col("rev"), 2, scale=100)
    return m.select(
        *by, "month",
        X.to_double(F.round(F.col("rev"), 2)).alias("revenue_usd"),
        X.to_double(F.round(F.col("cogs"), 2)).alias("cogs_usd"),
        pct.alias("gross_margin_pct"),
    )


def mart_monthly_margin(raw: Tables, by: By = ()) -> DataFrame:
    """Monthly USD revenue, cost of goods and gross margin percent.

    Each header row pairs with each revenue row of its order, and each pair
    carries the order's cost of goods.  Instead of a per-order correlated
    lookup of every line's product, the number of pairs is computed per
    header, pushed down to the lines, and lines are summed per (sku, month)
    before the products join: the same sums, no hot-sku skew.
    """
    return month_rows(month_sums(raw, by), month_cogs(sku_month_sums(raw, by), raw, by), by)


MART_BUILDERS = {
    "fct_order_revenue": fct_order_revenue,
    "fct_daily_revenue": fct_daily_revenue,
    "dim_product_margin": dim_product_margin,
    "fct_shipment_performance": fct_shipment_performance,
    "mart_monthly_margin": mart_monthly_margin,
}


# Source tables each mart reads; a mart whose inputs are unchanged is unchanged.
MART_INPUTS = {
    "fct_order_revenue": {"order_headers", "order_lines", "fx_rates"},
    "fct_daily_revenue": {"order_headers", "order_lines", "fx_rates"},
    "dim_product_margin": {"order_headers", "order_lines", "fx_rates", "products"},
    "fct_shipment_performance": {"shipments"},
    "mart_monthly_margin": {"order_headers", "order_lines", "fx_rates", "products"},
}


def build_marts(raw: Tables, names: tuple[str, ...] = MART_NAMES) -> Tables:
    return {name: MART_BUILDERS[name](raw) for name in names}


def relations(raw: Tables) -> Tables:
    """Every relation of a warehouse: sources, staging and marts."""
    return {**raw, **staging(raw), **build_marts(raw)}


def _mart_types() -> dict[str, T.StructType]:
    from faultline.sources.schemas import MART_SCHEMAS
    return MART_SCHEMAS


def conform_mart(name: str, df: DataFrame) -> DataFrame:
    """Cast a mart to its persisted schema."""
    schema = _mart_types()[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named like the source tables; tests compare
# the DataFrame plans above with them.

_FX_SQL = """
  SELECT currency, CAST(rate_date AS DATE) AS rate_date,
         CAST(max(rate_to_usd) AS DECIMAL(15,8)) AS rate
  FROM fx_rates GROUP BY 1, 2
"""

_LINE_SQL = """
  CAST(CAST(CAST(quantity AS DECIMAL(20,0)) * CAST(unit_price AS DECIMAL(18,4))
       * (1 - coalesce(CAST(discount_pct AS DECIMAL(12,6)), 0)) AS DECIMAL(38,6)) AS DECIMAL(20,6))
"""

STG_ORDERS_SQL = """
SELECT order_id, customer_id, order_ts, CAST(order_ts AS DATE) AS order_date,
       status, currency, ship_country, source_system
FROM order_headers
"""

STG_ORDER_ITEMS_SQL = f"""
SELECT item_id, order_id, sku, quantity, unit_price,
       coalesce(discount_pct, 0.0) AS discount_pct,
       CAST({_LINE_SQL} AS DOUBLE) AS line_amount_local
FROM order_lines
"""

STG_PRODUCTS_SQL = "SELECT sku, category, cost_usd, weight_kg FROM products"

STG_SHIPMENTS_SQL = """
SELECT shipment_id, order_id, carrier, dispatch_ts, delivery_ts,
       CAST(date_diff('hour', dispatch_ts, delivery_ts) AS BIGINT) AS transit_hours,
       weight_kg, cost_usd
FROM shipments
"""

STG_FX_SQL = """
SELECT currency, CAST(rate_date AS DATE) AS rate_date, max(rate_to_usd) AS rate_to_usd
FROM fx_rates GROUP BY 1, 2
"""

_ORDER_REVENUE_CTE = f"""
WITH fx AS ({_FX_SQL}),
sums AS (
  SELECT order_id, CAST(sum({_LINE_SQL}) AS DECIMAL(22,6)) AS line_sum
  FROM order_lines GROUP BY order_id
),
rev AS (
  SELECT h.order_id, CAST(h.order_ts AS DATE) AS order_date, h.currency, h.status,
         h.ship_country, h.source_system,
         CAST(s.line_sum * CASE WHEN h.status = 'refunded' THEN -1 ELSE 1 END AS DECIMAL(22,6)) AS revenue_local,
         round(CAST(s.line_sum * CASE WHEN h.status = 'refunded' THEN -1 ELSE 1 END AS DECIMAL(22,6)) * fx.rate, 2) AS revenue_usd
  FROM order_headers h
  JOIN sums s ON s.order_id = h.order_id
  JOIN fx ON fx.currency = h.currency AND fx.rate_date = CAST(h.order_ts AS DATE)
  WHERE h.status <> 'cancelled'
)
"""

FCT_ORDER_REVENUE_SQL = _ORDER_REVENUE_CTE + """
SELECT order_id, order_date, currency, status, ship_country, source_system,
       CAST(revenue_local AS DOUBLE) AS revenue_local, CAST(revenue_usd AS DOUBLE) AS revenue_usd
FROM rev
"""

FCT_DAILY_REVENUE_SQL = _ORDER_REVENUE_CTE + """
SELECT order_date, count(*) AS order_count, CAST(round(sum(revenue_usd), 2) AS DOUBLE) AS revenue_usd
FROM rev GROUP BY order_date
"""

DIM_PRODUCT_MARGIN_SQL = f"""
WITH fx AS ({_FX_SQL}),
pairs AS (
  SELECT l.sku, l.quantity,
         CAST({_LINE_SQL} * CASE WHEN h.status = 'refunded' THEN -1 ELSE 1 END AS DECIMAL(20,6)) * fx.rate AS rev
  FROM order_lines l
  JOIN order_headers h ON h.order_id = l.order_id
  JOIN fx ON fx.currency = h.currency AND fx.rate_date = CAST(h.order_ts AS DATE)
  WHERE h.status <> 'cancelled'
),
g AS (
  SELECT p.sku, p.category, sum(x.quantity) AS units,
         sum(x.rev) AS rev,
         sum(CAST(x.quantity AS DECIMAL(20,0)) * CAST(p.cost_usd AS DECIMAL(18,4))) AS cogs
  FROM pairs x JOIN products p ON p.sku = x.sku
  GROUP BY p.sku, p.category
)
SELECT sku, category, CAST(units AS BIGINT) AS units_sold,
       CAST(round(rev, 2) AS DOUBLE) AS revenue_usd,
       CAST(round(cogs, 2) AS DOUBLE) AS cogs_usd,
       CAST(round(rev - cogs, 2) AS DOUBLE) AS margin_usd,
       round(100.0 * CAST(rev - cogs AS DOUBLE) / nullif(CAST(rev AS DOUBLE), 0), 2) AS margin_pct
FROM g
"""

FCT_SHIPMENT_PERFORMANCE_SQL = """
SELECT carrier, count(*) AS shipment_count,
       round(avg(date_diff('hour', dispatch_ts, delivery_ts)), 2) AS avg_transit_hours,
       CAST(round(sum(CAST(weight_kg AS DECIMAL(18,6))), 2) AS DOUBLE) AS total_weight_kg,
       CAST(round(sum(CAST(cost_usd AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_cost_usd,
       round(CAST(sum(CAST(cost_usd AS DECIMAL(18,4))) AS DOUBLE)
             / nullif(CAST(sum(CAST(weight_kg AS DECIMAL(18,6))) AS DOUBLE), 0), 4) AS cost_per_kg
FROM shipments GROUP BY carrier
"""

MART_MONTHLY_MARGIN_SQL = _ORDER_REVENUE_CTE + """
, order_cogs AS (
  SELECT l.order_id,
         sum(CAST(l.quantity AS DECIMAL(20,0)) * CAST(p.cost_usd AS DECIMAL(18,4))) AS cogs
  FROM order_lines l JOIN products p ON p.sku = l.sku
  GROUP BY l.order_id
),
pairs AS (
  SELECT CAST(date_trunc('month', h.order_ts) AS DATE) AS month, r.revenue_usd, c.cogs
  FROM order_headers h
  JOIN rev r ON r.order_id = h.order_id
  LEFT JOIN order_cogs c ON c.order_id = h.order_id
)
SELECT month, CAST(round(sum(revenue_usd), 2) AS DOUBLE) AS revenue_usd,
       CAST(round(sum(cogs), 2) AS DOUBLE) AS cogs_usd,
       round(100.0 * CAST(sum(revenue_usd) - sum(cogs) AS DOUBLE)
             / nullif(CAST(sum(revenue_usd) AS DOUBLE), 0), 2) AS gross_margin_pct
FROM pairs GROUP BY month
"""
