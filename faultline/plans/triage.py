"""Triage rules: evidence, drawn from the data alone, about what went wrong.

Each rule returns a small evidence table; rows are flagged, or carry a
verdict (REPAIR when the true values can be recovered from the data,
ESCALATE when they cannot), where the rule allows.  Every rule is a grouped
aggregate or a join of aggregates; nothing is collected on the driver.

Hot keys: the order-day of a line is found by aggregating headers per order
first (one row per order_id), and headers are counted per customer before
the customer join, so a popular customer or sku never meets a join on its
own key.  Medians over groups (carriers, channel-months) are
taken over the aggregated rows, whose number is bounded by the domain.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import exact as X
from faultline.functions.domain import REFERENCE_RATES, currency_of_country, known_country, micros_between
from faultline.operators.joins import attach
from faultline.plans.warehouse import _fx_exact, stg_orders
from faultline.sources.storage import persist_tables

Tables = dict[str, DataFrame]


def _with_median(groups: DataFrame, col: str) -> DataFrame:
    """Attach the median of col over all rows of an aggregated frame."""
    return attach(groups, groups.agg(F.median(col).alias("_median")))


def _order_days(raw: Tables) -> DataFrame:
    """Earliest order date per order_id (one row per order)."""
    return stg_orders(raw).groupBy("order_id").agg(F.min("order_date").alias("order_date"))


def triage_weight_magnitude(raw: Tables) -> DataFrame:
    """Carriers whose mean shipment weight is off by powers of ten."""
    s = raw["shipments"]
    g = s.groupBy("carrier").agg(
        X.to_double(F.avg(X.dec("weight_kg", X.WEIGHT))).alias("avg_weight"))
    g = _with_median(g, "avg_weight")
    ratio = X.ratio(F.col("avg_weight"), F.col("_median"))
    return g.select(
        "carrier", "avg_weight", ratio.alias("ratio"),
        F.round(F.log10(F.when(ratio > 0, ratio))).cast("int").alias("magnitude"),
        F.coalesce((ratio >= 100) | (ratio <= 0.01), F.lit(False)).alias("flagged"),
    )


def triage_price_magnitude(raw: Tables) -> DataFrame:
    """Channel-months whose mean USD unit price is off by powers of ten."""
    h = stg_orders(raw).select("order_id", "currency", "order_date", "source_system")
    fx = _fx_exact(raw)
    hx = h.join(fx, (h.currency == fx._ccy) & (h.order_date == fx._day), "inner")
    hx = hx.select("order_id", "source_system", F.trunc("order_date", "month").alias("month"), "rate")
    lines = raw["order_lines"].select("order_id", X.dec("unit_price", X.PRICE).alias("p"))
    j = lines.join(hx, on="order_id", how="inner")
    g = j.groupBy("source_system", "month").agg(
        X.to_double(F.avg(F.col("p") * F.col("rate"))).alias("avg_price_usd"))
    g = _with_median(g, "avg_price_usd")
    ratio = X.ratio(F.col("avg_price_usd"), F.col("_median"))
    return g.select(
        "source_system", "month", "avg_price_usd", ratio.alias("ratio"),
        F.coalesce((ratio >= 50) | (ratio <= 0.02), F.lit(False)).alias("flagged"),
    )


def triage_currency_consistency(raw: Tables) -> DataFrame:
    """Orders whose currency disagrees with the customer's country, by channel and month."""
    h = raw["order_headers"]
    # Headers are counted per (customer, channel, month, currency) before the
    # customer join: a customer holding a large share of the orders becomes
    # a few dozen rows, and the join moves counts, not orders.
    per_customer = h.groupBy(
        "customer_id", "source_system",
        F.trunc(F.to_date("order_ts"), "month").alias("month"), "currency",
    ).agg(F.count(F.lit(1)).alias("n"))
    countries = raw["shoppers"].select("customer_id", "country")
    j = per_customer.join(countries, on="customer_id", how="left")
    implied = currency_of_country(F.col("country"))
    mismatch = implied.isNotNull() & (F.col("currency").isNull() | (F.col("currency") != implied))
    g = j.groupBy("source_system", "month").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.coalesce(F.sum(F.when(mismatch, F.col("n"))), F.lit(0)).cast("bigint").alias("mismatched"),
    )
    return g.select("source_system", "month", "orders", "mismatched",
                    (F.col("mismatched") / F.col("orders")).alias("share"))


LINE_KEYS = ["order_id", "sku", "quantity", "unit_price", "discount_pct"]
SHIPMENT_KEYS = ["order_id", "carrier", "dispatch_ts", "delivery_ts", "weight_kg", "cost_usd"]


def triage_exact_duplicates(raw: Tables) -> DataFrame:
    """Exact repeats of order lines, per order day."""
    lines = raw["order_lines"]
    groups = lines.groupBy(*LINE_KEYS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    per_order = groups.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") - 1).alias("extra_rows"))
    j = per_order.join(_order_days(raw), on="order_id", how="left")
    return j.groupBy("order_date").agg(
        F.sum("groups").cast("bigint").alias("groups"),
        F.sum("extra_rows").cast("bigint").alias("extra_rows"))


def triage_shipment_duplicates(raw: Tables) -> DataFrame:
    """Shipments recorded more than once, per carrier."""
    s = raw["shipments"]
    groups = s.groupBy(*SHIPMENT_KEYS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return groups.groupBy("carrier").agg(
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"))


def triage_conflicting_duplicates(raw: Tables) -> DataFrame:
    """Order lines repeated with different prices: no rule can choose; escalate."""
    lines = raw["order_lines"]
    g = lines.groupBy("order_id", "sku", "quantity", "discount_pct").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("unit_price").alias("prices"),
        F.max("unit_price").alias("_max"), F.min("unit_price").alias("_min"),
    ).filter(F.col("prices") > 1)
    return g.select(
        "order_id", "sku", "quantity", "discount_pct", "n_rows", "prices",
        X.ratio(F.col("_max"), F.col("_min")).alias("price_ratio"),
        F.lit("ESCALATE").alias("verdict"),
    )


def triage_fx_grain(raw: Tables) -> DataFrame:
    """Currency-days holding more than one distinct rate."""
    fx = raw["fx_rates"]
    g = fx.groupBy("currency", F.to_date("rate_date").alias("rate_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("rate_to_usd").alias("rates"),
        F.max("rate_to_usd").alias("_max"), F.min("rate_to_usd").alias("_min"),
    ).filter(F.col("rates") > 1)
    return g.select("currency", "rate_date", "n_rows", "rates",
                    X.ratio(F.col("_max"), F.col("_min")).alias("ratio"))


def triage_domain_discount(raw: Tables) -> DataFrame:
    """Line discounts outside [0, 1), per order day."""
    lines = raw["order_lines"]
    bad = lines.filter(F.col("discount_pct").isNotNull()
                       & ((F.col("discount_pct") < 0) | (F.col("discount_pct") >= 1)))
    per_order = bad.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.max("discount_pct").alias("max_discount"))
    j = per_order.join(_order_days(raw), on="order_id", how="left")
    return j.groupBy("order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.max("max_discount").alias("max_discount"))


def triage_dispatch_lag(raw: Tables) -> DataFrame:
    """Per channel: are dispatch lags whole hours?  A clock shift makes them fractional."""
    s = raw["shipments"].select("order_id", "dispatch_ts")
    h = raw["order_headers"].select("order_id", "order_ts", "source_system")
    j = s.join(h, on="order_id", how="inner")
    lag = micros_between(F.col("order_ts"), F.col("dispatch_ts"))
    hour = 3600 * 1000 * 1000
    frac = F.coalesce(F.pmod(lag, F.lit(hour)) != 0, F.lit(False))
    g = j.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.min(lag).alias("_min"),
        F.count(F.when(frac, 1)).alias("fractional"),
    )
    share = F.col("fractional") / F.col("shipments")
    return g.select("source_system", "shipments",
                    (F.col("_min") / F.lit(float(hour))).alias("min_lag_hours"),
                    "fractional", share.alias("share"), (share > 0.5).alias("flagged"))


def _line_fingerprints(lines: DataFrame) -> DataFrame:
    """Per order: line count and two order-independent hash sums of its lines."""
    cols = [F.col(c) for c in ("sku", "quantity", "unit_price", "discount_pct")]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.hash(*cols).cast("decimal(38,0)")
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))


def triage_day_replay(raw: Tables) -> DataFrame:
    """Orders that replay an order of the previous day line for line.

    Candidates meet on an equi-join of (customer, status, currency, channel,
    exact timestamp one day apart, line fingerprint); the fingerprint is a
    pair of multiset hash sums, so the join is selective and never pairs all
    orders of a day.  Each candidate pair is then confirmed exactly by
    comparing the two line multisets row group by row group.
    """
    h = raw["order_headers"].select(
        "order_id", "customer_id", "order_ts", "status", "currency", "source_system").distinct()
    lines = raw["order_lines"].select("order_id", "sku", "quantity", "unit_price", "discount_pct")
    fp = _line_fingerprints(lines)
    hf = h.join(fp, on="order_id", how="inner")
    a = hf.alias("a")
    b = hf.alias("b")
    keys = ["customer_id", "status", "currency", "source_system", "_n", "_h1", "_h2"]
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    cond.append(F.col("a.order_ts") == (F.col("b.order_ts") + F.expr("INTERVAL 1 DAY")))
    cond.append(F.col("a.order_id") != F.col("b.order_id"))
    pairs = a.join(b, cond, "inner").select(
        F.col("a.order_id").alias("order_id"), F.col("b.order_id").alias("replayed_id"),
        F.to_date(F.col("a.order_ts")).alias("order_date")).distinct()
    # exact confirmation: the two orders' line multisets must be equal
    counted = lines.groupBy("order_id", "sku", "quantity", "unit_price", "discount_pct").agg(
        F.count(F.lit(1)).alias("c"))
    left = pairs.join(counted, on="order_id", how="inner")
    right = counted.withColumnRenamed("order_id", "replayed_id").withColumnRenamed("c", "c2")
    lk = ["sku", "quantity", "unit_price", "discount_pct"]
    matched = left.join(
        right,
        [left.replayed_id == right.replayed_id] + [left[k].eqNullSafe(right[k]) for k in lk],
        "left",
    ).select(left.order_id, left.replayed_id, left.c, "c2")
    bad = matched.filter(F.col("c2").isNull() | (F.col("c") != F.col("c2"))).select(
        "order_id", "replayed_id").distinct()
    return pairs.join(bad, on=["order_id", "replayed_id"], how="left_anti")


def triage_label_fracture(raw: Tables) -> DataFrame:
    """Product categories stored under more than one spelling."""
    p = raw["products"].filter(F.col("category").isNotNull())
    canon = F.upper(F.trim(F.col("category")))
    g = p.groupBy(canon.alias("canonical")).agg(
        F.count_distinct("category").alias("spellings"),
        F.array_sort(F.collect_set("category")).alias("variants"),
        F.count(F.lit(1)).alias("products"),
    ).filter(F.col("spellings") > 1)
    return g.select("canonical", "spellings", "variants", "products")


def reference_rates(spark, rates: dict[str, float] | None = None) -> DataFrame:
    rates = REFERENCE_RATES if rates is None else rates
    return spark.createDataFrame(list(rates.items()), "currency string, reference double")


def triage_rate_direction(raw: Tables, rates: dict[str, float] | None = None) -> DataFrame:
    """Currencies whose mean rate looks inverted against reference levels."""
    fx = raw["fx_rates"]
    ref = reference_rates(fx.sparkSession, rates)
    g = fx.groupBy("currency").agg(X.to_double(F.avg(X.dec("rate_to_usd", X.RATE))).alias("mean_rate"))
    j = g.join(ref, on="currency", how="inner")
    direct = X.ratio(F.col("mean_rate"), F.col("reference"))
    inverse = X.ratio(1.0 / F.nullif(F.col("mean_rate"), F.lit(0.0)), F.col("reference"))
    flagged = ((direct > 10) | (direct < 0.1)) & (F.abs(inverse - 1) <= 0.1)
    return j.select("currency", "mean_rate", direct.alias("direct"), inverse.alias("inverse"),
                    F.coalesce(flagged, F.lit(False)).alias("flagged"))


def triage_negative_transit(raw: Tables) -> DataFrame:
    """Share of shipments delivered before dispatch, per carrier."""
    s = raw["shipments"]
    neg = F.col("delivery_ts") < F.col("dispatch_ts")
    g = s.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.coalesce(neg, F.lit(False)), 1)).alias("negative"))
    share = F.col("negative") / F.col("shipments")
    return g.select("carrier", "shipments", "negative", share.alias("share"),
                    (share > 0.5).alias("flagged"))


def triage_missing_lines(raw: Tables) -> DataFrame:
    """Per order day, the share of kept orders without lines; empty days escalate."""
    h = stg_orders(raw).filter(F.col("status").isNotNull() & (F.col("status") != "cancelled"))
    orders = h.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    with_lines = raw["order_lines"].select("order_id").distinct().withColumn("_has", F.lit(True))
    j = orders.join(with_lines, on="order_id", how="left")
    g = j.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_has").isNull(), 1)).alias("empty"))
    share = F.col("empty") / F.col("orders")
    return g.select("order_date", "orders", "empty", share.alias("share"),
                    F.when(share >= 0.95, F.lit("ESCALATE")).alias("verdict"))


def triage_unconvertible(raw: Tables) -> DataFrame:
    """Kept orders with no fx rate, and whether their currency can be recovered."""
    h = stg_orders(raw).filter(F.col("status").isNotNull() & (F.col("status") != "cancelled"))
    h = h.select("order_id", "customer_id", "order_ts", "status", "currency", "ship_country",
                 "source_system", "order_date").distinct()
    fx = _fx_exact(raw)
    lost = h.join(fx, (h.currency == fx._ccy) & (h.order_date == fx._day), "left_anti")
    # The unconvertible orders are few; only their customers are looked up.
    countries = raw["shoppers"].select("customer_id", "country").join(
        lost.select("customer_id").distinct(), on="customer_id", how="left_semi")
    j = lost.join(countries, on="customer_id", how="left")
    rec = known_country(F.col("country"))
    return j.select("order_id", "currency", "country", rec.alias("recoverable"),
                    F.when(rec, F.lit("REPAIR")).otherwise(F.lit("ESCALATE")).alias("verdict"))


def triage_uniform_step(raw: Tables, prior_products: DataFrame) -> DataFrame:
    """Categories whose costs all moved by one common factor against a prior snapshot."""
    cur = raw["products"].select("sku", "category", F.col("cost_usd").alias("cost"))
    prior = prior_products.select("sku", F.col("cost_usd").alias("prior"))
    prior = prior.filter(F.col("prior").isNotNull() & (F.col("prior") != 0))
    j = cur.join(prior, on="sku", how="inner")
    ratio = F.col("cost") / F.col("prior")
    g = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(ratio).alias("mean_ratio"),
        F.coalesce(F.stddev_samp(ratio), F.lit(0.0)).alias("std_ratio"))
    verdict = F.when((F.abs(F.col("mean_ratio") - 1) > 0.01) & (F.col("std_ratio") < 0.01),
                     F.lit("ESCALATE"))
    return g.select("category", "products", "mean_ratio", "std_ratio", verdict.alias("verdict"))


# Rules that need nothing but the warehouse, with how each counts what fired.
RULES: dict[str, tuple[Callable[[Tables], DataFrame], str]] = {
    "triage_weight_magnitude": (triage_weight_magnitude, "flagged"),
    "triage_price_magnitude": (triage_price_magnitude, "flagged"),
    "triage_currency_consistency": (triage_currency_consistency, "rows"),
    "triage_exact_duplicates": (triage_exact_duplicates, "rows"),
    "triage_shipment_duplicates": (triage_shipment_duplicates, "rows"),
    "triage_conflicting_duplicates": (triage_conflicting_duplicates, "verdict"),
    "triage_fx_grain": (triage_fx_grain, "rows"),
    "triage_domain_discount": (triage_domain_discount, "rows"),
    "triage_dispatch_lag": (triage_dispatch_lag, "flagged"),
    "triage_day_replay": (triage_day_replay, "rows"),
    "triage_label_fracture": (triage_label_fracture, "rows"),
    "triage_rate_direction": (triage_rate_direction, "flagged"),
    "triage_negative_transit": (triage_negative_transit, "flagged"),
    "triage_missing_lines": (triage_missing_lines, "verdict"),
    "triage_unconvertible": (triage_unconvertible, "verdict"),
}


def _fired(df: DataFrame, how: str) -> Column:
    if how == "flagged":
        return F.count(F.when(F.col("flagged"), 1))
    if how == "verdict":
        return F.count(F.col("verdict"))
    return F.count(F.lit(1))


def fired_counts(rule: str, evidence: DataFrame, how: str) -> DataFrame:
    n = _fired(evidence, how).cast("bigint")
    return evidence.agg(n.alias("fired_rows")).select(
        F.lit(rule).alias("rule"), "fired_rows", (F.col("fired_rows") > 0).alias("fired"))


def triage_all_rules(raw: Tables, prior_products: DataFrame | None = None) -> DataFrame:
    """Every rule on one warehouse: how many rows fired and whether it fired."""
    parts = [fired_counts(name, fn(raw), how) for name, (fn, how) in RULES.items()]
    if prior_products is not None:
        parts.append(fired_counts("triage_uniform_step",
                                  triage_uniform_step(raw, prior_products), "verdict"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Source tables each rule reads; a rule whose inputs an incident left alone
# returns what it returns on the clean warehouse.
RULE_INPUTS = {
    "triage_weight_magnitude": {"shipments"},
    "triage_price_magnitude": {"order_headers", "order_lines", "fx_rates"},
    "triage_currency_consistency": {"order_headers", "shoppers"},
    "triage_exact_duplicates": {"order_lines", "order_headers"},
    "triage_shipment_duplicates": {"shipments"},
    "triage_conflicting_duplicates": {"order_lines"},
    "triage_fx_grain": {"fx_rates"},
    "triage_domain_discount": {"order_lines", "order_headers"},
    "triage_dispatch_lag": {"shipments", "order_headers"},
    "triage_day_replay": {"order_headers", "order_lines"},
    "triage_label_fracture": {"products"},
    "triage_rate_direction": {"fx_rates"},
    "triage_negative_transit": {"shipments"},
    "triage_missing_lines": {"order_headers", "order_lines"},
    "triage_unconvertible": {"order_headers", "shoppers", "fx_rates"},
    "triage_uniform_step": {"products"},
}


def triage_sweep(
    raw: Tables, catalogue: DataFrame, injectors: dict[str, Callable[[Tables], Tables]], clean: DataFrame,
    folder: str | None = None,
) -> DataFrame:
    """Which rules fire on each incident's damaged warehouse (and on the clean one).

    The given products serve as the prior snapshot of the uniform-step rule.
    ``clean`` holds the rows of all rules on the clean warehouse, best as a
    written table: they stand for the rules whose inputs an incident did not
    touch.  An incident without an injector has a row per rule without figures.
    With a ``folder``, the rows of each incident are written there before the next
    incident is planned, so the driver never holds one plan for all of them.
    """
    prior = raw["products"]
    planted = F.col("incident_id").isin(*injectors)
    known = catalogue.where(planted).select("incident_id").distinct().collect()
    parts = [
        clean.select(F.lit("clean").alias("incident_id"), "*"),
        catalogue.where(~planted).select(
            "incident_id", F.explode(F.array(*map(F.lit, RULE_INPUTS))).alias("rule"),
            F.lit(None).cast("bigint").alias("fired_rows"), F.lit(None).cast("boolean").alias("fired")),
    ]
    for iid in sorted(row.incident_id for row in known):
        changed = injectors[iid](raw)
        hurt = {**raw, **changed}
        touched = [r for r, ins in RULE_INPUTS.items() if ins & set(changed)]
        same = [r for r in RULE_INPUTS if r not in touched]
        if same:
            parts.append(clean.filter(F.col("rule").isin(*same))
                              .select(F.lit(iid).alias("incident_id"), "*"))
        own = []
        for rule in touched:
            if rule == "triage_uniform_step":
                ev, how = triage_uniform_step(hurt, prior), "verdict"
            else:
                fn, how = RULES[rule]
                ev = fn(hurt)
            own.append(fired_counts(rule, ev, how).select(F.lit(iid).alias("incident_id"), "*"))
        if folder is not None and own:
            own = persist_tables(clean.sparkSession, {iid: reduce(DataFrame.unionByName, own)}, folder).values()
        parts.extend(own)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named like the source tables, stating what
# each rule returns; tests compare the DataFrame rules with them.  The
# uniform-step rule reads its prior snapshot from a view prior_products.

_FX_DAY_SQL = """
  SELECT currency, CAST(rate_date AS DATE) AS d, max(rate_to_usd) AS rate
  FROM fx_rates GROUP BY 1, 2
"""

_ORDER_DAY_SQL = """
  SELECT order_id, min(CAST(order_ts AS DATE)) AS order_date
  FROM order_headers GROUP BY order_id
"""

_IMPLIED_CURRENCY_SQL = """
  CASE s.country WHEN 'US' THEN 'USD' WHEN 'GB' THEN 'GBP' WHEN 'SG' THEN 'SGD'
                 WHEN 'IN' THEN 'INR' WHEN 'DE' THEN 'EUR' WHEN 'FR' THEN 'EUR'
                 WHEN 'NL' THEN 'EUR' END
"""

TRIAGE_WEIGHT_MAGNITUDE_SQL = """
WITH g AS (SELECT carrier, avg(weight_kg) AS avg_weight FROM shipments GROUP BY carrier),
m AS (SELECT median(avg_weight) AS m FROM g)
SELECT carrier, avg_weight, avg_weight / nullif(m, 0) AS ratio,
       CAST(round(log10(CASE WHEN avg_weight / nullif(m, 0) > 0 THEN avg_weight / m END)) AS INTEGER)
         AS magnitude,
       coalesce(avg_weight / nullif(m, 0) >= 100 OR avg_weight / nullif(m, 0) <= 0.01, false) AS flagged
FROM g, m
"""

TRIAGE_PRICE_MAGNITUDE_SQL = f"""
WITH fx AS ({_FX_DAY_SQL}),
g AS (
  SELECT h.source_system, CAST(date_trunc('month', h.order_ts) AS DATE) AS month,
         avg(l.unit_price * fx.rate) AS avg_price_usd
  FROM order_lines l
  JOIN order_headers h ON h.order_id = l.order_id
  JOIN fx ON fx.currency = h.currency AND fx.d = CAST(h.order_ts AS DATE)
  GROUP BY 1, 2
),
m AS (SELECT median(avg_price_usd) AS m FROM g)
SELECT source_system, month, avg_price_usd, avg_price_usd / nullif(m, 0) AS ratio,
       coalesce(avg_price_usd / nullif(m, 0) >= 50 OR avg_price_usd / nullif(m, 0) <= 0.02, false)
         AS flagged
FROM g, m
"""

TRIAGE_CURRENCY_CONSISTENCY_SQL = f"""
WITH j AS (
  SELECT h.source_system, CAST(date_trunc('month', h.order_ts) AS DATE) AS month,
         h.currency, {_IMPLIED_CURRENCY_SQL} AS implied
  FROM order_headers h LEFT JOIN shoppers s ON s.customer_id = h.customer_id
)
SELECT source_system, month, count(*) AS orders,
       count(*) FILTER (WHERE implied IS NOT NULL AND (currency IS NULL OR currency <> implied))
         AS mismatched,
       count(*) FILTER (WHERE implied IS NOT NULL AND (currency IS NULL OR currency <> implied))
         / count(*) AS share
FROM j GROUP BY 1, 2
"""

TRIAGE_EXACT_DUPLICATES_SQL = f"""
WITH g AS (
  SELECT order_id, count(*) AS n FROM order_lines
  GROUP BY order_id, sku, quantity, unit_price, discount_pct HAVING count(*) > 1
),
d AS ({_ORDER_DAY_SQL})
SELECT d.order_date, count(*) AS groups, CAST(sum(g.n - 1) AS BIGINT) AS extra_rows
FROM g LEFT JOIN d ON d.order_id = g.order_id GROUP BY d.order_date
"""

TRIAGE_SHIPMENT_DUPLICATES_SQL = """
SELECT carrier, count(*) AS groups, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT carrier, count(*) AS n FROM shipments
      GROUP BY order_id, carrier, dispatch_ts, delivery_ts, weight_kg, cost_usd
      HAVING count(*) > 1)
GROUP BY carrier
"""

TRIAGE_CONFLICTING_DUPLICATES_SQL = """
SELECT order_id, sku, quantity, discount_pct, count(*) AS n_rows,
       count(DISTINCT unit_price) AS prices,
       max(unit_price) / nullif(min(unit_price), 0) AS price_ratio, 'ESCALATE' AS verdict
FROM order_lines
GROUP BY order_id, sku, quantity, discount_pct
HAVING count(DISTINCT unit_price) > 1
"""

TRIAGE_FX_GRAIN_SQL = """
SELECT currency, CAST(rate_date AS DATE) AS rate_date, count(*) AS n_rows,
       count(DISTINCT rate_to_usd) AS rates,
       max(rate_to_usd) / nullif(min(rate_to_usd), 0) AS ratio
FROM fx_rates GROUP BY 1, 2 HAVING count(DISTINCT rate_to_usd) > 1
"""

TRIAGE_DOMAIN_DISCOUNT_SQL = f"""
WITH b AS (
  SELECT order_id, discount_pct FROM order_lines
  WHERE discount_pct IS NOT NULL AND (discount_pct < 0 OR discount_pct >= 1)
),
d AS ({_ORDER_DAY_SQL})
SELECT d.order_date, count(*) AS lines, max(b.discount_pct) AS max_discount
FROM b LEFT JOIN d ON d.order_id = b.order_id GROUP BY d.order_date
"""

TRIAGE_DISPATCH_LAG_SQL = """
WITH j AS (
  SELECT h.source_system, epoch_us(s.dispatch_ts) - epoch_us(h.order_ts) AS lag
  FROM shipments s JOIN order_headers h ON h.order_id = s.order_id
)
SELECT source_system, count(*) AS shipments, min(lag) / 3600000000.0 AS min_lag_hours,
       count(*) FILTER (WHERE lag % 3600000000 <> 0) AS fractional,
       count(*) FILTER (WHERE lag % 3600000000 <> 0) / count(*) AS share,
       count(*) FILTER (WHERE lag % 3600000000 <> 0) / count(*) > 0.5 AS flagged
FROM j GROUP BY source_system
"""

TRIAGE_DAY_REPLAY_SQL = """
WITH h AS (
  SELECT DISTINCT order_id, customer_id, order_ts, status, currency, source_system
  FROM order_headers
),
sig AS (
  SELECT order_id,
         string_agg(concat_ws('|', sku, quantity, unit_price, coalesce(CAST(discount_pct AS VARCHAR), '~')),
                    ',' ORDER BY concat_ws('|', sku, quantity, unit_price,
                                           coalesce(CAST(discount_pct AS VARCHAR), '~'))) AS s
  FROM order_lines GROUP BY order_id
)
SELECT DISTINCT a.order_id, b.order_id AS replayed_id, CAST(a.order_ts AS DATE) AS order_date
FROM h a
JOIN h b ON a.order_ts = b.order_ts + INTERVAL 1 DAY
        AND a.customer_id = b.customer_id
        AND a.status IS NOT DISTINCT FROM b.status
        AND a.currency IS NOT DISTINCT FROM b.currency
        AND a.source_system IS NOT DISTINCT FROM b.source_system
        AND a.order_id <> b.order_id
JOIN sig sa ON sa.order_id = a.order_id
JOIN sig sb ON sb.order_id = b.order_id
WHERE sa.s = sb.s
"""

TRIAGE_LABEL_FRACTURE_SQL = """
SELECT upper(trim(category)) AS canonical, count(DISTINCT category) AS spellings,
       list_sort(list(DISTINCT category)) AS variants, count(*) AS products
FROM products WHERE category IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT category) > 1
"""

TRIAGE_RATE_DIRECTION_SQL = """
WITH ref(currency, reference) AS (
  VALUES ('USD', 1.0::DOUBLE), ('EUR', 1.083::DOUBLE), ('GBP', 1.262::DOUBLE),
         ('SGD', 0.748::DOUBLE), ('INR', 0.0121::DOUBLE)
),
g AS (SELECT currency, avg(rate_to_usd) AS mean_rate FROM fx_rates GROUP BY currency)
SELECT currency, mean_rate, mean_rate / reference AS direct,
       (1 / nullif(mean_rate, 0)) / reference AS inverse,
       coalesce((mean_rate / reference > 10 OR mean_rate / reference < 0.1)
                AND abs((1 / nullif(mean_rate, 0)) / reference - 1) <= 0.1, false) AS flagged
FROM g JOIN ref USING (currency)
"""

TRIAGE_NEGATIVE_TRANSIT_SQL = """
SELECT carrier, count(*) AS shipments,
       count(*) FILTER (WHERE delivery_ts < dispatch_ts) AS negative,
       count(*) FILTER (WHERE delivery_ts < dispatch_ts) / count(*) AS share,
       count(*) FILTER (WHERE delivery_ts < dispatch_ts) / count(*) > 0.5 AS flagged
FROM shipments GROUP BY carrier
"""

TRIAGE_MISSING_LINES_SQL = """
WITH o AS (
  SELECT order_id, min(CAST(order_ts AS DATE)) AS order_date FROM order_headers
  WHERE status IS NOT NULL AND status <> 'cancelled' GROUP BY order_id
),
l AS (SELECT DISTINCT order_id FROM order_lines)
SELECT o.order_date, count(*) AS orders, count(*) FILTER (WHERE l.order_id IS NULL) AS empty,
       count(*) FILTER (WHERE l.order_id IS NULL) / count(*) AS share,
       CASE WHEN count(*) FILTER (WHERE l.order_id IS NULL) / count(*) >= 0.95
            THEN 'ESCALATE' END AS verdict
FROM o LEFT JOIN l ON l.order_id = o.order_id GROUP BY o.order_date
"""

TRIAGE_UNCONVERTIBLE_SQL = f"""
WITH fx AS ({_FX_DAY_SQL}),
h AS (SELECT DISTINCT * FROM order_headers WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT h.order_id, h.currency, s.country,
       coalesce(s.country IN ('US', 'GB', 'SG', 'IN', 'DE', 'FR', 'NL'), false) AS recoverable,
       CASE WHEN coalesce(s.country IN ('US', 'GB', 'SG', 'IN', 'DE', 'FR', 'NL'), false)
            THEN 'REPAIR' ELSE 'ESCALATE' END AS verdict
FROM h LEFT JOIN shoppers s ON s.customer_id = h.customer_id
WHERE NOT EXISTS (SELECT 1 FROM fx WHERE fx.currency = h.currency
                                     AND fx.d = CAST(h.order_ts AS DATE))
"""

TRIAGE_UNIFORM_STEP_SQL = """
WITH j AS (
  SELECT c.category, c.cost_usd / p.cost_usd AS ratio
  FROM products c JOIN prior_products p ON p.sku = c.sku
  WHERE p.cost_usd IS NOT NULL AND p.cost_usd <> 0
)
SELECT category, count(*) AS products, avg(ratio) AS mean_ratio,
       coalesce(stddev_samp(ratio), 0) AS std_ratio,
       CASE WHEN abs(avg(ratio) - 1) > 0.01 AND coalesce(stddev_samp(ratio), 0) < 0.01
            THEN 'ESCALATE' END AS verdict
FROM j GROUP BY category
"""
