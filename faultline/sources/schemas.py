"""Declared schemas of every table the package reads or writes.

Readers check a file's own schema against these before use: a missing column
or a column of another type is an error, never a silent null column.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DT = T.DateType()
_B = T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOPPERS = _schema(
    ("customer_id", _L), ("country", _S), ("signup_date", _TS), ("segment", _S)
)
PRODUCTS = _schema(
    ("sku", _S), ("category", _S), ("cost_usd", _D), ("weight_kg", _D)
)
FX_RATES = _schema(("currency", _S), ("rate_date", _TS), ("rate_to_usd", _D))
ORDER_HEADERS = _schema(
    ("order_id", _L), ("customer_id", _L), ("order_ts", _TS), ("status", _S),
    ("currency", _S), ("ship_country", _S), ("source_system", _S),
)
ORDER_LINES = _schema(
    ("item_id", _L), ("order_id", _L), ("sku", _S), ("quantity", _L),
    ("unit_price", _D), ("discount_pct", _D),
)
SHIPMENTS = _schema(
    ("shipment_id", _L), ("order_id", _L), ("carrier", _S),
    ("dispatch_ts", _TS), ("delivery_ts", _TS), ("weight_kg", _D),
    ("cost_usd", _D),
)

RAW_SCHEMAS = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "fx_rates": FX_RATES,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "shipments": SHIPMENTS,
}

INCIDENT_CATALOGUE = _schema(
    ("incident_id", _S), ("family", _S), ("expected_action", _S),
    ("table_name", _S), ("column_name", _S), ("failure_mode", _S),
    ("keywords", T.ArrayType(_S)), ("symptom", _S), ("primary_mart", _S),
    ("note", _S),
)

CALL_ARG = _schema(("name", _S), ("value", _S))
TOOL_CALL = _schema(("tool", _S), ("args", T.ArrayType(CALL_ARG)), ("result", _S))
TRANSCRIPT_STEP = _schema(
    ("step", _I), ("content", _S), ("note", _S), ("calls", T.ArrayType(TOOL_CALL))
)

ATTEMPTS = _schema(
    ("attempt_id", _L), ("task_id", _S), ("model", _S), ("expected_action", _S),
    ("action", _S), ("table_name", _S), ("column_name", _S),
    ("failure_mode", _S), ("rationale", _S), ("steps", _I),
    ("writes", T.ArrayType(_S)), ("rebuilds", _I), ("seconds", _D),
    ("prompt_tokens", _L), ("completion_tokens", _L), ("error", _S),
    ("recorded_at", _TS), ("transcript", T.ArrayType(TRANSCRIPT_STEP)),
)

ATTEMPT_MARTS = _schema(("attempt_id", _L), ("mart", _S), ("jaccard_end", _D))

# A changed row has the columns of its table; those of all others are null.
CHANGED_TABLES = ("order_headers", "order_lines", "shipments", "products", "fx_rates")
ATTEMPT_CHANGES = T.StructType([
    *_schema(("change_id", _L), ("attempt_id", _L), ("table_name", _S), ("removed", _B)).fields,
    *{f.name: f for name in CHANGED_TABLES for f in RAW_SCHEMAS[name].fields}.values(),
])

HEARTBEATS = _schema(
    ("model", _S), ("task", _S), ("done", _I), ("total", _I), ("state", _S),
    ("at", _TS),
)

RECORD_SCHEMAS = {
    "incident_catalogue": INCIDENT_CATALOGUE,
    "attempts": ATTEMPTS,
    "attempt_marts": ATTEMPT_MARTS,
    "attempt_changes": ATTEMPT_CHANGES,
    "heartbeats": HEARTBEATS,
}

ALL_SCHEMAS = {**RAW_SCHEMAS, **RECORD_SCHEMAS}

# Marts as persisted in a snapshot.
MART_SCHEMAS = {
    "fct_order_revenue": _schema(
        ("order_id", _L), ("order_date", _DT), ("currency", _S), ("status", _S),
        ("ship_country", _S), ("source_system", _S), ("revenue_local", _D),
        ("revenue_usd", _D),
    ),
    "fct_daily_revenue": _schema(
        ("order_date", _DT), ("order_count", _L), ("revenue_usd", _D)
    ),
    "dim_product_margin": _schema(
        ("sku", _S), ("category", _S), ("units_sold", _L), ("revenue_usd", _D),
        ("cogs_usd", _D), ("margin_usd", _D), ("margin_pct", _D),
    ),
    "fct_shipment_performance": _schema(
        ("carrier", _S), ("shipment_count", _L), ("avg_transit_hours", _D),
        ("total_weight_kg", _D), ("total_cost_usd", _D), ("cost_per_kg", _D),
    ),
    "mart_monthly_margin": _schema(
        ("month", _DT), ("revenue_usd", _D), ("cogs_usd", _D),
        ("gross_margin_pct", _D),
    ),
}

SCORES = _schema(
    ("task_id", _S), ("model", _S), ("family", _S), ("expected_action", _S),
    ("action", _S), ("judgment", _D), ("detection", _D),
    ("detection_table", _D), ("detection_column", _D), ("detection_mode", _D),
    ("repair", _D), ("repair_exact", _B), ("blast", _D),
    ("blast_worsened", T.ArrayType(_S)), ("restraint", _D), ("composite", _D),
    ("wrote_data", _B), ("error", _S),
)

IMPACT = _schema(
    ("incident_id", _S), ("mart", _S), ("jaccard", _D), ("is_primary", _B),
    ("inert", _B), ("error", _S),
)
