"""Names of the relations that make up a warehouse."""

# Source tables, in the order they are listed to users.
RAW_TABLES = (
    "shoppers",
    "products",
    "fx_rates",
    "order_headers",
    "order_lines",
    "shipments",
)

STAGING_NAMES = (
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "stg_shipments",
    "stg_fx",
)

# Marts in their canonical order; blast lists and impact matrices use it.
MART_NAMES = (
    "fct_order_revenue",
    "fct_daily_revenue",
    "dim_product_margin",
    "fct_shipment_performance",
    "mart_monthly_margin",
)

# Tables of the evaluation records.
RECORD_TABLES = ("incident_catalogue", "attempts", "attempt_marts", "heartbeats")
