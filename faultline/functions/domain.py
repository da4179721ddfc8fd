"""Reference values of the warehouse's business domain, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency of each customer country (exact upper-case country code).
COUNTRY_CURRENCY = {
    "US": "USD",
    "GB": "GBP",
    "SG": "SGD",
    "IN": "INR",
    "DE": "EUR",
    "FR": "EUR",
    "NL": "EUR",
}

# Canonical product category names.
CATEGORIES = ("Apparel", "Home", "Electronics", "Grocery", "Outdoor", "Beauty")

# Typical USD value of one unit of each currency, the default reference for
# telling an inverted rate from a direct one.
REFERENCE_RATES = {
    "USD": 1.0,
    "EUR": 1.083,
    "GBP": 1.262,
    "SGD": 0.748,
    "INR": 0.0121,
}


def currency_of_country(country: Column) -> Column:
    """Currency implied by an exact country code; null for anything else."""
    expr = None
    for code, ccy in COUNTRY_CURRENCY.items():
        expr = (F.when(country == code, F.lit(ccy)) if expr is None
                else expr.when(country == code, F.lit(ccy)))
    return expr


def known_country(country: Column) -> Column:
    return F.coalesce(country.isin(*COUNTRY_CURRENCY), F.lit(False))


def canonical_category(category: Column) -> Column:
    """The canonical name matching upper(trim(category)), else the stored value."""
    key = F.upper(F.trim(category))
    expr = None
    for name in CATEGORIES:
        cond = key == name.upper()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(category)


def order_date(ts: Column) -> Column:
    return F.to_date(ts)


def in_dates(ts: Column, start: str | None, end: str | None) -> Column:
    """Calendar date of ts in the half-open range [start, end); null-safe (false)."""
    d = F.to_date(ts)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (d < F.lit(end).cast("date"))
    return F.coalesce(cond, F.lit(False))


def micros_between(start: Column, end: Column) -> Column:
    """end - start in whole microseconds (timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hour_boundaries(start: Column, end: Column) -> Column:
    """Clock-hour boundaries crossed from start to end, signed."""
    return F.timestamp_diff(
        "HOUR", F.date_trunc("HOUR", start), F.date_trunc("HOUR", end)
    )
