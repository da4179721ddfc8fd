"""Exact decimal arithmetic on values stored as doubles.

Money, weights and rates are stored as doubles holding a few decimals.  A
double sum depends on the order of its terms, which a shuffle makes arbitrary,
and ``round(1.005, 2)`` on a double gives 1.0.  So every mart computes on
decimals: a cast of a double to decimal keeps its shortest decimal form
(17.97 stays 17.97), products of those decimals are exact, and Spark's
``round`` on decimals rounds half away from zero.  Results are cast back to
double at the edge.

The precisions below keep every product within 38 digits so Spark never has
to drop scale in the middle of a computation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

QTY = T.DecimalType(20, 0)
PRICE = T.DecimalType(18, 4)
DISCOUNT = T.DecimalType(12, 6)
RATE = T.DecimalType(15, 8)
COST = T.DecimalType(18, 4)
WEIGHT = T.DecimalType(18, 6)
LINE = T.DecimalType(20, 6)
ORDER_SUM = T.DecimalType(22, 6)
WIDE = T.DecimalType(38, 12)
# Sums of USD revenue (line amount x rate keeps 14 decimals) and of cost of
# goods, narrowed so that their difference still fits 38 digits without
# Spark dropping scale, which would round twice.
REVENUE = T.DecimalType(30, 14)
COGS = T.DecimalType(24, 4)


def dec(col: Column | str, kind: T.DecimalType) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(kind)


def to_double(col: Column) -> Column:
    return col.cast(T.DoubleType())


def line_amount(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """quantity x unit_price x (1 - discount), a missing discount read as 0.

    This runs once per order line, the hottest expression of every mart, so
    it multiplies doubles and rounds the product to LINE's six decimals
    instead of multiplying wide decimals.  The result is still exact: prices
    and discounts carry at most three decimals, so the true product has at
    most six, and the double product is within 1e-7 of it for any line below
    10^8, well inside half a unit of the sixth decimal; the cast rounds to
    the true value.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount) if isinstance(discount, str) else discount
    prod = q.cast(T.DoubleType()) * p * (F.lit(1.0) - F.coalesce(d, F.lit(0.0)))
    return prod.cast(LINE)


def line_amount_micros(
    quantity: Column | str, unit_price: Column | str, discount: Column | str
) -> Column:
    """line_amount in millionths of the currency unit, as a long.

    Sums of longs need no wide-decimal buffer; per order they stay far below
    the long range.  Exact for the same reason as ``line_amount``.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount) if isinstance(discount, str) else discount
    prod = q.cast(T.DoubleType()) * p * (F.lit(1.0) - F.coalesce(d, F.lit(0.0)))
    return F.round(prod * F.lit(1_000_000.0)).cast(T.LongType())


def from_micros(col: Column, kind: T.DecimalType) -> Column:
    """A long count of millionths as an exact decimal."""
    return (col.cast(T.DecimalType(22, 0)) * F.lit("0.000001").cast(T.DecimalType(7, 6))).cast(kind)


def scaled(col: Column | str, factor: str, kind: T.DecimalType, digits: int | None = None) -> Column:
    """col x factor (a decimal literal given as text), optionally rounded; as double."""
    prod = dec(col, kind) * F.lit(factor).cast(T.DecimalType(20, 10))
    if digits is not None:
        prod = F.round(prod, digits)
    return to_double(prod)


def divided(col: str, divisor: str, kind: T.DecimalType, digits: int | None = None) -> Column:
    """col / divisor (a decimal literal given as text), optionally rounded; as double."""
    quot = dec(col, kind) / F.lit(divisor).cast(T.DecimalType(20, 0))
    if digits is not None:
        quot = F.round(quot, digits)
    return to_double(quot)


def reciprocal(col: str, digits: int) -> Column:
    """round(1 / col, digits); a zero becomes null instead of failing."""
    base = dec(col, RATE)
    quot = F.lit(1).cast(T.DecimalType(2, 0)) / F.nullif(base, F.lit(0).cast(RATE))
    return to_double(F.round(quot, digits))


def ratio(num: Column, den: Column) -> Column:
    """num / den as doubles; null when the denominator is zero or null."""
    d = to_double(den)
    return to_double(num) / F.nullif(d, F.lit(0.0))


def rounded_ratio(num: Column, den: Column, digits: int, scale: int = 1) -> Column:
    """round(scale x num / den, digits) of two decimals, half away from zero; null
    when den is zero or null.  Returned as double.

    ``scale`` is a power of ten.  The digits come from a long division in whole
    numbers, and the half is decided on its remainder, so nothing is rounded
    twice.
    """
    ten = F.lit(10).cast(T.DecimalType(2, 0))
    top, bottom = F.abs(num), F.nullif(F.abs(den), F.lit(0).cast(T.DecimalType(1, 0)))
    whole, rest = F.call_function("div", top, bottom), top % bottom
    for _ in range(digits + len(str(scale)) - 1):
        whole = whole * 10 + F.call_function("div", rest * ten, bottom)
        rest = (rest * ten) % bottom
    up = F.when(rest + rest >= bottom, 1).otherwise(0)
    return F.signum(num) * F.signum(den) * (whole + up) / F.lit(float(10**digits)) + F.lit(0.0)


def round_half_even(col: Column, digits: int) -> Column:
    return F.bround(col, digits)
