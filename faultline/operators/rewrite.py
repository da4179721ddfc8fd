"""Generic row rewrites that incidents and repairs are built from.

Each operator takes a table and returns one with the same columns and types;
rows outside the predicate pass through unchanged, repeated rows included.
They are projections, unions and joins only, so every one stays inside
whole-stage code generation and never needs the data on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keep_schema(out: DataFrame, like: DataFrame) -> DataFrame:
    return out.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields]
    )


def set_where(df: DataFrame, pred: Column, values: Mapping[str, Column]) -> DataFrame:
    """Assign new values to columns on rows where pred holds.

    All new values are computed from the original row at once, so swapping
    two columns works (a chain of withColumn would lose one of them).
    """
    hit = F.coalesce(pred, F.lit(False))
    changed = {name: F.when(hit, expr).otherwise(F.col(name)) for name, expr in values.items()}
    return _keep_schema(df.withColumns(changed), df)


def swap_where(df: DataFrame, pred: Column, a: str, b: str) -> DataFrame:
    return set_where(df, pred, {a: F.col(b), b: F.col(a)})


def replay_where(df: DataFrame, pred: Column, changes: Mapping[str, Column]) -> DataFrame:
    """All rows plus a changed copy of every row where pred holds."""
    copies = df.filter(F.coalesce(pred, F.lit(False))).withColumns(dict(changes))
    return df.unionByName(_keep_schema(copies, df))


def rows_of_orders(lines: DataFrame, orders: DataFrame, order_pred: Column) -> DataFrame:
    """Distinct order_ids of orders matching a predicate (for semi/anti joins)."""
    return orders.filter(F.coalesce(order_pred, F.lit(False))).select("order_id").distinct()


def flag_by_orders(lines: DataFrame, order_ids: DataFrame, flag: str = "_hit") -> DataFrame:
    """Add a boolean column telling whether the line's order_id is in order_ids.

    order_ids must be distinct; the left join then keeps the line count.
    """
    ids = order_ids.select("order_id").withColumn(flag, F.lit(True))
    return lines.join(ids, on="order_id", how="left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def set_where_orders(
    lines: DataFrame, order_ids: DataFrame, pred: Column | None, values: Mapping[str, Column]
) -> DataFrame:
    """set_where on lines whose order is in order_ids (and pred, if given)."""
    flagged = flag_by_orders(lines, order_ids)
    cond = F.col("_hit") if pred is None else (F.col("_hit") & F.coalesce(pred, F.lit(False)))
    return _keep_schema(set_where(flagged, cond, values), lines)


def replay_orders(
    lines: DataFrame, order_ids: DataFrame, changes: Mapping[str, Column]
) -> DataFrame:
    """All lines plus a changed copy of each line whose order is in order_ids."""
    copies = lines.join(order_ids.select("order_id"), on="order_id", how="left_semi")
    return lines.unionByName(_keep_schema(copies.withColumns(dict(changes)), lines))


def drop_orders(lines: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Lines whose order is not in order_ids."""
    return _keep_schema(
        lines.join(order_ids.select("order_id"), on="order_id", how="left_anti"), lines
    )


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per key group (nulls equal): the row smallest by order_by.

    An aggregate with min_by rather than a window, so map-side partial
    aggregation shrinks a hot group before the shuffle.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    out = df.groupBy(*[F.col(k) for k in keys]).agg(F.min_by(row, rank).alias("_row"))
    return _keep_schema(out.select("_row.*"), df)
