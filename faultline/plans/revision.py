"""Marts of a warehouse after a part of it has changed, from exact sums of the rest.

Many changed warehouses are handled in one plan, and none gets tables of its own.
The orders, skus and carriers that a change touches are built twice, as they
were and as they became; the difference is taken from, or added to, the exact
sums of the warehouse that the change started from.  Only mart rows that follow
from a changed sum are compared with the clean marts.

In all frames here attempt_id names the changed warehouse and task_id the one it
started from.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import exact as X
from faultline.names import MART_NAMES
from faultline.operators.overlap import normalised
from faultline.plans import warehouse as W
from faultline.sources.storage import persist_tables

Tables = dict[str, DataFrame]

# Rows of a changed warehouse are told apart by these: after is 0 before its changes and 1 after them.
BY = ("attempt_id", "after")
ATTEMPT = ["attempt_id", "task_id"]

# The exact sums that marts follow from, with the tables they are made of and their groups.
ORDER_TABLES = ("order_headers", "order_lines", "fx_rates")
SUMS = {
    "day": (W.daily_sums, ORDER_TABLES, ["order_date"]),
    "sku": (W.sku_sums, ORDER_TABLES, ["sku"]),
    "month": (W.month_sums, ORDER_TABLES, ["month"]),
    "sku_month": (W.sku_month_sums, ORDER_TABLES, ["sku", "month"]),
    "carrier": (W.carrier_sums, ("shipments",), ["carrier"]),
}

SRC = "_src"


class Damaged:
    """The warehouses that incidents damaged, without a copy of the tables they left alone.

    ``parts`` holds the sums of what the incidents touched, from ``touched_sums``.
    """

    def __init__(self, clean: Tables, hurt: dict[str, Tables], parts: Tables | None = None):
        self._clean, self._hurt, self._parts = clean, hurt, parts or {}

    def version(self, *tables: str) -> Column:
        """Names the state of the tables that a row's task starts from; empty if it is the clean one."""
        changed = self._changed(tables)
        return F.when(F.col("task_id").isin(*changed), F.col("task_id")).otherwise("") if changed else F.lit("")

    def rows(self, table: str, wanted: DataFrame, on: list[str], **derived: Column) -> DataFrame:
        """For each attempt in ``wanted``, the rows of its damaged table with its values of ``on``.

        ``on`` may name columns that are ``derived`` from those of the table.
        """
        parts = [self._clean[table].withColumn("version", F.lit(""))] + [
            own[table].withColumn("version", F.lit(task)) for task, own in self._hurt.items() if table in own
        ]
        found = reduce(DataFrame.unionByName, parts).withColumns(derived).join(
            wanted.withColumn("version", self.version(table)), ["version", *on]
        )
        return found.select(*ATTEMPT, *self._clean[table].columns)

    def _changed(self, tables: tuple[str, ...]) -> list[str]:
        return [task for task, own in self._hurt.items() if own.keys() & set(tables)]

    def table(self, name: str, tables: tuple[str, ...]) -> DataFrame:
        """A whole table for each version of ``tables``."""
        own = self._clean[name].withColumn("version", F.lit(""))
        return reduce(DataFrame.unionByName, [own] + [
            self._hurt[task].get(name, self._clean[name]).withColumn("version", F.lit(task)) for task in self._changed(tables)
        ])

    def versions(self, df: DataFrame, of: tuple[str, ...], tables: tuple[str, ...]) -> DataFrame:
        """What is given for each version of some tables, for each version of more tables."""
        more = [task for task in self._changed(tables) if task not in self._changed(of)]
        clean = df.where("version = ''")
        return reduce(DataFrame.unionByName, [df] + [clean.withColumn("version", F.lit(task)) for task in more])

    def sums(self, kind: str) -> DataFrame:
        """The sums of a kind for each version of its tables: the clean ones, and what each incident made of them."""
        build, tables, keys = SUMS[kind]
        tasks = self._changed(tables)
        versions = F.explode(F.array(*map(F.lit, ["", *tasks])))
        clean = build(self._clean).withColumn("version", versions)
        if not tasks:
            return clean
        change = _change(self._parts[kind], keys).withColumnRenamed("attempt_id", "version").drop("task_id", "after")
        return _total(clean.unionByName(change), ["version", *keys])


def two_states(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("after", F.lit(0)).unionByName(after.withColumn("after", F.lit(1)))


def _change(parts: DataFrame, keys: list[str]) -> DataFrame:
    """What to add to a whole group: less its touched part as it was, and that part as it is."""
    sums = [f for f in parts.schema.fields if f.name not in (*ATTEMPT, "after", *keys)]
    signed = [F.when(F.col("after") == 1, F.col(f.name)).otherwise(-F.col(f.name)).cast(f.dataType).alias(f.name) for f in sums]
    return parts.select(*ATTEMPT, F.lit(1).alias("after"), *keys, *signed)


def _total(sums: DataFrame, by: list[str]) -> DataFrame:
    """Exact sums added up; groups of which nothing is left go."""
    measures = [f for f in sums.schema.fields if f.name not in by]
    return sums.groupBy(*by).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures]).where("n > 0")


def _revised(
    kind: str, parts: DataFrame, damaged: Damaged, whole: DataFrame, more: DataFrame | None = None
) -> DataFrame:
    """The sums of each touched group before and after, from those of the damaged warehouse.

    ``parts`` holds the sums of the touched rows alone; ``more`` names further
    groups, by attempt and the first column of their key.
    """
    _, tables, keys = SUMS[kind]
    groups = parts.select(*ATTEMPT, keys[0])
    groups = (groups if more is None else groups.unionByName(more)).distinct()
    start = whole.join(groups.withColumn("version", damaged.version(*tables)), ["version", keys[0]])
    measures = [c for c in parts.columns if c not in (*ATTEMPT, "after", *keys)]
    start = start.select(*ATTEMPT, F.explode(F.array(F.lit(0), F.lit(1))).alias("after"), *keys, *measures)
    return _total(start.unionByName(_change(parts, keys)), [*ATTEMPT, "after", *keys])


def _revised_months(parts: DataFrame, damaged: Damaged, whole: DataFrame, skus: DataFrame) -> DataFrame:
    """What costs follow from, per sku and month: units before and after each change.

    All that was sold counts for the changed products, ``skus``.  Of other skus only
    the touched part does, since the rest costs the same before and after.
    """
    _, tables, keys = SUMS["sku_month"]
    skus = skus.distinct()
    rest = whole.join(skus.withColumn("version", damaged.version(*tables)), ["version", "sku"]).select(*ATTEMPT, *keys, "n", "wq")
    touched = _change(parts.where("after = 0").join(skus, [*ATTEMPT, "sku"], "left_semi"), keys).drop("after")
    sides = F.explode(F.array(F.lit(0), F.lit(1))).alias("after")
    rest = rest.unionByName(touched).select(*ATTEMPT, sides, *keys, "n", "wq")
    return _total(parts.unionByName(rest), [*ATTEMPT, "after", *keys])


def _matches(mart: str, rows: DataFrame, clean: DataFrame) -> DataFrame:
    """Per attempt by how many the mart's distinct rows, and those also in the clean mart, have grown."""
    columns = clean.columns
    own = normalised(rows.select(*BY, *columns)).distinct()
    known = normalised(clean).distinct().select(F.struct(*columns).alias("row"), F.lit(1).alias("hit"))
    sign = F.col("after") * 2 - 1
    return own.select(*BY, F.struct(*columns).alias("row")).join(known, "row", "left").groupBy("attempt_id").agg(
        F.sum(sign).alias("more"), F.coalesce(F.sum(sign * F.col("hit")), F.lit(0)).alias("more_hits")
    ).withColumn("mart", F.lit(mart))


def _month_rows(
    spark: SparkSession, sums: Tables, whole: Tables, products: Tables, damaged: Damaged, folder: str
) -> DataFrame:
    """Monthly margins before and after, for months with orders or skus that were touched.

    A month's cost of goods is that of the damaged warehouse, less the cost of
    touched skus as it was, and their cost as it is.
    """
    names = ("products", *ORDER_TABLES)
    costs = persist_tables(spark, {
        "touched-costs": W.month_cogs(sums["sku_month"], products, (*BY, "task_id")),
        "damaged-costs": W.month_cogs(damaged.versions(whole["sku_month"], ORDER_TABLES, names),
                                      {"products": damaged.table("products", names)}, ("version",)),
    }, folder)
    touched = costs["touched-costs"]
    months = sums["month"].select(*ATTEMPT, "month").unionByName(touched.select(*ATTEMPT, "month")).distinct()
    sides = F.explode(F.array(F.lit(0), F.lit(1))).alias("after")
    sign = F.when(F.col("after") == 1, 1).otherwise(-1)
    cogs = (
        months.withColumn("version", damaged.version(*names)).join(costs["damaged-costs"], ["version", "month"])
        .select("attempt_id", sides, "month", "n", "cogs")
        .unionByName(touched.select(
            "attempt_id", F.lit(1).alias("after"), "month", (F.col("n") * sign).alias("n"),
            (F.col("cogs") * sign).cast(X.COGS).alias("cogs"),
        ))
        .groupBy(*BY, "month").agg(F.sum("n").alias("n"), F.sum("cogs").cast(X.COGS).alias("cogs")).where("n > 0")
    )
    # Months whose costs alone have changed keep their revenue.
    same = (
        months.join(sums["month"], [*ATTEMPT, "month"], "left_anti")
        .withColumn("version", damaged.version(*ORDER_TABLES)).join(whole["month"], ["version", "month"])
        .select("attempt_id", sides, "month", "n", "rev")
    )
    return W.month_rows(sums["month"].drop("task_id").unionByName(same), cogs, BY)


def moved_rates(rates: DataFrame, changed: DataFrame) -> DataFrame:
    """The currencies and days of changed rates whose largest rate is another one afterwards."""
    day = F.to_date("rate_date").alias("day")
    best = lambda after: F.max(F.when(F.col("after") == after, F.col("rate_to_usd")))
    return (
        rates.withColumn("day", day).join(changed.select(*ATTEMPT, "currency", day).distinct(), [*ATTEMPT, "currency", "day"])
        .groupBy(*ATTEMPT, "currency", "day").agg(best(0).alias("was"), best(1).alias("became"))
        .where("not was <=> became").drop("was", "became")
    )


def grown_marts(
    spark: SparkSession, clean: Tables, start: Damaged, states: Tables, skus: DataFrame,
    products_of: Callable[[DataFrame], DataFrame], folder: str,
) -> tuple[DataFrame, DataFrame]:
    """By how many rows each changed warehouse's marts have grown, and the size of each clean mart.

    ``states`` holds the touched rows before and after, ``skus`` the changed
    products, and ``products_of`` gives the products of some skus before and after.
    """
    first = persist_tables(spark, {
        **{f"whole-{kind}": start.sums(kind) for kind in SUMS},
        **{f"parts-{kind}": df for kind, df in _sums_of(states).items()},
        **{f"clean-{name}": df for name, df in W.build_marts(clean).items()},
    }, folder)
    marts = {name: first[f"clean-{name}"] for name in MART_NAMES}
    return revised_marts(
        spark, {kind: first[f"whole-{kind}"] for kind in SUMS}, {kind: first[f"parts-{kind}"] for kind in SUMS}, marts,
        start, skus, products_of, folder, {"fct_order_revenue": W.fct_order_revenue(states, BY)})


def revised_marts(
    spark: SparkSession, whole: Tables, parts: Tables, marts: Tables, start: Damaged, skus: DataFrame,
    products_of: Callable[[DataFrame], DataFrame], folder: str, rows: Tables | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``grown_marts`` for the marts that follow from sums, and for those with ``rows``.

    ``whole`` holds the sums of the warehouses that the changes started from, and
    ``parts`` those of the touched rows before and after.
    """
    sums = persist_tables(spark, {
        kind: _revised_months(parts[kind], start, whole[kind], skus) if kind == "sku_month"
        else _revised(kind, parts[kind], start, whole[kind], skus if kind == "sku" else None) for kind in SUMS
    }, folder)
    sold = sums["sku"].select(*ATTEMPT, "sku").unionByName(sums["sku_month"].select(*ATTEMPT, "sku")).distinct()
    products = persist_tables(spark, {"products": products_of(sold)}, folder)
    rows = (rows or {}) | {
        "fct_daily_revenue": W.daily_rows(sums["day"], BY),
        "dim_product_margin": W.margin_rows(sums["sku"].drop("task_id"), products, BY),
        "fct_shipment_performance": W.carrier_rows(sums["carrier"], BY),
        "mart_monthly_margin": _month_rows(spark, sums, whole, products, start, folder),
    }
    grown = persist_tables(spark, {f"grown-{m}": _matches(m, rows[m], marts[m]) for m in rows}, folder)
    sizes = reduce(DataFrame.unionByName, [
        normalised(marts[m]).distinct().agg(F.count(F.lit(1)).alias("size")).withColumn("mart", F.lit(m)) for m in rows
    ])
    return reduce(DataFrame.unionByName, grown.values()), sizes


def overlap(both: Column, extra: Column) -> Column:
    """Overlap with a clean mart of ``size`` rows, of which ``both`` are shared."""
    return F.when(F.col("size") + extra > 0, both / (F.col("size") + extra)).otherwise(0.0)


def _changed_rows(clean: Tables, changed: dict[str, Tables], table: str) -> DataFrame:
    """The rows that each changed warehouse holds more or less often than the clean one, once each."""
    own = [name for name, tables in changed.items() if table in tables]
    if not own:
        return clean[table].where(F.lit(False)).select(*[F.lit("").alias(c) for c in ATTEMPT], "*")
    held = reduce(DataFrame.unionByName, [
        df.withColumn(SRC, F.lit(i)) for i, df in enumerate([clean[table], *(changed[name][table] for name in own)])
    ]).groupBy(*clean[table].columns).agg(*[F.count(F.when(F.col(SRC) == i, 1)).alias(f"n{i}") for i in range(len(own) + 1)])
    differing = [F.when(F.col(f"n{i}") != F.col("n0"), F.lit(name)) for i, name in enumerate(own, 1)]
    return held.select(F.explode(F.array_compact(F.array(*differing))).alias("attempt_id"), *clean[table].columns).withColumn(
        "task_id", F.col("attempt_id"))


def _touched(spark: SparkSession, clean: Tables, changed: dict[str, Tables], folder: str) -> tuple[Tables, Tables]:
    """What differs between each changed warehouse and the clean one.

    Returns the differing rows of each table, and the touched orders and
    shipments in both states with all that they consist of.
    """
    start, end = Damaged(clean, {}), Damaged(clean, changed)

    def both(table: str, wanted: DataFrame, on: list[str]) -> DataFrame:
        return two_states(start.rows(table, wanted, on), end.rows(table, wanted, on))

    rows = {t: _changed_rows(clean, changed, t) for t in (*ORDER_TABLES, "shipments", "products")}
    rows = persist_tables(spark, rows, f"{folder}/changed")
    names = reduce(DataFrame.unionByName, [rows[t].select(*ATTEMPT) for t in ORDER_TABLES]).distinct()
    rates = persist_tables(spark, {"fx_rates": both("fx_rates", names, [])}, f"{folder}/states")
    moved = moved_rates(rates["fx_rates"], rows["fx_rates"])
    orders = persist_tables(spark, {"touched": reduce(DataFrame.unionByName, [df.select(*ATTEMPT, "order_id") for df in (
        rows["order_headers"], rows["order_lines"],
        start.rows("order_headers", moved, ["currency", "day"], day=F.to_date("order_ts")),
    )]).distinct()}, folder)["touched"]
    states = rates | persist_tables(spark, {
        "order_headers": both("order_headers", orders, ["order_id"]),
        "order_lines": both("order_lines", orders, ["order_id"]),
        "shipments": both("shipments", rows["shipments"].select(*ATTEMPT, "shipment_id").distinct(), ["shipment_id"]),
    }, f"{folder}/states")
    return rows, states


def _sums_of(states: Tables) -> Tables:
    return {kind: build(states, by=(*BY, "task_id")) for kind, (build, _, _) in SUMS.items()}


def touched_sums(spark: SparkSession, clean: Tables, hurt: dict[str, Tables], folder: str) -> Tables:
    """The sums of what each incident touched, before and after it."""
    _, states = _touched(spark, clean, hurt, folder)
    return persist_tables(spark, _sums_of(states), f"{folder}/sums")


def revised_overlaps(spark: SparkSession, clean: Tables, changed: dict[str, Tables], folder: str) -> DataFrame:
    """Overlap of every mart with the clean one, for each of many changed warehouses.

    ``changed`` holds the tables that each warehouse does not share with the
    clean one.  Returns key, mart, jaccard, and the distinct rows missing and
    extra; intermediate results are written to ``folder``.
    """
    start, end = Damaged(clean, {}), Damaged(clean, changed)
    rows, states = _touched(spark, clean, changed, folder)
    skus = rows["products"].select(*ATTEMPT, "sku").distinct()

    def products_of(sold: DataFrame) -> DataFrame:
        return two_states(start.rows("products", sold, ["sku"]), end.rows("products", sold, ["sku"]))

    grown, sizes = grown_marts(spark, clean, start, states, skus, products_of, folder)
    return overlaps(spark, list(changed), grown, sizes, folder)


def overlaps(spark: SparkSession, names: list[str], grown: DataFrame, sizes: DataFrame, folder: str) -> DataFrame:
    """The overlaps of warehouses that started from the clean one, by how many rows their marts have grown."""
    keys = spark.createDataFrame([(name, mart) for name in names for mart in MART_NAMES], "attempt_id string, mart string")
    more, hits = (F.coalesce(c, F.lit(0)) for c in ("more", "more_hits"))
    return persist_tables(spark, {"overlaps": keys.join(sizes, "mart").join(grown, ["attempt_id", "mart"], "left").select(
        F.col("attempt_id").alias("key"), "mart", overlap(F.col("size") + hits, more - hits).alias("jaccard"),
        (-hits).alias("missing"), (more - hits).alias("extra"),
    )}, folder)["overlaps"]
