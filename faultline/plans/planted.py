"""What incidents do to the marts, worked out order by order.

A row holds all headers and lines of one order, so an order is moved between
machines once for all incidents.  Its states before and after each incident that
touches it are made in place, and only sums per day, sku and month leave the row.
The marts follow from these sums (``faultline.plans.revision``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions import exact as X
from faultline.plans import incidents as I
from faultline.plans import warehouse as W
from faultline.plans.revision import ATTEMPT, Damaged, overlaps, revised_marts, two_states
from faultline.sources.storage import persist_tables, write_table

Tables = dict[str, DataFrame]

HEADER = ["order_ts", "status", "currency", "ship_country", "source_system"]
STATE = ["order_date", "status", "currency", "ship_country", "source_system", "rate"]
LINE = ["item_id", "sku", "quantity", "unit_price", "discount_pct"]
# The tables whose rows are followed through incidents, and by which columns; None stands for all.
TRACED = {"order_headers": ["order_id", *HEADER], "shipments": None, "products": None}
# How often a header comes; few digits, so that its product with a sum keeps all decimals.
TIMES = "decimal(7,0)"


class Planted:
    """Incidents planted in a clean warehouse, with each order in one row.

    Incidents have numbers from 1 on, and 0 is the clean warehouse.
    """

    def __init__(self, spark: SparkSession, clean: Tables, incidents: list[str], folder: str):
        self.spark, self.clean, self.names, self.folder = spark, clean, incidents, folder
        self.number = {name: i for i, name in enumerate(incidents, 1)}
        self.lines = {name: damage for name, damage in I.LINE_DAMAGE.items() if name in self.number}
        # Every rule is applied once here, since plans are made in the memory of Spark's driver.
        self.hurt = {name: I.INJECTORS[name](clean) for name in incidents}
        self.traced = self._traced()
        self.orders = self._stored("orders", self._orders())

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return self.spark.read.parquet(write_table(df, self.folder, name))

    def _traced(self) -> dict[str, Tables]:
        """Tables after each incident that changes any of TRACED, where each row keeps the one it was (``was``)."""
        tagged = self.clean | {
            table: self.clean[table].withColumn("was", F.struct(*self._columns(table))) for table in TRACED}
        return {name: I.INJECTORS[name](tagged) for name, own in self.hurt.items() if own.keys() & TRACED.keys()}

    def _columns(self, table: str) -> list[str]:
        return TRACED[table] or self.clean[table].columns

    def _changed(self, table: str) -> DataFrame | None:
        """The rows that incidents wrote anew, each with the row it was (``was``) and the incident's number (``task``)."""
        columns = self._columns(table)
        found = [
            own[table].where(~F.struct(*columns).eqNullSafe(F.col("was"))).select(
                F.lit(self.number[name]).alias("task"), "was", *columns)
            for name, own in self.traced.items() if table in own
        ]
        return reduce(DataFrame.unionByName, found) if found else None

    def _rates(self) -> tuple[DataFrame, list[int]]:
        """Per currency and day the clean rate, and the rate after each incident that damages rates."""
        hurt = {self.number[name]: own for name, own in self.hurt.items() if "fx_rates" in own}
        loaded = reduce(DataFrame.unionByName, [
            W.stg_fx(own).withColumn("task", F.lit(i)) for i, own in {0: self.clean, **hurt}.items()])
        rate = X.dec("rate_to_usd", X.RATE)
        table = loaded.groupBy("currency", F.col("rate_date").alias("order_date")).agg(
            *[F.max(F.when(F.col("task") == i, rate)).alias(f"rate_{i}") for i in (0, *hurt)])
        return self._stored("rates", table), list(hurt)

    def _headers(self) -> DataFrame:
        """The headers of the clean orders, and by how many rows (``n``) each incident changes them.

        An order that an incident loads again under another id stays with the one
        it copies, under the incident's negative number.  A header that comes 0
        times marks an order whose lines are damaged.
        """
        marks = [F.when(damage.orders(), F.struct(F.lit(self.number[name]).alias("task"), F.lit(0).alias("n")))
                 for name, damage in self.lines.items()]
        own = F.array_compact(F.array(F.struct(F.lit(0).alias("task"), F.lit(1).alias("n")), *marks))
        headers = self.clean["order_headers"].select("order_id", *HEADER, F.explode(own).alias("m")).select(
            "order_id", "m.*", *HEADER)
        changed = self._changed("order_headers")
        if changed is not None:
            same = F.col("order_id") == F.col("was.order_id")
            row = lambda n, of: F.struct(F.lit(n).alias("n"), *[F.col(of + c).alias(c) for c in HEADER])
            headers = headers.unionByName(changed.select(
                F.col("was.order_id").alias("order_id"), F.when(same, F.col("task")).otherwise(-F.col("task")).alias("task"),
                F.explode(F.when(same, F.array(row(-1, "was."), row(1, ""))).otherwise(F.array(row(1, "")))).alias("m"),
            ).select("order_id", "task", "m.*"))
        rates, hurt = self._rates()
        found = headers.withColumn("order_date", F.to_date("order_ts")).join(rates, ["currency", "order_date"], "left")
        counts = F.coalesce(F.col("status") != "cancelled", F.lit(False))
        entry = lambda task, n, rate: F.struct(
            task.alias("task"), n.alias("n"), F.when(counts, F.col(rate)).alias("rate"))
        entries = [F.array(entry(F.col("task"), F.col("n"), "rate_0"))]
        for i in hurt:
            moved = (F.col("task") == 0) & ~F.col("rate_0").eqNullSafe(F.col(f"rate_{i}"))
            entries.append(F.when(moved, F.array(
                entry(F.lit(i), F.lit(-1), "rate_0"), entry(F.lit(i), F.lit(1), f"rate_{i}"))).otherwise(F.array()))
        return found.withColumn("e", F.explode(F.concat(*entries))).select(
            "order_id", F.struct("e.task", "e.n", *[f"e.{c}" if c == "rate" else c for c in STATE]).alias("header"))

    def _orders(self) -> DataFrame:
        headers = self._headers()
        lines = self.clean["order_lines"].select("order_id", F.struct(*LINE).alias("line"))
        return headers.unionByName(lines, allowMissingColumns=True).repartition("order_id").groupBy("order_id").agg(
            F.collect_list("header").alias("headers"), F.collect_list("line").alias("lines"))

    def damaged_lines(self, incident_id: str) -> DataFrame:
        """The whole table of order lines after an incident."""
        hit = F.exists("headers", lambda h: h["task"] == self.number[incident_id])
        flagged = self.orders.select("order_id", hit.alias("hit"), F.inline("lines"))
        return I.damaged_lines(flagged.select(*self.clean["order_lines"].columns, "hit"), incident_id)

    def _lines_after(self) -> Column:
        """The lines of an order after the incident ``task``; new orders have the lines of those they copy."""
        after = F.col("lines")
        for name, damage in self.lines.items():
            if damage.values is None:
                changed = F.filter("lines", lambda _: F.lit(False))
            elif "order_id" in damage.values(F.col):
                continue
            else:
                changed = F.transform("lines", _rewritten(damage))
                changed = F.concat("lines", changed) if damage.copies else changed
            after = F.when(F.col("task") == self.number[name], changed).otherwise(after)
        return after

    def sums(self) -> DataFrame:
        """What orders add up to per incident, before (``after`` 0) and after it, for those that it changed.

        Rows with ``of_lines`` are per sku and month, others per order day.  The
        clean warehouse is number 0.
        """
        task = F.col("task")
        each = self.orders.select("headers", "lines", F.explode(
            F.array_distinct(F.transform("headers", lambda h: h["task"]))).alias("task"))
        each = each.select(
            "task",
            _state(F.filter("headers", lambda h: (task > 0) & (h["task"] == 0))).alias("h0"),
            _state(F.filter("headers", lambda h: (h["task"] == task) | ((task > 0) & (h["task"] == 0)))).alias("h1"),
            _amounts(F.col("lines")).alias("l0"), _amounts(self._lines_after()).alias("l1"),
        )
        each = each.where(~((F.col("h0") == F.col("h1")) & (F.col("l0") == F.col("l1"))))
        each = each.select("task", "l0", "l1", *[_revenue(F.col(f"h{i}"), F.col(f"l{i}")).alias(f"r{i}") for i in (0, 1)])
        # Lines count anew if they, or the months or rates of their order, are other ones.
        weight = lambda rows: F.transform(rows, lambda h: F.struct(
            F.trunc(h["order_date"], "month"), _sign(h) * h["rate"], h["n"]))
        moved = ~((F.col("l0") == F.col("l1")) & (weight("r0") == weight("r1")))
        known = F.transform("r0", _mart_row)
        seen = F.transform("r1", lambda h: h.withField("known", F.array_contains(known, _mart_row(h))))
        before = F.transform("r0", lambda h: h.withField("known", F.lit(True)))
        none = F.filter("l0", lambda _: F.lit(False))
        state = lambda after, rows, lines: F.struct(
            F.lit(after).alias("after"), rows.alias("rows"), F.when(moved, F.col(lines)).otherwise(none).alias("lines"))
        each = each.select(F.abs("task").alias("task"), F.explode(F.array(state(0, before, "l0"), state(1, seen, "l1"))).alias("s"))
        times = lambda h: F.when(h["usd"].isNotNull(), h["n"]).otherwise(0)
        each = each.select(
            "task", "s.*", F.aggregate("s.rows", F.lit(0), lambda a, h: a + times(h)).alias("nr"),
            F.aggregate("s.rows", F.lit(0).cast(W.DAY_REVENUE), lambda a, h: (
                a + F.coalesce(h["usd"], F.lit(0)) * h["n"].cast(TIMES)).cast(W.DAY_REVENUE)).alias("rsum"),
        ).where("nr > 0")
        each = each.select("task", "after", "nr", "rsum", "lines", F.explode("rows").alias("h"))
        # One row for the header itself, and one for each line.
        each = each.select("task", "after", "nr", "rsum", "h", F.explode(F.concat(
            F.array(F.lit(None).cast(each.schema["lines"].dataType.elementType)), "lines")).alias("l"))
        h, of_lines, n = F.col("h"), F.col("l").isNotNull(), times(F.col("h"))
        usd = F.when(of_lines, (F.col("l.amount") * _sign(h)).cast(X.LINE) * h["rate"]).otherwise(h["usd"]).cast(X.REVENUE)
        pairs = F.col("nr") * h["n"].cast("long")
        return each.groupBy(
            "task", "after", of_lines.alias("of_lines"), F.col("l.sku").alias("sku"),
            F.when(of_lines, F.trunc(h["order_date"], "month")).otherwise(h["order_date"]).alias("date"),
        ).agg(
            F.sum(n).alias("n"), F.sum(n * F.col("l.quantity")).alias("units"),
            F.sum(usd * n.cast(TIMES)).cast(X.REVENUE).alias("rev"), F.sum(pairs).alias("pairs"),
            F.sum(pairs * F.col("l.quantity")).alias("pair_units"),
            F.sum(F.when(~of_lines, F.col("rsum") * h["n"].cast(TIMES))).cast(W.DAY_REVENUE).alias("pair_rev"),
            F.count(F.when(~of_lines & h["usd"].isNotNull(), 1)).alias("mart_rows"),
            F.count(F.when(~of_lines & h["usd"].isNotNull() & h["known"], 1)).alias("known_rows"),
        )

    def _named(self, df: DataFrame) -> DataFrame:
        """The frame with the names of its incidents instead of their numbers."""
        name = F.get(F.array(*map(F.lit, ["", *self.names])), F.col("task"))
        return df.select(*[name.alias(c) for c in ATTEMPT], *[c for c in df.columns if c != "task"])

    def _shipments(self) -> DataFrame:
        """Changed shipments before and after each incident."""
        columns = self.clean["shipments"].columns
        changed = self._changed("shipments")
        if changed is None:
            return self._named(self.clean["shipments"].where(F.lit(False)).select(F.lit(0).alias("task"), F.lit(0).alias("after"), "*"))
        old = changed.where(F.col("shipment_id") == F.col("was.shipment_id")).select("task", "was.*")
        return self._named(two_states(old, changed.select("task", *columns)))

    def overlaps(self) -> DataFrame:
        """Overlap of every mart with the clean one after each incident, as ``revision.revised_overlaps`` gives it."""
        by = (*ATTEMPT, "after")
        first = persist_tables(self.spark, {
            "sums": self._named(self.sums()),
            "carriers": W.carrier_sums({"shipments": self._shipments()}, by),
            "clean-carriers": W.carrier_sums(self.clean),
        }, self.folder)
        sums = first["sums"]
        parts = {kind: df.where("attempt_id != ''") for kind, df in _by_kind(sums).items()} | {"carrier": first["carriers"]}
        whole = {kind: df.where("attempt_id = '' and after = 1").drop(*by) for kind, df in _by_kind(sums).items()}
        whole["carrier"] = first["clean-carriers"]
        marts = persist_tables(self.spark, {
            "fct_daily_revenue": W.daily_rows(whole["day"]),
            "dim_product_margin": W.margin_rows(whole["sku"], self.clean),
            "fct_shipment_performance": W.carrier_rows(whole["carrier"]),
            "mart_monthly_margin": W.month_rows(whole["month"], W.month_cogs(whole["sku_month"], self.clean)),
        }, f"{self.folder}/clean")
        whole = {kind: df.withColumn("version", F.lit("")) for kind, df in whole.items()}

        start = Damaged(self.clean, {})
        end = Damaged(self.clean, {name: {"products": own["products"]} for name, own in self.hurt.items() if "products" in own})
        changed = self._changed("products")
        skus = self._named((self.clean["products"].where(F.lit(False)).withColumn("task", F.lit(0)) if changed is None else changed)
                           .select("task", "sku")).distinct()
        products_of = lambda sold: two_states(start.rows("products", sold, ["sku"]), end.rows("products", sold, ["sku"]))
        grown, sizes = revised_marts(self.spark, whole, parts, marts, start, skus, products_of, self.folder)

        # The old rows of a changed order are in the clean mart, and a new row can only be there if it is one of them.
        rows, known, old = F.col("mart_rows"), F.col("known_rows"), F.col("after") == 0
        mart = F.lit("fct_order_revenue").alias("mart")
        revenue = sums.where("attempt_id != '' and not of_lines").groupBy("attempt_id").agg(
            F.sum(F.when(old, -rows).otherwise(rows)).alias("more"), F.sum(F.when(old, -rows).otherwise(known)).alias("more_hits"))
        size = sums.where("attempt_id = '' and not of_lines").agg(F.coalesce(F.sum(rows), F.lit(0)).alias("size"))
        return overlaps(self.spark, self.names, grown.unionByName(revenue.select("*", mart)),
                        sizes.unionByName(size.select("*", mart)), self.folder)


def _rewritten(damage: I.LineDamage) -> Callable[[Column], Column]:
    def line(x: Column) -> Column:
        values = damage.values(lambda column: x[column])
        return F.struct(*[values.get(c, x[c]).alias(c) for c in LINE])
    return line


def _state(headers: Column) -> Column:
    """The distinct headers among some changes that are left, with how often each comes."""
    row = lambda h: F.struct(*[h[c].alias(c) for c in STATE])
    often = lambda k: F.aggregate(headers, F.lit(0), lambda a, h: a + F.when(row(h).eqNullSafe(k), h["n"]).otherwise(0))
    counted = F.transform(F.array_distinct(F.transform(headers, row)), lambda k: k.withField("n", often(k)))
    return F.array_sort(F.filter(counted, lambda h: h["n"] > 0))


def _amounts(lines: Column) -> Column:
    args = lambda x: (x["quantity"], x["unit_price"], x["discount_pct"])
    return F.transform(lines, lambda x: F.struct(
        x["sku"].alias("sku"), x["quantity"].alias("quantity"),
        X.line_amount(*args(x)).alias("amount"), X.line_amount_micros(*args(x)).alias("micros")))


def _sign(header: Column) -> Column:
    return F.when(header["status"] == "refunded", F.lit(-1)).otherwise(F.lit(1))


def _revenue(headers: Column, lines: Column) -> Column:
    """The headers with their revenue, which is null if the order counts for none."""
    total = F.when(F.size(lines) > 0, F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a + F.coalesce(x["micros"], F.lit(0))))
    local = lambda h: (X.from_micros(total, X.ORDER_SUM) * _sign(h)).cast(X.ORDER_SUM)
    return F.transform(headers, lambda h: h.withField("local", local(h)).withField(
        "usd", F.round(local(h) * h["rate"], 2).cast(W.DAY_REVENUE)))


def _mart_row(header: Column) -> Column:
    """What tells an order's rows of fct_order_revenue apart; null without revenue."""
    cents = lambda c: F.bround(X.to_double(header[c]), 2).alias(c)
    return F.when(header["usd"].isNotNull(), F.struct(*[header[c].alias(c) for c in STATE if c != "rate"], cents("local"), cents("usd")))


def _by_kind(sums: DataFrame) -> Tables:
    """The sums in the form of the warehouse's own (``warehouse.daily_sums`` and so on)."""
    by, month = [*ATTEMPT, "after"], F.trunc("date", "month").alias("month")
    days, lines = sums.where("not of_lines"), sums.where("of_lines")
    return {
        "day": days.where("n > 0").select(*by, F.col("date").alias("order_date"), "n", F.col("rev").cast(W.DAY_REVENUE).alias("rev")),
        "month": days.groupBy(*by, month).agg(F.sum("pairs").alias("n"), F.sum("pair_rev").cast(W.DAY_REVENUE).alias("rev")),
        "sku": lines.groupBy(*by, "sku").agg(
            F.sum("n").alias("n"), F.sum("units").alias("units"), F.sum("rev").cast(X.REVENUE).alias("rev")).where("n > 0"),
        "sku_month": lines.select(*by, "sku", month, F.col("pairs").alias("n"), F.col("pair_units").alias("wq")),
    }
