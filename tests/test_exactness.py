"""Ratios are rounded once, and agents' statements can only read."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from conftest import ODD, TINY
from pyspark.sql import functions as F
from pyspark.sql.utils import ParseException

from faultline.functions.exact import rounded_ratio
from faultline.plans.inventory import run_sql
from faultline.plans.warehouse import dim_product_margin
from faultline.sources.tables import read_raw


def exact(num: Decimal, den: Decimal, digits: int, scale: int) -> float | None:
    with localcontext() as context:
        context.prec = 80
        return float((num * scale / den).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)) if den else None


def test_ratio_is_rounded_once(spark):
    pairs = [("0.42434999999", "1"), ("0.42435", "1"), ("-0.42435", "1"), ("1", "3"), ("2", "-3"), ("1", "800"), ("5", "0"), ("0", "7")]
    rows = [(Decimal(a), Decimal(b)) for a, b in pairs]
    frame = spark.createDataFrame(rows, "a decimal(28,12), b decimal(28,12)")
    for digits, scale in ((2, 100), (4, 1), (2, 1)):
        got = [r[0] for r in frame.select(rounded_ratio(F.col("a"), F.col("b"), digits, scale)).collect()]
        assert got == [exact(a, b, digits, scale) for a, b in rows]


def test_margin_just_below_a_half_is_rounded_down(spark):
    rows = dim_product_margin(read_raw(spark, ODD)).where("sku = 'SKU-00000291'").collect()
    assert [r.margin_pct for r in rows] == [42.43]


def test_agents_can_only_read(spark, tmp_path):
    raw = read_raw(spark, TINY)
    assert run_sql(spark, raw, "WITH x AS (SELECT 1 AS a) SELECT a FROM x -- one row").collect()[0].a == 1
    target = tmp_path / "out"
    for text in (
        f"INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT 1",
        f"CREATE TABLE t USING parquet LOCATION '{target}' AS SELECT 1",
        "DROP VIEW raw_products",
    ):
        with pytest.raises(ParseException):
            run_sql(spark, raw, text)
    assert not target.exists()
