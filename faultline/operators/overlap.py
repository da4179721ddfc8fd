"""Row-set overlap (Jaccard) between tables, many comparisons in one shuffle.

Rows are compared as sets: floating and decimal cells are rounded to 2 dp
half to even, nulls are equal to nulls, and repeated rows collapse.
jaccard = |A and B| / |A or B|, and 0 when both are empty.  Tables whose
column names or order differ from the reference score 0 and report all of
their distinct rows as missing and extra.

``overlap_many`` compares many current tables with one reference in one
plan: every row carries the index of its source, the union is grouped by all
columns, and each distinct row counts how often each source holds it.
The reference is read once, not once per comparison, and the plan has no
branches, so no input is computed twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators.joins import attach

RESULT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("jaccard", T.DoubleType()),
    T.StructField("rows_current", T.LongType()),
    T.StructField("rows_reference", T.LongType()),
    T.StructField("missing", T.LongType()),
    T.StructField("extra", T.LongType()),
    T.StructField("error", T.StringType()),
])

_SRC = "_src"
_REF = -1


def normalised(df: DataFrame) -> DataFrame:
    """Round floating and decimal columns to 2 dp, half to even."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.bround(F.col(f.name), 2).alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            cols.append(F.bround(F.col(f.name).cast(T.DoubleType()), 2).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    return list(a.columns) == list(b.columns)


def _aligned(df: DataFrame, like: DataFrame) -> DataFrame:
    """Cast df's columns to like's types so a union lines cells up exactly."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields]
    )


def _matched(
    reference: DataFrame,
    currents: Sequence[tuple[str, DataFrame]],
    unchanged: Sequence[str] = (),
) -> DataFrame:
    ref = normalised(reference)
    tagged = None
    for i, (_, cur) in enumerate(currents):
        part = _aligned(normalised(cur), ref).withColumn(_SRC, F.lit(i))
        tagged = part if tagged is None else tagged.unionByName(part)
    return _compare(ref, tagged, [k for k, _ in currents], unchanged)


def _compare(
    ref: DataFrame, tagged: DataFrame | None, keys: Sequence[str], unchanged: Sequence[str]
) -> DataFrame:
    """Counts per current from the normalised reference and tagged currents.

    One lineage, no branches, so the tables being compared are computed
    once, and their rows are moved once: each distinct row has a count per
    source, of which there are few; it then emits one entry per current holding
    it, plus one for the reference, and the entries are summed per source.
    The per-source sums (at most one row per current) are gathered into a
    single row, which every result row reads its own and the reference's
    figures from.
    """
    spark = ref.sparkSession
    union = ref.withColumn(_SRC, F.lit(_REF))
    if tagged is not None:
        union = union.unionByName(tagged)
    cols = ref.columns
    src = F.col(_SRC)
    often = {f"_n{i}": i for i in range(_REF, len(keys))}
    rows = union.groupBy(*cols).agg(*[F.count(F.when(src == i, 1)).alias(n) for n, i in often.items()])
    counts = F.array(*[F.struct(F.lit(i).alias("i"), F.col(n).alias("cnt")) for n, i in often.items()])
    entries = rows.select(
        (F.col(f"_n{_REF}") > 0).alias("in_ref"), F.explode(F.filter(counts, lambda s: s["cnt"] > 0)).alias("s"))
    per_i = entries.groupBy(F.col("s.i").alias("i")).agg(
        F.count(F.when(F.col("in_ref"), 1)).alias("both"),
        F.count(F.when(~F.col("in_ref"), 1)).alias("extra"),
        F.sum("s.cnt").alias("rows"),
    )
    totals = per_i.agg(F.collect_list(F.struct("i", "both", "extra", "rows")).alias("_all"))
    names = spark.createDataFrame(
        [(i, k, False) for i, k in enumerate(keys)] + [(_REF, k, True) for k in unchanged],
        "i int, key string, same boolean")

    def entry(i: Column) -> Column:
        return F.try_element_at(F.filter(F.col("_all"), lambda x: x["i"] == i), F.lit(1))

    j = attach(names, totals)
    ref_e = entry(F.lit(_REF))
    own = entry(F.col("i"))
    distinct_ref = F.coalesce(ref_e["both"], F.lit(0))
    rows_reference = F.coalesce(ref_e["rows"], F.lit(0))
    both = F.when(F.col("same"), distinct_ref).otherwise(F.coalesce(own["both"], F.lit(0)))
    extra = F.when(F.col("same"), F.lit(0)).otherwise(F.coalesce(own["extra"], F.lit(0)))
    rows_current = F.when(F.col("same"), rows_reference).otherwise(F.coalesce(own["rows"], F.lit(0)))
    missing = distinct_ref - both
    union_n = both + extra + missing
    return j.select(
        "key", F.lit(True).alias("ok"),
        F.when(union_n > 0, both / union_n).otherwise(F.lit(0.0)).alias("jaccard"),
        rows_current.cast("bigint").alias("rows_current"),
        rows_reference.cast("bigint").alias("rows_reference"),
        missing.cast("bigint").alias("missing"),
        extra.cast("bigint").alias("extra"),
        F.lit(None).cast("string").alias("error"),
    )


def _mismatched(reference: DataFrame, key: str, current: DataFrame) -> DataFrame:
    """Column names or order differ: jaccard 0, every distinct row missing/extra."""
    ref = normalised(reference)
    cur = normalised(current)
    r = attach(ref.agg(F.count(F.lit(1)).alias("rn")),
               ref.distinct().agg(F.count(F.lit(1)).alias("rd")))
    c = attach(cur.agg(F.count(F.lit(1)).alias("cn")),
               cur.distinct().agg(F.count(F.lit(1)).alias("cd")))
    return attach(r, c).select(
        F.lit(key).alias("key"), F.lit(True).alias("ok"), F.lit(0.0).alias("jaccard"),
        F.col("cn").cast("bigint").alias("rows_current"),
        F.col("rn").cast("bigint").alias("rows_reference"),
        F.col("rd").cast("bigint").alias("missing"),
        F.col("cd").cast("bigint").alias("extra"),
        F.lit("column names or order differ").alias("error"),
    )


def error_rows(spark: SparkSession, keys_errors: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows for comparisons whose tables could not be read."""
    return spark.createDataFrame(
        [(k, False, 0.0, 0, 0, 0, 0, e) for k, e in keys_errors], RESULT
    )


def overlap_many(
    reference: DataFrame,
    currents: Sequence[tuple[str, DataFrame]],
    unchanged: Sequence[str] = (),
) -> DataFrame:
    """One result row per (key, current table) compared with reference.

    ``unchanged`` lists keys whose current table is known to equal the
    reference (built from the very same inputs); they get the reference's
    own figures without being computed again.
    """
    same = [(k, c) for k, c in currents if _same_columns(c, reference)]
    other = [(k, c) for k, c in currents if not _same_columns(c, reference)]
    parts = []
    if same or unchanged:
        parts.append(_matched(reference, same, unchanged))
    for k, c in other:
        parts.append(_mismatched(reference, k, c))
    if not parts:
        return error_rows(reference.sparkSession, [])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jaccard(current: DataFrame, reference: DataFrame) -> DataFrame:
    """Overlap of one table with its reference, as a one-row DataFrame."""
    return overlap_many(reference, [("current", current)]).drop("key")


def exact(col: Column | None = None) -> Column:
    """Whether a comparison row counts as an exact match."""
    ok = F.col("ok") if col is None else col
    return ok & (F.col("jaccard") >= 0.9999)
