"""Join helpers for skewed keys and one-row aggregates.

One customer places a large share of all orders and one sku sits on a large
share of all order lines.  A plain shuffle join on such a key sends every row
of the hot key to one task.  ``salted_lookup`` spreads the fact side over
``buckets`` sub-keys chosen by a deterministic hash of fact columns (so a
retried task sees the same salt) and replicates the dimension rows once per
bucket; the dimension must be small per key (a lookup table), which is the
case for every use here.

Small tables (the fx calendar, the incident catalogue) carry no broadcast hint:
Spark knows their sizes and broadcasts them for as long as they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
DEFAULT_BUCKETS = 16


def salt_of(cols: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def salted_lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    spread_by: list[str],
    how: str = "left",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Join facts to a per-key-small dimension on ``key`` with a salted key.

    ``spread_by`` are fact columns hashed into the salt; they should vary
    within a hot key (an id of the fact row).  The result has the columns of
    ``facts`` followed by the non-key columns of ``dim``.
    """
    salted_facts = facts.withColumn(SALT, salt_of(spread_by, buckets))
    salted_dim = dim.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    joined = salted_facts.join(salted_dim, on=[key, SALT], how=how)
    return joined.drop(SALT)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` to all of the session's shuffle partitions.

    Spark joins small partitions by their bytes, and ids take up few: a task could
    get tens of millions of rows to sort.  Joins on the same keys keep this number.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of df.

    ``one_row`` must be a global aggregate (exactly one row); it is
    broadcast and joined on a constant key.
    """
    key = "_one"
    return (df.withColumn(key, F.lit(1))
              .join(F.broadcast(one_row.withColumn(key, F.lit(1))), on=key, how="inner")
              .drop(key))
