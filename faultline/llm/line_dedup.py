"""Removes passages that documents share, by windows of three lines.

Every three consecutive lines of a document form a window, so windows overlap.
A window found before, in a document with a smaller id or further up in the
same one, is a repeat, and the lines that repeats cover are removed together.
The content of a removed line always stays where it came first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import tables

WINDOW = 3


def _windows(lines: Column, length: int) -> Column:
    """Windows over the lines that aren't blank: two hashes and the numbers of their lines."""
    numbered = F.filter(
        F.transform(lines, lambda line, at: F.struct(at.alias("at"), line.alias("line"))),
        lambda x: F.trim(F.translate(x["line"], "\t\r\x0b\x0c", "    ")) != "",
    )

    def windows(full: Column) -> Column:
        def window(start: Column) -> Column:
            own = [full[start + i] for i in range(length)]
            return F.struct(
                F.xxhash64(*[x["line"] for x in own]).alias("h1"),
                F.xxhash64(F.lit(length), *[x["line"] for x in reversed(own)]).alias("h2"),
                F.array(*[x["at"] for x in own]).alias("covers"),
            )

        return F.when(F.size(full) >= length, F.transform(F.sequence(F.lit(0), F.size(full) - length), window))

    return tables.let(numbered, windows)


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """The documents without repeated passages of ``window`` lines or more.

    All columns stay, with the shorter text, and these follow: ``n_lines``
    (before) and ``removed_lines`` (their numbers from 0).  Lines end at a
    line feed; blank ones are passed over and never removed.  A null text
    stays null and has no lines.  Rows that are equal in id and text count as
    one document, so neither is a repeat of the other.
    """
    ids = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(text_col)).alias("text_hash"),
        F.split(F.col(text_col), "\n", -1).alias("lines"),
    )
    windows = ids.select(
        "id", "text_hash", F.explode(_windows(F.col("lines"), window)).alias("w")
    ).select("id", "text_hash", "w.*")
    place = F.struct("id", "text_hash", "covers")
    firsts = (
        windows.groupBy("h1", "h2")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(~F.col("first").eqNullSafe(F.col("last")))
        .drop("last")
    )
    repeats = (
        windows.join(firsts, ["h1", "h2"])
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash"))
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("covers")))).alias("_removed"))
    )
    lines = F.split(F.col(text_col), "\n", -1)
    size = F.greatest(F.size(lines), F.lit(0))
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), size - 1), F.col("_removed")), lambda at: F.col("_lines")[at]
    )
    return (
        docs.join(
            repeats,
            F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(F.col(text_col)) == F.col("_text_hash")),
            "left",
        )
        .withColumn("_lines", lines)
        .withColumn(text_col, F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0)))
        .withColumn("removed_lines", F.coalesce("_removed", F.array().cast("array<int>")))
        .drop("_id", "_text_hash", "_removed", "_lines")
    )


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place has already."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", F.size("removed_lines").alias("n_removed"), "removed_lines", "text")
