"""Prepares a corpus of documents for training, stage by stage.

``run(spark, data_dir)`` takes the documents of a data folder through all
stages.  Each writes its result to the shared checkpoint folder, where the
next one reads it, so a lost executor never costs more than one stage.  All
stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import tables
from faultline.llm.decontamination import find_items
from faultline.llm.line_dedup import remove_repeated_lines
from faultline.llm.packing import pack_texts
from faultline.llm.quality_rules import apply_quality_rules
from faultline.llm.set_join import group_similar


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each row judged by its own text and language."""
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    judged = apply_quality_rules(hashed, tables.read(spark, data_dir, "labels"), keep=("_hash",))
    passed = judged.where("kept").select("_hash", F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"))
    same = (
        (hashed["_hash"] == passed["_hash"])
        & F.col("doc_id").eqNullSafe(F.col("_id"))
        & F.col("lang").eqNullSafe(F.col("_lang"))
    )
    return hashed.join(passed, same, "left_semi").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that came before; those of which nothing is left go."""
    shorter = remove_repeated_lines(docs)
    changed = F.size("removed_lines") > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        shorter = shorter.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return shorter.where(~changed | F.col("text").rlike(r"\S")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents alike in 80 percent of their five-word sequences, one row with the smallest id.

    Ids may repeat or be null, so rows are told apart by numbers, which are
    written with them to stay the same.  A null id counts as the largest.
    Texts without words are like no other and stay.
    """
    numbered = tables.kept(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = group_similar(numbered, id_col="_row").select("_row", "component_id")
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = (
        groups.join(numbered.select("_row", "doc_id"), "_row")
        .groupBy("component_id").agg(F.min_by("_row", by_id).alias("_row"))
    )
    return numbered.join(firsts, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return find_items(docs, tables.read(spark, data_dir, "benchmark")).where(~F.col("contaminated")).select(*docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of at most 2048."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.kept(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
