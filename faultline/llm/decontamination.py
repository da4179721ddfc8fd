"""Finds benchmark passages in documents with a positional inverted index.

A benchmark item is looked for by its windows of ten words.  The words of all
documents are counted first.  For each window its two rarest words are chosen,
and the index stores where in the documents these stand.  A window can begin
only where both lists agree once each is moved back by its word's place in the
window; those places are then compared with the text itself.

Words are what is left between ASCII characters other than letters and digits,
with A to Z in lower case.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import tables
from faultline.llm.tables import let

WINDOW = 10
# Lists that are intersected for each window, from the rarest word on.
LISTS = 2
# Near matches: how far words may have moved, and the percentage of a window's words that has to be there.
SLACK = 2
NEAR_PERCENT = 80


def words(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    lower = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", length: int = WINDOW) -> DataFrame:
    """Each distinct window of the items: its words in one string, their number, and the items that have it.

    An item with fewer words is a single window, one without words is none.
    """

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - length, F.lit(0)) + 1)
        return F.when(F.size(w) > 0, F.transform(starts, lambda at: F.array_join(F.slice(w, at, length), " ")))

    return (
        items.select(F.col(id_col).cast("string").alias("item"), F.explode(let(words(F.col(text_col)), windows)).alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("window", F.xxhash64("phrase"))
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart unless they are equal in id and text."""
    return F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))


def word_places(docs: DataFrame, terms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The index: (term, doc, place) wherever a document has one of the terms."""
    placed = docs.select(
        _row_key(id_col, text_col).alias("doc"), F.posexplode(words(F.col(text_col))).alias("place", "term")
    )
    return placed.join(terms.select("term"), "term")


def rarest_words(windows: DataFrame, counts: DataFrame, lists: int = LISTS, near: bool = False) -> DataFrame:
    """For each window its rarest words: (window, term, back, rank, of).

    ``back`` is the word's place in the window.  Windows with a word that no
    document has can't be found and are left out.  To find them ``near``, they are
    looked for by the rarest of their other words, if these fill the lists.
    """
    each = windows.select("window", F.posexplode(F.split("phrase", " ")).alias("back", "term"))
    ranked = (
        each.join(counts, "term", "left")
        .groupBy("window")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "back"))).alias("by_n"))
    )
    if near:
        known = F.filter("by_n", lambda x: x["n"] > 0)
        ranked = ranked.withColumn("by_n", F.when(F.size(known) >= F.least(F.size("by_n"), F.lit(lists)), known))
    ranked = ranked.where(F.col("by_n")[0]["n"] > 0)
    chosen = F.slice("by_n", 1, lists)
    return ranked.select("window", F.size(chosen).alias("of"), F.posexplode(chosen).alias("rank", "x")).select(
        "window", "of", "rank", "x.term", "x.back"
    )


def intersect(places: DataFrame, rare: DataFrame, slack: int = 0) -> DataFrame:
    """Where in which document a window may begin: (doc, window, start).

    All lists of the window have to agree on the start.  With ``slack``, the
    lists after the rarest may be off by so many words to either side, which
    finds the rare words of a passage near each other where its wording has
    changed.
    """
    starts = places.join(rare, "term").withColumn("start", F.col("place") - F.col("back"))
    if slack:
        around = F.sequence(F.col("start") - slack, F.col("start") + slack)
        starts = starts.withColumn("start", F.explode(F.when(F.col("rank") > 0, around).otherwise(F.array("start"))))
    return (
        starts.groupBy("doc", "window", "start")
        .agg(F.bit_or(F.pow(F.lit(2), F.col("rank")).cast("long")).alias("seen"), F.max("of").alias("of"))
        .where(F.col("seen") == F.pow(F.lit(2), F.col("of")).cast("long") - 1)
        .select("doc", "window", "start")
    )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    length: int = WINDOW,
    slack: int = 0,
) -> DataFrame:
    """The documents with all their columns and what they hold of the items.

    Added are ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``item_ids`` (sorted strings), ``contaminated``, and with
    ``slack`` also ``near_item_ids``: items with a window whose rarest words
    stand near each other, at most ``slack`` words from their places, among at
    least 80 percent of its words.  A null text has no words.  Items with a null id
    count as hits but have no id to list.  Rows equal in id and text get equal
    results.
    """
    windows = tables.kept(item_windows(items, item_id_col, text_col, length), "item-windows")
    vocabulary = windows.select(F.explode(F.split("phrase", " ")).alias("term")).distinct()
    counts = (
        docs.select(F.explode(words(F.col(text_col))).alias("term"))
        .join(vocabulary, "term")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rare = tables.kept(rarest_words(windows, counts, near=slack > 0), "rarest-words")
    places = tables.kept(word_places(docs, rare.select("term").distinct(), id_col, text_col), "word-places")
    found = (
        intersect(places, rare, slack)
        .join(windows, "window")
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_list(F.struct("start", "phrase", "items")).alias("_found"))
    )

    def is_near(w: Column, x: Column) -> Column:
        own = F.split(x["phrase"], " ")
        around = F.slice(w, F.greatest(x["start"] - slack, F.lit(0)) + 1, F.size(own) + 2 * slack)
        return F.size(F.array_intersect(own, around)) * 100 >= F.size(F.array_distinct(own)) * NEAR_PERCENT

    def exact(w: Column) -> Column:
        size = lambda x: F.size(F.split(x["phrase"], " "))
        same = F.filter(
            "_found", lambda x: (x["start"] >= 0) & (F.array_join(F.slice(w, F.greatest(x["start"], F.lit(0)) + 1, size(x)), " ") == x["phrase"])
        )
        hit = lambda s: F.size(F.array_distinct(F.flatten(F.transform(s, lambda x: F.sequence(x["start"], x["start"] + size(x) - 1)))))
        ids = lambda s: F.array_sort(F.array_distinct(F.flatten(F.transform(s, lambda x: x["items"]))))
        no_ids = F.array().cast("array<string>")
        near = ids(F.filter("_found", lambda x: is_near(w, x))) if slack else no_ids
        result = lambda s: F.struct(F.size(w).alias("n_words"), hit(s).alias("n_hit"), ids(s).alias("items"), near.alias("near"))
        none = F.struct(F.size(w).alias("n_words"), F.lit(0).alias("n_hit"), no_ids.alias("items"), no_ids.alias("near"))
        return F.when(F.col("_found").isNull(), none).otherwise(let(same, result))

    joined = docs.withColumn("_row", _row_key(id_col, text_col)).join(found, F.col("_row") == F.col("_doc"), "left")
    out = (
        joined.withColumn("_result", let(words(F.col(text_col)), exact))
        .withColumn("n_words", F.col("_result.n_words").cast("long"))
        .withColumn("n_hit", F.col("_result.n_hit").cast("long"))
        .withColumn("item_ids", F.col("_result.items"))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
    if slack:
        out = out.withColumn("near_item_ids", F.col("_result.near"))
    return out.drop("_row", "_doc", "_found", "_result")


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document holds of the benchmark, exactly and nearly."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return find_items(docs, tables.read(spark, data_dir, "benchmark"), slack=SLACK).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "near_item_ids",
    )
