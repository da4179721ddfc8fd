"""Quality rules whose cutoffs keep a promise about good documents.

Each rule measures one fault of a text, in thousandths.  From labelled
documents it learns, for each stratum, from which measure on to reject.  A
cutoff is allowed only if an exact binomial test shows that it rejects at most
a small share of the good documents.  Cutoffs are tested from the mildest on
until one fails, which needs no correction among them; the level is divided by
the number of rules and strata.  Of the allowed cutoffs, the one that tells
bad from good documents best is used; without enough labels there is none.
"""

from __future__ import annotations

from math import log, pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm import tables
from faultline.llm.tables import let
from faultline.operators.joins import attach

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Share of good documents that one rule may reject, and the chance that any rule of any stratum breaks this.
MOST_REJECTED = 0.01
LEVEL = 0.05
# Rejecting one good document outweighs rejecting so many bad ones.
COST_OF_GOOD = 10


def _repeated_words(words: Column, length: int = 5) -> Column:
    """Number of words inside a window of ``length`` words that the text has twice or more."""

    def hashes(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - length), lambda i: F.xxhash64(*[w[i + k] for k in range(length)])
        )

    def starts(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def repeated(p: Column) -> Column:
            same = lambda i, j: (j >= 0) & (j < F.size(p)) & (F.get(p, i)["h"] == F.get(p, j)["h"])
            places = F.filter(F.sequence(F.lit(0), F.size(p) - 1), lambda i: F.coalesce(same(i, i - 1) | same(i, i + 1), F.lit(False)))
            return F.array_sort(F.transform(places, lambda i: p[i]["i"]))

        return let(placed, repeated)

    def covered(s: Column) -> Column:
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            s,
            none,
            lambda acc, i: F.struct(
                (acc["n"] + i + length - F.greatest(i, acc["end"])).alias("n"), (i + length).alias("end")
            ),
            lambda acc: acc["n"],
        )

    distinct = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    counted = lambda w: let(hashes(w), lambda h: F.when(distinct(h), 0).otherwise(covered(starts(h))))
    return F.when(F.size(words) < length, 0).otherwise(let(words, counted))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with the counts that the rules use, all long.

    A null text has no words.  Repeated rows are measured as often as they come.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col),
        *keep,
        text.alias("_text"),
        F.array_remove(F.split(text, SPACE + "+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "n_lines": F.size("_lines"),
        "n_capitals": F.regexp_count("_text", F.lit("[A-Z]")),
        "n_distinct_words": F.size(F.array_distinct("_words")),
    }
    return split.select(id_col, *keep, *[count.cast("long").alias(name) for name, count in counts.items()])


def _share(part: str | Column, whole: str) -> Column:
    part = F.col(part) if isinstance(part, str) else part
    return F.least(F.lit(1000), F.floor(1000 * part / F.greatest(F.col(whole), F.lit(1)))).cast("int")


def rules() -> dict[str, Column]:
    """Faults of a text in thousandths: the higher, the worse."""
    return {
        "symbols": _share("n_symbols", "word_chars"),
        "capitals": _share("n_capitals", "word_chars"),
        "repeated_lines": _share("n_dup_lines", "n_lines"),
        "repeated_words": _share("n_repeat_words", "n_words"),
        "few_distinct_words": _share(F.col("n_words") - F.col("n_distinct_words"), "n_words"),
    }


def _log_factorial(n: Column) -> Column:
    """By Stirling's series from n + 9 on, exact to about 12 digits."""
    x = n.cast("double") + 9
    series = (x - 0.5) * F.ln(x) - x + 0.5 * log(2 * pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - sum((F.ln(x - i) for i in range(2, 9)), F.ln(x - 1))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The exact chance of at most k hits in n trials; null where k is above what is expected."""
    log_term = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * log(p) + (n - k) * log(1 - p)
    # Terms get smaller below k; so far below, they are less than a double can show.
    steps = F.least(k, (50 + 40 * F.sqrt(n * p)).cast("long"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        j = k - i + 1
        term = acc["term"] * j / (n - j + 1) * ((1 - p) / p)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    total = F.aggregate(F.sequence(F.lit(1).cast("long"), steps), start, add, lambda acc: acc["total"])
    return F.when(k <= n * p, F.exp(log_term) * F.when(k > 0, total).otherwise(1.0))


def cutoffs(
    measured: DataFrame,
    label: str,
    stratum: str,
    most_rejected: float = MOST_REJECTED,
    level: float = LEVEL,
) -> DataFrame:
    """Per stratum a map from rule to the measure from which on it rejects.

    ``measured`` has the counts of labelled documents, ``label`` is 1 for good
    and 0 for bad ones; rows with a null label count for nothing.
    """
    each = measured.where(F.col(label).isNotNull()).select(
        F.col(stratum).alias("stratum"),
        (F.col(label) == 1).cast("long").alias("good"),
        F.explode(F.map_from_arrays(
            F.array(*map(F.lit, rules())), F.array(*rules().values())
        )).alias("rule", "fault"),
    )
    counted = each.groupBy("stratum", "rule", "fault").agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")
    )
    # At most 1001 faults for each rule of a stratum.
    group = Window.partitionBy("stratum", "rule")
    worst_first = group.orderBy(F.desc("fault")).rowsBetween(Window.unboundedPreceding, 0)
    n_strata = measured.select(F.col(stratum).alias("stratum")).distinct().agg(F.count(F.lit(1)).alias("n_strata"))
    tested = (
        attach(counted, n_strata).withColumn("n", F.sum("good").over(group))
        .withColumn("lost", F.sum("good").over(worst_first))
        .withColumn("caught", F.sum("bad").over(worst_first))
        .where("fault > 0")
        .withColumn("chance", binomial_tail(F.col("lost"), F.col("n"), most_rejected))
        .withColumn("passes", F.coalesce(F.col("chance") <= F.lit(level) / (len(rules()) * F.col("n_strata")), F.lit(False)))
        .withColumn("allowed", F.min("passes").over(worst_first))
        .withColumn("gain", F.col("caught") - COST_OF_GOOD * F.col("lost"))
        .where("allowed and gain > 0")
    )
    best = tested.groupBy("stratum", "rule").agg(F.max(F.struct("gain", "fault"))["fault"].alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge(measured: DataFrame, limits: DataFrame, stratum: str) -> DataFrame:
    """Adds ``base_failed``, ``failed_rules`` and ``kept`` to measured documents."""
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    over = F.array(*[
        F.when(fault >= F.col("cutoffs")[name], F.lit(name)) for name, fault in rules().items()
    ])
    return (
        measured.join(
            limits.withColumnRenamed("stratum", "_stratum"), F.col(stratum).eqNullSafe(F.col("_stratum")), "left"
        )
        .withColumn("base_failed", (n < 10) | (100 * repeated > 20 * n))
        .withColumn("failed_rules", F.filter(over, lambda name: name.isNotNull()))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_stratum", "cutoffs")
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum: str = "lang",
    label: str = "quality",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: its counts, whether it fails the base rules or learned ones, and ``kept``.

    A document fails the base rules with fewer than 10 words, or with more
    than a fifth of them in repeated windows; so do null and empty texts.
    A null stratum is one of its own.  Rows equal in id are judged each by
    its own text; ids that ``labels`` doesn't have are judged, not learned from.
    ``keep`` names further columns to return.
    """
    measured = tables.kept(measures(docs, id_col, text_col, (stratum, *keep)), "quality-measures")
    # A repeated row is no further evidence.
    known = labels.select(F.col(id_col).alias("_id"), F.col(label).alias("_label")).distinct()
    limits = cutoffs(measured.join(known, F.col(id_col) == F.col("_id")), "_label", stratum)
    return judge(measured, limits, stratum)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document, with cutoffs per language learned from the labels."""
    judged = apply_quality_rules(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
