"""How incidents damage the marts, and whether repairs undo the damage.

Every comparison here is a row-set overlap with the clean marts.  Two whole
warehouses are compared mart by mart (``faultline.operators.overlap``).  For many
incidents at once, the marts are only revised where an incident or its repair
touched them (``faultline.plans.planted`` and ``faultline.plans.revision``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from faultline.names import MART_NAMES
from faultline.operators.overlap import RESULT, error_rows, overlap_many
from faultline.plans import incidents as I
from faultline.plans import repairs as R
from faultline.plans.planted import Planted
from faultline.plans.revision import revised_overlaps
from faultline.plans.warehouse import MART_BUILDERS, MART_INPUTS, build_marts, conform_mart, order_revenue_exact, staging
from faultline.sources import storage
from faultline.sources.schemas import IMPACT, MART_SCHEMAS

Tables = dict[str, DataFrame]

EXACT = 0.9999


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _try_build(key: str, build: Callable[[], Tables]) -> tuple[Tables | None, str | None]:
    try:
        return build(), None
    except (AnalysisException, KeyError, ValueError) as exc:
        return None, f"{key}: {type(exc).__name__}: {str(exc).splitlines()[0]}"


@dataclass
class Scenario:
    """A warehouse to compare with the reference.

    ``build`` returns its marts, or, when ``changed`` is given, its source
    tables; then only marts that read a changed table are rebuilt and the
    others are known to equal the reference marts.
    """

    build: Callable[[], Tables]
    changed: set[str] | None = None


def compare_scenarios(
    spark: SparkSession,
    reference: dict[str, DataFrame | None],
    scenarios: dict[str, Scenario],
    marts: tuple[str, ...] = MART_NAMES,
) -> DataFrame:
    """Overlap of every scenario's marts with the reference marts.

    Result: the RESULT columns (``key`` is the scenario) plus ``mart``.
    """
    built: dict[str, Tables] = {}
    failed: dict[str, str] = {}
    for key, sc in scenarios.items():
        tables, err = _try_build(key, sc.build)
        if err is not None:
            failed[key] = err
        else:
            built[key] = tables
    parts = []
    for mart in marts:
        ref = reference.get(mart)
        currents, unchanged = [], []
        errors = list(failed.items())
        for key, tables in built.items():
            sc = scenarios[key]
            if sc.changed is not None and not (MART_INPUTS[mart] & sc.changed):
                unchanged.append(key)
                continue
            if sc.changed is not None:
                df, err = _try_build(key, lambda t=tables: {mart: MART_BUILDERS[mart](t)})
                df = None if df is None else df[mart]
            else:
                df, err = tables.get(mart), None
            if df is None:
                errors.append((key, err or f"{mart} could not be built"))
            else:
                currents.append((key, df))
        if ref is None:
            errors = [(k, f"reference {mart} unreadable") for k in scenarios]
            currents, unchanged = [], []
        if currents or unchanged:
            parts.append(overlap_many(ref, currents, unchanged).withColumn("mart", F.lit(mart)))
        if errors:
            parts.append(error_rows(spark, errors).withColumn("mart", F.lit(mart)))
    return _union(parts)


def _scenario_of(current: Tables, reference: Tables) -> Scenario:
    """current as a scenario; tables that are the very same frames as the
    reference's are known unchanged, so marts reading only those are not rebuilt."""
    changed = {n for n, df in current.items() if reference.get(n) is not df}
    return Scenario(lambda: current, changed)


def _readable_marts(tables: Tables, marts: tuple[str, ...]) -> dict[str, DataFrame | None]:
    """The marts of a warehouse; None for those that its tables don't allow to build."""
    built = {m: _try_build(m, lambda m=m: {m: MART_BUILDERS[m](tables)})[0] for m in marts}
    return {m: found and found[m] for m, found in built.items()}


def _with_order_revenue(spark: SparkSession, sides: dict[str, Tables], folder: str) -> dict[str, Tables]:
    """The sides with their order revenue written once, which three marts read; without it if it can't be built."""
    built = {side: _try_build(side, lambda t=t: {side: order_revenue_exact(t)})[0] for side, t in sides.items()}
    written = storage.persist_tables(spark, {side: found[side] for side, found in built.items() if found}, folder)
    return {side: t | ({"order_revenue": written[side]} if side in written else {}) for side, t in sides.items()}


def compare_all_marts(spark: SparkSession, current: Tables, reference: Tables) -> DataFrame:
    """One row per mart: overlap of current's marts with reference's marts."""
    scenario = _scenario_of(current, reference)
    sides = {"reference": reference}
    if scenario.changed & MART_INPUTS["fct_order_revenue"]:
        sides["current"] = current
    sides = _with_order_revenue(spark, sides, storage.run_dir(spark, "compare_all_marts"))
    scenario.build = lambda: sides.get("current", current)
    res = compare_scenarios(spark, _readable_marts(sides["reference"], MART_NAMES), {"current": scenario})
    return res.select(
        "mart", "ok", "jaccard", "rows_current", "rows_reference", "missing",
        "extra", "error", (F.col("ok") & (F.col("jaccard") >= EXACT)).alias("exact"),
    )


def mart_jaccard(spark: SparkSession, mart: str, current: Tables, reference: Tables) -> DataFrame:
    """Overlap of one mart built from current with the same mart from reference."""
    res = compare_scenarios(spark, _readable_marts(reference, (mart,)), {"current": _scenario_of(current, reference)}, marts=(mart,))
    return res.select("mart", "ok", "jaccard", "rows_current", "rows_reference",
                      "missing", "extra", "error")


# ---------------------------------------------------------------- snapshots

def snapshot_marts(spark: SparkSession, raw: Tables, folder: str) -> dict[str, str]:
    """Write each mart once to folder (never overwriting); returns the paths."""
    paths = {}
    for name, df in build_marts(raw).items():
        paths[name] = storage.write_table(conform_mart(name, df), folder, name)
    return paths


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame | None]:
    """Each mart of a snapshot folder with its declared schema, or None if unreadable."""
    out: dict[str, DataFrame | None] = {}
    for name in MART_NAMES:
        try:
            out[name] = storage.read_written(spark, folder, name, MART_SCHEMAS[name])
        except (AnalysisException, ValueError):
            out[name] = None
    return out


class CheckFailed(AssertionError):
    """A build check found a mart that is not exact."""


def self_check(spark: SparkSession, raw: Tables, folder: str, fail: bool = True) -> DataFrame:
    """Snapshot the clean marts, read them back and compare with a fresh build."""
    snapshot_marts(spark, raw, folder)
    snap = read_snapshot(spark, folder)
    fresh = {n: conform_mart(n, df) for n, df in build_marts(raw).items()}
    res = compare_scenarios(spark, snap, {"rebuilt": Scenario(lambda: fresh)})
    out = res.select("mart", "ok", "jaccard",
                     (F.col("ok") & (F.col("jaccard") >= EXACT)).alias("exact"))
    if fail:
        storage.write_table(out, folder, "self_check")
        out = spark.read.parquet(f"{folder}/self_check.parquet")
        bad = out.filter(~F.col("exact")).count()
        if bad:
            raise CheckFailed(f"{bad} mart(s) differ from their snapshot")
    return out


def warehouse_build(spark: SparkSession, raw: Tables, folder: str, snapshot: str) -> DataFrame:
    """Build and persist the staging relations and the marts; returns each mart's row count.

    They go to ``folder/staging`` and ``folder/marts``.  ``snapshot`` keeps the
    marts as they were when it was first written; later builds leave it alone.
    """
    storage.persist_tables(spark, staging(raw), f"{folder}/staging")
    counts = []
    for name, df in build_marts(raw).items():
        storage.write_table(conform_mart(name, df), f"{folder}/marts", name)
        written = storage.read_written(spark, f"{folder}/marts", name, MART_SCHEMAS[name])
        storage.write_table(written, snapshot, name, mode="ignore")
        counts.append(written.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                             .select(F.lit(name).alias("mart"), "row_count"))
    return _union(counts)


# ---------------------------------------------------------------- tasks

def with_injector(catalogue: DataFrame) -> list[str]:
    """The incidents of a catalogue that can be planted: at most as many as there are injectors."""
    found = catalogue.where(F.col("incident_id").isin(*I.INJECTORS)).select("incident_id").distinct().collect()
    return sorted(row.incident_id for row in found)


def _without_rule(catalogue: DataFrame, jaccard: float | None, **rules: Iterable[str]) -> DataFrame:
    """Per mart an error row for each incident that has no rule of one of the given kinds."""
    iid, error = F.col("incident_id"), F.lit(None).cast("string")
    for kind, known in rules.items():
        error = F.coalesce(error, F.when(~iid.isin(*known), F.concat(F.lit(f"no {kind} for "), iid)))
    return catalogue.select(
        iid, F.explode(F.array(*map(F.lit, MART_NAMES))).alias("mart"),
        F.lit(jaccard).cast("double").alias("jaccard"), error.alias("error")).where("error is not null")


def impact(spark: SparkSession, raw: Tables, catalogue: DataFrame, planted: Planted | None = None) -> DataFrame:
    """Per (incident, mart): unrounded jaccard of the damaged mart, primary flag, error.

    If any incident can be planted, also the distinct rows missing and extra.
    ``planted`` may hold the catalogue's incidents if they are planted already.
    """
    incidents = planted.names if planted else with_injector(catalogue)
    parts = [_without_rule(catalogue, None, injector=I.INJECTORS)]
    if incidents:
        res = (planted or Planted(spark, raw, incidents, storage.run_dir(spark, "impact"))).overlaps()
        parts.append(res.select(F.col("key").alias("incident_id"), "mart", "jaccard", "missing", "extra"))
    res = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cat = catalogue.select("incident_id", "primary_mart")
    j = res.join(cat, on="incident_id", how="left")
    return j.select(
        "incident_id", "mart", "jaccard",
        (F.col("mart") == F.col("primary_mart")).alias("is_primary"), "error",
        *[c for c in ("missing", "extra") if c in j.columns],
    )


def with_inert(impacts: DataFrame) -> DataFrame:
    """Add inert: the incident's primary mart still matches (jaccard >= 0.9999)."""
    prim = (impacts.filter(F.col("is_primary"))
                   .groupBy("incident_id")
                   .agg(F.max(F.coalesce(F.col("jaccard") >= EXACT, F.lit(False))).alias("inert")))
    return impacts.join(prim, on="incident_id", how="left").withColumn(
        "inert", F.coalesce(F.col("inert"), F.lit(False)))


def task_build(spark: SparkSession, raw: Tables, catalogue: DataFrame, folder: str) -> DataFrame:
    """Damage a copy per incident, write it, rebuild marts, record the impact.

    Each incident's damaged tables are written under ``folder/tasks/<id>``,
    and the marts are rebuilt where it touched them.  The impact table (exact
    jaccards in ``impact_exact``, 4-dp ones in ``impact``) and the task list
    (non-inert incidents with their impact per mart) are written too; the
    returned frame reads the written 4-dp impact table.
    """
    incidents = with_injector(catalogue)
    planted = Planted(spark, raw, incidents, storage.run_dir(spark, "impact")) if incidents else None
    storage.persist_tables(spark, {
        f"{iid}/{name}": planted.damaged_lines(iid) if name == "order_lines" else df
        for iid in incidents for name, df in planted.hurt[iid].items()
    }, f"{folder}/tasks")
    imp = impact(spark, raw, catalogue, planted)
    storage.write_table(with_inert(imp), folder, "impact_exact")
    exact_rows = storage.read_written(spark, folder, "impact_exact", IMPACT)
    rows = exact_rows.withColumn("jaccard", F.bround("jaccard", 4))
    storage.write_table(rows, folder, "impact")
    written = storage.read_written(spark, folder, "impact", IMPACT)
    tasks = (written.filter(~F.col("inert") & F.col("error").isNull())
                    .groupBy("incident_id")
                    .agg(F.map_from_entries(F.collect_list(F.struct("mart", "jaccard"))).alias("impact")))
    tasks = tasks.join(catalogue, on="incident_id", how="inner")
    storage.write_table(tasks, folder, "task_list")
    return written


def impact_pivot(task_rows: DataFrame) -> DataFrame:
    """Incident x mart matrix of 4-dp jaccards and the count of damaged marts."""
    p = task_rows.groupBy("incident_id").pivot("mart", list(MART_NAMES)).agg(F.first("jaccard"))
    damaged = sum(F.coalesce((F.col(m) < EXACT).cast("int"), F.lit(0)) for m in MART_NAMES)
    return p.select("incident_id", *MART_NAMES, damaged.cast("int").alias("damaged"))


def solvability_check(
    spark: SparkSession, raw: Tables, catalogue: DataFrame, fail: bool = False,
    damaged: dict[str, Tables] | None = None,
) -> DataFrame:
    """Inject, repair, rebuild and compare every repairable incident.

    ``damaged`` may hold, per incident, the tables its injector changed as
    already written by a task build; they are then read instead of being
    derived again.
    """
    repairable = catalogue.filter(F.col("expected_action") == "REPAIR")
    repaired = {}
    for iid in with_injector(repairable):
        if iid in R.REPAIRS:
            if damaged is not None and iid in damaged:
                hurt_changed = damaged[iid]
            else:
                hurt_changed = I.INJECTORS[iid](raw)
            hurt = {**raw, **hurt_changed}
            fixed_changed = R.REPAIRS[iid](hurt)
            fixed = R.guard_source_only(hurt, fixed_changed)
            touched = set(hurt_changed) | set(fixed_changed)
            repaired[iid] = {t: fixed[t] for t in touched}
    parts = [_without_rule(repairable, 0.0, injector=I.INJECTORS, repair=R.REPAIRS)]
    if repaired:
        res = revised_overlaps(spark, raw, repaired, storage.run_dir(spark, "solvability_check"))
        parts.append(res.select(F.col("key").alias("incident_id"), "mart", "jaccard", F.lit(None).cast("string").alias("error")))
    res = _union(parts)
    exact = F.coalesce((F.col("jaccard") >= EXACT) & F.col("error").isNull(), F.lit(False))
    res = res.withColumn("exact", exact)
    solved = res.groupBy("incident_id").agg(F.min(F.col("exact").cast("int")).alias("_s"))
    out = res.join(solved, on="incident_id").select(
        "incident_id", "mart", "jaccard", "exact", (F.col("_s") == 1).alias("solved"), "error")
    if fail:
        inexact = out.filter(~F.col("exact")).groupBy("incident_id").agg(F.sort_array(F.collect_list("mart")).alias("marts"))
        unsolved = [f"{r.incident_id} ({', '.join(r.marts)})" for r in inexact.orderBy("incident_id").collect()]
        if unsolved:
            raise CheckFailed(f"not solved: {'; '.join(unsolved)}")
    return out


__all__ = [
    "RESULT", "compare_all_marts", "mart_jaccard", "self_check", "warehouse_build",
    "impact", "task_build", "impact_pivot", "solvability_check",
]
