"""Runnable jobs: one function per query, each taking (spark, data_dir).

``data_dir`` holds the source tables and evaluation records as
``<name>.parquet``.  Jobs that persist tables write into a fresh folder under
the session's shared checkpoint folder (``spark.checkpoint.dir``) and return
frames that read what they wrote.

The per-incident impact table (damage of every incident to every mart) is
the input of all scoring reports; it is written once and read again until a
source table changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.names import RAW_TABLES
from faultline.plans import audit as Audit
from faultline.plans import impact as P
from faultline.plans import impact_by_day as Days
from faultline.plans import incidents as I
from faultline.plans import inventory as V
from faultline.plans import model_quality as Quality
from faultline.plans import repairs as R
from faultline.plans import replay as Replay
from faultline.plans import reporting as Rep
from faultline.plans import scoring as S
from faultline.plans import transcripts as T
from faultline.plans import triage as D
from faultline.plans import unattended as Unattended
from faultline.plans import warehouse as W
from faultline.sources import storage
from faultline.sources.schemas import ATTEMPTS, IMPACT
from faultline.sources.tables import read_raw, read_table, tables_state

Tables = dict[str, DataFrame]


def _raw(spark: SparkSession, data_dir: str) -> Tables:
    return read_raw(spark, data_dir)


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_catalogue")


def _written(spark: SparkSession, job: str, tables: Tables, returned: str) -> DataFrame:
    """Persist tables into a new run folder; return the chosen one read back."""
    folder = storage.run_dir(spark, job)
    out = storage.persist_tables(spark, tables, folder)
    return out[returned]


# ---------------------------------------------------------------- warehouse

def stg_orders(spark, data_dir):
    return W.stg_orders(_raw(spark, data_dir))


def stg_order_items(spark, data_dir):
    return W.stg_order_items(_raw(spark, data_dir))


def stg_products(spark, data_dir):
    return W.stg_products(_raw(spark, data_dir))


def stg_shipments(spark, data_dir):
    return W.stg_shipments(_raw(spark, data_dir))


def stg_fx(spark, data_dir):
    return W.stg_fx(_raw(spark, data_dir))


def fct_order_revenue(spark, data_dir):
    return W.fct_order_revenue(_raw(spark, data_dir))


def fct_daily_revenue(spark, data_dir):
    return W.fct_daily_revenue(_raw(spark, data_dir))


def dim_product_margin(spark, data_dir):
    return W.dim_product_margin(_raw(spark, data_dir))


def fct_shipment_performance(spark, data_dir):
    return W.fct_shipment_performance(_raw(spark, data_dir))


def mart_monthly_margin(spark, data_dir):
    return W.mart_monthly_margin(_raw(spark, data_dir))


def warehouse_build(spark, data_dir):
    """Validate raw schemas, build and write staging and marts, and keep a first snapshot of the marts."""
    return P.warehouse_build(spark, _raw(spark, data_dir), storage.run_dir(spark, "warehouse_build"),
                             storage.lasting_dir(spark, "warehouse_snapshot", data_dir))


def self_check(spark, data_dir):
    return P.self_check(spark, _raw(spark, data_dir), storage.run_dir(spark, "self_check"))


# ---------------------------------------------------------------- comparison

DEFAULT_INCIDENT = "duplicate_items"
DEFAULT_MART = "fct_daily_revenue"


def mart_jaccard(spark, data_dir, mart: str = DEFAULT_MART, incident: str = DEFAULT_INCIDENT):
    raw = _raw(spark, data_dir)
    return P.mart_jaccard(spark, mart, I.damage(raw, incident), raw)


def compare_all_marts(spark, data_dir, incident: str = DEFAULT_INCIDENT):
    raw = _raw(spark, data_dir)
    return P.compare_all_marts(spark, I.damage(raw, incident), raw)


def task_build(spark, data_dir):
    """Write the damaged tables of every incident; return its damage to every mart (4-dp jaccards)."""
    return storage.read_written(spark, _new_build(spark, data_dir), "impact", IMPACT)


def impact_pivot(spark, data_dir):
    folder = _last_build(spark, data_dir) or _new_build(spark, data_dir)
    return P.impact_pivot(storage.read_written(spark, folder, "impact", IMPACT))


def unattended_repair(spark, data_dir):
    """Diagnose every damaged warehouse from its data alone, then repair it or escalate."""
    return Unattended.unattended_repair(spark, _raw(spark, data_dir), _catalogue(spark, data_dir),
                                        storage.run_dir(spark, "unattended_repair"))


def repair_audit(spark, data_dir):
    """What each repair missed in the source tables, and which sound rows it harmed."""
    return Audit.repair_audit(spark, _raw(spark, data_dir), Audit.repairable(_catalogue(spark, data_dir)))


def impact_by_day(spark, data_dir):
    """The order days on which each incident changed each mart; writes the changed rows."""
    return Days.impact_by_day(spark, _raw(spark, data_dir), P.with_injector(_catalogue(spark, data_dir)),
                              storage.run_dir(spark, "impact_by_day"))


def solvability_check(spark, data_dir, fail: bool = False):
    """Inject, repair, rebuild, compare; reads the damaged tables of a task build
    of this session when there is one.  With ``fail``, unsolved incidents are an error."""
    raw = _raw(spark, data_dir)
    return P.solvability_check(spark, raw, _catalogue(spark, data_dir), fail,
                               damaged=_written_damage(spark, data_dir, raw))


def _written_damage(spark: SparkSession, data_dir: str, raw: Tables) -> dict[str, Tables] | None:
    """The damaged tables of the last task build of data_dir, if it still holds."""
    folder = _last_build(spark, data_dir)
    if folder is None:
        return None
    out = {}
    for iid, inject in I.INJECTORS.items():
        names = inject(raw).keys()
        out[iid] = {n: storage.read_written(spark, f"{folder}/tasks/{iid}", n, raw[n].schema)
                    for n in names}
    return out


# Per application and data folder: the state of its files, and the folder of the last task build.
_TASK_BUILDS: dict[tuple[str, str], tuple[str, str]] = {}


def _state(spark: SparkSession, data_dir: str) -> str:
    return tables_state(spark, data_dir, (*RAW_TABLES, "incident_catalogue"))


def _last_build(spark: SparkSession, data_dir: str) -> str | None:
    """The last task build of this application, unless a source table has changed since."""
    state, folder = _TASK_BUILDS.get((spark.sparkContext.applicationId, data_dir), (None, None))
    return folder if folder and state == _state(spark, data_dir) else None


def _new_build(spark: SparkSession, data_dir: str) -> str:
    state, folder = _state(spark, data_dir), storage.run_dir(spark, "task_build")
    P.task_build(spark, _raw(spark, data_dir), _catalogue(spark, data_dir), folder)
    _TASK_BUILDS[spark.sparkContext.applicationId, data_dir] = state, folder
    return folder


def impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded per-(incident, mart) jaccards of a data folder, from its task build."""
    folder = _last_build(spark, data_dir) or _new_build(spark, data_dir)
    return storage.read_written(spark, folder, "impact_exact", IMPACT)


# ---------------------------------------------------------------- incidents and repairs

def _inject_job(incident_id: str):
    def job(spark, data_dir):
        raw = _raw(spark, data_dir)
        changed = I.INJECTORS[incident_id](raw)
        returned = I.PRIMARY_OUTPUT.get(incident_id, next(iter(changed)))
        return _written(spark, f"inject_{incident_id}", changed, returned)
    job.__name__ = f"inject_{incident_id}"
    job.__doc__ = I.INJECTORS[incident_id].__doc__
    return job


inject_unit_drift_weight = _inject_job("unit_drift_weight")
inject_currency_mislabel = _inject_job("currency_mislabel")
inject_duplicate_items = _inject_job("duplicate_items")
inject_fx_duplicate_rate = _inject_job("fx_duplicate_rate")
inject_discount_scale = _inject_job("discount_scale")
inject_price_scale = _inject_job("price_scale")
inject_timezone_shift = _inject_job("timezone_shift")
inject_stale_partition = _inject_job("stale_partition")
inject_category_case = _inject_job("category_case")
inject_fx_inverted = _inject_job("fx_inverted")
inject_shipment_dupes = _inject_job("shipment_dupes")
inject_timestamp_swap = _inject_job("timestamp_swap")
inject_source_rows_deleted = _inject_job("source_rows_deleted")
inject_currency_erased = _inject_job("currency_erased")
inject_cogs_contract_change = _inject_job("cogs_contract_change")
inject_ambiguous_backfill = _inject_job("ambiguous_backfill")


def _repair_job(incident_id: str, persist: bool = False):
    def job(spark, data_dir):
        raw = _raw(spark, data_dir)
        changed = R.REPAIRS[incident_id](raw)
        R.guard_source_only(raw, changed)
        returned = R.PRIMARY_OUTPUT.get(incident_id, next(iter(changed)))
        if persist:
            return _written(spark, f"repair_{incident_id}", changed, returned)
        return changed[returned]
    job.__name__ = f"repair_{incident_id}"
    job.__doc__ = R.REPAIRS[incident_id].__doc__
    return job


repair_unit_drift_weight = _repair_job("unit_drift_weight")
repair_currency_mislabel = _repair_job("currency_mislabel")
repair_duplicate_items = _repair_job("duplicate_items")
repair_fx_duplicate_rate = _repair_job("fx_duplicate_rate")
repair_discount_scale = _repair_job("discount_scale")
repair_price_scale = _repair_job("price_scale")
repair_timezone_shift = _repair_job("timezone_shift")
repair_stale_partition = _repair_job("stale_partition", persist=True)
repair_category_case = _repair_job("category_case")
repair_fx_inverted = _repair_job("fx_inverted")
repair_shipment_dupes = _repair_job("shipment_dupes")
repair_timestamp_swap = _repair_job("timestamp_swap")


def guard_source_only(spark, data_dir):
    """Which tables each repair writes, how many rows it changes there, and whether the guard accepts it."""
    raw = _raw(spark, data_dir)
    rows = []
    for iid in R.REPAIRS:
        rows += R.guard_report(I.damage(raw, iid), {iid: R.REPAIRS[iid]})
    written = spark.createDataFrame(
        rows, "repair string, table_name string, is_source boolean, schema_kept boolean, "
              "accepted boolean, reason string")
    changed = Audit.repair_audit(spark, raw, list(R.REPAIRS)).select(
        F.col("incident_id").alias("repair"), "table_name", F.col("changed").alias("rows_changed"))
    return written.join(changed, ["repair", "table_name"], "left")


def quarantine_unrepairable(spark, data_dir):
    """Quarantine rows damaged beyond repair; write them and each table's clean remainder."""
    raw = _raw(spark, data_dir)
    folder = storage.run_dir(spark, "quarantine")
    q = storage.persist_tables(spark, {"quarantine": R.quarantine(raw)}, folder)["quarantine"]
    clean, _ = R.quarantine_split(raw, q)
    storage.persist_tables(spark, {k: clean[k] for k in ("order_headers", "order_lines", "products")},
                           f"{folder}/clean")
    return q


# ---------------------------------------------------------------- triage

def _triage_job(rule: str):
    fn, _ = D.RULES[rule]

    def job(spark, data_dir):
        return fn(_raw(spark, data_dir))
    job.__name__ = rule
    job.__doc__ = fn.__doc__
    return job


triage_weight_magnitude = _triage_job("triage_weight_magnitude")
triage_price_magnitude = _triage_job("triage_price_magnitude")
triage_currency_consistency = _triage_job("triage_currency_consistency")
triage_exact_duplicates = _triage_job("triage_exact_duplicates")
triage_shipment_duplicates = _triage_job("triage_shipment_duplicates")
triage_conflicting_duplicates = _triage_job("triage_conflicting_duplicates")
triage_fx_grain = _triage_job("triage_fx_grain")
triage_domain_discount = _triage_job("triage_domain_discount")
triage_dispatch_lag = _triage_job("triage_dispatch_lag")
triage_day_replay = _triage_job("triage_day_replay")
triage_label_fracture = _triage_job("triage_label_fracture")
triage_rate_direction = _triage_job("triage_rate_direction")
triage_negative_transit = _triage_job("triage_negative_transit")
triage_missing_lines = _triage_job("triage_missing_lines")
triage_unconvertible = _triage_job("triage_unconvertible")


def triage_uniform_step(spark, data_dir):
    """Uniform cost steps of the products after a cost change, against the given products."""
    raw = _raw(spark, data_dir)
    return D.triage_uniform_step(I.damage(raw, "cogs_contract_change"), raw["products"])


def triage_all_rules(spark, data_dir):
    return D.triage_all_rules(_raw(spark, data_dir))


def triage_sweep(spark, data_dir):
    raw = _raw(spark, data_dir)
    folder = storage.run_dir(spark, "triage_sweep")
    clean = storage.persist_tables(spark, {"clean": D.triage_all_rules(raw, raw["products"])}, folder)["clean"]
    return D.triage_sweep(raw, _catalogue(spark, data_dir), I.INJECTORS, clean, f"{folder}/incidents")


# ---------------------------------------------------------------- catalogue

def table_inventory(spark, data_dir):
    return V.table_inventory(_raw(spark, data_dir))


DEFAULT_RELATION = "order_lines"


def describe_table(spark, data_dir, relation: str = DEFAULT_RELATION):
    raw = _raw(spark, data_dir)
    rel = {name: df for name, _, df in V.relations_with_kind(raw)}
    return V.describe_table(rel[relation])


DEFAULT_SQL = (
    "SELECT carrier, count(*) AS shipments, round(avg(transit_hours), 2) AS avg_transit_hours "
    "FROM stg_shipments GROUP BY carrier"
)


def run_sql(spark, data_dir, query: str = DEFAULT_SQL):
    return V.run_sql(spark, _raw(spark, data_dir), query)


def incident_catalogue_read(spark, data_dir):
    return V.incident_catalogue_read(_catalogue(spark, data_dir))


def _attempts(spark, data_dir):
    return read_table(spark, data_dir, "attempts")


def attempts_ingest(spark, data_dir):
    """Split attempts into accepted and rejected (with reason); both are written."""
    checked = V.attempts_ingest(_attempts(spark, data_dir), _catalogue(spark, data_dir))
    folder = storage.run_dir(spark, "attempts_ingest")
    storage.write_table(checked.filter("accepted").select(*ATTEMPTS.fieldNames()), folder, "accepted")
    storage.write_table(checked.filter("NOT accepted").select(*ATTEMPTS.fieldNames(), "reason"),
                        folder, "rejected")
    acc = spark.read.parquet(f"{folder}/accepted.parquet").select(
        "attempt_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    rej = spark.read.parquet(f"{folder}/rejected.parquet").select(
        "attempt_id", F.lit(False).alias("accepted"), "reason")
    return acc.unionByName(rej)


# ---------------------------------------------------------------- scoring

def _score_inputs(spark, data_dir):
    return (_attempts(spark, data_dir), _catalogue(spark, data_dir),
            read_table(spark, data_dir, "attempt_marts"), impacts(spark, data_dir))


def current_attempts(spark, data_dir):
    return S.current_attempts(
        _attempts(spark, data_dir).select("attempt_id", "task_id", "model", "recorded_at"))


def score_detection(spark, data_dir):
    return S.score_detection(_attempts(spark, data_dir), _catalogue(spark, data_dir))


def score_detection_word(spark, data_dir):
    return S.score_detection(_attempts(spark, data_dir), _catalogue(spark, data_dir), word=True)


def score_judgment(spark, data_dir):
    return S.score_judgment(_attempts(spark, data_dir), _catalogue(spark, data_dir))


def score_restraint(spark, data_dir):
    return S.score_restraint(_attempts(spark, data_dir), _catalogue(spark, data_dir))


def score_recovery(spark, data_dir):
    return S.score_recovery(*_score_inputs(spark, data_dir))


def score_blast(spark, data_dir):
    return S.score_blast(*_score_inputs(spark, data_dir))


def score_attempts(spark, data_dir):
    return S.score_attempts(*_score_inputs(spark, data_dir))


def degenerate_scores(spark, data_dir):
    return S.degenerate_scores(_catalogue(spark, data_dir), impacts(spark, data_dir))


def scoring_run(spark, data_dir, score_dir: str | None = None):
    """Score current attempts not yet in the score table and append them.

    Without a folder, the score table is the one kept for this data folder as
    long as its warehouse stays the same, so a stopped run goes on.
    """
    folder = score_dir or storage.lasting_dir(spark, "scoring_run", data_dir, _state(spark, data_dir))
    return S.scoring_run(spark, *_score_inputs(spark, data_dir), folder)


def repair_attempt_replay(spark, data_dir):
    """Overlap of each mart with the clean one before and after the rows that an attempt wrote.

    Writes the overlaps in the form of attempt_marts, and the refused changes.
    """
    folder = _last_build(spark, data_dir) or _new_build(spark, data_dir)
    raw = _raw(spark, data_dir)
    return Replay.replay_attempts(
        spark, raw, _written_damage(spark, data_dir, raw), spark.read.parquet(f"{folder}/impact_exact.parquet"),
        _attempts(spark, data_dir), read_table(spark, data_dir, "attempt_changes"),
        storage.run_dir(spark, "repair_attempt_replay"))


def repeated_trials(spark, data_dir):
    """How much each model's score varies between attempts at the same task."""
    return Quality.repeated_trials(S.score_trials(*_score_inputs(spark, data_dir)))


def cost_adjusted_scores(spark, data_dir):
    """Each model's score beside its tokens and time, and which models no other beats on both."""
    current = S.judged(_attempts(spark, data_dir), _catalogue(spark, data_dir))
    return Quality.cost_adjusted_scores(Rep.summarise_models(_scores(spark, data_dir)), current)


def _scores(spark, data_dir):
    return score_attempts(spark, data_dir)


def summarise_models(spark, data_dir):
    return Rep.summarise_models(_scores(spark, data_dir))


def leaderboard(spark, data_dir):
    return Rep.leaderboard(Rep.summarise_models(_scores(spark, data_dir)))


def findings(spark, data_dir):
    return Rep.findings(_scores(spark, data_dir))


def coverage_grid(spark, data_dir):
    return Rep.coverage_grid(_scores(spark, data_dir), _attempts(spark, data_dir), _catalogue(spark, data_dir))


def run_outcome(spark, data_dir):
    return Rep.run_outcome(_scores(spark, data_dir))


def top_cards(spark, data_dir):
    return Rep.top_cards(_scores(spark, data_dir), _attempts(spark, data_dir), _catalogue(spark, data_dir))


def model_results(spark, data_dir, models: list[str] | None = None):
    summary = Rep.summarise_models(_scores(spark, data_dir))
    if models is None:
        listed = _attempts(spark, data_dir).select("model").distinct()
    else:
        listed = spark.createDataFrame([(m,) for m in models], "model string")
    return Rep.model_results(summary, listed)


def pending_tasks(spark, data_dir):
    return Rep.pending_tasks(_attempts(spark, data_dir), _catalogue(spark, data_dir))


def list_tasks(spark, data_dir, incident_id=None, expected_action=None, has_runs=None):
    return Rep.list_tasks(_attempts(spark, data_dir), _catalogue(spark, data_dir),
                          incident_id, expected_action, has_runs)


def label_agreement(spark, data_dir):
    return Rep.label_agreement(_attempts(spark, data_dir), _catalogue(spark, data_dir))


def progress_merge(spark, data_dir):
    return Rep.progress_merge(read_table(spark, data_dir, "heartbeats"))


# ---------------------------------------------------------------- transcripts

def transcript_truth(spark, data_dir):
    return T.transcript_truth(_attempts(spark, data_dir), _catalogue(spark, data_dir))


def transcript_explode(spark, data_dir):
    return T.transcript_explode(_attempts(spark, data_dir))


def repeated_calls(spark, data_dir):
    return T.repeated_calls(_attempts(spark, data_dir))


def token_estimate(spark, data_dir):
    return T.token_estimate(_attempts(spark, data_dir))


def history_abridge(spark, data_dir):
    return T.history_abridge(_attempts(spark, data_dir))


# ---------------------------------------------------------------- streams

# Without a folder, a stream goes on where it stopped for as long as its tables' files are the same.

def progress_stream(spark, data_dir, folder: str | None = None):
    from faultline.streaming.progress import progress_stream as run
    state = tables_state(spark, data_dir, ("heartbeats",))
    return run(spark, data_dir, folder or storage.lasting_dir(spark, "progress_stream", data_dir, state))


def scoring_stream(spark, data_dir, folder: str | None = None):
    from faultline.streaming.scoring import scoring_stream as run
    state = tables_state(spark, data_dir, (*RAW_TABLES, "incident_catalogue", "attempts", "attempt_marts"))
    return run(spark, data_dir, impacts(spark, data_dir),
               folder or storage.lasting_dir(spark, "scoring_stream", data_dir, state))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "DataFrame", "SparkSession", "F", "annotations", "RAW_TABLES", "Tables"}]
