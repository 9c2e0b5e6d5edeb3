"""Batch jobs: ingest, writing entries, publishing and scoring models, retraining and syncing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.functions.instants import instant
from timecard.learning import classifier as C
from timecard.learning import evaluation as EV
from timecard.learning import svm
from timecard.operators import runs as R
from timecard.operators.entries import logged, normalise_entries
from timecard.operators.matching import find_unlogged_events
from timecard.plans.meetings import (
    PENDING_COLUMNS,
    current_entries,
    eligible_events,
    pending_frame,
    training_set_frame,
)
from timecard.plans import reports as RP
from timecard.plans.sync import ENTRY_TAG, payload_frame
from timecard.plans.tables import Tables
from timecard.session import cut_lineage, keep_table, scratch_path
from timecard.sources import registry as REG
from timecard.sources import responses as RESP
from timecard.sources.sinks import FAILED, REJECT_COLUMNS, STATUS_COLUMNS, UPLOADED, EntryStore
from timecard.streaming.ingest import EventTable, ingest

UNRESOLVED = "unresolved project"
RETRAIN_AS_OF = dt.datetime(2024, 12, 21, tzinfo=dt.timezone.utc)
TRAINING_LOOKBACK_HOURS = 640

RESOLVE_PROJECT_ID_SQL = "SELECT name, min(id) AS id FROM projects WHERE name IS NOT NULL GROUP BY name"
LATEST_MODEL_SQL = """
SELECT version, date, model_path, projects_path FROM (SELECT DISTINCT * FROM model_registry)
ORDER BY date DESC, version DESC LIMIT 1"""


# ---- Sources ---------------------------------------------------------------------

def scan_events(spark: SparkSession, base: str) -> DataFrame:
    return RESP.scan_events(Tables(spark, base).event_responses)


def conform_events(spark: SparkSession, base: str) -> DataFrame:
    return RESP.conform_events(Tables(spark, base).event_responses)


def ingest_event_responses(spark: SparkSession, base: str, table_root: str | None = None) -> DataFrame:
    """Ingest every landed response into the job's event table (new folder unless given)."""
    table = EventTable(spark, table_root or scratch_path(spark, "event-table"))
    return ingest(Tables(spark, base).event_responses, table)


# ---- Projects and the registry -------------------------------------------------------

def resolve_ids(projects: DataFrame) -> DataFrame:
    """(name, id): the lowest id per exact, non-null project name."""
    return projects.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min("id").alias("id"))


def resolve_project_id(spark: SparkSession, base: str) -> DataFrame:
    return resolve_ids(Tables(spark, base).projects)


def latest_model(spark: SparkSession, base: str) -> DataFrame:
    return REG.latest_model(Tables(spark, base).model_registry)


def model_fingerprint(rows: DataFrame, settings: object) -> str:
    """A hash of all columns of the training rows, in any order, and of the settings that the model is made with."""
    value = rows.agg(F.sum(F.xxhash64(*sorted(rows.columns), F.lit(str(settings))).cast("decimal(38,0)"))).first()[0]
    return f"{int(value or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def publish_model_frame(spark: SparkSession, model: C.ProjectModel, projects: DataFrame, registry_path: str,
                        store_root: str, version: str, published_at: dt.datetime,
                        earlier: DataFrame | None = None) -> DataFrame:
    """Save the model and the (id, name) snapshot, then append the registry row."""
    return REG.publish(spark, registry_path, store_root, version, lambda p: C.save(model, p, spark),
                       projects, published_at, earlier)


def publish_model(spark: SparkSession, base: str, registry_path: str | None = None, store_root: str | None = None,
                  published_at: dt.datetime | None = None) -> DataFrame:
    """Fit the final model on the whole training set and publish it.

    The version is a fingerprint of the training rows and settings, so publishing
    the same model twice (for example after a restart) appends no second row. The
    landed registry counts for version uniqueness and date order.
    """
    t = Tables(spark, base)
    root = store_root or scratch_path(spark, "model-store")
    ts = keep_table(training_set_frame(t.calendar_events, t.time_entries, t.projects))
    settings, registry = svm.SvmSettings(), registry_path or f"{root}/registry"
    version = "m" + model_fingerprint(ts, settings)
    same = REG.published(REG.read_registry(spark, registry).unionByName(t.model_registry), version)
    if same is not None:
        return same
    model = C.fit(ts, C.class_labels(ts), settings)
    when = published_at or dt.datetime.now(dt.timezone.utc)
    return publish_model_frame(spark, model, t.projects, registry, root, version, when,
                               earlier=t.model_registry)


def load_latest(spark: SparkSession, registry: DataFrame, store_root: str) -> tuple[C.ProjectModel, DataFrame]:
    """The newest model and its training-time project snapshot."""
    row = REG.latest_model_row(registry)
    model = C.load(spark, REG.resolve(store_root, row["model_path"]))
    snapshot = spark.read.parquet(REG.resolve(store_root, row["projects_path"]))
    return model, snapshot


def score(spark: SparkSession, pending: DataFrame, registry: DataFrame, store_root: str) -> DataFrame:
    """(owner_id, event_id, label): the project name predicted by the newest model."""
    model, _ = load_latest(spark, registry, store_root)
    return C.predict(model, pending, key=["owner_id", "event_id"], out="label").select("owner_id", "event_id", "label")



def project_drift_frame(spark: SparkSession, events: DataFrame, entries: DataFrame, projects: DataFrame,
                        registry: DataFrame, store_root: str) -> DataFrame:
    """Per project: share of labelled examples against share of the newest model's picks for pending events."""
    labelled = training_set_frame(events, entries, projects)
    predicted = score(spark, pending_frame(events, entries), registry, store_root)
    return RP.project_drift_frame(labelled, predicted)

# ---- Retraining ---------------------------------------------------------------------

def retrain_frame(spark: SparkSession, events: DataFrame, entries: DataFrame, projects: DataFrame,
                  registry_path: str, store_root: str, as_of: dt.datetime = RETRAIN_AS_OF,
                  lookback_hours: int = TRAINING_LOOKBACK_HOURS, finetune: bool = False, trials: int = 200,
                  folds: int = EV.DEFAULT_FOLDS, seed: int = EV.DEFAULT_SEED,
                  earlier: DataFrame | None = None) -> DataFrame:
    """Rebuild the labelled set for the look-back window, cross-validate, optionally tune, refit and publish.

    Events overlapping [as_of - lookback, as_of] and entries starting in
    [as_of - lookback - 3 h, as_of] form the training set. Returns the
    registry row with n_train, n_test and the pre-refit test accuracy. The
    scores of the folds are kept in `cross_validation/<version>` of the store.
    A version that is published already is not fitted again.
    """
    as_of = REG.utc(as_of)
    hi = F.lit(as_of).cast("timestamp")
    lo = F.lit(as_of - dt.timedelta(hours=lookback_hours)).cast("timestamp")
    entry_lo = F.lit(as_of - dt.timedelta(hours=lookback_hours + R.ENTRY_SLACK_HOURS)).cast("timestamp")
    ts = training_set_frame(
        events, entries, projects,
        event_window=(F.col("end_tm") > lo) & (F.col("start_tm") < hi),
        entry_window=F.col("start_tm").between(entry_lo, hi),
    )
    ts = keep_table(ts)
    settings = svm.SvmSettings()
    version = f"r{as_of:%Y%m%dT%H%M%S}-" + model_fingerprint(ts, (settings, finetune, trials, folds, seed))[:8]
    known = REG.read_registry(spark, registry_path)
    same = REG.published(known if earlier is None else known.unionByName(earlier), version)
    summary_path = REG.resolve(store_root, f"retraining/{version}")
    if same is None:
        train, test = ts.filter(F.col("split") == "train"), ts.filter(F.col("split") == "test")
        labels = C.class_labels(train)
        if finetune:
            settings, _, _ = EV.tune(train, labels, trials=trials, folds=folds, seed=seed)
        # a run that stops before it publishes leaves its scores; the next one adds the same again
        EV.cross_validate(train, labels, settings, folds, seed).write.mode("append").parquet(
            REG.resolve(store_root, f"cross_validation/{version}"))
        right = F.avg((F.col("name") == F.col("prediction")).cast("double")).alias("test_accuracy")
        C.predict(C.fit(train, labels, settings), test).agg(right).withColumns(
            {"n_train": F.lit(train.count()), "n_test": F.lit(test.count())}).write.mode("append").parquet(summary_path)
        final = C.fit(ts, C.class_labels(ts), settings)
        same = publish_model_frame(spark, final, projects, registry_path, store_root, version, as_of, earlier)
    summary = spark.read.parquet(summary_path).limit(1)
    return same.join(summary, how="left", on=F.lit(True)).select(
        *same.columns, F.col("n_train").cast("long"), F.col("n_test").cast("long"), "test_accuracy")


def retrain(spark: SparkSession, base: str, registry_path: str | None = None, store_root: str | None = None,
            as_of: dt.datetime = RETRAIN_AS_OF, finetune: bool = False, trials: int = 200) -> DataFrame:
    """Retrain from the landed tables and publish into a registry (a new folder unless given)."""
    t = Tables(spark, base)
    root = store_root or scratch_path(spark, "model-store")
    return retrain_frame(spark, t.calendar_events, t.time_entries, t.projects, registry_path or f"{root}/registry",
                         root, as_of, finetune=finetune, trials=trials, earlier=t.model_registry)


# ---- Writing entries ------------------------------------------------------------------

def existing_entries(given: DataFrame, store: EntryStore) -> DataFrame:
    """Current landed entries plus entries this job wrote, normalised for matching."""
    written = normalise_entries(store.entries()).select("owner_id", "entry_id", "start_tm", "description",
                                                        "duration", "pid")
    return current_entries(given).unionByName(written)


def with_status(payload: DataFrame) -> DataFrame:
    bad = F.col("start").isNull() | F.col("stop").isNull() | F.col("pid").isNull()
    return payload.withColumn("status", F.when(bad, F.lit(FAILED)).otherwise(F.lit(UPLOADED)))


def _not_logged(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows whose (owner, start instant, description) is not already logged (nulls equal)."""
    e = logged(existing).select(
        F.col("owner_id").alias("_o"), F.col("start_tm").alias("_s"), F.col("description").alias("_d"))
    keyed = rows.withColumn("_start_tm", instant("start"))
    cond = (keyed["owner_id"] == e["_o"]) & (keyed["_start_tm"] == e["_s"]) & keyed["description"].eqNullSafe(e["_d"])
    return keyed.join(e, cond, "left_anti").drop("_start_tm")


def append_results(spark: SparkSession, store: EntryStore, rows: DataFrame, created_with: str,
                   given_entries: DataFrame, unresolved: DataFrame | None = None, skip_done: bool = True) -> None:
    """Append what became of each row: written as an entry, failed, or without a known project (`unresolved`).

    `rows` carries owner_id, event_id, run_id, description, start, stop,
    duration, pid and status, optionally start_tm (the exact start, which `start` gives in
    whole seconds), and must already be materialised. Rows whose
    (owner_id, event_id) was handled before are skipped when `skip_done`, so
    reruns add nothing. One writer at a time.
    """
    with store.lock():
        ids = store.entries().select("id").unionByName(given_entries.select("id"))
        id_base = (ids.agg(F.max("id")).first()[0] or 0) + 1
        uploaded = F.col("status") == UPLOADED
        exact = [c for c in ("start_tm",) if c in rows.columns]
        todo = rows.select(*STATUS_COLUMNS, *exact, F.when(F.col("status") == FAILED, FAILED).alias("reason"))
        if unresolved is not None:
            todo = todo.unionByName(unresolved.select(*REJECT_COLUMNS, *exact), allowMissingColumns=True)
        else:
            todo = todo.withColumn("predicted_name", F.lit(None).cast("string"))
        if skip_done:
            todo = todo.join(store.outcomes().select("owner_id", "event_id"), ["owner_id", "event_id"], "left_anti")
        todo = todo.withColumn("id", F.when(uploaded, F.lit(id_base) + F.monotonically_increasing_id()))
        todo = cut_lineage(todo.withColumn("created_with", F.when(uploaded, created_with)))
        todo.write.mode("append").parquet(store.outcomes_path)


def write_entries_frame(spark: SparkSession, payload: DataFrame, given_entries: DataFrame, store: EntryStore,
                        created_with: str = ENTRY_TAG) -> DataFrame:
    """Write one entry per payload row that is not logged yet; returns (owner_id, event_id, status)."""
    remaining = _not_logged(with_status(payload), existing_entries(given_entries, store))
    remaining = cut_lineage(remaining.withColumn("run_id", F.lit(None).cast("long")))
    append_results(spark, store, remaining, created_with, given_entries)
    return remaining.select("owner_id", "event_id", "status")


def write_entries(spark: SparkSession, base: str, store_root: str | None = None,
                  created_with: str = ENTRY_TAG) -> DataFrame:
    """Write the payloads of all pending events (pid unset in this standalone form)."""
    t = Tables(spark, base)
    store = EntryStore(spark, store_root or scratch_path(spark, "entry-store"))
    payload = payload_frame(pending_frame(t.calendar_events, t.time_entries), created_with)
    return write_entries_frame(spark, payload, t.time_entries, store, created_with)


# ---- Sync -------------------------------------------------------------------------------

def sync_candidates(events: DataFrame, given_entries: DataFrame, runs: DataFrame, store: EntryStore) -> DataFrame:
    """Pending events inside some run window of their owner, each credited to its first run."""
    existing = existing_entries(given_entries, store)
    pending = find_unlogged_events(eligible_events(events), existing).select(*PENDING_COLUMNS)
    windows = R.run_windows(runs)
    pairs = R.overlap_join(
        pending.select("owner_id", "event_id", "start_tm", "end_tm"),
        windows.select("run_id", "owner_id", "event_from", "event_to"),
        "start_tm", "end_tm", "event_from", "event_to",
    )
    first = pairs.groupBy("owner_id", "event_id").agg(
        F.min(F.struct("event_to", "run_id"))["run_id"].alias("run_id"))
    done = store.outcomes().select("owner_id", "event_id")
    return pending.join(first, ["owner_id", "event_id"], "inner").join(done, ["owner_id", "event_id"], "left_anti")


def sync_frame(spark: SparkSession, events: DataFrame, given_entries: DataFrame, runs: DataFrame,
               registry: DataFrame, model_root: str, store: EntryStore, created_with: str = ENTRY_TAG) -> DataFrame:
    """Predict and write one entry per unlogged eligible event in some run window.

    Loads no model when there is nothing to write. Returns the job's status
    table: one row per written or failed candidate.
    """
    candidates = cut_lineage(sync_candidates(events, given_entries, runs, store))
    if candidates.isEmpty():
        return store.status()
    model, snapshot = load_latest(spark, registry, model_root)
    predicted = C.predict(model, candidates, key=["owner_id", "event_id"], out="predicted_name")
    ids = resolve_ids(snapshot)
    joined = predicted.join(ids.withColumnRenamed("name", "predicted_name").withColumnRenamed("id", "pid"),
                            "predicted_name", "left")
    joined = cut_lineage(joined)
    resolved = joined.filter(F.col("pid").isNotNull())
    rows = cut_lineage(with_status(payload_frame(resolved, created_with, carry=["run_id"])))
    unresolved = payload_frame(joined.filter(F.col("pid").isNull()), created_with, carry=["predicted_name"]).select(
        "owner_id", "event_id", F.lit(UNRESOLVED).alias("reason"), "predicted_name", "description", "start",
        "stop", "duration", "pid")
    append_results(spark, store, rows, created_with, given_entries, unresolved)
    return store.status()
