"""Events, entries, matches, labelled examples and pending events.

DataFrame-level builders (taking DataFrames) come first; the functions at the
end take (spark, base) and read the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.functions.payload import entry_duration
from timecard.operators import events as E
from timecard.operators import labelling as L
from timecard.operators import entries as EN
from timecard.operators import versions as V
from timecard.operators.entries import default_entry_columns, normalise_entries
from timecard.operators.matching import find_unlogged_events, match_events_to_entries
from timecard.operators.sequence import position_within
from timecard.operators.versions import current_events, dedupe_time_entries
from timecard.plans.tables import Tables
from timecard.sources import tables as ST
from timecard.schemas import STRING_FEATURES

TRAINING_COLUMNS = [
    "owner_id", "event_id", "entry_id", *STRING_FEATURES, "attendee_cnt", "start_hour", "duration", "name", "split",
]
PENDING_COLUMNS = [
    "owner_id", "event_id", *STRING_FEATURES, "attendee_cnt", "start_hour", "start_tm", "end_tm", "start_iso", "end_iso",
]


# ---- DataFrame-level builders -------------------------------------------------

def event_fields(events: DataFrame) -> DataFrame:
    """Current (latest, not cancelled) events with every derived field."""
    return E.with_event_fields(current_events(events))


def eligible_events(events: DataFrame) -> DataFrame:
    return E.eligible(event_fields(events))


def current_entries(entries: DataFrame) -> DataFrame:
    """Latest version of each entry, normalised to the matching columns."""
    return default_entry_columns(normalise_entries(dedupe_time_entries(entries)))


def matched_examples(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Eligible events joined to every current entry at the same instant and title."""
    return match_events_to_entries(eligible_events(events), current_entries(entries))


def labelled_examples(events: DataFrame, entries: DataFrame, projects: DataFrame,
                      renames: dict[str, str] | None = None, event_window: F.Column | None = None,
                      entry_window: F.Column | None = None) -> DataFrame:
    """Complete matched rows with their (renamed) project name, before the split.

    `event_window` and `entry_window` optionally restrict current events and
    current entries (for example to a training look-back).
    """
    ev = eligible_events(events)
    if event_window is not None:
        ev = ev.filter(event_window)
    en = current_entries(entries)
    if entry_window is not None:
        en = en.filter(entry_window)
    complete = L.drop_incomplete(match_events_to_entries(ev, en))
    named = L.attach_project_name(complete, projects)
    return L.relabel_projects(named, renames)


def training_set_frame(events: DataFrame, entries: DataFrame, projects: DataFrame,
                       renames: dict[str, str] | None = None, event_window: F.Column | None = None,
                       entry_window: F.Column | None = None) -> DataFrame:
    """Labelled examples with split 'test' for the newest of each (owner, project) of 3+ rows."""
    ex = labelled_examples(events, entries, projects, renames, event_window, entry_window)
    return L.holdout_latest(ex).select(*TRAINING_COLUMNS)


def pending_frame(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Eligible events with no logged entry at the same instant and title."""
    return find_unlogged_events(eligible_events(events), current_entries(entries)).select(*PENDING_COLUMNS)


# ---- Queries over the landed tables -------------------------------------------

def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def latest_event_versions(spark: SparkSession, base: str) -> DataFrame:
    return V.latest_event_versions(_t(spark, base).calendar_events)


def dedupe_time_entries_query(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_time_entries(_t(spark, base).time_entries)


def _latest_fields(spark: SparkSession, base: str) -> DataFrame:
    """Derived fields for every latest version, cancelled ones included."""
    return E.with_event_fields(V.latest_event_versions(_t(spark, base).calendar_events, full_row=False))


def attendee_count(spark: SparkSession, base: str) -> DataFrame:
    return _latest_fields(spark, base).select("owner_id", "event_id", "attendee_cnt")


def attendee_list(spark: SparkSession, base: str) -> DataFrame:
    return _latest_fields(spark, base).select("owner_id", "event_id", "attendee_list")


def nth_attendee(spark: SparkSession, base: str) -> DataFrame:
    return _latest_fields(spark, base).select(
        "owner_id", "event_id", "first_attendee", "second_attendee", "third_attendee",
        "fourth_attendee", "fifth_attendee")


def own_response(spark: SparkSession, base: str) -> DataFrame:
    return _latest_fields(spark, base).select("owner_id", "event_id", "response")


def extract_nested_fields(spark: SparkSession, base: str) -> DataFrame:
    return _latest_fields(spark, base).select("owner_id", "event_id", "start_iso", "end_iso", "creator")


def parse_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return _latest_fields(spark, base).select("owner_id", "event_id", "start_tm", "end_tm")


def start_hour(spark: SparkSession, base: str) -> DataFrame:
    return _latest_fields(spark, base).select("owner_id", "event_id", "start_hour")


def event_text(spark: SparkSession, base: str) -> DataFrame:
    return _latest_fields(spark, base).select("owner_id", "event_id", "text", "description")


def select_event_columns(spark: SparkSession, base: str) -> DataFrame:
    return E.select_event_columns(current_events(_t(spark, base).calendar_events))


def default_color(spark: SparkSession, base: str) -> DataFrame:
    return event_fields(_t(spark, base).calendar_events).select(
        "owner_id", "event_id", F.col("colorId").alias("color"))


def exclude_out_of_office(spark: SparkSession, base: str) -> DataFrame:
    return event_fields(_t(spark, base).calendar_events).filter(E.not_out_of_office()).select(
        "owner_id", "event_id", "eventType")


def exclude_all_day(spark: SparkSession, base: str) -> DataFrame:
    return event_fields(_t(spark, base).calendar_events).filter(E.has_start()).select(
        "owner_id", "event_id", "start_tm")


def keep_accepted(spark: SparkSession, base: str) -> DataFrame:
    return event_fields(_t(spark, base).calendar_events).filter(E.accepted()).select("owner_id", "event_id")


def event_features(spark: SparkSession, base: str) -> DataFrame:
    return E.event_features(event_fields(_t(spark, base).calendar_events))


def quarantine_bad_events(spark: SparkSession, base: str) -> DataFrame:
    return E.quarantine_bad_events(current_events(_t(spark, base).calendar_events))


def order_by_start(spark: SparkSession, base: str) -> DataFrame:
    """Each owner's timed current events with their 1-based start order."""
    ev = event_fields(_t(spark, base).calendar_events).filter(E.has_start()).select(
        "owner_id", "event_id", "start_tm")
    ranked = position_within(ev, ["owner_id"], [F.col("start_tm").asc(), F.col("event_id").asc()])
    return ranked.select("owner_id", "event_id", "start_tm", (F.col("position") + 1).alias("position")).orderBy(
        "owner_id", "position")


def normalise_entries_query(spark: SparkSession, base: str) -> DataFrame:
    return normalise_entries(dedupe_time_entries(_t(spark, base).time_entries)).select(
        "owner_id", "entry_id", "start_tm", "description", "duration", "pid")


def default_entry_columns_query(spark: SparkSession, base: str) -> DataFrame:
    return current_entries(_t(spark, base).time_entries)


def cast_project_id(spark: SparkSession, base: str) -> DataFrame:
    return EN.cast_project_id(dedupe_time_entries(_t(spark, base).time_entries))


def unknown_project_entries(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return EN.unknown_project_entries(dedupe_time_entries(t.time_entries), t.projects)


def scan_entries(spark: SparkSession, base: str) -> DataFrame:
    return ST.scan_entries(_t(spark, base).time_entries)


def scan_projects(spark: SparkSession, base: str) -> DataFrame:
    return ST.scan_projects(_t(spark, base).projects)


def match_events_to_entries_query(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return matched_examples(t.calendar_events, t.time_entries).select(
        "owner_id", "event_id", "entry_id", "pid", "duration")


def find_unlogged_events_query(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return pending_frame(t.calendar_events, t.time_entries).select("owner_id", "event_id")


def pending_events(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return pending_frame(t.calendar_events, t.time_entries)


def pending_count(spark: SparkSession, base: str) -> DataFrame:
    """Pending events per owner present in calendar_events, 0 when none."""
    t = _t(spark, base)
    owners = t.calendar_events.select("owner_id").distinct()
    counts = pending_frame(t.calendar_events, t.time_entries).groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("pending"))
    return owners.join(counts, "owner_id", "left").select(
        "owner_id", F.coalesce("pending", F.lit(0)).cast("long").alias("pending"))


def entry_duration_query(spark: SparkSession, base: str, wrap_days: bool = True) -> DataFrame:
    t = _t(spark, base)
    return pending_frame(t.calendar_events, t.time_entries).select(
        "owner_id", "event_id", entry_duration("start_tm", "end_tm", wrap_days).alias("duration"))


def drop_incomplete(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return L.drop_incomplete(matched_examples(t.calendar_events, t.time_entries)).select(
        "owner_id", "event_id", "entry_id")


def attach_project_name(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    complete = L.drop_incomplete(matched_examples(t.calendar_events, t.time_entries))
    return L.attach_project_name(complete, t.projects).select("owner_id", "event_id", "entry_id", "pid", "name")


def relabel_projects(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return labelled_examples(t.calendar_events, t.time_entries, t.projects).select(
        "owner_id", "event_id", "entry_id", "name")


def recency_rank(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    ex = labelled_examples(t.calendar_events, t.time_entries, t.projects)
    return L.recency_rank(ex).select("owner_id", "event_id", "entry_id", "name", "event_order")


def project_event_count(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    ex = labelled_examples(t.calendar_events, t.time_entries, t.projects)
    return L.project_event_count(ex).select("owner_id", "event_id", "entry_id", "name", "event_count")


def holdout_latest(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    ex = labelled_examples(t.calendar_events, t.time_entries, t.projects)
    return L.holdout_latest(ex).select("owner_id", "event_id", "entry_id", "name", "split")


def training_set(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return training_set_frame(t.calendar_events, t.time_entries, t.projects)


def split_train_test(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(train rows, test rows) of the training set, without the split column."""
    return L.split_train_test(training_set(spark, base))


def train_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first output of split_train_test: the training rows."""
    return split_train_test(spark, base)[0]
