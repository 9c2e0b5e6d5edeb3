"""Meeting queries against their DuckDB reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from timecard.plans import meetings as M
from timecard.plans import meetings_sql as S

CASES = [
    (M.latest_event_versions, S.LATEST_EVENT_VERSIONS_SQL),
    (M.dedupe_time_entries_query, S.DEDUPE_TIME_ENTRIES_SQL),
    (M.event_features, S.EVENT_FEATURES_SQL),
    (M.attendee_count, S.ATTENDEE_COUNT_SQL),
    (M.attendee_list, S.ATTENDEE_LIST_SQL),
    (M.nth_attendee, S.NTH_ATTENDEE_SQL),
    (M.own_response, S.OWN_RESPONSE_SQL),
    (M.extract_nested_fields, S.EXTRACT_NESTED_FIELDS_SQL),
    (M.parse_timestamps, S.PARSE_TIMESTAMPS_SQL),
    (M.start_hour, S.START_HOUR_SQL),
    (M.event_text, S.EVENT_TEXT_SQL),
    (M.select_event_columns, S.SELECT_EVENT_COLUMNS_SQL),
    (M.default_color, S.DEFAULT_COLOR_SQL),
    (M.exclude_out_of_office, S.EXCLUDE_OUT_OF_OFFICE_SQL),
    (M.exclude_all_day, S.EXCLUDE_ALL_DAY_SQL),
    (M.keep_accepted, S.KEEP_ACCEPTED_SQL),
    (M.quarantine_bad_events, S.QUARANTINE_BAD_EVENTS_SQL),
    (M.order_by_start, S.ORDER_BY_START_SQL),
    (M.normalise_entries_query, S.NORMALISE_ENTRIES_SQL),
    (M.default_entry_columns_query, S.DEFAULT_ENTRY_COLUMNS_SQL),
    (M.cast_project_id, S.CAST_PROJECT_ID_SQL),
    (M.unknown_project_entries, S.UNKNOWN_PROJECT_ENTRIES_SQL),
    (M.scan_entries, S.SCAN_ENTRIES_SQL),
    (M.scan_projects, S.SCAN_PROJECTS_SQL),
    (M.match_events_to_entries_query, S.MATCH_EVENTS_TO_ENTRIES_SQL),
    (M.pending_events, S.PENDING_EVENTS_SQL),
    (M.find_unlogged_events_query, S.FIND_UNLOGGED_EVENTS_SQL),
    (M.pending_count, S.PENDING_COUNT_SQL),
    (M.entry_duration_query, S.ENTRY_DURATION_SQL),
    (M.drop_incomplete, S.DROP_INCOMPLETE_SQL),
    (M.attach_project_name, S.ATTACH_PROJECT_NAME_SQL),
    (M.relabel_projects, S.RELABEL_PROJECTS_SQL),
    (M.recency_rank, S.RECENCY_RANK_SQL),
    (M.project_event_count, S.PROJECT_EVENT_COUNT_SQL),
    (M.holdout_latest, S.HOLDOUT_LATEST_SQL),
    (M.training_set, S.TRAINING_SET_SQL),
    (M.train_rows, S.SPLIT_TRAIN_TEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_mid(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_odd(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
