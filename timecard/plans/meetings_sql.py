"""Reference SQL (DuckDB dialect) stating what the meeting queries return.

Each constant is a complete query over the landed tables, registered as views
under their table names, and is compared with the Spark query in the tests.
"""

from __future__ import annotations

from timecard.functions.instants import instant_sql
from timecard.operators.versions import ENTRY_TIE_BREAKERS, FEATURE_TIE_BREAKERS, OTHER_TIE_BREAKERS


def _desc(cols: list[str]) -> str:
    quoted = ['"end"' + c[3:] if c.startswith("end.") else c for c in cols]
    return ", ".join(f"{c} DESC NULLS LAST" for c in quoted)


EVENT_ORDER = f"""{instant_sql('updated')} DESC NULLS LAST, landed_at DESC NULLS LAST,
               sequence DESC NULLS LAST, etag DESC NULLS LAST, {_desc(FEATURE_TIE_BREAKERS)},
               len(attendees) DESC NULLS LAST,
               array_to_string(list_transform(attendees, lambda a: a.email), ',') DESC NULLS LAST,
               array_to_string(list_transform(attendees, lambda a: a.responseStatus), ',') DESC NULLS LAST,
               array_to_string(list_transform(attendees, lambda a: CAST(a.self AS VARCHAR)), ',') DESC NULLS LAST,
               {_desc(OTHER_TIE_BREAKERS)}"""

_LATEST = f"""
latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_id, id ORDER BY {EVENT_ORDER}) AS _rn
    FROM calendar_events) WHERE _rn = 1)"""

_FIELDS = """
fields_of_{src} AS (
  SELECT {carry}owner_id, id AS event_id, creator.email AS creator, summary, eventType,
         coalesce(colorId, '99') AS colorId, summary AS description,
         CASE WHEN coalesce(len(attendees), 0) > 0 THEN attendees[1].email ELSE '' END AS first_attendee,
         CASE WHEN coalesce(len(attendees), 0) > 1 THEN attendees[2].email ELSE '' END AS second_attendee,
         CASE WHEN coalesce(len(attendees), 0) > 2 THEN attendees[3].email ELSE '' END AS third_attendee,
         CASE WHEN coalesce(len(attendees), 0) > 3 THEN attendees[4].email ELSE '' END AS fourth_attendee,
         CASE WHEN coalesce(len(attendees), 0) > 4 THEN attendees[5].email ELSE '' END AS fifth_attendee,
         coalesce(array_to_string(list_filter(list_transform(attendees, lambda a: a.email),
                                              lambda e: e IS NOT NULL), ', '), '') AS attendee_list,
         summary || ' ' || coalesce(description, '') AS text,
         CAST(coalesce(len(attendees), 0) AS INTEGER) AS attendee_cnt,
         CASE WHEN {start_tm} IS NOT NULL THEN CAST(substr(start.dateTime, 12, 2) AS INTEGER) END AS start_hour,
         {start_tm} AS start_tm, {end_tm} AS end_tm,
         start.dateTime AS start_iso, "end".dateTime AS end_iso,
         CASE WHEN attendees IS NULL THEN 'accepted'
              ELSE list_filter(attendees, lambda a: a.self)[1].responseStatus END AS response
  FROM {src})""".replace("{start_tm}", instant_sql("start.dateTime")).replace("{end_tm}", instant_sql('"end".dateTime'))


def fields(src: str, carry: str = "") -> str:
    """The derived fields of the event rows in `src`, and the columns in `carry`."""
    return _FIELDS.replace("{src}", src).replace("{carry}", carry)


_CURRENT = """
cur AS (SELECT * FROM latest WHERE status IS DISTINCT FROM 'cancelled')"""

_ELIGIBLE = """
eligible AS (
  SELECT * FROM fields_of_cur
  WHERE eventType IS DISTINCT FROM 'outOfOffice' AND start_tm IS NOT NULL
    AND response IS NOT DISTINCT FROM 'accepted')"""

_ENTRIES = f"""
entries AS (
  SELECT owner_id, id AS entry_id, {instant_sql('start')} AS start_tm, description, duration, pid FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {instant_sql('"at"')} DESC NULLS LAST, "at" DESC NULLS LAST,
                                         {_desc(ENTRY_TIE_BREAKERS)}) AS _rn
    FROM time_entries) WHERE _rn = 1)"""

_FEATURES = ("creator, summary, eventType, colorId, description, first_attendee, second_attendee, "
             "third_attendee, fourth_attendee, fifth_attendee, attendee_list, text")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


BASE = _with(_LATEST, _CURRENT, fields("cur"), fields("latest"), _ELIGIBLE, _ENTRIES)

LATEST_EVENT_VERSIONS_SQL = _with(_LATEST) + "\nSELECT * FROM latest"

DEDUPE_TIME_ENTRIES_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {instant_sql('"at"')} DESC NULLS LAST, "at" DESC NULLS LAST,
                                         {_desc(ENTRY_TIE_BREAKERS)}) AS _rn
  FROM time_entries) WHERE _rn = 1"""

EVENT_FEATURES_SQL = BASE + f"""
SELECT owner_id, event_id, {_FEATURES}, attendee_cnt, start_hour FROM fields_of_cur"""

ATTENDEE_COUNT_SQL = BASE + "\nSELECT owner_id, event_id, attendee_cnt FROM fields_of_latest"
ATTENDEE_LIST_SQL = BASE + "\nSELECT owner_id, event_id, attendee_list FROM fields_of_latest"
NTH_ATTENDEE_SQL = BASE + """
SELECT owner_id, event_id, first_attendee, second_attendee, third_attendee, fourth_attendee, fifth_attendee
FROM fields_of_latest"""
OWN_RESPONSE_SQL = BASE + "\nSELECT owner_id, event_id, response FROM fields_of_latest"
EXTRACT_NESTED_FIELDS_SQL = BASE + "\nSELECT owner_id, event_id, start_iso, end_iso, creator FROM fields_of_latest"
PARSE_TIMESTAMPS_SQL = BASE + "\nSELECT owner_id, event_id, start_tm, end_tm FROM fields_of_latest"
START_HOUR_SQL = BASE + "\nSELECT owner_id, event_id, start_hour FROM fields_of_latest"
EVENT_TEXT_SQL = BASE + "\nSELECT owner_id, event_id, text, description FROM fields_of_latest"

SELECT_EVENT_COLUMNS_SQL = BASE + """
SELECT owner_id, id AS event_id, start, "end", attendees, creator, summary, eventType, colorId, description FROM cur"""
DEFAULT_COLOR_SQL = BASE + "\nSELECT owner_id, event_id, colorId AS color FROM fields_of_cur"
EXCLUDE_OUT_OF_OFFICE_SQL = BASE + """
SELECT owner_id, event_id, eventType FROM fields_of_cur WHERE eventType IS DISTINCT FROM 'outOfOffice'"""
EXCLUDE_ALL_DAY_SQL = BASE + "\nSELECT owner_id, event_id, start_tm FROM fields_of_cur WHERE start_tm IS NOT NULL"
KEEP_ACCEPTED_SQL = BASE + "\nSELECT owner_id, event_id FROM fields_of_cur WHERE response = 'accepted'"

QUARANTINE_BAD_EVENTS_SQL = BASE + """
SELECT owner_id, id AS event_id, reason FROM (
  SELECT owner_id, id, 'bad_start' AS reason FROM cur
    WHERE start.dateTime IS NOT NULL AND {s} IS NULL
  UNION ALL SELECT owner_id, id, 'missing_start' FROM cur WHERE start.dateTime IS NULL AND start.date IS NULL
  UNION ALL SELECT owner_id, id, 'bad_end' FROM cur WHERE "end".dateTime IS NOT NULL AND {e} IS NULL
  UNION ALL SELECT owner_id, id, 'missing_end' FROM cur WHERE "end".dateTime IS NULL AND "end".date IS NULL
  UNION ALL SELECT owner_id, id, 'end_before_start' FROM cur WHERE {e} < {s})""".replace(
    "{s}", instant_sql("start.dateTime")).replace("{e}", instant_sql('"end".dateTime'))

ORDER_BY_START_SQL = BASE + """
SELECT owner_id, event_id, start_tm,
       CAST(row_number() OVER (PARTITION BY owner_id ORDER BY start_tm, event_id) AS INTEGER) AS position
FROM fields_of_cur WHERE start_tm IS NOT NULL
ORDER BY owner_id, position"""

NORMALISE_ENTRIES_SQL = BASE + "\nSELECT owner_id, entry_id, start_tm, description, duration, pid FROM entries"
DEFAULT_ENTRY_COLUMNS_SQL = NORMALISE_ENTRIES_SQL
CAST_PROJECT_ID_SQL = BASE + "\nSELECT entry_id, CAST(pid AS BIGINT) AS pid FROM entries"

UNKNOWN_PROJECT_ENTRIES_SQL = BASE + """
SELECT entry_id, owner_id, pid, CASE WHEN pid IS NULL THEN 'null_pid' ELSE 'unknown_pid' END AS reason
FROM entries e
WHERE pid IS NULL OR NOT EXISTS (SELECT 1 FROM projects p WHERE p.id = e.pid)"""

SCAN_ENTRIES_SQL = f"""
SELECT id, owner_id, pid, start, stop, duration, description,
       {instant_sql('start')} AS start_tm, {instant_sql('stop')} AS stop_tm, {instant_sql('"at"')} AS at_tm
FROM time_entries"""

SCAN_PROJECTS_SQL = "SELECT id, name FROM projects"

MATCHED = """
matched AS (
  SELECT v.*, n.entry_id, n.pid, n.duration
  FROM eligible v JOIN entries n
    ON v.owner_id = n.owner_id AND v.start_tm = n.start_tm AND v.summary IS NOT DISTINCT FROM n.description)"""

MATCH_EVENTS_TO_ENTRIES_SQL = BASE + "," + MATCHED + """
SELECT owner_id, event_id, entry_id, pid, duration FROM matched"""

PENDING = """
pending AS (
  SELECT * FROM eligible v
  WHERE NOT EXISTS (
    SELECT 1 FROM entries n
    WHERE n.owner_id = v.owner_id AND n.start_tm = v.start_tm
      AND n.description IS NOT DISTINCT FROM v.summary
      AND (n.pid IS NOT NULL OR n.duration IS NOT NULL)))"""

PENDING_EVENTS_SQL = BASE + "," + PENDING + f"""
SELECT owner_id, event_id, {_FEATURES}, attendee_cnt, start_hour, start_tm, end_tm, start_iso, end_iso
FROM pending"""

FIND_UNLOGGED_EVENTS_SQL = BASE + "," + PENDING + "\nSELECT owner_id, event_id FROM pending"

PENDING_COUNT_SQL = BASE + "," + PENDING + """
SELECT o.owner_id, CAST(coalesce(c.pending, 0) AS BIGINT) AS pending
FROM (SELECT DISTINCT owner_id FROM calendar_events) o
LEFT JOIN (SELECT owner_id, count(*) AS pending FROM pending GROUP BY owner_id) c USING (owner_id)"""

ENTRY_DURATION_SQL = BASE + "," + PENDING + """
SELECT owner_id, event_id,
       ((CAST(floor((epoch_us(end_tm) - epoch_us(start_tm)) / 1000000) AS BIGINT) % 86400) + 86400) % 86400
         AS duration
FROM pending"""

COMPLETE = """
complete AS (
  SELECT * FROM matched
  WHERE creator IS NOT NULL AND summary IS NOT NULL AND eventType IS NOT NULL AND colorId IS NOT NULL
    AND description IS NOT NULL AND first_attendee IS NOT NULL AND second_attendee IS NOT NULL
    AND third_attendee IS NOT NULL AND fourth_attendee IS NOT NULL AND fifth_attendee IS NOT NULL
    AND attendee_list IS NOT NULL AND text IS NOT NULL AND attendee_cnt IS NOT NULL AND start_hour IS NOT NULL
    AND start_tm IS NOT NULL AND end_tm IS NOT NULL AND duration IS NOT NULL AND pid IS NOT NULL),
named AS (
  SELECT c.*, p.name AS raw_name FROM complete c JOIN projects p ON p.id = c.pid WHERE p.name IS NOT NULL),
labelled AS (
  SELECT * EXCLUDE (raw_name), CASE WHEN raw_name = 'PMO' THEN 'Resourcing' ELSE raw_name END AS name FROM named),
ranked AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY owner_id, name
         ORDER BY start_tm DESC, event_id, duration, entry_id) - 1 AS INTEGER) AS event_order,
    CAST(count(*) OVER (PARTITION BY owner_id, name) - 1 AS INTEGER) AS event_count
  FROM labelled),
split AS (
  SELECT *, CASE WHEN event_count > 1 AND event_order = 0 THEN 'test' ELSE 'train' END AS split FROM ranked)"""

LABELS = BASE + "," + MATCHED + "," + COMPLETE

DROP_INCOMPLETE_SQL = LABELS + "\nSELECT owner_id, event_id, entry_id FROM complete"
ATTACH_PROJECT_NAME_SQL = LABELS + "\nSELECT owner_id, event_id, entry_id, pid, raw_name AS name FROM named"
RELABEL_PROJECTS_SQL = LABELS + "\nSELECT owner_id, event_id, entry_id, name FROM labelled"
RECENCY_RANK_SQL = LABELS + "\nSELECT owner_id, event_id, entry_id, name, event_order FROM ranked"
PROJECT_EVENT_COUNT_SQL = LABELS + "\nSELECT owner_id, event_id, entry_id, name, event_count FROM ranked"
HOLDOUT_LATEST_SQL = LABELS + "\nSELECT owner_id, event_id, entry_id, name, split FROM split"
TRAINING_SET_SQL = LABELS + f"""
SELECT owner_id, event_id, entry_id, {_FEATURES}, attendee_cnt, start_hour, duration, name, split FROM split"""
SPLIT_TRAIN_TEST_SQL = LABELS + f"""
SELECT owner_id, event_id, entry_id, {_FEATURES}, attendee_cnt, start_hour, duration, name FROM split
WHERE split = 'train'"""

LABEL_DISTRIBUTION_SQL = LABELS + """
SELECT name, count(*) AS examples, count(*) FILTER (WHERE split = 'test') AS test_rows,
       count(DISTINCT owner_id) AS owners
FROM split GROUP BY name"""

OWNER_PROJECT_MIX_SQL = LABELS + """,
per AS (SELECT owner_id, name, count(*) AS examples, CAST(sum(duration) AS BIGINT) AS seconds
        FROM split GROUP BY owner_id, name)
SELECT owner_id, name, examples, seconds,
       CASE WHEN sum(seconds) OVER (PARTITION BY owner_id) > 0
            THEN seconds / sum(seconds) OVER (PARTITION BY owner_id) END AS share
FROM per"""
