"""Reference SQL (DuckDB dialect) for trigger windows and window joins.

The window joins here are plain joins on the owner with the range predicate:
the brute-force statement of what the bucketed Spark joins return.
"""

from __future__ import annotations

from timecard.functions.instants import instant_sql
from timecard.plans.meetings_sql import BASE, EVENT_ORDER, MATCHED, PENDING, fields
from timecard.plans.sync import ENTRY_TAG

_HOURS = r"""
runs_d AS (SELECT DISTINCT ON (run_id) * FROM runs),
hours AS (
  SELECT run_id, owner_id, as_of,
         coalesce(TRY_CAST(CASE WHEN regexp_full_match(txt, '[+-]?\d{1,10}') THEN txt END AS INTEGER), 8) AS hours
  FROM (SELECT *, regexp_replace(TRY(decode(from_base64(regexp_replace(data, '[^A-Za-z0-9+/=]', '', 'g')))),
                                 '^\s+|\s+$', '', 'g') AS txt FROM runs_d)),
windows AS (
  SELECT run_id, owner_id, hours,
         as_of - to_hours(hours) AS event_from, as_of AS event_to,
         date_trunc('second', as_of) - to_hours(hours + 3) AS entry_from, date_trunc('second', as_of) AS entry_to
  FROM hours)"""

LOOKBACK_HOURS_SQL = "WITH " + _HOURS + "\nSELECT run_id, owner_id, hours FROM hours"
RUN_WINDOWS_SQL = "WITH " + _HOURS + """
SELECT run_id, owner_id, hours, event_from, event_to, entry_from, entry_to FROM windows"""

_FULL = BASE + "," + _HOURS

EVENTS_IN_WINDOW_SQL = _FULL + """
SELECT w.run_id, w.owner_id, f.event_id
FROM windows w JOIN fields_of_cur f
  ON f.owner_id = w.owner_id AND f.end_tm > w.event_from AND f.start_tm < w.event_to"""

ENTRIES_IN_WINDOW_SQL = _FULL + """
SELECT w.run_id, w.owner_id, n.entry_id
FROM windows w JOIN entries n
  ON n.owner_id = w.owner_id AND n.start_tm BETWEEN w.entry_from AND w.entry_to"""

_PENDING_RUNS = _FULL + "," + PENDING + """,
pending_runs AS (
  SELECT w.run_id, w.owner_id, w.as_of, p.event_id
  FROM (SELECT w.*, h.as_of FROM windows w JOIN hours h USING (run_id)) w
  JOIN pending p ON p.owner_id = w.owner_id AND p.end_tm > w.event_from AND p.start_tm < w.event_to)"""

RUN_PENDING_COUNTS_SQL = _PENDING_RUNS + """
SELECT w.run_id, w.owner_id, CAST(count(r.event_id) AS BIGINT) AS pending
FROM windows w LEFT JOIN pending_runs r USING (run_id)
GROUP BY w.run_id, w.owner_id"""

MISSED_BY_RUNS_SQL = _PENDING_RUNS + """
SELECT owner_id, event_id, start_tm FROM pending p
WHERE NOT EXISTS (SELECT 1 FROM pending_runs r WHERE r.owner_id = p.owner_id AND r.event_id = p.event_id)"""

ENTRY_PAYLOAD_SQL = BASE + "," + PENDING + r"""
SELECT owner_id, event_id, summary AS description, CAST([] AS VARCHAR[]) AS tags,
       ((CAST(floor((epoch_us(end_tm) - epoch_us(start_tm)) / 1000000) AS BIGINT) % 86400) + 86400) % 86400
         AS duration,
       CASE WHEN start_tm IS NOT NULL THEN substr(start_iso, 1, 19) ||
         replace(regexp_extract(start_iso, '(Z|[+-]\d{2}:\d{2})$', 1), 'Z', '+00:00') END AS start,
       CASE WHEN end_tm IS NOT NULL THEN substr(end_iso, 1, 19) ||
         replace(regexp_extract(end_iso, '(Z|[+-]\d{2}:\d{2})$', 1), 'Z', '+00:00') END AS stop,
       CAST(NULL AS BIGINT) AS pid, '""" + ENTRY_TAG + """' AS created_with
FROM pending"""

LOGGING_COVERAGE_SQL = BASE + "," + MATCHED + """
SELECT owner_id, count(*) AS eligible,
       count(*) FILTER (WHERE logged) AS logged,
       count(*) FILTER (WHERE NOT logged) AS pending,
       CAST(coalesce(sum(CASE WHEN NOT logged THEN
         ((CAST(floor((epoch_us(end_tm) - epoch_us(start_tm)) / 1000000) AS BIGINT) % 86400) + 86400) % 86400
       END), 0) AS BIGINT) AS pending_seconds
FROM (
  SELECT v.*, EXISTS (
    SELECT 1 FROM entries n WHERE n.owner_id = v.owner_id AND n.start_tm = v.start_tm
      AND n.description IS NOT DISTINCT FROM v.summary AND (n.pid IS NOT NULL OR n.duration IS NOT NULL)) AS logged
  FROM eligible v)
GROUP BY owner_id"""

DUPLICATE_ENTRY_MATCHES_SQL = BASE + "," + MATCHED + """
SELECT owner_id, event_id, count(*) AS entries, count(DISTINCT pid) AS pids
FROM matched GROUP BY owner_id, event_id HAVING count(*) >= 2"""

NEAR_MISS_ENTRIES_SQL = BASE + "," + PENDING + """
SELECT p.owner_id, p.event_id, n.entry_id,
       CAST(floor((epoch_us(n.start_tm) - epoch_us(p.start_tm)) / 1000000) AS BIGINT) AS offset_seconds
FROM pending p JOIN entries n
  ON n.owner_id = p.owner_id AND n.description = p.summary
 AND abs(epoch_us(n.start_tm) - epoch_us(p.start_tm)) <= 900000000 AND n.start_tm <> p.start_tm
WHERE n.pid IS NOT NULL OR n.duration IS NOT NULL"""

UNLOGGED_TIME_BY_WEEK_SQL = BASE + "," + PENDING + """
SELECT owner_id, CAST(date_trunc('week', start_tm) AS DATE) AS week_start, count(*) AS pending,
       CAST(coalesce(sum(((CAST(floor((epoch_us(end_tm) - epoch_us(start_tm)) / 1000000) AS BIGINT) % 86400)
                          + 86400) % 86400), 0) AS BIGINT) AS pending_seconds
FROM pending GROUP BY ALL"""


REPLAY_SYNC_SQL = "WITH " + _HOURS + f""",
landed AS (
  SELECT w.run_id, e.*, row_number() OVER (PARTITION BY w.run_id, e.owner_id, e.id ORDER BY {EVENT_ORDER}) AS _rn
  FROM windows w JOIN calendar_events e ON e.owner_id = w.owner_id AND e.landed_at <= w.event_to),
known AS (SELECT * FROM landed WHERE _rn = 1 AND status IS DISTINCT FROM 'cancelled'),
{fields('known', 'run_id, ')},
changed AS (
  SELECT w.run_id, n.*, row_number() OVER (PARTITION BY w.run_id, n.id ORDER BY {instant_sql('"at"')} DESC, "at" DESC) AS _rn
  FROM windows w JOIN time_entries n ON n.owner_id = w.owner_id AND {instant_sql('"at"')} <= w.event_to),
candidates AS (
  SELECT f.run_id, f.owner_id, f.event_id, f.start_tm, f.summary, w.event_to AS as_of
  FROM fields_of_known f JOIN windows w USING (run_id)
  WHERE f.end_tm > w.event_from AND f.start_tm < w.event_to AND f.eventType IS DISTINCT FROM 'outOfOffice'
    AND f.response IS NOT DISTINCT FROM 'accepted' AND NOT EXISTS (
      SELECT 1 FROM changed n WHERE n._rn = 1 AND n.run_id = f.run_id AND {instant_sql('n.start')} = f.start_tm
        AND n.description IS NOT DISTINCT FROM f.summary AND (n.pid IS NOT NULL OR n.duration IS NOT NULL))),
written AS (
  SELECT *, rank() OVER (PARTITION BY owner_id, start_tm, summary ORDER BY as_of, run_id) AS turn FROM candidates)
SELECT run_id, owner_id, event_id, start_tm, summary,
       row_number() OVER (PARTITION BY owner_id, event_id ORDER BY as_of, run_id) > 1 AS rewritten
FROM written WHERE turn = 1"""
