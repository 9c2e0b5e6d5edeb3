"""Reference SQL (DuckDB dialect) for the fitted vocabulary, dictionaries and vectors."""

from __future__ import annotations

from timecard.plans.meetings_sql import LABELS

_FEATURE_LIST = ["creator", "summary", "eventType", "colorId", "description", "first_attendee", "second_attendee",
                 "third_attendee", "fourth_attendee", "fifth_attendee", "attendee_list", "text"]

_UNPIVOT = " UNION ALL ".join(
    f"SELECT owner_id, event_id, entry_id, split, '{f}' AS feature, {f} AS value, {i} AS fno FROM ts"
    for i, f in enumerate(_FEATURE_LIST))

_TERMS = LABELS + r""",
ts AS (SELECT * FROM split),
toks AS (
  SELECT owner_id, event_id, entry_id, split,
         unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
  FROM ts WHERE text IS NOT NULL),
counts AS (
  SELECT owner_id, event_id, entry_id, split, term, CAST(count(*) AS INTEGER) AS count
  FROM toks GROUP BY ALL),
n_docs AS (SELECT count(*) AS n FROM ts WHERE split = 'train'),
vocab AS (
  SELECT term, count(*) AS df, ln((1 + (SELECT n FROM n_docs)) / (1 + count(*))) + 1 AS idf
  FROM counts WHERE split = 'train' GROUP BY term),
vocab_pos AS (SELECT *, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS position FROM vocab),
raw AS (
  SELECT c.owner_id, c.event_id, c.entry_id, c.term, c.count * v.idf AS raw
  FROM counts c JOIN vocab v USING (term)),
weights AS (
  SELECT owner_id, event_id, entry_id, term,
         raw / sqrt(sum(raw * raw) OVER (PARTITION BY owner_id, event_id, entry_id)) AS weight
  FROM raw),
vals AS (""" + _UNPIVOT + """),
dict AS (
  SELECT feature, value, count(*) AS rows, min(fno) AS fno FROM vals WHERE split = 'train' GROUP BY feature, value),
dict_pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS position FROM dict),
hot AS (
  SELECT v.owner_id, v.event_id, v.entry_id, v.feature, v.value, d.position, v.fno
  FROM vals v LEFT JOIN dict_pos d ON d.feature = v.feature AND d.value IS NOT DISTINCT FROM v.value),
sizes AS (SELECT fno, count(*) AS size FROM dict GROUP BY fno),
offsets AS (
  SELECT fno, (SELECT count(*) FROM vocab) + coalesce(sum(size) OVER (ORDER BY fno ROWS BETWEEN UNBOUNDED PRECEDING
         AND 1 PRECEDING), 0) AS offset FROM sizes)"""

TERM_COUNTS_SQL = _TERMS + "\nSELECT owner_id, event_id, entry_id, term, count FROM counts"
TERM_IDF_SQL = _TERMS + "\nSELECT term, df, idf, position FROM vocab_pos"
TFIDF_SQL = _TERMS + "\nSELECT owner_id, event_id, entry_id, term, weight FROM weights"
CATEGORY_DICTIONARY_SQL = _TERMS + "\nSELECT feature, value, rows, position FROM dict_pos"
ONE_HOT_SQL = _TERMS + "\nSELECT owner_id, event_id, entry_id, feature, value, position FROM hot"
ASSEMBLE_FEATURES_SQL = _TERMS + """
SELECT w.owner_id, w.event_id, w.entry_id, v.position AS index, w.weight AS value
FROM weights w JOIN vocab_pos v USING (term)
UNION ALL
SELECT h.owner_id, h.event_id, h.entry_id, CAST(o.offset + h.position AS INTEGER) AS index, 1.0 AS value
FROM hot h JOIN offsets o USING (fno) WHERE h.position IS NOT NULL"""

ENCODE_LABELS_SQL = LABELS + """
SELECT name, CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS label
FROM (SELECT DISTINCT name FROM split)"""

MAJORITY_BASELINE_SQL = LABELS + """,
top AS (SELECT name, count(*) AS train_rows FROM split WHERE split = 'train'
        GROUP BY name ORDER BY train_rows DESC, name LIMIT 1)
SELECT name, train_rows,
       (SELECT CASE WHEN count(*) > 0 THEN avg(CASE WHEN s.name = top.name THEN 1.0 ELSE 0.0 END) END
        FROM split s WHERE s.split = 'test') AS accuracy
FROM top"""
