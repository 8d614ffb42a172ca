"""Session events from JSON lines: strict decoding, re-encoding and per-session totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold.functions import json as J
from eventfold.operators import analytics, parsing
from eventfold.schemas import SESSION_EVENT
from eventfold.session import scratch_path
from eventfold.sinks import files
from eventfold.sources.tables import read_table


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line decoded to guid, sessionId, eventId, eventTime, or kept whole as corrupt_record."""
    return parsing.decode_session_events(read_table(spark, tables_dir, "session_event_lines"))


def well_formed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.well_formed_session_events(read_table(spark, tables_dir, "session_event_lines"))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed events plus ``payload``, one JSON object per row; null fields left out."""
    events = well_formed_events(spark, tables_dir)
    return events.select("*", J.to_json_text(SESSION_EVENT.names).alias("payload"))


def session_event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of session-event lines that do not decode, with the first failing rule,
    written as a table and returned as stored."""
    rejects = parsing.session_line_rejects(read_table(spark, tables_dir, "session_event_lines"))
    return files.write_and_read_back(spark, rejects, scratch_path(spark, "session-rejects"))


def session_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (guid, sessionId): events, distinct event ids, total duration."""
    return analytics.session_totals(well_formed_events(spark, tables_dir))


# Expected-result SQL (DuckDB) for strict decoding: an object whose present fields
# are JSON null or of their JSON type; integers in range, strings as strings.
SESSION_DECODE_CTE = r"""
WITH valid AS (
  SELECT value, CASE WHEN coalesce(json_valid(value), false) THEN value ELSE 'null' END AS js
  FROM session_event_lines
), raw AS (
  SELECT value, js, json_type(js) = 'OBJECT' AS is_obj FROM valid
), typed AS (
  SELECT value, js, is_obj,
    CASE WHEN is_obj THEN json_type(js, '$.guid') END AS t_guid,
    CASE WHEN is_obj THEN json_type(js, '$.sessionId') END AS t_sid,
    CASE WHEN is_obj THEN json_type(js, '$.eventId') END AS t_eid,
    CASE WHEN is_obj THEN json_type(js, '$.eventTime') END AS t_et,
    CASE WHEN is_obj THEN TRY_CAST(json_extract_string(js, '$.guid') AS BIGINT) END AS guid_v,
    CASE WHEN is_obj THEN TRY_CAST(json_extract_string(js, '$.eventTime') AS INTEGER) END AS et_v,
    CASE WHEN is_obj THEN json_extract_string(js, '$.sessionId') END AS sid_v,
    CASE WHEN is_obj THEN json_extract_string(js, '$.eventId') END AS eid_v
  FROM raw
), checked AS (
  SELECT *, coalesce(is_obj
      AND (t_guid IS NULL OR t_guid = 'NULL' OR (t_guid IN ('BIGINT', 'UBIGINT') AND guid_v IS NOT NULL))
      AND (t_sid IS NULL OR t_sid IN ('NULL', 'VARCHAR'))
      AND (t_eid IS NULL OR t_eid IN ('NULL', 'VARCHAR'))
      AND (t_et IS NULL OR t_et = 'NULL' OR (t_et IN ('BIGINT', 'UBIGINT') AND et_v IS NOT NULL)), false) AS ok
  FROM typed
), decoded AS (
  SELECT CASE WHEN ok THEN guid_v END AS guid,
         CASE WHEN ok THEN sid_v END AS sessionId,
         CASE WHEN ok THEN eid_v END AS eventId,
         CASE WHEN ok THEN et_v END AS eventTime,
         CASE WHEN NOT ok THEN value END AS corrupt_record
  FROM checked
), good AS (
  SELECT guid, sessionId, eventId, eventTime FROM decoded WHERE corrupt_record IS NULL
)
"""

JSON_DECODE_SQL = SESSION_DECODE_CTE + "SELECT * FROM decoded"

SESSION_EVENT_REJECTS_SQL = SESSION_DECODE_CTE + """
SELECT value,
       CASE WHEN NOT coalesce(json_valid(value), false) THEN 'not_json'
            WHEN NOT is_obj THEN 'not_object'
            WHEN NOT (t_guid IS NULL OR t_guid = 'NULL' OR (t_guid IN ('BIGINT', 'UBIGINT') AND guid_v IS NOT NULL)) THEN 'bad_guid'
            WHEN NOT (t_sid IS NULL OR t_sid IN ('NULL', 'VARCHAR')) THEN 'bad_sessionId'
            WHEN NOT (t_eid IS NULL OR t_eid IN ('NULL', 'VARCHAR')) THEN 'bad_eventId'
            ELSE 'bad_eventTime' END AS reason
FROM checked WHERE NOT ok
"""

SESSION_TOTALS_SQL = SESSION_DECODE_CTE + """
SELECT guid, sessionId, count(*) AS events, count(DISTINCT eventId) AS distinct_events,
       CAST(sum(eventTime) AS BIGINT) AS total_duration
FROM good GROUP BY guid, sessionId
"""

JSON_ENCODE_SQL = SESSION_DECODE_CTE + """
SELECT guid, sessionId, eventId, eventTime,
       '{' || concat_ws(',',
         CASE WHEN guid IS NOT NULL THEN '"guid":' || guid END,
         CASE WHEN sessionId IS NOT NULL THEN '"sessionId":' || to_json(sessionId) END,
         CASE WHEN eventId IS NOT NULL THEN '"eventId":' || to_json(eventId) END,
         CASE WHEN eventTime IS NOT NULL THEN '"eventTime":' || eventTime END) || '}' AS payload
FROM good
"""
