"""User actions from CSV lines: parsing, quarantine, event time, dwell summaries, sessions.

Parsing is a per-row step inside the scan's stage. The summaries group by
(channel, action) or (day, channel): a handful of groups, so the partial
aggregation before the shuffle does nearly all the work, and the
distinct-user count is spread over tasks by (group, guid). Sessions are cut
from half-hourly summaries, so no task sorts all actions of one heavy user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.time import epoch_ms_to_timestamp, epoch_ms_to_utc_date
from eventfold.operators import analytics, parsing, sessionize
from eventfold.session import scratch_path
from eventfold.sinks import files
from eventfold.sources.tables import read_table


def parsed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid action lines as guid, actionTime, eventId, actionStaylong, channel; repeats kept."""
    return parsing.parse_actions(read_table(spark, tables_dir, "action_lines"))


def action_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of unparseable action lines (value, reason), written and read back."""
    rejects = parsing.action_rejects(read_table(spark, tables_dir, "action_lines"))
    return files.write_and_read_back(spark, rejects, scratch_path(spark, "action-rejects"))


def action_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """guid, actionTime, the UTC timestamp of actionTime and its UTC date."""
    return parsed_actions(spark, tables_dir).select(
        "guid",
        "actionTime",
        epoch_ms_to_timestamp("actionTime").alias("event_ts"),
        epoch_ms_to_utc_date("actionTime").alias("event_date"),
    )


def channel_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (channel, eventId): actions, distinct users, total stay."""
    return analytics.channel_dwell(parsed_actions(spark, tables_dir))


def channel_daily_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (UTC date, channel): actions, distinct users, total and mean stay."""
    return analytics.channel_daily_dwell(parsed_actions(spark, tables_dir))


# A user's actions more than 30 minutes apart belong to different sessions.
SESSION_GAP_MS = 30 * 60 * 1000


def action_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each user's actions, cut where consecutive actions are more than
    30 minutes apart: start, end, actions, length and total stay."""
    sessions = sessionize.gap_sessions(
        parsed_actions(spark, tables_dir), "guid", "actionTime", "actionStaylong", SESSION_GAP_MS
    )
    return sessions.select(
        "guid",
        epoch_ms_to_timestamp("first_ms").alias("session_start"),
        epoch_ms_to_timestamp("last_ms").alias("session_end"),
        F.col("events").alias("actions"),
        (F.col("last_ms") - F.col("first_ms")).alias("duration_ms"),
        F.col("value_sum").alias("total_stay"),
    )


# Expected-result SQL (DuckDB): split on every comma; fields 0, 1 and 3 are signed
# ASCII integers in 64-bit range; empty text fields are null.
ACTION_PARSE_CTE = r"""
WITH split AS (
  SELECT value, string_split(value, ',') AS f FROM action_lines
), checked AS (
  SELECT value, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS guid,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS actionTime,
         nullif(f[3], '') AS eventId,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS actionStaylong,
         nullif(f[5], '') AS channel
  FROM split
), parsed AS (
  SELECT guid, actionTime, eventId, actionStaylong, channel FROM checked
  WHERE n >= 4 AND guid IS NOT NULL AND actionTime IS NOT NULL AND actionStaylong IS NOT NULL
)
"""

ACTION_PARSE_SQL = ACTION_PARSE_CTE + "SELECT * FROM parsed"

ACTION_LINE_REJECTS_SQL = ACTION_PARSE_CTE + """
SELECT value, CASE WHEN n < 4 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM checked
WHERE NOT (n >= 4 AND guid IS NOT NULL AND actionTime IS NOT NULL AND actionStaylong IS NOT NULL)
"""

ACTION_EVENT_TIME_SQL = ACTION_PARSE_CTE + """
SELECT guid, actionTime, epoch_ms(actionTime) AS event_ts,
       DATE '1970-01-01' + CAST(floor(actionTime / 86400000) AS INTEGER) AS event_date
FROM parsed
"""

CHANNEL_DWELL_SQL = ACTION_PARSE_CTE + """
SELECT channel, eventId, count(*) AS actions, count(DISTINCT guid) AS users,
       CAST(sum(actionStaylong) AS BIGINT) AS total_stay
FROM parsed GROUP BY channel, eventId
"""

CHANNEL_DAILY_DWELL_SQL = ACTION_PARSE_CTE + """
SELECT DATE '1970-01-01' + CAST(floor(actionTime / 86400000) AS INTEGER) AS event_date, channel,
       count(*) AS actions, count(DISTINCT guid) AS users,
       CAST(sum(actionStaylong) AS BIGINT) AS total_stay,
       CAST(sum(actionStaylong) AS DOUBLE) / count(*) AS avg_stay
FROM parsed GROUP BY 1, channel
"""

ACTION_SESSIONS_SQL = ACTION_PARSE_CTE + """
, lagged AS (
  SELECT *, lag(actionTime) OVER (PARTITION BY guid ORDER BY actionTime) AS prev FROM parsed
), numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR actionTime - prev > 1800000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY guid ORDER BY actionTime ROWS UNBOUNDED PRECEDING) AS sid
  FROM lagged
)
SELECT guid, epoch_ms(min(actionTime)) AS session_start, epoch_ms(max(actionTime)) AS session_end,
       count(*) AS actions, max(actionTime) - min(actionTime) AS duration_ms,
       CAST(sum(actionStaylong) AS BIGINT) AS total_stay
FROM numbered GROUP BY guid, sid
"""
