"""App event logs: daily activity, sessions, exact-repeat removal, property maps, encoding.

The table is the largest input and is skewed (one crawler user holds about a
tenth of the rows). Every job here is either a per-row projection inside the
scan's stage or a grouped aggregate with a partial step before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.time import epoch_ms_to_utc_date
from eventfold.operators import analytics, dedup, funnel, nested
from eventfold.session import scratch_path
from eventfold.sinks import files
from eventfold.sources.logs import encode_log
from eventfold.sources.tables import read_table

HEAD = ["guid", "sessionId", "eventId", "timeStamp"]
PROMOTED_KEYS = ["pageId", "url", "keyword", "os"]
OUTBOUND_TOPIC = "event-logs"
PURCHASE_STEPS = ["pageview", "add_cart", "order", "pay"]
TOP_KEYWORDS = 10


def event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_logs")


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: events, distinct users, distinct sessions."""
    return analytics.daily_active_users(event_logs(spark, tables_dir))


def distinct_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event logs without exact repeats (maps equal when they hold the same entries)."""
    return dedup.drop_exact_repeats(event_logs(spark, tables_dir))


def event_logs_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated event log, written as a table and returned as stored."""
    return files.write_and_read_back(
        spark, distinct_event_logs(spark, tables_dir), scratch_path(spark, "event-logs-dedup")
    )


def event_log_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (guid, sessionId), sessions only: distinct rows and events, first/last time, length.

    Property maps only tell repeated rows apart here, so their digests are shuffled instead.
    """
    logs = event_logs(spark, tables_dir).where(F.col("sessionId").isNotNull())
    return analytics.session_span(logs.select(*HEAD, dedup.map_digest("eventInfo").alias("info")).distinct())


def event_info_key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property key: entries, null values, distinct values, longest value."""
    return analytics.map_key_stats(event_logs(spark, tables_dir), "eventInfo")


def event_info_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pageId, url, keyword and os promoted from the property map to columns."""
    return nested.promote_keys(event_logs(spark, tables_dir), "eventInfo", PROMOTED_KEYS, HEAD)


def event_info_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per property map entry: info_key, info_value."""
    return nested.map_entry_rows(
        event_logs(spark, tables_dir), "eventInfo", HEAD, "info_key", "info_value"
    )


def log_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound message-log records for every event log row (key = guid, value = JSON)."""
    logs = event_logs(spark, tables_dir)
    return encode_log(logs, OUTBOUND_TOPIC, "guid", logs.columns, timestamp="timeStamp")


def purchase_funnel(spark: SparkSession, tables_dir: str, steps: list[str] = PURCHASE_STEPS) -> DataFrame:
    """Per UTC date of their first page view, sessions that viewed, then filled a cart, ordered and paid."""
    date = epoch_ms_to_utc_date("timeStamp")
    events = event_logs(spark, tables_dir).where(F.col("sessionId").isNotNull() & date.isNotNull())
    reached = funnel.step_times(events, ["guid", "sessionId"], "eventId", "timeStamp", steps)
    counts = [F.count(f"step_{i}").alias(name) for i, name in enumerate(["viewed", "carted", "ordered", "paid"])]
    return reached.groupBy(epoch_ms_to_utc_date("step_0").alias("start_date")).agg(*counts)


def daily_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC date, the ten search keywords that the most users entered, ties included."""
    logs = event_logs(spark, tables_dir)
    top = analytics.top_values_by_day(logs, F.col("eventInfo")["keyword"], "timeStamp", "guid", TOP_KEYWORDS)
    return top.withColumnRenamed("value", "keyword")


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first day of use, how many of its users were active so many days later."""
    return analytics.retention(event_logs(spark, tables_dir), "guid", "timeStamp")


UTC_DATE_OF_MS = "DATE '1970-01-01' + CAST(floor(timeStamp / 86400000) AS INTEGER)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {UTC_DATE_OF_MS} AS event_date, count(*) AS events,
       count(DISTINCT guid) AS users, count(DISTINCT sessionId) AS sessions
FROM event_logs GROUP BY 1
"""

DISTINCT_EVENT_LOGS_CTE = """
WITH d AS (
  SELECT guid, sessionId, eventId, timeStamp, any_value(eventInfo) AS eventInfo
  FROM event_logs
  GROUP BY guid, sessionId, eventId, timeStamp, list_sort(map_entries(eventInfo))
)
"""

EVENT_LOGS_DEDUP_SQL = DISTINCT_EVENT_LOGS_CTE + "SELECT * FROM d"

EVENT_LOG_SESSIONS_SQL = DISTINCT_EVENT_LOGS_CTE + """
SELECT guid, sessionId, count(*) AS events, count(DISTINCT eventId) AS distinct_events,
       epoch_ms(min(timeStamp)) AS first_ts, epoch_ms(max(timeStamp)) AS last_ts,
       max(timeStamp) - min(timeStamp) AS duration_ms
FROM d WHERE sessionId IS NOT NULL GROUP BY guid, sessionId
"""

EVENT_INFO_KEY_STATS_SQL = """
WITH e AS (SELECT unnest(map_entries(eventInfo)) AS kv FROM event_logs)
SELECT kv.key AS info_key, count(*) AS entries, count(*) FILTER (WHERE kv.value IS NULL) AS null_values,
       count(DISTINCT kv.value) AS distinct_values, CAST(max(length(kv.value)) AS INTEGER) AS max_length
FROM e GROUP BY kv.key
"""

EVENT_INFO_PROMOTE_SQL = """
SELECT guid, sessionId, eventId, timeStamp,
       map_extract_value(eventInfo, 'pageId') AS pageId, map_extract_value(eventInfo, 'url') AS url,
       map_extract_value(eventInfo, 'keyword') AS keyword, map_extract_value(eventInfo, 'os') AS os
FROM event_logs
"""

EVENT_INFO_ENTRIES_SQL = """
WITH e AS (SELECT guid, sessionId, eventId, timeStamp, unnest(map_entries(eventInfo)) AS kv FROM event_logs)
SELECT guid, sessionId, eventId, timeStamp, kv.key AS info_key, kv.value AS info_value FROM e
"""

IN_CALENDAR = "timeStamp BETWEEN -62135596800000 AND 253402300799999"

PURCHASE_FUNNEL_SQL = f"""
WITH e AS (SELECT guid, sessionId, eventId, timeStamp AS t FROM event_logs WHERE sessionId IS NOT NULL AND {IN_CALENDAR}),
a AS (SELECT guid, sessionId, min(t) AS t FROM e WHERE eventId = 'pageview' GROUP BY ALL),
b AS (SELECT guid, sessionId, min(e.t) AS t FROM e JOIN a USING (guid, sessionId) WHERE eventId = 'add_cart' AND e.t >= a.t GROUP BY ALL),
c AS (SELECT guid, sessionId, min(e.t) AS t FROM e JOIN b USING (guid, sessionId) WHERE eventId = 'order' AND e.t >= b.t GROUP BY ALL),
d AS (SELECT guid, sessionId, min(e.t) AS t FROM e JOIN c USING (guid, sessionId) WHERE eventId = 'pay' AND e.t >= c.t GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(floor(a.t / 86400000) AS INTEGER) AS start_date,
       count(*) AS viewed, count(b.t) AS carted, count(c.t) AS ordered, count(d.t) AS paid
FROM a LEFT JOIN b USING (guid, sessionId) LEFT JOIN c USING (guid, sessionId) LEFT JOIN d USING (guid, sessionId)
GROUP BY 1
"""

DAILY_TOP_KEYWORDS_SQL = f"""
WITH k AS (
  SELECT {UTC_DATE_OF_MS} AS event_date, map_extract_value(eventInfo, 'keyword') AS keyword,
         count(DISTINCT guid) AS users, count(*) AS events
  FROM event_logs WHERE {IN_CALENDAR} GROUP BY 1, 2
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY event_date ORDER BY users DESC) AS INTEGER) AS position
  FROM k WHERE keyword <> ''
)
SELECT event_date, position, keyword, users, events FROM r WHERE position <= 10
"""

USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT guid, {UTC_DATE_OF_MS} AS date FROM event_logs WHERE {IN_CALENDAR}),
c AS (SELECT guid, min(date) AS cohort_date FROM d GROUP BY guid),
n AS (SELECT cohort_date, count(*) AS cohort_users FROM c GROUP BY cohort_date)
SELECT cohort_date, CAST(date - cohort_date AS INTEGER) AS days_after, count(*) AS users, any_value(cohort_users) AS cohort_users
FROM d JOIN c USING (guid) JOIN n USING (cohort_date) GROUP BY 1, 2
"""
